"""Equi-joins that tolerate arbitrary key skew on the left side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

# One or more shared column names, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]


def normalise_join_keys(on: JoinKeys) -> dict[str, str]:
    """Normalise join keys to a mapping from left to right column names."""
    if not on:
        raise ValueError("a join needs at least one key")
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of `table`, which has at most a few rows per key, onto `rows`.

    Spark broadcasts a side if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join optimization applies only when both sides come directly from a shuffle,
    which is not true of a table just aggregated by the join key. Wrapping the table's key in
    `greatest` preserves its value and forces a new shuffle.
    """
    join_keys = normalise_join_keys(on)
    key_aliases = {left: f"_lookup_key_{index}" for index, left in enumerate(join_keys)}
    table = table.select(
        *[
            greatest(right, right).alias(key_aliases[left])
            for left, right in join_keys.items()
        ],
        *[name for name in table.columns if name not in join_keys.values()],
    )
    conditions = [
        col(left).eqNullSafe(col(right)) if nulls_match else col(left) == col(right)
        for left, right in key_aliases.items()
    ]
    return rows.join(table, conditions, how).drop(*key_aliases.values())


def matching(
    rows: DataFrame, other: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is in `other` (left semi join). `other` may have duplicate keys."""
    keys = other.select(*normalise_join_keys(on).values()).distinct()
    return lookup(rows, keys, on, "left_semi", nulls_match)


def not_matching(
    rows: DataFrame, other: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return rows with no matching key in `other` (left anti join)."""
    keys = other.select(*normalise_join_keys(on).values()).distinct()
    return lookup(rows, keys, on, "left_anti", nulls_match)
