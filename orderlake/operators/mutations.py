"""UPDATE, DELETE and MERGE as DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
)

from orderlake.operators.joins import JoinKeys, normalise_join_keys, lookup
from orderlake.operators.key_filter import KeyBloomFilter
from orderlake.sources.scratch import materialize

# Maps column names to their new values, as Columns or SQL expressions.
Assignments = Mapping[str, Column | str]

ROW_ID_COL = "_row_id"


def assign_from_source(columns: Iterable[str], alias: str = "source") -> Assignments:
    """Build assignments that copy each column from the merge source."""
    return {name: col(f"`{alias}`.`{name}`") for name in columns}


def update_where(
    df: DataFrame, condition: Column | str, assignments: Assignments
) -> DataFrame:
    """Update the rows where `condition` is true; null counts as false.

    The condition and all values are evaluated on the original row. Column types are preserved.
    """
    condition = _to_column(condition)
    values = _cast_assignments(df, assignments)
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Remove the rows where `condition` is true; null counts as false."""
    return df.filter(~coalesce(_to_column(condition), lit(False)))


@dataclass(frozen=True)
class Merge:
    """An upsert that applies `update` to matched target rows and `insert` to unmatched source rows.

    `on` is either the join keys or a condition over both aliases, such as
    `target.id = source.id AND target.day >= '2023-01-01'`. A condition should include an equi-join
    predicate; target-only predicates are pushed down to the scan to skip files. Assignments
    also use the aliases, and only source rows that satisfy `insert_if` are inserted.

    Null keys never match. Target rows with duplicate keys are all updated, and unmatched source
    rows with duplicate keys are all inserted. The job fails if multiple source rows would update
    the same target row.

    If the source is too large to broadcast, a `key_filter` on a shared join key keeps nearly all
    unmatched target rows out of the shuffles without changing the result.
    """

    source: DataFrame
    on: JoinKeys | Column
    update: Assignments | None = None
    insert: Assignments | None = None
    insert_if: Column | str = "true"
    target_alias: str = "target"
    source_alias: str = "source"
    key_filter: KeyBloomFilter | None = None

    def __post_init__(self) -> None:
        if not (self.update or self.insert):
            raise ValueError("a merge needs values to update or to insert")

    def find_matches(
        self, target: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Identify the matched source rows, with the `passthrough_cols` of their target rows.

        This single join on a few columns is used to reject ambiguous merges, find the affected
        target files and determine which rows to insert. `target` needs a `ROW_ID_COL` column that,
        together with `passthrough_cols`, uniquely identifies a row.
        """
        match_cols = self._identity()
        source_counts = self.source.groupBy(struct(*match_cols).alias("_match")).count()
        source_counts = source_counts.select(
            "_match.*", "_match", col("count").alias("_offers")
        )
        aliased_target = self._candidates(target).alias(self.target_alias)
        matches = aliased_target.join(
            source_counts.alias(self.source_alias), self._condition()
        )
        if self.update and not self._keys():
            matches = matches.groupBy(*passthrough_cols, ROW_ID_COL).agg(
                F.sum("_offers").alias("_offers"), F.min("_match").alias("_match")
            )
        error_message = concat(
            lit("several source rows match the key "), to_json("_match")
        )
        is_ambiguous = lit(bool(self.update)) & (col("_offers") > 1)
        match = when(is_ambiguous, raise_error(error_message)).otherwise(col("_match"))
        return matches.select(*passthrough_cols, match.alias("_match")).distinct()

    def apply(self, target: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the merged rows, given the materialized result of `find_matches`.

        Uses a left join and an anti join, because a full outer join can neither broadcast
        a small source nor split a skewed partition.
        """
        merged = self._updated(self._candidates(target)) if self.update else target
        if self.update and self.key_filter:
            merged = merged.unionByName(self.key_filter.impossible(target))
        return (
            merged.unionByName(self.rows_to_insert(target, matches))
            if self.insert
            else merged
        )

    def rows_to_insert(self, target: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the rows that the merge inserts. Unassigned columns are null."""
        values = _cast_assignments(target, self.insert)
        matched = matches.select("_match.*")
        unmatched = lookup(
            self.source, matched, self._identity(), "left_anti", nulls_match=True
        )
        inserts = unmatched.alias(self.source_alias).filter(self.insert_if)
        return inserts.select(
            *[
                values.get(name, lit(None).cast(dtype)).alias(name)
                for name, dtype in target.dtypes
            ]
        )

    def _candidates(self, target: DataFrame) -> DataFrame:
        return self.key_filter.possible(target) if self.key_filter else target

    def _updated(self, target: DataFrame) -> DataFrame:
        old_values = assign_from_source(target.columns, self.target_alias)
        new_values = _cast_assignments(target, self.update)
        # Skew join optimization needs a fresh shuffle on both sides. The generator hides the
        # source's partitioning from the planner, in case it was just grouped by the join key.
        flagged_row = inline(array(struct("*", lit(True).alias("_matched"))))
        flagged_source = self.source.select(flagged_row).alias(self.source_alias)
        joined = target.alias(self.target_alias).join(
            flagged_source, self._condition(), "left"
        )
        merged_values = {
            name: when(col("_matched"), new_values[name]).otherwise(old_values[name])
            for name in new_values
        }
        return joined.select(
            *[value.alias(name) for name, value in (old_values | merged_values).items()]
        )

    def _keys(self) -> dict[str, str]:
        """Map target join keys to source join keys. Empty if `on` is a condition."""
        is_sql_expr = isinstance(self.on, str) and self.on not in self.source.columns
        return (
            {}
            if is_sql_expr or isinstance(self.on, Column)
            else normalise_join_keys(self.on)
        )

    def _identity(self) -> list[str]:
        """Return the source columns that determine whether a row matches."""
        return list(self._keys().values()) or self.source.columns

    def _condition(self) -> list[Column]:
        key_conditions = [
            col(f"`{self.target_alias}`.`{target_key}`")
            == col(f"`{self.source_alias}`.`{source_key}`")
            for target_key, source_key in self._keys().items()
        ]
        return key_conditions or [_to_column(self.on)]


def merge(target: DataFrame, *args, **kwargs) -> DataFrame:
    """Build a `Merge` from the given arguments and apply it to `target`."""
    plan = Merge(*args, **kwargs)
    target_with_ids = target.withColumn(ROW_ID_COL, monotonically_increasing_id())
    return plan.apply(target, materialize(plan.find_matches(target_with_ids)))


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def _cast_assignments(df: DataFrame, assignments: Assignments) -> dict[str, Column]:
    types = dict(df.dtypes)
    if unknown := sorted(assignments.keys() - types.keys()):
        raise ValueError(f"cannot assign {unknown}: the table has only {list(types)}")
    return {
        name: _to_column(value).cast(types[name]) for name, value in assignments.items()
    }
