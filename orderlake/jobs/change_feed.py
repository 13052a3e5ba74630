"""Change data feed of the rows added and removed by each table version, for replication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlake.operators.rows import union_all
from orderlake.sources.keyed import read_diff_snapshots
from orderlake.sources.versioned import VersionedTable


def build_change_feed(
    table: VersionedTable,
    first: int = 0,
    last: int | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Diff each version from `first` through `last` against its predecessor.

    Rows are compared on `columns`, or on all columns by default. Each row whose occurrence count
    changed is returned with its `table_version`, its `change_kind` (added or removed) and the
    absolute difference in `copies`. An unknown version raises an error.
    """
    versions = range(table.describe(first).number, table.describe(last).number + 1)
    if not versions:
        raise ValueError(f"version {first} comes after version {last}")
    signed_rows = union_all(
        snapshot.selectExpr(
            f"{version} AS table_version", *(columns or ["*"]), f"{sign} AS _sign"
        )
        for version in versions
        for sign, snapshot in zip((-1, 1), read_diff_snapshots(table, version))
    )
    group_columns = signed_rows.columns[:-1]
    net_change = col("gained")
    return (
        signed_rows.groupBy(*group_columns)
        .agg(F.sum("_sign").alias("gained"))
        .filter(net_change != 0)
        .select(
            *group_columns,
            when(net_change > 0, "added").otherwise("removed").alias("change_kind"),
            F.abs(net_change).alias("copies"),
        )
    )
