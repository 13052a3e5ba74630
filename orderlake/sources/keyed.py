"""Merge-on-read tables for frequent upserts, whose cost scales with batch size, not table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from orderlake.operators.joins import matching, not_matching
from orderlake.operators.rows import max_row_per_key, union_all, drop_null_rows
from orderlake.sources.versioned import Progress, VersionedTable

_RANK_COL = "_rank"
_PRESENT_COL = "_present"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which an upserted row replaces all rows with the same key.

    Upserts are appended, and reads resolve the latest row for each changed key using null-safe
    equality. Every `merge_every` upserts, files with changed keys are compacted to remove
    superseded rows, which keeps reads cheap.

    The last write wins, unless `sequence` names a non-null integer column. In that case the
    highest value wins regardless of arrival order, and tombstones are retained so that an
    older row cannot undo a delete.
    """

    storage: VersionedTable
    key: Sequence[str]
    sequence: str | None = None
    merge_every: int = 30

    def create(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Write the initial rows. Duplicate keys are allowed, and any upsert takes precedence."""
        return self.storage.overwrite(
            self._ranked(_with_presence_flag(df, None), None), progress
        )

    def read(
        self, version: int | None = None, among: Column | None = None
    ) -> DataFrame:
        """Read the snapshot at `version` (default: latest); see `current_rows`."""
        return current_rows(self.storage, version, among)

    def replace_upserts(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        delete_flag: str | None = None,
    ) -> int:
        """Commit a version in which `df` replaces all upserts made since version 0."""
        changes_df = self._changes(df, delete_flag)
        return self.storage.overwrite(
            self.storage.read(0).unionByName(changes_df), progress
        )

    def upsert(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        delete_flag: str | None = None,
    ) -> int:
        """Upsert `df` as a new version; rows where `delete_flag` is true delete their key.

        An upsert takes precedence over a delete of the same rank.
        """
        next_version = self.storage.version_count()
        changes_df = self._changes(df, delete_flag)
        if (
            next_version == 0
            or next_version - self.storage.describe().base < self.merge_every
        ):
            return self.storage.append(changes_df, progress)
        prior_changes_df = drop_null_rows(self.storage.read(), _RANK_COL)
        return self.storage.rewrite(
            "merge",
            affected=lambda stored_df: matching(
                stored_df, prior_changes_df, self.key, nulls_match=True
            ),
            change=lambda stored_df: self._merged(stored_df).unionByName(changes_df),
            progress=progress,
        )

    def _changes(self, df: DataFrame, delete_flag: str | None) -> DataFrame:
        rank = col(self.sequence) if self.sequence else self.storage.version_count()
        return self._ranked(_with_presence_flag(df, delete_flag), rank)

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        latest_df = _resolve_latest_rows(stored_df, self.key)
        if self.sequence:
            return self._ranked(latest_df, col(_RANK_COL))
        return self._ranked(latest_df.filter(_PRESENT_COL), None)

    def _ranked(self, df: DataFrame, rank: Column | int | None) -> DataFrame:
        ranked_df = df.withColumn(_RANK_COL, lit(rank).cast("bigint"))
        return ranked_df.withMetadata(_RANK_COL, {"key": list(self.key)})


def current_rows(
    table: VersionedTable, version: int | None = None, among: Column | None = None
) -> DataFrame:
    """Read a versioned table, resolving upserts from its stored key metadata if it is keyed.

    The `among` predicate is applied first to enable file skipping. If it matches a row, it must
    also match all rows that supersede it; any predicate on the key columns satisfies this.
    """
    stored_df = (
        table.read(version) if among is None else table.read(version).filter(among)
    )
    if _RANK_COL not in stored_df.columns:
        return stored_df
    latest_df = _resolve_latest_rows(
        stored_df, stored_df.schema[_RANK_COL].metadata["key"]
    )
    return latest_df.filter(_PRESENT_COL).drop(_RANK_COL, _PRESENT_COL)


def read_diff_snapshots(table: VersionedTable, version: int) -> list[DataFrame]:
    """Return the snapshots before and after `version`, pruning rows it cannot have changed."""
    after_df = current_rows(table, version)
    if version == 0:
        return [after_df.limit(0), after_df]
    unshared_dfs = table.read_unshared(version - 1, version)
    if _RANK_COL not in unshared_dfs[1].columns:
        return unshared_dfs
    key_cols = unshared_dfs[1].schema[_RANK_COL].metadata["key"]
    affected_df = union_all(unshared_dfs)
    snapshots = table.read(version - 1), table.read(version)
    pruned_snapshots = [
        matching(df, affected_df, key_cols, nulls_match=True) for df in snapshots
    ]
    return [
        _resolve_latest_rows(df, key_cols)
        .filter(_PRESENT_COL)
        .drop(_RANK_COL, _PRESENT_COL)
        for df in pruned_snapshots
    ]


def _with_presence_flag(df: DataFrame, delete_flag: str | None) -> DataFrame:
    if delete_flag:
        return df.withColumn(_PRESENT_COL, ~col(delete_flag)).drop(delete_flag)
    return df.withColumn(_PRESENT_COL, lit(True))


def _resolve_latest_rows(stored_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    changes_df = drop_null_rows(stored_df, _RANK_COL)
    unchanged_df = not_matching(
        stored_df.filter(isnull(_RANK_COL)), changes_df, key_cols, nulls_match=True
    )
    return unchanged_df.unionByName(
        max_row_per_key(changes_df, key_cols, [_RANK_COL, _PRESENT_COL])
    )
