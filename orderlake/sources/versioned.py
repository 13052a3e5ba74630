"""Versioned tables in which every write commits a numbered snapshot for time travel.

A table is a directory layout on top of plain Parquet writes::

    <table>/v5/version.json    the version's operation, schema and data paths
    <table>/v5/rows/           rows written by an overwrite, update, delete or merge
    <table>/v7/after5/         appended rows; 5 is the last version that modified existing rows

Each version is staged in a hidden directory and committed with a single rename, so a failed
write leaves no partial data and one of two concurrent writers fails. This requires a file system
with atomic directory renames. Committed files are never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderlake.operators import mutations
from orderlake.operators.joins import JoinKeys, matching, not_matching
from orderlake.operators.rows import differences, union_all
from orderlake.sources import files
from orderlake.sources.scratch import spooled

TARGET_FILE_BYTES = 128 * 2**20

_FILE_COL = "_stored_file"


class UnknownVersionError(LookupError):
    """The requested table version does not exist."""


class SchemaMismatchError(ValueError):
    """The appended rows do not match the table's schema."""


@dataclass(frozen=True)
class Progress:
    """A writer's position, such as a streaming batch ID or a load date.

    Progress is committed with the data to make writes idempotent: a write whose position is
    already committed is skipped. `note` holds JSON state that the writer needs to resume.
    The table sets `version` to the version that contains the write.
    """

    writer: str
    position: int
    note: Any = None
    version: int | None = None


@dataclass(frozen=True)
class VersionMetadata:
    """The contents of a `version.json`. Paths are relative to the table root.

    A version consists of `starting_paths` plus the last `appends` versions, including itself.
    No existing row has been updated or deleted since version `base`.
    """

    number: int
    operation: str
    written_at: str
    schema: dict
    progress: dict[str, dict]
    base: int
    starting_paths: list[str]
    appends: int = 0

    @property
    def paths(self) -> list[str]:
        """The version's data files and directories, ending with the directory it wrote."""
        append_versions = range(self.number - self.appends + 1, self.number + 1)
        return self.starting_paths + [
            f"v{version}/after{self.base}" for version in append_versions
        ]


class VersionedTable:
    """A path-based table. Every write returns the version that contains its result."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known_versions = 0
        self._last_described: VersionMetadata | None = None

    def version_count(self) -> int:
        """Return the number of versions, which are numbered consecutively from 0."""
        step = 1
        while step:
            if files.exists(
                self.spark, f"{self.path}/v{self._known_versions + step - 1}"
            ):
                self._known_versions += step
                step *= 2
            else:
                step //= 2
        return self._known_versions

    def exists(self) -> bool:
        """Return whether the table has at least one version."""
        return self._known_versions > 0 or self.version_count() > 0

    def describe(self, version: int | None = None) -> VersionMetadata:
        """Return a version's metadata (latest by default), or raise `UnknownVersionError`."""
        count = self.version_count()
        number = max(count - 1, 0) if version is None else version
        if not 0 <= number < count:
            raise UnknownVersionError(
                f"{self.path} has no version {number}; it has {count}"
            )
        metadata = self._last_described
        if metadata is None or metadata.number != number:
            metadata = VersionMetadata(
                **files.read_json(self.spark, f"{self.path}/v{number}/version.json")
            )
            self._last_described = metadata
        return metadata

    def history(self) -> list[VersionMetadata]:
        """Return the metadata of every version, oldest first."""
        return [self.describe(version) for version in range(self.version_count())]

    def progress_of(self, writer: str) -> Progress | None:
        """Return the latest progress committed by `writer`, if any."""
        committed = self.describe().progress.get(writer) if self.exists() else None
        return Progress(**committed) if committed else None

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether the writer has already committed this position or a later one."""
        committed = self.progress_of(progress.writer) if progress else None
        return committed is not None and committed.position >= progress.position

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (latest by default)."""
        metadata = self.describe(version)
        return self._scan(metadata, metadata.paths)

    def read_written(self, version: int | None = None) -> DataFrame:
        """Read only the rows written by one version, such as a single append."""
        metadata = self.describe(version)
        return self._scan(metadata, metadata.paths[-1:])

    def read_all_versions(self) -> DataFrame:
        """Read the rows of every version, each labelled with its `table_version`."""
        snapshots = (
            self.read(version).select(lit(version).alias("table_version"), "*")
            for version in range(self.describe().number + 1)
        )
        return union_all(snapshots)

    def read_unshared(self, old_version: int, new_version: int) -> list[DataFrame]:
        """Read two versions, skipping the files they share."""
        versions = self.describe(old_version), self.describe(new_version)
        file_sets = [self._files(metadata) for metadata in versions]
        shared_files = set.intersection(*file_sets)
        return [
            self._scan(
                metadata,
                _collapse_file_paths(metadata, file_set - shared_files, shared_files),
            )
            for metadata, file_set in zip(versions, file_sets)
        ]

    def differences(self, old_version: int, new_version: int) -> DataFrame:
        """Return the rows whose occurrence counts differ between two versions, with both counts."""
        return differences(*self.read_unshared(old_version, new_version))

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Create the table, or replace all its rows."""
        return self._commit(
            "overwrite", self._latest(), df.schema, df.write.parquet, progress
        )

    def overwrite_with_folder(self, staging_path: str, schema: StructType) -> int:
        """Overwrite the table by moving a staged Parquet directory into it."""

        def move_staged_files(target_path: str) -> None:
            files.move_into_place(self.spark, staging_path, target_path)

        return self._commit("overwrite", self._latest(), schema, move_staged_files)

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append rows, creating the table if needed. Column names and types must match."""
        latest = self._latest()
        if latest:
            df = _conform_to_schema(df, StructType.fromJson(latest.schema))
        return self._commit("append", latest, df.schema, df.write.parquet, progress)

    def update(
        self, condition: Column | str, assignments: mutations.Assignments
    ) -> int:
        """Apply `assignments` to the rows that match `condition`."""
        return self.rewrite(
            "update",
            affected=lambda df: df.filter(condition),
            change=lambda df: mutations.update_where(df, condition, assignments),
        )

    def delete(self, condition: Column | str) -> int:
        """Delete the rows that match `condition`."""
        return self.rewrite(
            "delete",
            affected=lambda df: df.filter(condition),
            change=lambda df: mutations.delete_where(df, condition),
        )

    def delete_matching(self, source_df: DataFrame, on: JoinKeys) -> int:
        """Delete the rows whose join key appears in `source_df`."""
        return self.rewrite(
            "delete",
            affected=lambda df: matching(df, source_df, on),
            change=lambda df: not_matching(df, source_df, on),
        )

    def merge(
        self,
        source_df: DataFrame,
        on: JoinKeys | Column,
        update: mutations.Assignments | None = None,
        insert: mutations.Assignments | None = None,
        progress: Progress | None = None,
        **options: Any,
    ) -> int:
        """Update matched rows and insert unmatched ones, passing `options` to `mutations.Merge`.

        An insert-only merge is committed as an append. `source_df` is evaluated several times,
        so materialize it first if it is expensive or non-deterministic.
        """
        plan = mutations.Merge(source_df, on, update, insert, **options)
        latest = self.describe()
        target_df = self._scan(latest, latest.paths)
        file_metadata = col("_metadata")
        location_cols = {
            _FILE_COL: file_metadata["file_path"],
            mutations.ROW_ID_COL: file_metadata["row_index"],
        }
        with spooled(
            plan.find_matches(target_df.withColumns(location_cols), [_FILE_COL])
        ) as matches_df:
            if update:
                apply_merge = partial(plan.apply, matches=matches_df)
                return self._rewrite_files(
                    "merge", latest, matches_df, apply_merge, progress
                )
            inserts_df = plan.rows_to_insert(target_df, matches_df)
            return self._commit(
                "append", latest, inserts_df.schema, inserts_df.write.parquet, progress
            )

    def restore(self, version: int) -> int:
        """Restore an earlier version as the latest without copying its data."""
        metadata = self.describe(version)
        empty_df = self._scan(metadata, [])
        return self._commit(
            "restore",
            self.describe(),
            empty_df.schema,
            empty_df.write.parquet,
            kept=metadata.paths,
        )

    def compact(
        self, sort_by: Sequence[str] = (), target_bytes: int = TARGET_FILE_BYTES
    ) -> int:
        """Compact files under half of `target_bytes` into files near the target size.

        Streaming readers are unaffected. With `sort_by`, the new files are range-partitioned
        on those columns, so filters can skip most files and changes rewrite only a few.
        """
        latest = self.describe()
        paths = [f"{self.path}/{path}" for path in latest.paths]
        files_df = self.spark.read.load(paths, "binaryFile")
        small_files_df = files_df.filter(
            col("length") < target_bytes // 2
        ).withColumnRenamed("path", _FILE_COL)
        num_partitions = max(
            round((small_files_df.agg(F.sum("length")).first()[0] or 0) / target_bytes),
            1,
        )

        def repartition(df: DataFrame) -> DataFrame:
            if sort_by:
                return df.repartitionByRange(
                    num_partitions, *sort_by
                ).sortWithinPartitions(*sort_by)
            return df.repartition(num_partitions)

        return self._rewrite_files("compact", latest, small_files_df, repartition)

    def rewrite(
        self,
        operation: str,
        affected: Callable[[DataFrame], DataFrame],
        change: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> int:
        """Apply `change` to the files containing rows selected by `affected`, and keep the rest.

        Finding those files reads only the columns that `affected` needs, so a small change to
        a large table costs one column-pruned scan and a few file rewrites.
        """
        latest = self.describe()
        target_df = self._scan(latest, latest.paths).withColumn(
            _FILE_COL, col("_metadata.file_path")
        )
        return self._rewrite_files(
            operation, latest, affected(target_df), change, progress
        )

    def _rewrite_files(
        self,
        operation: str,
        latest: VersionMetadata,
        affected: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> int:
        touched_files = {
            _to_relative_path(row[_FILE_COL])
            for row in affected.select(_FILE_COL).distinct().collect()
        }
        untouched_files = self._files(latest) - touched_files
        df = change(
            self._scan(
                latest, _collapse_file_paths(latest, touched_files, untouched_files)
            )
        )
        retained_paths = _collapse_file_paths(latest, untouched_files, touched_files)
        return self._commit(
            operation, latest, df.schema, df.write.parquet, progress, retained_paths
        )

    def _latest(self) -> VersionMetadata | None:
        return self.describe() if self.exists() else None

    def _scan(self, metadata: VersionMetadata, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata.schema))
        return reader.parquet(*[f"{self.path}/{path}" for path in paths])

    def _files(self, metadata: VersionMetadata) -> set[str]:
        return {
            _to_relative_path(path)
            for path in self._scan(metadata, metadata.paths).inputFiles()
        }

    def _commit(
        self,
        operation: str,
        previous: VersionMetadata | None,
        schema: StructType,
        write_rows: Callable[[str], None],
        progress: Progress | None = None,
        kept: Sequence[str] = (),
    ) -> int:
        if self.has_reached(progress):
            return self.progress_of(progress.writer).version
        version = previous.number + 1 if previous else 0
        progress_by_writer = dict(previous.progress) if previous else {}
        if progress:
            progress_by_writer[progress.writer] = asdict(
                replace(progress, version=version)
            )
        if previous and operation == "append":
            file_layout = (previous.base, previous.starting_paths, previous.appends + 1)
        else:
            base_version = previous.base if operation == "compact" else version
            file_layout = (base_version, [*kept, f"v{version}/rows"])
        now = datetime.now(timezone.utc).isoformat()
        metadata = VersionMetadata(
            version,
            operation,
            now,
            schema.jsonValue(),
            progress_by_writer,
            *file_layout,
        )
        with files.staging_folder(self.spark, self.path) as staging_path:
            write_rows(f"{staging_path}/{basename(metadata.paths[-1])}")
            files.write_json(
                self.spark, f"{staging_path}/version.json", asdict(metadata)
            )
            files.move_into_place(self.spark, staging_path, f"{self.path}/v{version}")
        self._known_versions, self._last_described = version + 1, metadata
        return version


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected_dtypes):
        raise SchemaMismatchError(
            f"the table has columns {expected_dtypes}, not {df.dtypes}"
        )
    return df.select(*schema.names)


def _to_relative_path(file_uri: str) -> str:
    return "/".join(file_uri.split("/")[-3:])


def _collapse_file_paths(
    metadata: VersionMetadata, included: set[str], excluded: set[str]
) -> list[str]:
    """List the `included` files, collapsed to their directory if it has no other files."""
    collapsible_paths = set(metadata.paths) - {dirname(path) for path in excluded}
    return sorted(
        {
            dirname(path) if dirname(path) in collapsible_paths else path
            for path in included
        }
    )
