"""Smoke test that a storage location supports every table write operation."""

from pyspark.sql import DataFrame

from orderlake.operators.mutations import assign_from_source
from orderlake.sources.versioned import VersionedTable

_IS_EVEN = "id % 2 = 0"


def run_lifecycle(
    path: str, first: DataFrame, replacement: DataFrame, merged: DataFrame
) -> VersionedTable:
    """Commit five versions of a table at `path` whose only column is `id`.

    Write `first`, overwrite it with `replacement`, increment even ids by 100, delete even ids,
    and upsert `merged`.
    """
    table = VersionedTable(first.sparkSession, path)
    table.overwrite(first)
    table.overwrite(replacement)
    table.update(_IS_EVEN, {"id": "id + 100"})
    table.delete(_IS_EVEN)
    assignments = assign_from_source(["id"], "new")
    table.merge(
        merged,
        "old.id = new.id",
        assignments,
        assignments,
        target_alias="old",
        source_alias="new",
    )
    return table
