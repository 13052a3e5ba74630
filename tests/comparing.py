"""Helpers for comparing Spark results with DuckDB queries and hand-computed rows."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from orderlake.sources.dataset import TABLE_SCHEMAS


def query_duckdb(data_dir, sql) -> pa.Table:
    """Run a SQL query in DuckDB against the tables of a dataset."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted((tuple(row) for row in table), key=_sort_key)


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan, including AQE changes if it has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, query) -> int:
    """Count the rows read from files across all jobs of a finished streaming query."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _sort_key(row):
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
