"""Sampling and partition sizing helpers. They affect how work is split, but never the results."""

import math

from pyspark.sql import DataFrame

from orderlake.session import get_shuffle_partitions

# Small enough for a task's rows to fit in memory through chained aggregations and sorts.
ROWS_PER_TASK = 250_000


def sample_column(df: DataFrame, column: str, size: int) -> DataFrame:
    """Randomly sample about `size` values of a column to estimate its distribution."""
    fraction = min(1.0, size / max(df.count(), 1))
    return df.select(column).sample(fraction=fraction, seed=0)


def tasks_for(df: DataFrame, count: int | None = None) -> int | None:
    """Return the number of shuffle tasks for `df`, or for `count` rows derived from it.

    Spark sizes shuffles by a fixed partition count and compressed bytes, so its tasks grow with
    the input. Returns None if tasks are small enough even with just one per core.
    """
    spark = df.sparkSession
    required_tasks = math.ceil((df.count() if count is None else count) / ROWS_PER_TASK)
    shuffle_partitions = get_shuffle_partitions(spark)
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(required_tasks, shuffle_partitions)


def repartition_by_key(df: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Repartition by `key` into `tasks` partitions, or let Spark choose if `tasks` is None."""
    return df.repartition(tasks, *key) if tasks else df.repartition(*key)
