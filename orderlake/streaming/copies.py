"""Stateless and stateful stream deduplication that handles arbitrarily late duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from orderlake.operators.joins import lookup
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import VersionedTable

MESSAGE_IDENTITY = ("partition_no", "msg_offset", "msg_time")


def filter_new_rows(
    batch_df: DataFrame,
    table: VersionedTable,
    offset_col: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Deduplicate a batch and drop rows whose partition and offset already exist in `table`.

    This needs no streaming state. `offset_col` can be any increasing integer column; only files
    that overlap the batch's offset range in some partition are read. Rows with a null offset
    are never treated as duplicates.
    """
    null_offset_id = when(isnull(offset_col), monotonically_increasing_id())
    deduplicated_df = (
        batch_df.withColumn("_own_row", null_offset_id).distinct().drop("_own_row")
    )
    if not table.exists():
        return deduplicated_df
    join_keys, partition_expr = (
        ([partition_col, offset_col], partition_col)
        if partition_col
        else ([offset_col], "0")
    )
    offsets_df = batch_df.selectExpr(f"{partition_expr} AS lane", offset_col).dropna()
    bounds_df = offsets_df.groupBy("lane").agg(F.min(offset_col), F.max(offset_col))
    range_predicates = [
        f"{partition_expr} = {partition} AND {offset_col} >= {low} AND {offset_col} <= {high}"
        for partition, low, high in bounds_df.collect()
    ]
    existing_keys_df = (
        table.read().filter(" OR ".join(range_predicates) or "false").select(*join_keys)
    )
    return lookup(deduplicated_df, existing_keys_df, join_keys, "left_anti")


def drop_redelivered_messages(
    messages_df: DataFrame, topic: Topic, table: VersionedTable
) -> DataFrame:
    """Drop redelivered messages from a batch if `topic` can repeat offsets."""
    if not topic.may_repeat_offsets:
        return messages_df
    return filter_new_rows(messages_df, table, "msg_offset", "partition_no")


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, from the first batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task. An aggregation
    combines them map-side, and its state stores each key once with its first batch's timestamp.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    first_seen_df = timestamped_df.groupBy(*key_cols).agg(
        F.min(struct("_batch_time", *value_cols)).alias("_first")
    )
    new_df = first_seen_df.filter(col("_first._batch_time") == current_timestamp())
    return new_df.select(*key_cols, "_first.*").select(*stream_df.columns)
