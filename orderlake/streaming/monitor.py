"""Consumer throughput and per-partition lag metrics."""

import json
import time
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, from_json, greatest, lit

from orderlake.functions.money import total
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress, VersionedTable
from orderlake.streaming.job import StreamJob


def with_lag_monitor(
    consumer: StreamJob, topic: Topic, metrics_table: VersionedTable
) -> StreamJob:
    """Wrap a raw-message consumer to append one row per batch and partition to `metrics_table`.

    Each row records the batch and cumulative message counts, the consumed offset, the last
    offset in `topic`, the `lag` between them, and the batch duration and throughput. `run_no`
    counts the query runs that processed a batch. Metrics resume from the stored values, so
    restarts neither reset nor double-count them. Lag is null until a partition has been read,
    and for messages without offsets.
    """

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        start_time = time.monotonic()
        consumer.write_batch(batch_df, progress)
        elapsed_seconds = time.monotonic() - start_time

        last_progress = metrics_table.progress_of(progress.writer)
        previous_df = (
            metrics_table.read_written(last_progress.version) if last_progress else None
        )
        previous_rows = [] if previous_df is None else previous_df.collect()
        known_offsets = {
            row.partition_no: row.end_offset + 1
            for row in previous_rows
            if row.end_offset
        }
        # Spark uses a separate job group for each query run, so the group ID identifies the run.
        run_id = topic.spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        run_no = max(
            (row.run_no + (row.run_id != run_id) for row in previous_rows), default=1
        )

        offsets_df = _compute_partition_offsets(
            batch_df, topic.next_offsets(known_offsets), previous_df
        )
        metrics_df = offsets_df.select(
            lit(run_id).cast("string").alias("run_id"),
            lit(run_no).alias("run_no"),
            lit(progress.position).cast("bigint").alias("batch_id"),
            "*",
            (col("end_offset") - col("consumed_offset")).alias("lag"),
            lit(elapsed_seconds).alias("batch_seconds"),
            (col("messages") / elapsed_seconds).alias("messages_per_second"),
            current_timestamp().alias("measured_at"),
        )
        metrics_table.append(metrics_df, progress)

    return replace(
        consumer, write_batch=write_batch, tables=[*consumer.tables, metrics_table]
    )


def _compute_partition_offsets(
    batch_df: DataFrame, next_offsets: Mapping[int, int], previous_df: DataFrame | None
) -> DataFrame:
    """Compute per-partition counts and offsets from the batch, end offsets and previous metrics."""
    end_offsets = [
        {"partition_no": partition, "end_offset": offset - 1}
        for partition, offset in next_offsets.items()
    ]
    end_offsets_col = from_json(
        lit(json.dumps(end_offsets)), "array<struct<partition_no int,end_offset long>>"
    )
    combined_df = batch_df.select(
        "partition_no",
        lit(1).alias("messages"),
        lit(1).alias("total_messages"),
        col("msg_offset").alias("consumed_offset"),
    ).unionByName(
        batch_df.sparkSession.tvf.inline(end_offsets_col), allowMissingColumns=True
    )
    if previous_df is not None:
        previous_totals_df = previous_df.select(
            "partition_no", "total_messages", "consumed_offset"
        )
        combined_df = combined_df.unionByName(
            previous_totals_df, allowMissingColumns=True
        )
    return combined_df.groupBy("partition_no").agg(
        total("messages").alias("messages"),
        total("total_messages").alias("total_messages"),
        F.max("consumed_offset").alias("consumed_offset"),
        greatest(F.max("end_offset"), F.max("consumed_offset")).alias("end_offset"),
    )
