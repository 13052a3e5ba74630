"""Ordered per-key operations that avoid sorting all of a key's rows in one task.

The ordering column is split into consecutive ranges of roughly equal size, called blocks. Window
functions run within each block, and combining the results takes only a row or two per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from orderlake.operators.joins import lookup
from orderlake.operators.sizing import sample_column
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

BLOCK_COL = "_block"
BLOCKS_PER_PARTITION = 4

_SAMPLES_PER_BLOCK = 100
_TASK_ID_SHIFT = 33


def with_quantile_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add a block ID by bucketing the non-null numeric `order_col` at its quantiles."""
    num_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    quantiles = sample_column(
        df, order_col, _SAMPLES_PER_BLOCK * num_blocks
    ).approxQuantile(order_col, probabilities, 0.1 / num_blocks)
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=BLOCK_COL
    ).transform(df)
    return bucketed.withColumn(BLOCK_COL, col(BLOCK_COL).cast("int"))


def with_preceding_max(
    df: DataFrame, key_cols: Sequence[str], order_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add each column's maximum over the key's preceding rows, or null for the key's first row.

    `columns` maps output names to input columns. `df` must have a `BLOCK_COL` column, and
    `order_col` must be unique within each key.
    """

    def preceding_window(partition_cols: Sequence[str], sort_col: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = [*key_cols, BLOCK_COL]
    block_max = df.groupBy(*block_key).agg(
        *[F.max(in_col).alias(out_col) for out_col, in_col in columns.items()]
    )
    preceding_max = block_max.withColumns(
        {
            out_col: F.max(out_col).over(preceding_window(key_cols, BLOCK_COL))
            for out_col in columns
        }
    )
    return lookup(df, preceding_max, block_key, nulls_match=True).withColumns(
        {
            out_col: greatest(
                col(out_col), F.max(in_col).over(preceding_window(block_key, order_col))
            )
            for out_col, in_col in columns.items()
        }
    )


def find_consecutive_runs(
    df: DataFrame, key_col: str, order_col: str, state: Column, time_col: str
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same `state` struct.

    Each run has its key, `state`, `first` order value, `length`, start time (`started`) and the
    next run's start time (`ended`). `df` must have a `BLOCK_COL` column and non-null times, and
    `order_col` must be unique within each key.
    """
    events = df.select(key_col, BLOCK_COL, order_col, state, time_col)
    events = events.toDF("key", BLOCK_COL, "order", "state", "started")
    block_window = Window.partitionBy("key", BLOCK_COL).orderBy("order")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = events.withColumns(
        {
            "place": row_number().over(block_window),
            "block_size": count("*").over(full_block_window),
            "repeats": col("state").eqNullSafe(lag("state").over(block_window)),
        }
    ).filter(~col("repeats"))
    next_position = lead("place").over(block_window)
    partial_runs = run_starts.withColumns(
        {
            "length": coalesce(next_position, col("block_size") + 1) - col("place"),
            "ended": lead("started").over(block_window),
            # Only a block's first and last runs can span blocks, so they share a null `lane`.
            "lane": when(
                (col("place") > 1) & next_position.isNotNull(), col(BLOCK_COL)
            ),
        }
    )
    merge_window = Window.partitionBy("key", "lane").orderBy("order")
    is_continuation = (col("place") == 1) & col("state").eqNullSafe(
        lag("state").over(merge_window)
    )
    labelled_runs = partial_runs.withColumns(
        {
            "first": when(~is_continuation, col("order")),
            "ended": coalesce("ended", lead("started").over(merge_window)),
        }
    ).withColumn("first", F.max("first").over(merge_window))
    return (
        labelled_runs.groupBy("key", "lane", "first", "state")
        .agg(
            F.sum("length").alias("length"),
            min_by("started", "order").alias("started"),
            max_by("ended", "order").alias("ended"),
        )
        .drop("lane")
        .withColumnRenamed("key", key_col)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the global cumulative sum of a non-null `value`. A value of 1 gives row numbers.

    Each partition of a distributed sort is a block, so the global window has one row per partition.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    blocks = materialize(sorted_df).withColumn(
        BLOCK_COL, shiftright("_place", _TASK_ID_SHIFT)
    )
    block_totals = blocks.groupBy(BLOCK_COL).agg(F.sum(value).alias("own"))
    block_offset = F.sum("own").over(Window.orderBy(BLOCK_COL)) - col("own")
    block_running_total = F.sum(value).over(
        Window.partitionBy(BLOCK_COL).orderBy("_place")
    )
    with_offsets = lookup(
        blocks,
        block_totals.select(BLOCK_COL, block_offset.alias(output_col)),
        BLOCK_COL,
    )
    return with_offsets.withColumn(
        output_col, col(output_col) + block_running_total
    ).drop(BLOCK_COL, "_place")
