"""Tables maintained by Spark streaming aggregations.

These jobs accept arbitrarily late messages, so they set no watermark and their state grows with
the number of orders; see `streaming.cutoff` for a bounded-state alternative. Each batch writes
only its changes, so read the tables with `current_rows`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, window

from orderlake.functions.order_json import decode_orders, order_value
from orderlake.functions.times import HOUR, period_start, get_time_bounds
from orderlake.jobs.gold import sales_measures
from orderlake.operators.joins import matching
from orderlake.operators.rows import max_row_per_key, top_n_per_key, drop_null_rows
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.scratch import spooled
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress, VersionedTable
from orderlake.streaming.copies import deduplicate_stream
from orderlake.streaming.job import StreamJob
from orderlake.streaming.orders import decode_placed_orders, sending


def order_states(topic: Topic, storage: VersionedTable, checkpoint: str) -> StreamJob:
    """Build a job that upserts each order's latest state and its first and last seen times."""
    state_cols = ["order_status", "customer_id", "price", "quantity"]
    messages_df = decode_orders(topic.subscribe(checkpoint), state_cols).select(
        "order_id", "msg_time", "partition_no", "msg_offset", *state_cols
    )
    latest_df = max_row_per_key(messages_df, ["order_id"], first_seen=F.min("msg_time"))
    states_df = latest_df.select(
        "order_id", *state_cols, "first_seen", col("msg_time").alias("last_seen")
    )
    upsert = KeyedTable(storage, ["order_id"]).upsert
    return StreamJob(states_df, upsert, checkpoint, [storage], "update")


def hourly_revenue(topic: Topic, storage: VersionedTable, checkpoint: str) -> StreamJob:
    """Build a job that aggregates new orders and revenue by UTC hour and category.

    Resent messages are deduplicated within each hour.
    """
    orders_df = decode_placed_orders(
        topic.subscribe(checkpoint), ["category", "price", "quantity"]
    ).select(
        period_start("msg_time", HOUR).alias("hour_start"),
        sending(),
        "category",
        order_value().alias("revenue"),
    )
    totals_table = KeyedTable(storage, ["hour_start", "category"])

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        with spooled(
            batch_df.groupBy(*totals_table.key).agg(*sales_measures())
        ) as increments_df:
            totals_table.upsert(
                _apply_increments(totals_table, increments_df), progress
            )

    deduplicated_df = deduplicate_stream(orders_df, ["hour_start", "sending"])
    return StreamJob(deduplicated_df, write_batch, checkpoint, [storage], "update")


def trending_products(
    topic: Topic,
    storage: VersionedTable,
    checkpoint: str,
    hours: int = 6,
    count: int = 5,
) -> StreamJob:
    """Build a job that ranks the top `count` products by distinct orders per sliding window.

    Windows span `hours` hours and slide hourly. Counts only increase, so a window's new top
    products must be among its previous top products or those updated by the batch. The table
    stores only `count` rows per window.
    """
    orders_df = drop_null_rows(
        decode_placed_orders(topic.subscribe(checkpoint), ["product_id"]), "product_id"
    )
    hourly_df = orders_df.select(
        period_start("msg_time", HOUR).alias("hour"), "product_id", "order_id"
    )
    window_start = window("hour", f"{hours} hours", "1 hour")["start"].alias(
        "window_start"
    )
    windowed_df = hourly_df.select(window_start, "product_id", "order_id")
    key_cols = ["window_start", "product_id"]
    counts_table = KeyedTable(
        VersionedTable(topic.spark, f"{checkpoint}/counts"), key_cols
    )

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        with spooled(
            batch_df.groupBy(*key_cols).agg(F.count("*").alias("order_count"))
        ) as increments_df:
            version = counts_table.upsert(
                _apply_increments(counts_table, increments_df), progress
            )
        candidates_df = counts_table.storage.read_written(version).select(
            *key_cols, "order_count"
        )
        if storage.exists():
            candidates_df = candidates_df.unionByName(storage.read().drop("rank_no"))
            candidates_df = candidates_df.groupBy(*key_cols).agg(
                F.max("order_count").alias("order_count")
            )
        ranked_df = top_n_per_key(
            candidates_df, key_cols[:1], [desc("order_count"), "product_id"], count
        )
        top_products_df = ranked_df.select(
            "window_start", "rank_no", "product_id", "order_count"
        )
        storage.overwrite(top_products_df, progress)

    deduplicated_df = deduplicate_stream(windowed_df, windowed_df.columns)
    return StreamJob(
        deduplicated_df,
        write_batch,
        checkpoint,
        [counts_table.storage, storage],
        "update",
    )


def _apply_increments(table: KeyedTable, increments_df: DataFrame) -> DataFrame:
    """Return updated totals for the keys in `increments_df`, scanning only their time range."""
    if not table.storage.exists():
        return increments_df
    existing_df = table.read(
        among=col(table.key[0]).between(*get_time_bounds(increments_df, table.key[0]))
    )
    combined_df = increments_df.unionByName(
        matching(existing_df, increments_df, table.key, nulls_match=True)
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.key
    ]
    return combined_df.groupBy(*table.key).agg(*sum_exprs)
