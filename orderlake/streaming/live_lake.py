"""Streaming pipeline from the orders topic to Bronze messages, Silver orders and Gold revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from orderlake.functions.order_json import decode_orders, order_value
from orderlake.functions.times import DAY, to_micros, micros_to_timestamp, to_utc_date
from orderlake.jobs.gold import sales_measures
from orderlake.operators.rows import max_row_per_key
from orderlake.schemas import ENVELOPE
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import spooled
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress
from orderlake.streaming.copies import drop_redelivered_messages
from orderlake.streaming.job import StreamJob
from orderlake.streaming.orders import find_malformed_messages
from orderlake.streaming.tables import read_table_stream

GROUP = ("first_day", "websites", "order_status")


class LiveLake:
    """Two streaming jobs, either of which can safely stop between any two writes.

    The first writes each message to Bronze once and quarantines malformed ones. The second
    streams from Bronze, upserts each order's latest state into Silver, and recomputes the Gold
    aggregates for every day on which a changed order may have been counted.
    """

    def __init__(self, topic: Topic, lake: Lake):
        self.bronze = lake.bronze("messages")
        self.unreadable = lake.quarantine("messages")
        self.silver = KeyedTable(lake.silver("web_orders"), ["order_id"])
        self.gold = KeyedTable(lake.gold("web_revenue"), GROUP)
        self._topic = topic
        if not self.bronze.exists():
            self.bronze.overwrite(lake.spark.read.schema(ENVELOPE).parquet())

        ingest_checkpoint = lake.checkpoint("topic_to_bronze")
        refine_checkpoint = lake.checkpoint("bronze_to_gold")
        raw_tables = [self.bronze, self.unreadable]
        refined_tables = [self.silver.storage, self.gold.storage]
        orders_df = _get_latest_order_states(
            read_table_stream(self.bronze, refine_checkpoint)
        )
        self._ingest = StreamJob(
            topic.subscribe(ingest_checkpoint),
            self._write_bronze,
            ingest_checkpoint,
            raw_tables,
        )
        self._refine = StreamJob(
            orders_df,
            self._write_silver_and_gold,
            refine_checkpoint,
            refined_tables,
            "update",
        )

    def catch_up(self) -> None:
        """Process all available messages in the topic through to Gold."""
        self._ingest.catch_up()
        self._refine.catch_up()

    def run(self, seconds: float | None = None) -> None:
        """Run both streams for `seconds`, or until Ctrl-C, SIGTERM or a failure in either."""
        refine_query = self._refine.start()
        try:
            self._ingest.run(seconds, until=lambda: not refine_query.isActive)
            if error := refine_query.exception():
                raise error
            self._refine.stop(refine_query)
        finally:
            refine_query.stop()

    def _write_bronze(self, messages_df: DataFrame, progress: Progress) -> None:
        version = self.bronze.append(
            drop_redelivered_messages(messages_df, self._topic, self.bronze), progress
        )
        self.unreadable.append(
            find_malformed_messages(self.bronze.read_written(version)), progress
        )

    def _write_silver_and_gold(self, updates_df: DataFrame, progress: Progress) -> None:
        with spooled(updates_df) as orders_df:
            self.silver.upsert(orders_df, progress)
            min_epoch_day = orders_df.select(unix_date(F.min("first_day"))).first()[0]
        # A late message can only move an order to an earlier day, so no day before this changed.
        is_affected = col("first_day") >= date_from_unix_date(
            lit(min_epoch_day).cast("int")
        )
        is_recent = col("last_seen") >= micros_to_timestamp(
            min_epoch_day and min_epoch_day * to_micros(DAY)
        )
        affected_df = self.silver.read(among=is_recent).filter(is_affected)
        totals_df = (
            affected_df.groupBy(*GROUP)
            .agg(*sales_measures())
            .withColumn("former", lit(False))
        )
        if self.gold.storage.exists():
            previous_df = self.gold.read(among=is_affected).withColumn(
                "former", lit(True)
            )
            totals_df = totals_df.unionByName(previous_df)
        self.gold.upsert(totals_df, progress, delete_flag="former")


def _get_latest_order_states(messages_df: DataFrame) -> DataFrame:
    decoded_df = decode_orders(
        messages_df, ["websites", "order_status", "price", "quantity"]
    )
    sort_cols = ["msg_time", "partition_no", "msg_offset"]
    state_cols = ["websites", "order_status"]
    orders_df = decoded_df.select(
        "order_id", *sort_cols, *state_cols, order_value().alias("revenue")
    )
    latest_df = max_row_per_key(
        orders_df, ["order_id"], first_day=F.min(to_utc_date("msg_time"))
    )
    last_seen = col("msg_time").alias("last_seen")
    return latest_df.select("order_id", "first_day", *state_cols, "revenue", last_seen)
