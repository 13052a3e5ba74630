"""Plans for generating synthetic web orders, publishing to a topic, and reporting on delivery."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    get_json_object,
    json_object_keys,
)

from orderlake.functions.order_json import decode_orders
from orderlake.jobs import messaging
from orderlake.operators.joins import lookup
from orderlake.schemas import WEB_ORDER
from orderlake.sources.dataset import read_table, open_recorded_topic, stream_table
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.synthetic import generate_synthetic_orders
from orderlake.sources.topics import FolderTopic
from orderlake.streaming.orders import publish_synthetic_orders

REPLAY_START = datetime(2023, 2, 23, tzinfo=timezone.utc)
SMALL_MESSAGE_BYTES = 1000


def _message_string_columns() -> list[Column]:
    return [col(name).cast("string") for name in ("topic", "msg_key", "msg_value")]


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one deterministic synthetic web order per counter tick."""
    return generate_synthetic_orders(read_table(spark, data_dir, "counter_ticks"))


def stream_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one synthetic JSON order per counter stream tick and read the messages back."""
    lake = Lake.scratch(spark)
    topic = FolderTopic(spark, new_scratch_path(spark))
    ticks_df = stream_table(spark, data_dir, "counter_ticks")
    publish_synthetic_orders(
        ticks_df, topic, lake.bronze("delivery_reports"), lake.checkpoint("feed")
    ).catch_up()
    order_id = get_json_object("msg_value", "$.OrderID")
    return (
        topic.read().select(*_message_string_columns()).withColumn("order_id", order_id)
    )


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as JSON messages, and read them back with their fields decoded."""
    topic = FolderTopic(spark, new_scratch_path(spark))
    reports_table = Lake.scratch(spark).bronze("delivery_reports")
    messaging.send_orders(
        read_table(spark, data_dir, "order_outbox"), topic, reports_table
    )
    field_names = array_join(json_object_keys(col("msg_value").cast("string")), ",")
    return decode_orders(topic.read()).select(
        *_message_string_columns(), field_names.alias("field_names"), *WEB_ORDER.names
    )


def publish_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox twice, the second time with a size limit; return a receipt per send."""
    topic = FolderTopic(spark, new_scratch_path(spark))
    outbox_df = read_table(spark, data_dir, "order_outbox")
    run1_df, run2_df = (
        messaging.send_with_receipts(outbox_df, topic, max_bytes).selectExpr(
            f"{run_no} AS run_no", "*"
        )
        for run_no, max_bytes in ((1, None), (2, SMALL_MESSAGE_BYTES))
    )
    messages_by_order = decode_orders(topic.read(), []).groupBy("order_id")
    counts_df = messages_by_order.agg(count("*").alias("topic_copies"))
    return lookup(run1_df.unionByName(run2_df), counts_df, "order_id").fillna(
        {"topic_copies": 0}
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful and failed deliveries per topic partition."""
    return messaging.summarize_deliveries(
        read_table(spark, data_dir, "delivery_reports")
    )


DELIVERY_SUMMARY_SQL = """
SELECT topic, partition_no, count(*) - count(error_text) AS delivered, count(error_text) AS failed,
    min(msg_offset) FILTER (error_text IS NULL) AS first_offset,
    max(msg_offset) FILTER (error_text IS NULL) AS last_offset,
    first(error_text ORDER BY reported_at DESC, error_text DESC)
        FILTER (error_text IS NOT NULL) AS last_error
FROM delivery_reports GROUP BY ALL
"""


def topic_replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders topic from each partition's first offset at or after `REPLAY_START`."""
    return messaging.replay_messages_since(
        open_recorded_topic(spark, data_dir).read(), REPLAY_START
    )


REPLAYED_MESSAGES_SQL = f"""
SELECT DISTINCT partition_no, msg_offset, msg_time, msg_value
FROM topic_messages WHERE topic = 'ecommerce_orders'
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '{REPLAY_START}')
    OVER (PARTITION BY partition_no)
"""
