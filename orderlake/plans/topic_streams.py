"""Streaming plans for the orders topic, which read the recorded message log in place."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from orderlake.plans import shared_sql as sql
from orderlake.schemas import PROCESSED_TOPIC
from orderlake.sources.dataset import open_recorded_topic
from orderlake.sources.keyed import current_rows
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.topics import FolderTopic, Topic
from orderlake.sources.versioned import VersionedTable
from orderlake.streaming import aggregates, orders, timelines
from orderlake.streaming.cutoff import HourlyCutoff
from orderlake.streaming.job import StreamJob
from orderlake.streaming.live_lake import LiveLake
from orderlake.streaming.monitor import with_lag_monitor
from orderlake.streaming.tables import append_rows

_PLACED_ORDERS = f"(SELECT * FROM {sql.ORDER_MESSAGES} WHERE order_status = 'Pending')"
_HOUR_NUMBER = "floor(epoch_us(msg_time) / 3600000000)"


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[Topic, VersionedTable, str], StreamJob],
) -> DataFrame:
    table = VersionedTable(spark, new_scratch_path(spark))
    job_factory(
        open_recorded_topic(spark, data_dir), table, new_scratch_path(spark)
    ).catch_up()
    return current_rows(table)


def stream_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the orders topic from the earliest offset and return the raw messages."""
    lake = Lake.scratch(spark)
    sink_table = lake.bronze("messages")
    checkpoint = lake.checkpoint("subscribe")
    messages_stream = open_recorded_topic(spark, data_dir).subscribe(checkpoint)
    append_rows(messages_stream, sink_table, checkpoint).catch_up()
    return sink_table.read()


TOPIC_MESSAGES_SQL = "SELECT * FROM topic_messages WHERE topic = 'ecommerce_orders'"


def stream_order_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's order messages and append each to a table exactly once."""
    return _run_stream_to_table(spark, data_dir, orders.consume_orders)


DECODED_ORDERS_SQL = f"SELECT * EXCLUDE (msg_value) FROM {sql.ORDER_MESSAGES}"


def stream_processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid orders with their totals to the processed topic and read them back."""
    processed_topic = FolderTopic(spark, new_scratch_path(spark), PROCESSED_TOPIC)
    orders.relay_orders(
        open_recorded_topic(spark, data_dir), processed_topic, new_scratch_path(spark)
    ).catch_up()
    payload = col("msg_value").cast("string")
    fields = from_json(payload, "OrderID string, Status string, Total double").alias(
        "fields"
    )
    published_df = (
        processed_topic.read().select("topic", fields).select("topic", "fields.*")
    )
    return published_df.toDF("topic", "order_id", "order_status", "total")


ORDER_TOTALS_RELAYED_SQL = f"""
SELECT '{PROCESSED_TOPIC}' AS topic, order_id, order_status, price * quantity AS total
FROM {sql.ORDER_MESSAGES}
"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route malformed order messages to a dead-letter table with the failure reason."""
    quarantined_df = _run_stream_to_table(spark, data_dir, orders.quarantine_faulty)
    return quarantined_df.select("partition_no", "msg_offset", "reason", "msg_value")


MALFORMED_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        ELSE 'no_order_id' END AS reason,
    msg_value
FROM {sql.MESSAGES} WHERE json_type(body, '$.OrderID') IS DISTINCT FROM 'VARCHAR'
"""


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order events, keeping the timestamp of the first copy consumed."""
    return _run_stream_to_table(spark, data_dir, orders.store_sendings)


def stream_order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each web order's latest state. Late messages never overwrite newer state."""
    return _run_stream_to_table(spark, data_dir, aggregates.order_states)


ORDER_STATES_SQL = f"""
SELECT order_id, order_status, customer_id, price, quantity,
    min(msg_time) OVER (PARTITION BY order_id) AS first_seen, msg_time AS last_seen
FROM {sql.ORDER_MESSAGES} QUALIFY {sql.IS_LATEST_MESSAGE}
"""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of new order counts and revenue per hour and category."""
    return _run_stream_to_table(spark, data_dir, aggregates.hourly_revenue)


HOURLY_REVENUE_SQL = f"""
SELECT hour_start, category, count(*) AS order_count, coalesce(sum(price * quantity), 0) AS revenue
FROM (SELECT DISTINCT to_timestamp({_HOUR_NUMBER} * 3600) AS hour_start,
    msg_value, category, price, quantity FROM {_PLACED_ORDERS})
GROUP BY ALL
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the top five products by order count in sliding six-hour windows."""
    return _run_stream_to_table(spark, data_dir, aggregates.trending_products)


TRENDING_PRODUCTS_SQL = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY order_count DESC, product_id))::INTEGER
        AS rank_no,
    product_id, order_count
FROM (
    SELECT to_timestamp(({_HOUR_NUMBER} - hours_back) * 3600) AS window_start,
        product_id, count(DISTINCT order_id) AS order_count
    FROM (SELECT *, unnest(range(6)) AS hours_back FROM {_PLACED_ORDERS})
    WHERE product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders using a 30-minute inactivity gap."""
    return _run_stream_to_table(spark, data_dir, timelines.customer_sessions)


CUSTOMER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(msg_time) - epoch_us(lag(msg_time)
        OVER (PARTITION BY customer_id ORDER BY msg_time)) > 30 * 60 * 1000000 AS after_pause
    FROM {_PLACED_ORDERS} WHERE customer_id IS NOT NULL)
SELECT customer_id, min(msg_time) AS session_start, max(msg_time) AS session_end,
    count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (after_pause)
    OVER (PARTITION BY customer_id ORDER BY msg_time) AS session_no FROM marked)
GROUP BY customer_id, session_no
"""


def stream_shipping_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track placed orders against a 48-hour shipping SLA as on time, overdue or waiting."""
    return _run_stream_to_table(spark, data_dir, timelines.shipping_deadlines)


SHIPPING_OUTCOMES_SQL = f"""
WITH messages AS {sql.ORDER_MESSAGES},
placed AS (
    SELECT order_id, min(msg_time) AS placed_at, min(msg_time) + INTERVAL 48 HOURS AS deadline
    FROM messages WHERE order_status = 'Pending' GROUP BY order_id)
SELECT placed.order_id, placed_at, min(msg_time) AS shipped_at,
    CASE WHEN min(msg_time) IS NOT NULL THEN 'on_time'
        WHEN (SELECT max(msg_time) FROM messages) > deadline THEN 'overdue'
        ELSE 'waiting' END AS outcome
FROM placed LEFT JOIN messages ON placed.order_id = messages.order_id
    AND order_status = 'Shipped' AND msg_time BETWEEN placed_at AND deadline
GROUP BY placed.order_id, placed_at, deadline
"""


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly order totals after six hours of allowed lateness, and report late data."""
    hourly_cutoff = HourlyCutoff(Lake.scratch(spark), lateness=timedelta(hours=6))
    hourly_cutoff.job(
        open_recorded_topic(spark, data_dir), new_scratch_path(spark)
    ).catch_up()
    return hourly_cutoff.report()


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record consumer throughput and lag per batch and partition while processing the backlog."""
    lake = Lake.scratch(spark)
    topic = open_recorded_topic(spark, data_dir)
    metrics_table = lake.gold("consumer_lag")
    consumer = orders.consume_orders(
        topic, lake.bronze("web_orders"), lake.checkpoint("consume")
    )
    with_lag_monitor(consumer, topic, metrics_table).catch_up()
    return metrics_table.read().drop("run_id", "measured_at")


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through Bronze and Silver to Gold revenue by day, marketplace and status."""
    pipeline = LiveLake(open_recorded_topic(spark, data_dir), Lake.scratch(spark))
    pipeline.catch_up()
    return pipeline.gold.read()


WEB_REVENUE_SQL = f"""
SELECT first_day, websites, order_status, count(*) AS order_count,
    coalesce(sum(price * quantity), 0) AS revenue
FROM (
    SELECT *, (min(msg_time) OVER (PARTITION BY order_id) AT TIME ZONE 'UTC')::DATE AS first_day
    FROM {sql.ORDER_MESSAGES} QUALIFY {sql.IS_LATEST_MESSAGE})
GROUP BY ALL
"""
