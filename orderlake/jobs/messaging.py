"""Publish orders to a topic, report on their delivery, and replay a topic."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from orderlake.functions.order_json import encode_order
from orderlake.operators.blocks import with_running_total
from orderlake.operators.joins import lookup
from orderlake.schemas import DELIVERY_REPORTS
from orderlake.sources.scratch import materialize
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress, VersionedTable


def send_orders(
    orders: DataFrame,
    topic: Topic,
    reports: VersionedTable,
    progress: Progress | None = None,
) -> None:
    """Publish each web order as one JSON message and append its delivery report to `reports`.

    If publishing fails, the error is recorded in `reports` and re-raised.
    """
    try:
        delivered = topic.publish(orders.select(encode_order()), progress)
    except Exception as error:
        failure = (datetime.now(timezone.utc), topic.name, None, None, str(error))
        reports.append(topic.spark.createDataFrame([failure], DELIVERY_REPORTS))
        raise
    confirmations = delivered.withColumns(
        {"reported_at": current_timestamp(), "error_text": lit(None).cast("string")}
    )
    reports.append(confirmations.select(*DELIVERY_REPORTS.names), progress)


def send_with_receipts(
    orders: DataFrame, topic: Topic, max_bytes: int | None = None
) -> DataFrame:
    """Publish each web order as one JSON message and return a receipt for every send.

    `copy_no` numbers the sends within each order. `outcome` is "delivered" only if that specific
    send is found in the topic; otherwise it is "failed" and `error_text` is set. Messages larger
    than `max_bytes` are skipped without blocking the others.
    """
    payloads = orders.select(
        "order_id", encode_order(), monotonically_increasing_id().alias("row")
    )
    messages = materialize(
        with_running_total(payloads, ["order_id", "row"], lit(1), "send_no")
    )
    too_large = (
        lit(False) if max_bytes is None else octet_length("msg_value") > max_bytes
    )
    delivered = topic.publish(messages.filter(~too_large))

    first_sends = messages.groupBy("order_id").agg(F.min("send_no").alias("first"))
    numbered = lookup(messages, first_sends, "order_id", nulls_match=True)
    receipts = numbered.join(delivered, "send_no", "left")
    error = when(too_large, f"larger than {max_bytes} bytes").otherwise(
        "not found in the topic"
    )
    is_failed = isnull("topic")
    return receipts.select(
        "order_id",
        (col("send_no") - col("first") + 1).alias("copy_no"),
        lit(topic.name).alias("topic"),
        "msg_value",
        when(is_failed, "failed").otherwise("delivered").alias("outcome"),
        "partition_no",
        when(is_failed, error).alias("error_text"),
    )


def summarize_deliveries(reports: DataFrame) -> DataFrame:
    """Aggregate delivery reports by topic and partition: counts, offset range and last error."""
    is_failed = col("error_text").isNotNull()
    delivered_offset = when(~is_failed, col("msg_offset"))
    last_failure = F.max(when(is_failed, struct("reported_at", "error_text")))
    return reports.groupBy("topic", "partition_no").agg(
        count_if(~is_failed).alias("delivered"),
        count_if(is_failed).alias("failed"),
        F.min(delivered_offset).alias("first_offset"),
        F.max(delivered_offset).alias("last_offset"),
        last_failure["error_text"].alias("last_error"),
    )


def replay_messages_since(messages: DataFrame, since: datetime) -> DataFrame:
    """Replay one topic like a consumer that seeks to a timestamp.

    Each partition starts at its lowest offset with a timestamp at or after `since`. Every message
    from that offset on is returned once, including late arrivals with older timestamps.
    """
    recent = messages.filter(col("msg_time") >= since)
    start_offsets = materialize(
        recent.groupBy("partition_no").agg(F.min("msg_offset").alias("start"))
    )
    return (
        lookup(messages, start_offsets, "partition_no", "inner")
        .filter(col("msg_offset") >= col("start"))
        .select("partition_no", "msg_offset", "msg_time", "msg_value")
        .distinct()
    )
