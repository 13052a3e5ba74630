"""Streaming producers and consumers for the orders topic. Malformed messages never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex, when

from orderlake.functions.money import is_finite
from orderlake.functions.order_json import (
    decode_orders,
    encode_order,
    message_error_reason,
    order_value,
)
from orderlake.jobs.messaging import send_orders
from orderlake.operators.rows import with_pushdown_barrier, drop_null_rows
from orderlake.sources.scratch import spooled
from orderlake.sources.synthetic import DEFAULT_SEED, generate_synthetic_orders
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress, VersionedTable
from orderlake.streaming.copies import (
    MESSAGE_IDENTITY,
    deduplicate_stream,
    drop_redelivered_messages,
)
from orderlake.streaming.job import StreamJob


def sending() -> Column:
    """Return the SHA-256 digest of the message payload, for use as a deduplication key."""
    return unhex(sha2("msg_value", 256)).alias("sending")


def decode_placed_orders(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode `columns` from the messages for newly placed orders (Status is Pending)."""
    orders = decode_orders(messages, ["order_status", *columns])
    return orders.filter(col("order_status") == "Pending")


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be decoded as orders, with a `reason` column."""
    with_reason = with_pushdown_barrier(
        messages, "reason", message_error_reason(col("msg_value"))
    )
    return drop_null_rows(with_reason, "reason")


def publish_synthetic_orders(
    ticks: DataFrame,
    topic: Topic,
    reports: VersionedTable,
    checkpoint: str,
    seed: int = DEFAULT_SEED,
) -> StreamJob:
    """Publish one synthetic order per tick and record its position or error in `reports`."""

    def write_batch(orders: DataFrame, progress: Progress) -> None:
        send_orders(orders, topic, reports, progress)

    return StreamJob(
        generate_synthetic_orders(ticks, seed), write_batch, checkpoint, [reports]
    )


def consume_orders(topic: Topic, table: VersionedTable, checkpoint: str) -> StreamJob:
    """Append each order message exactly once, with its position, timestamp and 14 order fields."""

    def write_batch(messages: DataFrame, progress: Progress) -> None:
        table.append(
            decode_orders(drop_redelivered_messages(messages, topic, table)).drop(
                "msg_value"
            ),
            progress,
        )

    return StreamJob(
        _subscribe_message_values(topic, checkpoint), write_batch, checkpoint, [table]
    )


def relay_orders(source: Topic, destination: Topic, checkpoint: str) -> StreamJob:
    """Decode each order message, add its Total and republish it to another topic."""
    relayed = VersionedTable(source.spark, f"{checkpoint}/relayed")
    total = when(is_finite(order_value()), order_value())

    def write_batch(messages: DataFrame, progress: Progress) -> None:
        orders = decode_orders(drop_redelivered_messages(messages, source, relayed))
        destination.publish(orders.select(encode_order(Total=total)), progress)
        if source.may_repeat_offsets:
            relayed.append(messages.select(*MESSAGE_IDENTITY).distinct(), progress)

    return StreamJob(
        _subscribe_message_values(source, checkpoint),
        write_batch,
        checkpoint,
        [relayed],
    )


def quarantine_faulty(
    topic: Topic, table: VersionedTable, checkpoint: str
) -> StreamJob:
    """Append each malformed message exactly once, with its raw payload and error `reason`."""

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        with spooled(batch) as malformed:
            table.append(drop_redelivered_messages(malformed, topic, table), progress)

    return StreamJob(
        find_malformed_messages(_subscribe_message_values(topic, checkpoint)),
        write_batch,
        checkpoint,
        [table],
    )


def store_sendings(topic: Topic, table: VersionedTable, checkpoint: str) -> StreamJob:
    """Append order messages deduplicated by payload, regardless of offset and timestamp."""
    columns = ["order_status", "customer_id", "price"]
    orders = decode_orders(topic.subscribe(checkpoint), columns)
    hashed_orders = orders.select(sending(), "order_id", *columns, "msg_time")
    deduplicated = deduplicate_stream(hashed_orders, ["sending"]).drop("sending")
    return StreamJob(deduplicated, table.append, checkpoint, [table], "update")


def _subscribe_message_values(topic: Topic, checkpoint: str) -> DataFrame:
    return topic.subscribe(checkpoint).select(*MESSAGE_IDENTITY, "msg_value")
