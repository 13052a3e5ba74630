"""Tests for topics. Kafka tests use a fake connector, broker address and messages."""

import json
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, raise_error
from pyspark.sql.streaming import DataStreamReader

from orderlake import open_topic
from orderlake.jobs.messaging import summarize_deliveries, send_orders
from orderlake.plans import publishing
from orderlake.schemas import ENVELOPE, JSON_FIELD_NAMES, WEB_ORDER
from orderlake.sources.dataset import read_table
from orderlake.sources.synthetic import generate_synthetic_orders
from orderlake.sources.topics import UnconfirmedSendError
from orderlake.sources.versioned import Progress
from orderlake.streaming.tables import append_rows
from tests.comparing import assert_rows_equal
from tests.datasets import START, append_parquet_file, message

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int, headers array<struct<key string, value binary>>"
)


@pytest.fixture
def topic(spark, tmp_path):
    return open_topic(spark, str(tmp_path / "log"))


@pytest.fixture
def orders(spark):
    return generate_synthetic_orders(
        spark.range(6).toDF("tick_value")
    ).repartitionByRange(2, "tick_value")


@pytest.fixture
def connector(monkeypatch, rows):
    """Mock Spark's Kafka connector, recording all `options` and dropping values in `lost`."""
    other_producer_headers = [{"key": "send", "value": b"another sender:0"}]
    kafka = SimpleNamespace(
        options=[], lost=[], held=[(b"a", None), (b"b", other_producer_headers)]
    )

    def load(reader):
        records = enumerate(kafka.held, 8)
        messages = [
            (None, value, "t", 3, offset, START, 0, headers)
            for offset, (value, headers) in records
        ]
        return rows(KAFKA_SCHEMA, *messages)

    def save(writer):
        sent_rows = writer._df.toArrow().to_pylist()
        kafka.held += [
            tuple(row.values()) for row in sent_rows if row["value"] not in kafka.lost
        ]

    def record_options(builder, **options):
        kafka.options.append(options)
        return builder

    def start_offset_query(**_):
        progress = json.dumps(
            {"sources": [{"latestOffset": {"t": {"3": 8 + len(kafka.held)}}}]}
        )
        last_progress = SimpleNamespace(json=progress)
        return SimpleNamespace(
            awaitTermination=lambda: None, lastProgress=last_progress
        )

    stream_writer = SimpleNamespace(
        trigger=lambda **_: SimpleNamespace(start=start_offset_query)
    )
    for builder in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(builder, "options", record_options)
    monkeypatch.setattr(DataFrameReader, "load", load)
    monkeypatch.setattr(DataStreamReader, "load", load)
    monkeypatch.setattr(DataFrameWriter, "save", save)
    monkeypatch.setattr(type(load(None)), "writeStream", stream_writer)
    return kafka


def test_outbox_round_trips_through_topic(spark, medium_dir, empty_dir):
    published_df = publishing.publish_orders(spark, medium_dir)
    assert_rows_equal(
        published_df.select(*WEB_ORDER.names),
        read_table(spark, medium_dir, "order_outbox"),
    )
    envelopes = published_df.select("topic", "msg_key", "field_names").distinct()
    assert_rows_equal(
        envelopes, [("ecommerce_orders", None, ",".join(JSON_FIELD_NAMES.values()))]
    )
    assert publishing.publish_orders(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tasks", [1, 4])
def test_replayed_batch_is_published_and_reported_once(topic, orders, table, tasks):
    for batch_id in (0, 1, 1):
        send_orders(
            orders.repartition(tasks), topic, table, Progress("sender", batch_id)
        )
    assert topic.read().count() == 12
    summary = summarize_deliveries(table.read()).select(
        "partition_no", "delivered", "failed"
    )
    assert_rows_equal(summary, [(None, 12, 0)])


def test_each_send_produces_one_receipt(spark, medium_dir, empty_dir):
    receipts = publishing.publish_receipts(spark, medium_dir).collect()
    outbox = read_table(spark, medium_dir, "order_outbox")
    outbox_counts = Counter(row.order_id for row in outbox.collect())
    expected_sends = [
        (run, id_, n + 1)
        for run in (1, 2)
        for id_ in outbox_counts
        for n in range(outbox_counts[id_])
    ]
    assert_rows_equal([receipt[:3] for receipt in receipts], expected_sends)
    delivered_counts = Counter(
        receipt.order_id for receipt in receipts if receipt.outcome == "delivered"
    )
    assert outbox_counts.total() < delivered_counts.total() < len(expected_sends)
    for receipt in receipts:
        is_oversized = receipt.run_no == 2 and len(receipt.msg_value.encode()) > 1000
        assert (receipt.outcome == "failed") == bool(receipt.error_text) == is_oversized
        assert receipt.topic_copies == delivered_counts[receipt.order_id]
    assert publishing.publish_receipts(spark, empty_dir).isEmpty()


def test_failed_send_is_reported_and_raised(topic, orders, table):
    failing_df = orders.withColumn("brand", raise_error("line is down").cast("string"))
    with pytest.raises(Exception, match="line is down"):
        send_orders(failing_df, topic, table)
    (summary,) = summarize_deliveries(table.read()).collect()
    assert (summary.delivered, summary.failed) == (0, 1)
    assert "line is down" in summary.last_error
    assert topic.read().isEmpty()


def test_start_from_latest_skips_old_messages_across_restarts(
    spark, topic, table, checkpoint
):
    def create_consumer():
        topic_from_latest = open_topic(spark, topic.address, start="latest")
        return append_rows(topic_from_latest.subscribe(checkpoint), table, checkpoint)

    append_parquet_file(topic.address, [message(5)])
    create_consumer().catch_up()
    new_messages = [message(6), message(0, partition=1)]
    append_parquet_file(topic.address, [message(5), *new_messages])
    create_consumer().catch_up()
    assert_rows_equal(table.read(), new_messages)


def test_start_from_latest_reads_newly_published_messages(
    spark, topic, orders, table, checkpoint
):
    payloads = orders.select(col("order_id").alias("msg_value"))
    topic.publish(payloads)
    messages = open_topic(spark, topic.address, start="latest").subscribe(checkpoint)
    topic.publish(payloads.limit(2))
    append_rows(messages, table, checkpoint).catch_up()
    assert table.read().count() == 2


def test_invalid_start_position_raises(spark):
    with pytest.raises(ValueError, match="start"):
        open_topic(spark, "anywhere", start="middle")


def test_kafka_subscription(spark, connector):
    topic = open_topic(
        spark, "kafka://b:9092", "t", "latest", {"maxOffsetsPerTrigger": "9"}
    )
    messages = topic.subscribe("unused")
    assert messages.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ENVELOPE
    ]
    assert connector.options[0] == {
        "kafka.bootstrap.servers": "b:9092",
        "maxOffsetsPerTrigger": "9",
        "subscribe": "t",
        "startingOffsets": "latest",
    }


def test_kafka_send_is_confirmed_by_header_not_payload(spark, rows, connector):
    payloads = rows("send_no bigint, msg_value string", (0, "b"), (7, "b"))
    confirmed_df = open_topic(spark, "kafka://b:9092", "t").publish(payloads)
    assert_rows_equal(confirmed_df, [(0, "t", 3, 10), (7, "t", 3, 11)])
    assert connector.options[1] == {"kafka.bootstrap.servers": "b:9092", "topic": "t"}
    assert json.loads(connector.options[2]["startingOffsets"]) == {"t": {"3": 10}}


def test_unconfirmed_kafka_send_raises(spark, rows, connector):
    connector.lost.append(b"b")
    with pytest.raises(UnconfirmedSendError, match="1 messages"):
        open_topic(spark, "kafka://b:9092", "t").publish(
            rows("msg_value string", ("a",), ("b",))
        )
