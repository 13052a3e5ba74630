"""The orders and broken messages here are made up for the tests."""

import json
import random
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake import KeyedTable, VersionedTable, current_rows, open_topic
from orderlake.plans import shared_sql, topic_streams
from orderlake.schemas import JSON_FIELD_NAMES
from orderlake.streaming import aggregates, orders, timelines
from orderlake.streaming.clocks import ClockRules
from orderlake.streaming.cutoff import HourlyCutoff
from orderlake.streaming.live_lake import LiveLake
from orderlake.streaming.monitor import with_lag_monitor
from tests.comparing import (
    assert_rows_equal,
    query_duckdb,
    count_rows_read,
    to_sorted_tuples,
)
from tests.datasets import START, make_edge_case_tables, append_parquet_file, message

SENT_ORDERS_SQL = f"""
SELECT order_id, order_status, customer_id, price FROM {shared_sql.ORDER_MESSAGES}
GROUP BY msg_value, order_id, order_status, customer_id, price
"""

SQL_BY_JOB = {
    orders.consume_orders: topic_streams.DECODED_ORDERS_SQL,
    orders.quarantine_faulty: topic_streams.MALFORMED_MESSAGES_SQL,
    orders.store_sendings: SENT_ORDERS_SQL,
    aggregates.order_states: topic_streams.ORDER_STATES_SQL,
    aggregates.hourly_revenue: topic_streams.HOURLY_REVENUE_SQL,
    aggregates.trending_products: topic_streams.TRENDING_PRODUCTS_SQL,
    timelines.customer_sessions: topic_streams.CUSTOMER_SESSIONS_SQL,
    timelines.shipping_deadlines: topic_streams.SHIPPING_OUTCOMES_SQL,
}


@pytest.fixture
def topic(spark, tmp_path):
    return open_topic(spark, str(tmp_path / "log"))


@pytest.fixture
def through_crashes(monkeypatch):
    """Run a job that crashes right after every table write, restarting it until it is through."""
    commit = VersionedTable._commit

    def commit_then_crash(self, *args, **kwargs):
        before = self.version_count()
        version = commit(self, *args, **kwargs)
        if self.version_count() > before:
            raise RuntimeError("lost power")
        return version

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_commit", commit_then_crash)
            for _ in range(4):
                with suppress(StreamingQueryException):
                    return job.catch_up()
            return job.catch_up()

    return run


def timestamp_at_minute(number):
    return START + timedelta(minutes=number)


def placed(offset, at, order="a", **fields):
    return message(
        offset, at, OrderID=order, Status="Pending", Price=2.5, Quantity=2, **fields
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_arrival_order_and_crashes_do_not_matter(
    job, topic, table, checkpoint, awkward_dir, through_crashes
):
    log = make_edge_case_tables()["topic_messages"]
    random.Random(1).shuffle(log)

    def calmly(stream):
        replace(stream, compact_every=1).catch_up()

    for batch, run in [
        (log[:30], calmly),
        (log[20:150], through_crashes),
        (log[150:], calmly),
    ]:
        append_parquet_file(topic.address, batch)
        run(job(topic, table, checkpoint))
    expected = query_duckdb(awkward_dir, SQL_BY_JOB[job])
    assert_rows_equal(current_rows(table).select(*expected.schema.names), expected)


def test_live_lake_survives_crashes_between_all_zones(
    topic, lake, awkward_dir, through_crashes
):
    log = make_edge_case_tables()["topic_messages"]
    for batch, run in [(log[:60], LiveLake.catch_up), (log[40:], through_crashes)]:
        append_parquet_file(topic.address, batch)
        live = LiveLake(topic, lake)
        run(live)
    assert_rows_equal(
        live.gold.read(), query_duckdb(awkward_dir, topic_streams.WEB_REVENUE_SQL)
    )
    faulty = query_duckdb(awkward_dir, topic_streams.MALFORMED_MESSAGES_SQL)
    assert_rows_equal(live.unreadable.read().select(*faulty.schema.names), faulty)


def test_changed_order_leaves_its_former_gold_group(topic, lake):
    def gold_after(*messages):
        append_parquet_file(topic.address, messages)
        live = LiveLake(topic, lake)
        live.run(seconds=0)
        return live.gold.read().drop("websites")

    settled = (timestamp_at_minute(-9000).date(), "Pending", 1, 5.0)
    first = gold_after(placed(0, 0), placed(1, -9000, "b"))
    assert_rows_equal(first, [settled, (START.date(), "Pending", 1, 5.0)])
    second = gold_after(message(2, 5, OrderID="a", Status="Shipped"), placed(3, -1))
    assert_rows_equal(
        second, [settled, (timestamp_at_minute(-1).date(), "Shipped", 1, 0.0)]
    )


def test_live_lake_stops_when_its_second_stream_fails(topic, lake, monkeypatch):
    monkeypatch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
    append_parquet_file(topic.address, [placed(0, 0)])
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        LiveLake(topic, lake).run()


def test_equal_messages_without_offsets_are_no_copies(topic, table, checkpoint, rows):
    topic.publish(rows("msg_value string", *[('{"OrderID": "a"}',)] * 2))
    orders.consume_orders(topic, table, checkpoint).catch_up()
    assert table.read().count() == 2


def test_state_holds_each_sending_once(topic, table, checkpoint):
    for offset in range(3):
        append_parquet_file(topic.address, [placed(offset, offset)])
    progress = orders.store_sendings(topic, table, checkpoint).catch_up().lastProgress
    assert [state.numRowsTotal for state in progress.stateOperators] == [1]


@pytest.mark.parametrize(
    "job",
    [orders.consume_orders, timelines.customer_sessions, timelines.shipping_deadlines],
    ids=lambda job: job.__name__,
)
def test_batch_reads_no_more_after_ten_times_the_history(
    spark, job, topic, table, checkpoint
):
    def order(number):
        return placed(number, 5000 * number, str(number), CustomerID="c")

    def rows_read_after(history):
        append_parquet_file(topic.address, list(map(order, history)))
        job(topic, table, checkpoint).catch_up()
        append_parquet_file(topic.address, [order(history.stop)])
        return count_rows_read(spark, job(topic, table, checkpoint).catch_up())

    assert rows_read_after(range(100)) >= rows_read_after(range(101, 1000)) > 0


def test_each_sending_keeps_the_time_of_one_of_its_copies(spark, small_dir, empty_dir):
    stored = topic_streams.stream_dedup_orders(spark, small_dir)
    assert_rows_equal(stored.drop("msg_time"), query_duckdb(small_dir, SENT_ORDERS_SQL))
    copies = f"SELECT {', '.join(stored.columns)} FROM {shared_sql.ORDER_MESSAGES}"
    assert set(to_sorted_tuples(stored)) <= set(
        to_sorted_tuples(query_duckdb(small_dir, copies))
    )
    assert topic_streams.stream_dedup_orders(spark, empty_dir).isEmpty()


def test_relay_publishes_each_message_once_with_all_fields(
    spark, topic, checkpoint, tmp_path
):
    processed = open_topic(spark, str(tmp_path / "out"), "processed_orders")
    append_parquet_file(topic.address, [placed(0, 0), message(1, value=b"ping")])
    relay = orders.relay_orders(topic, processed, checkpoint)

    def relay_then_crash(batch, progress):
        relay.write_batch(batch, progress)
        raise RuntimeError("lost power")

    with pytest.raises(StreamingQueryException):
        replace(relay, write_batch=relay_then_crash).catch_up()
    append_parquet_file(topic.address, [placed(0, 0), placed(2, 0)])
    relay.catch_up()
    known = {
        "OrderID": "a",
        "Status": "Pending",
        "Price": 2.5,
        "Quantity": 2,
        "Total": 5.0,
    }
    expected = dict.fromkeys(JSON_FIELD_NAMES.values()) | known
    assert [json.loads(row.msg_value) for row in processed.read().collect()] == [
        expected
    ] * 2


def test_late_order_unites_two_sessions(topic, table, checkpoint):
    def sessions_after(*orders_at):
        append_parquet_file(
            topic.address,
            [placed(at, at, order, CustomerID="c") for order, at in orders_at],
        )
        timelines.customer_sessions(topic, table, checkpoint).catch_up()
        return current_rows(table).drop("customer_id")

    far = (timestamp_at_minute(200), timestamp_at_minute(200), 1)
    assert_rows_equal(
        sessions_after(("a", 0), ("a", 60), ("b", 61), ("z", 200)),
        [
            (timestamp_at_minute(0), timestamp_at_minute(0), 1),
            (timestamp_at_minute(60), timestamp_at_minute(61), 2),
            far,
        ],
    )
    assert_rows_equal(
        sessions_after(("c", 30)),
        [(timestamp_at_minute(0), timestamp_at_minute(61), 3), far],
    )
    assert table.read_written().filter(col("session_start") == far[0]).isEmpty()


def test_outcome_follows_the_clock_and_late_messages(topic, table, checkpoint):
    def outcome_after(arriving):
        append_parquet_file(topic.address, [arriving])
        timelines.shipping_deadlines(topic, table, checkpoint).catch_up()
        return current_rows(table).first().outcome

    assert outcome_after(placed(0, 0)) == "waiting"
    assert outcome_after(message(1, 2880, OrderID="other")) == "waiting"
    assert outcome_after(message(2, 2881, OrderID="other")) == "overdue"
    assert outcome_after(message(3, 2880, OrderID="a", Status="Shipped")) == "on_time"
    assert outcome_after(placed(4, -1)) == "overdue"


def test_closed_hours_never_change_and_late_orders_are_diverted(
    topic, lake, checkpoint, through_crashes
):
    hours = HourlyCutoff(lake, lateness=timedelta(hours=1))
    far_future = 100 * 365 * 24 * 60
    too_late = placed(4, 59, "late")
    for batch in [
        [
            placed(0, 10),
            placed(1, 20),
            placed(2, 125, "b"),
            placed(3, far_future, "skewed clock"),
        ],
        [too_late, placed(5, 60, "just in time"), placed(6, 126, "b")],
        [too_late, placed(7, 240, "c")],
    ]:
        append_parquet_file(topic.address, batch)
        through_crashes(hours.job(topic, checkpoint))
    assert_rows_equal(
        hours.closed.read(), [(timestamp_at_minute(at), 1, 5.0) for at in (0, 60, 120)]
    )
    assert_rows_equal(hours.late.read().select("msg_value"), [too_late[-1:]])
    still_open = hours.open_orders.read().select("hour_start")
    assert_rows_equal(
        still_open, [(timestamp_at_minute(240),), (timestamp_at_minute(far_future),)]
    )


@pytest.fixture
def closed_and_late(topic, lake, checkpoint):
    """Run batches of (partition, minute) through a cutoff of one hour."""

    def run(*batches, **rules):
        hours = HourlyCutoff(lake, timedelta(hours=1), ClockRules(**rules))
        offsets = count()
        for batch in batches:
            messages = [
                placed(next(offsets), at, partition=partition)
                for partition, at in batch
            ]
            append_parquet_file(topic.address, messages)
            hours.job(topic, checkpoint).catch_up()
        found = hours.closed.read().select("hour_start"), hours.late.read().select(
            "msg_time"
        )
        return [
            [(time - START) // timedelta(minutes=1) for (time,) in to_sorted_tuples(of)]
            for of in found
        ]

    return run


def test_slow_partition_holds_the_cutoff_through_batches_without_it(closed_and_late):
    batches = [(0, 900), (1, 10)], [(0, 910)], [(1, 20)], [(1, 130)]
    assert closed_and_late(*batches) == [[0], []]


def test_idle_partition_stops_holding_the_cutoff(closed_and_late):
    batches = [(0, 900), (1, 10)], [(0, 910)], [(1, 20)]
    assert closed_and_late(*batches, idle_batches=1) == [[0], [20]]


@pytest.mark.parametrize("before", [[], [[(0, 0), (0, 5)]]], ids=["first", "later"])
def test_lone_message_dated_a_year_ahead_closes_nothing(closed_and_late, before):
    batches = [(0, 365 * 24 * 60)], [(0, 10)], [(0, 20), (0, 130)]
    assert closed_and_late(*before, *batches) == [[0], []]


def test_clock_follows_after_a_real_pause(closed_and_late):
    batches = [(0, 0), (0, 5)], [(0, 9000)], [(0, 9001)]
    assert closed_and_late(*batches, jump_quorum=2) == [[0], []]


def test_cutoff_report_accounts_for_every_order(spark, medium_dir, empty_dir):
    report = topic_streams.stream_late_cutoff(spark, medium_dir).toArrow().to_pylist()
    per_hour = f"""
        SELECT date_trunc('hour', msg_time), count(DISTINCT msg_value), count(*)
        FROM {shared_sql.ORDER_MESSAGES} WHERE order_status = 'Pending' GROUP BY ALL"""
    per_partition = f"""
        SELECT max(msg_time) FROM {shared_sql.ORDER_MESSAGES}
        WHERE order_status = 'Pending' GROUP BY partition_no"""
    (slowest,) = min(to_sorted_tuples(query_duckdb(medium_dir, per_partition)))
    truth = {
        hour: counts
        for hour, *counts in to_sorted_tuples(query_duckdb(medium_dir, per_hour))
    }
    assert sorted(hour["hour_start"] for hour in report) == sorted(truth)
    for hour in report:
        sendings, messages = truth[hour["hour_start"]]
        counted_or_diverted = hour["order_count"] + hour["late_count"]
        assert hour["order_count"] <= sendings <= counted_or_diverted <= messages
        assert hour["is_closed"] or not hour["late_count"]
        assert hour["is_closed"] == (
            hour["hour_start"] + timedelta(hours=1 + 6) <= slowest
        )
    assert topic_streams.stream_late_cutoff(spark, empty_dir).isEmpty()


def test_lag_is_recorded_once_per_batch_and_partition(
    spark, topic, lake, checkpoint, tmp_path, through_crashes
):
    log = [placed(offset, 0) for offset in range(10, 15)] + [placed(7, 0, partition=1)]
    upstream = open_topic(spark, str(tmp_path / "upstream"))
    append_parquet_file(upstream.address, log)
    metrics = lake.gold("lag")
    for batch in (log[:2], log[2:]):
        append_parquet_file(topic.address, batch)
        consumer = orders.consume_orders(topic, lake.bronze("orders"), checkpoint)
        through_crashes(with_lag_monitor(consumer, upstream, metrics))
        append_parquet_file(upstream.address, [placed(15, 0)])
    figures = [
        "run_no",
        "batch_id",
        "partition_no",
        "messages",
        "total_messages",
        "lag",
    ]
    assert_rows_equal(
        metrics.read().select(*figures),
        [
            (1, 0, 0, 2, 2, 3),
            (1, 0, 1, 0, 0, None),
            (2, 1, 0, 3, 5, 1),
            (2, 1, 1, 1, 1, 0),
        ],
    )
    assert lake.bronze("orders").read().count() == 6


def test_monitored_consumer_works_off_the_recorded_log(spark, small_dir, empty_dir):
    metrics = topic_streams.stream_lag_monitor(spark, small_dir)
    assert_rows_equal(metrics.select("batch_id", "lag").distinct(), [(0, 0)])
    logged = query_duckdb(small_dir, topic_streams.TOPIC_MESSAGES_SQL).num_rows
    assert metrics.select(F.sum("messages")).first()[0] == logged
    assert metrics.filter("messages > 0 AND NOT messages_per_second > 0").isEmpty()
    assert topic_streams.stream_lag_monitor(spark, empty_dir).isEmpty()
