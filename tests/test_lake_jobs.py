import os
from datetime import date
from decimal import Decimal

import pytest

from orderlake import KeyedTable
from orderlake.jobs import changes, silver
from orderlake.jobs.change_feed import build_change_feed
from orderlake.jobs.status_revenue import StatusRevenueSummary
from orderlake.plans import topic_streams
from orderlake.schemas import ORDER_CHANGES, ORDER_ITEMS, ORDERS
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.datasets import NAN, START, append_parquet_file

FIRST, SECOND, THIRD = (date(2023, 2, day) for day in (16, 17, 18))


def make_change_record(change_id, landed_on, operation, order_id, status=None):
    return change_id, START, landed_on, operation, order_id, None, None, status


@pytest.fixture
def land(lake, rows):
    return lambda *records: lake.land(rows(ORDER_CHANGES, *records), "landed_on")


def test_landing_overwrites_only_matching_date_partitions(lake, land):
    retained = make_change_record(2, SECOND, "U", 1)
    replacement = make_change_record(3, FIRST, "D", 1)
    land(make_change_record(1, FIRST, "I", 1), retained)
    land(replacement)
    assert sorted(os.listdir(f"{lake.root}/raw")) == ["2023-02-16", "2023-02-17"]
    assert_rows_equal(lake.raw(FIRST).read(), [replacement])
    assert_rows_equal(lake.read_landed(ORDER_CHANGES), [retained, replacement])


def test_landing_fails_on_null_partition_date(lake, land):
    with pytest.raises(Exception, match="cannot land without landed_on"):
        land(make_change_record(1, FIRST, "I", 1), make_change_record(2, None, "I", 1))
    assert lake.landed_days() == []


def test_cdc_resumes_at_first_new_partition_and_ignores_stale_changes(
    lake, land, rows, table
):
    snapshot_df = rows(
        ORDERS, (1, None, None, "old"), (1, None, None, "old"), (2, None, None, "old")
    )
    land(
        make_change_record(8, FIRST, "U", 1, "new"),
        make_change_record(9, FIRST, "D", 2),
    )
    changes.apply_daily_changes(lake, snapshot_df, table)
    land(
        make_change_record(3, SECOND, "U", 1, "stale"),
        make_change_record(4, THIRD, "I", 2, "stale"),
    )
    changes.apply_daily_changes(lake, snapshot_df, table)
    assert_rows_equal(
        changes.apply_daily_changes(lake, snapshot_df, table),
        [(1, None, None, "new", 8)],
    )
    assert table.version_count() == 4


def test_cdc_applies_late_overwritten_and_plain_parquet_partitions(lake, land, rows):
    snapshot_df = rows(
        ORDERS, *[(order_id, None, None, "old") for order_id in (1, 2, 3)]
    )
    current_table = lake.silver("current")
    merged_table = lake.silver("merged")
    revenue = StatusRevenueSummary(lake)
    merged_table.overwrite(snapshot_df)
    revenue.build(
        snapshot_df,
        rows(ORDER_ITEMS, *[(n, n, 1, 1, 2.0**n, 0.0) for n in (1, 2, 3, 4)]),
    )

    def apply_and_assert_statuses(expected, retained_by_merge):
        orders_df = changes.apply_daily_changes(lake, snapshot_df, current_table)
        assert_rows_equal(
            orders_df.select("orders_id", "order_status"), expected.items()
        )
        revenue.catch_up()
        assert_rows_equal(
            revenue.read(),
            [(None, status, 1, 2.0**order_id) for order_id, status in expected.items()],
        )
        changes.merge_daily_changes(lake, merged_table)
        upserted_df = merged_table.read().select("orders_id", "order_status")
        assert_rows_equal(upserted_df, (expected | retained_by_merge).items())

    land(
        make_change_record(1, FIRST, "U", 1, "a"),
        make_change_record(9, THIRD, "U", 2, "b"),
    )
    apply_and_assert_statuses({1: "a", 2: "b", 3: "old"}, {})
    land(
        make_change_record(4, SECOND, "D", 3),
        make_change_record(5, SECOND, "I", 4, "c"),
        make_change_record(6, SECOND, "U", 2, "x"),
    )
    apply_and_assert_statuses({1: "a", 2: "b", 4: "c"}, {3: "old"})
    land(make_change_record(7, SECOND, "U", 1, "d"))
    parquet_date = date(2023, 2, 19)
    append_parquet_file(
        lake.raw(parquet_date).path,
        [make_change_record(10, parquet_date, "U", 2, "e")],
        ORDER_CHANGES,
    )
    apply_and_assert_statuses({1: "d", 2: "e", 3: "old"}, {})
    assert current_table.version_count() == merged_table.version_count() == 6


def test_interrupted_refresh_completes_before_applying_late_partition(
    lake, land, rows, monkeypatch
):
    revenue = StatusRevenueSummary(lake)
    items_df = rows(ORDER_ITEMS, (1, 1, 1, 1, 1.0, 0.0), (2, 2, 1, 1, 8.0, 0.0))
    revenue.build(rows(ORDERS, (1, None, None, "a"), (2, None, None, "b")), items_df)
    land(make_change_record(1, THIRD, "U", 1, "b"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        revenue.catch_up()
    land(make_change_record(2, SECOND, "U", 1, "c"))
    revenue.catch_up()
    assert_rows_equal(revenue.read(), [(None, "b", 1, 8.0), (None, "c", 1, 1.0)])


def test_change_feed_lists_only_rows_whose_counts_changed(table, rows):
    table.overwrite(rows("id bigint", (1,), (1,), (None,)))
    table.update("id = 1", {"id": "2"})
    table.compact()
    assert_rows_equal(
        build_change_feed(table, 1), [(1, 1, "removed", 2), (1, 2, "added", 2)]
    )
    assert_rows_equal(
        build_change_feed(table, last=0), [(0, 1, "added", 2), (0, None, "added", 1)]
    )
    with pytest.raises(LookupError):
        build_change_feed(table, last=3)


def test_rerun_completes_interrupted_cascade_delete(lake, rows):
    orders_table = lake.bronze("orders")
    items_table = lake.bronze("lines")
    changes_df = rows(ORDER_CHANGES, make_change_record(1, FIRST, "D", 1))
    items_table.overwrite(rows("order_item_order_id bigint", (1,), (2,), (None,)))
    with pytest.raises(LookupError):
        changes.apply_order_deletes(changes_df, orders_table, items_table)
    orders_table.overwrite(rows("orders_id bigint", (1,), (2,)))
    changes.apply_order_deletes(changes_df, orders_table, items_table)
    assert_rows_equal(orders_table.read(), [(2,)])
    assert_rows_equal(items_table.read(), [(2,), (None,)])


def test_refresh_merges_only_affected_groups_exactly_once(
    lake, land, rows, monkeypatch
):
    revenue = StatusRevenueSummary(lake)
    revenue.build(
        rows(
            ORDERS,
            *[(order_id, None, None, status) for order_id, status in enumerate("aabc")],
        ),
        rows(ORDER_ITEMS, (1, 0, 1, 1, 2.0**120, 0.0), (2, 1, 1, 1, 0.25, 0.0)),
    )
    land(
        make_change_record(1, FIRST, "U", 0, "d"), make_change_record(2, FIRST, "D", 2)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        revenue.catch_up()
    lake.silver("order_moves").compact()
    revenue.catch_up()
    revenue.catch_up()
    expected = [(None, "a", 1, 0.25), (None, "c", 1, 0.0), (None, "d", 1, 2.0**120)]
    assert_rows_equal(revenue.read(), expected)
    assert_rows_equal(
        revenue.summary.storage.read_written(1).select("order_status"), "abd"
    )
    assert revenue.summary.storage.version_count() == 2


def test_rejected_rows_are_quarantined_unchanged(lake, rows):
    rejected = (2, 1, None, None, 1.5, 1.5)
    items_df = rows(ORDER_ITEMS, (1, 1, 1, 1, 1.0, 1.0), rejected, rejected)
    assert silver.write_silver(lake, "order_items", items_df).count() == 1
    assert_rows_equal(
        lake.quarantine("order_items").read(),
        [(*rejected, "order_item_product_id")] * 2,
    )


def test_amounts_are_rounded_from_their_binary_value(rows):
    cases = {
        (2.675, 0.125): ("2.67", "0.13"),
        (NAN, -0.125): ("-0.39", "-0.13"),
        (3e38, 2.0**53): (None, "9007199254740992.00"),
        (None, 1e16): (None, None),
    }
    items_df = rows(
        ORDER_ITEMS, *[(n, 1, 1, 3, *amounts) for n, amounts in enumerate(cases)]
    )
    cleaned_df = silver.clean_order_items(items_df).select(ORDER_ITEMS.names[-2:])
    assert_rows_equal(
        cleaned_df,
        [[text and Decimal(text) for text in pair] for pair in cases.values()],
    )


def test_hours_are_utc_in_any_session_time_zone(spark, awkward_dir, settings):
    with settings({"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        result_df = topic_streams.stream_trending_products(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, topic_streams.TRENDING_PRODUCTS_SQL)
