"""Tests for CSV feed ingestion. All CSV lines, including malformed ones, are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest

from orderlake.jobs import bronze, status_revenue
from orderlake.schemas import CSV_LINES, FEEDS
from orderlake.sources.feeds import read_feed, unpack_export
from orderlake.streaming.tables import ingest_feed
from tests.comparing import assert_rows_equal, get_physical_plan


def write_file(lake, feed, file_name, *lines):
    feed_dir = Path(lake.feed_folder(feed))
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / file_name).write_text("".join(f"{line}\n" for line in lines))


@pytest.fixture
def filled_lake(lake):
    for feed in FEEDS:
        write_file(lake, feed, "part-0")
    write_file(
        lake, "orders", "part-9", "1,2023-01-01,5,open", "2,2023-01-01,5,PAID", ",,,"
    )
    write_file(
        lake, "orders", "part-10", "1,2023-01-01,5,HELD", "1,2023-01-01,5, paid "
    )
    write_file(
        lake, "order_items", "part-0", "1,1,7,1,2.5,2.5", "2,2,7,1,4,4", "3,8,7,1,9,9"
    )
    return lake


def test_invalid_fields_become_null_without_dropping_rows(lake):
    order_date = date(2013, 7, 25)
    cases = {
        "1,2013-07-25 00:00:00.0,00725,CLOSED": (1, order_date, 725, "CLOSED"),
        '2,2013-07-25,7,"ON,\\"HOLD\\""': (2, order_date, 7, 'ON,"HOLD"'),
        "x,2013-07-25,8.5, open ": (None, order_date, None, " open "),
        "4,2013-02-30,9,OPEN": (4, None, 9, "OPEN"),
        "5,2013-07-25": (5, order_date, None, None),
        "6,2013-07-25,10,OPEN,extra": (6, order_date, 10, "OPEN"),
        '8,2013-07-25,,""': (8, order_date, None, None),
        "k,d,c,st": (None, None, None, "st"),
    }
    write_file(lake, "orders", "part-00000", "", "  ", *cases)
    assert_rows_equal(read_feed(lake, "orders"), cases.values())


def test_listing_statuses_prunes_unused_columns(filled_lake):
    statuses_df = bronze.order_statuses(read_feed(filled_lake, "orders"))
    assert "cast(" not in get_physical_plan(statuses_df)
    assert "cast(" in get_physical_plan(read_feed(filled_lake, "orders"))


def test_batch_streaming_and_quarantine_parse_csv_consistently(lake, table, rows):
    cases = {
        "1,1,1,1,1.5f,.5": ((1, 1, 1, 1, None, 0.5), "bad_value"),
        "2,1,1,1,2.,2d": ((2, 1, 1, 1, 2.0, None), "bad_value"),
        '3,1,1,1,0x1p3,"-4"': ((3, 1, 1, 1, None, -4.0), "bad_value"),
        "\t": ((None,) * 6, "too_few_fields"),
        "4" + ",1" * 21_001: ((4, 1, 1, 1, 1.0, 1.0), "too_many_fields"),
        '5,"1"' + ',"1"' * 21_000: ((5, 1, 1, 1, 1.0, 1.0), "too_many_fields"),
    }
    expected_rows, reasons = zip(*cases.values())
    write_file(lake, "order_items", "part-0", *cases)
    assert_rows_equal(read_feed(lake, "order_items"), expected_rows)
    ingest_feed(lake, "order_items", table).catch_up()
    assert_rows_equal(table.read().drop("file_name"), expected_rows)
    lines_df = rows(
        CSV_LINES, *[(n, "order_items", "f", line) for n, line in enumerate(cases)]
    )
    assert_rows_equal(
        bronze.find_invalid_lines(lines_df).select("line_id", "reason"),
        enumerate(reasons),
    )


def test_deduplication_picks_latest_file_by_natural_sort_order(lake):
    write_file(lake, "departments", "2023-02-16 full+é.csv", "1,old", "2,old")
    write_file(lake, "departments", "2023-02-17.csv", "1,new")
    write_file(lake, "departments", "2023-02-9.csv", "1,older", "2,older")
    assert_rows_equal(
        bronze.get_latest_records(lake, "departments"), [(1, "new", 3), (2, "old", 2)]
    )


def test_load_stores_all_statuses(filled_lake):
    write_file(
        filled_lake, "orders", "part-11", *[f",,,status {n}" for n in range(150)]
    )
    bronze.load_feeds(filled_lake)
    assert filled_lake.bronze("order_statuses").read().count() == 155


def test_load_prints_tables_and_is_repeatable(filled_lake, capsys):
    first_result = bronze.load_feeds(filled_lake)
    stdout = capsys.readouterr().out
    assert all(schema.names[0] in stdout for schema in FEEDS.values())
    assert "|HELD" in stdout
    assert_rows_equal(bronze.load_feeds(filled_lake), first_result)


def test_bronze_upsert_is_idempotent(filled_lake):
    bronze.load_feeds(filled_lake)
    write_file(filled_lake, "orders", "part-11", "3,2023-01-02,5,OPEN")
    orders_filter = "source_table = 'orders'"
    assert_rows_equal(
        bronze.upsert_bronze_tables(filled_lake).filter(orders_filter),
        [("orders", 1, 1, 2, 3, 6)],
    )
    assert_rows_equal(
        bronze.upsert_bronze_tables(filled_lake).filter(orders_filter),
        [("orders", 1, 0, 0, 6, 6)],
    )


def test_deduplication_keeps_last_line_across_file_splits(lake, settings):
    write_file(
        lake, "departments", "part-0", *[f"{n % 2},n{999 - n}" for n in range(1000)]
    )
    with settings({"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows_equal(
            bronze.get_latest_records(lake, "departments"),
            [(0, "n1", 500), (1, "n0", 500)],
        )


def test_builds_silver_and_gold_tables_from_feeds(filled_lake):
    expected = [(date(2023, 1, 1), "PAID", 2, 2, 6.5)]
    assert_rows_equal(status_revenue.build_from_feeds(filled_lake), expected)
    assert filled_lake.silver("exported_order_items").read().count() == 3


def test_unpack_export_does_not_overwrite_existing_feed(filled_lake, rows):
    with pytest.raises(FileExistsError):
        unpack_export(rows(CSV_LINES, (1, "orders", "f", "9")), filled_lake)


def test_validation_handles_very_long_lines(rows):
    lines = ["," * 50_000, '1,"' + '\\"' * 50_000 + '"', '1,"never closed, at all']
    lines_df = rows(
        CSV_LINES, *[(n, "departments", "f", line) for n, line in enumerate(lines)]
    )
    invalid_df = bronze.find_invalid_lines(lines_df).select("line_id", "reason")
    assert_rows_equal(invalid_df, [(0, "too_many_fields"), (2, "too_many_fields")])


def test_restarted_ingest_loads_only_new_files(lake, table):
    write_file(lake, "departments", "monday 1.csv", "1,Toys")
    ingest_feed(lake, "departments", table).catch_up()
    write_file(lake, "departments", "tuesday.csv", "1,Toys")
    assert (
        ingest_feed(lake, "departments", table).catch_up().lastProgress.numInputRows
        == 1
    )
    assert_rows_equal(
        table.read(), [(1, "Toys", "monday 1.csv"), (1, "Toys", "tuesday.csv")]
    )


def test_ingests_new_file_with_old_modification_time(lake, table):
    write_file(lake, "departments", "today.csv", "1,Toys")
    ingest_feed(lake, "departments", table).catch_up()
    write_file(lake, "departments", "archived.csv", "2,Books")
    os.utime(f"{lake.feed_folder('departments')}/archived.csv", (1e9, 1e9))
    ingest_feed(lake, "departments", table).catch_up()
    assert table.read().count() == 2
