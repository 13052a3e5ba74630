"""Tests for erasing dormant customers. All customer data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from orderlake import Lake
from orderlake.cli import main
from orderlake.jobs.erasure import erase_dormant
from orderlake.sources import files
from tests.comparing import assert_rows_equal

SINCE = date(2022, 1, 1)
BEFORE = date(2021, 12, 31)
ACCOUNTS_SCHEMA = "customer_id bigint, customer_lastname string"
ORDERS_SCHEMA = "orders_id bigint, orders_date date, order_customer_id bigint"
RETAINED_ACCOUNTS = [(1, "Active"), (1, "Active"), (None, "Nameless")]


@pytest.fixture
def erased(spark, lake, rows, tmp_path):
    """Seed the source lake, with customers 2, 3 and 4 dormant, and return an empty target lake."""
    accounts_df = rows(
        ACCOUNTS_SCHEMA,
        *RETAINED_ACCOUNTS,
        (2, "Lapsed"),
        (3, "Undated"),
        (4, "Browser")
    )
    lake.bronze("customers").overwrite(accounts_df.filter("customer_id = 2"))
    lake.bronze("customers").overwrite(accounts_df)
    orders = [
        (1, SINCE, 1),
        (2, BEFORE, 2),
        (3, None, 3),
        (4, BEFORE, 9),
        (5, SINCE, None),
    ]
    lake.bronze("orders").overwrite(rows(ORDERS_SCHEMA, *orders))
    feed_dir = Path(lake.feed_folder("customers"))
    feed_dir.mkdir(parents=True)
    (feed_dir / "part-9").write_text('9,Guest\n2,Lapsed\n1," Old, Name "\n')
    (feed_dir / "part-10").write_text('"3",Undated\n004,Browser\nno2,x\n\n1,Active\n')
    return Lake(spark, str(tmp_path / "erased"))


def read_lake_files(lake):
    return {
        path: path.read_bytes() for path in Path(lake.root).rglob("*") if path.is_file()
    }


def assert_erased(target_lake):
    assert_rows_equal(
        target_lake.bronze("customers").read_all_versions().drop("table_version"),
        RETAINED_ACCOUNTS,
    )
    order_customers_df = (
        target_lake.bronze("orders")
        .read_all_versions()
        .select("orders_id", "order_customer_id")
    )
    assert_rows_equal(
        order_customers_df, [(1, 1), (2, None), (3, None), (4, 9), (5, None)]
    )
    part_files = sorted(Path(target_lake.feed_folder("customers")).rglob("part-*"))
    feed_text = "".join(path.read_text() for path in part_files)
    assert feed_text == '9,Guest\n1," Old, Name "\nno2,x\n\n1,Active\n'


def test_erasure_removes_dormant_customers_and_is_idempotent(lake, erased):
    source_files = read_lake_files(lake)
    main(
        [
            "erase",
            "--lake",
            lake.root,
            "--active-since",
            str(SINCE),
            "--to-lake",
            erased.root,
        ]
    )
    assert_erased(erased)
    target_files = read_lake_files(erased)
    erase_dormant(lake, SINCE, erased)
    assert (read_lake_files(lake), read_lake_files(erased)) == (
        source_files,
        target_files,
    )
    for active_since, target_lake in [(BEFORE, erased), (SINCE, lake)]:
        with pytest.raises(FileExistsError):
            erase_dormant(lake, active_since, target_lake)


def test_erasure_resumes_when_interrupted_after_each_write(lake, erased, monkeypatch):
    publish = files.move_into_place

    def publish_then_fail(*args):
        publish(*args)
        raise InterruptedError

    monkeypatch.setattr(files, "move_into_place", publish_then_fail)
    for _ in range(4):
        with pytest.raises(InterruptedError):
            erase_dormant(lake, SINCE, erased)
    erase_dormant(lake, SINCE, erased)
    assert_erased(erased)
