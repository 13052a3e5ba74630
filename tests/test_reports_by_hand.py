"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderlake.jobs import assortment, audits, changes, fulfilment, gold
from orderlake.schemas import (
    CATEGORIES,
    CATEGORY_DEPARTMENTS,
    DEPARTMENTS,
    ENVELOPE,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_CATEGORIES,
)
from tests.comparing import assert_rows_equal
from tests.datasets import NAN, START, message

EVE = date(2021, 12, 31)
NEW_YEAR = date(2022, 1, 6)
MARCH = date(2022, 3, 1)


def hour(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def orders(rows):
    return rows(
        ORDERS,
        (1, EVE, 10, "OPEN"),
        (1, EVE, 10, "cancelled "),
        (2, NEW_YEAR, 10, "RETURNED"),
        *[(3, MARCH, 11, "PAID")] * 2,
        (4, EVE, 12, "PAID"),
        (None, MARCH, 12, "PAID"),
    )


@pytest.fixture
def lines(rows):
    return rows(
        ORDER_ITEMS,
        *[(1, 1, 7, 2, 80.0, 40.0)] * 2,
        (2, 1, 8, 2, 12.0, 6.0),
        (3, 2, 8, 1, 4.0, 4.0),
        (4, 3, 9, 5, NAN, 1.0),
        (5, 99, 9, 1, 4.0, 4.0),
    )


def test_daily_revenue(orders, lines):
    expected = [
        (EVE, 2, 92.0, 92.0, 92.0),
        (NEW_YEAR, 1, 4.0, 96.0, 4.0),
        (MARCH, 1, 0.0, 0.0, 4.0),
    ]
    assert_rows_equal(gold.daily_revenue(gold.order_totals(orders, lines)), expected)


def test_top_products(orders, lines):
    december = EVE.replace(day=1)
    january = NEW_YEAR.replace(day=1)
    expected = [
        (december, 1, 7, 2, 80.0),
        (january, 1, 8, 1, 4.0),
        (MARCH, 1, 9, 5, 0.0),
    ]
    assert_rows_equal(gold.top_products(orders, lines, count=1), expected)


def test_cohort_retention(orders):
    december = EVE.replace(day=1)
    expected = [
        (december, 0, 2, 2, 1.0),
        (december, 1, 1, 2, 0.5),
        (MARCH, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(gold.cohort_retention(orders), expected)


def test_department_revenue(lines, rows):
    report = gold.department_revenue(
        lines,
        rows(PRODUCT_CATEGORIES, (7, 1), (8, 1), (8, 2), (None, 1)),
        rows(CATEGORY_DEPARTMENTS, (1, 5), (2, 5), (None, 6)),
        rows(CATEGORIES, (1, 0, "Tea")),
        rows(DEPARTMENTS, (5, "Food")),
    )
    expected = [
        ("category", 5, "Food", 1, "Tea", 1, 1, 80.0),
        ("category", 5, "Food", 2, None, 2, 2, 16.0),
        ("department", 5, "Food", None, None, 3, 2, 96.0),
        ("category", None, None, None, None, 2, 2, 4.0),
        ("department", None, None, None, None, 2, 2, 4.0),
        ("all", None, None, None, None, 5, 4, 100.0),
    ]
    assert_rows_equal(report, expected)


def test_seller_scorecard(orders, lines, rows):
    products = rows(
        "product_id bigint, product_owner string", (7, "ann"), (8, " Ann"), (6, "Bo")
    )
    expected = [("ANN", 2, 2, 3, 96.0, 2 / 3, 1 / 3), ("BO", 1, 0, 0, 0.0, None, None)]
    assert_rows_equal(assortment.seller_scorecard(orders, lines, products), expected)


def test_classify_products_abc(lines):
    expected = [
        (7, Decimal(80), 0.8, "A"),
        (8, Decimal(16), 0.96, "B"),
        (9, Decimal(4), 1.0, "C"),
    ]
    assert_rows_equal(assortment.classify_products_abc(lines), expected)


def test_audit_merge_keys(orders):
    assert_rows_equal(
        audits.audit_merge_keys({"orders": orders}), [("orders", 7, 1, 4, 1, 1)]
    )


def test_audit_foreign_keys(orders, lines, rows):
    customers = rows("id bigint", (10,), (12,))
    products = rows("id bigint", (8,), (9,))
    expected = [
        ("item_order", 99, 1),
        ("item_product", 7, 2),
        ("order_customer", 11, 2),
    ]
    assert_rows_equal(
        audits.audit_foreign_keys(lines, orders, customers, products), expected
    )


def test_merge_conflicts(orders, rows):
    events = [
        ("U", 1, "a"),
        ("U", 1, "a"),
        ("I", 1, "b"),
        ("U", 2, "a"),
        ("D", 2, None),
    ]
    events += [("U", 9, "a"), ("U", 9, "b")]
    cdc_rows = [
        (n, START, MARCH, op, order_id, None, None, status)
        for n, (op, order_id, status) in enumerate(events)
    ]
    conflicts = changes.find_merge_conflicts(orders, rows(ORDER_CHANGES, *cdc_rows))
    assert_rows_equal(conflicts, [(MARCH, 1, 3, 2, 2)])


def test_transitions_are_timed_from_status_start_and_reset_on_delete(rows):
    events = [(1, 0, "I", "OPEN"), (1, 9, "U", "OPEN"), (1, 10, "U", "PAID")]
    events += [
        (2, 0, "U", "CLOSED"),
        (2, 1, "D", None),
        (2, 2, "I", "OPEN"),
        (2, 6, "U", "PAID"),
    ]
    cdc_rows = [
        (change_id, hour(hours), MARCH, op, order_id, None, None, status)
        for change_id, (order_id, hours, op, status) in enumerate(events)
    ]
    transitions = fulfilment.count_status_transitions(rows(ORDER_CHANGES, *cdc_rows))
    assert_rows_equal(transitions, [("OPEN", "PAID", 2, 2, (10 + 4) / 2)])


def test_fulfilment_funnel(rows):
    events = [("a", 0, "Pending"), ("a", 120, "Shipped"), ("a", 150, "Delivered")]
    events += [("a", 500, "Shipped"), ("b", 60, "Pending"), ("b", 0, "Shipped")]
    messages = [
        message(offset, minute, OrderID=order_id, Status=status, Websites="W")
        for offset, (order_id, minute, status) in enumerate(events)
    ]
    assert_rows_equal(
        fulfilment.compute_fulfilment_funnel(rows(ENVELOPE, *messages)),
        [("W", 2, 2, 2, 1, 1, 2.0, 0.5)],
    )


def test_channel_revenue(rows):
    messages = rows(
        ENVELOPE,
        message(0, 9, OrderID="a", Websites="W", Category="Tea", Price=2.5, Quantity=2),
        message(1, 0, OrderID="a", Websites="old", Price=99, Quantity=1),
        message(2, 0, OrderID="b", Websites="W", Price=1, Quantity=3),
    )
    report = (
        gold.channel_revenue(messages)
        .filter("totalled_over IN (1, 3, 7)")
        .drop("payment_method")
    )
    expected = [(1, "W", "Tea", 1, 5.0), (1, "W", None, 1, 3.0), (3, "W", None, 2, 8.0)]
    assert_rows_equal(report, [*expected, (7, None, None, 2, 8.0)])


def test_schema_drift(rows):
    messages = [
        *[message(0, 0, OrderID="a", Price=1)] * 2,
        message(1, 60, OrderID="b", Price="1", X=[]),
    ]
    expected = [
        ("OrderID", "string", 2, hour(0), hour(1), True),
        ("Price", "number", 1, hour(0), hour(0), True),
        ("Price", "string", 1, hour(1), hour(1), False),
        ("X", "array", 1, hour(1), hour(1), False),
    ]
    assert_rows_equal(audits.detect_schema_drift(rows(ENVELOPE, *messages)), expected)
