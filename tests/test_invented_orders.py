import json
import math

import pandas as pd
import pytest

from orderlake.plans import publishing
from orderlake.schemas import JSON_FIELD_NAMES
from orderlake.sources import synthetic
from tests.comparing import assert_rows_equal, to_sorted_tuples

CATEGORICAL_VALUES = {
    "order_status": synthetic.STATUSES,
    "category": synthetic.CATEGORIES,
    "websites": synthetic.WEBSITES,
    "payment_method": synthetic.PAYMENT_METHODS,
    "quantity": (1, 2, 3, 4, 5),
}


@pytest.fixture(scope="module")
def orders(spark, medium_dir):
    return publishing.generate_orders(spark, medium_dir).toArrow().to_pandas()


def assert_uniform_distribution(counts, num_categories):
    probability = 1 / num_categories
    stddev = math.sqrt(counts.sum() * probability * (1 - probability))
    assert len(counts) == num_categories
    assert (counts - counts.sum() * probability).abs().max() <= 5 * stddev


def test_ids_are_unique_v4_uuids(orders):
    ids = pd.concat([orders.order_id, orders.customer_id, orders.product_id])
    assert ids.str.fullmatch(
        "x{8}-x{4}-4x{3}-[89ab]x{3}-x{12}".replace("x", "[0-9a-f]")
    ).all()
    assert ids.is_unique


def test_categorical_columns_are_uniform_and_independent(orders):
    for column, values in CATEGORICAL_VALUES.items():
        assert set(orders[column]) == set(values)
        for other in CATEGORICAL_VALUES.keys() - {column}:
            assert_uniform_distribution(
                orders.value_counts([column, other]),
                len(values) * len(CATEGORICAL_VALUES[other]),
            )


def test_prices_and_dates_are_uniform_within_bounds(orders):
    assert orders.price.between(10, 500).all()
    assert (orders.price == orders.price.round(2)).all()
    assert orders.order_date.between("1970-01-01", "2023-02-16").all()
    for values in (orders.price, pd.to_datetime(orders.order_date, format="%Y-%m-%d")):
        assert_uniform_distribution(pd.cut(values, 10).value_counts(), 10)


def test_text_columns_match_patterns_and_have_high_cardinality(orders):
    patterns = {
        "product_name": "[a-z]+",
        "brand": "[a-z]+",
        "order_location": "[A-Z][a-z]+",
        "shipping_address": r"\d+ \w+ \w+\n\w+ \d{5}",
    }
    for column, pattern in patterns.items():
        assert orders[column].str.fullmatch(pattern).all()
        assert orders[column].nunique() > len(orders) / 2


def test_orders_depend_only_on_seed_and_tick(spark):
    def generate_rows(num_partitions, seed):
        ticks_df = spark.range(-20, 20, numPartitions=num_partitions).toDF("tick_value")
        return set(
            to_sorted_tuples(synthetic.generate_synthetic_orders(ticks_df, seed))
        )

    assert generate_rows(1, seed=1) == generate_rows(7, seed=1)
    assert not generate_rows(1, seed=1) & generate_rows(1, seed=2)


def test_feed_publishes_the_same_orders_as_the_batch_job(spark, small_dir):
    messages = publishing.stream_order_feed(spark, small_dir).collect()
    payloads = [json.loads(row.msg_value) for row in messages]
    assert {(row.topic, row.msg_key) for row in messages} == {
        ("ecommerce_orders", None)
    }
    assert {tuple(order) for order in payloads} == {tuple(JSON_FIELD_NAMES.values())}
    assert [order["OrderID"] for order in payloads] == [
        row.order_id for row in messages
    ]
    batch_df = publishing.generate_orders(spark, small_dir).drop("tick_value")
    assert_rows_equal([order.values() for order in payloads], batch_df)


def test_feed_without_ticks_publishes_nothing(spark, empty_dir):
    assert publishing.stream_order_feed(spark, empty_dir).isEmpty()
