import math

import pytest

from orderlake.jobs import estimates
from orderlake.plans import insights
from tests.comparing import assert_rows_equal, query_duckdb, to_sorted_tuples

EXACT_BUYER_COUNTS_SQL = """
SELECT order_item_product_id, count(DISTINCT order_customer_id)
FROM order_items JOIN retail_orders ON order_item_order_id = orders_id
WHERE order_item_product_id IS NOT NULL AND order_customer_id IS NOT NULL
GROUP BY ROLLUP (order_item_product_id)
"""

SORTED_SUBTOTALS_SQL = """
SELECT order_item_product_id, list(order_item_subtotal ORDER BY order_item_subtotal)
FROM order_items WHERE isfinite(order_item_subtotal) GROUP BY ALL
"""

EXACT_LINE_COUNTS_SQL = """
SELECT order_item_product_id AS id, count(*) FROM order_items WHERE id IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = dict(
        to_sorted_tuples(query_duckdb(data_dir, EXACT_BUYER_COUNTS_SQL))
    )
    approx_counts = to_sorted_tuples(insights.approx_distinct_buyers(spark, data_dir))
    assert [product_id for product_id, _ in approx_counts] == list(exact_counts)
    assert dict(approx_counts) == pytest.approx(exact_counts, rel=0.05)


def test_buyer_estimates_do_not_depend_on_duplicates_or_partitioning(spark):
    orders_df = spark.range(90_000).selectExpr(
        "id AS orders_id", "id AS order_customer_id"
    )
    items_df = spark.range(90_000).selectExpr(
        "id order_item_order_id", "id % 2 order_item_product_id"
    )
    expected_df = estimates.estimate_distinct_buyers(orders_df, items_df.coalesce(1))
    assert_rows_equal(
        estimates.estimate_distinct_buyers(
            orders_df, items_df.union(items_df).repartition(5)
        ),
        expected_df,
    )


def test_buyer_estimates_avoid_many_to_many_join_explosion(spark):
    orders_df = spark.range(200_000).selectExpr(
        "1L AS orders_id", "id AS order_customer_id"
    )
    items_df = spark.range(90_000).selectExpr(
        "1L order_item_order_id", "id % 9 order_item_product_id"
    )
    approx_counts = dict(
        to_sorted_tuples(estimates.estimate_distinct_buyers(orders_df, items_df))
    )
    assert approx_counts == pytest.approx(
        dict.fromkeys([None, *range(9)], 200_000), rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sorted_subtotals = dict(
        to_sorted_tuples(query_duckdb(data_dir, SORTED_SUBTOTALS_SQL))
    )
    approx_quantiles = to_sorted_tuples(
        insights.approx_subtotal_quantiles(spark, data_dir)
    )
    assert [row[0] for row in approx_quantiles] == list(sorted_subtotals)
    for product_id, count, *values in approx_quantiles:
        assert count == len(sorted_subtotals[product_id])
        for quantile, value in zip(estimates.QUANTILES.values(), values, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                value in sorted_subtotals[product_id][max(min_rank - 1, 0) : max_rank]
            )


def assert_heavy_hitters(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        product_id
        for product_id in exact_counts
        if exact_counts[product_id] >= 0.01 * total
    } <= approx_counts.keys()
    for product_id, estimate in approx_counts.items():
        assert exact_counts[product_id] >= 0.005 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.002 * total


def test_finds_heavy_hitter_products(spark, data_dir):
    exact_counts = dict(to_sorted_tuples(query_duckdb(data_dir, EXACT_LINE_COUNTS_SQL)))
    assert_heavy_hitters(
        dict(to_sorted_tuples(insights.approx_heavy_products(spark, data_dir))),
        exact_counts,
    )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id < 3000 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END"
    items_df = spark.range(300_000, numPartitions=3).selectExpr(
        f"{product_expr} order_item_product_id"
    )
    exact_counts = dict(
        to_sorted_tuples(items_df.groupBy("order_item_product_id").count())
    )
    assert_heavy_hitters(
        dict(to_sorted_tuples(estimates.find_frequent_products(items_df))), exact_counts
    )
