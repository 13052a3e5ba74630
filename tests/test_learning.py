"""Evaluate the models on held-out orders and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from orderlake.jobs import gold
from orderlake.learning import cancellations, forecast, recommendations, segments
from orderlake.plans import models, reporting, shared_sql
from orderlake.plans.models import TRAINING_CUTOFF
from orderlake.schemas import ORDER_ITEMS, ORDERS
from orderlake.sources.dataset import read_sales
from tests.comparing import assert_rows_equal, query_duckdb, to_sorted_tuples

PURCHASES_SQL = f"""
SELECT DISTINCT order_customer_id, order_item_product_id, orders_date < DATE '{TRAINING_CUTOFF}'
FROM {shared_sql.ORDERS} JOIN order_items ON order_item_order_id = orders_id
"""

LATER_ORDERS_SQL = f"""
SELECT orders_id, upper(trim(order_status, ' ')) IS NOT DISTINCT FROM 'CANCELLED'
FROM {shared_sql.ORDERS} WHERE orders_date >= DATE '{TRAINING_CUTOFF}'
"""

DAILY_ORDERS_SQL = f"SELECT orders_date, count(*) FROM {shared_sql.ORDERS} GROUP BY ALL"


def get_validated_recommendations(spark, data_dir):
    """Validate recommendations and return the recommended, training and holdout products per customer."""
    recommended = defaultdict(list)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer_id, product_id, is_train in to_sorted_tuples(
        query_duckdb(data_dir, PURCHASES_SQL)
    ):
        if None not in (customer_id, product_id, is_train):
            (train if is_train else holdout)[customer_id].add(product_id)
    for customer_id, *row in sorted(
        models.recommend_products(spark, data_dir).collect()
    ):
        recommended[customer_id].append(row)

    catalogue = set().union(*train.values())
    assert recommended.keys() == {
        customer for customer, purchased in train.items() if catalogue - purchased
    }
    for customer_id, ranked_rows in recommended.items():
        ranks, products, scores = zip(*ranked_rows)
        eligible = catalogue - train[customer_id]
        assert list(ranks) == list(range(1, min(10, len(eligible)) + 1))
        assert len(eligible.intersection(products)) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
        recommended[customer_id] = products
    return recommended, train, holdout


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    recommended, train, holdout = get_validated_recommendations(spark, medium_dir)
    buyer_counts = Counter(
        product_id for purchased in train.values() for product_id in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    hits = baseline_hits = 0
    for customer_id, purchased in train.items():
        candidates = [
            product_id for product_id in bestsellers if product_id not in purchased
        ]
        hits += len(holdout[customer_id].intersection(recommended[customer_id]))
        baseline_hits += len(holdout[customer_id].intersection(candidates[:10]))
    assert hits > 1.5 * baseline_hits


def test_recommendations_are_valid_for_small_catalogue(spark, awkward_dir):
    get_validated_recommendations(spark, awkward_dir)


def test_recommends_remaining_products_when_most_are_already_purchased(spark, rows):
    heavy_buyer_df = spark.range(3000).selectExpr(
        "1L customer_id", "id product_id", "1L times"
    )
    other_buyer_df = rows(heavy_buyer_df.schema, (2, 5000, 1), (2, 5001, 1))
    result_df = recommendations.recommend(heavy_buyer_df.union(other_buyer_df))
    assert_rows_equal(
        result_df.where("customer_id = 1").select("product_id"), [(5000,), (5001,)]
    )
    assert result_df.where("customer_id = 2").count() == 10


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    result_df = models.segment_customers(spark, medium_dir)
    expected_metrics = query_duckdb(medium_dir, reporting.CUSTOMER_VALUE_SQL).select(
        result_df.columns[:-1]
    )
    assert_rows_equal(result_df.drop("segment"), expected_metrics)
    customers_pdf = result_df.toArrow().to_pandas()
    log_rfm = np.log1p(customers_pdf[list(segments.RFM_COLUMNS)].clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    residuals = features - features.groupby(customers_pdf.segment).transform("mean")
    assert set(customers_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()


@pytest.mark.parametrize(
    "revenues, expected", [([0.0, -5.0, 0.0], 1), ([9.0, 0.0, 9.0, -1.0], 2)]
)
def test_identical_features_map_to_same_segment(rows, revenues, expected):
    schema = "customer_id bigint, recency_days int, order_count bigint, revenue double"
    customers_df = rows(
        schema, *[(n, 3, 1, revenue) for n, revenue in enumerate(revenues)]
    )
    assert (
        segments.segment(customers_df).select("segment").distinct().count() == expected
    )


def test_cancellation_model_meets_minimum_holdout_auc(spark, medium_dir):
    orders_pdf = models.predict_cancellation(spark, medium_dir).toArrow().to_pandas()
    num_cancelled = orders_pdf.was_cancelled.sum()
    u_statistic = (
        orders_pdf.probability.rank()[orders_pdf.was_cancelled].sum()
        - num_cancelled * (num_cancelled + 1) / 2
    )
    assert u_statistic / (num_cancelled * (len(orders_pdf) - num_cancelled)) >= 0.6


def test_every_holdout_order_has_valid_probability(spark, awkward_dir):
    result_df = models.predict_cancellation(spark, awkward_dir)
    scored_df = result_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_rows_equal(scored_df, query_duckdb(awkward_dir, LATER_ORDERS_SQL))


def test_holdout_labels_do_not_leak_into_cancellation_risk(spark, small_dir):
    totals_df = gold.order_totals(*read_sales(spark, small_dir))
    is_holdout = col("orders_date") >= TRAINING_CUTOFF
    altered_status = when(is_holdout, "CANCELLED").otherwise(col("order_status"))
    predictions = [
        cancellations.predict_cancellation_risk(orders_df, TRAINING_CUTOFF).drop(
            "was_cancelled"
        )
        for orders_df in (
            totals_df,
            totals_df.withColumn("order_status", altered_status),
        )
    ]
    assert_rows_equal(*predictions)


def test_risk_falls_back_to_base_rate_for_single_class_training_data(rows):
    orders_df = rows(
        ORDERS,
        (1, date(2022, 1, 1), 1, "PAID"),
        (2, TRAINING_CUTOFF, None, "cancelled"),
    )
    totals_df = gold.order_totals(orders_df, rows(ORDER_ITEMS))
    assert_rows_equal(
        cancellations.predict_cancellation_risk(totals_df, TRAINING_CUTOFF),
        [(2, True, 0.0)],
    )


def test_forecast_outperforms_recent_mean_baseline(spark, large_dir):
    daily_counts = dict(to_sorted_tuples(query_duckdb(large_dir, DAILY_ORDERS_SQL)))
    days, actual, predicted = zip(
        *to_sorted_tuples(models.forecast_daily_orders(spark, large_dir))
    )
    assert list(days) == [
        max(filter(None, daily_counts)) - timedelta(n) for n in reversed(range(28))
    ]
    assert list(actual) == [daily_counts[day] for day in days]
    baseline = np.mean([daily_counts[day - timedelta(28)] for day in days])
    assert (
        np.abs(np.subtract(actual, predicted)).sum()
        <= 0.8 * np.abs(actual - baseline).sum()
    )


def test_forecast_trains_on_full_history(rows):
    monday = date(2023, 3, 6)
    last_week = [(monday - timedelta(days_ago), 10) for days_ago in range(1, 8)]
    historical_spike = (monday - timedelta(700), 900)
    daily_df = rows(
        "orders_date date, actual_orders bigint", *last_week, historical_spike
    )
    monday_row, tuesday_row = sorted(
        forecast.forecast_daily_orders(daily_df, monday, 2).collect()
    )
    assert monday_row.forecast_orders > 2 * tuesday_row.forecast_orders


def test_backtest_excludes_holdout_days_from_training(rows):
    end_date = date(2023, 3, 1)
    train_rows = [(0, end_date - timedelta(28), 1, None), (1, None, 1, None)]
    holdout_rows = [
        (2 + days_ago, end_date - timedelta(days_ago), 1, None)
        for days_ago in range(28)
    ]
    sparse_df = forecast.backtest(rows(ORDERS, *train_rows, holdout_rows[0]))
    dense_df = forecast.backtest(rows(ORDERS, *train_rows, *holdout_rows))
    assert_rows_equal(sparse_df.drop("actual_orders"), dense_df.drop("actual_orders"))
    assert_rows_equal(sparse_df.groupBy("actual_orders").count(), [(0, 27), (1, 1)])


@pytest.mark.parametrize(
    "plan",
    [
        models.recommend_products,
        models.segment_customers,
        models.predict_cancellation,
        models.forecast_daily_orders,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()
