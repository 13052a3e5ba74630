"""Predict order cancellation risk with logistic regression trained on historical orders."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
)

from orderlake.functions.text import trim_upper
from orderlake.operators.joins import lookup
from orderlake.operators.rows import drop_null_rows
from orderlake.sources.scratch import materialize

# Smooth each customer's cancellation rate with this many pseudo-orders at the global rate.
PRIOR_ORDERS = 10


def predict_cancellation_risk(order_totals: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before `cutoff` and predict a cancellation `probability` from then on.

    Features are the order's revenue and line count and the customer's historical cancellation
    rate. Only statuses from before the cutoff are used; `was_cancelled` is returned for evaluation.
    """
    is_cancelled = trim_upper("order_status").eqNullSafe("CANCELLED")
    orders = materialize(
        drop_null_rows(order_totals, "orders_date").select(
            "orders_id",
            "order_customer_id",
            "line_count",
            "revenue",
            (col("orders_date") < cutoff).alias("is_earlier"),
            is_cancelled.alias("was_cancelled"),
        )
    )
    train_orders = orders.filter("is_earlier")
    test_orders = orders.filter(~col("is_earlier"))
    label = col("was_cancelled").cast("double")
    global_rate = train_orders.select(avg(label)).first()[0] or 0.0
    if global_rate in (0.0, 1.0):
        return test_orders.select(
            "orders_id", "was_cancelled", lit(global_rate).alias("probability")
        )

    customer_history = materialize(
        train_orders.groupBy("order_customer_id").agg(
            count("*").alias("placed"), F.sum(label).alias("cancelled")
        )
    )
    order_count = col("placed")
    cancel_count = col("cancelled")
    # Leave-one-out encoding: exclude each order from its customer's history to avoid label leakage.
    train_features = lookup(train_orders, customer_history, "order_customer_id").select(
        label.alias("label"),
        _build_features(order_count - 1, cancel_count - label, global_rate),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_features)
    test_features = lookup(test_orders, customer_history, "order_customer_id").select(
        "*", _build_features(order_count, cancel_count, global_rate)
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(test_features).select(
        "orders_id", "was_cancelled", probability
    )


def _build_features(
    order_count: Column, cancel_count: Column, global_rate: float
) -> Column:
    smoothed_rate = (cancel_count + PRIOR_ORDERS * global_rate) / (
        order_count + PRIOR_ORDERS
    )
    rate = coalesce(smoothed_rate, lit(global_rate))
    log_revenue = log1p(greatest("revenue", lit(0)))
    features = array(
        log(rate / (1 - rate)),
        log_revenue,
        log_revenue * log_revenue,
        log1p("line_count"),
    )
    return array_to_vector(features).alias("features")
