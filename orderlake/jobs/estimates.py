"""Approximate product statistics computed with mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from orderlake.functions.money import is_finite
from orderlake.jobs.gold import with_order_details
from orderlake.operators.joins import lookup, matching
from orderlake.operators.rows import union_all, drop_null_rows
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _lane(df: DataFrame) -> Column:
    """Assign each partition to a bucket so that sketches are merged in a two-stage aggregation."""
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
    return (spark_partition_id() % num_buckets).alias("lane")


def estimate_distinct_buyers(
    orders: DataFrame, lines: DataFrame, lg_nom_entries: int = 13
) -> DataFrame:
    """Estimate distinct `buyers` per product, plus an overall row with a null product id.

    The Theta sketch is exact up to `2 ** lg_nom_entries` buyers. Beyond that its relative standard
    error is about one over the square root of that number, 1.1% by default.
    """
    order_products = lines.selectExpr(
        "order_item_order_id", "order_item_product_id AS product_id"
    ).dropna()
    order_buyers = orders.selectExpr("orders_id", "order_customer_id AS buyer").dropna()
    buyer_sketch = theta_sketch_agg("buyer", lg_nom_entries).alias("sketch")
    merged_sketch = theta_union_agg("sketch", lg_nom_entries).alias("sketch")

    min_buyers = order_buyers.groupBy("orders_id").agg(
        F.min("buyer").alias("buyer"),
        (F.min("buyer") < F.max("buyer")).alias("has_several"),
    )
    purchases = drop_null_rows(with_order_details(order_products, min_buyers), "buyer")
    min_buyer_sketches = purchases.groupBy("product_id", _lane(lines)).agg(buyer_sketch)

    # Rows with the same order id may reference different customers. Build one sketch per such
    # order to avoid the fan-out of a many-to-many join with its lines.
    multi_buyer_orders = matching(
        order_buyers, min_buyers.filter("has_several"), "orders_id"
    )
    order_sketches = materialize(
        multi_buyer_orders.groupBy("orders_id").agg(buyer_sketch)
    )
    join_keys = {"order_item_order_id": "orders_id"}
    multi_buyer_sketches = lookup(
        matching(order_products, order_sketches, join_keys).distinct(),
        order_sketches,
        join_keys,
    )

    partial_sketches = union_all(
        df.select("product_id", "sketch")
        for df in (min_buyer_sketches, multi_buyer_sketches)
    )
    product_sketches = partial_sketches.groupBy("product_id").agg(merged_sketch)
    overall_sketch = product_sketches.select(merged_sketch)
    return product_sketches.unionByName(
        overall_sketch, allowMissingColumns=True
    ).select("product_id", theta_sketch_estimate("sketch").alias("buyers"))


def estimate_subtotal_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate subtotal quantiles per product, with a rank error of at most `1 / accuracy`."""
    estimates = percentile_approx(
        "order_item_subtotal", list(QUANTILES.values()), accuracy
    )
    product_stats = (
        lines.filter(is_finite("order_item_subtotal"))
        .groupBy(col("order_item_product_id").alias("product_id"))
        .agg(count("*").alias("line_count"), estimates.alias("estimates"))
    )
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return product_stats.select("product_id", "line_count", *quantile_columns)


def find_frequent_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every product with at least `min_share` of all lines in a single pass.

    Products below half that share are never returned. The sketch tracks enough products to bound
    the error in each estimated share by `min_share / 20`.
    """
    cutoff = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(70 / min_share)
    sketch = expr(
        f"approx_top_k_accumulate(order_item_product_id, {max_items_tracked})"
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    frequency_estimates = (
        drop_null_rows(lines, "order_item_product_id")
        .groupBy(_lane(lines))
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        .groupBy(lit("all lanes"))
        .agg(top_k.alias("top"), F.sum("lines").alias("all_lines"))
    )
    return (
        frequency_estimates.select(
            inline("top").alias("product_id", "estimated_lines"), "all_lines"
        )
        .filter(col("estimated_lines") >= cutoff * col("all_lines"))
        .drop("all_lines")
    )
