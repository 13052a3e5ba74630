"""Seller and product performance reports, for deciding what to stock and promote."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from orderlake.functions.money import finite_or_null, to_money, total
from orderlake.functions.text import trim_upper
from orderlake.jobs.gold import deduplicate_orders, summarize_per_product
from orderlake.operators.blocks import with_running_total
from orderlake.operators.rows import drop_null_rows
from orderlake.operators.sizing import tasks_for
from orderlake.operators.skew import salted_left_join, deduplicate_and_repartition

# Cumulative revenue share thresholds at which classes A and B end.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def seller_scorecard(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each seller's product counts, sales, and order line cancellation and return rates.

    Seller names and statuses are normalized. Lines for unknown products have no seller and are
    excluded. The rates are null for sellers with no sales.
    """

    def aggregate_sales(lines_df: DataFrame) -> DataFrame:
        return lines_df.groupBy(col("order_item_product_id").alias("product_id")).agg(
            count("*").alias("lines"),
            F.sum(finite_or_null("order_item_subtotal")).alias("revenue"),
            count_if(col("status") == "CANCELLED").alias("cancelled"),
            count_if(col("status") == "RETURNED").alias("returned"),
        )

    status = trim_upper("order_status").alias("status")
    statuses_df = deduplicate_orders(orders, lines).select("orders_id", status)
    sales_df = summarize_per_product(lines, statuses_df, aggregate_sales)
    num_tasks = tasks_for(products)
    return (
        salted_left_join(
            deduplicate_and_repartition(products, num_tasks),
            sales_df,
            "product_id",
            {},
            tasks=num_tasks,
        )
        .groupBy(trim_upper("product_owner").alias("seller"))
        .agg(
            count("*").alias("products_listed"),
            count("lines").alias("products_sold"),
            total("lines").alias("line_count"),
            total("revenue").alias("revenue"),
            (F.sum("cancelled") / F.sum("lines")).alias("cancel_rate"),
            (F.sum("returned") / F.sum("lines")).alias("return_rate"),
        )
    )


def classify_products_abc(lines: DataFrame) -> DataFrame:
    """Assign an ABC class to each product with positive revenue, by cumulative revenue share.

    Products are ranked by descending revenue in exact cents, with ties broken by lowest id.
    Class A extends until it reaches 80% of total revenue, B until 95%, and the rest is C.
    """
    product_revenue_df = (
        drop_null_rows(lines, "order_item_product_id")
        .distinct()
        .groupBy(col("order_item_product_id").alias("product_id"))
        .agg(F.sum(to_money("order_item_subtotal")).alias("revenue"))
        .filter(col("revenue") > 0)
    )
    revenue = col("revenue")
    running_total = col("so_far")
    ranked_df = with_running_total(
        product_revenue_df, [revenue.desc(), "product_id"], revenue, "so_far"
    )
    total_revenue = ranked_df.select(F.sum(revenue)).scalar()
    abc_class = (
        when(running_total - revenue < total_revenue * CLASS_A_SHARE, "A")
        .when(running_total - revenue < total_revenue * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        revenue,
        (running_total.cast("double") / total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
