"""Synthetic data sources: ID ranges, a streaming counter and generated web orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.draws import DeterministicRandom
from orderlake.session import get_shuffle_partitions

# Allowed values for the categorical fields of a web order.
STATUSES = ("Pending", "Shipped", "Delivered")
CATEGORIES = ("Electronics", "Clothing", "Books", "Beauty", "Toys")
WEBSITES = ("Amazon", "eBay", "Walmart", "Alibaba")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Cash on Delivery")

FIRST_ORDER_DATE = date(1970, 1, 1)
LAST_ORDER_DATE = date(2023, 2, 16)
DEFAULT_SEED = 42


def id_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Return the integers from `start` (inclusive) to `end` (exclusive) in an `id` column."""
    return spark.range(start, end)


def stream_counter(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Stream an unbounded counter from 0, with `tick_value` and `tick_time` columns."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return rate_df.select(
        col("value").alias("tick_value"), col("timestamp").alias("tick_time")
    )


def generate_synthetic_orders(
    ticks_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one web order per `tick_value` in a batch or streaming DataFrame.

    Each order depends only on the seed and its tick, so the output is deterministic across
    retries, restarts and repartitioning.
    """
    rng = DeterministicRandom(seed, col("tick_value"))
    order_cols = {
        "order_id": rng.uuid("order"),
        "customer_id": rng.uuid("customer"),
        "order_status": rng.choice("status", STATUSES),
        "product_id": rng.uuid("product"),
        "category": rng.choice("category", CATEGORIES),
        "product_name": rng.word("product name"),
        "brand": rng.word("brand"),
        "websites": rng.choice("website", WEBSITES),
        "order_location": rng.town("location"),
        "price": rng.integer("price in cents", 10_00, 500_00) / 100,
        "quantity": rng.integer("quantity", 1, 5),
        "order_date": rng.day("date", FIRST_ORDER_DATE, LAST_ORDER_DATE).cast("string"),
        "shipping_address": rng.address("address"),
        "payment_method": rng.choice("payment", PAYMENT_METHODS),
    }
    # Repartition before generating, since an order is roughly 50x the size of its tick.
    repartitioned_df = ticks_df.select("tick_value").repartition(
        get_shuffle_partitions(ticks_df.sparkSession), "tick_value"
    )
    return repartitioned_df.withColumns(order_cols)
