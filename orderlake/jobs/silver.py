"""Clean and deduplicate stored rows into Silver tables with one row per id.

Cleaning runs before deduplication, so the result does not depend on whitespace padding or input
order: the greatest cleaned row of each id is always kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, when

from orderlake.concurrency import map_concurrently
from orderlake.functions.money import MONEY_TYPE, to_money
from orderlake.functions.text import trim_to_null, trim_upper
from orderlake.operators.rows import any_null, one_per_id
from orderlake.sources.lake import Lake

MAX_AGE = 120


def clean_orders(orders: DataFrame) -> DataFrame:
    """Normalize statuses and deduplicate orders, counting each order's `source_rows`."""
    normalized = orders.withColumn("order_status", trim_upper("order_status"))
    return one_per_id(normalized, source_rows=count("*"))


def clean_order_items(lines: DataFrame) -> DataFrame:
    """Convert amounts to exact cents and derive missing subtotals from quantity and price."""
    price = to_money("order_item_product_price")
    derived_subtotal = (col("order_item_quantity") * price).try_cast(MONEY_TYPE)
    amounts = {
        "order_item_subtotal": coalesce(
            to_money("order_item_subtotal"), derived_subtotal
        ),
        "order_item_product_price": price,
    }
    return one_per_id(lines.withColumns(amounts))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim string columns and null out ages that are not integers from 0 to `MAX_AGE`."""
    age = when(
        col("customer_age").rlike(r"\A[0-9]{1,3}\z"), col("customer_age").cast("int")
    )
    return one_per_id(
        _trim_string_columns(customers).withColumn(
            "customer_age", when(age <= MAX_AGE, age)
        )
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Trim string columns and null out prices below one cent."""
    price = to_money("product_price")
    return one_per_id(
        _trim_string_columns(products).withColumn(
            "product_price", when(price > 0, price)
        )
    )


def _trim_string_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: trim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


@dataclass(frozen=True)
class CleaningSpec:
    """A table's required non-null columns and the cleaning function for its valid rows."""

    required: Sequence[str]
    clean: Callable[[DataFrame], DataFrame]


CLEANING_SPECS = {
    "orders": CleaningSpec(["orders_id"], clean_orders),
    "order_items": CleaningSpec(
        [
            "order_item_id",
            "order_item_order_id",
            "order_item_product_id",
            "order_item_quantity",
        ],
        clean_order_items,
    ),
    "customers": CleaningSpec(["customer_id"], clean_customers),
    "products": CleaningSpec(["product_id"], clean_products),
}


def write_silver(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Clean `df`, write it to the Silver table `name` and return that table.

    Rejected rows are written unchanged to the matching quarantine table, plus `missing_column`.
    """
    spec = CLEANING_SPECS[name]
    missing_column = coalesce(
        *[when(isnull(column), column) for column in spec.required]
    )
    is_incomplete = any_null(*spec.required)
    outputs = {
        lake.silver(name): spec.clean(df.filter(~is_incomplete)),
        lake.quarantine(name): df.filter(is_incomplete).withColumn(
            "missing_column", missing_column
        ),
    }
    map_concurrently(lake.spark, lambda table: table.overwrite(outputs[table]), outputs)
    return lake.silver(name).read()
