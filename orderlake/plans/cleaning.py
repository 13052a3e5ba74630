"""Plans for cleaning the stored tables into the Silver zone and quarantining rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.silver import write_silver
from orderlake.plans import shared_sql as sql
from orderlake.schemas import FEEDS
from orderlake.sources.dataset import FEED_TO_TABLE, read_table
from orderlake.sources.lake import Lake


def _clean_to_silver(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return write_silver(
        Lake.scratch(spark), feed, read_table(spark, data_dir, FEED_TO_TABLE[feed])
    )


def _deduplicate_by_id_sql(feed: str, source_sql: str) -> str:
    return f"SELECT * FROM {sql.max_row_per_id(f'({source_sql})', FEEDS[feed].names)}"


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated orders to Silver with a normalised status and a source row count."""
    return _clean_to_silver(spark, data_dir, "orders")


CLEAN_ORDERS_SQL = _deduplicate_by_id_sql(
    "orders",
    f"""SELECT * REPLACE ({sql.trimmed_upper("order_status")} AS order_status),
        count(*) OVER (PARTITION BY orders_id) AS source_rows
    FROM retail_orders""",
)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete, deduplicated order lines to Silver with amounts as two-place decimals."""
    return _clean_to_silver(spark, data_dir, "order_items")


CLEAN_ORDER_ITEMS_SQL = _deduplicate_by_id_sql(
    "order_items",
    """SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
        coalesce(try_cast(order_item_subtotal::DOUBLE AS DECIMAL(18, 2)),
            try_cast(order_item_quantity * price::DECIMAL(28, 2) AS DECIMAL(18, 2)))
            AS order_item_subtotal,
        price AS order_item_product_price
    FROM (SELECT *, try_cast(order_item_product_price::DOUBLE AS DECIMAL(18, 2)) AS price
        FROM order_items)
    WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
        AND order_item_quantity IS NOT NULL""",
)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated customers to Silver with trimmed strings and a numeric age."""
    return _clean_to_silver(spark, data_dir, "customers")


CLEAN_CUSTOMERS_SQL = _deduplicate_by_id_sql(
    "customers",
    f"""SELECT * REPLACE (
        CASE WHEN regexp_full_match(customer_age, '[0-9][0-9]?[0-9]?')
            AND try_cast(customer_age AS INTEGER) <= 120
        THEN try_cast(customer_age AS INTEGER) END AS customer_age)
    FROM (SELECT customer_id, {sql.trimmed("COLUMNS(* EXCLUDE (customer_id, customer_orderid))")},
        customer_orderid FROM retail_customers)""",
)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated products to Silver with trimmed strings and a positive decimal price."""
    return _clean_to_silver(spark, data_dir, "products")


CLEAN_PRODUCTS_SQL = _deduplicate_by_id_sql(
    "products",
    f"""SELECT product_id, product_quantity, {sql.trimmed("product_size")} AS product_size,
        {sql.trimmed("product_owner")} AS product_owner,
        CASE WHEN price > 0 THEN price END AS product_price,
        {sql.trimmed("product_site")} AS product_site
    FROM (SELECT *, try_cast(product_price::DOUBLE AS DECIMAL(18, 2)) AS price
        FROM retail_products)""",
)
