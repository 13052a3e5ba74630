"""Plans for ingesting the CSV export and profiling the stored tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.concurrency import map_concurrently
from orderlake.jobs import bronze, erasure, status_revenue
from orderlake.operators.rows import preview
from orderlake.plans import shared_sql as sql
from orderlake.schemas import FEEDS, ORDER_ITEMS
from orderlake.sources.dataset import FEED_TO_TABLE, read_table
from orderlake.sources.feeds import read_feed, unpack_export
from orderlake.sources.lake import Lake

ACTIVE_SINCE = date(2022, 1, 1)


def _build_lake_with_feeds(
    spark: SparkSession, data_dir: str, feeds: Collection[str], keep_order: bool = False
) -> Lake:
    lake = Lake.scratch(spark)
    unpack_export(read_table(spark, data_dir, "csv_lines"), lake, feeds, keep_order)
    return lake


def _load(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_feed(_build_lake_with_feeds(spark, data_dir, [feed]), feed)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six CSV feeds into tables and return row, null and distinct counts per column."""
    return bronze.load_feeds(_build_lake_with_feeds(spark, data_dir, FEEDS))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {sql.feed_lines_subquery(feed)}"""
    for feed, schema in FEEDS.items()
    for column in schema.names
)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order line feed, setting unparseable numbers to null without dropping the row."""
    return _load(spark, data_dir, "order_items")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders feed, ignoring any time component in the order date."""
    return _load(spark, data_dir, "orders")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers feed, keeping quoted addresses intact and ages and codes as strings."""
    return _load(spark, data_dir, "customers")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalogue feed."""
    return _load(spark, data_dir, "products")


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the categories lookup feed."""
    return _load(spark, data_dir, "categories")


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the departments lookup feed."""
    return _load(spark, data_dir, "departments")


LOADED_ORDER_ITEMS_SQL = sql.feed_rows_query("order_items")
LOADED_ORDERS_SQL = sql.feed_rows_query("orders")
LOADED_CUSTOMERS_SQL = sql.feed_rows_query("customers")
LOADED_PRODUCTS_SQL = sql.feed_rows_query("products")
LOADED_CATEGORIES_SQL = sql.feed_rows_query("categories")
LOADED_DEPARTMENTS_SQL = sql.feed_rows_query("departments")


def distinct_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw status values in the orders feed, including null."""
    return bronze.order_statuses(load_orders(spark, data_dir))


ORDER_STATUSES_SQL = (
    f"SELECT DISTINCT order_status FROM {sql.feed_lines_subquery('orders')}"
)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that do not match their feed's schema, with the rejection reason."""
    quarantine_table = Lake.scratch(spark).quarantine("csv_lines")
    quarantine_table.overwrite(
        bronze.find_invalid_lines(read_table(spark, data_dir, "csv_lines"))
    )
    return quarantine_table.read()


def _malformed_lines_sql(feed: str) -> str:
    columns = FEEDS[feed].names
    parse_error_cases = " ".join(
        f"WHEN fields[{index}] <> '' AND {column} IS NULL THEN '{column}'"
        for index, column in enumerate(columns, start=1)
    )
    return f"""
    SELECT line_id, source_table, line_text,
        CASE WHEN fields[1] = '{columns[0]}' THEN 'header'
            WHEN len(fields) < {len(columns)} THEN 'too_few_fields'
            WHEN len(fields) > {len(columns)} THEN 'too_many_fields'
            WHEN CASE {parse_error_cases} END IS NOT NULL THEN 'bad_value'
            WHEN fields[1] = '' THEN 'missing_id' END AS reason,
        CASE WHEN reason = 'bad_value' THEN CASE {parse_error_cases} END END AS bad_column
    FROM {sql.feed_lines_subquery(feed)} WHERE reason IS NOT NULL"""


MALFORMED_LINES_SQL = " UNION ALL ".join(_malformed_lines_sql(feed) for feed in FEEDS)


def csv_upsert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV export into the six stored tables and return change counts per table."""
    lake = _build_lake_with_feeds(spark, data_dir, FEEDS, keep_order=True)

    def seed_bronze_table(feed: str) -> int:
        return lake.bronze(feed).overwrite(
            read_table(spark, data_dir, FEED_TO_TABLE[feed])
        )

    map_concurrently(spark, seed_bronze_table, FEEDS)
    return bronze.upsert_bronze_tables(lake)


def _refresh_counts_sql(feed: str) -> str:
    columns = FEEDS[feed].names
    target = FEED_TO_TABLE[feed]
    change_condition = " OR ".join(
        f"old.{col} IS DISTINCT FROM new.{col}" for col in columns[1:]
    )
    source = sql.latest_feed_rows(feed)
    return f"""
    SELECT '{feed}' AS source_table, rejected, inserted, updated,
        stored - updated AS unchanged, stored + inserted AS final_rows
    FROM (SELECT
        (SELECT count(*) FROM {sql.feed_lines_subquery(feed)} WHERE {columns[0]} IS NULL) AS rejected,
        (SELECT count(*) FROM {source} ANTI JOIN {target} USING ({columns[0]})) AS inserted,
        (SELECT count(*) FROM {target} AS old JOIN {source} AS new USING ({columns[0]})
            WHERE {change_condition}) AS updated,
        (SELECT count(*) FROM {target}) AS stored)"""


REFRESH_COUNTS_SQL = " UNION ALL ".join(_refresh_counts_sql(feed) for feed in FEEDS)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold revenue by day and status from the raw order and order line feeds via Silver."""
    lake = _build_lake_with_feeds(
        spark, data_dir, ["orders", "order_items"], keep_order=True
    )
    return status_revenue.build_from_feeds(lake)


EXPORTED_STATUS_REVENUE_SQL = f"""
SELECT orders_date, {sql.trimmed_upper("order_status")} AS order_status,
    count(DISTINCT orders_id) AS order_count, count(order_item_id) AS line_count,
    {sql.REVENUE} AS revenue
FROM {sql.latest_feed_rows("orders")}
LEFT JOIN {sql.latest_feed_rows("order_items")} ON order_item_order_id = orders_id
GROUP BY 1, 2
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 order lines in sort order, independent of the table's physical layout."""
    return preview(read_table(spark, data_dir, "order_items"))


PREVIEW_LINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY {", ".join(ORDER_ITEMS.names)}))::INTEGER AS row_no, *
FROM order_items QUALIFY row_no <= 20
"""


def erase_dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new lake without dormant customers and count the remaining records per location."""
    lake = _build_lake_with_feeds(spark, data_dir, ["customers"])
    target_lake = Lake.scratch(spark)
    for feed in ("customers", "orders"):
        lake.bronze(feed).overwrite(read_table(spark, data_dir, FEED_TO_TABLE[feed]))
    erasure.erase_dormant(lake, ACTIVE_SINCE, target_lake)
    return erasure.count_customer_records(target_lake)


REMAINING_CUSTOMERS_SQL = f"""
WITH dormant AS (
    SELECT customer_id FROM retail_customers WHERE customer_id IS NOT NULL
    EXCEPT SELECT order_customer_id FROM retail_orders WHERE orders_date >= DATE '{ACTIVE_SINCE}')
SELECT place, customer_id, count(*) AS row_count
FROM (SELECT 'retail_customers' AS place, customer_id
        FROM retail_customers ANTI JOIN dormant USING (customer_id)
    UNION ALL SELECT 'bronze_customers', customer_id
        FROM {sql.feed_lines_subquery("customers")} ANTI JOIN dormant USING (customer_id)
    UNION ALL SELECT 'retail_orders', if(customer_id IS NULL, order_customer_id, NULL)
        FROM retail_orders LEFT JOIN dormant ON customer_id = order_customer_id)
GROUP BY ALL
"""
