"""Plans for writes, DML operations and time travel on versioned tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderlake.functions.money import total
from orderlake.jobs import changes
from orderlake.jobs.lifecycle import run_lifecycle
from orderlake.operators.mutations import assign_from_source
from orderlake.operators.rows import count_row_occurrences
from orderlake.plans import shared_sql as sql
from orderlake.plans.loading import load_products
from orderlake.sources.dataset import read_table, create_versioned_copy
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.synthetic import id_range

OPEN_SINCE = date(2023, 1, 1)


def range_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ids in the range [n, 2n), where n is the number of counter ticks."""
    tick_count = read_table(spark, data_dir, "counter_ticks").count()
    return id_range(spark, tick_count, 2 * tick_count)


NEXT_IDS_SQL = (
    "SELECT count(*) OVER () + row_number() OVER () - 1 AS id FROM counter_ticks"
)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run create, overwrite, update, delete and merge, then count the rows per version and id."""
    ticks_df = read_table(spark, data_dir, "counter_ticks").selectExpr(
        "tick_value AS id"
    )
    order_ids_df = read_table(spark, data_dir, "retail_orders").selectExpr(
        "orders_id AS id"
    )
    table = run_lifecycle(
        new_scratch_path(spark),
        first=ticks_df,
        replacement=order_ids_df,
        merged=ticks_df,
    )
    return count_row_occurrences(table.read_all_versions())


IDS_BY_VERSION_SQL = """
WITH ticks AS (SELECT tick_value AS id FROM counter_ticks),
overwritten AS (SELECT orders_id AS id FROM retail_orders),
updated AS (SELECT CASE WHEN id % 2 = 0 THEN id + 100 ELSE id END AS id FROM overwritten),
deleted AS (SELECT id FROM updated WHERE (id % 2 = 0) IS NOT TRUE),
merged AS (SELECT id FROM deleted UNION ALL SELECT id FROM ticks ANTI JOIN deleted USING (id))
SELECT table_version, id, count(*) AS copies
FROM (SELECT 0 AS table_version, id FROM ticks
    UNION ALL SELECT 1, id FROM overwritten
    UNION ALL SELECT 2, id FROM updated
    UNION ALL SELECT 3, id FROM deleted
    UNION ALL SELECT 4, id FROM merged)
GROUP BY ALL
"""


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct order line subtotals that do not match quantity times price."""
    order_items_table = create_versioned_copy(spark, data_dir, "order_items")
    return order_items_table.read(changes.correct_subtotals(order_items_table))


CORRECTED_LINES_SQL = """
SELECT * EXCLUDE (due) REPLACE (
    CASE WHEN isfinite(order_item_subtotal) AND isfinite(due)
        AND abs(order_item_subtotal - due) > 0.01
    THEN due::FLOAT ELSE order_item_subtotal END AS order_item_subtotal)
FROM (SELECT *, order_item_quantity * order_item_product_price::DOUBLE AS due FROM order_items)
"""


def table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed orders dated before 2022 from the orders table."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    return orders_table.read(
        changes.purge_closed_orders(orders_table, before=date(2022, 1, 1))
    )


RETAINED_ORDERS_SQL = """
SELECT * FROM retail_orders
WHERE (orders_date < DATE '2022-01-01' AND order_status = 'CLOSED') IS NOT TRUE
"""


def merge_matched_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest changes to matching orders with an update-only merge."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    source_df = changes.get_current_orders(read_table(spark, data_dir, "order_changes"))
    return orders_table.read(
        orders_table.merge(
            source_df,
            "orders_id",
            update=assign_from_source(changes.ORDER_DETAIL_COLUMNS),
        )
    )


_LATEST_NON_DELETED = (
    f"(SELECT {sql.ORDER_COLUMNS} FROM {sql.LATEST_CHANGES} WHERE change_type <> 'D')"
)

UPDATED_ORDERS_SQL = f"""
SELECT * FROM retail_orders ANTI JOIN {_LATEST_NON_DELETED} USING (orders_id)
UNION ALL SELECT source.* FROM retail_orders JOIN {_LATEST_NON_DELETED} AS source USING (orders_id)
"""


def merge_unmatched_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unmatched inserts from the change log to the orders table with an insert-only merge."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    source_df = changes.get_inserted_orders(
        read_table(spark, data_dir, "order_changes")
    )
    return orders_table.read(
        orders_table.merge(
            source_df, "orders_id", insert=assign_from_source(changes.ORDER_COLUMNS)
        )
    )


INSERT_ONLY_MERGED_ORDERS_SQL = f"""
SELECT * FROM retail_orders
UNION ALL SELECT {sql.ORDER_COLUMNS} FROM order_changes ANTI JOIN retail_orders USING (orders_id)
WHERE change_type = 'I'
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest changes into the orders table."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    changes_df = read_table(spark, data_dir, "order_changes")
    source_df = changes.get_current_orders(changes_df).unionByName(
        changes.get_orders_without_id(changes_df)
    )
    return orders_table.read(changes.upsert_orders(orders_table, source_df))


UPSERTED_ORDERS_SQL = f"""
{UPDATED_ORDERS_SQL}
UNION ALL SELECT * FROM {_LATEST_NON_DELETED} ANTI JOIN retail_orders USING (orders_id)
UNION ALL SELECT {sql.ORDER_COLUMNS} FROM (SELECT DISTINCT * FROM order_changes)
WHERE orders_id IS NULL AND change_type <> 'D'
"""


def merge_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest changes, leaving orders dated before `OPEN_SINCE` unchanged."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    source_df = changes.get_current_orders(read_table(spark, data_dir, "order_changes"))
    return orders_table.read(
        changes.merge_recent_orders(orders_table, source_df, OPEN_SINCE)
    )


_OPEN_ORDER_MERGE_CONDITION = f"""old.orders_id = new.orders_id
    AND old.orders_date BETWEEN DATE '{OPEN_SINCE}' AND new.orders_date"""
RECENTLY_MERGED_ORDERS_SQL = f"""
WITH offered AS (SELECT {sql.ORDER_COLUMNS} FROM {sql.LATEST_CHANGES} WHERE change_type <> 'D')
SELECT old.* FROM retail_orders AS old ANTI JOIN offered AS new ON {_OPEN_ORDER_MERGE_CONDITION}
UNION ALL SELECT new.* FROM retail_orders AS old JOIN offered AS new ON {_OPEN_ORDER_MERGE_CONDITION}
UNION ALL SELECT new.* FROM offered AS new ANTI JOIN retail_orders AS old ON {_OPEN_ORDER_MERGE_CONDITION}
WHERE new.orders_date >= DATE '{OPEN_SINCE}'
"""


def table_overwrite_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the products table with the CSV export and diff it against the previous version."""
    products_table = create_versioned_copy(spark, data_dir, "retail_products")
    version = products_table.overwrite(load_products(spark, data_dir))
    return products_table.differences(version - 1, version)


CATALOGUE_DIFFERENCES_SQL = f"""
SELECT * EXCLUDE (is_new),
    count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM retail_products
    UNION ALL SELECT *, true FROM ({sql.feed_rows_query("products")}))
GROUP BY ALL HAVING old_copies <> new_copies
"""


def table_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an accidental delete of order lines and return totals per version and product."""
    order_items_table = create_versioned_copy(spark, data_dir, "order_items")
    delete_version = order_items_table.delete("order_item_id % 2 = 0")
    order_items_table.restore(delete_version - 1)
    return (
        order_items_table.read_all_versions()
        .groupBy("table_version", "order_item_product_id")
        .agg(count("*").alias("row_count"), total("order_item_quantity").alias("units"))
    )


UNITS_BY_VERSION_SQL = f"""
SELECT table_version, order_item_product_id, count(*) AS row_count, {sql.UNITS} AS units
FROM (SELECT *, unnest([0, 1, 2]) AS table_version FROM order_items)
WHERE (table_version = 1 AND order_item_id % 2 = 0) IS NOT TRUE
GROUP BY ALL
"""
