"""Plans for landing daily order changes (CDC) and applying them to downstream tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderlake.jobs import changes, fulfilment
from orderlake.jobs.change_feed import build_change_feed
from orderlake.jobs.status_revenue import StatusRevenueSummary
from orderlake.plans import shared_sql as sql
from orderlake.schemas import ORDER_CHANGES
from orderlake.sources.dataset import read_sales, read_table, create_versioned_copy
from orderlake.sources.lake import Lake

REDELIVERY_DATE = date(2023, 2, 16)


def _build_lake_with_changes(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.land(read_table(spark, data_dir, "order_changes"), "landed_on")
    return lake


def zone_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land changes in daily partitions, rewrite one without duplicates, and read them all back."""
    lake = _build_lake_with_changes(spark, data_dir)
    partition = lake.raw(REDELIVERY_DATE)
    if partition.exists():
        partition.overwrite(partition.read().distinct())
    return lake.read_landed(ORDER_CHANGES)


LANDED_CHANGES_SQL = f"""
SELECT DISTINCT * FROM order_changes WHERE landed_on = DATE '{REDELIVERY_DATE}'
UNION ALL SELECT * FROM order_changes WHERE landed_on <> DATE '{REDELIVERY_DATE}'
"""


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that match multiple source rows in a daily batch, making a merge ambiguous."""
    return changes.find_merge_conflicts(
        read_table(spark, data_dir, "retail_orders"),
        read_table(spark, data_dir, "order_changes"),
    )


MERGE_CONFLICTS_SQL = """
SELECT landed_on, orders_id, count(*) AS source_rows,
    count(DISTINCT (orders_date, order_customer_id, order_status)) AS source_variants, target_rows
FROM order_changes
JOIN (SELECT orders_id, count(*) AS target_rows FROM retail_orders GROUP BY ALL) USING (orders_id)
WHERE change_type <> 'D'
GROUP BY ALL HAVING count(*) > 1
"""


def table_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily changes into the orders table and count rows by table version and status."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    changes.merge_daily_changes(_build_lake_with_changes(spark, data_dir), orders_table)
    versions_df = orders_table.read_all_versions()
    return versions_df.groupBy("table_version", "order_status").agg(
        count("*").alias("row_count")
    )


STATUSES_BY_VERSION_SQL = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY landed_on) AS since FROM order_changes),
upserts AS (
    SELECT orders_id, order_status, since FROM numbered
    WHERE orders_id IS NOT NULL AND change_type <> 'D'
    QUALIFY row_number() OVER (PARTITION BY since, orders_id ORDER BY change_id DESC) = 1),
states AS (
    SELECT order_status, 1 AS copies, 0 AS since,
        (SELECT min(since) FROM upserts WHERE orders_id = stored.orders_id) AS until
    FROM retail_orders AS stored
    UNION ALL
    SELECT order_status,
        (SELECT greatest(count(*), 1) FROM retail_orders WHERE orders_id = upserts.orders_id),
        since, lead(since) OVER (PARTITION BY orders_id ORDER BY since)
    FROM upserts)
SELECT table_version::INTEGER AS table_version, order_status, sum(copies)::BIGINT AS row_count
FROM (SELECT *, unnest(range(since, coalesce(until, (SELECT max(since) + 1 FROM numbered), 1)))
    AS table_version FROM states)
GROUP BY ALL
"""


def cascade_delete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order deletes, cascade them to order lines, and return the remaining lines."""
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    lines_table = create_versioned_copy(spark, data_dir, "order_items")
    changes.apply_order_deletes(
        read_table(spark, data_dir, "order_changes"), orders_table, lines_table
    )
    return lines_table.read()


REMAINING_LINES_SQL = f"""
SELECT * FROM order_items
ANTI JOIN {sql.LATEST_CHANGES} ON order_item_order_id = orders_id AND change_type = 'D'
"""


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily inserts, updates and deletes, keeping the latest change for each order."""
    lake = _build_lake_with_changes(spark, data_dir)
    orders_df = read_table(spark, data_dir, "retail_orders")
    return changes.apply_daily_changes(lake, orders_df, lake.silver("current_orders"))


CURRENT_ORDERS_SQL = f"""
SELECT *, NULL::BIGINT AS last_change_id
FROM retail_orders ANTI JOIN order_changes USING (orders_id)
UNION ALL SELECT {sql.ORDER_COLUMNS}, change_id FROM {sql.LATEST_CHANGES} WHERE change_type <> 'D'
"""


def table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily changes and return the rows added and removed in each table version."""
    lake = _build_lake_with_changes(spark, data_dir)
    table = lake.silver("current_orders")
    changes.apply_daily_changes(
        lake, read_table(spark, data_dir, "retail_orders"), table
    )
    return build_change_feed(table, columns=changes.ORDER_COLUMNS)


CHANGED_ROWS_SQL = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY landed_on) AS since FROM order_changes),
winners AS (
    SELECT DISTINCT * FROM numbered WHERE orders_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY orders_id ORDER BY since)),
lives AS (
    SELECT *, 0 AS since,
        (SELECT min(since) FROM winners WHERE orders_id = stored.orders_id) AS until
    FROM retail_orders AS stored
    UNION ALL
    SELECT {sql.ORDER_COLUMNS}, since, lead(since) OVER (PARTITION BY orders_id ORDER BY since)
    FROM winners QUALIFY change_type <> 'D')
SELECT version::INTEGER AS table_version, {sql.ORDER_COLUMNS},
    CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change_kind,
    abs(sum(sign))::BIGINT AS copies
FROM (SELECT *, unnest([since, until]) AS version, unnest([1, -1]) AS sign FROM lives)
WHERE version IS NOT NULL GROUP BY ALL HAVING sum(sign) <> 0
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and status, then refresh the groups affected by daily changes."""
    revenue_summary = StatusRevenueSummary(_build_lake_with_changes(spark, data_dir))
    revenue_summary.build(*read_sales(spark, data_dir))
    revenue_summary.catch_up()
    return revenue_summary.read()


CURRENT_STATUS_REVENUE_SQL = f"""
SELECT orders_date, order_status, count(DISTINCT orders_id) AS order_count, {sql.REVENUE} AS revenue
FROM (SELECT * FROM {sql.ORDERS} ANTI JOIN order_changes USING (orders_id)
    UNION ALL SELECT {sql.ORDER_COLUMNS} FROM {sql.LATEST_CHANGES} WHERE change_type <> 'D')
LEFT JOIN {sql.LINES} ON order_item_order_id = orders_id
GROUP BY ALL
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each order's status, including periods when it was deleted."""
    return changes.build_status_history(read_table(spark, data_dir, "order_changes"))


STATUS_HISTORY_SQL = """
WITH states AS (
    SELECT DISTINCT orders_id, change_id, changed_at, change_type = 'D' AS is_deleted,
        CASE WHEN change_type <> 'D' THEN order_status END AS order_status
    FROM order_changes WHERE orders_id IS NOT NULL),
marked AS (
    SELECT *, is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_order
        OR order_status IS DISTINCT FROM lag(order_status) OVER in_order AS starts_run
    FROM states WINDOW in_order AS (PARTITION BY orders_id ORDER BY change_id)),
runs AS (
    SELECT orders_id, first_change_id, order_status, is_deleted,
        arg_min(changed_at, change_id) AS valid_from, count(*) AS change_count
    FROM (SELECT *, max(change_id) FILTER (starts_run)
        OVER (PARTITION BY orders_id ORDER BY change_id) AS first_change_id FROM marked)
    GROUP BY ALL)
SELECT * EXCLUDE (change_count),
    lead(valid_from) OVER (PARTITION BY orders_id ORDER BY first_change_id) AS valid_to,
    change_count
FROM runs
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean duration of each order status transition."""
    return fulfilment.count_status_transitions(
        read_table(spark, data_dir, "order_changes")
    )


STATUS_TRANSITIONS_SQL = f"""
SELECT order_status AS from_status, to_status, count(*) AS change_count,
    count(DISTINCT orders_id) AS order_count,
    avg(epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS mean_hours
FROM (
    SELECT *, lead(order_status) OVER in_order AS to_status,
        lead(is_deleted) OVER in_order AS ends_in_delete
    FROM ({STATUS_HISTORY_SQL})
    WINDOW in_order AS (PARTITION BY orders_id ORDER BY first_change_id))
WHERE NOT is_deleted AND NOT ends_in_delete
GROUP BY order_status, to_status
"""
