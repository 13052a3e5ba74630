"""Gold report plans. Each report is written to the Gold layer and read back."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import assortment, fulfilment, gold
from orderlake.plans import shared_sql as sql
from orderlake.sources.dataset import (
    TABLE_SCHEMAS,
    read_sales,
    read_table,
    open_recorded_topic,
)
from orderlake.sources.lake import Lake

_PRODUCT_HIERARCHY_TABLES = (
    "product_categories",
    "category_departments",
    "retail_categories",
    "retail_departments",
)


def _write_gold_report(name: str, report_df: DataFrame) -> DataFrame:
    return gold.write_gold(Lake.scratch(report_df.sparkSession), name, report_df)


def gold_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich distinct order lines with order details, customer city and product seller."""
    enriched_df = gold.order_lines(
        *read_sales(spark, data_dir),
        customers=read_table(spark, data_dir, "retail_customers"),
        products=read_table(spark, data_dir, "retail_products"),
    )
    return _write_gold_report("order_lines", enriched_df)


ORDER_LINES_SQL = f"""
SELECT line.*, orders_date, order_customer_id, order_status, customer_city, product_owner
FROM {sql.LINES} AS line
LEFT JOIN {sql.ORDERS} ON order_item_order_id = orders_id
LEFT JOIN {sql.CUSTOMERS} ON order_customer_id = customer_id
LEFT JOIN {sql.PRODUCTS} ON order_item_product_id = product_id
"""


def gold_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, product count, units and revenue per order."""
    return _write_gold_report(
        "order_totals", gold.order_totals(*read_sales(spark, data_dir))
    )


ORDER_TOTALS_SQL = f"SELECT * FROM {sql.ORDER_TOTALS}"


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts and revenue, with rolling 7-day and year-to-date revenue."""
    totals_df = gold.order_totals(*read_sales(spark, data_dir))
    return _write_gold_report("daily_revenue", gold.daily_revenue(totals_df))


DAILY_REVENUE_SQL = f"""
SELECT *,
    sum(revenue) OVER (ORDER BY orders_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY year(orders_date) ORDER BY orders_date) AS revenue_ytd
FROM (SELECT orders_date, count(*) AS order_count, sum(revenue) AS revenue
    FROM {sql.ORDER_TOTALS} WHERE orders_date IS NOT NULL GROUP BY ALL)
"""


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products per month by units sold."""
    return _write_gold_report(
        "top_products", gold.top_products(*read_sales(spark, data_dir))
    )


TOP_PRODUCTS_SQL = f"""
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY units DESC, product_id))::INTEGER
        AS rank_no,
    product_id, units, revenue
FROM (SELECT date_trunc('month', orders_date)::DATE AS month_start,
        order_item_product_id AS product_id, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
    FROM {sql.ORDERS} JOIN {sql.LINES} ON order_item_order_id = orders_id
    WHERE orders_date IS NOT NULL AND order_item_product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10
"""


def gold_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value and longest gap between orders."""
    totals_df = gold.order_totals(*read_sales(spark, data_dir))
    return _write_gold_report("customer_value", gold.customer_value(totals_df))


CUSTOMER_VALUE_SQL = f"""
SELECT order_customer_id AS customer_id, min(orders_date) AS first_order_date,
    max(orders_date) AS last_order_date, count(*) AS order_count, sum(revenue) AS revenue,
    (max(latest) - max(orders_date))::INTEGER AS recency_days,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM (SELECT *, max(orders_date) OVER () AS latest, orders_date - lag(orders_date)
        OVER (PARTITION BY order_customer_id ORDER BY orders_date) AS gap
    FROM {sql.ORDER_TOTALS} WHERE orders_date IS NOT NULL AND order_customer_id IS NOT NULL)
GROUP BY order_customer_id
"""


def gold_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and revenue by city and year, with subtotals and a grand total."""
    totals_df = gold.order_totals(*read_sales(spark, data_dir))
    customers_df = read_table(spark, data_dir, "retail_customers")
    return _write_gold_report(
        "city_revenue", gold.city_revenue(totals_df, customers_df)
    )


CITY_REVENUE_SQL = f"""
SELECT CASE grouping(city, order_year) WHEN 0 THEN 'city_year' WHEN 1 THEN 'city' ELSE 'all' END
        AS grain,
    city, order_year, count(*) AS order_count,
    count(DISTINCT order_customer_id) AS customer_count, sum(revenue) AS revenue
FROM (SELECT *, {sql.trimmed_upper("customer_city")} AS city,
        year(orders_date)::INTEGER AS order_year
    FROM {sql.ORDER_TOTALS} LEFT JOIN {sql.CUSTOMERS} ON order_customer_id = customer_id)
GROUP BY ROLLUP (city, order_year) HAVING count(*) > 0
"""


def gold_department_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lines, orders and revenue by category, with department and grand totals."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("order_items", *_PRODUCT_HIERARCHY_TABLES)
    ]
    return _write_gold_report("department_revenue", gold.department_revenue(*input_dfs))


_OF_PRODUCTS, _OF_CATEGORIES, _CATEGORIES, _DEPARTMENTS = (
    sql.max_row_per_id(name, TABLE_SCHEMAS[name].names)
    for name in _PRODUCT_HIERARCHY_TABLES
)
DEPARTMENT_REVENUE_SQL = f"""
SELECT grain, departments_id, departments_name, categories_id, categories_group,
    line_count, order_count, revenue
FROM (
    SELECT departments_id, categories_id, count(*) AS line_count, {sql.REVENUE} AS revenue,
        count(DISTINCT order_item_order_id) AS order_count,
        CASE grouping(departments_id, categories_id)
            WHEN 0 THEN 'category' WHEN 1 THEN 'department' ELSE 'all' END AS grain
    FROM {sql.LINES}
    LEFT JOIN {_OF_PRODUCTS} ON order_item_product_id = product_id
    LEFT JOIN {_OF_CATEGORIES} USING (categories_id)
    GROUP BY ROLLUP (departments_id, categories_id) HAVING count(*) > 0)
LEFT JOIN {_CATEGORIES} USING (categories_id)
LEFT JOIN {_DEPARTMENTS} USING (departments_id)
"""


def gold_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of web order revenue by marketplace, category and payment method."""
    return _write_gold_report(
        "channel_revenue",
        gold.channel_revenue(open_recorded_topic(spark, data_dir).read()),
    )


CHANNEL_REVENUE_SQL = f"""
SELECT grouping(websites, category, payment_method)::INTEGER AS totalled_over,
    websites, category, payment_method,
    count(*) AS order_count, coalesce(sum(price * quantity), 0) AS revenue
FROM (SELECT * FROM {sql.ORDER_MESSAGES} QUALIFY {sql.IS_LATEST_MESSAGE})
GROUP BY CUBE (websites, category, payment_method) HAVING count(*) > 0
"""


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first order month."""
    orders_df = read_table(spark, data_dir, "retail_orders")
    return _write_gold_report("cohort_retention", gold.cohort_retention(orders_df))


COHORT_RETENTION_SQL = f"""
WITH visits AS (
    SELECT order_customer_id AS customer_id, orders_date,
        date_trunc('month', min(orders_date) OVER (PARTITION BY order_customer_id))::DATE
            AS cohort_month
    FROM {sql.ORDERS} WHERE orders_date IS NOT NULL AND order_customer_id IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, orders_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def gold_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web orders at each fulfilment stage per marketplace, with mean hours between stages."""
    return _write_gold_report(
        "fulfilment_funnel",
        fulfilment.compute_fulfilment_funnel(
            open_recorded_topic(spark, data_dir).read()
        ),
    )


FULFILMENT_FUNNEL_SQL = f"""
WITH orders AS (
    SELECT first(websites ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC) AS websites,
        min(epoch_us(msg_time)) FILTER (order_status = 'Pending') AS placed,
        min(epoch_us(msg_time)) FILTER (order_status = 'Shipped') AS shipped,
        min(epoch_us(msg_time)) FILTER (order_status = 'Delivered') AS delivered
    FROM {sql.ORDER_MESSAGES} GROUP BY order_id)
SELECT websites, count(*) AS order_count,
    count(placed) AS placed, count(shipped) AS shipped, count(delivered) AS delivered,
    count(*) FILTER ((shipped IS NOT NULL AND (placed <= shipped) IS NOT TRUE)
        OR (delivered IS NOT NULL AND (shipped <= delivered) IS NOT TRUE)) AS irregular,
    avg(shipped - placed) FILTER (placed <= shipped) / 3600e6 AS mean_hours_to_ship,
    avg(delivered - shipped) FILTER (shipped <= delivered) / 3600e6 AS mean_hours_to_deliver
FROM orders GROUP BY websites
"""


def gold_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product counts, revenue, and order line cancellation and return rates per seller."""
    products_df = read_table(spark, data_dir, "retail_products")
    scorecard_df = assortment.seller_scorecard(
        *read_sales(spark, data_dir), products_df
    )
    return _write_gold_report("seller_scorecard", scorecard_df)


SELLER_SCORECARD_SQL = f"""
SELECT {sql.trimmed_upper("product_owner")} AS seller,
    count(DISTINCT product_id) AS products_listed,
    count(DISTINCT order_item_product_id) AS products_sold,
    count(order_item_product_id) AS line_count, {sql.REVENUE} AS revenue,
    count(*) FILTER (status = 'CANCELLED') / nullif(line_count, 0) AS cancel_rate,
    count(*) FILTER (status = 'RETURNED') / nullif(line_count, 0) AS return_rate
FROM {sql.PRODUCTS}
LEFT JOIN {sql.LINES} ON order_item_product_id = product_id
LEFT JOIN (SELECT orders_id, {sql.trimmed_upper("order_status")} AS status FROM {sql.ORDERS})
    ON order_item_order_id = orders_id
GROUP BY seller
"""


def gold_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue share."""
    order_items_df = read_table(spark, data_dir, "order_items")
    return _write_gold_report(
        "product_classes", assortment.classify_products_abc(order_items_df)
    )


PRODUCT_CLASSES_SQL = f"""
WITH earning AS (
    SELECT order_item_product_id AS product_id,
        sum(try_cast(order_item_subtotal::DOUBLE AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS revenue
    FROM {sql.LINES} WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0)
SELECT product_id, revenue, so_far::DOUBLE / whole AS cumulative_share,
    CASE WHEN so_far - revenue < 0.8 * whole THEN 'A'
        WHEN so_far - revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
    sum(revenue) OVER () AS whole FROM earning)
"""
