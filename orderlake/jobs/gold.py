"""Gold reports on orders and their revenue.

The inputs need not be clean. Orders are deduplicated to the maximum row per id, duplicate lines
count once, and revenue sums the finite subtotals in double precision. Order lines, by far the
largest input, are shuffled by order and, if needed, by product; hot keys are split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    get,
    grouping,
    grouping_id,
    lit,
    months_between,
    sequence,
    sort_array,
    transform,
    trunc,
    when,
    year,
)

from orderlake.functions.money import finite_or_null, total
from orderlake.functions.order_json import decode_orders, order_value
from orderlake.functions.text import trim_upper
from orderlake.operators.joins import lookup
from orderlake.operators.rows import (
    max_row_per_key,
    one_per_id,
    top_n_per_key,
    drop_null_rows,
)
from orderlake.operators.sizing import tasks_for
from orderlake.operators.skew import (
    detect_hot_keys,
    salted_left_join,
    deduplicate_and_repartition,
    aggregate_skewed_by_key,
)
from orderlake.sources.lake import Lake

_LINE_ORDER_KEY = "order_item_order_id"
_CUSTOMER_JOIN_KEYS = {"order_customer_id": "customer_id"}
_CHANNEL_COLUMNS = ("websites", "category", "payment_method")


def sales_measures(revenue: Column | str = "revenue") -> list[Column]:
    """Return the `order_count` and `revenue` aggregates for input with one row per order."""
    return [F.count("*").alias("order_count"), total(revenue).alias("revenue")]


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate distinct lines per `orders_id`, whether or not that order exists."""

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        distinct_lines = drop_null_rows(df, _LINE_ORDER_KEY).distinct()
        return distinct_lines.groupBy(col(_LINE_ORDER_KEY).alias("orders_id")).agg(
            F.count("*").alias("line_count"),
            count_distinct("order_item_product_id").alias("product_count"),
            total("order_item_quantity").alias("units"),
            total(finite_or_null("order_item_subtotal")).alias("revenue"),
        )

    num_partitions = tasks_for(lines)
    hot_keys = detect_hot_keys(lines, _LINE_ORDER_KEY, num_partitions)
    return aggregate_skewed_by_key(
        lines, _LINE_ORDER_KEY, hot_keys, aggregate_by_order, num_partitions
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add line totals to each order, defaulting to zero. Order ids must be unique."""
    totals = compute_line_totals(lines)
    return orders.join(totals, "orders_id", "left").fillna(0, totals.columns[1:])


def with_order_details(lines: DataFrame, order_details: DataFrame) -> DataFrame:
    """Left join distinct lines to `order_details`, which must have one row per order."""
    num_partitions = tasks_for(lines)
    hot_keys = detect_hot_keys(lines, _LINE_ORDER_KEY, num_partitions)
    return salted_left_join(
        lines,
        order_details,
        {_LINE_ORDER_KEY: "orders_id"},
        hot_keys,
        True,
        num_partitions,
    )


def deduplicate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep the maximum row per order id, with partitioning sized for reuse in a join to `lines`."""
    return deduplicate_and_repartition(
        orders, tasks_for(orders, max(orders.count(), lines.count()))
    )


def summarize_per_product(
    lines: DataFrame,
    order_details: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join lines to `order_details` and apply `aggregate_fn`, which must group by product.

    Only hot products repeat often within a partition, so only those are pre-aggregated before
    the shuffle. For the other products, the partition count scales with the size of `lines`.
    """
    enriched_lines = with_order_details(lines, order_details)
    num_partitions = tasks_for(lines)
    if not num_partitions:
        return aggregate_fn(enriched_lines)
    product_key = "order_item_product_id"
    return aggregate_skewed_by_key(
        enriched_lines,
        product_key,
        detect_hot_keys(lines, product_key, num_partitions),
        aggregate_fn,
        num_partitions,
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order with its line count, product count, units and revenue.

    Most reports are derived from this result.
    """
    return with_line_totals(deduplicate_orders(orders, lines), lines)


def order_lines(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each distinct line with its order, customer city and product seller.

    These joins cannot be pre-aggregated, so their hot keys are detected and salted.
    """
    cities = one_per_id(customers).select("customer_id", "customer_city")
    num_partitions = tasks_for(orders)
    hot_keys = detect_hot_keys(orders, "order_customer_id", num_partitions)
    deduplicated_orders = deduplicate_and_repartition(orders, num_partitions)
    enriched_orders = salted_left_join(
        deduplicated_orders, cities, _CUSTOMER_JOIN_KEYS, hot_keys, tasks=num_partitions
    )

    sellers = one_per_id(products).select("product_id", "product_owner")
    num_partitions = tasks_for(lines)
    hot_keys = detect_hot_keys(lines, "order_item_product_id", num_partitions)
    enriched_lines = with_order_details(lines, enriched_orders)
    return salted_left_join(
        enriched_lines,
        sellers,
        {"order_item_product_id": "product_id"},
        hot_keys,
        tasks=num_partitions,
    )


def daily_revenue(totals: DataFrame) -> DataFrame:
    """Return daily order counts and revenue, with rolling 7-day and year-to-date revenue."""
    daily_sales = (
        drop_null_rows(totals, "orders_date")
        .groupBy("orders_date")
        .agg(*sales_measures())
    )
    # Each day also contributes to the rolling totals of the next six, even if they have no orders.
    exploded_sales = daily_sales.withColumn(
        "days_later", explode(sequence(lit(0), lit(6)))
    )
    is_same_day = col("days_later") == 0
    rolling_sales = exploded_sales.groupBy(
        date_add("orders_date", "days_later").alias("orders_date")
    ).agg(
        F.sum(when(is_same_day, col("order_count"))).alias("order_count"),
        F.sum(when(is_same_day, col("revenue"))).alias("revenue"),
        F.sum("revenue").alias("revenue_7d"),
    )
    ytd_window = Window.partitionBy(year("orders_date")).orderBy("orders_date")
    return drop_null_rows(rolling_sales, "order_count").withColumn(
        "revenue_ytd", F.sum("revenue").over(ytd_window)
    )


def top_products(orders: DataFrame, lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top `count` products by units sold, breaking ties by lowest id."""

    def aggregate_monthly_sales(df: DataFrame) -> DataFrame:
        return (
            drop_null_rows(df, "month_start", "order_item_product_id")
            .groupBy("month_start", col("order_item_product_id").alias("product_id"))
            .agg(
                total("order_item_quantity").alias("units"),
                total(finite_or_null("order_item_subtotal")).alias("revenue"),
            )
        )

    order_months = drop_null_rows(
        deduplicate_orders(orders, lines), "orders_date"
    ).select("orders_id", trunc("orders_date", "month").alias("month_start"))
    monthly_sales = summarize_per_product(lines, order_months, aggregate_monthly_sales)
    ranked_products = top_n_per_key(
        monthly_sales, ["month_start"], [desc("units"), "product_id"], count
    )
    return ranked_products.select(
        "month_start", "rank_no", "product_id", "units", "revenue"
    )


def customer_value(totals: DataFrame) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and longest gap between orders."""
    valid_orders = drop_null_rows(totals, "orders_date", "order_customer_id")
    latest_order_date = valid_orders.select(F.max("orders_date")).scalar()
    # The collected set is bounded by the number of calendar days, regardless of order volume.
    customer_sales = valid_orders.groupBy("order_customer_id").agg(
        sort_array(collect_set("orders_date")).alias("days"), *sales_measures()
    )
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    return customer_sales.select(
        col("order_customer_id").alias("customer_id"),
        array_min("days").alias("first_order_date"),
        array_max("days").alias("last_order_date"),
        "order_count",
        "revenue",
        datediff(latest_order_date, array_max("days")).alias("recency_days"),
        array_max(gaps).alias("longest_gap_days"),
    )


def city_revenue(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up orders, customers and revenue at each `grain`: city and year, city, and overall."""
    city = trim_upper("customer_city").alias("city")
    enriched_orders = lookup(
        totals, one_per_id(customers).select("customer_id", city), _CUSTOMER_JOIN_KEYS
    )
    customer_sales = enriched_orders.groupBy(
        "city", year("orders_date").alias("order_year"), "order_customer_id"
    ).agg(*sales_measures())
    grain = (
        when(grouping("city") == 1, "all")
        .when(grouping("order_year") == 1, "city")
        .otherwise("city_year")
    )
    sales_rollup = customer_sales.rollup("city", "order_year").agg(
        grain.alias("grain"),
        F.sum("order_count").alias("order_count"),
        count_distinct("order_customer_id").alias("customer_count"),
        F.sum("revenue").alias("revenue"),
    )
    return sales_rollup.select(
        "grain", "city", "order_year", "order_count", "customer_count", "revenue"
    )


def department_revenue(
    lines: DataFrame,
    product_categories: DataFrame,
    category_departments: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Roll up lines, orders and revenue at each `grain`: category, department, and overall.

    Unmapped products and categories are grouped under a null id. Each order is pre-aggregated at
    all three grains, which avoids a distinct count of order ids per group.
    """
    department_lookup = one_per_id(category_departments)
    product_hierarchy = lookup(
        one_per_id(product_categories), department_lookup, "categories_id"
    )
    product_key = "order_item_product_id"
    num_partitions = tasks_for(lines)
    hot_products, hot_orders = (
        detect_hot_keys(lines, key, num_partitions)
        for key in (product_key, _LINE_ORDER_KEY)
    )
    enriched_lines = salted_left_join(
        lines,
        product_hierarchy,
        {product_key: "product_id"},
        hot_products,
        True,
        num_partitions,
    )
    grain = col("grain")
    group_columns = {
        "grain": grain,
        "departments_id": when(grain != "all", col("departments_id")),
        "categories_id": when(grain == "category", col("categories_id")),
    }

    def aggregate_by_order_and_grain(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("grain", explode(lit(["category", "department", "all"])))
            .withColumns(group_columns)
            .groupBy(_LINE_ORDER_KEY, *group_columns)
            .agg(
                F.count("*").alias("lines"),
                F.sum(finite_or_null("order_item_subtotal")).alias("revenue"),
            )
        )

    order_sales = aggregate_skewed_by_key(
        enriched_lines,
        _LINE_ORDER_KEY,
        hot_orders,
        aggregate_by_order_and_grain,
        num_partitions,
    )
    sales_rollup = order_sales.groupBy(*group_columns).agg(
        total("lines").alias("line_count"),
        F.count(_LINE_ORDER_KEY).alias("order_count"),
        total("revenue").alias("revenue"),
    )
    enriched_rollup = lookup(sales_rollup, one_per_id(departments), "departments_id")
    dimension_columns = [
        "departments_id",
        "departments_name",
        "categories_id",
        "categories_group",
    ]
    return lookup(enriched_rollup, one_per_id(categories), "categories_id").select(
        "grain", *dimension_columns, "line_count", "order_count", "revenue"
    )


def channel_revenue(messages: DataFrame) -> DataFrame:
    """Build a cube of web order counts and revenue by marketplace, category and payment method.

    Each order is deduplicated to its latest message. `totalled_over` is the grouping id bitmask:
    4, 2 and 1 are set when the respective dimension is aggregated out.
    """
    ordering_columns = ["msg_time", "partition_no", "msg_offset"]
    decoded = decode_orders(messages, [*_CHANNEL_COLUMNS, "price", "quantity"])
    orders = decoded.select(
        "order_id", *ordering_columns, *_CHANNEL_COLUMNS, order_value().alias("revenue")
    )
    channel_sales = (
        max_row_per_key(orders, ["order_id"])
        .groupBy(*_CHANNEL_COLUMNS)
        .agg(*sales_measures())
    )
    sales_cube = channel_sales.cube(*_CHANNEL_COLUMNS).agg(
        grouping_id().cast("int").alias("totalled_over"),
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    )
    return sales_cube.select(
        "totalled_over", *_CHANNEL_COLUMNS, "order_count", "revenue"
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first order month."""
    deduplicated_orders = deduplicate_and_repartition(orders, tasks_for(orders))
    valid_orders = drop_null_rows(
        deduplicated_orders, "orders_date", "order_customer_id"
    )
    # The collected set is bounded by the number of calendar months, regardless of order volume.
    customer_months = (
        valid_orders.groupBy("order_customer_id")
        .agg(collect_set(trunc("orders_date", "month")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def write_gold(lake: Lake, name: str, report: DataFrame) -> DataFrame:
    """Write a report as the next version of a Gold table and read that version back."""
    table = lake.gold(name)
    return table.read(table.overwrite(report))
