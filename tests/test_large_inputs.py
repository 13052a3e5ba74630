"""Check that task count, rather than task size, scales with the input and results stay the same."""

import re
from datetime import date
from itertools import permutations

import pytest

from orderlake.jobs import assortment, bronze, gold
from orderlake.jobs.baskets import compute_product_centrality
from orderlake.learning import recommendations
from orderlake.operators import key_filter, sizing
from orderlake.operators.cooccurrence import Baskets
from orderlake.operators.mutations import assign_from_source
from orderlake.plans import insights, loading, models, reporting
from orderlake.sources.dataset import read_table
from orderlake.sources.scratch import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan

TASKS = 12


@pytest.fixture
def small_tasks(spark, awkward_dir, monkeypatch, settings):
    """Lower `ROWS_PER_TASK` so the edge-case order items need `TASKS` tasks; disable auto-broadcast."""
    item_count = read_table(spark, awkward_dir, "order_items").count()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", item_count // TASKS)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def even_sales(spark, monkeypatch, settings):
    """Yield orders and items sized for `TASKS` tasks. Order n has one item: n units of product n."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    ids_df = spark.range(100 * TASKS)
    orders_df = ids_df.selectExpr(
        "id AS orders_id",
        "make_date(2022, id % 2 + 1, 15) AS orders_date",
        "id AS order_customer_id",
        "if(id % 4 = 0, 'CANCELLED', 'PAID') AS order_status",
    )
    items_df = ids_df.selectExpr(
        "id AS order_item_order_id",
        "id AS order_item_product_id",
        "int(id) AS order_item_quantity",
        "float(2) AS order_item_subtotal",
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield materialize(orders_df), materialize(items_df)


def get_default_shuffle_keys(plan):
    """Return the keys of shuffles whose partition count does not scale with the input."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan
    )
    return {re.sub(r"#\w+", "", keys) for keys in shuffles}


def get_scaled_shuffle_keys(plans):
    """Return the leading keys of shuffles with at least `TASKS` partitions (above the session default)."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*, (\d+)\),", "\n".join(plans)
    )
    return {key for key, num_partitions in shuffles if int(num_partitions) >= TASKS}


def test_task_count_scales_with_row_count(spark):
    row_counts = [factor * sizing.ROWS_PER_TASK for factor in (0, 1, 50, 500)]
    assert [sizing.tasks_for(spark.range(row_count)) for row_count in row_counts] == [
        None,
        None,
        50,
        500,
    ]


def test_department_revenue_scales_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans
):
    report_df = reporting.gold_department_revenue(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, reporting.DEPARTMENT_REVENUE_SQL)
    assert {"order_item_product_id", "order_item_order_id"} <= get_scaled_shuffle_keys(
        written_plans
    )
    assert "Expand" not in written_plans[-1]


def test_centrality_aggregates_with_one_partition_per_core(
    spark, settings, written_plans
):
    num_cores = spark.sparkContext.defaultParallelism
    ring_df = spark.range(50).selectExpr(
        "id", "explode(array(id, (id + 1) % 50)) AS product"
    )
    with settings({"spark.sql.shuffle.partitions": str(5 * num_cores)}):
        scores_df = compute_product_centrality(
            Baskets(ring_df, "id", "product"), iterations=2
        )
    assert_rows_equal(scores_df, [(product_id, 1 / 50, 2) for product_id in range(50)])
    shuffles = re.findall(
        r"hashpartitioning\(item#\w+, (\d+)\), (\w+)", written_plans[-1]
    )
    assert {
        int(num_partitions)
        for num_partitions, origin in shuffles
        if origin == "REPARTITION_BY_NUM"
    } == {num_cores}
    # Spark adds one shuffle per iteration for the sums and does not reshuffle the edges.
    assert sum(origin == "ENSURE_REQUIREMENTS" for _, origin in shuffles) == 2


def test_order_totals_scales_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans
):
    report_df = reporting.gold_order_totals(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, reporting.ORDER_TOTALS_SQL)
    assert "order_item_order_id" in get_scaled_shuffle_keys(written_plans)


def test_order_lines_scales_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans
):
    report_df = reporting.gold_order_lines(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, reporting.ORDER_LINES_SQL)
    assert {"order_item_product_id", "order_item_order_id"} <= get_scaled_shuffle_keys(
        written_plans
    )


def test_reports_avoid_default_shuffle_on_order_id(spark, even_sales):
    customers_df = spark.range(9).selectExpr(
        "id AS customer_id", "'Oslo' AS customer_city"
    )
    products_df = spark.range(9).selectExpr(
        "id AS product_id", "'Ann' AS product_owner"
    )
    for report_df in (
        gold.order_totals(*even_sales),
        gold.order_lines(*even_sales, customers_df, products_df),
        gold.cohort_retention(even_sales[0]),
    ):
        assert "orders_id" not in get_default_shuffle_keys(get_physical_plan(report_df))


def test_recommendations_scale_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans, monkeypatch
):
    monkeypatch.setattr(recommendations, "tasks_for", lambda df: TASKS)
    recommendations_df = models.recommend_products(spark, awkward_dir)
    assert {"orders_id", "customer_id", "product_id"} <= get_scaled_shuffle_keys(
        written_plans
    )
    assert {"place", "customer_id"} <= get_scaled_shuffle_keys(
        [get_physical_plan(recommendations_df)]
    )
    monkeypatch.undo()
    assert_rows_equal(recommendations_df, models.recommend_products(spark, awkward_dir))


def test_seller_scorecard_scales_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans
):
    report_df = reporting.gold_seller_scorecard(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, reporting.SELLER_SCORECARD_SQL)
    assert "order_item_order_id" in get_scaled_shuffle_keys(written_plans)


def test_scorecard_scales_all_shuffles_before_seller_aggregation(spark, even_sales):
    products_df = spark.range(1500).selectExpr(
        "id AS product_id", "string(id % 2) AS product_owner"
    )
    report_df = assortment.seller_scorecard(*even_sales, materialize(products_df))
    plan = get_physical_plan(report_df)
    assert {
        "orders_id",
        "order_item_product_id",
        "product_id",
    } <= get_scaled_shuffle_keys([plan])
    assert len(get_default_shuffle_keys(plan)) == 1
    expected = [
        ("0", 750, 600, 600, 1200.0, 0.5, 0.0),
        ("1", 750, 600, 600, 1200.0, 0.0, 0.0),
    ]
    assert_rows_equal(report_df, expected)


def test_bought_together_scales_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans
):
    report_df = insights.gold_bought_together(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, insights.BOUGHT_TOGETHER_SQL)
    assert "basket" in get_scaled_shuffle_keys(written_plans)


def test_pair_shuffle_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    items_df = spark.range(200).selectExpr(
        "id div 20 AS o", "if(id % 20 = 0, -1, id % 100) AS p"
    )
    pairs_df = Baskets(items_df, "o", "p").ordinary_pairs()
    assert "item" in get_scaled_shuffle_keys([get_physical_plan(pairs_df)])
    distinct_baskets = [
        [-1, *range(start + 1, start + 20)] for start in range(0, 100, 20)
    ]
    assert_rows_equal(
        pairs_df,
        [(*pair, 2) for basket in distinct_baskets for pair in permutations(basket, 2)],
    )


def test_top_products_scales_shuffle_partitions(
    spark, awkward_dir, small_tasks, written_plans
):
    report_df = reporting.gold_top_products(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, reporting.TOP_PRODUCTS_SQL)
    assert "order_item_order_id" in get_scaled_shuffle_keys(written_plans)


def test_top_products_scales_all_shuffles_before_monthly_ranking(even_sales):
    report_df = gold.top_products(*even_sales, count=1)
    assert get_default_shuffle_keys(get_physical_plan(report_df)) == {"month_start"}
    expected = [
        (date(2022, 1, 1), 1, 1198, 1198, 2.0),
        (date(2022, 2, 1), 1, 1199, 1199, 2.0),
    ]
    assert_rows_equal(report_df, expected)


def test_refresh_applies_bloom_filter_to_target_before_joins(
    spark, awkward_dir, small_tasks, written_plans, monkeypatch
):
    monkeypatch.setattr(bronze, "LARGE_FEED_IDS", 0)
    counts_df = loading.csv_upsert_refresh(spark, awkward_dir)
    assert_matches_sql(counts_df, awkward_dir, loading.REFRESH_COUNTS_SQL)
    lookup_plans = [
        plan for plan in written_plans if "_stored_file" in plan and "_offers" in plan
    ]
    assert lookup_plans and all(
        "_bits" in plan for plan in [*lookup_plans, get_physical_plan(counts_df)]
    )


@pytest.mark.parametrize(("words", "most_passed"), [(1000, 2500), (1, 20_001)])
def test_merge_with_bloom_filter_preserves_all_rows(
    spark, table, monkeypatch, words, most_passed
):
    monkeypatch.setattr(key_filter, "_MAX_WORDS", words)
    target_df = spark.range(-1, 20_000).selectExpr(
        "int(nullif(id, -1) % 10000) AS id", "'old' AS v"
    )
    source_df = spark.range(0, 11_000, 20).selectExpr("id", "'new' AS v")
    bloom_filter = key_filter.KeyBloomFilter(source_df, "id")
    assert bloom_filter.possible(target_df).count() <= most_passed
    table.overwrite(target_df)
    table.merge(
        source_df,
        "id",
        assign_from_source(["v"]),
        assign_from_source(["id", "v"]),
        key_filter=bloom_filter,
    )
    existing_rows = [(key, "old" if key % 20 else "new") for key in range(10_000)]
    inserted_rows = [(key, "new") for key in range(10_000, 11_000, 20)]
    assert_rows_equal(
        table.read(), [(None, "old"), *existing_rows, *existing_rows, *inserted_rows]
    )
