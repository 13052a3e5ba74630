"""Every plan with a SQL statement must match it on recorded, awkward and empty tables."""

import pytest

from orderlake.concurrency import map_concurrently
from orderlake.plans import (
    auditing,
    change_log,
    cleaning,
    insights,
    loading,
    publishing,
    reporting,
    table_streams,
    tables,
    topic_streams,
)
from tests.comparing import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    loading.initial_load: loading.COLUMN_PROFILE_SQL,
    loading.load_order_items: loading.LOADED_ORDER_ITEMS_SQL,
    loading.load_orders: loading.LOADED_ORDERS_SQL,
    loading.load_customers: loading.LOADED_CUSTOMERS_SQL,
    loading.load_products: loading.LOADED_PRODUCTS_SQL,
    loading.load_categories: loading.LOADED_CATEGORIES_SQL,
    loading.load_departments: loading.LOADED_DEPARTMENTS_SQL,
    loading.distinct_order_status: loading.ORDER_STATUSES_SQL,
    loading.csv_quarantine: loading.MALFORMED_LINES_SQL,
    loading.csv_upsert_refresh: loading.REFRESH_COUNTS_SQL,
    loading.bronze_to_gold: loading.EXPORTED_STATUS_REVENUE_SQL,
    loading.preview_rows: loading.PREVIEW_LINES_SQL,
    loading.erase_dormant_customers: loading.REMAINING_CUSTOMERS_SQL,
    tables.range_source: tables.NEXT_IDS_SQL,
    tables.table_lifecycle: tables.IDS_BY_VERSION_SQL,
    tables.table_update: tables.CORRECTED_LINES_SQL,
    tables.table_delete: tables.RETAINED_ORDERS_SQL,
    tables.merge_matched_update: tables.UPDATED_ORDERS_SQL,
    tables.merge_unmatched_insert: tables.INSERT_ONLY_MERGED_ORDERS_SQL,
    tables.merge_upsert: tables.UPSERTED_ORDERS_SQL,
    tables.merge_on_condition: tables.RECENTLY_MERGED_ORDERS_SQL,
    tables.table_overwrite_diff: tables.CATALOGUE_DIFFERENCES_SQL,
    tables.table_restore: tables.UNITS_BY_VERSION_SQL,
    change_log.zone_landing: change_log.LANDED_CHANGES_SQL,
    change_log.merge_conflict_check: change_log.MERGE_CONFLICTS_SQL,
    change_log.table_time_travel: change_log.STATUSES_BY_VERSION_SQL,
    change_log.cascade_delete_items: change_log.REMAINING_LINES_SQL,
    change_log.apply_order_changes: change_log.CURRENT_ORDERS_SQL,
    change_log.table_change_feed: change_log.CHANGED_ROWS_SQL,
    change_log.gold_incremental_refresh: change_log.CURRENT_STATUS_REVENUE_SQL,
    change_log.order_status_history: change_log.STATUS_HISTORY_SQL,
    change_log.order_status_transitions: change_log.STATUS_TRANSITIONS_SQL,
    cleaning.silver_orders: cleaning.CLEAN_ORDERS_SQL,
    cleaning.silver_order_items: cleaning.CLEAN_ORDER_ITEMS_SQL,
    cleaning.silver_customers: cleaning.CLEAN_CUSTOMERS_SQL,
    cleaning.silver_products: cleaning.CLEAN_PRODUCTS_SQL,
    auditing.key_audit: auditing.KEY_VIOLATIONS_SQL,
    auditing.orphan_audit: auditing.ORPHANS_SQL,
    auditing.topic_offset_audit: auditing.OFFSET_ANOMALIES_SQL,
    auditing.topic_schema_drift: auditing.MESSAGE_FIELDS_SQL,
    auditing.delivery_reconciliation: auditing.UNRECONCILED_MESSAGES_SQL,
    reporting.gold_order_lines: reporting.ORDER_LINES_SQL,
    reporting.gold_order_totals: reporting.ORDER_TOTALS_SQL,
    reporting.gold_daily_revenue: reporting.DAILY_REVENUE_SQL,
    reporting.gold_top_products: reporting.TOP_PRODUCTS_SQL,
    reporting.gold_customer_value: reporting.CUSTOMER_VALUE_SQL,
    reporting.gold_city_revenue: reporting.CITY_REVENUE_SQL,
    reporting.gold_department_revenue: reporting.DEPARTMENT_REVENUE_SQL,
    reporting.gold_channel_revenue: reporting.CHANNEL_REVENUE_SQL,
    reporting.gold_cohort_retention: reporting.COHORT_RETENTION_SQL,
    reporting.gold_fulfilment_funnel: reporting.FULFILMENT_FUNNEL_SQL,
    reporting.gold_seller_scorecard: reporting.SELLER_SCORECARD_SQL,
    reporting.gold_product_classes: reporting.PRODUCT_CLASSES_SQL,
    insights.gold_bought_together: insights.BOUGHT_TOGETHER_SQL,
    insights.frequent_baskets: insights.FREQUENT_SETS_SQL,
    insights.customer_identity_clusters: insights.IDENTITY_CLUSTERS_SQL,
    publishing.delivery_report: publishing.DELIVERY_SUMMARY_SQL,
    publishing.topic_replay_from_time: publishing.REPLAYED_MESSAGES_SQL,
    table_streams.stream_counter_append: table_streams.APPENDED_IDS_SQL,
    table_streams.stream_checkpoint_resume: table_streams.ALL_CHANGES_SQL,
    table_streams.stream_table_read: table_streams.STREAMED_ORDERS_SQL,
    table_streams.stream_csv_ingest: table_streams.FILE_TOTALS_SQL,
    table_streams.stream_enrich_changes: table_streams.ENRICHED_CHANGES_SQL,
    topic_streams.stream_topic_read: topic_streams.TOPIC_MESSAGES_SQL,
    topic_streams.topic_to_gold: topic_streams.WEB_REVENUE_SQL,
    topic_streams.stream_order_consumer: topic_streams.DECODED_ORDERS_SQL,
    topic_streams.stream_processed_orders: topic_streams.ORDER_TOTALS_RELAYED_SQL,
    topic_streams.stream_dead_letters: topic_streams.MALFORMED_MESSAGES_SQL,
    topic_streams.stream_order_state_upsert: topic_streams.ORDER_STATES_SQL,
    topic_streams.stream_hourly_revenue: topic_streams.HOURLY_REVENUE_SQL,
    topic_streams.stream_trending_products: topic_streams.TRENDING_PRODUCTS_SQL,
    topic_streams.stream_customer_sessions: topic_streams.CUSTOMER_SESSIONS_SQL,
    topic_streams.stream_shipping_deadline: topic_streams.SHIPPING_OUTCOMES_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_JOB, ids=lambda plan: plan.__name__)
def test_plan_matches_its_sql(
    spark, plan, small_dir, awkward_dir, empty_dir, written_plans
):
    def check(data_dir):
        result = plan(spark, data_dir)
        assert_matches_sql(result, data_dir, SQL_BY_JOB[plan])
        return get_physical_plan(result)

    returned = map_concurrently(spark, check, [small_dir, awkward_dir, empty_dir])
    for slow_operator in ("Cartesian", "NestedLoop", "EvalPython"):
        assert not [text for text in returned + written_plans if slow_operator in text]


def test_plan_behind_a_stored_table_is_seen(spark, table, written_plans):
    table.overwrite(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert "NestedLoop" in written_plans[0]
