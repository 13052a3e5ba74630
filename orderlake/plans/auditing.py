"""Plans for auditing the stored tables and the message log."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import audits
from orderlake.plans import shared_sql as sql
from orderlake.schemas import FEEDS, JSON_FIELD_NAMES
from orderlake.sources.dataset import FEED_TO_TABLE, read_table, open_recorded_topic


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, duplicate rows and conflicting ids in each stored table."""
    tables = {
        name: read_table(spark, data_dir, name) for name in FEED_TO_TABLE.values()
    }
    return audits.audit_merge_keys(tables)


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - count({FEEDS[feed].names[0]}) AS null_ids,
        count(DISTINCT {FEEDS[feed].names[0]}) AS distinct_ids,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        (SELECT count(id) FROM (
            SELECT {FEEDS[feed].names[0]} AS id FROM (SELECT DISTINCT * FROM {table})
            GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
    FROM {table}""" for feed, table in FEED_TO_TABLE.items()
)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys that reference a missing order, product or customer."""
    return audits.audit_foreign_keys(
        lines=read_table(spark, data_dir, "order_items"),
        orders=read_table(spark, data_dir, "retail_orders"),
        customers=read_table(spark, data_dir, "retail_customers"),
        products=read_table(spark, data_dir, "retail_products"),
    )


ORPHANS_SQL = """
SELECT link_name, missing_id, count(*) AS row_count FROM (
    SELECT 'item_order' AS link_name, order_item_order_id AS missing_id
    FROM order_items ANTI JOIN retail_orders ON order_item_order_id = orders_id
    UNION ALL SELECT 'item_product', order_item_product_id
    FROM order_items ANTI JOIN retail_products ON order_item_product_id = product_id
    UNION ALL SELECT 'order_customer', order_customer_id
    FROM retail_orders ANTI JOIN retail_customers ON order_customer_id = customer_id)
GROUP BY ALL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets, duplicate reads and late messages per topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "topic_messages"))


OFFSET_ANOMALIES_SQL = """
SELECT topic, partition_no, count(*) AS message_count, sum(copies - 1)::BIGINT AS repeated_rows,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (delay > 0) AS late_count,
    max(delay) AS max_delay_us
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS step,
        epoch_us(max(msg_time) OVER in_order) - epoch_us(msg_time) AS delay
    FROM (SELECT topic, partition_no, msg_offset, msg_time, count(*) AS copies
        FROM topic_messages GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset))
GROUP BY ALL
"""


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and JSON types observed in order messages, including undeclared ones."""
    return audits.detect_schema_drift(open_recorded_topic(spark, data_dir).read())


MESSAGE_FIELDS_SQL = f"""
SELECT field_name, json_type, count(*) AS message_count,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    field_name IN {tuple(JSON_FIELD_NAMES.values())} AND json_type =
        CASE WHEN field_name IN ('Price', 'Quantity') THEN 'number' ELSE 'string' END AS is_declared
FROM (
    SELECT msg_time, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM (SELECT * FROM {sql.MESSAGES} WHERE json_type(body) = 'OBJECT'), json_each(body) AS field)
GROUP BY field_name, json_type
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer delivery reports with the log to find lost and unconfirmed messages."""
    return audits.reconcile_deliveries(
        read_table(spark, data_dir, "delivery_reports"),
        read_table(spark, data_dir, "topic_messages"),
    )


UNRECONCILED_MESSAGES_SQL = """
WITH confirmed AS (
    SELECT topic, partition_no, msg_offset, 'lost' AS finding, min(reported_at) AS seen_at
    FROM delivery_reports
    WHERE error_text IS NULL AND partition_no IS NOT NULL AND msg_offset IS NOT NULL
    GROUP BY topic, partition_no, msg_offset)
SELECT * FROM confirmed ANTI JOIN topic_messages USING (topic, partition_no, msg_offset)
UNION SELECT topic, partition_no, msg_offset, 'unconfirmed', msg_time
FROM topic_messages ANTI JOIN confirmed USING (topic, partition_no, msg_offset)
"""
