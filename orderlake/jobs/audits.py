"""Read-only data quality audits for stored tables and the message log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType

from orderlake.functions import strict_json
from orderlake.functions.money import total
from orderlake.operators.blocks import with_quantile_blocks, with_preceding_max
from orderlake.operators.rows import count_row_occurrences, union_all, drop_null_rows
from orderlake.schemas import JSON_FIELD_NAMES, WEB_ORDER

_PARTITION_KEYS = ("topic", "partition_no")
_OFFSET_KEYS = (*_PARTITION_KEYS, "msg_offset")


def audit_merge_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit each table's first column as a merge key, counting nulls, duplicates and conflicts."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        has_id = col(df.columns[0]).isNotNull()
        key_counts_df = (
            count_row_occurrences(df)
            .groupBy(df.columns[0])
            .agg(F.sum("copies").alias("rows"), count("*").alias("variants"))
        )
        return key_counts_df.select(
            lit(name).alias("table_name"),
            total("rows").alias("row_count"),
            total(when(~has_id, col("rows"))).alias("null_ids"),
            count_if(has_id).alias("distinct_ids"),
            total(col("rows") - col("variants")).alias("repeated_rows"),
            count_if(has_id & (col("variants") > 1)).alias("conflicting_ids"),
        )

    return union_all(audit_table(name, df) for name, df in tables.items())


def audit_foreign_keys(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """List referenced order, product and customer ids that are missing from their parent tables."""
    foreign_keys = {
        "item_order": (lines, "order_item_order_id", orders),
        "item_product": (lines, "order_item_product_id", products),
        "order_customer": (orders, "order_customer_id", customers),
    }

    def find_orphans(
        name: str, child_df: DataFrame, key_column: str, parent_df: DataFrame
    ) -> DataFrame:
        referenced_ids_df = child_df.groupBy(col(key_column).alias("missing_id")).agg(
            count("*").alias("row_count")
        )
        parent_ids_df = parent_df.select(
            col(parent_df.columns[0]).alias("missing_id")
        ).distinct()
        missing_df = referenced_ids_df.join(parent_ids_df, "missing_id", "left_anti")
        return missing_df.select(lit(name).alias("link_name"), "*")

    return union_all(
        find_orphans(name, *foreign_key) for name, foreign_key in foreign_keys.items()
    )


def audit_offsets(log_df: DataFrame) -> DataFrame:
    """Count each partition's missing offsets, duplicate reads and late messages.

    A message is late if one at a lower offset has a later timestamp. Topics have few partitions,
    so each is split into offset blocks to avoid processing it in a single task.
    """
    messages = count_row_occurrences(
        with_quantile_blocks(log_df.select(*_OFFSET_KEYS, "msg_time"), "msg_offset")
    )
    preceding_max_columns = {"previous_offset": "msg_offset", "latest_time": "msg_time"}
    offset_gap = col("msg_offset") - col("previous_offset") - 1
    delay_micros = unix_micros("latest_time") - unix_micros("msg_time")
    return (
        with_preceding_max(
            messages, _PARTITION_KEYS, "msg_offset", preceding_max_columns
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            count("*").alias("message_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            total(offset_gap).alias("missing_offsets"),
            count_if(offset_gap > 0).alias("gap_count"),
            count_if(delay_micros > 0).alias("late_count"),
            greatest(F.max(delay_micros), lit(0)).alias("max_delay_us"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count the top-level fields and JSON types in one topic, flagging those in the order schema.

    A log has few distinct message schemas, so messages are aggregated by schema before the
    schemas are exploded into fields.
    """

    def describe_field(entry: Column) -> Column:
        field_type = strict_json.json_type(entry["value"])
        return struct(entry["key"].alias("field_name"), field_type.alias("json_type"))

    entries = map_entries(strict_json.parse_object_entries(col("msg_value")))
    schema_counts_df = (
        messages.select("partition_no", "msg_offset", "msg_time", "msg_value")
        .distinct()
        .groupBy(transform(entries, describe_field).alias("layout"))
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    declared_fields = [
        f"{'string' if field.dataType == StringType() else 'number'} {JSON_FIELD_NAMES[field.name]}"
        for field in WEB_ORDER
    ]
    return (
        schema_counts_df.select(inline(array_distinct("layout")), "*")
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            concat_ws(" ", "json_type", "field_name").isin(declared_fields),
        )
    )


def reconcile_deliveries(reports_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Find offsets that are confirmed but not logged (`lost`), or logged but `unconfirmed`."""
    confirmed_df = drop_null_rows(reports_df, *_OFFSET_KEYS).filter(
        col("error_text").isNull()
    )
    combined_df = confirmed_df.select(*_OFFSET_KEYS, "reported_at").unionByName(
        log_df.select(*_OFFSET_KEYS, "msg_time"), allowMissingColumns=True
    )
    offsets_df = combined_df.groupBy(*_OFFSET_KEYS).agg(
        F.min("reported_at").alias("confirmed_at"), F.min("msg_time").alias("logged_at")
    )
    return offsets_df.filter(isnull("confirmed_at") | isnull("logged_at")).select(
        *_OFFSET_KEYS,
        when(isnull("logged_at"), "lost").otherwise("unconfirmed").alias("finding"),
        coalesce("confirmed_at", "logged_at").alias("seen_at"),
    )
