"""Load and upsert CSV feeds into Bronze tables, and identify invalid lines for quarantine."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from orderlake.concurrency import map_concurrently
from orderlake.functions.csv_fields import (
    get_field_text,
    is_non_blank_line,
    parse_field,
    split_fields,
)
from orderlake.functions.money import total
from orderlake.operators.joins import lookup
from orderlake.operators.key_filter import KeyBloomFilter
from orderlake.operators.mutations import assign_from_source
from orderlake.operators.rows import (
    distinct_values,
    max_row_per_key,
    union_all,
    with_pushdown_barrier,
    drop_null_rows,
)
from orderlake.schemas import FEEDS
from orderlake.sources.feeds import read_feed, read_feed_in_order
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize

# Bloom filter threshold. Spark can usually broadcast a feed with fewer ids, which already avoids
# shuffling the target table.
LARGE_FEED_IDS = 100_000


def load_feeds(lake: Lake, preview_rows: int = 5) -> DataFrame:
    """Load all six feeds into Bronze tables and return their column profiles.

    Also write the distinct order statuses to `order_statuses` and print a preview of each table.
    """

    def load_feed(feed: str) -> DataFrame:
        table = lake.bronze(feed)
        return table.read(table.overwrite(read_feed(lake, feed)))

    bronze_tables = dict(zip(FEEDS, map_concurrently(lake.spark, load_feed, FEEDS)))
    for df in bronze_tables.values():
        df.show(preview_rows)
    status_table = lake.bronze("order_statuses")
    status_table.read(
        status_table.overwrite(order_statuses(bronze_tables["orders"]))
    ).show(truncate=False)
    return profile_columns(bronze_tables)


def order_statuses(orders: DataFrame) -> DataFrame:
    """Return the distinct order statuses without normalizing them."""
    return distinct_values(orders, "order_status")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for every column of the given tables."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("source_table"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def get_latest_records(lake: Lake, feed: str) -> DataFrame:
    """Return the latest record for each id in a feed, with the id's record count in `lines`.

    Null ids form a single group.
    """
    records = read_feed_in_order(lake, feed)
    latest_records = max_row_per_key(
        records, records.columns[:1], ["line_position"], lines=count("*")
    )
    return latest_records.drop("line_position")


def upsert_bronze_tables(lake: Lake) -> DataFrame:
    """Upsert every feed into its Bronze table by id and return the merge metrics.

    Records with a null id are rejected, and only the latest record per id is applied. A target row
    counts as updated only if a value changed, so a rerun reports no changes.
    """
    return union_all(
        map_concurrently(lake.spark, lambda feed: _refresh(lake, feed), FEEDS)
    )


def _refresh(lake: Lake, feed: str) -> DataFrame:
    table = lake.bronze(feed)
    id_column, *value_columns = columns = FEEDS[feed].names
    latest_records = materialize(get_latest_records(lake, feed))
    source = drop_null_rows(latest_records, id_column).drop("lines")
    before_df = table.read()
    key_filter = (
        KeyBloomFilter(source, id_column)
        if latest_records.count() >= LARGE_FEED_IDS
        else None
    )
    update = assign_from_source(value_columns)
    insert = assign_from_source(columns)
    after_df = table.read(
        table.merge(source, id_column, update, insert, key_filter=key_filter)
    )

    source_values = source.select(id_column, struct(*value_columns).alias("offered"))
    is_updated = col("offered").isNotNull() & ~col("offered").eqNullSafe(
        struct(*value_columns)
    )
    update_metrics = lookup(
        key_filter.possible(before_df) if key_filter else before_df,
        source_values,
        id_column,
    ).select(count_if(is_updated).alias("updated"))
    rejected_count = (
        latest_records.filter(isnull(id_column)).select(total("lines")).scalar()
    )
    before_count, after_count = (
        df.select(count("*")).scalar() for df in (before_df, after_df)
    )
    return update_metrics.select(
        lit(feed).alias("source_table"),
        rejected_count.alias("rejected"),
        (after_count - before_count).alias("inserted"),
        "updated",
        (before_count - col("updated")).alias("unchanged"),
        after_count.alias("final_rows"),
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the exported lines that fail schema validation, each with its first failure `reason`.

    The reasons are header, too_few_fields, too_many_fields, bad_value and missing_id. For
    bad_value, `bad_column` names the leftmost invalid column. Validation uses the same parser as
    ingestion, so a value is invalid exactly when ingestion would convert it to null.
    """
    non_blank_lines = lines.filter(is_non_blank_line(col("line_text")))
    return union_all(
        _validate_lines(non_blank_lines.filter(col("source_table") == feed), schema)
        for feed, schema in FEEDS.items()
    )


def _validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    fields = col("fields")
    raw_values = [get_field_text(fields, index) for index in range(len(schema))]
    parse_failures = [
        when(
            raw_value.isNotNull() & parse_field(raw_value, field.dataType).isNull(),
            field.name,
        )
        for raw_value, field in zip(raw_values, schema)
    ]
    tokenized_lines = with_pushdown_barrier(
        lines, "fields", split_fields(col("line_text"))
    )
    reason = (
        when(raw_values[0] == schema.names[0], "header")
        .when(size(fields) < len(schema), "too_few_fields")
        .when(size(fields) > len(schema), "too_many_fields")
        .when(isnotnull("unparsed"), "bad_value")
        .when(raw_values[0].isNull(), "missing_id")
    )
    validation_results = with_pushdown_barrier(
        tokenized_lines, "unparsed", coalesce(*parse_failures)
    ).select(
        "line_id",
        "source_table",
        "line_text",
        reason.alias("reason"),
        when(reason == "bad_value", col("unparsed")).alias("bad_column"),
    )
    return drop_null_rows(validation_results, "reason")
