"""Access a dataset: a directory of the shop's recorded tables, each at `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.sources.arrivals import create_file_stream_reader
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.topics import FolderTopic
from orderlake.sources.versioned import VersionedTable

# Maps each CSV feed to the table holding its previously ingested rows.
FEED_TO_TABLE = {
    "order_items": "order_items",
    "orders": "retail_orders",
    "customers": "retail_customers",
    "products": "retail_products",
    "categories": "retail_categories",
    "departments": "retail_departments",
}

TABLE_SCHEMAS = {
    **{table: schemas.FEEDS[feed] for feed, table in FEED_TO_TABLE.items()},
    "product_categories": schemas.PRODUCT_CATEGORIES,
    "category_departments": schemas.CATEGORY_DEPARTMENTS,
    "csv_lines": schemas.CSV_LINES,
    "order_changes": schemas.ORDER_CHANGES,
    "order_outbox": schemas.WEB_ORDER,
    "topic_messages": schemas.ENVELOPE,
    "delivery_reports": schemas.DELIVERY_REPORTS,
    "counter_ticks": schemas.TICKS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the orders and order items tables, the inputs to most reports."""
    return read_table(spark, data_dir, "retail_orders"), read_table(
        spark, data_dir, "order_items"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in place as a streaming DataFrame."""
    return create_file_stream_reader(spark, TABLE_SCHEMAS[table_name]).parquet(
        _table_glob(data_dir, table_name)
    )


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the orders topic in the dataset's message log."""
    return FolderTopic(spark, _table_glob(data_dir, "topic_messages"))


def create_versioned_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> VersionedTable:
    """Copy a table to version 0 of a new writable table, since datasets are read-only."""
    table = VersionedTable(spark, new_scratch_path(spark))
    table.overwrite(read_table(spark, data_dir, table_name))
    return table


def _table_glob(data_dir: str, table_name: str) -> str:
    """Return a glob for a table. Unlike a plain path, it lets a stream read a single file."""
    return f"{data_dir}/{{{table_name}.parquet}}"
