"""Streaming plans that use versioned tables as sources and sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from orderlake.functions.money import total
from orderlake.jobs.changes import get_inserted_orders
from orderlake.operators.rows import count_row_occurrences, any_null, union_all
from orderlake.plans import shared_sql as sql
from orderlake.schemas import ORDER_CHANGES, ORDER_ITEMS
from orderlake.sources.arrivals import (
    DELIVERY_COL,
    simulate_file_arrivals,
    create_file_stream_reader,
)
from orderlake.sources.dataset import read_table, create_versioned_copy, stream_table
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import temporary_folder
from orderlake.streaming import tables

APPENDS_PER_COMPACTION = 4


def stream_counter_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the counter stream to a table of order ids and count the rows per id."""
    lake = Lake.scratch(spark)
    ids_table = lake.bronze("ids")
    ids_table.overwrite(
        read_table(spark, data_dir, "retail_orders").selectExpr("orders_id AS id")
    )
    ticks_stream = stream_table(spark, data_dir, "counter_ticks")
    tables.append_counter(
        ticks_stream, ids_table, lake.checkpoint("counter")
    ).catch_up()
    return count_row_occurrences(ids_table.read())


APPENDED_IDS_SQL = """
SELECT id, count(*) AS copies
FROM (SELECT orders_id AS id FROM retail_orders UNION ALL SELECT tick_value FROM counter_ticks)
GROUP BY id
"""


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes into a table, resuming from the checkpoint midway and after the last batch."""
    lake = Lake.scratch(spark)
    table = lake.bronze("order_changes")
    delivery_number = pmod(xxhash64("change_id"), lit(2))
    deliveries_df = read_table(spark, data_dir, "order_changes").withColumn(
        DELIVERY_COL, delivery_number
    )
    with temporary_folder(spark) as landing_dir:
        changes_stream = create_file_stream_reader(spark, ORDER_CHANGES).parquet(
            landing_dir
        )
        job = tables.append_rows(changes_stream, table, lake.checkpoint("changes"))
        for _ in simulate_file_arrivals(deliveries_df, landing_dir):
            job.catch_up()
        job.catch_up()
    return table.read()


ALL_CHANGES_SQL = "SELECT * FROM order_changes"


def stream_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from the orders table as daily inserts are appended, and return the consumed rows."""
    lake = Lake.scratch(spark)
    lake.land(read_table(spark, data_dir, "order_changes"), "landed_on")
    orders_table = create_versioned_copy(spark, data_dir, "retail_orders")
    sink_table = lake.bronze("delivered")
    checkpoint = lake.checkpoint("follow")
    consumer = tables.print_rows(
        tables.read_table_stream(orders_table, checkpoint), checkpoint, sink_table
    )
    consumer.catch_up()
    for day in lake.landed_days():
        orders_table.append(get_inserted_orders(lake.raw(day).read()))
    consumer.catch_up()
    return sink_table.read()


STREAMED_ORDERS_SQL = f"""
SELECT * FROM retail_orders
UNION ALL SELECT {sql.ORDER_COLUMNS} FROM order_changes WHERE change_type = 'I'
"""


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines into a table that is compacted twice while another stream consumes it."""
    lake = Lake.scratch(spark)
    order_items_df = read_table(spark, data_dir, "order_items")
    table = lake.bronze("order_items")
    sink_table = lake.bronze("delivered")
    table.overwrite(order_items_df.limit(0))
    checkpoint = lake.checkpoint("follow")
    consumer = tables.append_rows(
        tables.read_table_stream(table, checkpoint), sink_table, checkpoint
    )
    with temporary_folder(spark) as landing_dir:
        input_stream = create_file_stream_reader(spark, ORDER_ITEMS).parquet(
            landing_dir
        )
        writer = tables.append_rows(input_stream, table, lake.checkpoint("write"))
        round_robin_bucket = monotonically_increasing_id() % (
            2 * APPENDS_PER_COMPACTION
        )
        for delivery_number in simulate_file_arrivals(
            order_items_df.withColumn(DELIVERY_COL, round_robin_bucket), landing_dir
        ):
            if delivery_number == APPENDS_PER_COMPACTION:
                table.compact()
                consumer.catch_up()
            writer.catch_up()
    compacted_version = table.compact()
    consumer.catch_up()

    snapshots = {
        "before": table.read(compacted_version - 1),
        "after": table.read(),
        "streamed": sink_table.read(),
    }
    combined_df = union_all(
        df.withColumn("place", lit(label)) for label, df in snapshots.items()
    )
    return combined_df.groupBy(*ORDER_ITEMS.names).agg(
        *[
            count_if(col("place") == label).alias(f"copies_{label}")
            for label in snapshots
        ],
        *[
            lit(len(snapshots[label].inputFiles()))
            .cast("bigint")
            .alias(f"files_{label}")
            for label in ("before", "after")
        ],
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order line CSV files, restarting between deliveries, and return totals per file."""
    lake, feed = Lake.scratch(spark), "order_items"
    csv_lines_df = read_table(spark, data_dir, "csv_lines").filter(
        col("source_table") == feed
    )
    delivery_number = pmod(xxhash64("file_name"), lit(2)).alias(DELIVERY_COL)
    deliveries_df = csv_lines_df.select("line_text", "file_name", delivery_number)
    table = lake.bronze(feed)
    job = tables.ingest_feed(lake, feed, table)
    for _ in simulate_file_arrivals(
        deliveries_df, lake.feed_folder(feed), "text", folder_by=["file_name"]
    ):
        job.catch_up()
    return (
        table.read()
        .groupBy("file_name")
        .agg(
            count("*").alias("row_count"),
            count_if(any_null(*ORDER_ITEMS.names)).alias("incomplete_rows"),
            total("order_item_quantity").alias("units"),
        )
    )


FILE_TOTALS_SQL = f"""
SELECT file_name, count(*) AS row_count,
    count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in ORDER_ITEMS.names)})
        AS incomplete_rows,
    {sql.UNITS} AS units
FROM {sql.feed_lines_subquery("order_items")} GROUP BY file_name
"""


def stream_enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated changes into a table, enriched with customer name and city."""
    lake = Lake.scratch(spark)
    table = lake.silver("enriched_changes")
    customers_df = read_table(spark, data_dir, "retail_customers")
    changes_stream = stream_table(spark, data_dir, "order_changes")
    tables.enrich_changes(
        changes_stream, customers_df, table, lake.checkpoint("enrich")
    ).catch_up()
    return table.read()


ENRICHED_CHANGES_SQL = f"""
SELECT DISTINCT change_id, change_type, orders_id, order_status, order_customer_id,
    customer_id IS NOT NULL AS customer_known, customer_lastname, customer_city
FROM order_changes LEFT JOIN {sql.CUSTOMERS} ON order_customer_id = customer_id
"""
