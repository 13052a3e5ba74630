"""Streaming reads and writes for versioned tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from orderlake.operators.joins import lookup
from orderlake.operators.rows import one_per_id
from orderlake.sources import files
from orderlake.sources.arrivals import create_file_stream_reader
from orderlake.sources.feeds import read_feed_stream
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize
from orderlake.sources.versioned import Progress, VersionedTable
from orderlake.streaming.copies import filter_new_rows
from orderlake.streaming.job import StreamJob, consume_batch


def append_rows(stream: DataFrame, table: VersionedTable, checkpoint: str) -> StreamJob:
    """Append every row of a stream to a table exactly once, committing one version per batch."""
    return StreamJob(stream, table.append, checkpoint, [table])


def append_counter(
    ticks: DataFrame, table: VersionedTable, checkpoint: str
) -> StreamJob:
    """Append each value of a recorded or live counter to a table as an `id`."""
    return append_rows(ticks.selectExpr("tick_value AS id"), table, checkpoint)


def ingest_feed(lake: Lake, feed: str, table: VersionedTable) -> StreamJob:
    """Append the rows of each new CSV file in a feed, with the source `file_name`."""
    return append_rows(
        read_feed_stream(lake, feed), table, lake.checkpoint(f"ingest_{feed}")
    )


def read_table_stream(table: VersionedTable, checkpoint: str) -> DataFrame:
    """Stream a table's current snapshot and later appends, for the job using `checkpoint`.

    Emitted rows cannot be retracted, so the stream fails on any non-append change to the table,
    including one made while the job is stopped.
    """
    spark = table.spark
    base_version = files.get_or_create_json(
        spark, f"{checkpoint}/followed-base", lambda: table.describe().base
    )
    snapshot = table.describe(base_version)
    paths = ",".join([*snapshot.paths, f"v*/after{base_version}"])
    stream = create_file_stream_reader(
        spark, StructType.fromJson(snapshot.schema)
    ).parquet(f"{table.path}/{{{paths}}}")

    versions = spark.readStream.schema("base bigint").json(
        f"{table.path}/v*/version.json"
    )
    rewrite_error = raise_error(
        f"{table.path} was rewritten while a stream followed it"
    )
    rewrite_guard = versions.filter(
        when(col("base") > base_version, rewrite_error).otherwise(False)
    )
    return stream.unionByName(rewrite_guard.select(), allowMissingColumns=True)


def print_rows(
    stream: DataFrame, checkpoint: str, table: VersionedTable | None = None
) -> StreamJob:
    """Print the first rows of each batch, and append the full batch to `table` if given."""

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        # show() alone would evaluate only the first rows and miss errors in the rest.
        if table:
            table.append(batch, progress)
        else:
            consume_batch(batch)
        print(f"Batch: {progress.position}")
        batch.show()

    return StreamJob(stream, write_batch, checkpoint, [table] if table else [])


def enrich_changes(
    changes: DataFrame, customers: DataFrame, table: VersionedTable, checkpoint: str
) -> StreamJob:
    """Append each order change exactly once, with the customer's last name and city if matched."""
    customer_columns = ["customer_lastname", "customer_city"]
    customer_lookup = materialize(
        one_per_id(customers).select(
            "customer_id", lit(True).alias("customer_known"), *customer_columns
        )
    )

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        new_changes = filter_new_rows(batch, table, "change_id")
        enriched = lookup(
            new_changes, customer_lookup, {"order_customer_id": "customer_id"}
        )
        table.append(enriched.fillna({"customer_known": False}), progress)

    change_columns = [
        "change_id",
        "change_type",
        "orders_id",
        "order_status",
        "order_customer_id",
    ]
    return StreamJob(changes.select(*change_columns), write_batch, checkpoint, [table])
