"""Read and write the six headerless CSV feeds in the Bronze zone.

Fields are mapped to the declared schema by position. Missing, empty or malformed fields
become null and the row is retained; extra fields and blank lines are dropped.
"""

import json
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from orderlake.functions.csv_fields import (
    get_field_text,
    is_non_blank_line,
    parse_field,
    split_fields,
)
from orderlake.schemas import FEEDS
from orderlake.sources import files
from orderlake.sources.arrivals import create_file_stream_reader
from orderlake.sources.lake import Lake

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless CSV file, or recursively read a directory of them."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _parse_csv_lines(spark.read.text(path, recursiveFileLookup=True), schema)


def read_feed(lake: Lake, feed: str) -> DataFrame:
    """Read every file of a feed with its declared schema."""
    return read_csv(lake.spark, lake.feed_folder(feed), FEEDS[feed])


def read_feed_in_order(lake: Lake, feed: str) -> DataFrame:
    """Read a feed, including the `line_position` column from `read_lines_in_order`."""
    return _parse_csv_lines(
        read_lines_in_order(lake, feed), FEEDS[feed], line_position=col("line_position")
    )


def read_lines_in_order(lake: Lake, feed: str) -> DataFrame:
    """Read raw lines as `value`, with a `line_position` that sorts by file, then by line.

    File paths use natural sort order: numbers compare numerically, so part-10 follows
    part-9, and everything else compares lexicographically.
    """

    def natural_sort_key(name: str) -> tuple:
        parts = re.split("([0-9]+)", name)
        return [
            int(part) if index % 2 else part for index, part in enumerate(parts)
        ], name

    lines_df = lake.spark.read.text(lake.feed_folder(feed), recursiveFileLookup=True)
    feed_prefix = lake.feed_folder(feed).removeprefix(lake.root) + "/"
    relative_paths = sorted(
        {path.rpartition(feed_prefix)[2] for path in lines_df.inputFiles()},
        key=natural_sort_key,
    )
    paths_array = from_json(lit(json.dumps(relative_paths)), "array<string>")
    file_order_df = lake.spark.tvf.posexplode(paths_array).toDF("file_no", "file")
    indexed_df = lines_df.select(
        "value",
        substring_index("_metadata.file_path", feed_prefix, -1).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row_no"),
    )
    line_position = struct("file_no", "block", "row_no").alias("line_position")
    return indexed_df.join(file_order_df, "file", "left").select("value", line_position)


def read_feed_stream(lake: Lake, feed: str) -> DataFrame:
    """Stream a feed as its files arrive, adding the source `file_name` to each row."""
    files.make_folder(lake.spark, lake.feed_folder(feed))
    lines_df = create_file_stream_reader(lake.spark, "value string").text(
        lake.feed_folder(feed)
    )
    return _parse_csv_lines(lines_df, FEEDS[feed], file_name=_source_file_name())


def _parse_csv_lines(
    lines_df: DataFrame, schema: StructType, **metadata_cols: Column
) -> DataFrame:
    """Parse CSV lines against `schema` and append the given source metadata columns."""
    line = col("value")
    fields_df = lines_df.filter(is_non_blank_line(line)).withColumns(
        {"fields": split_fields(line), **metadata_cols}
    )
    typed_cols = [
        parse_field(get_field_text(col("fields"), index), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return fields_df.select(*typed_cols, *metadata_cols)


def _source_file_name() -> Column:
    """Return each row's source file name, using the `file_name=` partition for multipart files."""

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_value = regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )
    return (
        when(partition_value == "", unescape(col("_metadata.file_name")))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(unescape(unescape(partition_value)))
    )


def unpack_export(
    lines_df: DataFrame,
    lake: Lake,
    feeds: Collection[str] = tuple(FEEDS),
    keep_order: bool = False,
) -> None:
    """Write an export stored as one row per line to CSV files in new Bronze directories.

    `keep_order` preserves `line_id` order for `read_feed_in_order`, at the cost of a sort.
    """
    spark = lake.spark
    lines_df = lines_df.filter(col("source_table").isin(*feeds))
    if keep_order:
        lines_df = lines_df.orderBy("source_table", "line_id")
    with files.staging_folder(spark, lake.root) as staging_dir:
        lines_df.select("source_table", "line_text").write.partitionBy(
            "source_table"
        ).text(staging_dir)
        partition_dirs = files.list_partition_folders(
            spark, staging_dir, "source_table"
        )
        for feed in feeds:
            if feed in partition_dirs:
                files.move_into_place(
                    spark, partition_dirs[feed], lake.feed_folder(feed)
                )
            else:
                files.make_folder(spark, lake.feed_folder(feed))
