"""Streaming file sources and simulated file arrivals."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlake.session import get_shuffle_partitions
from orderlake.sources import files, scratch

BATCH_BYTES_PER_PARTITION = 256 * 2**20
DELIVERY_COL = "delivery"


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a stream reader that discovers files in a directory recursively.

    The micro-batch size limit scales with the shuffle partition count. `maxFileAge` is raised
    because Spark by default silently skips files more than a week older than the newest file.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=get_shuffle_partitions(spark) * BATCH_BYTES_PER_PARTITION,
        maxFileAge="36500d",
    )


def simulate_file_arrivals(
    df: DataFrame,
    landing_dir: str,
    file_format: str = "parquet",
    folder_by: Sequence[str] = (),
) -> Iterator[int]:
    """Write `df` to `landing_dir` one `delivery` partition at a time.

    Yields each delivery number once its files are in place.
    """
    spark = df.sparkSession
    with files.staging_folder(spark, scratch.get_scratch_root(spark)) as staging_dir:
        df.write.save(staging_dir, file_format, partitionBy=[DELIVERY_COL, *folder_by])
        partition_dirs = files.list_partition_folders(spark, staging_dir, DELIVERY_COL)
        if not partition_dirs:
            # An empty file still triggers a micro-batch, which lets the job create its tables.
            partition_dirs = {"0": f"{staging_dir}/empty"}
            df.drop(DELIVERY_COL, *folder_by).write.save(
                partition_dirs["0"], file_format
            )
        for delivery_number in sorted(partition_dirs, key=int):
            files.move_into_place(
                spark,
                partition_dirs[delivery_number],
                f"{landing_dir}/delivery-{delivery_number}",
            )
            yield int(delivery_number)
