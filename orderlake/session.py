"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions and checks broadcast sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding lets timestamp predicate pushdown skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams that accept arbitrarily late data hold more state than fits on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Recording the Python call site of every column costs more than planning a small batch does.
_STARTUP_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying any recommended settings that are not already set.

    The master, resources and storage credentials come from `settings` or the cluster's own
    configuration.
    """
    builder_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("orderlake").config(map=builder_conf).getOrCreate()
    )
    default_conf = dict(RECOMMENDED_SETTINGS)
    if is_local(spark):
        default_conf[_SHUFFLE_PARTITIONS_KEY] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in default_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which jobs use to size their own partitioning."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
