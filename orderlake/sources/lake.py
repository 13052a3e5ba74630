"""Data lake layout: the raw, Bronze, Silver, Gold and Quarantine zones under one root."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import StructType

from orderlake.sources import files, scratch
from orderlake.sources.versioned import VersionedTable

_LANDING_DAY_COL = "landing_day"


@dataclass(frozen=True)
class Lake:
    """Resolves paths and tables under `root`, which may be any URI that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the cluster's shared scratch directory."""
        return cls(spark, scratch.new_scratch_path(spark))

    def feed_folder(self, feed: str) -> str:
        """Return the Bronze input directory for a feed's CSV files."""
        return f"{self.root}/Bronze/retail_db/{feed}"

    def bronze(self, table_name: str) -> VersionedTable:
        """Return a Bronze table of typed but uncleaned rows."""
        return VersionedTable(self.spark, f"{self.root}/Bronze/tables/{table_name}")

    def silver(self, table_name: str) -> VersionedTable:
        """Return a Silver table of cleaned rows."""
        return VersionedTable(self.spark, f"{self.root}/Silver/{table_name}")

    def gold(self, table_name: str) -> VersionedTable:
        """Return a Gold table for reporting."""
        return VersionedTable(self.spark, f"{self.root}/Gold/{table_name}")

    def quarantine(self, table_name: str) -> VersionedTable:
        """Return a Quarantine table of rows rejected by a job."""
        return VersionedTable(self.spark, f"{self.root}/Quarantine/{table_name}")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def raw(self, day: date) -> VersionedTable:
        """Return the raw partition for `day`. Overwriting it does not affect other days."""
        return VersionedTable(self.spark, f"{self.root}/raw/{day.isoformat()}")

    def land(self, df: DataFrame, date_col: str) -> None:
        """Write `df` to the raw zone by date, overwriting only the affected partitions.

        The input is scanned once, regardless of how many dates it spans.
        """
        null_date_error = raise_error(f"a row cannot land without {date_col}")
        landing_day = coalesce(col(date_col).cast("date"), null_date_error)
        with files.staging_folder(self.spark, f"{self.root}/raw") as staging_dir:
            df.withColumn(_LANDING_DAY_COL, landing_day).write.partitionBy(
                _LANDING_DAY_COL
            ).parquet(staging_dir)
            for date_str, partition_dir in files.list_partition_folders(
                self.spark, staging_dir, _LANDING_DAY_COL
            ).items():
                self.raw(date.fromisoformat(date_str)).overwrite_with_folder(
                    partition_dir, df.schema
                )

    def landed_days(self) -> list[date]:
        """List the dates that have landed in the raw zone, oldest first."""
        names = files.list_names(self.spark, f"{self.root}/raw")
        days = [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(r"[\d-]{10}", name)
        ]
        return [day for day in days if self._landed_paths(day)]

    def landing_signature(self, day: date) -> str:
        """Return a fingerprint that changes whenever the raw partition for `day` is reloaded."""
        return files.fingerprint_folder(self.spark, self.raw(day).path)

    def read_landed(self, schema: StructType, day: date | None = None) -> DataFrame:
        """Read the current raw data for `day`, or for all days if omitted."""
        days = [day] if day else self.landed_days()
        paths = [
            path for landing_day in days for path in self._landed_paths(landing_day)
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _landed_paths(self, day: date) -> list[str]:
        """Return the paths of a day's latest version and any externally written Parquet files."""
        table = self.raw(day)
        names = files.list_names(self.spark, table.path)
        unversioned_paths = [
            name for name in names if not re.fullmatch(r"v\d+|[_.].*", name)
        ]
        versioned_paths = table.describe().paths if "v0" in names else []
        return [
            f"{table.path}/{path}" for path in [*versioned_paths, *unversioned_paths]
        ]
