"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import is_local
from orderlake.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/orderlake/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates lineage, lets multiple branches reuse one computation, and gives the optimizer
    accurate sizes for broadcast joins. The files are retained because the result reads them.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty directory on shared storage and delete it on exit."""
    with files.staging_folder(spark, get_scratch_root(spark)) as staging_dir:
        files.make_folder(spark, f"{staging_dir}/work")
        yield f"{staging_dir}/work"


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so that long-running jobs do not leak files."""
    spark = rows.sparkSession
    with files.staging_folder(spark, get_scratch_root(spark)) as staging_dir:
        yield materialize(rows, f"{staging_dir}/rows")


@contextmanager
def successive() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result and deletes the previous one."""
    with ExitStack() as cleanup_stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with ExitStack() as iteration_stack:
                materialized_df = iteration_stack.enter_context(spooled(rows))
                cleanup_stack.close()
                cleanup_stack.push(iteration_stack.pop_all())
            return materialized_df

        yield materialize_iteration
