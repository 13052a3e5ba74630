"""File and directory utilities for any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each partition value to its subdirectory in the output of `partitionBy(column)`."""
    prefix = f"{column}="
    names = [name for name in list_names(spark, folder) if name.startswith(prefix)]
    return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Hash a directory listing to detect added, removed or rewritten entries."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    entries = [
        (
            status.getPath().getName(),
            status.isFile() and (status.getLen(), status.getModificationTime()),
        )
        for status in fs.listStatus(hadoop_path)
    ]
    visible_entries = sorted(
        entry for entry in entries if not entry[0].startswith(("_", "."))
    )
    return hashlib.sha256(repr(visible_entries).encode()).hexdigest()[:16]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file on the driver."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def move_into_place(spark: SparkSession, finished: str, destination: str) -> None:
    """Commit a directory with a single rename. Raise `FileExistsError` if `destination` exists."""
    fs, source = _resolve_filesystem(spark, finished)
    _, target = _resolve_filesystem(spark, destination)
    if fs.exists(target):
        raise FileExistsError(destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {finished} to {destination}")
    # If a concurrent writer creates the destination first, Hadoop nests the source inside it.
    if exists(spark, f"{destination}/{source.getName()}"):
        raise FileExistsError(destination)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path hidden from readers of `parent`, and delete it on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _resolve_filesystem(spark, staging_dir)
        fs.delete(hadoop_path, True)


def get_or_create_json(
    spark: SparkSession, folder: str, first_value: Callable[[], Any]
) -> Any:
    """Return the JSON value stored in `folder`, initializing it with `first_value()` if absent."""
    if not exists(spark, folder):
        with staging_folder(spark, folder.rpartition("/")[0]) as staging_dir:
            write_json(spark, f"{staging_dir}/value.json", first_value())
            move_into_place(spark, staging_dir, folder)
    return read_json(spark, f"{folder}/value.json")
