"""A lakehouse for an online shop's orders, built from Spark DataFrame and streaming jobs."""

from orderlake.session import build_session
from orderlake.sources.keyed import KeyedTable, current_rows
from orderlake.sources.lake import Lake
from orderlake.sources.topics import open_topic
from orderlake.sources.versioned import VersionedTable

__all__ = [
    "KeyedTable",
    "Lake",
    "VersionedTable",
    "build_session",
    "current_rows",
    "open_topic",
]
