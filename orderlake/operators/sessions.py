"""Sessionization that scales to any number of events per key or session."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from orderlake.functions.times import period_start
from orderlake.operators.joins import lookup


def with_session_start(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add each event's `session_start`. Inactivity longer than `gap` starts a new session.

    Events in the same time bucket of length `gap` always share a session, so only each key's
    buckets are sorted, and their number is bounded by the time range.
    """
    bucketed = events.withColumn("_slot", period_start(time_col, gap))
    buckets = bucketed.groupBy(key_col, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key_col).orderBy("_slot")
    is_continuation = col("first") <= lag("last").over(window) + gap
    boundaries = buckets.withColumn(
        "opens", when(is_continuation, None).otherwise(col("first"))
    )
    session_starts = boundaries.select(
        key_col, "_slot", F.max("opens").over(window).alias("session_start")
    )
    return lookup(bucketed, session_starts, [key_col, "_slot"]).drop("_slot")
