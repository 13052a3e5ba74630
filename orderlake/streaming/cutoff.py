"""Hourly order totals that are finalized to keep streaming state bounded.

The cutoff acts as a watermark: it trails event time by the allowed lateness, and each batch is
checked against the cutoff set by earlier batches. It tracks the slowest partition, even in batches
with no data from it, so partition lag alone does not make orders late.

Spark's built-in watermark drops late rows without exposing them, so the cutoff is stored with the
open orders instead. Every message is then either counted or quarantined, never lost.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from orderlake.functions.money import total
from orderlake.functions.order_json import order_value
from orderlake.functions.times import HOUR, to_micros, micros_to_timestamp, period_start
from orderlake.jobs.gold import sales_measures
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import spooled
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress
from orderlake.streaming.clocks import ClockRules
from orderlake.streaming.copies import MESSAGE_IDENTITY, drop_redelivered_messages
from orderlake.streaming.job import StreamJob
from orderlake.streaming.orders import decode_placed_orders, sending


class HourlyCutoff:
    """Aggregate new orders by UTC hour, deduplicating resent messages within each hour.

    `closed` stores each hour's final totals, which are written once. `late` stores the unmodified
    messages that arrive for a closed hour. `open_orders` is the only state: the orders in hours
    that event time has not yet passed by `lateness`.
    """

    def __init__(
        self, lake: Lake, lateness: timedelta, clock_rules: ClockRules = ClockRules()
    ):
        self.closed = lake.gold("closed_hours")
        self.late = lake.quarantine("late_orders")
        self.open_orders = lake.silver("open_orders")
        self.lateness = lateness
        self.clock_rules = clock_rules

    def job(self, topic: Topic, checkpoint: str) -> StreamJob:
        """Build the streaming job that updates all three tables from `topic`."""
        orders_df = decode_placed_orders(
            topic.subscribe(checkpoint), ["price", "quantity"]
        ).select(
            *MESSAGE_IDENTITY,
            "msg_value",
            period_start("msg_time", HOUR).alias("hour_start"),
            order_value().alias("revenue"),
        )

        def write_batch(batch_df: DataFrame, progress: Progress) -> None:
            last_progress = self.open_orders.progress_of(progress.writer)
            watermark_state = (
                last_progress.note if last_progress else {"cutoff": None, "clocks": {}}
            )
            is_late = _is_window_closed(watermark_state["cutoff"])
            # Keep the payload only for late messages; the others need just its hash.
            pruned_df = batch_df.select("*", sending()).withColumn(
                "msg_value", when(is_late, col("msg_value"))
            )
            with spooled(pruned_df) as messages_df:
                late_df = messages_df.filter(is_late).drop("sending")
                self.late.append(
                    drop_redelivered_messages(late_df, topic, self.late), progress
                )
                next_progress = replace(
                    progress,
                    note=self._next_times(messages_df, watermark_state, progress),
                )
                self._count(
                    messages_df.filter(~is_late),
                    watermark_state["cutoff"],
                    next_progress,
                )

        tables = [self.late, self.closed, self.open_orders]
        return StreamJob(orders_df, write_batch, checkpoint, tables)

    def report(self) -> DataFrame:
        """Return each hour's totals (final if `is_closed`) alongside its late-message totals."""
        closed_df = self.closed.read().withColumn("is_closed", lit(True))
        open_df = _totals(self.open_orders.read()).withColumn("is_closed", lit(False))
        late_df = (
            self.late.read()
            .groupBy("hour_start")
            .agg(count("*").alias("late_count"), total("revenue").alias("late_revenue"))
        )
        hourly_df = closed_df.unionByName(open_df).join(late_df, "hour_start", "full")
        return hourly_df.fillna(True).fillna(0)

    def _count(
        self, on_time_df: DataFrame, previous_cutoff: int | None, progress: Progress
    ) -> None:
        pending_df = on_time_df.select("hour_start", "sending", "revenue")
        if self.open_orders.exists():
            if progress.note["cutoff"] == previous_cutoff:
                self.open_orders.append(pending_df, progress)
                return
            pending_df = self.open_orders.read().unionByName(pending_df)
        is_closed = _is_window_closed(progress.note["cutoff"])
        self.closed.append(_totals(pending_df.filter(is_closed)), progress)
        self.open_orders.overwrite(pending_df.filter(~is_closed), progress)

    def _next_times(
        self, orders_df: DataFrame, watermark_state: dict, progress: Progress
    ) -> dict:
        if self.closed.has_reached(progress):
            return self.closed.progress_of(progress.writer).note
        cutoff = watermark_state["cutoff"]
        clocks = self.clock_rules.advance(watermark_state["clocks"], orders_df)
        if (min_event_time := self.clock_rules.slowest(clocks)) is not None:
            candidate_cutoff = (
                (min_event_time - to_micros(self.lateness))
                // to_micros(HOUR)
                * to_micros(HOUR)
            )
            cutoff = (
                candidate_cutoff if cutoff is None else max(cutoff, candidate_cutoff)
            )
        return {"cutoff": cutoff, "clocks": clocks}


def _is_window_closed(cutoff: int | None) -> Column:
    return (
        lit(False)
        if cutoff is None
        else col("hour_start") < micros_to_timestamp(cutoff)
    )


def _totals(orders_df: DataFrame) -> DataFrame:
    return orders_df.distinct().groupBy("hour_start").agg(*sales_measures())
