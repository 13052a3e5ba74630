"""Streaming tables in which late-arriving messages can update earlier results.

Streaming state would have to hold every timestamp for a customer or order in a single row. These
jobs instead append the timestamps to a narrow ledger table and use regular joins to recompute
only the rows affected by a batch, reading only the files that cover its time range. Read the
tables with `current_rows`.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from orderlake.functions.order_json import decode_orders
from orderlake.functions.times import micros_to_timestamp, get_time_bounds
from orderlake.operators.joins import lookup, not_matching
from orderlake.operators.rows import drop_null_rows
from orderlake.operators.sessions import with_session_start
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.scratch import spooled
from orderlake.sources.topics import Topic
from orderlake.sources.versioned import Progress, VersionedTable
from orderlake.streaming.job import StreamJob
from orderlake.streaming.orders import decode_placed_orders


def customer_sessions(
    topic: Topic,
    storage: VersionedTable,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Sessionize each customer's orders, ending a session after inactivity longer than `gap`.

    A late-arriving order may extend a session or merge two sessions.
    """
    ledger = VersionedTable(topic.spark, f"{checkpoint}/ledger")
    sessions = KeyedTable(storage, ["customer_id", "session_start", "session_end"])

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        new_orders = ledger.read_written(ledger.append(batch.distinct(), progress))
        if not storage.exists():
            sessions.upsert(_sessionize_orders(new_orders, gap), progress)
            return
        min_time, max_time = get_time_bounds(new_orders, "msg_time")
        overlaps_batch = (col("session_end") >= min_time - gap) & (
            col("session_start") <= max_time + gap
        )
        with spooled(
            _find_mergeable_sessions(
                sessions.read(among=overlaps_batch), new_orders, gap
            )
        ) as affected:
            recomputed = _sessionize_orders(
                new_orders.unionByName(_get_session_orders(affected, ledger.read())),
                gap,
            )
            old_sessions = affected.withColumn("replaced", lit(True))
            new_sessions = recomputed.withColumn("replaced", lit(False))
            sessions.upsert(
                old_sessions.unionByName(new_sessions), progress, delete_flag="replaced"
            )

    placed_orders = drop_null_rows(
        decode_placed_orders(topic.subscribe(checkpoint), ["customer_id"]),
        "customer_id",
    )
    source = placed_orders.select("customer_id", "msg_time", "order_id")
    return StreamJob(source, write_batch, checkpoint, [ledger, storage])


def _sessionize_orders(orders: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_session_start(orders, "customer_id", "msg_time", gap)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("msg_time").alias("session_end"),
            count_distinct("order_id").alias("order_count"),
        )
    )


def _get_customer_time_ranges(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.min(start).alias("since"), F.max(end).alias("until")
    )


def _find_mergeable_sessions(
    sessions: DataFrame, new_orders: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions within `gap` of the time range of each customer's new orders."""
    time_ranges = _get_customer_time_ranges(
        new_orders, col("msg_time") - gap, col("msg_time") + gap
    )
    overlaps = (col("session_end") >= col("since")) & (
        col("session_start") <= col("until")
    )
    return (
        lookup(sessions, time_ranges, "customer_id", "inner")
        .filter(overlaps)
        .select(*sessions.columns)
    )


def _get_session_orders(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the orders in each customer's consecutive `sessions`, skipping older ledger files."""
    min_time, _ = get_time_bounds(sessions, "session_start")
    recent_orders = ledger.filter(col("msg_time") >= min_time)
    time_ranges = _get_customer_time_ranges(
        sessions, col("session_start"), col("session_end")
    )
    in_range = col("msg_time").between(col("since"), col("until"))
    return (
        lookup(recent_orders, time_ranges, "customer_id", "inner")
        .filter(in_range)
        .select(*ledger.columns)
    )


def shipping_deadlines(
    topic: Topic,
    storage: VersionedTable,
    checkpoint: str,
    allowed: timedelta = timedelta(hours=48),
) -> StreamJob:
    """Track the shipping `outcome` of each placed order: on_time, overdue or waiting.

    Deadlines are checked against the maximum event time across all order messages, so a replay
    gives the same outcomes as the live run. A shipping message may arrive before its order, or
    arrive late and change an overdue order to on_time.

    Placement times are held in streaming state and waiting orders in a separate table, so a
    batch never reads the outcomes table.
    """
    ledger = VersionedTable(topic.spark, f"{checkpoint}/shipments")
    waiting_table = VersionedTable(topic.spark, f"{checkpoint}/waiting")
    outcomes = KeyedTable(storage, ["order_id"])

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        with spooled(batch) as state_updates:
            shipments = drop_null_rows(state_updates, "shipped_at").select(
                "order_id", "shipped_at"
            )
            ledger.append(shipments, progress)
            last_progress = waiting_table.progress_of(progress.writer)
            max_event_time = greatest(
                F.max("last_seen"),
                micros_to_timestamp(last_progress.note if last_progress else None),
            )
            max_event_micros = state_updates.select(
                unix_micros(max_event_time)
            ).first()[0]

            placed_orders = drop_null_rows(state_updates, "placed_at").select(
                "order_id", "placed_at"
            )
            orders = _with_first_shipment(placed_orders, ledger.read(), allowed)
            orders = orders.withColumn("revised", lit(True))
            if last_progress:
                unchanged_orders = not_matching(
                    waiting_table.read(), placed_orders, "order_id"
                )
                orders = orders.unionByName(
                    unchanged_orders.withColumn("revised", lit(False))
                )
            outcome = (
                when(isnotnull("shipped_at"), "on_time")
                .when(
                    col("placed_at") + allowed < micros_to_timestamp(max_event_micros),
                    "overdue",
                )
                .otherwise("waiting")
            )
            changed_orders = orders.filter(
                col("revised") | (outcome != "waiting")
            ).drop("revised")
            outcomes.upsert(changed_orders.withColumn("outcome", outcome), progress)
            still_waiting = orders.filter(outcome == "waiting").drop("revised")
            waiting_table.overwrite(
                still_waiting, replace(progress, note=max_event_micros)
            )

    # Every message updates its order's state row. Each shipment time also gets its own row.
    status = col("order_status")
    event_time = col("msg_time")
    shipped_at_keys = array_distinct(
        array(lit(None), when(status == "Shipped", event_time))
    )
    placed_at = F.min(when(status == "Pending", event_time))
    order_state = (
        decode_orders(topic.subscribe(checkpoint), ["order_status"])
        .withColumn("shipped_at", explode(shipped_at_keys))
        .groupBy("order_id", "shipped_at")
        .agg(placed_at.alias("placed_at"), F.max(event_time).alias("last_seen"))
    )
    return StreamJob(
        order_state, write_batch, checkpoint, [ledger, storage, waiting_table], "update"
    )


def _with_first_shipment(
    orders: DataFrame, shipments: DataFrame, allowed: timedelta
) -> DataFrame:
    """Add `shipped_at`: each order's earliest shipment within `allowed` of placement, or null."""
    min_time, max_time = get_time_bounds(orders, "placed_at")
    shipped_at = col("shipped_at")
    placed_at = col("placed_at")
    candidates = lookup(
        shipments.filter(shipped_at.between(min_time, max_time + allowed)),
        orders,
        "order_id",
    )
    on_time = candidates.filter(shipped_at.between(placed_at, placed_at + allowed))
    # Grouping directly by the join key would stop Spark from splitting skewed partitions in that join.
    first_shipments = on_time.groupBy(struct("order_id").alias("of")).agg(
        F.min(shipped_at).alias("first")
    )
    return orders.join(
        first_shipments.selectExpr("of.*", "first AS shipped_at"), "order_id", "left"
    )
