"""Revenue by day and order status, built from raw feeds or updated incrementally from changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from orderlake.concurrency import map_concurrently
from orderlake.functions.text import trim_upper
from orderlake.jobs import gold
from orderlake.jobs.bronze import get_latest_records
from orderlake.jobs.changes import is_delete
from orderlake.operators.joins import matching
from orderlake.operators.rows import one_per_id, drop_null_rows
from orderlake.schemas import ORDER_CHANGES
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.lake import Lake
from orderlake.sources.landings import Landing, iter_pending_landings

GROUP = ("orders_date", "order_status")

# Revenue is summed in two parts: whole multiples of this unit as exact decimals, and the remainder
# as a double. An outlier can then be retracted from a group without losing the others' precision.
_REVENUE_UNIT = 2.0**24
_SUM_COLUMNS = ("order_count", "revenue_units", "revenue_rest")


def build_from_feeds(lake: Lake) -> DataFrame:
    """Load the order and line item feeds into Silver, then build and return the Gold summary.

    Silver keeps the latest record for each id, with normalized statuses.
    """

    def write_silver(feed: str) -> DataFrame:
        df = get_latest_records(lake, feed).drop("lines")
        if feed == "orders":
            df = df.withColumn("order_status", trim_upper("order_status"))
        table = lake.silver(f"exported_{feed}")
        return table.read(table.overwrite(drop_null_rows(df, df.columns[0])))

    orders, lines = map_concurrently(
        lake.spark, write_silver, ["orders", "order_items"]
    )
    summary = (
        gold.with_line_totals(orders, lines)
        .groupBy(*GROUP)
        .agg(
            count("*").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return gold.write_gold(lake, "exported_status_revenue", summary)


class StatusRevenueSummary:
    """A Gold summary maintained incrementally from the order changes landing in a lake.

    Line items are aggregated once, at build time. A Silver ledger then records each order
    transition: its revenue, old group (`left`) and new group (`joined`). A daily refresh looks up
    the changed orders in the ledger and merges their deltas into the affected groups. Days may land
    in any order. Re-landing a day may retract changes, so all transitions are then recomputed.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.summary = KeyedTable(lake.gold("status_revenue"), GROUP)
        self._moves = lake.silver("order_moves")

    def build(self, orders: DataFrame, lines: DataFrame) -> None:
        """Initialize the ledger and write the initial summary."""
        order_groups = one_per_id(orders).select(
            "orders_id", struct(*GROUP).alias("joined")
        )
        # Keep orphaned line items, since a later change may insert their order.
        with_revenue = order_groups.join(
            gold.compute_line_totals(lines), "orders_id", "full"
        )
        self._moves.overwrite(
            with_revenue.select(
                "orders_id",
                "revenue",
                lit(None).cast("bigint").alias("change_id"),
                lit(None).cast(order_groups.schema["joined"].dataType).alias("left"),
                "joined",
            )
        )
        self.summary.create(_sum_deltas(_compute_deltas(self._moves.read())))

    def read(self) -> DataFrame:
        """Read the `order_count` and `revenue` of every day and status that has an order."""
        return self.summary.read().select(*GROUP, "order_count", "revenue")

    def catch_up(self) -> None:
        """Apply all pending landings to the summary."""
        while pending := list(iter_pending_landings(self.lake, self.summary.storage)):
            # A refresh interrupted between the ledger and summary writes must be completed first.
            pending.sort(
                key=lambda landing: not self._moves.has_reached(landing.progress)
            )
            for landing in pending:
                self._refresh(landing)

    def _refresh(self, landing: Landing) -> None:
        if landing.replaces:
            initial_ledger = self._moves.read(0)
            transitions = _compute_transitions(
                self.lake.read_landed(ORDER_CHANGES), initial_ledger
            )
            self._moves.overwrite(
                initial_ledger.unionByName(transitions), landing.progress
            )
        else:
            changes = self.lake.read_landed(ORDER_CHANGES, landing.day)
            self._moves.append(
                _compute_transitions(changes, self._moves.read()), landing.progress
            )

        ledger_progress = self._moves.progress_of(landing.progress.writer)
        deltas = _compute_deltas(self._moves.read_written(ledger_progress.version))
        if landing.replaces:
            self.summary.create(_sum_deltas(deltas), ledger_progress)
        else:
            affected = matching(self.summary.read(), deltas, GROUP, nulls_match=True)
            totals = _sum_deltas(deltas.unionByName(affected.drop("revenue")))
            updates = totals.withColumn("emptied", col("order_count") == 0)
            self.summary.upsert(updates, ledger_progress, "emptied")


def _compute_transitions(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return transitions for orders whose latest change is newer than their ledger entries."""
    incoming = drop_null_rows(changes, "orders_id").select(
        "orders_id",
        struct("change_id", when(~is_delete(), struct(*GROUP)).alias("joined")).alias(
            "new"
        ),
    )
    existing = matching(ledger, incoming, "orders_id").select(
        "orders_id", "revenue", struct("change_id", "joined").alias("old")
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("orders_id")
        .agg(*[F.max(name).alias(name) for name in ("revenue", "old", "new")])
        .filter(isnull("old.change_id") | (col("new.change_id") > col("old.change_id")))
        .select(
            "orders_id",
            "revenue",
            "new.change_id",
            col("old.joined").alias("left"),
            "new.joined",
        )
    )


def _compute_deltas(transitions: DataFrame) -> DataFrame:
    """Emit a negative delta for each transition's old group and a positive one for its new group."""
    sign = col("sign")
    revenue = coalesce("revenue", lit(0.0))
    remainder = revenue % _REVENUE_UNIT
    signed = transitions.selectExpr(
        "revenue", "stack(2, -1, left, 1, joined) AS (sign, group)"
    )
    return drop_null_rows(signed, "group").select(
        "group.*",
        sign.alias("order_count"),
        (sign * (revenue - remainder) / _REVENUE_UNIT)
        .cast("decimal(38,0)")
        .alias("revenue_units"),
        (sign * remainder).alias("revenue_rest"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas and any previous totals by group."""
    totals = deltas.groupBy(*GROUP).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    revenue = col("revenue_units").cast("double") * _REVENUE_UNIT + col("revenue_rest")
    return totals.withColumn("revenue", revenue)
