"""Fulfilment funnel and order status transition metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    when,
)

from orderlake.functions.order_json import decode_orders
from orderlake.functions.times import hours_between
from orderlake.jobs.changes import build_status_history
from orderlake.operators.blocks import with_quantile_blocks, with_preceding_max
from orderlake.sources.scratch import materialize


def compute_fulfilment_funnel(messages: DataFrame) -> DataFrame:
    """Count placed, shipped and delivered web orders per marketplace, with mean stage durations.

    A stage's timestamp comes from the order's earliest message with that status, and the
    marketplace from its latest message. An order is `irregular` if a stage occurs before its
    predecessor or the predecessor is missing. Such stages are excluded from the means.
    """

    def first_status_time(status: str) -> Column:
        return F.min(when(col("order_status") == status, col("msg_time")))

    latest_message = F.max(struct("msg_time", "partition_no", "msg_offset", "websites"))
    orders = (
        decode_orders(messages, ["order_status", "websites"])
        .groupBy("order_id")
        .agg(
            latest_message["websites"].alias("websites"),
            first_status_time("Pending").alias("placed"),
            first_status_time("Shipped").alias("shipped"),
            first_status_time("Delivered").alias("delivered"),
        )
    )

    def valid_duration_hours(start: str, end: str) -> Column:
        return when(col(start) <= col(end), hours_between(start, end))

    hours_to_ship = valid_duration_hours("placed", "shipped")
    hours_to_deliver = valid_duration_hours("shipped", "delivered")
    is_irregular_shipment = isnotnull("shipped") & hours_to_ship.isNull()
    is_irregular_delivery = isnotnull("delivered") & hours_to_deliver.isNull()
    return orders.groupBy("websites").agg(
        count("*").alias("order_count"),
        *[count(stage).alias(stage) for stage in ("placed", "shipped", "delivered")],
        count_if(is_irregular_shipment | is_irregular_delivery).alias("irregular"),
        avg(hours_to_ship).alias("mean_hours_to_ship"),
        avg(hours_to_deliver).alias("mean_hours_to_deliver"),
    )


def count_status_transitions(changes: DataFrame) -> DataFrame:
    """Count the direct transitions between each pair of order statuses.

    `mean_hours` is the mean time spent in the previous status. A delete ends an order's status
    sequence, so reinserting it does not count as a transition. Rare pairs indicate process errors,
    such as reopening closed orders.
    """
    period = struct(
        "first_change_id", "order_status", "is_deleted", "valid_from"
    ).alias("period")
    periods = materialize(
        build_status_history(changes).select("orders_id", "first_change_id", period)
    )
    periods_with_blocks = with_quantile_blocks(periods, "first_change_id")
    previous = col("before")
    current = col("period")
    return (
        with_preceding_max(
            periods_with_blocks, ["orders_id"], "first_change_id", {"before": "period"}
        )
        .filter(~previous["is_deleted"] & ~current["is_deleted"])
        .withColumns(
            {
                "from_status": previous["order_status"],
                "to_status": current["order_status"],
            }
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("change_count"),
            count_distinct("orders_id").alias("order_count"),
            avg(hours_between(previous["valid_from"], current["valid_from"])).alias(
                "mean_hours"
            ),
        )
    )
