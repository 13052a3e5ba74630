"""Correct stored orders and apply a CDC log that contains late-arriving and duplicate records.

Changes are ordered by `change_id`, regardless of arrival time. Type 'D' deletes an order, and
every other type carries the after-image of the order's four columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from orderlake.functions.money import is_finite
from orderlake.operators.blocks import find_consecutive_runs, with_quantile_blocks
from orderlake.operators.joins import lookup, matching
from orderlake.operators.mutations import assign_from_source, merge
from orderlake.operators.rows import max_row_per_key, union_all, drop_null_rows
from orderlake.schemas import ORDER_CHANGES, ORDERS
from orderlake.sources.keyed import KeyedTable
from orderlake.sources.lake import Lake
from orderlake.sources.landings import iter_pending_landings
from orderlake.sources.scratch import spooled
from orderlake.sources.versioned import Progress, VersionedTable

ORDER_COLUMNS = tuple(ORDERS.names)
ORDER_DETAIL_COLUMNS = ORDER_COLUMNS[1:]


def is_delete() -> Column:
    """Return a predicate that matches delete records."""
    return col("change_type") == "D"


def correct_subtotals(lines: VersionedTable, tolerance: float = 0.01) -> int:
    """Reset each subtotal to quantity times price if it differs by more than `tolerance`."""
    subtotal = col("order_item_subtotal").cast("double")
    expected = col("order_item_quantity") * col("order_item_product_price").cast(
        "double"
    )
    is_mismatch = (
        is_finite(subtotal)
        & is_finite(expected)
        & (F.abs(subtotal - expected) > tolerance)
    )
    return lines.update(is_mismatch, {"order_item_subtotal": expected})


def purge_closed_orders(orders: VersionedTable, before: date) -> int:
    """Delete orders dated earlier than `before` whose status is exactly CLOSED."""
    return orders.delete(
        (col("orders_date") < before) & (col("order_status") == "CLOSED")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, excluding changes with a null order id."""
    keyed_changes = drop_null_rows(changes, "orders_id").select(
        "change_id", "change_type", *ORDER_COLUMNS
    )
    return max_row_per_key(keyed_changes, ["orders_id"], ["change_id"])


def get_current_orders(changes: DataFrame) -> DataFrame:
    """Return the latest state of each order in the change log, excluding deleted orders."""
    return get_latest_changes(changes).filter(~is_delete()).select(*ORDER_COLUMNS)


def get_inserted_orders(changes: DataFrame) -> DataFrame:
    """Return the order columns of every insert record, including duplicates."""
    return changes.filter(col("change_type") == "I").select(*ORDER_COLUMNS)


def get_orders_without_id(changes: DataFrame) -> DataFrame:
    """Return the order columns of each distinct non-delete change with a null order id."""
    null_id_changes = changes.filter(col("orders_id").isNull() & ~is_delete())
    return (
        null_id_changes.select("change_id", *ORDER_COLUMNS).distinct().drop("change_id")
    )


def upsert_orders(
    orders: VersionedTable, source: DataFrame, progress: Progress | None = None
) -> int:
    """Upsert `source` into `orders` by order id, committing a single version."""
    update = assign_from_source(ORDER_DETAIL_COLUMNS)
    insert = assign_from_source(ORDER_COLUMNS)
    with spooled(source) as staged_source:
        return orders.merge(staged_source, "orders_id", update, insert, progress)


def merge_recent_orders(
    orders: VersionedTable, source: DataFrame, cutoff_date: date
) -> int:
    """Upsert `source` without modifying rows dated before `cutoff_date` or backdating a row."""
    recency_predicate = f"orders_date >= DATE '{cutoff_date}'"
    condition = f"""oldData.orders_id = newData.orders_id
        AND oldData.{recency_predicate} AND oldData.orders_date <= newData.orders_date"""
    with spooled(source) as staged_source:
        return orders.merge(
            staged_source,
            condition,
            update=assign_from_source(ORDER_DETAIL_COLUMNS, "newData"),
            insert=assign_from_source(ORDER_COLUMNS, "newData"),
            insert_if=f"newData.{recency_predicate}",
            target_alias="oldData",
            source_alias="newData",
        )


def merge_daily_changes(lake: Lake, orders: VersionedTable) -> None:
    """Commit one version per pending landing, applying inserts and updates but ignoring deletes.

    The latest landing date takes precedence here, so a late or redelivered landing rebuilds the
    table by merging all days into version 0.
    """

    def read_upserts(day: date) -> DataFrame:
        return get_current_orders(
            lake.read_landed(ORDER_CHANGES, day).filter(~is_delete())
        )

    for landing in iter_pending_landings(lake, orders):
        if landing.is_late or landing.replaces:
            days = lake.landed_days()
            all_upserts = union_all(
                read_upserts(day).withColumn("day", lit(day)) for day in days
            )
            source = max_row_per_key(all_upserts, ["orders_id"], ["day"])
            assignments = assign_from_source(ORDER_COLUMNS)
            rebuilt_orders = merge(
                orders.read(0), source, "orders_id", assignments, assignments
            )
            orders.overwrite(rebuilt_orders, landing.progress)
        else:
            upsert_orders(orders, read_upserts(landing.day), landing.progress)


def apply_daily_changes(
    lake: Lake, initial_orders: DataFrame, table: VersionedTable
) -> DataFrame:
    """Maintain a table with the current state and `last_change_id` of each order.

    The table is initialized from `initial_orders`. Each pending landing commits one version, even
    if later days were already applied, at a cost proportional to its changes. A late-arriving older
    change neither overwrites a newer one nor restores a deleted order. A redelivered landing may
    retract changes, so it triggers a rebuild from the table's first version.
    """

    def read_upserts(day: date | None) -> DataFrame:
        return get_latest_changes(lake.read_landed(ORDER_CHANGES, day)).select(
            *ORDER_COLUMNS,
            col("change_id").alias("last_change_id"),
            is_delete().alias("deleted"),
        )

    orders = KeyedTable(table, ["orders_id"], sequence="last_change_id")
    if not table.exists():
        orders.create(
            initial_orders.withColumn("last_change_id", lit(None).cast("bigint"))
        )
    for landing in iter_pending_landings(lake, table):
        if landing.replaces:
            orders.replace_upserts(
                read_upserts(None), landing.progress, delete_flag="deleted"
            )
        else:
            orders.upsert(
                read_upserts(landing.day), landing.progress, delete_flag="deleted"
            )
    return orders.read()


def find_merge_conflicts(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Find target orders that would match multiple source rows in a merge of a day's raw changes."""
    duplicate_keys = (
        drop_null_rows(changes, "orders_id")
        .filter(~is_delete())
        .groupBy("landed_on", "orders_id")
        .agg(
            count("*").alias("source_rows"),
            count_distinct(struct(*ORDER_DETAIL_COLUMNS)).alias("source_variants"),
        )
        .filter(col("source_rows") > 1)
    )
    matched_orders = matching(orders, duplicate_keys, "orders_id")
    target_counts = matched_orders.groupBy("orders_id").agg(
        count("*").alias("target_rows")
    )
    return lookup(duplicate_keys, target_counts, "orders_id", "inner")


def apply_order_deletes(
    changes: DataFrame, orders: VersionedTable, lines: VersionedTable
) -> None:
    """Delete the orders whose latest change is a delete, cascading to their lines.

    The ids to delete come only from the change log, so an interrupted run is safe to retry.
    Lines are deleted first so that readers never see orphaned lines.
    """
    with spooled(
        get_latest_changes(changes).filter(is_delete()).select("orders_id")
    ) as deleted_ids:
        lines.delete_matching(deleted_ids, {"order_item_order_id": "orders_id"})
        orders.delete_matching(deleted_ids, "orders_id")


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period an order held a status or was deleted."""
    state = struct(
        when(~is_delete(), col("order_status")).alias("order_status"),
        is_delete().alias("is_deleted"),
    )
    change_log = drop_null_rows(changes, "orders_id").select(
        "orders_id", "change_id", "changed_at", "change_type", "order_status"
    )
    deduplicated_changes = with_quantile_blocks(change_log, "change_id").distinct()
    return find_consecutive_runs(
        deduplicated_changes, "orders_id", "change_id", state, "changed_at"
    ).select(
        "orders_id",
        col("first").alias("first_change_id"),
        "state.*",
        col("started").alias("valid_from"),
        col("ended").alias("valid_to"),
        col("length").alias("change_count"),
    )
