"""Erase the personal data of dormant customers.

Published files are never modified or deleted, so the sanitized datasets are written under a new
root with no version history. The old root retains the data until its owner decommissions it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from orderlake.functions.csv_fields import get_field_text, parse_field, split_fields
from orderlake.operators.joins import lookup, not_matching
from orderlake.operators.mutations import update_where
from orderlake.operators.rows import union_all
from orderlake.schemas import FEEDS
from orderlake.sources import files
from orderlake.sources.feeds import read_feed, read_lines_in_order
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import spooled

# This name sorts before those of files that arrive later, so their lines count as newer.
_RETAINED_LINES_NAME = "0-retained"


def find_dormant_customers(
    accounts: DataFrame, orders: DataFrame, active_since: date
) -> DataFrame:
    """Return the `customer_id` of each account with no orders on or after `active_since`."""
    recent_orders = orders.filter(col("orders_date") >= active_since)
    customer_ids = accounts.select("customer_id").dropna().distinct()
    return not_matching(
        customer_ids, recent_orders, {"customer_id": "order_customer_id"}
    )


def erase_dormant(lake: Lake, active_since: date, target_lake: Lake) -> None:
    """Copy accounts, orders and customer files to `target_lake`, erasing dormant customers.

    Their account rows and CSV lines are dropped, and the customer id on their orders is set to
    null. All other data in these three datasets is preserved. Other datasets are not copied, and
    `lake` is not modified.

    Each dataset is published atomically, using the table versions pinned by the first run. A
    rerun therefore resumes an interrupted job and is a no-op after a completed one.
    """
    plan = _prepare_erasure_plan(lake, active_since, target_lake)
    accounts, orders = [
        lake.bronze(name).read(plan[name]) for name in ("customers", "orders")
    ]
    with spooled(find_dormant_customers(accounts, orders, active_since)) as dormant_ids:
        if not target_lake.bronze("customers").exists():
            target_lake.bronze("customers").overwrite(
                not_matching(accounts, dormant_ids, "customer_id")
            )
        if not target_lake.bronze("orders").exists():
            target_lake.bronze("orders").overwrite(
                _unlink_dormant_orders(orders, dormant_ids)
            )
        if not files.exists(lake.spark, target_lake.feed_folder("customers")):
            with files.staging_folder(lake.spark, target_lake.root) as staging_path:
                _get_retained_lines(lake, dormant_ids).write.text(
                    f"{staging_path}/{_RETAINED_LINES_NAME}"
                )
                files.move_into_place(
                    lake.spark, staging_path, target_lake.feed_folder("customers")
                )


def count_customer_records(lake: Lake) -> DataFrame:
    """Count each customer's accounts, orders and CSV lines, treating null ids as one group."""
    ids_by_dataset = {
        "retail_customers": lake.bronze("customers").read().select("customer_id"),
        "retail_orders": lake.bronze("orders").read().select("order_customer_id"),
        "bronze_customers": read_feed(lake, "customers").select("customer_id"),
    }
    customer_records = union_all(
        ids.select(lit(dataset), "*").toDF("place", "customer_id")
        for dataset, ids in ids_by_dataset.items()
    )
    return customer_records.groupBy("place", "customer_id").agg(
        count("*").alias("row_count")
    )


def _prepare_erasure_plan(lake: Lake, active_since: date, target_lake: Lake) -> dict:
    """Load or checkpoint the erasure plan, raising if the target holds another lake or erasure."""
    spark = lake.spark
    request = {
        "source": files.get_qualified_uri(spark, lake.root),
        "active_since": active_since.isoformat(),
    }

    def create_plan() -> dict:
        if files.exists(spark, f"{target_lake.root}/Bronze"):
            raise FileExistsError(f"{target_lake.root} already holds a lake")
        versions = {
            name: lake.bronze(name).describe().number
            for name in ("customers", "orders")
        }
        return {"request": request, **versions}

    plan = files.get_or_create_json(
        spark, target_lake.checkpoint("erasure"), create_plan
    )
    if plan["request"] != request:
        raise FileExistsError(
            f"{target_lake.root} holds another erasure: {plan['request']}"
        )
    return plan


def _unlink_dormant_orders(orders: DataFrame, dormant_ids: DataFrame) -> DataFrame:
    dormant_flags = dormant_ids.withColumn("is_dormant", lit(True))
    flagged_orders = lookup(orders, dormant_flags, {"order_customer_id": "customer_id"})
    return update_where(
        flagged_orders, "is_dormant", {"order_customer_id": lit(None)}
    ).drop("is_dormant")


def _get_retained_lines(lake: Lake, dormant_ids: DataFrame) -> DataFrame:
    first_field = get_field_text(split_fields(col("value")), 0)
    customer_id = parse_field(first_field, FEEDS["customers"]["customer_id"].dataType)
    lines = read_lines_in_order(lake, "customers").withColumn(
        "customer_id", customer_id
    )
    return (
        not_matching(lines, dormant_ids, "customer_id")
        .orderBy("line_position")
        .select("value")
    )
