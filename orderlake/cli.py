"""Run the shop's lakehouse jobs. Each command has its own --help."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake import plans
from orderlake.jobs import bronze, changes, erasure, messaging, status_revenue
from orderlake.jobs.build import build_gold, build_silver
from orderlake.jobs.change_feed import build_change_feed
from orderlake.schemas import FEEDS, ORDER_CHANGES, ORDERS_TOPIC, PROCESSED_TOPIC
from orderlake.session import build_session
from orderlake.sources.keyed import current_rows
from orderlake.sources.lake import Lake
from orderlake.sources.synthetic import DEFAULT_SEED, stream_counter
from orderlake.sources.topics import STARTING_OFFSETS, Topic, open_topic
from orderlake.sources.versioned import VersionedTable
from orderlake.streaming import aggregates, orders, tables, timelines
from orderlake.streaming.cutoff import HourlyCutoff
from orderlake.streaming.live_lake import LiveLake
from orderlake.streaming.monitor import with_lag_monitor

Arguments = argparse.Namespace

STREAM_CONSUMERS = {
    "orders": orders.consume_orders,
    "dead-letters": orders.quarantine_faulty,
    "sendings": orders.store_sendings,
    "order-states": aggregates.order_states,
    "hourly-revenue": aggregates.hourly_revenue,
    "trending-products": aggregates.trending_products,
    "sessions": timelines.customer_sessions,
    "shipping-deadlines": timelines.shipping_deadlines,
}


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` functions in `orderlake.plans`, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        plans_by_name |= {
            name: function
            for name, function in functions
            if function.__module__ == module_info.name
            and not name.startswith("_")
            and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        }
    return plans_by_name


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the six CSV feeds into Bronze tables and profile their columns."""
    bronze.load_feeds(Lake(spark, args.lake)).show(100)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Upsert the CSV feeds into the existing Bronze tables and report what changed."""
    bronze.upsert_bronze_tables(Lake(spark, args.lake)).show()


def build(spark: SparkSession, args: Arguments) -> None:
    """Build the Silver tables and the Gold reports from the Bronze tables."""
    build_silver(Lake(spark, args.lake))
    build_gold(Lake(spark, args.lake))


def feeds_to_gold(spark: SparkSession, args: Arguments) -> None:
    """Build Gold revenue by day and status from the order and order item feeds, via Silver."""
    status_revenue.build_from_feeds(Lake(spark, args.lake)).show()


def land(spark: SparkSession, args: Arguments) -> None:
    """Land Parquet files of order changes, overwriting the matching daily raw partitions."""
    Lake(spark, args.lake).land(
        spark.read.schema(ORDER_CHANGES).parquet(args.changes), "landed_on"
    )


def apply_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply unprocessed daily partitions of order changes to the current orders table."""
    lake = Lake(spark, args.lake)
    changes.apply_daily_changes(
        lake, lake.bronze("orders").read(), lake.silver("current_orders")
    )


def refresh_revenue(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh Gold revenue by day and status from the landed order changes."""
    lake = Lake(spark, args.lake)
    revenue = status_revenue.StatusRevenueSummary(lake)
    if not revenue.summary.storage.exists():
        revenue.build(lake.bronze("orders").read(), lake.bronze("order_items").read())
    revenue.catch_up()


def erase(spark: SparkSession, args: Arguments) -> None:
    """Write accounts, orders and customer files to a new lake, excluding dormant customers."""
    erasure.erase_dormant(
        Lake(spark, args.lake), args.active_since, Lake(spark, args.to_lake)
    )
    print(
        f"{args.lake} still holds their data; retire it once {args.to_lake} has taken over."
    )


def show(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of a table, as of the latest or a given version."""
    current_rows(VersionedTable(spark, args.table), args.version).show()


def history(spark: SparkSession, args: Arguments) -> None:
    """List the versions of a table."""
    for version in VersionedTable(spark, args.table).history():
        print(version.number, version.written_at, version.operation)


def show_changes(spark: SparkSession, args: Arguments) -> None:
    """Print a table's change feed: the rows added and removed by each version."""
    build_change_feed(
        VersionedTable(spark, args.table), args.since_version, args.version
    ).show()


def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a table to an earlier version."""
    VersionedTable(spark, args.table).restore(args.to_version)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's small files into larger ones."""
    VersionedTable(spark, args.table).compact(args.sort_by)


def follow(spark: SparkSession, args: Arguments) -> None:
    """Stream a table's existing rows and subsequent appends to the console."""
    stream_df = tables.read_table_stream(
        VersionedTable(spark, args.table), args.checkpoint
    )
    tables.print_rows(stream_df, args.checkpoint).run(args.seconds)


def count(spark: SparkSession, args: Arguments) -> None:
    """Append a streaming counter to a table of ids."""
    counter_df = stream_counter(spark, args.rate)
    job = tables.append_counter(
        counter_df, VersionedTable(spark, args.table), args.checkpoint
    )
    job.run(args.seconds)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the files of a CSV feed to a table as they arrive."""
    table = VersionedTable(spark, args.table)
    tables.ingest_feed(Lake(spark, args.lake), args.feed, table).run(args.seconds)


def produce(spark: SparkSession, args: Arguments) -> None:
    """Publish synthetic orders to a topic at a fixed rate, then summarize the delivery reports."""
    counter_df = stream_counter(spark, args.rate)
    reports = VersionedTable(spark, args.reports)
    job = orders.publish_synthetic_orders(
        counter_df, _topic(spark, args), reports, args.checkpoint, args.seed
    )
    job.run(args.seconds)
    if reports.exists():
        messaging.summarize_deliveries(reports.read()).show()


def consume(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming consumer that updates a table from the orders topic."""
    table = VersionedTable(spark, args.table)
    job = STREAM_CONSUMERS[args.consumer](
        _topic(spark, args, args.start), table, args.checkpoint
    )
    job.run(args.seconds)


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Consume orders into a table, recording each batch's throughput and lag in a metrics table."""
    topic = _topic(spark, args, args.start)
    consumer = orders.consume_orders(
        topic, VersionedTable(spark, args.table), args.checkpoint
    )
    with_lag_monitor(consumer, topic, VersionedTable(spark, args.metrics)).run(
        args.seconds
    )


def close_hours(spark: SparkSession, args: Arguments) -> None:
    """Finalize hourly order totals after the allowed lateness, and store late orders separately."""
    lake = Lake(spark, args.lake)
    cutoff = HourlyCutoff(lake, timedelta(hours=args.late_hours))
    cutoff.job(_topic(spark, args, args.start), lake.checkpoint("close_hours")).run(
        args.seconds
    )


def run_live(spark: SparkSession, args: Arguments) -> None:
    """Stream the orders topic into Bronze messages, Silver orders and Gold revenue."""
    LiveLake(_topic(spark, args, args.start), Lake(spark, args.lake)).run(args.seconds)


def relay(spark: SparkSession, args: Arguments) -> None:
    """Forward parseable orders to another topic, enriched with their totals."""
    destination = open_topic(
        spark, args.to_address, args.to_topic, options=dict(args.option)
    )
    job = orders.relay_orders(
        _topic(spark, args, args.start), destination, args.checkpoint
    )
    job.run(args.seconds)


def list_plans(spark: SparkSession, args: Arguments) -> None:
    """List the plans that `run-plan` can run."""
    for name, plan in sorted(discover_plans().items()):
        print(f"{name}: {plan.__doc__}")


def run_plan(spark: SparkSession, args: Arguments) -> None:
    """Run one job end to end on a dataset directory, and print or write its result."""
    result = discover_plans()[args.plan](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _topic(
    spark: SparkSession, args: Arguments, starting_offsets: str = "earliest"
) -> Topic:
    return open_topic(
        spark, args.address, args.topic, starting_offsets, dict(args.option)
    )


_OPTIONS = {
    "consumer": {"choices": STREAM_CONSUMERS, "help": "what the table holds"},
    "feed": {"choices": FEEDS, "help": "the feed whose Bronze folder is watched"},
    "plan": {
        "choices": discover_plans(),
        "metavar": "PLAN",
        "help": "a name from list-plans",
    },
    "--lake": {"required": True, "help": "root URI of the lake"},
    "--to-lake": {"required": True, "help": "root URI of the new lake"},
    "--active-since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "customers with no order from this day on are dormant",
    },
    "--table": {"required": True, "help": "path of the table"},
    "--version": {"type": int, "help": "version number, by default the latest"},
    "--since-version": {"type": int, "default": 0, "help": "the first version to list"},
    "--changes": {"required": True, "help": "Parquet file or folder of order changes"},
    "--to-version": {
        "required": True,
        "type": int,
        "help": "the version to bring back",
    },
    "--sort-by": {
        "nargs": "+",
        "default": [],
        "help": "columns that filters and merges use",
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--seconds": {
        "type": int,
        "help": "stop after this long, or with 0 once caught up",
    },
    "--address": {
        "required": True,
        "help": "kafka://host:port, or a folder of messages",
    },
    "--topic": {"default": ORDERS_TOPIC, "help": "name of the topic"},
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "a setting for Spark's connector; may be repeated",
    },
    "--start": {
        "choices": STARTING_OFFSETS,
        "default": "earliest",
        "help": "where a new subscriber begins",
    },
    "--to-address": {"required": True, "help": "address of the topic to publish to"},
    "--to-topic": {
        "default": PROCESSED_TOPIC,
        "help": "name of the topic to publish to",
    },
    "--reports": {"required": True, "help": "path of the table of delivery reports"},
    "--metrics": {"required": True, "help": "path of the table of measurements"},
    "--late-hours": {
        "type": float,
        "default": 6,
        "help": "how long an hour waits for late orders",
    },
    "--rate": {"type": int, "default": 1, "help": "rows per second"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the same seed gives the same orders",
    },
    "--data": {"required": True, "help": "folder with the dataset's Parquet tables"},
    "--output": {"help": "new folder for the result as Parquet"},
}

_STREAM_OPTIONS = ("--checkpoint", "--seconds")
_TOPIC_OPTIONS = ("--address", "--topic", "--option")

_COMMANDS = {
    load: ("--lake",),
    refresh: ("--lake",),
    build: ("--lake",),
    feeds_to_gold: ("--lake",),
    land: ("--lake", "--changes"),
    apply_changes: ("--lake",),
    refresh_revenue: ("--lake",),
    erase: ("--lake", "--active-since", "--to-lake"),
    show: ("--table", "--version"),
    history: ("--table",),
    show_changes: ("--table", "--since-version", "--version"),
    restore: ("--table", "--to-version"),
    compact: ("--table", "--sort-by"),
    follow: ("--table", *_STREAM_OPTIONS),
    count: ("--table", "--rate", *_STREAM_OPTIONS),
    ingest: ("feed", "--lake", "--table", "--seconds"),
    produce: (*_TOPIC_OPTIONS, "--reports", "--rate", "--seed", *_STREAM_OPTIONS),
    consume: ("consumer", *_TOPIC_OPTIONS, "--start", "--table", *_STREAM_OPTIONS),
    monitor: (*_TOPIC_OPTIONS, "--start", "--table", "--metrics", *_STREAM_OPTIONS),
    close_hours: (*_TOPIC_OPTIONS, "--start", "--lake", "--late-hours", "--seconds"),
    run_live: (*_TOPIC_OPTIONS, "--start", "--lake", "--seconds"),
    relay: (*_TOPIC_OPTIONS, "--start", "--to-address", "--to-topic", *_STREAM_OPTIONS),
    list_plans: (),
    run_plan: ("plan", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.command(build_session(), args)
