"""Skew handling must distribute hot keys across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, struct, xxhash64

from orderlake.jobs import gold
from orderlake.operators import blocks
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup, matching, not_matching
from orderlake.operators.mutations import assign_from_source, merge
from orderlake.operators.rows import one_per_id, top_n_per_key
from orderlake.operators.skew import (
    detect_hot_keys,
    salted_left_join,
    deduplicate_and_repartition,
    aggregate_skewed_by_key,
)
from orderlake.sources.dataset import read_sales
from tests.comparing import assert_rows_equal, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(60_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS value"
    )


@pytest.fixture
def dimension(spark):
    return one_per_id(spark.range(1800).selectExpr("id % 900 AS key", "id AS label"))


def merge_labels(facts, dimension, on):
    source_df = dimension.toDF("key", "value")
    return merge(
        facts,
        source_df,
        on,
        assign_from_source(["value"]),
        assign_from_source(["key", "value"]),
    )


@pytest.mark.parametrize("join", [lookup, matching, not_matching, merge_labels])
def test_joins_support_aqe_skew_optimization(facts, dimension, settings, join):
    with settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        joined_df = join(facts, dimension, "key")
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("distinct", [False, True])
def test_salting_distributes_hot_and_null_keys_evenly(
    facts, dimension, settings, distinct
):
    hot_keys = detect_hot_keys(facts, "key")
    assert set(hot_keys) == {7, None}
    input_df = facts.union(facts) if distinct else facts
    with settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_left_join(input_df, dimension, "key", hot_keys, distinct)
        sizes = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("label"))
            .collect()
        )
    assert max(size for _, size, _ in sizes) < 0.25 * 60_000
    assert_rows_equal(joined_df, facts.join(dimension, "key", "left"))


def test_skewed_aggregation_matches_plain_aggregation(facts):
    def aggregate(df):
        return df.distinct().groupBy("key").agg(count("*"), F.max("value"))

    actual = aggregate_skewed_by_key(
        facts.union(facts), "key", detect_hot_keys(facts, "key"), aggregate
    )
    assert_rows_equal(actual, aggregate(facts))


@pytest.mark.parametrize("tasks", [None, 20])
def test_deduplication_keeps_max_row_per_key_for_any_partition_count(facts, tasks):
    expected = facts.filter("key IS NOT NULL").groupBy("key").agg(F.max("value"))
    assert_rows_equal(deduplicate_and_repartition(facts, tasks), expected)


def test_order_totals_shuffle_each_table_once(spark, small_dir, settings):
    with settings(NO_BROADCAST_CONF):
        plan = get_physical_plan(gold.order_totals(*read_sales(spark, small_dir)))
    assert plan.count("Exchange") == 2


def test_top_n_per_key_applies_limit_before_shuffle(facts):
    plan = get_physical_plan(top_n_per_key(facts, ["key"], ["value"], 3))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_quantile_blocks_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(32_000).selectExpr("id * id * id * id AS value")
    sizes = (
        blocks.with_quantile_blocks(skewed_df, "value")
        .groupBy(blocks.BLOCK_COL)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 2 * 32_000 / 32


def test_preceding_max_matches_window_function(facts):
    input_df = facts.withColumn("place", xxhash64("value"))
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = blocks.with_quantile_blocks(input_df, "place")
    actual = blocks.with_preceding_max(blocks_df, ["key"], "place", {"best": "value"})
    assert_rows_equal(
        actual.drop(blocks.BLOCK_COL),
        input_df.withColumn("best", F.max("value").over(window)),
    )


def test_consecutive_runs_are_merged_across_blocks(rows):
    rng = random.Random(5)
    states = []
    for _ in range(60):
        states += [rng.choice([None, "a", "b"])] * rng.choice([1, 2, 90])
    events = [
        (int(seq % 10 == 0), seq, state, -seq) for seq, state in enumerate(states)
    ]
    expected = []
    for key in (0, 1):
        key_events = [row for row in events if row[0] == key]
        runs = [list(run) for _, run in groupby(key_events, lambda row: row[2])]
        end_times = [run[0][3] for run in runs[1:]] + [None]
        expected += [
            (*run[0], len(run), end_time) for run, end_time in zip(runs, end_times)
        ]
    blocks_df = blocks.with_quantile_blocks(
        rows("key int, place int, status string, time int", *events), "place"
    )
    actual = blocks.find_consecutive_runs(
        blocks_df, "key", "place", struct("status"), "time"
    )
    assert_rows_equal(
        actual.select("key", "first", "state.*", "started", "length", "ended"), expected
    )


def test_running_total_accumulates_across_partitions(spark, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        actual = blocks.with_running_total(
            spark.range(500), [desc("id")], col("id"), "total"
        )
    assert_rows_equal(actual, [(n, sum(range(n, 500))) for n in range(500)])


def test_connected_components_of_long_chains_and_large_stars(rows):
    nodes = random.Random(2).sample(range(-500, 500), 700)
    chain, star = nodes[:400], nodes[400:]
    edges = [*zip(chain, chain[1:]), *[(star[0], node) for node in star], (900, 900)]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(rows("a bigint, b bigint", *edges)), expected
    )
