from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, md5, octet_length, stddev

from orderlake.llm import queries, sharding
from orderlake.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_rows_equal, get_physical_plan


def assert_no_gaps(sharded_df):
    positions = sorted(sharded_df.select("shard", "slot").collect())
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]


def assert_shards_balanced(sharded_df, num_shards, tolerance):
    shard_ids, sizes = zip(*sorted(sharded_df.groupBy("shard").sum("size").collect()))
    assert shard_ids == tuple(range(num_shards))
    assert all(
        size == pytest.approx(sum(sizes) / num_shards, rel=tolerance) for size in sizes
    )
    assert_no_gaps(sharded_df)


@pytest.mark.parametrize(
    "key",
    ["xxhash64(id)", "concat('é\"', id)", "timestamp_micros(id)", "nullif(id % 3, 0)"],
)
def test_shards_are_balanced_key_ranges(spark, key):
    df = spark.range(30_000).selectExpr(
        "id", f"{key} AS key", "if(id < 900, 300, 7) AS size"
    )
    sharded_df = assign_shards(df, 5, "key", "id", "size", ranges_per_shard=64)
    assert_shards_balanced(sharded_df, 5, tolerance=0.04)
    by_position_df = sharded_df.orderBy("shard", "slot")
    by_key_df = df.orderBy("key", "id")
    assert (
        by_position_df.select("id").toArrow()["id"]
        == by_key_df.select("id").toArrow()["id"]
    )


def test_skewed_range_of_duplicate_rows_is_split(spark, monkeypatch):
    captured_loads = []
    original_join_ranges = sharding._join_ranges

    def join_ranges_spy(splitters, loads, shards):
        captured_loads.extend(loads)
        return original_join_ranges(splitters, loads, shards)

    monkeypatch.setattr(sharding, "_join_ranges", join_ranges_spy)
    for hot_key in (10_000, 30_000):
        df = spark.range(30_000).selectExpr(
            f"greatest(id, {hot_key}) AS id", "1 AS size"
        )
        assert_shards_balanced(
            assign_shards(df, 4, "id", "id", "size", 32), 4, tolerance=0.07
        )
    assert max(load.rows for load in captured_loads) <= 2 * 30_000 / (4 * 32) + 1


def test_sharding_is_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "id % 997 AS key", "id % 13 AS size")
    assert_rows_equal(
        *[assign_shards(df.repartition(n), 3, "key", "id", "size") for n in (1, 7)]
    )


def test_preserves_columns_of_edge_case_rows(odd_documents):
    sharded_df = assign_shards(
        odd_documents, 3, md5("text"), "doc_id", octet_length("text")
    )
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), odd_documents.drop("shard", "slot")
    )
    assert_no_gaps(sharded_df)


@pytest.mark.parametrize("texts", [[], ["only"], ["x" * 10**6, ""]], ids=len)
def test_tables_with_fewer_rows_than_shards(documents, texts):
    sharded_df = assign_shards(documents(*texts), 8, "doc_id", "doc_id", length("text"))
    assert_rows_equal(sharded_df.select("doc_id", "text"), enumerate(texts))
    assert_no_gaps(sharded_df)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    df = spark.range(1000).withColumn("size", lit(1))
    write_shards(assign_shards(df, 2, "id", "id", "size"), str(tmp_path / "out"))
    shard_files = sorted(Path(tmp_path, "out").glob("shard=*/*.parquet"))
    ids = [id_ for path in shard_files for id_ in pq.read_table(path)["id"].to_pylist()]
    assert ids == list(range(1000))


def test_document_shards_colocates_duplicates_without_udfs(spark, medium_dir, corpus):
    sharded_df = queries.document_shards(spark, medium_dir)
    assert_shards_balanced(sharded_df, 8, tolerance=0.05)
    assert_rows_equal(sharded_df.select("doc_id"), corpus("documents").select("doc_id"))
    assert (
        sharded_df.groupBy("text_crc32")
        .agg(stddev("shard").alias("s"))
        .filter("s > 0")
        .isEmpty()
    )
    plan = get_physical_plan(sharded_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
