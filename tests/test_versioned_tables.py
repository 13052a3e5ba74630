import os

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error

from orderlake import VersionedTable
from orderlake.jobs.lifecycle import run_lifecycle
from orderlake.operators.mutations import assign_from_source
from orderlake.sources import files
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.versioned import (
    Progress,
    SchemaMismatchError,
    UnknownVersionError,
)
from tests.comparing import assert_rows_equal

KEY_VALUE_SCHEMA = "id bigint, v string"
INITIAL_ROWS = [(1, "a"), (2, "b"), (2, "c"), (None, "d")]


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def pairs(table, rows):
    table.overwrite(rows(KEY_VALUE_SCHEMA, *INITIAL_ROWS))
    return table


def upsert(table, source_df):
    return table.merge(
        source_df, "id", assign_from_source(["v"]), assign_from_source(["id", "v"])
    )


def test_each_write_creates_an_immutable_version(spark, table):
    run_lifecycle(table.path, spark.range(5), spark.range(5, 10), spark.range(20))
    table.append(spark.range(3))
    assert [ids(table.read(version)) for version in range(5)] == [
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8, 9],
        [5, 7, 9, 106, 108],
        [5, 7, 9],
        list(range(20)),
    ]
    assert ids(VersionedTable(spark, table.path).read()) == sorted(
        [*range(20), 0, 1, 2]
    )
    operations = [version.operation for version in table.history()]
    assert operations == [
        "overwrite",
        "overwrite",
        "update",
        "delete",
        "merge",
        "append",
    ]


@pytest.mark.parametrize("version", [-1, 1])
def test_read_raises_on_unknown_version(pairs, version):
    with pytest.raises(UnknownVersionError):
        pairs.read(version)


def test_read_raises_on_missing_table(table):
    with pytest.raises(UnknownVersionError):
        table.read()


def test_failed_write_leaves_no_orphan_files(pairs):
    with pytest.raises(Exception, match="broken"):
        pairs.overwrite(pairs.read().filter(raise_error("broken").isNull()))
    assert os.listdir(pairs.path) == ["v0"]


def test_second_of_two_concurrent_writers_fails(spark, pairs, rows):
    def simulate_concurrent_append(target_df):
        VersionedTable(spark, pairs.path).append(rows(KEY_VALUE_SCHEMA, (9, "first")))
        return target_df

    with pytest.raises(FileExistsError):
        pairs.rewrite(
            "update", affected=lambda df: df, change=simulate_concurrent_append
        )
    assert_rows_equal(pairs.read(), [*INITIAL_ROWS, (9, "first")])


def test_update_uses_original_values_and_skips_null_conditions(pairs):
    pairs.update("id % 2 == 0", {"id": "id + 100", "v": col("id")})
    assert_rows_equal(pairs.read(), [(1, "a"), (102, "2"), (102, "2"), (None, "d")])


def test_rejects_assignment_to_unknown_column(pairs):
    with pytest.raises(ValueError, match="typo"):
        pairs.update("true", {"typo": "1"})
    with pytest.raises(ValueError, match="typo"):
        pairs.merge(pairs.read(), "id", insert={"typo": "1"})
    assert pairs.version_count() == 1


def test_delete_skips_null_conditions_and_preserves_schema_when_empty(pairs):
    assert_rows_equal(pairs.read(pairs.delete("id % 2 == 0")), [(1, "a"), (None, "d")])
    empty_df = pairs.read(pairs.delete("true"))
    assert empty_df.isEmpty()
    assert empty_df.dtypes == pairs.read(0).dtypes


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            [(2, "x"), (3, "y"), (None, "z")],
            [(1, "a"), (2, "x"), (2, "x"), (None, "d"), (3, "y"), (None, "z")],
        ),
        ([(3, "x"), (3, "y"), (3, "y")], [*INITIAL_ROWS, (3, "x"), (3, "y"), (3, "y")]),
        ([(1, None)], [(1, None), *INITIAL_ROWS[1:]]),
        ([], INITIAL_ROWS),
    ],
)
def test_merge(pairs, rows, source, expected):
    assert_rows_equal(
        pairs.read(upsert(pairs, rows(KEY_VALUE_SCHEMA, *source))), expected
    )


def test_ambiguous_merge_fails_without_committing(pairs, rows):
    with pytest.raises(Exception, match='several source rows match the key {"id":1}'):
        upsert(pairs, rows(KEY_VALUE_SCHEMA, (1, "x"), (1, "x")))
    assert pairs.version_count() == 1


def test_insert_only_merge_ignores_matched_duplicates_and_nulls_unassigned_columns(
    pairs, rows
):
    pairs.merge(
        rows(KEY_VALUE_SCHEMA, (1, "x"), (1, "y"), (5, "z")),
        "id",
        insert=assign_from_source(["id"]),
    )
    assert_rows_equal(pairs.read(), [*INITIAL_ROWS, (5, None)])


def test_merge_supports_key_mapping_and_expressions_over_source_and_target(pairs, rows):
    source_df = rows("code bigint, v string", (1, "+"))
    pairs.merge(
        source_df,
        {"id": "code"},
        update={"v": "concat(target.v, source.v, source.code)"},
    )
    assert_rows_equal(pairs.read(), [(1, "a+1"), *INITIAL_ROWS[1:]])


def test_only_files_with_affected_rows_are_rewritten(spark, table):
    table.overwrite(spark.range(400, numPartitions=4))
    table.update("id = 150", {"id": "-1"})
    table.delete("id = 399")
    table.delete("id > 1000")
    assert [table.read_written(version).count() for version in (1, 2, 3)] == [
        100,
        99,
        0,
    ]
    assert ids(table.read()) == [-1, *range(150), *range(151, 399)]


def test_version_diff_skips_shared_files(spark, table):
    table.overwrite(spark.range(400, numPartitions=4))
    diff_df = table.differences(0, table.update("id = 150", {"id": "151"}))
    assert_rows_equal(diff_df, [(150, 1, 0), (151, 1, 2)])
    assert len(diff_df.inputFiles()) == 2


def test_merge_condition_is_evaluated_per_target_row(pairs, rows):
    def merge_rows(*source_rows):
        return pairs.merge(
            rows(KEY_VALUE_SCHEMA, *source_rows),
            "old.id = new.id AND old.v < new.v",
            update={"v": "concat(old.v, new.v)"},
            insert=assign_from_source(["id", "v"], "new"),
            insert_if="new.id < 9",
            target_alias="old",
            source_alias="new",
        )

    for ambiguous_rows in ([(1, "x"), (1, "y")], [(1, "x"), (1, "x")]):
        with pytest.raises(Exception, match="several source rows match"):
            merge_rows(*ambiguous_rows)
    assert merge_rows((2, "c"), (2, "a"), (2, "a"), (1, None), (9, "z")) == 1
    expected = [
        (1, "a"),
        (2, "bc"),
        (2, "c"),
        (None, "d"),
        (2, "a"),
        (2, "a"),
        (1, None),
    ]
    assert_rows_equal(pairs.read(), expected)


def test_merge_shuffles_full_target_rows_once_and_pushes_down_filters(
    pairs, rows, settings, written_plans
):
    assignments = assign_from_source(["id", "v"])
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        condition = "target.id = source.id AND target.v > 'b'"
        pairs.merge(
            rows(KEY_VALUE_SCHEMA, (2, "x")), condition, assignments, assignments
        )
    search_plan, rewrite_plan = written_plans
    assert "GreaterThan(v,b)" in search_plan
    assert rewrite_plan.count("Exchange") == 4 and rewrite_plan.count("Join") == 2


def test_replayed_write_returns_original_commit_version(spark, table):
    assert table.append(spark.range(2), Progress("loader", 0)) == 0
    table.compact()
    assert table.append(spark.range(2), Progress("loader", 0)) == 0


def test_single_unaffected_file_is_not_rewritten(spark, table):
    table.overwrite(spark.range(10_000, numPartitions=1))
    (data_file,) = table.read().inputFiles()
    assert data_file in table.read(table.compact(target_bytes=10_000)).inputFiles()
    assert data_file in table.read(table.delete("id < 0")).inputFiles()


def test_compaction_combines_small_files_and_skips_large_files(spark, table):
    table.overwrite(spark.range(10, 10_000, numPartitions=1))
    table.append(spark.range(10, numPartitions=5))
    table.compact(sort_by=["id"], target_bytes=10_000)
    assert [row.id for row in table.read_written().collect()] == list(range(10))
    assert len(table.read().inputFiles()) == 2
    assert ids(table.read()) == list(range(10_000))


def test_restore_recovers_rows_and_schema_without_copying(spark, pairs, rows):
    pairs.overwrite(spark.range(3))
    pairs.restore(0)
    assert pairs.read_written().isEmpty()
    pairs.append(rows("v string, id bigint", ("e", 5)))
    assert_rows_equal(pairs.read(), [*INITIAL_ROWS, (5, "e")])
    assert ids(pairs.read(1)) == [0, 1, 2]


@pytest.mark.parametrize(
    "schema", ["id bigint", "id int, v string", f"{KEY_VALUE_SCHEMA}, w int"]
)
def test_append_rejects_schema_mismatch(pairs, rows, schema):
    with pytest.raises(SchemaMismatchError):
        pairs.append(rows(schema))


def test_progress_makes_writes_idempotent_per_writer(spark, table):
    for progress in [Progress("a", 0), Progress("a", 1, note=7), Progress("b", 0)]:
        table.append(spark.range(1), progress)
    table.delete("id < 0")
    table.append(spark.range(1), Progress("a", 1))
    assert table.read().count() == 3
    assert table.progress_of("a") == Progress("a", 1, note=7, version=1)


def test_directory_move_fails_if_destination_exists(spark, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        files.move_into_place(spark, str(tmp_path / "new"), str(tmp_path / "taken"))


ACTIONS = ["append", "update", "delete", "merge", "restore"]
STEP_STRATEGY = st.tuples(st.sampled_from(ACTIONS), st.integers(0, 3))


@search(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(steps=st.lists(STEP_STRATEGY, min_size=4, max_size=6))
def test_any_write_sequence_matches_in_memory_model(spark, rows, steps):
    table = VersionedTable(spark, new_scratch_path(spark))
    table.overwrite(rows(KEY_VALUE_SCHEMA, *INITIAL_ROWS))
    snapshots = [INITIAL_ROWS]
    for action, key in steps:
        current, label = snapshots[-1], str(len(snapshots))
        updated = [(id_, label if id_ == key else v) for id_, v in current]
        if action == "append":
            table.append(rows(KEY_VALUE_SCHEMA, (key, label)))
            snapshots.append([*current, (key, label)])
        elif action == "update":
            table.update(col("id") == key, {"v": lit(label)})
            snapshots.append(updated)
        elif action == "delete":
            table.delete(col("id") == key)
            snapshots.append([row for row in current if row[0] != key])
        elif action == "merge":
            upsert(table, rows(KEY_VALUE_SCHEMA, (key, label)))
            snapshots.append(
                updated if key in dict(current) else [*current, (key, label)]
            )
        else:
            table.restore(key % len(snapshots))
            snapshots.append(snapshots[key % len(snapshots)])
    expected = [
        (version, *row)
        for version, snapshot in enumerate(snapshots)
        for row in snapshot
    ]
    assert_rows_equal(table.read_all_versions(), expected)
