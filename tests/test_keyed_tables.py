import random

import pytest

from orderlake import KeyedTable, VersionedTable, current_rows
from tests.comparing import assert_rows_equal

CHANGES_SCHEMA = "id bigint, seq bigint, deleted boolean"


@pytest.mark.parametrize("sequence", [None, "seq"])
def test_upserts_and_merges_match_reference_model(spark, table, rows, sequence):
    rng = random.Random(3)
    keyed_table = KeyedTable(table, ["id"], sequence, merge_every=3)
    initial_rows = [(1, None), (1, None), (None, None), (50, None), (50, None)]
    keyed_table.create(rows("id bigint, seq bigint", *initial_rows))

    latest_by_key = {}
    sequence_numbers = rng.sample(range(100), 21)
    expected_by_version = {}
    for _ in range(7):
        keys = rng.sample([None, 1, 2, 3], 3)
        batch = [(key, sequence_numbers.pop(), rng.random() < 0.4) for key in keys]
        version = keyed_table.upsert(
            rows(CHANGES_SCHEMA, *batch), delete_flag="deleted"
        )
        for key, seq, deleted in batch:
            if not sequence or key not in latest_by_key or seq > latest_by_key[key][0]:
                latest_by_key[key] = seq, deleted
        active_rows = [
            (key, seq) for key, (seq, deleted) in latest_by_key.items() if not deleted
        ]
        expected_by_version[version] = active_rows + [
            row for row in initial_rows if row[0] not in latest_by_key
        ]

    assert [version.operation for version in table.history()].count("merge") == 2
    for version, expected in expected_by_version.items():
        assert_rows_equal(
            current_rows(VersionedTable(spark, table.path), version), expected
        )


def test_upsert_writes_only_incoming_rows(spark, table):
    keyed_table = KeyedTable(table, ["id"])
    keyed_table.create(spark.range(1000))
    keyed_table.upsert(spark.range(999, 1001))
    assert table.read_written().count() == 2
    assert keyed_table.read().count() == 1001


def test_upsert_takes_precedence_over_delete_in_same_batch(table, rows):
    keyed_table = KeyedTable(table, ["id"])
    keyed_table.upsert(
        rows(CHANGES_SCHEMA, (1, 9, True), (1, 2, False)), delete_flag="deleted"
    )
    assert_rows_equal(keyed_table.read(), [(1, 2)])
