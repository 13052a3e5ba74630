import os
import signal
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from orderlake import VersionedTable
from orderlake.operators.rows import count_row_occurrences
from orderlake.plans import table_streams
from orderlake.schemas import CUSTOMERS, ORDER_CHANGES, TICKS
from orderlake.sources.arrivals import create_file_stream_reader
from orderlake.sources.dataset import read_table
from orderlake.sources.synthetic import stream_counter
from orderlake.streaming import tables
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.datasets import START, append_parquet_file


def ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.fixture
def inbox(tmp_path):
    append_parquet_file(tmp_path / "inbox", [(0, START), (1, START)], TICKS)
    return str(tmp_path / "inbox")


@pytest.fixture
def counter_job(spark, inbox, table, checkpoint):
    return tables.append_counter(
        create_file_stream_reader(spark, TICKS).parquet(inbox), table, checkpoint
    )


@pytest.fixture
def follow(spark, table, checkpoint, tmp_path):
    """Return a function that streams pending `table` rows to a sink and returns all sink IDs."""
    sink_table = VersionedTable(spark, str(tmp_path / "delivered"))

    def run_stream():
        tables.print_rows(
            tables.read_table_stream(table, checkpoint), checkpoint, sink_table
        ).catch_up()
        return ids(sink_table)

    return run_stream


def test_restart_reads_only_new_input(counter_job, inbox, table):
    counter_job.catch_up()
    append_parquet_file(inbox, [(1, START)], TICKS)
    assert counter_job.catch_up().lastProgress.numInputRows == 1
    counter_job.catch_up()
    assert ids(table) == [0, 1, 1]
    assert table.version_count() == 2


def test_batch_replayed_after_crash_is_written_once(counter_job, table):
    def write_then_crash(batch_df, progress):
        counter_job.write_batch(batch_df, progress)
        raise RuntimeError("lost power")

    with pytest.raises(StreamingQueryException, match="lost power"):
        replace(counter_job, write_batch=write_then_crash).catch_up()
    counter_job.catch_up()
    assert ids(table) == [0, 1]


def test_new_checkpoint_is_treated_as_new_writer(counter_job, table, tmp_path):
    counter_job.catch_up()
    replace(counter_job, checkpoint=str(tmp_path / "other")).catch_up()
    assert ids(table) == [0, 0, 1, 1]


def test_stream_fails_on_schema_mismatch(counter_job, table, rows):
    table.overwrite(rows("id string", ("a",)))
    with pytest.raises(StreamingQueryException, match="SchemaMismatchError"):
        counter_job.catch_up()


def test_counter_stream_stops_gracefully_without_gaps(spark, table, checkpoint):
    table.overwrite(spark.range(-2, 0))
    job = tables.append_counter(stream_counter(spark, 20), table, checkpoint)
    query = job.start()
    deadline = time.monotonic() + 60
    while table.read().count() == 2 and time.monotonic() < deadline:
        time.sleep(0.2)
    job.stop(query)
    stored_ids = ids(table)
    assert len(stored_ids) > 2
    assert stored_ids == list(range(-2, len(stored_ids) - 2))
    assert table.read(0).count() == 2
    assert not spark.streams.active


@pytest.mark.parametrize("stop_signal", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_job_after_draining_pending_input(
    counter_job, inbox, table, stop_signal
):
    def write_then_signal(batch_df, progress):
        counter_job.write_batch(batch_df, progress)
        if progress.position == 0:
            append_parquet_file(inbox, [(2, START)], TICKS)
            os.kill(os.getpid(), stop_signal)

    replace(counter_job, write_batch=write_then_signal).run()
    assert ids(table) == [0, 1, 2]


def test_table_stream_reads_initial_snapshot_then_appends(spark, table, follow, capsys):
    table.overwrite(spark.range(50, 60))
    table.overwrite(spark.range(4, numPartitions=2))
    table.delete("id = 3")
    table.append(spark.range(7, 8))
    assert follow() == [0, 1, 2, 7]
    table.append(spark.range(7, 9))
    assert follow() == [0, 1, 2, 7, 7, 8]
    first_output, second_output = capsys.readouterr().out.split("Batch: ")[1:]
    assert (
        "|  0|" in first_output
        and "|  8|" in second_output
        and "|  0|" not in second_output
    )


def test_table_stream_continues_after_compaction(
    counter_job, inbox, table, follow, tmp_path
):
    writer = replace(counter_job, checkpoint=str(tmp_path / "writer"), compact_every=1)
    writer.catch_up()
    assert follow() == [0, 1]
    append_parquet_file(inbox, [(2, START)], TICKS)
    writer.catch_up()
    assert follow() == ids(table) == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1


def test_compaction_preserves_table_and_streamed_rows(spark, awkward_dir, empty_dir):
    result_df = table_streams.table_compaction(spark, awkward_dir)
    counts_df = count_row_occurrences(read_table(spark, awkward_dir, "order_items"))
    assert_rows_equal(
        result_df,
        [(*row, row[-1], row[-1], 1 + 4, 1) for row in to_sorted_tuples(counts_df)],
    )
    assert table_streams.table_compaction(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("new_rows", [0, 3])
def test_table_stream_restart_fails_after_overwrite(spark, table, follow, new_rows):
    table.overwrite(spark.range(2))
    follow()
    table.overwrite(spark.range(new_rows))
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        follow()


def test_running_console_stream_fails_on_table_overwrite(spark, table, checkpoint):
    table.overwrite(spark.range(50, numPartitions=1))
    stream = tables.read_table_stream(table, checkpoint)
    table.overwrite(spark.range(1))
    query = tables.print_rows(stream, checkpoint).start()
    try:
        with pytest.raises(StreamingQueryException, match="was rewritten"):
            query.processAllAvailable()
    finally:
        query.stop()


def test_enrich_changes_deduplicates_across_batches(
    spark, rows, table, checkpoint, tmp_path
):
    customers = rows(CUSTOMERS, (1, "A", "Lind", None, None, None, "Oby", None, None))
    input_dir = str(tmp_path / "changes")
    for change_ids in ([5, 5, 9], [1, 5], [9]):
        changes = [(n, START, START.date(), "U", 4, None, n, None) for n in change_ids]
        append_parquet_file(input_dir, changes, ORDER_CHANGES)
        stream = create_file_stream_reader(spark, ORDER_CHANGES).parquet(input_dir)
        tables.enrich_changes(stream, customers, table, checkpoint).catch_up()
    enriched_df = table.read().select("change_id", "customer_known", "customer_city")
    assert_rows_equal(
        enriched_df, [(1, True, "Oby"), (5, False, None), (9, False, None)]
    )
