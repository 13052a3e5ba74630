"""Run a checkpointed streaming query, either continuously or until it has caught up."""

import math
import signal
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources import files
from orderlake.sources.versioned import Progress, VersionedTable


def consume_batch(batch_df: DataFrame) -> None:
    """Force evaluation of a batch by writing it to the no-op sink."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with its batch writer and checkpoint location.

    Spark replays the last batch after a failure. `write_batch` receives the batch's `Progress`
    and passes it to every write, which makes the replay idempotent.

    `tables` lists the output tables in write order. A batch already committed to the last table
    is skipped, and the tables are compacted every `compact_every` batches.
    """

    source: DataFrame
    write_batch: Callable[[DataFrame, Progress], object]
    checkpoint: str
    tables: Sequence[VersionedTable] = ()
    output_mode: str = "append"
    compact_every: int = 100
    _writing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def start(self, interval: str = "1 second") -> StreamingQuery:
        """Start a query that triggers every `interval` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> StreamingQuery:
        """Process all available input, then stop and return the finished query."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def stop(self, query: StreamingQuery) -> None:
        """Stop a running query, then process any interrupted batch and pending input."""
        query.stop()
        self.catch_up()
        # A live counter source gets one batch per start, which the replay may have used up.
        self.catch_up()

    def run(
        self, seconds: float | None = None, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Run in the main thread, then shut down gracefully with `stop`.

        The run ends after `seconds`, on Ctrl-C or SIGTERM, or when `until` returns true.
        """
        if seconds == 0:
            self.catch_up()
            return
        with _capture_stop_signals() as received_signals:
            query = self.start()
            deadline = time.monotonic() + (seconds or math.inf)
            terminated = False
            while not (
                terminated
                or received_signals
                or until()
                or time.monotonic() >= deadline
            ):
                terminated = query.awaitTermination(1)
        self.stop(query)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            self._handle
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID survives restarts but is scoped to the checkpoint, just like the batch IDs.
        query_id = files.read_json(
            self.source.sparkSession, f"{self.checkpoint}/metadata"
        )["id"]
        progress = Progress(query_id, batch_id)
        # Stopping a query does not wait for its in-flight callback, so the replay must wait for it.
        with self._writing:
            if self.tables and self.tables[-1].has_reached(progress):
                # Spark commits a batch's state only after all of its rows have been consumed.
                consume_batch(batch_df)
                return
            self.write_batch(batch_df, progress)
            if (batch_id + 1) % self.compact_every == 0:
                for table in filter(VersionedTable.exists, self.tables):
                    table.compact()


@contextmanager
def _capture_stop_signals() -> Iterator[list[int]]:
    """Record SIGINT and SIGTERM without acting on them.

    PySpark's own handler would abort the call in progress.
    """
    received_signals: list[int] = []
    previous_handlers = {
        signum: signal.signal(signum, lambda sig, _: received_signals.append(sig))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield received_signals
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
