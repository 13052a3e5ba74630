"""Event-time tracking for each topic partition across batches."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, unix_micros

from orderlake.functions.times import to_micros, period_start


class PartitionClock(NamedTuple):
    """A partition's event `time` in microseconds and the number of `messages` supporting it.

    `ahead` counts subsequent consecutive messages that were too far ahead to advance the clock.
    `silent` counts the idle batches since the partition's last message.
    """

    time: int
    messages: int
    ahead: int = 0
    silent: int = 0


class _TimeSegment(NamedTuple):
    first: int
    last: int
    messages: int


@dataclass(frozen=True)
class ClockRules:
    """Rules for advancing partition clocks and detecting idle partitions.

    A clock advances only across gaps of up to `max_jump`, so an outlier timestamp cannot close
    a window. After a real pause, it catches up once `jump_quorum` consecutive messages fall beyond
    the gap. A partition that is idle for `idle_batches` batches no longer holds back the others.
    """

    max_jump: timedelta = timedelta(days=1)
    jump_quorum: int = 10
    idle_batches: int = 600

    def advance(
        self, clocks: Mapping[str, Sequence[int]], batch_df: DataFrame
    ) -> dict[str, PartitionClock]:
        """Return the updated clocks after a batch of messages, ignoring future timestamps."""
        event_micros = unix_micros("msg_time")
        segments_df = (
            batch_df.filter(col("msg_time") <= current_timestamp())
            .groupBy(
                "partition_no", unix_micros(period_start("msg_time", self.max_jump))
            )
            .agg(F.min(event_micros), F.max(event_micros), count("*"))
        )
        partition_segments: dict[str, list[_TimeSegment]] = {}
        for partition, _, *stats in segments_df.collect():
            partition_segments.setdefault(str(partition), []).append(
                _TimeSegment(*stats)
            )

        previous = {
            partition: PartitionClock(*clock) for partition, clock in clocks.items()
        }
        idle = {
            key: clock._replace(silent=clock.silent + 1)
            for key, clock in previous.items()
        }
        return idle | {
            key: self._moved(previous.get(key), segments)
            for key, segments in partition_segments.items()
        }

    def slowest(self, clocks: Mapping[str, PartitionClock]) -> int | None:
        """Return the minimum event time across active partitions.

        Return None if their clocks are based on fewer than two messages in total.
        """
        active_clocks = [
            clock for clock in clocks.values() if clock.silent < self.idle_batches
        ]
        if sum(clock.messages for clock in active_clocks) < 2:
            return None
        return min(clock.time for clock in active_clocks)

    def _moved(
        self, clock: PartitionClock | None, segments: list[_TimeSegment]
    ) -> PartitionClock:
        batch_clock = self._followed(_median_segment_start(segments), 0, segments)
        max_plausible_time = batch_clock.time + to_micros(self.max_jump)
        # Reset a clock based on a single message if that timestamp turns out to be an outlier.
        if not clock or (clock.messages == 1 and clock.time > max_plausible_time):
            return batch_clock
        advanced_clock = self._followed(clock.time, clock.messages, segments)
        if advanced_clock.messages > clock.messages:
            return advanced_clock
        ahead_count = clock.ahead + sum(segment.messages for segment in segments)
        if ahead_count < self.jump_quorum:
            return advanced_clock._replace(ahead=ahead_count)
        return batch_clock._replace(messages=clock.messages + ahead_count)

    def _followed(
        self, event_time: int, message_count: int, segments: list[_TimeSegment]
    ) -> PartitionClock:
        for segment in sorted(segments):
            if segment.first <= event_time + to_micros(self.max_jump):
                event_time = max(event_time, segment.last)
                message_count = message_count + segment.messages
        return PartitionClock(event_time, message_count)


def _median_segment_start(segments: list[_TimeSegment]) -> int:
    """Return the start of the segment containing the median message (the earlier one on a tie)."""
    sorted_segments = sorted(segments)
    cumulative_counts = list(
        accumulate(segment.messages for segment in sorted_segments)
    )
    return sorted_segments[
        bisect_left(cumulative_counts, cumulative_counts[-1] / 2)
    ].first
