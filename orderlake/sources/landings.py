"""Find raw partitions that a table has not yet ingested, regardless of arrival order."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from orderlake.sources.lake import Lake
from orderlake.sources.versioned import Progress, VersionedTable


@dataclass(frozen=True)
class Landing:
    """A pending daily raw partition and the `progress` to commit once it is ingested.

    `replaces` is true if the same day was already ingested, and `is_late` if a later day was.
    """

    day: date
    progress: Progress
    replaces: bool
    is_late: bool


def iter_pending_landings(lake: Lake, table: VersionedTable) -> Iterator[Landing]:
    """Yield new or changed raw partitions not yet ingested into `table`, oldest first."""
    progress_by_day = {
        day: table.progress_of(f"landed on {day}") for day in lake.landed_days()
    }
    latest_ingested_day = max(
        (day for day, committed in progress_by_day.items() if committed),
        default=date.min,
    )
    for day, committed in progress_by_day.items():
        signature = lake.landing_signature(day)
        if not committed or committed.note != signature:
            progress = Progress(
                f"landed on {day}",
                committed.position + 1 if committed else 0,
                signature,
            )
            yield Landing(
                day,
                progress,
                replaces=committed is not None,
                is_late=day < latest_ingested_day,
            )
