"""Range-partition records into shards of nearly equal size using sampled boundaries.

A size-weighted sample of the keys gives quantile boundaries (splitters) for many small ranges.
Their exact sizes are computed, oversized ranges are split using a new sample, and consecutive
ranges are merged into shards. Only a few dozen keys per range are collected, regardless of table
size, and no Python runs on the executors.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlake.llm.columns import long_array, unpack_record, pack_record
from orderlake.sources.scratch import materialize

_SAMPLES_PER_RANGE = 16
_OVERFULL_FACTOR = 2
_WHOLE_KEY_SHARE = 0.04
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Records are sorted by these fields. A splitter uses as few of them as possible and is stored as
# one JSON string per prefix, so Python never has to sort keys.
_SORT_KEYS = ("key", "tiebreak", "serial")
RangeBoundary = tuple[str, ...]


class _RangeStats(NamedTuple):
    rows: int = 0
    size: int = 0
    largest: int = 0


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column | str,
    tiebreak: Column | str,
    size: Column | str,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Assign each record a `shard` and a contiguous, zero-based `slot` within that shard.

    Shards and slots are ordered by `key`, then `tiebreak`, with nulls first. Shard sizes are
    within about 4% of the mean or within one record, whichever is larger. Records with the same
    key share a shard unless they are too large for that tolerance, in which case even duplicate
    rows may be split across shards.

    A size that is null or below 1 counts as 1. All input columns are preserved, except that
    existing `shard` and `slot` columns are overwritten. Empty input produces no rows.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("there must be at least one shard, and one range for each")
    weight = greatest(size, lit(1)).cast("bigint")
    projected = records.select(pack_record(), weight, key, tiebreak)
    renamed = projected.toDF("record", "size", "key", "tiebreak")
    materialized = materialize(
        renamed.withColumn("serial", monotonically_increasing_id())
    )

    splitters, loads = _find_ranges(materialized, shards * ranges_per_shard)
    shard_ids = _join_ranges(splitters, loads, shards)
    rows_per_shard, slot_offsets = Counter(), []
    for shard_id, load in zip(shard_ids, loads):
        slot_offsets.append(rows_per_shard[shard_id])
        rows_per_shard[shard_id] += load.rows

    row_index = row_number().over(Window.partitionBy("range").orderBy(*_SORT_KEYS)) - 1
    return unpack_record(
        _with_range(materialized, splitters),
        shard=long_array(shard_ids)[col("range")].cast("int"),
        slot=long_array(slot_offsets)[col("range")] + row_index,
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as Parquet to `shard=<n>` in a new folder. File names sort in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _find_ranges(
    records: DataFrame, n_ranges: int
) -> tuple[list[RangeBoundary], list[_RangeStats]]:
    """Start with all records in one range and split until no range is oversized."""
    splitters: list[RangeBoundary] = []
    for attempt in count():
        ranged = _with_range(records, splitters)
        stats_df = ranged.groupBy("range").agg(
            F.count("*"), F.sum("size"), F.max("size")
        )
        loads_by_id = {
            range_id: _RangeStats(*load) for range_id, *load in stats_df.collect()
        }
        loads = [
            loads_by_id.get(range_id, _RangeStats())
            for range_id in range(len(splitters) + 1)
        ]
        target_size = sum(load.size for load in loads) / n_ranges
        subrange_counts = {
            range_id: math.ceil(load.size / target_size)
            for range_id, load in loads_by_id.items()
            if attempt == 0 or load.size - load.largest > _OVERFULL_FACTOR * target_size
        }
        if not subrange_counts:
            return splitters, loads
        threshold = target_size / _SAMPLES_PER_RANGE
        samples = _sample_ranges(ranged, subrange_counts, threshold, attempt)
        refined = []
        for range_id, lower in enumerate([(), *splitters]):
            refined += [
                lower,
                *_choose_boundaries(
                    samples.get(range_id, []), subrange_counts.get(range_id, 1), lower
                ),
            ]
        splitters = refined[1:]


def _sample_ranges(
    ranged: DataFrame,
    subrange_counts: Mapping[int, int],
    threshold: float,
    attempt: int,
) -> dict[int, list[Row]]:
    """Sample each record of the ranges in `subrange_counts` with probability size / threshold.

    The first two attempts hash only record values, which makes them deterministic. Ranges still
    oversized after that consist of duplicate rows, which only `serial` can distinguish.
    """
    hash_keys = _SORT_KEYS if attempt >= 2 else _SORT_KEYS[:-1]
    uniform = shiftrightunsigned(xxhash64(lit(attempt), *hash_keys), 11) / float(
        1 << 53
    )
    sampled = ranged.filter(
        col("range").isin(*subrange_counts) & (uniform * threshold < col("size"))
    )
    max_samples = 4 * _SAMPLES_PER_RANGE * sum(subrange_counts.values())
    ordered = (
        sampled.orderBy(xxhash64("serial")).limit(max_samples).orderBy(*_SORT_KEYS)
    )
    prefixes = [
        to_json(struct(*_SORT_KEYS[:depth]), _TIMESTAMP_FORMAT_OPTIONS)
        for depth in (1, 2, 3)
    ]
    weight = greatest("size", lit(threshold))
    rows = ordered.select(
        "range", weight.alias("weight"), array(*prefixes).alias("prefixes")
    )
    return {
        range_id: list(group)
        for range_id, group in groupby(rows.collect(), lambda row: row.range)
    }


def _choose_boundaries(
    sample: Sequence[Row], n_subranges: int, lower: RangeBoundary
) -> Iterator[RangeBoundary]:
    """Yield the shortest splitters that divide a sorted sample into subranges of equal weight."""
    totals = list(accumulate(row.weight for row in sample))
    subrange_ids = [
        int((end - row.weight / 2) * n_subranges / totals[-1])
        for row, end in zip(sample, totals)
    ]
    for row, subrange_id, previous_id in zip(
        sample[1:], subrange_ids[1:], subrange_ids
    ):
        if subrange_id != previous_id:
            n_common = sum(
                prefix == lower_prefix
                for prefix, lower_prefix in zip(row.prefixes, lower)
            )
            lower = tuple(row.prefixes[: n_common + 1])
            yield lower


def _with_range(records: DataFrame, splitters: Sequence[RangeBoundary]) -> DataFrame:
    """Add `range`, the number of splitters at or before each record, using binary search."""
    bounds_json = "[" + ",".join(splitter[-1] for splitter in splitters) + "]"
    bounds = from_json(
        lit(bounds_json),
        ArrayType(records.select(*_SORT_KEYS).schema),
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    steps = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(bounds, index + step - 1) <= struct(*_SORT_KEYS)
        return when(can_advance, index + step).otherwise(index)

    return records.withColumn("range", aggregate(steps, lit(0), advance))


def _join_ranges(
    splitters: Sequence[RangeBoundary], loads: Sequence[_RangeStats], shards: int
) -> list[int]:
    """Assign each range to the shard containing its midpoint, keeping small key groups together."""
    shard_size = max(sum(load.size for load in loads), 1) / shards
    max_unsplit_size = max(
        _WHOLE_KEY_SHARE * shard_size, *(load.largest for load in loads)
    )
    key_groups: list[list[int]] = []
    for lower, load in zip([(), *splitters], loads):
        if len(lower) <= 1:
            key_groups.append([])
        key_groups[-1].append(load.size)

    shard_ids, offset = [], 0
    for group in key_groups:
        for sizes in (
            [group] if sum(group) <= max_unsplit_size else [[size] for size in group]
        ):
            midpoint = offset + sum(sizes) / 2
            shard_ids += [min(int(midpoint / shard_size), shards - 1)] * len(sizes)
            offset += sum(sizes)
    return shard_ids
