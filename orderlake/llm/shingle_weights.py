"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

Distinct texts are hash-partitioned into blocks of a few megabytes. Shingle counts are
pre-aggregated, so even a passage found in a third of the corpus is shuffled only once per block.
The counts are range-partitioned by 64-bit shingle hash and summed, then each block receives the
corpus-wide totals for its own shingles.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from orderlake.llm.batches import (
    hash_ngrams,
    hash_words,
    concat_ranges,
    iter_text_slices,
)

_SLICE_BYTES = 1 << 20
_WHITE_SPACE = b" \t\n\v\f\r"


class WeightedText(NamedTuple):
    """A text's shared shingles and their weights, plus the total weight of those unique to it."""

    fingerprint: bytes
    shingles: np.ndarray
    weights: np.ndarray
    unshared: float


def map_weighted_texts(
    texts: DataFrame,
    n_distinct: int,
    n_blocks: int,
    n_partitions: int,
    shingle_size: int,
    idf_floor: float,
    map_fn: Callable[[Iterator[WeightedText]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Compute TF-IDF weights for distinct (`fingerprint`, `text`) rows and apply `map_fn` per block.

    A shingle that occurs tf times in a text and in df of the n distinct texts has weight tf * IDF.
    The IDF is 1 + ln((1 + n) / (1 + df)), floored at `idf_floor` times that of a unique shingle.
    Text is lowercased and split on whitespace. A text with fewer than `shingle_size` words gets a
    single shingle of all its words. Each partition processes its blocks one at a time.
    """
    block = pmod(xxhash64("fingerprint"), lit(n_blocks)).cast("int")
    batch_deduped = texts.mapInArrow(_deduplicate_batches, texts.schema).withColumn(
        "block", block
    )
    deduped = batch_deduped.repartitionById(n_partitions, "block").dropDuplicates(
        ["block", "fingerprint"]
    )

    def count_block_shingles(rows: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            [hashes for hashes, _ in _count_shingles(rows, shingle_size)]
        )
        distinct, counts = np.unique(shingles, return_counts=True)
        range_ids = distinct // np.uint64(min(2**64 // n_blocks + 1, 2**64 - 1))
        unique_range_ids, starts = np.unique(
            range_ids.astype(np.int32), return_index=True
        )
        deltas = np.diff(distinct, prepend=np.uint64(0))
        sizes = np.diff(starts, append=len(range_ids))
        deltas[starts] = distinct[starts]
        return pa.table(
            {
                "span": unique_range_ids,
                "sender": pa.repeat(rows["block"][0], len(unique_range_ids)),
                "steps": _encode_byte_planes(deltas, sizes),
                "counts": _encode_byte_planes(counts, sizes),
            }
        )

    def map_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return map_fn(
            _compute_tfidf_weights(rows, totals, n_distinct, shingle_size, idf_floor)
        )

    partial_counts = deduped.groupBy("block").applyInArrow(
        count_block_shingles, "span int, sender int, steps binary, counts binary"
    )
    counts_by_range = partial_counts.repartitionById(n_partitions, "span").groupBy(
        "span"
    )
    totals = counts_by_range.applyInArrow(
        _sum_counts, "span int, sender int, totals binary"
    )
    totals_by_block = totals.repartitionById(n_partitions, "sender").groupBy("sender")
    return (
        deduped.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(map_block, schema)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"]
        yield batch.take(pc.index_in(fingerprints.unique(), fingerprints))


def _count_shingles(
    rows: pa.Table, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingles and their term frequencies."""
    for text_slice in iter_text_slices(rows["text"].combine_chunks(), _SLICE_BYTES):
        word_hashes, bounds = hash_words(pc.utf8_lower(text_slice), _WHITE_SPACE)
        shingles = hash_ngrams(word_hashes, shingle_size)
        for start, end in pairwise(bounds.tolist()):
            if end - start >= shingle_size:
                yield np.unique(
                    shingles[start : end - shingle_size + 1], return_counts=True
                )
            else:
                yield hash_ngrams(word_hashes[start:end], end - start), np.ones(
                    1, np.int64
                )


def _sum_counts(sent: pa.Table) -> pa.Table:
    """Return corpus-wide document frequencies for each block's shingles, in their input order."""
    (deltas, sizes), (counts, _) = _decode_byte_planes(
        sent["steps"]
    ), _decode_byte_planes(sent["counts"])
    prefix_sums = np.cumsum(deltas)
    starts = np.cumsum(sizes) - sizes
    shingles = prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], sizes)
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    return sent.select(["span", "sender"]).append_column(
        "totals", _encode_byte_planes(totals, sizes)
    )


def _compute_tfidf_weights(
    rows: pa.Table,
    totals: pa.Table,
    n_distinct: int,
    shingle_size: int,
    idf_floor: float,
) -> Iterator[WeightedText]:
    shingle_counts = list(_count_shingles(rows, shingle_size))
    _, inverse = np.unique(
        np.concatenate([hashes for hashes, _ in shingle_counts]), return_inverse=True
    )
    all_doc_freqs = _decode_byte_planes(totals.sort_by("span")["totals"])[0][inverse]
    start = 0
    min_idf = idf_floor * _idf(1, n_distinct)
    for fingerprint, (shingles, counts) in zip(
        rows["fingerprint"].to_pylist(), shingle_counts
    ):
        doc_freqs = all_doc_freqs[start : start + len(shingles)]
        weights = counts * np.maximum(_idf(doc_freqs, n_distinct), min_idf)
        is_shared = doc_freqs > 1
        yield WeightedText(
            fingerprint,
            shingles[is_shared],
            weights[is_shared],
            weights[~is_shared].sum(),
        )
        start += len(shingles)


def _idf(doc_freq: np.ndarray | int, n_distinct: int) -> np.ndarray:
    return 1 + np.log((1 + n_distinct) / (1 + doc_freq))


def _encode_byte_planes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `values` into segments of the given `sizes` and encode each as one byte string.

    A segment stores all first bytes, then all second bytes and so on, so the zeros compress well.
    """
    offsets = 8 * np.append(0, np.cumsum(sizes))
    positions = concat_ranges(offsets[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    data = np.empty(offsets[-1], np.uint8)
    for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        data[positions] = plane
        positions += strides
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _decode_byte_planes(segments: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `_encode_byte_planes` output into the concatenated values and the segment sizes."""
    packed = segments.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    data = np.frombuffer(data, np.uint8)
    sizes = np.diff(offsets) // 8
    positions = concat_ranges(offsets[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    values = np.empty((len(positions), 8), np.uint8)
    for plane in values.T:
        plane[:] = data[positions]
        positions += strides
    return values.view("<u8").ravel(), sizes
