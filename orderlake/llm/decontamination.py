"""Detect benchmark contamination in documents using word-level approximate matching.

An item that may differ by k edits is split into k + 1 segments. By the pigeonhole principle, a
passage within k edits contains one segment unchanged, so the edit distance is only computed around
exact hits, using Myers' bit-parallel algorithm (JACM 46(3), 1999). When many items share a segment,
those with more than k words missing from the surrounding text are pruned first. Neither filter
produces false negatives.

Documents are scanned without a shuffle. The benchmark is split into blocks of bounded size, and
each block is broadcast for one scan.
"""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, inline_outer, octet_length

from orderlake.llm.batches import (
    hash_ngrams,
    hash_words,
    concat_ranges,
    share,
    iter_text_slices,
)
from orderlake.llm.columns import null_to_empty
from orderlake.operators.blocks import with_running_total
from orderlake.sources.scratch import materialize

MAX_ERROR_RATE = 0.2
BLOCK_BYTES = 8 << 20

_SLICE_BYTES = 1 << 20
_PREFILTER_BITS = 24
_NEARBY_BITS = 16
_FEW_PIECES = 4
_ITEM_OVERHEAD_BYTES = 32
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_LETTER_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MATCH_FIELDS = ("item_id", "item_words", "distance", "end_word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = MAX_ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a (`doc_id`, `item_id`) row for each benchmark item found in a document.

    Texts are tokenised into words (runs of letters and digits), ignoring case, punctuation and
    Unicode form. In scripts without spaces, each letter is a word. A match allows up to
    `max_error_rate` * `item_words` word insertions, deletions or substitutions, where `item_words`
    is the item's word count. `distance` is the minimum edit distance, and `end_word` is the
    exclusive end offset, in words, of the first passage with that distance.

    Null texts and texts without words never match, on either side. There is no other minimum item
    length. Duplicate documents are each reported, duplicate items are deduplicated, and null ids
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    match_dfs = [
        documents.select("doc_id", inline_outer(matches)).dropna(subset=["distance"])
        for matches in _iter_block_matches(benchmark, max_error_rate, block_bytes)
    ]
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = MAX_ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match, preserving all columns."""
    for block_id, matches in enumerate(
        _iter_block_matches(benchmark, max_error_rate, block_bytes)
    ):
        # Materialize between blocks so that a task never holds more than one block.
        documents = (materialize(documents) if block_id else documents).filter(
            F.size(matches) == 0
        )
    return documents


def closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `item` in `text`.

    Bit i of `v_pos` or `v_neg` marks a positive or negative vertical delta at row i of the current
    distance matrix column. `h_pos` and `h_neg` hold the horizontal deltas.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    all_rows_mask = (1 << len(item)) - 1
    last_row_mask = 1 << (len(item) - 1)
    v_pos = all_rows_mask
    v_neg = 0
    distance = len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0) | v_neg
        diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diagonal_zero | v_pos)
        h_neg = v_pos & diagonal_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        v_pos = (h_neg << 1 | ~(diagonal_zero | h_pos << 1)) & all_rows_mask
        v_neg = h_pos << 1 & diagonal_zero & all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best


class _PieceIndex:
    """Index of the item segments in one benchmark block, sorted by hash."""

    def __init__(self, ids: list[int | None], texts: pa.Array, max_error_rate: float):
        self._ids = ids
        self._words, self._bounds = _hash_normalised_words(texts)
        self._sizes = np.diff(self._bounds)
        self._budgets = np.floor(self._sizes * max_error_rate + 1e-9).astype(np.int64)
        segments = [
            (item, start, end - start)
            for item, (size, max_edits) in enumerate(
                zip(self._sizes.tolist(), self._budgets.tolist())
            )
            for start, end in pairwise(
                size * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            if size
        ]
        items, starts, lengths = np.array(segments, np.int64).reshape(-1, 3).T
        self._lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(segments), np.uint64)
        positions = self._bounds[items] + starts
        for length in self._lengths:
            length_mask = lengths == length
            hashes[length_mask] = hash_ngrams(self._words, length)[
                positions[length_mask]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = items[order]
        self._starts = starts[order]

    def search(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """Yield a list of benchmark matches for each text."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._hashes >> (64 - _PREFILTER_BITS)] = True
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            words, offsets = _hash_normalised_words(text_slice)
            hits = defaultdict(list)
            for length in self._lengths:
                ngrams = hash_ngrams(words, length)
                positions = np.flatnonzero(
                    prefilter[(ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
                )
                left = np.searchsorted(self._hashes, ngrams[positions], "left")
                right = np.searchsorted(self._hashes, ngrams[positions], "right")
                rows = np.searchsorted(offsets, positions, "right") - 1
                candidates = np.stack(
                    [rows, positions - offsets[rows], left, right], axis=1
                )
                for row, *hit in candidates[left < right].tolist():
                    hits[row].append(hit)
            for row, (start, end) in enumerate(pairwise(offsets)):
                yield (
                    list(self._verify(words[start:end], hits[row]))
                    if row in hits
                    else []
                )

    def _verify(self, words: np.ndarray, hits: list[list[int]]) -> Iterator[tuple]:
        item_starts = defaultdict(set)
        for position, left, right in hits:
            segments = np.arange(left, right)
            if len(segments) > _FEW_PIECES:
                segments = segments[
                    self._could_lie_at(position, words, self._items[segments])
                ]
            for item, start in zip(self._items[segments], self._starts[segments]):
                item_starts[int(item)].add(position - int(start))
        for item in sorted(item_starts):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            max_edits, passages = int(self._budgets[item]), []
            for start, end in _get_candidate_spans(
                sorted(item_starts[item]), len(pattern), max_edits
            ):
                distance, passage_end = closest_passage(
                    pattern, words[start:end].tolist()
                )
                passages.append((distance, start + passage_end))
            if min(passages)[0] <= max_edits:
                yield self._ids[item], len(pattern), *min(passages)

    def _could_lie_at(
        self, place: int, words: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return a mask of items that may match near `place`, counting missing words as edits."""
        unique_items, inverse = np.unique(items, return_inverse=True)
        sizes = self._sizes[unique_items]
        max_edits = self._budgets[unique_items]
        radius = (sizes + max_edits).max()
        shift = 64 - _NEARBY_BITS
        is_missing = np.ones(1 << _NEARBY_BITS, bool)
        is_missing[words[max(place - radius, 0) : place + radius] >> shift] = False
        buckets = (
            self._words[concat_ranges(self._bounds[unique_items], sizes)] >> shift
        ).view(np.int64)
        min_edits = np.add.reduceat(
            is_missing[buckets], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return (min_edits <= max_edits)[inverse]


def _get_candidate_spans(
    item_starts: list[int], size: int, max_edits: int
) -> list[list[int]]:
    """Return the spans that may contain an item aligned at `item_starts`, merging overlaps."""
    spans: list[list[int]] = []
    for item_start in item_starts:
        start = max(item_start - max_edits, 0)
        end = item_start + size + max_edits
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalised, pa.string()), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return hash_words(
        pc.replace_substring_regex(cleaned, _UNSPACED_LETTER_PATTERN, r" \0 "),
        _SEPARATORS,
    )


def _iter_block_matches(
    benchmark: DataFrame, max_error_rate: float, block_bytes: int
) -> Iterator[Column]:
    """For each block of the benchmark, yield a column with the matches in a document's `text`."""
    if not 0 <= max_error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    items_with_offsets = with_running_total(
        items.distinct(), ["item_id", "text"], item_bytes, "end"
    )
    blocks = items_with_offsets.withColumn(
        "block", floor((col("end") - item_bytes) / block_bytes)
    )
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        block = blocks.filter(col("block") == block_id).toArrow()
        ids = block["item_id"].to_pylist()
        texts = block["text"].combine_chunks()
        yield _build_match_column(
            share(benchmark.sparkSession, _PieceIndex(ids, texts, max_error_rate))
        )


def _build_match_column(index: Broadcast) -> Column:
    fields = ", ".join(f"{name}: bigint" for name in _MATCH_FIELDS)

    @arrow_udf(f"array<struct<{fields}>>")
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        match_type = pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])
        return pa.array(list(index.value.search(texts)), pa.list_(match_type))

    return benchmark_matches("text")
