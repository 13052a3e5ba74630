"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024. Only documents longer
than the context window are split. The pieces are hash-partitioned into pools of a few thousand,
which are packed independently. Each pool approximates the length distribution of the corpus, so
packing is nearly as efficient as a global pass, and task size does not grow with the corpus.

    assemble_sequences(pack_pieces(tokenize_into_pieces(documents, encoder, end_id=2)))
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.llm.batches import share
from orderlake.llm.columns import unpack_record, pack_record
from orderlake.llm.tokens import ID_BYTES, Encoder, pack_ids
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize

CONTEXT_WINDOW = 4096
PIECES_PER_POOL = 8192


def tokenize_into_pieces(
    documents: DataFrame, encoder: Encoder, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the ids into full windows and a remainder.

    Each piece has a `doc_id`, its `start` and `length` in tokens, its `ids` as little-endian
    unsigned 32-bit integers, and the document's token count in `doc_tokens`. Null or empty text
    produces one piece containing only the end id. Rows with null or duplicate ids are processed
    normally, other columns are ignored, and empty input produces no pieces.
    """
    shared_encoder = share(documents.sparkSession, encoder)
    end_bytes = pack_ids([end_id])
    window_bytes = window * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_index = 0
            for encoded in shared_encoder.value.encode(batch["text"]):
                pieces = []
                for ids in encoded.to_pylist():
                    ids += end_bytes
                    for offset in range(0, len(ids), window_bytes):
                        piece = ids[offset : offset + window_bytes]
                        pieces.append(
                            (row_index, offset // ID_BYTES, piece, len(ids) // ID_BYTES)
                        )
                    row_index += 1
                row_indices, *columns = map(pa.array, zip(*pieces))
                names = ["doc_id", "start", "ids", "doc_tokens"]
                yield pa.record_batch(
                    [batch["doc_id"].take(row_indices), *columns], names
                )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    pieces = texts.mapInArrow(
        tokenize_batches, "doc_id bigint, start bigint, ids binary, doc_tokens bigint"
    )
    length = (octet_length("ids") / ID_BYTES).cast("bigint")
    return pieces.select("doc_id", "start", length.alias("length"), "ids", "doc_tokens")


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, with no gaps within a sequence.

    Only `doc_id`, `start` and `length` are required. All input columns are preserved, except that
    existing `sequence_id` and `offset` columns are overwritten. Ties on length are broken by id
    and start, so the result does not depend on input partitioning. A length that is null, below
    1 or greater than `window` fails the job; `tokenize_into_pieces` never produces one.
    """
    materialized = materialize(
        pieces.select(pack_record(), "doc_id", "start", "length")
    )
    n_pools = max(1, math.ceil(materialized.count() / pool_pieces))
    pooled = _partition_into_pools(materialized, n_pools, pool_pieces)

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        bin_ids, offsets = zip(*pack_best_fit(pool["length"].to_pylist(), window))
        pool_id = pool["pool"][0].as_py()
        sequence_ids = pa.array([pool_id + bin_id * n_pools for bin_id in bin_ids])
        pool = pool.append_column("sequence_id", sequence_ids)
        return pool.append_column("offset", pa.array(offsets))

    new_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    packed = pooled.groupBy("pool").applyInArrow(
        pack_pool, StructType([*pooled.schema, *new_fields])
    )
    return unpack_record(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`.

    `ids` is padded to `window` tokens unless `n_tokens` is a power of two. `doc_ids` and `offsets`
    record where each piece starts, for building an attention mask.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = unhex(repeat(lit(pack_ids([pad_id]).hex()), pad_length.cast("int")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: Sequence[int], window: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the best-fitting bin of size `window`, yielding (bin id, offset)."""
    open_bins, n_bins = _CapacityTree(window), 0
    for length in lengths:
        if length is None or not 0 < length <= window:
            raise ValueError(
                f"a piece of length {length} does not suit a window of {window}"
            )
        if best_fit := open_bins.take_tightest(length):
            bin_id, capacity = best_fit
        else:
            bin_id = n_bins
            capacity = window
            n_bins = n_bins + 1
        open_bins.put(bin_id, capacity - length)
        yield bin_id, window - capacity


class _CapacityTree:
    """A max segment tree with one leaf per remaining capacity. Leaves with no bins hold 0."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, capacity: int) -> None:
        self._with_room[capacity].append(bin_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._leaves
        bin_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._greatest[node] != max_capacity:
            self._greatest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._greatest[node ^ 1])


def _partition_into_pools(
    pieces: DataFrame, n_pools: int, pool_pieces: int
) -> DataFrame:
    """Hash-partition pieces into pools, redistributing rows of pools skewed by duplicate ids."""
    pooled = pieces.withColumn("pool", pmod(xxhash64("doc_id", "start"), lit(n_pools)))
    skewed_pools = pooled.groupBy("pool").count().filter(col("count") > 2 * pool_pieces)
    if skewed_pools.isEmpty():
        return pooled
    fallback_pool = pmod(xxhash64(monotonically_increasing_id()), lit(n_pools))
    pool = when(col("count").isNull(), col("pool")).otherwise(fallback_pool)
    return materialize(
        lookup(pooled, skewed_pools, "pool").withColumn("pool", pool).drop("count")
    )
