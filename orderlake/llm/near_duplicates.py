"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates and compute the shingle weights of each text.
2. Sketch each text by consistent weighted sampling, and split the signature into LSH bands.
3. Use the lowest-novelty text in each band bucket as its pivot. Verify each pivot's candidates
   by weighted Jaccard similarity in chunks of bounded size.
4. For pivots with several chunks, compare the candidates outside the largest class with all the
   others, chunk by chunk. This avoids both capping buckets and enumerating pairs.

A text's novelty is the weight of its unique shingles divided by that of its shared shingles. The
similarity of two texts is at most 1 / (1 + the sum of their novelties), and each step uses this
bound to prune texts that cannot match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.columns import null_to_empty, unpack_record, pack_record
from orderlake.llm.shingle_weights import WeightedText, map_weighted_texts
from orderlake.llm.weighted_minhash import (
    TOLERANCE,
    compute_minhash_signature,
    link_similar_candidates,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

_TEXT_OVERHEAD_BYTES = 128
_MEMBER_OVERHEAD_SHINGLES = 128
_BATCH_ROWS = 256
_BATCH_EDGES = 10_000
_TILE_KEYS = ("pivot", "first_chunk", "second_chunk")
_SKETCH_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "unshared": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "novelty": pa.float64(),
        "size": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Similarity settings and per-task limits for near-duplicate detection.

    The default bands find a pair at the threshold with a probability of 0.9999. `block_bytes`
    and `chunk_shingles` bound task memory. Blocks share tasks when their count exceeds both
    `max_tasks` and the session's shuffle partition count. None of these limits affects the result.

    A cluster of near duplicates raises the document frequency of its own shingles. Plain IDF would
    down-weight them relative to each copy's edits, so the largest clusters would go undetected. To
    prevent this, every shingle gets at least `idf_floor` times the weight of a unique one. With
    the defaults, texts whose similarity by shingle counts alone exceeds 0.852 reach the threshold
    regardless of cluster size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.7
    bands: int = 24
    samples_per_band: int = 5
    block_bytes: int = 8 << 20
    chunk_shingles: int = 250_000
    max_tasks: int = 10_000

    def __post_init__(self) -> None:
        if not TOLERANCE < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 0 <= self.idf_floor <= 1:
            raise ValueError("the IDF floor must be from 0 to 1")

    @property
    def max_novelty(self) -> float:
        """The maximum combined novelty of two matching texts."""
        return 1 / (self.threshold - TOLERANCE) - 1


def find_duplicate_classes(
    documents: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id` with its `class_id` and the `class_size` in rows.

    A class is a connected component of near duplicates, identified by its minimum `doc_id`.
    Null, empty and blank texts form one class. Membership depends only on `text`: rows with null
    or duplicate ids are each returned, and a class with only null ids has a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    doc_fingerprints, texts = _cluster_documents(documents, config)
    classes = texts.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    text_classes = lookup(texts.select("fingerprint", "root"), classes, "root")
    return lookup(doc_fingerprints, text_classes, "fingerprint").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep exactly one row per class from `find_duplicate_classes`, preserving all columns.

    The row with the minimum `doc_id` is kept, with nulls ordered last.
    """
    _, texts = _cluster_documents(documents, config)
    sort_key = struct(
        col("doc_id").isNull(), struct("doc_id", "fingerprint").alias("key")
    )
    representatives = texts.groupBy("root").agg(F.min(sort_key)["key"].alias("key"))
    join_key = struct("doc_id", _fingerprint()).alias("key")
    deduplicated = documents.select(pack_record(), join_key).dropDuplicates(["key"])
    return unpack_record(deduplicated.join(representatives, "key", "left_semi"))


def _fingerprint() -> Column:
    return unhex(substring(sha2(null_to_empty("text"), 256), 1, 32)).alias(
        "fingerprint"
    )


def _cluster_documents(
    documents: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's minimum id, count and class root."""
    text_bytes = octet_length(null_to_empty("text")) + _TEXT_OVERHEAD_BYTES
    doc_fingerprints = materialize(
        documents.select("doc_id", _fingerprint(), text_bytes.alias("bytes"))
    )
    texts = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    n_distinct, total_bytes = texts.agg(count("*"), F.sum("bytes")).first()
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_blocks = max(math.ceil((total_bytes or 0) / config.block_bytes), n_partitions)
    sketches = map_weighted_texts(
        documents.select(_fingerprint(), "text"),
        n_distinct,
        n_blocks,
        min(n_blocks, max(config.max_tasks, n_partitions)),
        config.shingle_words,
        config.idf_floor,
        lambda block: pa.Table.from_pylist(
            list(_sketch_texts(block, config)), _SKETCH_SCHEMA
        ),
        from_arrow_schema(_SKETCH_SCHEMA),
    )
    return doc_fingerprints, _with_root(
        texts, _find_components(materialize(sketches), config)
    )


def _sketch_texts(texts: Iterator[WeightedText], config: MatchConfig) -> Iterator[dict]:
    for text in texts:
        novelty = text.unshared / text.weights.sum() if len(text.weights) else math.inf
        if novelty > config.max_novelty:
            continue
        features, weights = text.shingles, text.weights
        if text.unshared:
            # Merging unique shingles into one feature of their total weight preserves similarity.
            features = np.append(
                features, np.frombuffer(text.fingerprint, "<u8", count=1)
            )
            weights = np.append(weights, text.unshared)
        signature = compute_minhash_signature(
            features, weights, config.bands * config.samples_per_band
        )
        yield {
            "fingerprint": text.fingerprint,
            "shingles": text.shingles.astype("<u8").tobytes(),
            "weights": text.weights.astype("<f4").tobytes(),
            "unshared": text.unshared,
            "bands": signature.reshape(config.bands, -1).sum(axis=1).view(np.int64),
            "novelty": novelty,
            "size": len(text.shingles) + _MEMBER_OVERHEAD_SHINGLES,
        }


def _find_components(sketches: DataFrame, config: MatchConfig) -> DataFrame:
    """Map each non-root fingerprint (`node`) to the minimum fingerprint in its class (`root`)."""
    candidates = _assign_pivots(sketches, config)
    n_chunks = ceil(F.sum("size") / config.chunk_shingles).alias("chunks")
    candidates = materialize(
        lookup(candidates, candidates.groupBy("pivot").agg(n_chunks), "pivot")
    )

    all_chunks = sequence(lit(0), col("chunks") - 1)
    assigned_chunk = array(_chunk_id(col("chunks")))
    chunk_ids = when(col("fingerprint") == col("pivot"), all_chunks).otherwise(
        assigned_chunk
    )
    tiles = candidates.withColumn("first_chunk", explode(chunk_ids)).withColumns(
        {
            "second_chunk": col("first_chunk"),
            "side": lit(False),
            "root": col("fingerprint"),
        }
    )
    components = connected_components(_verify(tiles, sketches, config.threshold))

    multi_chunk_candidates = candidates.where(col("chunks") > 1)
    if multi_chunk_candidates.isEmpty():
        return components
    tiles = _build_candidate_tiles(
        materialize(_with_root(multi_chunk_candidates, components)), config
    )
    return connected_components(
        components.union(_verify(tiles, sketches, config.threshold))
    )


def _assign_pivots(sketches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each text's distinct pivots. Bands share one ordering, so most pick the same pivot."""
    text_cols = ["fingerprint", "size", "novelty"]
    band_entries = sketches.select(*text_cols, explode("bands").alias("band"))
    least_novel = F.min(struct("novelty", "fingerprint")).alias("least")
    buckets = band_entries.groupBy("band").agg(least_novel, count("*").alias("texts"))
    candidates = lookup(band_entries, buckets.where(col("texts") > 1), "band", "inner")
    can_match = col("novelty") + col("least.novelty") <= config.max_novelty
    pivot = col("least.fingerprint").alias("pivot")
    return candidates.where(can_match).select(pivot, *text_cols).distinct()


def _build_candidate_tiles(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Split each pivot's candidates into chunks by kind, and pair the chunks that may add an edge.

    `kind` is a bitmask: one bit marks membership of the largest class, and the other marks novelty
    above half of `max_novelty`. Two texts with the same bit set need not be compared.
    """
    classes = candidates.groupBy("pivot", "root").agg(F.sum("size").alias("size"))
    largest_classes = classes.groupBy("pivot").agg(
        F.max(struct("size", "root"))["root"].alias("largest")
    )
    in_largest_class = col("root") == col("largest")
    has_high_novelty = col("novelty") > config.max_novelty / 2
    kinds, kind = range(4), col("kind")
    kind_mask = 2 * in_largest_class.cast("int") + has_high_novelty.cast("int")
    with_kind = materialize(
        lookup(candidates, largest_classes, "pivot").withColumn("kind", kind_mask)
    )
    sizes = [F.sum(when(kind == kind_value, col("size"))) for kind_value in kinds]
    chunk_counts = array(*[ceil(size / config.chunk_shingles) for size in sizes]).alias(
        "counts"
    )
    with_chunk_counts = lookup(
        with_kind, with_kind.groupBy("pivot").agg(chunk_counts), "pivot"
    )

    def get_partner_chunks(other_kind: int) -> Column:
        n_chunks = col("counts")[other_kind]
        chunk_ids = sequence(
            lit(other_kind), len(kinds) * n_chunks - 1, lit(len(kinds))
        )
        return coalesce(when(kind.bitwiseAND(other_kind) == 0, chunk_ids), array())

    chunk_id = len(kinds) * _chunk_id(col("counts")[kind]) + kind
    partner_chunks = explode(concat(*map(get_partner_chunks, kinds)))
    return with_chunk_counts.withColumn("partner", partner_chunks).withColumns(
        {
            "first_chunk": least(chunk_id, "partner"),
            "second_chunk": greatest(chunk_id, "partner"),
            "side": chunk_id > col("partner"),
        }
    )


def _verify(tiles: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Repartition sketches by tile and return edges between similar classes within each tile."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for member in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        by_tile = groupby(members, itemgetter(*_TILE_KEYS))
        edges = (
            edge
            for _, tile in by_tile
            for edge in link_similar_candidates(list(tile), threshold)
        )
        for edge_batch in batched(edges, _BATCH_EDGES):
            yield pa.record_batch(
                [pa.array(nodes) for nodes in zip(*edge_batch)], ["node", "root"]
            )

    members = lookup(
        tiles.select(*_TILE_KEYS, "side", "root", "fingerprint"),
        sketches,
        "fingerprint",
    )
    partitioned = members.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "novelty", "fingerprint"
    )
    return partitioned.mapInArrow(link_tiles, "node binary, root binary")


def _with_root(texts: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(texts, components, {"fingerprint": "node"})
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("pivot", "fingerprint"), n_chunks)
