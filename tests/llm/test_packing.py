import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from orderlake.llm.tokens import pack_ids
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, with_conflicting_columns


def check_sequence_lengths(packed_pieces, window):
    """Assert that no sequence has a gap or exceeds the window, and return lengths by sequence ID."""
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return lengths


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_selects_fullest_bin_with_capacity(case):
    window, lengths = case
    bin_loads = []
    for length, (bin_index, offset) in zip(lengths, pack_best_fit(lengths, window)):
        assert offset == max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


def test_rejects_length_exceeding_window():
    with pytest.raises(ValueError, match="does not suit"):
        list(pack_best_fit([9], 8))


def test_splits_only_documents_exceeding_window(odd_documents, encoder, token_ids):
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 200]),
            pack_ids(ids[start : start + 200]),
            len(ids),
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for ids in [token_ids(text) + [2]]
        for start in range(0, len(ids), 200)
    ]
    assert_rows_equal(
        tokenize_into_pieces(odd_documents, encoder, 2, window=200), expected
    )


def test_sequences_contain_all_pieces_followed_by_padding(odd_documents, encoder):
    pieces_df = tokenize_into_pieces(odd_documents, encoder, 2, window=200)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), window=200, pool_pieces=100
    )
    assert_rows_equal(packed_df.select(*pieces_df.columns), pieces_df)
    assert {"record", "pool", "a.b"} <= set(packed_df.columns)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 200, 7).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
    for sequence_id, length in check_sequence_lengths(packed_df.collect(), 200).items():
        padding = [] if length.bit_count() == 1 else [7] * (200 - length)
        assert sequences[sequence_id].ids[4 * length :] == pack_ids(padding)


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0L AS start", "id % 7 + 1 AS length"
    )
    assert_rows_equal(*[pack_pieces(pieces_df.repartition(n), 16, 100) for n in (1, 5)])


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    pieces_df = spark.range(3000).selectExpr(
        "greatest(id, 1500) doc_id", "0L start", "3 length"
    )
    packed_pieces = pack_pieces(pieces_df, window=12, pool_pieces=100).collect()
    assert sum(check_sequence_lengths(packed_pieces, 12).values()) == 9000
    assert (
        max(Counter(piece.sequence_id % 30 for piece in packed_pieces).values()) <= 200
    )


def test_empty_table_has_no_sequences(documents, encoder):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents(), encoder, 2))
    ).isEmpty()


def test_corpus_packing_preserves_all_tokens_with_little_padding(
    spark, medium_dir, corpus, token_ids
):
    packed_df = queries.packed_pieces(spark, medium_dir)
    packed_pieces = packed_df.collect()
    ids_by_doc = {
        row.doc_id: token_ids(row.text) + [2] for row in corpus("documents").collect()
    }
    for piece in packed_pieces:
        piece_tokens = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_ids(piece_tokens))
    totals_df = packed_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length"))
    assert_rows_equal(
        totals_df, [(doc_id, len(ids), len(ids)) for doc_id, ids in ids_by_doc.items()]
    )
    lengths = check_sequence_lengths(packed_pieces, 4096)
    assert sum(lengths.values()) > 0.99 * 4096 * len(lengths)
