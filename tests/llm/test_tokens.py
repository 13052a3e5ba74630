import math
import os
from collections import Counter
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from orderlake.llm.tokens import Encoder, pack_ids
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_prose

LATIN = st.characters(max_codepoint=255)
TEXTS = st.text(LATIN | st.sampled_from(" \n's.\u0301") | st.characters(codec="utf-8"))


def encode_to_lists(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [ids for batch in batches for ids in batch.to_pylist()]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.none()))
def test_per_word_encoding_matches_tokenizer(encoder, token_ids, texts):
    assert encode_to_lists(encoder, texts) == [
        pack_ids(token_ids(text)) for text in texts
    ]


def test_encoding_matches_tokenizer_for_all_latin1_characters(encoder, token_ids):
    texts = [f"{c} a{c} {c}a a{c}{c}." for c in map(chr, range(256))]
    assert encode_to_lists(encoder, texts) == [
        pack_ids(token_ids(text)) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\n\nand a break"
    assert encode_to_lists(Encoder(path), [text]) == [
        pack_ids(Tokenizer.from_file(path).encode(text).ids)
    ]


def test_special_tokens_can_be_encoded_as_plain_text(encoder):
    assert encode_to_lists(encoder, ["<|endoftext|>"]) == [pack_ids([49407])]
    assert (
        pack_ids([49407])
        not in encode_to_lists(Encoder(specials_as_text=True), ["<|endoftext|>"])[0]
    )


def test_histogram_matches_brute_force(odd_documents, encoder, token_ids):
    lengths = [len(token_ids(text)) for _, text in EDGE_CASE_DOCUMENTS]
    expected = [
        (
            length,
            count,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            sum(min(other, length) for other in lengths),
            len(lengths),
            sum(lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    assert_rows_equal(compute_length_histogram(odd_documents, encoder), expected)


def test_computes_quantiles_and_truncation_totals_from_histogram(
    documents, encoder, token_ids
):
    texts = [generate_prose(seed % 90, seed % 90 * 17) for seed in range(100)]
    lengths = sorted(len(token_ids(text)) for text in texts)
    histogram_df = compute_length_histogram(documents(*texts), encoder)

    quantiles = [0, 0.07, 0.5, 0.55, 0.999, 1]
    ranks = [max(math.ceil(Fraction(str(quantile)) * 100), 1) for quantile in quantiles]
    expected = [
        (float(quantile), lengths[rank - 1]) for quantile, rank in zip(quantiles, ranks)
    ]
    assert_rows_equal(compute_length_quantiles(histogram_df, quantiles), expected)

    limits = [0, 1, lengths[40], 1024, 2048, 10**6]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert_rows_equal(compute_truncation_totals(histogram_df, limits), expected)


def test_empty_table_has_an_empty_histogram(documents, encoder):
    histogram_df = compute_length_histogram(documents(), encoder)
    assert histogram_df.isEmpty()
    assert compute_length_quantiles(histogram_df, [0.5]).isEmpty()
    assert compute_truncation_totals(histogram_df, [8]).isEmpty()
