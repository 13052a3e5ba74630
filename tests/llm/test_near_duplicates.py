import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import near_duplicates
from orderlake.llm.batches import hash_words, splitmix64_mix
from orderlake.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from orderlake.llm.weighted_minhash import compute_minhash_signature
from tests.comparing import assert_rows_equal
from tests.llm.texts import replace_random_words, generate_prose


def brute_force_clusters(texts, idf_floor=0.7):
    """Cluster texts by the pairwise weighted Jaccard similarity of their TF-IDF shingles."""

    def count_shingles(text):
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    min_idf = idf_floor * (1 + math.log((1 + len(counts)) / 2))
    idf = {shingle: max(weight, min_idf) for shingle, weight in idf.items()}
    vectors = [
        {shingle: n * idf[shingle] for shingle, n in counts[text].items()}
        for text in texts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    class_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(vectors), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if (
            class_ids[a] != class_ids[b]
            and overlap / (totals[a] + totals[b] - overlap) >= 0.8
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return [
        (doc_id, class_id, class_ids.count(class_id))
        for doc_id, class_id in enumerate(class_ids)
    ]


def make_near_duplicate_chains():
    """Generate chains of near-duplicates by repeatedly editing a randomly chosen earlier text."""
    rng = random.Random(3)
    texts = [generate_prose(seed, 150) for seed in range(4)]
    for seed in range(260):
        texts.append(
            replace_random_words(
                rng.choice(texts), seed, rng.choice([0, 1, 1, 2, 3, 5])
            )
        )
    return texts + [
        texts[0].upper(),
        texts[1] * 2,
        *[generate_prose(seed, 40) for seed in range(50, 90)],
    ]


@given(st.lists(st.text("ab \x00é", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()), b" ")
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@pytest.mark.parametrize("scale", [1.0, 1.3, 4.0])
def test_minhash_estimates_weighted_jaccard_similarity(scale):
    features = splitmix64_mix(np.arange(1, 401, dtype=np.uint64))
    weights_a, weights_b = np.random.default_rng(0).uniform(0.1, 9, (2, 400)) * [
        [1],
        [scale],
    ]
    weights_a[350:], weights_b[:50] = 0, 0
    signature_a = compute_minhash_signature(features[:350], weights_a[:350], 6000)
    signature_b = compute_minhash_signature(features[50:], weights_b[50:], 6000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(block_bytes=20_000, chunk_shingles=1500),
        MatchConfig(block_bytes=1000, max_tasks=11),
    ],
    ids=["whole", "in small chunks", "many blocks to a task"],
)
def test_classes_match_brute_force(documents, matching):
    texts = make_near_duplicate_chains()
    expected = brute_force_clusters(texts)
    assert 60 < len({class_id for _, class_id, _ in expected}) < 250
    assert_rows_equal(
        find_duplicate_classes(documents(*texts).repartition(3), matching), expected
    )


def test_corpus_classes_match_brute_force(corpus):
    docs_df = corpus("documents")
    texts = [row.text for row in docs_df.orderBy("doc_id").collect()]
    assert_rows_equal(find_duplicate_classes(docs_df), brute_force_clusters(texts))


def test_shared_boilerplate_does_not_cause_false_matches(documents):
    texts = [
        f"{generate_prose(0, 200)} {generate_prose(seed, 20)}" for seed in range(1, 200)
    ]
    assert find_duplicate_classes(documents(*texts)).filter("class_size > 1").isEmpty()


@pytest.mark.parametrize("copies", [3, 3000])
def test_finds_near_duplicates_regardless_of_class_size(documents, copies):
    original = generate_prose(0, 160)
    unrelated = [generate_prose(seed, 60) for seed in range(1, 50)]
    texts = [
        *[replace_random_words(original, seed, 1) for seed in range(copies)],
        *unrelated,
    ]
    duplicates = [(doc_id, 0, copies) for doc_id in range(copies)]
    singletons = [(doc_id, doc_id, 1) for doc_id in range(copies, len(texts))]
    assert_rows_equal(
        find_duplicate_classes(documents(*texts)), duplicates + singletons
    )


@pytest.mark.parametrize(("idf_floor", "own"), [(0, 7), (0.7, 20)])
def test_candidates_with_too_much_unique_content_are_pruned_before_verification(
    documents, monkeypatch, idf_floor, own
):
    input_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, sketches, threshold):
        input_counts.append((sketches.count(), tiles.count()))
        return original_verify(tiles, sketches, threshold)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [
        f"{generate_prose(0, 200)} {replace_random_words(generate_prose(1, own), seed, own)}"
        for seed in range(200)
    ]
    classes_df = find_duplicate_classes(
        documents(*texts), MatchConfig(idf_floor=idf_floor)
    )
    assert_rows_equal(classes_df, brute_force_clusters(texts, idf_floor))
    assert input_counts == [(200, 0)]


def test_every_edge_case_row_is_assigned_a_class(odd_documents):
    min_id, max_id = -(2**63), 2**63 - 1
    blank_rows = [(doc_id, 0, 4) for doc_id in (0, 1, 2, None)]
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 5, None, min_id, max_id, 8)]
    assert_rows_equal(
        find_duplicate_classes(odd_documents),
        [*blank_rows, *singletons, (4, 4, 3), (4, 4, 3), (5, 4, 3)],
    )


def test_deduplication_keeps_one_row_per_class(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = (0, 3, 4, 5, None, -(2**63), 2**63 - 1, 8)
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_empty_table_has_no_classes(documents):
    assert find_duplicate_classes(documents()).isEmpty()
    assert drop_near_duplicates(documents()).isEmpty()
