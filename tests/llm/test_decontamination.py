"""Benchmark decontamination tests. The benchmark items are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import decontamination, queries
from orderlake.llm.decontamination import (
    closest_passage,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.llm.texts import (
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def full_matrix_reference(item, text):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[row] + (item_word != word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_full_matrix_reference(item, text):
    assert closest_passage(item, text) == full_matrix_reference(item, text)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_index_finds_all_matches_within_max_edit_distance(documents, rows, block_bytes):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randrange(3, 18)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randrange(50)) for _ in range(120)]
    expected = [
        (doc_id, item_id, len(item), *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := full_matrix_reference(item, text))[0] <= len(item) // 5
    ]
    documents_df = documents(*map(" ".join, texts))
    benchmark = rows(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    assert_rows_equal(
        find_contamination(documents_df, benchmark, block_bytes=block_bytes), expected
    )
    clean_ids = set(range(120)) - {doc_id for doc_id, *_ in expected}
    clean_df = drop_contaminated(documents_df, benchmark, block_bytes=block_bytes)
    assert_rows_equal(clean_df.select("doc_id"), [(doc_id,) for doc_id in clean_ids])


def test_edit_distance_threshold_is_inclusive(documents, rows):
    item = generate_prose(1, 100)
    texts = [
        f"{generate_prose(2, 50)} {replace_random_words(item, 0, edits)} {generate_prose(3, 50)}"
        for edits in (0, 20, 21)
    ]
    matches = find_contamination(documents(*texts), rows(ITEMS_SCHEMA, (7, item)))
    assert_rows_equal(matches.drop("end_word"), [(0, 7, 100, 0), (1, 7, 100, 20)])


def test_shared_phrase_does_not_trigger_edit_distance_for_every_item(monkeypatch):
    compared_items = []

    def closest_passage_spy(item, text):
        compared_items.append(item)
        return closest_passage(item, text)

    monkeypatch.setattr(decontamination, "closest_passage", closest_passage_spy)
    phrase = "which of the following statements is true"
    items = [
        f"{phrase} {replace_random_words(generate_prose(0, 43), seed, 43)}"
        for seed in range(1000)
    ]
    words = items[7].split()
    words[6:] = [
        "changed" if position % 5 == 0 else word
        for position, word in enumerate(words[6:])
    ]
    index = decontamination._PieceIndex(list(range(len(items))), pa.array(items), 0.2)
    texts = pa.array([f"{phrase} {generate_prose(1, 50)}", " ".join(words)])
    assert list(index.search(texts)) == [[], [(7, 50, 9, 50)]]
    assert len(compared_items) == 1


def test_matching_ignores_case_punctuation_and_unicode_form(documents, rows):
    benchmark = rows(
        ITEMS_SCHEMA, (0, "Which café is first?"), (1, "日本の首都はどこですか")
    )
    texts = ["“WHICH”—cafe\u0301\nis\u00a0ﬁrst", "問：日本の首都は何処ですか。"]
    documents_df = documents(*texts, "which cafés is first")
    matches = find_contamination(documents_df, benchmark)
    assert_rows_equal(
        matches.select("doc_id", "item_id", "distance"), [(0, 0, 0), (1, 1, 2)]
    )


def test_handles_edge_case_documents_and_benchmark_items(odd_documents, rows):
    longest_doc_suffix = " ".join(generate_prose(7, 30_000).split()[-20:])
    items = [
        (0, None),
        (1, ""),
        (2, "?!"),
        *[(3, generate_prose(4, 60))] * 2,
        (None, longest_doc_suffix),
    ]
    benchmark = with_conflicting_columns(rows(ITEMS_SCHEMA, *items))
    duplicate_matches = [(doc_id, 3, 60, 0, 60) for doc_id in (4, 4, 5)]
    expected = [*duplicate_matches, (-(2**63), None, 20, 0, 30_000)]
    assert_rows_equal(find_contamination(odd_documents, benchmark), expected)
    clean_df = drop_contaminated(odd_documents, benchmark)
    assert (clean_df.columns, clean_df.count()) == (
        odd_documents.columns,
        odd_documents.count() - 4,
    )


def test_handles_empty_inputs(documents, rows):
    assert find_contamination(documents(), rows(ITEMS_SCHEMA, (0, "a"))).isEmpty()
    assert_rows_equal(drop_contaminated(documents("a"), rows(ITEMS_SCHEMA)), [(0, "a")])


def test_finds_benchmark_leaks_in_corpus_without_a_shuffle(spark, medium_dir, corpus):
    leaks = queries.benchmark_leaks(spark, medium_dir)
    items = corpus("benchmark").collect()
    docs = corpus("documents").collect()
    exact_matches = {
        (doc.doc_id, item_id)
        for doc in docs
        for item_id, item in items
        if item in doc.text
    }
    matches = set(to_sorted_tuples(leaks.select("doc_id", "item_id")))
    assert (
        exact_matches
        and exact_matches <= matches
        and len(matches) < 1.2 * len(exact_matches)
    )
    assert "Exchange" not in get_physical_plan(leaks)
