"""Tests for quality filtering and scoring. The spam and garbled texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr

from orderlake.llm import queries
from orderlake.llm.corpus import sample_labelled_documents
from orderlake.llm.quality_rules import (
    fit_ratios,
    evaluate_documents,
    filter_by_quality_rules,
)
from orderlake.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rules,
    filter_by_quality_score,
    score_documents,
    text_statistics,
)
from tests.comparing import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_prose, spam

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_rules_match_brute_force(rows, odd_documents):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "\v", "#|\u00a0 ", "\u2028"]
    random_docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70)))) for n in range(300)
    ]
    docs_df = odd_documents.unionByName(
        rows("doc_id bigint, text string", *random_docs), allowMissingColumns=True
    )
    evaluated_df = evaluate_documents(docs_df, fit_ratios(docs_df.limit(0), docs_df))
    metrics = [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS + random_docs
    ]
    assert_rows_equal(evaluated_df, [(*row, not row[-1], 0.0) for row in metrics])


def test_log_ratio_matches_multinomial_likelihood_ratio(documents):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:]), *[(word[-2:],) for word in words]]

    trusted_text = "the cat sat " * 40_000
    num_buckets = 1 << 17
    raw_texts = [trusted_text, "buy now " * 30_000, "the cat", "now the dog sat"]
    trusted_counts = Counter(extract_ngrams(trusted_text))
    raw_counts = Counter(ngram for text in raw_texts for ngram in extract_ngrams(text))

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (trusted_counts[ngram] + num_buckets * raw_prob)
            / (trusted_counts.total() + num_buckets)
            / raw_prob
        )

    ratios = fit_ratios(documents(trusted_text), documents(*raw_texts), bucket_bits=17)
    evaluated_df = evaluate_documents(documents(*raw_texts), ratios)
    expected = [
        sum(map(log_ratio, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in raw_texts
    ]
    assert [row.log_ratio for row in sorted(evaluated_df.collect())] == pytest.approx(
        expected, abs=1e-3
    )


def test_filters_out_texts_dissimilar_to_trusted_corpus(documents, odd_documents):
    raw_df = documents(
        *[generate_prose(seed, 60) for seed in range(200, 500)], *map(spam, range(60))
    )
    ratios = fit_ratios(
        documents(*[generate_prose(seed, 400) for seed in range(100, 200)]), raw_df
    )
    assert_rows_equal(
        filter_by_quality_rules(raw_df, ratios).select("doc_id"),
        [(doc_id,) for doc_id in range(300)],
    )
    filtered_df = filter_by_quality_rules(odd_documents, ratios)
    assert (filtered_df.columns, filtered_df.count()) == (odd_documents.columns, 6)
    assert evaluate_documents(
        documents(), fit_ratios(documents(), documents())
    ).isEmpty()


def test_rules_reject_held_out_low_quality_documents(corpus):
    docs_df = corpus("documents")
    labels_df = corpus("labels")
    ratios = queries.fit_trusted_ratios(docs_df, labels_df.filter("doc_id % 2 = 0"))
    evaluated_df = evaluate_documents(docs_df, ratios)
    held_out_df = evaluated_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).filter("n_words >= 20")
    pass_rates = dict(
        to_sorted_tuples(
            held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
    assert not any(
        keyword in get_physical_plan(evaluated_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_text_statistics_match_hand_computed_values(documents):
    stats_df = documents("Go go go!\n\nÜ 42$\nÜ 42$", None).select(
        text_statistics("text").alias("of")
    )
    expected = (7.0, 15 / 7, 7 / 3, 2 / 7, 1 / 3, 0.0, 3 / 15, 4 / 15, 1 / 7, 2 / 15)
    assert_rows_equal(stats_df.select("of.*"), [expected, (0.0,) * 10])


def test_score_is_sigmoid_of_weighted_rule_sum(documents):
    is_long = Condition("words", True, 2.0)
    has_no_digits = Condition("digits", False, 0.0)
    model = RuleEnsemble(-1.0, {(is_long,): 0.5, (is_long, has_no_digits): 0.5})
    scored_df = score_documents(documents("a b", "a b 3", "a b c"), model)
    expected_scores = [1 / (1 + math.exp(-logit)) for logit in (-1, -0.5, 0)]
    assert_rows_equal(scored_df, zip(range(3), expected_scores, (0, 0, 1)))
    assert not any(
        keyword in get_physical_plan(scored_df)
        for keyword in ("Python", "UDF", "Exchange")
    )


def test_ensemble_learns_a_conjunction_with_few_rules(documents, rows, odd_documents):
    texts = [generate_prose(n, 30 + n % 2 * 100 + n % 17) for n in range(240)]
    texts = [text.upper() if n % 4 < 2 else text for n, text in enumerate(texts)]
    true_labels = [(n, int(n % 4 == 3)) for n in range(240)]
    labels_df = rows(
        LABELS_SCHEMA, *true_labels[:160], (None, 1), (0, None), true_labels[3]
    )
    model = fit_rules(documents(*texts), labels_df)
    assert_rows_equal(
        score_documents(documents(*texts), model).select("doc_id", "predicted"),
        true_labels,
    )
    assert len(model.weights) < 30 and any(len(rule) > 1 for rule in model.weights)
    assert fit_rules(documents(*texts).repartition(5), labels_df) == model

    assert all(
        0 <= row.score <= 1 for row in score_documents(odd_documents, model).collect()
    )
    assert_rows_equal(
        filter_by_quality_score(odd_documents, model, min_score=0), odd_documents
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 0, 1], 0.4)]
)
def test_scores_fall_back_to_prior_without_training_signal(
    documents, rows, labels, score
):
    docs_df = documents("same", "same", "same", None)
    model = fit_rules(docs_df, rows(LABELS_SCHEMA, *enumerate(labels)))
    assert_rows_equal(score_documents(docs_df, model).select("score"), [(score,)] * 4)
    assert score_documents(documents(), model).isEmpty()


def test_sample_is_bounded_and_excludes_unmatched_labels(documents, rows):
    labels_df = rows(LABELS_SCHEMA, *[(doc_id, 1) for doc_id in range(1000)])
    assert (
        sample_labelled_documents(documents(*"abcdefghij"), labels_df, 4).count() == 4
    )


def test_held_out_documents_are_classified_accurately(spark, medium_dir, corpus):
    scored_df = queries.quality_scores(spark, medium_dir)
    held_out_df = scored_df.filter("held_out").join(corpus("labels"), "doc_id")
    recall = dict(
        to_sorted_tuples(
            held_out_df.groupBy("quality").agg(expr("avg(int(quality = predicted))"))
        )
    )
    assert recall[1] > 0.97 and recall[0] > 0.9
    assert scored_df.count() == corpus("documents").count()
