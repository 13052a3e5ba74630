"""Tests for the corpus pipeline. The spam and the benchmark item are synthetic."""

import pytest

import corpus_pipeline
from orderlake.llm.corpus import TABLE_SCHEMAS
from orderlake.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    generate_prose,
    spam,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_prose(999, 30)
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 300) for doc_id in range(100, 220)}
SPAM_DOCS = {doc_id: spam(doc_id, 300) for doc_id in range(300, 330)}
# These differ from clean texts only in line breaks, which the quality rules' n-grams ignore.
WORD_PER_LINE_DOCS = {
    doc_id: "\n".join(generate_prose(doc_id, 300).split()) for doc_id in range(400, 430)
}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[100],
    501: replace_random_words(CLEAN_DOCS[101], 0, 2),
}
CONTAMINATED_DOCS = {
    600: f"{generate_prose(600, 200)} {replace_random_words(BENCHMARK_ITEM, 0, 3)} {generate_prose(601, 100)}"
}


@pytest.fixture
def dataset(rows, tmp_path):
    def write_tables(**tables):
        for name in ("documents", "labels", "benchmark"):
            rows(TABLE_SCHEMAS[name], *tables.get(name, [])).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_expected_documents(spark, dataset):
    texts = [
        *(
            CLEAN_DOCS
            | SPAM_DOCS
            | WORD_PER_LINE_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        *EDGE_CASE_DOCUMENTS,
    ]
    data_dir = dataset(
        documents=[(doc_id, text, None, None, None) for doc_id, text in texts],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS), None)
            for doc_id in CLEAN_DOCS | SPAM_DOCS | WORD_PER_LINE_DOCS
        ],
        benchmark=[(0, BENCHMARK_ITEM)],
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    tracked_ids = set(range(100, 1000))
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        removed_by_stage[name] = tracked_ids & {
            row.doc_id for row in removed_df.collect()
        }
    assert list(removed_by_stage.values()) == [
        set(SPAM_DOCS),
        set(WORD_PER_LINE_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(),
    ]
    assert docs_df.filter("doc_id BETWEEN 0 AND 3").isEmpty()


def test_empty_corpus_produces_no_sequences(spark, dataset):
    assert corpus_pipeline.run(spark, dataset()).isEmpty()
