"""Pipeline from raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the previous stage's output, and the dataset directory, which holds
the `labels` and `benchmark` tables. All stages but the last preserve their input columns,
regardless of name. The first stage drops null and empty texts, and the third drops duplicate rows.
Null ids and very long texts get no special handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.corpus import read_corpus
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.packing import pack_pieces
from orderlake.llm.quality_rules import filter_by_quality_rules
from orderlake.llm.queries import (
    build_checksummed_pieces,
    quality_classifier,
    fit_trusted_ratios,
)
from orderlake.llm.rule_ensemble import filter_by_quality_score
from orderlake.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike those labelled good."""
    return filter_by_quality_rules(
        docs, fit_trusted_ratios(docs, read_corpus(spark, sf_dir, "labels"))
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    The classifier is trained on the unfiltered dataset, as the rules leave few negative examples.
    """
    return filter_by_quality_score(docs, quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece's position, checksum and token `ids`."""
    packed_df = pack_pieces(build_checksummed_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
