"""Entry points that run each corpus job on a dataset directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, xxhash64

from orderlake.llm import quality_rules, rule_ensemble
from orderlake.llm.chat import format_conversations, make_tagged_format
from orderlake.llm.columns import null_to_empty
from orderlake.llm.corpus import sample_labelled_documents, read_corpus
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.html_text import extract_text
from orderlake.llm.near_duplicates import find_duplicate_classes
from orderlake.llm.packing import tokenize_into_pieces, pack_pieces
from orderlake.llm.sharding import assign_shards
from orderlake.llm.token_counts import compute_length_histogram
from orderlake.llm.tokens import Encoder

END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
MAX_TRUSTED_DOCUMENTS = 50_000


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals at each context limit."""
    return compute_length_histogram(
        read_corpus(spark, data_dir, "documents"), Encoder()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag the third that is held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = rule_ensemble.score_documents(
        documents, quality_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with its loss mask spans."""
    return format_conversations(
        read_corpus(spark, data_dir, "conversations"), make_tagged_format()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every page."""
    return extract_text(read_corpus(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    The shard key is a hash of the text, which mixes sources and keeps identical texts adjacent.
    """
    text = null_to_empty("text").cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        manifest, NUM_SHARDS, key="text_hash", tiebreak="doc_id", size="size"
    )
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on the base rules and its similarity to documents labelled good."""
    documents = read_corpus(spark, data_dir, "documents")
    ratios = fit_trusted_ratios(documents, read_corpus(spark, data_dir, "labels"))
    return quality_rules.evaluate_documents(documents, ratios)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a class of exact and near duplicates."""
    return find_duplicate_classes(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, along with the matching item."""
    documents = read_corpus(spark, data_dir, "documents")
    return find_contamination(documents, read_corpus(spark, data_dir, "benchmark"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    return pack_pieces(
        build_checksummed_pieces(read_corpus(spark, data_dir, "documents")).drop("ids")
    )


def build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for packing and add a checksum of each piece's `ids`."""
    pieces = tokenize_into_pieces(documents, Encoder(), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def fit_trusted_ratios(
    documents: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> quality_rules.LikelihoodRatios:
    """Fit likelihood ratios of up to `max_trusted` documents labelled good to the full corpus."""
    trusted = sample_labelled_documents(
        documents, labels.filter(col("quality") == 1), max_trusted
    )
    return quality_rules.fit_ratios(trusted, documents)


def quality_classifier(
    spark: SparkSession, data_dir: str
) -> rule_ensemble.RuleEnsemble:
    """Fit the rule ensemble on a dataset's labelled documents, excluding the held-out third."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return rule_ensemble.fit_rules(read_corpus(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
