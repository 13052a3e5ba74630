"""Corpus tables, each stored at `<name>.parquet` in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from orderlake.operators.joins import matching

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `doc_id`, `text` and `quality` for at most `max_documents` labelled ids.

    Ids are sampled by hash, so the result is deterministic. The sample size is bounded, so the
    labels can be broadcast to avoid shuffling text. Labels with a null id or quality are ignored,
    and an id with multiple labels gets the lowest quality.
    """
    valid_labels = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    sampled = (
        matching(valid_labels, documents, "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    return documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
