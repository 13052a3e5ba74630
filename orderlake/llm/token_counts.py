"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once. Suffix sums over the histogram then give exact totals, quantiles
and the number of tokens retained after truncation at any context limit.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, shiftright, when

from orderlake.llm.batches import share
from orderlake.llm.columns import long_array
from orderlake.llm.tokens import ID_BYTES, Encoder
from orderlake.sources.scratch import materialize

_BAND_BITS = 10


def compute_length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct token count (`n_tokens`) of the `text` column.

    - `n_documents`: number of documents of that length.
    - `documents_at_least`, `tokens_at_least`: counts over documents of that length or longer.
    - `truncated_tokens`: tokens retained if every document is truncated to that length.
    - `total_documents`, `total_tokens`: totals for the whole corpus.

    Duplicate rows are counted. Null and empty texts have length 0, other columns are ignored,
    and empty input produces an empty histogram.
    """
    broadcast_encoder = share(documents.sparkSession, encoder)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in broadcast_encoder.value.encode(batch["text"]):
                byte_lengths = pc.binary_length(ids).cast(pa.int64())
                yield pa.record_batch({"n_tokens": pc.divide(byte_lengths, ID_BYTES)})

    lengths = documents.select("text").mapInArrow(count_tokens, "n_tokens bigint")
    counts = lengths.groupBy("n_tokens").agg(count("*").alias("n_documents"))
    return _with_suffix_sums(materialize(counts))


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest `n_tokens` covering each requested fraction (`share`) of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    cumulative_count = (
        col("total_documents") - col("documents_at_least") + col("n_documents")
    )
    target_rank = col("share").cast("decimal(13, 12)") * col("total_documents")
    return (
        exploded.filter(cumulative_count >= target_rank)
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for each `context_limit`."""
    exploded = histogram.withColumn(
        "context_limit", explode(long_array(list(context_limits)))
    )
    exceeds_limit = col("n_tokens") > col("context_limit")
    over_limit_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.max(when(exceeds_limit, col("documents_at_least")).otherwise(0)).alias(
            "documents_cut"
        ),
        F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0)).alias(
            "their_tokens"
        ),
    )
    tokens_lost = col("their_tokens") - col("documents_cut") * col("context_limit")
    tokens_kept = col("total_tokens") - tokens_lost
    return over_limit_totals.select(
        "context_limit",
        "documents_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums per length band, so the unpartitioned window sees only one row per band."""
    banded = counts.withColumn("band", shiftright("n_tokens", _BAND_BITS))
    metrics = {
        "documents": col("n_documents"),
        "tokens": F.expr("n_documents * n_tokens"),
    }
    band_totals = banded.groupBy("band").agg(
        *[F.sum(expr).alias(name) for name, expr in metrics.items()]
    )
    cumulative_window = Window.orderBy(desc("band"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = band_totals.select(
        "band",
        *[
            (F.sum(name).over(cumulative_window) - col(name)).alias(name)
            for name in metrics
        ],
        *[F.sum(name).over(total_window).alias(f"total_{name}") for name in metrics],
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = banded.join(band_offsets, "band").withColumns(
        {
            f"{name}_at_least": col(name) + F.sum(expr).over(band_window)
            for name, expr in metrics.items()
        }
    )
    tokens_lost = col("tokens_at_least") - col("documents_at_least") * col("n_tokens")
    return suffix_sums.select(
        "n_tokens",
        "n_documents",
        "documents_at_least",
        "tokens_at_least",
        (col("total_tokens") - tokens_lost).alias("truncated_tokens"),
        "total_documents",
        "total_tokens",
    )
