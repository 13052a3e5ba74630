"""Quality rules based on count heuristics and similarity to trusted texts.

Words, bigrams and word suffixes are hashed into buckets, and a multinomial over the buckets is
fitted to both the trusted texts and the raw corpus, as in Xie et al., "Data Selection for Language
Models via Importance Resampling", NeurIPS 2023. A text is scored by its mean log-likelihood ratio
per n-gram. Only built-in expressions are used: fitting shuffles only bucket counts, and scoring
is a single pass with no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.columns import (
    count_repeats,
    evaluate_once,
    non_blank_lines,
    long_array,
    null_to_empty,
    words,
)

BUCKET_BITS = 15
MIN_LOG_RATIO = -0.4
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

_SUFFIX_CHARS = 2
# Log ratios are stored as integer thousandths, so their sums are exact on any machine.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log-likelihood ratios of trusted texts to raw texts."""

    thousandths: list[int]

    def total(
        self, ngrams: Column, hash_fn: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        """Sum the log ratios of an array of n-grams, in thousandths."""
        log_ratios = long_array(self.thousandths)
        bits = len(self.thousandths).bit_length() - 1
        zero = lit(0).cast("bigint")
        return aggregate(
            ngrams, zero, lambda acc, x: acc + log_ratios[_bucket(hash_fn(x), bits)]
        )


def fit_ratios(
    trusted: DataFrame, raw: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LikelihoodRatios:
    """Fit log-likelihood ratios from the n-gram counts of `text` in both DataFrames.

    The trusted multinomial is smoothed towards the raw one. With no trusted text, every log ratio
    is therefore 0 and only the base rules reject documents.
    """
    combined = trusted.select("text", lit(1).alias("trusted")).union(
        raw.select("text", lit(0))
    )
    tokenized = combined.select("trusted", words(null_to_empty("text")).alias("words"))
    exploded = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    word = col("word")
    next_word = get("words", col("place") + 1)
    bigram = when(next_word.isNotNull(), xxhash64(xxhash64(word), xxhash64(next_word)))
    ngrams = when(word.isNotNull(), array(xxhash64(word), bigram, _hash_suffix(word)))
    ngram_rows = exploded.select("trusted", explode_outer(ngrams).alias("ngram"))
    bucket_counts = ngram_rows.groupBy(
        "trusted", _bucket(col("ngram"), bucket_bits)
    ).count()

    n_buckets = 1 << bucket_bits
    raw_counts, trusted_counts = counts = [[1] * n_buckets, [0] * n_buckets]
    for is_trusted, bucket, count in bucket_counts.collect():
        if bucket is not None:
            counts[is_trusted][bucket] += count

    raw_total = sum(raw_counts)
    trusted_total = sum(trusted_counts)
    ratios = [
        (trusted_count * raw_total / raw_count + n_buckets)
        / (trusted_total + n_buckets)
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]
    return LikelihoodRatios(
        [round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    )


def evaluate_documents(
    documents: DataFrame, ratios: LikelihoodRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's `doc_id` with quality metrics and pass/fail flags for its `text`.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and markup symbols.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by 8-grams that occur more than once.
    - `base_failed`: the text has fewer than 20 words, or over 30% are in repeated 8-grams.
    - `kept`: the text passes the base rules and its `log_ratio` is at least `min_log_ratio`.

    Null text is treated as empty and fails. Rows with null or duplicate ids are evaluated
    independently, and identical texts get identical results. Other columns are ignored, and empty
    input produces no rows.
    """
    evaluated = documents.select(
        "doc_id", _build_verdict(ratios, min_log_ratio).alias("verdict")
    )
    return evaluated.select("doc_id", "verdict.*")


def filter_by_quality_rules(
    documents: DataFrame, ratios: LikelihoodRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, preserving all columns."""
    return documents.filter(
        _build_verdict(ratios, min_log_ratio)["kept"].eqNullSafe(True)
    )


def _build_verdict(ratios: LikelihoodRatios, min_log_ratio: float) -> Column:
    text = null_to_empty("text")

    def compute_metrics(tokens: Column, hashes: Column) -> Column:
        unigrams = hashes["words"]
        bigrams = hashes["pairs"]
        total = (
            ratios.total(unigrams)
            + ratios.total(bigrams)
            + ratios.total(tokens, _hash_suffix)
        )
        n_ngrams = greatest(2 * size(tokens) + size(bigrams), lit(1))
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(non_blank_lines(text), count_repeats),
            "n_repeat_words": evaluate_once(
                _hash_ngrams(bigrams, range(0, REPEAT_WINDOW, 2)), _count_repeated_words
            ),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()],
            (total / n_ngrams / _UNITS_PER_NAT).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        log_ratio = metrics["log_ratio"]
        is_repetitive = 100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        return (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (log_ratio >= min_log_ratio))
            .withField("log_ratio", log_ratio)
        )

    metrics = evaluate_once(
        words(text),
        lambda tokens: evaluate_once(
            _hash_words_and_bigrams(tokens), lambda h: compute_metrics(tokens, h)
        ),
    )
    return evaluate_once(metrics, apply_thresholds)


def _hash_words_and_bigrams(tokens: Column) -> Column:
    """Return a struct of unigram hashes (`words`) and bigram hashes (`pairs`)."""
    return evaluate_once(
        transform(tokens, lambda word: xxhash64(word)),
        lambda unigrams: struct(
            unigrams.alias("words"), _hash_ngrams(unigrams, range(2)).alias("pairs")
        ),
    )


def _hash_ngrams(hashes: Column, offsets: range) -> Column:
    """Hash the n-grams formed by the elements at `offsets` from each start position."""
    heads = F.slice(hashes, 1, greatest(size(hashes) - offsets[-1], lit(0)))
    return transform(
        heads,
        lambda head, i: xxhash64(head, *[hashes[i + offset] for offset in offsets[1:]]),
    )


def _hash_suffix(word: Column) -> Column:
    """Hash a word's suffix, inverting the bits to avoid colliding with an identical whole word."""
    return bitwise_not(xxhash64(substring(word, -_SUFFIX_CHARS, _SUFFIX_CHARS)))


def _bucket(ngram_hash: Column, bits: int) -> Column:
    return shiftrightunsigned(ngram_hash, 64 - bits).cast("int")


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows whose 64-bit hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = get(sorted_windows, i - 1)
            following = get(sorted_windows, i + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_non_overlapping), lit(0), lambda acc, x: acc + x
        )

    indexed = transform(windows, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    n_repeated = evaluate_once(
        evaluate_once(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(count_repeats(windows) > 0, n_repeated).otherwise(0)
