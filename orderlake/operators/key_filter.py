"""Shuffle-free pruning of rows in a large table that cannot match another table's keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from orderlake.sources.scratch import materialize

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 3

# Caps the broadcast size. Hitting the cap adds false positives, but never false negatives.
_MAX_WORDS = 4_000_000


class KeyBloomFilter:
    """A Bloom filter on the column `key`, stored as a table of 64-bit words."""

    def __init__(self, df: DataFrame, key: str):
        # Cast first, because equal numbers of different types have different hashes.
        typed_key = col(key).try_cast(df.schema[key].dataType)
        num_words = min(df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        bit_masks = [
            call_function(
                "shiftleft", lit(1).cast("bigint"), F.hash(lit(seed), typed_key)
            )
            for seed in range(_BITS_PER_KEY)
        ]
        self._word = pmod(xxhash64(typed_key), lit(num_words))
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        self._words = materialize(
            df.groupBy(self._word.alias("_word")).agg(bit_or(self._bits).alias("_bits"))
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key might be in the filter, including false positives."""
        return self._where(df, self._has_bits())

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter: the complement of `possible`."""
        return self._where(df, ~self._has_bits())

    def _has_bits(self) -> Column:
        return col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.join(broadcast(self._words), self._word == col("_word"), "left")
        return joined.filter(condition).drop("_word", "_bits")
