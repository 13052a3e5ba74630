"""Skew-aware joins and aggregations that shuffle once, with separate handling for hot keys."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, sequence, when

from orderlake.operators.joins import JoinKeys, normalise_join_keys
from orderlake.operators.rows import one_per_id, drop_null_rows
from orderlake.operators.sizing import sample_column, repartition_by_key
from orderlake.session import get_shuffle_partitions

# Maps each key value (including null) too frequent for one partition to its salt bucket count.
HotKeys = Mapping[object, int]

_SAMPLES_PER_PARTITION = 200

# Salt buckets are hash-partitioned, so an even distribution needs several per partition.
_SALT_BUCKETS_PER_PARTITION = 16

_SALT_COL = "_lane"


def detect_hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> HotKeys:
    """Detect hot values of `key` by sampling and return the salt bucket count for each.

    The number of hot keys is roughly bounded by `tasks` (default: the shuffle partition count).
    """
    num_partitions = tasks or get_shuffle_partitions(df.sparkSession)
    sample_df = sample_column(df, key, _SAMPLES_PER_PARTITION * num_partitions)
    hot_counts_df = (
        sample_df.groupBy(key).count().filter(col("count") > _SAMPLES_PER_PARTITION)
    )
    return {
        value: 2
        ** math.ceil(
            math.log2(_SALT_BUCKETS_PER_PARTITION * count / _SAMPLES_PER_PARTITION)
        )
        for value, count in hot_counts_df.collect()
    }


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    hot_keys: HotKeys,
    distinct: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Left join `df` to a lookup table with unique join keys, salting the hot keys.

    Only the `lookup_df` rows for hot keys are replicated. If `distinct` is set, `df` is
    deduplicated in the same shuffle as the join. If `tasks` is set, both sides are repartitioned
    into that many partitions.
    """
    ((key, lookup_key),) = normalise_join_keys(on).items()
    lookup_df = lookup_df.withColumnRenamed(lookup_key, key)
    output_columns = [*df.columns, *lookup_df.drop(key).columns]
    join_keys = [key]
    if hot_keys:
        num_buckets = _salt_bucket_count(key, hot_keys)
        if distinct:
            # Duplicates hash to the same salt bucket, so deduplicate hot keys before salting.
            df = df.filter(num_buckets == 1).unionByName(
                df.filter(num_buckets > 1).distinct()
            )
        df = df.withColumn(_SALT_COL, pmod(F.hash(*df.columns), num_buckets))
        lookup_df = lookup_df.withColumn(
            _SALT_COL, explode(sequence(lit(0), num_buckets - 1))
        )
        join_keys.append(_SALT_COL)
    if distinct or tasks:
        df = repartition_by_key(df, tasks, *join_keys)
    if distinct:
        df = df.distinct()
    if tasks:
        lookup_df = repartition_by_key(lookup_df, tasks, *join_keys)
    return df.join(lookup_df, join_keys, "left").select(*output_columns)


def aggregate_skewed_by_key(
    df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    tasks: int | None = None,
) -> DataFrame:
    """Apply `aggregate_fn`, a chain of aggregations whose grouping columns all include `key`.

    Non-hot keys are shuffled once for the whole chain, into `tasks` partitions if given. Hot keys
    use Spark's default plan, with partial aggregation and a new shuffle at each step.
    """
    if not hot_keys:
        return aggregate_fn(repartition_by_key(df, tasks, key))
    is_hot = _salt_bucket_count(key, hot_keys) > 1
    non_hot_agg_df = aggregate_fn(repartition_by_key(df.filter(~is_hot), tasks, key))
    return non_hot_agg_df.unionByName(aggregate_fn(df.filter(is_hot)))


def deduplicate_and_repartition(df: DataFrame, tasks: int | None) -> DataFrame:
    """Deduplicate with `one_per_id`, repartitioning by id into `tasks` partitions if given.

    If there are no hot ids, a later join on the id with the same partition count does not need to
    reshuffle the result.
    """
    if not tasks:
        return one_per_id(df)
    key = df.columns[0]
    df = drop_null_rows(df, key)
    return aggregate_skewed_by_key(
        df, key, detect_hot_keys(df, key, tasks), one_per_id, tasks
    )


def _salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    expr = when(isnull(key), hot_keys.get(None, 1))
    for count in sorted(set(hot_keys.values())):
        expr = expr.when(
            col(key).isin([k for k in hot_keys if hot_keys[k] == count]), count
        )
    return expr.otherwise(1)
