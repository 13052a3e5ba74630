"""Filter, deduplicate, rank and compare rows without collecting a whole group in one task."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    struct,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def any_null(*columns: str) -> Column:
    """Return a predicate that is true when any of `columns` is null."""
    return reduce(or_, [col(name).isNull() for name in columns])


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that is pushed down to the scan."""
    return rows.filter(~any_null(*columns))


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed message, that later filters will not recompute.

    Predicate pushdown would inline the expression into each filter, but Spark does not push
    those filters below a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def distinct_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of `columns`. Null counts as one value."""
    return rows.select(*columns).distinct()


def max_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, with any `aggregates` computed over all the key's rows.

    Rows are compared by `order_by`, then by their remaining columns from left to right, with
    nulls lowest. Partial aggregation means each task shuffles only one row per key.
    """
    sort_cols = [
        *order_by,
        *[name for name in rows.columns if name not in (*key, *order_by)],
    ]
    max_rows = rows.groupBy(*key).agg(
        F.max(struct(*sort_cols)).alias("_greatest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return max_rows.select(*key, "_greatest.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def one_per_id(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate by ID (the first column), keeping the maximum row and dropping null IDs."""
    id_column = rows.columns[0]
    return max_row_per_key(drop_null_rows(rows, id_column), [id_column], **aggregates)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 as `rank_no`.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def preview(rows: DataFrame, n: int = 20) -> DataFrame:
    """Return the first `n` rows ordered by all columns, nulls last, numbered from 1 as `row_no`.

    Unlike `show`, the result does not depend on the storage layout. It requires a full scan but
    no global sort.
    """
    sort_order = [asc_nulls_last(name) for name in rows.columns]
    first_rows = rows.orderBy(*sort_order).limit(n)
    return first_rows.select(
        row_number().over(Window.orderBy(*sort_order)).alias("row_no"), "*"
    )


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as `copies`."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames, with both counts."""
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    counts = combined.groupBy(*old_df.columns).agg(
        count_if(~col("_is_new")).alias("old_copies"),
        count_if("_is_new").alias("new_copies"),
    )
    return counts.filter(col("old_copies") != col("new_copies"))
