"""Column expressions shared by the corpus jobs."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RECORD_COLUMN = "record"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def non_blank_lines(text: Column) -> Column:
    """Split text into lines and drop the blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_repeats(items: Column) -> Column:
    """Count duplicate array elements, excluding first occurrences."""
    return size(items) - size(array_distinct(items))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once per row, regardless of how often `func` references it.

    A named column does not guarantee this: the optimizer inlines its expression into filters, and
    into array functions, which then evaluate it once per element.
    """
    return transform(array(expr), lambda x: func(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array. Unlike `lit`, this sends all values to the JVM in one call."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def pack_record() -> Column:
    """Pack all columns into one struct to avoid name collisions with a job's own columns."""
    return struct("*").alias(RECORD_COLUMN)


def unpack_record(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo `pack_record` and append `new_columns`, replacing any columns with the same name."""
    names = [
        name
        for name in df.schema[RECORD_COLUMN].dataType.names
        if name.lower() not in new_columns
    ]
    record_columns = [col(RECORD_COLUMN)[name].alias(name) for name in names]
    return df.select(
        *record_columns, *[column.alias(name) for name, column in new_columns.items()]
    )
