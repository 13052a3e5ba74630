"""Arithmetic on amounts, which the feeds store as 32-bit floats that may be NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY_TYPE = "decimal(18,2)"


def is_finite(amount: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(amount) < float("inf")


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    return when(is_finite(column), col(column).cast("double"))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def to_money(column: str) -> Column:
    """Round the stored binary value to cents, half away from zero; null if non-finite or too large.

    The value is cast to double first because the float shown as 2.675 is really 2.67499995,
    which rounds to 2.67.
    """
    return finite_or_null(column).try_cast(MONEY_TYPE)
