"""Text cleaning. Only spaces (U+0020) are trimmed, and no Unicode normalization is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, upper


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def trim_upper(text: Column | str) -> Column:
    """Apply `trim_to_null` and uppercase the result, to normalize values such as status or city."""
    return upper(trim_to_null(text))
