r"""CSV parsing expressions shared by batch loads, streams and the quarantine.

Fields are comma-delimited except inside double quotes, where \" escapes a quote. Missing, empty or
unparseable fields become null. Spark's CSV reader is not used because it accepts `1.5f` and
`0x1p3` as numbers, skips tab-only lines, and fails on lines with very many fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"


def is_non_blank_line(line: Column) -> Column:
    """Return false for a line that is empty or contains only spaces."""
    return trim(line) != ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substring(field, 2, length(field) - 2), lit('\\"'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def get_field_text(fields: Column, index: int) -> Column:
    """Return the text of the field at `index`, or null if it is missing or empty."""
    return when(get(fields, index) != "", get(fields, index))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, or return null if invalid. A date's time suffix is ignored."""
    if isinstance(data_type, DateType):
        return when(
            text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast(data_type)
        )
    if isinstance(data_type, (IntegralType, FractionalType)):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        return when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)
