"""Strict JSON parsing for binary message payloads.

By default, Spark ignores trailing content after the first value, accepts single quotes and
NaN, and coerces numbers to strings. Here a message must be valid UTF-8 containing exactly one
standard JSON value, and a field is read only if its JSON type matches the expected type.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    substring_index,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def _parse_strict(
    message: Column, value_type: str, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse the message as a single value of `value_type`, or return null.

    The message is wrapped in an array that ends with its own hash as a sentinel. The sentinel is
    parsed as the second element only if the message is one complete value with no trailing content.
    """
    sentinel = xxhash64(message).cast("string")
    text = try_validate_utf8(message.cast("string"))
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, lit("}]")
    )
    parsed = from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(parsed), lambda values: get_sentinel(get(values, 1)) == sentinel
    )
    return get(get(validated, 0), 0)


def parse_object_fields(message: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of variants; null for invalid JSON."""
    fields_ddl = ", ".join(
        f"`{name}`: variant" for name in [*field_names, _SENTINEL_FIELD]
    )
    return _parse_strict(
        message,
        f"struct<{fields_ddl}>",
        lambda element: element[_SENTINEL_FIELD].cast("string"),
    )


def parse_object_entries(message: Column) -> Column:
    """Parse all top-level fields into a map of variants; null if not a JSON object."""
    return _parse_strict(
        message,
        "map<string, variant>",
        lambda element: element[_SENTINEL_FIELD].cast("string"),
    )


def is_json(message: Column) -> Column:
    """Check whether the message is exactly one JSON value of any type."""
    value = _parse_strict(
        message,
        "string",
        lambda element: get_json_object(element, f"$.{_SENTINEL_FIELD}"),
    )
    return value.isNotNull() | message.cast("string").rlike(
        r"\A[ \t\r\n]*null[ \t\r\n]*\z"
    )


def is_json_object(message: Column) -> Column:
    """Check whether the message is a JSON object, assuming it is valid JSON."""
    return message.cast("string").rlike(r"\A\s*\{")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type.isNotNull(), "number")
    )


def variant_as_type(value: Column, data_type: DataType) -> Column:
    """Cast a variant to string, double or integer, returning null on a type mismatch."""
    if data_type == StringType():
        type_matches = schema_of_variant(value) == "STRING"
    elif data_type == IntegerType():
        type_matches = schema_of_variant(value) == "BIGINT"
    elif data_type == DoubleType():
        type_matches = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    else:
        raise ValueError(f"no JSON field is read as {data_type.simpleString()}")
    return when(type_matches, value.try_cast(data_type.simpleString()))
