"""Serialize and deserialize web orders as JSON messages for the orders topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from orderlake.functions import strict_json
from orderlake.functions.money import finite_or_null
from orderlake.operators.rows import with_pushdown_barrier
from orderlake.schemas import JSON_FIELD_NAMES, WEB_ORDER

_JSON_FIELDS_COLUMN = "_json_fields"


def encode_order(**extra_fields: Column) -> Column:
    """Serialize the order as a JSON object aliased `msg_value`, with `extra_fields` appended.

    All fields are written: nulls and non-finite prices, which JSON cannot represent, become null.
    """
    fields = {name: col(column) for column, name in JSON_FIELD_NAMES.items()}
    fields |= {JSON_FIELD_NAMES["price"]: finite_or_null("price"), **extra_fields}
    order = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(order, {"ignoreNullFields": "false"}).alias("msg_value")


def decode_orders(
    messages: DataFrame, columns: Sequence[str] = tuple(WEB_ORDER.names)
) -> DataFrame:
    """Parse `order_id` and the requested `columns` from messages, dropping invalid orders.

    A valid order is a JSON object with a string OrderID. Missing or wrongly typed fields become
    null, field names must match exactly, and fields outside the schema are ignored.
    """
    json_names = {column: JSON_FIELD_NAMES[column] for column in ["order_id", *columns]}
    fields = strict_json.parse_object_fields(col("msg_value"), json_names.values())
    decoded_df = with_pushdown_barrier(
        messages, _JSON_FIELDS_COLUMN, fields
    ).withColumns(
        {
            column: strict_json.variant_as_type(
                col(_JSON_FIELDS_COLUMN)[name], WEB_ORDER[column].dataType
            )
            for column, name in json_names.items()
        }
    )
    return decoded_df.drop(_JSON_FIELDS_COLUMN).filter(col("order_id").isNotNull())


def order_value() -> Column:
    """Return price times quantity for a decoded order, or null if either is null."""
    return col("price") * col("quantity")


def message_error_reason(message: Column) -> Column:
    """Return the error reason (empty, not_json, not_object or no_order_id), or null if valid."""
    field_name = JSON_FIELD_NAMES["order_id"]
    order_id = strict_json.parse_object_fields(message, [field_name])[field_name]
    return (
        when(coalesce(length(message), lit(0)) == 0, "empty")
        .when(schema_of_variant(order_id) == "STRING", None)
        .when(~strict_json.is_json(message), "not_json")
        .when(~strict_json.is_json_object(message), "not_object")
        .otherwise("no_order_id")
    )
