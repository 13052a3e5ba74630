"""Tests for order JSON encoding and decoding. All messages, including malformed ones, are synthetic."""

import json

from pyspark.sql.functions import col

from orderlake.functions.order_json import (
    decode_orders,
    encode_order,
    message_error_reason,
)
from orderlake.schemas import JSON_FIELD_NAMES, WEB_ORDER
from tests.comparing import assert_rows_equal
from tests.datasets import INFINITY, NAN

ERRORS_BY_PAYLOAD = {
    None: "empty",
    b"": "empty",
    b" ": "not_json",
    b'{"OrderID": "a"': "not_json",
    b'{"OrderID": "a",}': "not_json",
    b'{"OrderID": "a"} x': "not_json",
    b'{"OrderID": "a"}]': "not_json",
    b'{"OrderID": "a"}, {"_seal": 0}': "not_json",
    b'{"OrderID": "a", "Price": NaN}': "not_json",
    b'{"OrderID": "a", "Price": 01}': "not_json",
    b'{"OrderID": "a", "note": "\\q"}': "not_json",
    b'{"OrderID": "a", "note": "\t"}': "not_json",
    b'{"OrderID": "\xc3"}': "not_json",
    b"{'OrderID': 'a'}": "not_json",
    b"null": "not_object",
    b"true": "not_object",
    b'""': "not_object",
    b'[{"OrderID": "a"}]': "not_object",
    b"{}": "no_order_id",
    b'{"OrderID": 1}': "no_order_id",
    b'{"OrderID": null}': "no_order_id",
    b'{"orderid": "a", "in": {"OrderID": "a"}}': "no_order_id",
    b'{"OrderID": ""}': None,
    b'\n {"Order\\u0049D": "a", "_seal": [], "Price": "x"} \r\n': None,
}


def test_message_is_decoded_or_has_error_reason(rows):
    messages_df = rows(
        "msg_value binary", *[(payload,) for payload in ERRORS_BY_PAYLOAD]
    )
    assert_rows_equal(
        messages_df.withColumn("fault", message_error_reason(col("msg_value"))),
        ERRORS_BY_PAYLOAD.items(),
    )
    valid_rows = [
        (payload,) for payload, error in ERRORS_BY_PAYLOAD.items() if error is None
    ]
    assert_rows_equal(decode_orders(messages_df).select("msg_value"), valid_rows)


def test_fields_with_mismatched_types_decode_as_null(rows):
    expected_by_literal = {
        "3": (None, 3.0, 3),
        "-2147483648": (None, -2147483648.0, -2147483648),
        "2147483648": (None, 2147483648.0, None),
        "3.0": (None, 3.0, None),
        "1e2": (None, 100.0, None),
        '"3"': ("3", None, None),
        "true": (None, None, None),
        "[3]": (None, None, None),
        '{"a": "b"}': (None, None, None),
    }
    template = '{{"OrderID": "a", "Brand": {0}, "Price": {0}, "Quantity": {0}}}'
    messages_df = rows(
        "sent string, msg_value binary",
        *[
            (literal, template.format(literal).encode())
            for literal in expected_by_literal
        ],
    )
    decoded_df = decode_orders(messages_df).select("sent", "brand", "price", "quantity")
    assert_rows_equal(
        decoded_df,
        [(literal, *expected) for literal, expected in expected_by_literal.items()],
    )


def test_json_round_trip_is_lossless(rows):
    def make_order(text, price):
        return ("id", *[text] * 8, price, -7, text, text, None)

    texts = ["", " a ", 'line\nbreak\t"quoted" \\ \x00', "é😀", "null", "x" * 70_000]
    prices = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 123456789.12345679, None, 0.0]
    orders = [make_order(text, price) for text, price in zip(texts, prices)]
    encoded_df = rows(WEB_ORDER, *orders).select(encode_order().cast("binary"))
    assert [
        tuple(row) for row in decode_orders(encoded_df).drop("msg_value").collect()
    ] == orders
    payload_fields = [
        list(json.loads(row.msg_value).items()) for row in encoded_df.collect()
    ]
    assert payload_fields == [
        list(zip(JSON_FIELD_NAMES.values(), values)) for values in orders
    ]


def test_non_finite_price_is_encoded_as_null(rows):
    orders = [
        (*["a"] * 9, price, 1, *["a"] * 3) for price in (NAN, INFINITY, -INFINITY)
    ]
    encoded_rows = rows(WEB_ORDER, *orders).select(encode_order()).collect()
    assert [json.loads(row.msg_value)["Price"] for row in encoded_rows] == [None] * 3
