"""Building blocks of the DuckDB statements that say what the plans return."""

from collections.abc import Sequence

from orderlake.schemas import FEEDS, JSON_FIELD_NAMES, WEB_ORDER

ORDER_COLUMNS = "orders_id, orders_date, order_customer_id, order_status"

# How the text of a CSV field becomes each declared type.
_CSV_CASTS = {
    "bigint": "try_cast(regexp_extract({0}, '^[+-]?[0-9]+$') AS BIGINT)",
    "int": "try_cast(regexp_extract({0}, '^[+-]?[0-9]+$') AS INTEGER)",
    "float": "try_cast(regexp_extract({0}, '^[+-]?[0-9.]+$') AS FLOAT)",
    "date": r"try_cast(regexp_extract({0}, '^(\d\d\d\d-\d\d-\d\d)([ T].*)?$', 1) AS DATE)",
    "string": "nullif({0}, '')",
}

# The JSON types that count as each declared type, and its name in SQL.
_JSON_TYPES = {
    "string": ("'VARCHAR'", "VARCHAR"),
    "int": ("'BIGINT', 'UBIGINT'", "INTEGER"),
    "double": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
}


def feed_lines_subquery(feed: str) -> str:
    """A subquery of a feed's non-blank lines, with their `fields` and typed columns."""
    typed = ", ".join(
        f"{_CSV_CASTS[field.dataType.simpleString()].format(f'fields[{place}]')} AS {field.name}"
        for place, field in enumerate(FEEDS[feed], start=1)
    )
    return rf"""(
    SELECT *, {typed} FROM (
        SELECT *, [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '\"', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS fields
        FROM csv_lines WHERE source_table = '{feed}' AND trim(line_text, ' ') <> ''))"""


def feed_rows_query(feed: str) -> str:
    """A statement for the rows that loading a feed gives."""
    return f"SELECT {', '.join(FEEDS[feed].names)} FROM {feed_lines_subquery(feed)}"


def latest_feed_rows(feed: str) -> str:
    """A subquery of the last line of each non-null id in a feed."""
    id_column = FEEDS[feed].names[0]
    return f"""({feed_rows_query(feed)} WHERE {id_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY line_id DESC) = 1)"""


def max_row_per_id(table: str, columns: Sequence[str]) -> str:
    """A subquery of the greatest row of each non-null id, which is the first of `columns`."""
    id_column, *others = columns
    order = ", ".join(f"{name} DESC NULLS LAST" for name in others)
    return f"""(SELECT * FROM {table} WHERE {id_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY {order}) = 1)"""


def trimmed(column: str) -> str:
    """An expression for text without its padding, null if nothing is left."""
    return f"nullif(trim({column}, ' '), '')"


def trimmed_upper(column: str) -> str:
    """An expression for trimmed text in upper case. DuckDB alone would not expand a sharp s."""
    return f"upper(replace({trimmed(column)}, 'ß', 'ss'))"


def _extract_json_field(column: str) -> str:
    accepted, sql_type = _JSON_TYPES[WEB_ORDER[column].dataType.simpleString()]
    path = f"'$.{JSON_FIELD_NAMES[column]}'"
    return (
        f"CASE WHEN json_type(body, {path}) IN ({accepted}) "
        f"THEN try_cast(json_extract_string(body, {path}) AS {sql_type}) END AS {column}"
    )


ORDERS = max_row_per_id("retail_orders", FEEDS["orders"].names)
CUSTOMERS = max_row_per_id("retail_customers", FEEDS["customers"].names)
PRODUCTS = max_row_per_id("retail_products", FEEDS["products"].names)
LINES = "(SELECT DISTINCT * FROM order_items)"

REVENUE = "coalesce(sum(order_item_subtotal::DOUBLE) FILTER (isfinite(order_item_subtotal)), 0)"
UNITS = "coalesce(sum(order_item_quantity), 0)::BIGINT"

ORDER_TOTALS = f"""(
    SELECT {ORDER_COLUMNS}, count(order_item_order_id) AS line_count,
        count(DISTINCT order_item_product_id) AS product_count,
        {UNITS} AS units, {REVENUE} AS revenue
    FROM {ORDERS} LEFT JOIN {LINES} ON order_item_order_id = orders_id
    GROUP BY ALL)"""

LATEST_CHANGES = """(SELECT * FROM order_changes WHERE orders_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orders_id ORDER BY change_id DESC) = 1)"""

MESSAGES = """(
    SELECT *, CASE WHEN json_valid(text) THEN text END AS body
    FROM (SELECT DISTINCT *, try(decode(msg_value)) AS text
        FROM topic_messages WHERE topic = 'ecommerce_orders'))"""

ORDER_MESSAGES = f"""(
    SELECT * FROM (
        SELECT partition_no, msg_offset, msg_time, msg_value,
            {", ".join(_extract_json_field(column) for column in JSON_FIELD_NAMES)}
        FROM {MESSAGES})
    WHERE order_id IS NOT NULL)"""

IS_LATEST_MESSAGE = """row_number() OVER (
    PARTITION BY order_id ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC) = 1"""
