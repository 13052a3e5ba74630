"""Small test datasets. All names, addresses and malformed lines are synthetic."""

import json
import random
import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.schemas import ENVELOPE, FEEDS, ORDERS_TOPIC
from orderlake.sources.dataset import TABLE_SCHEMAS
from tests.comparing import utc

NAN, INFINITY = float("nan"), float("inf")
START = utc("2023-02-21 00:00")


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples. The schema may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder, **tables) -> str:
    """Write a dataset as Parquet files, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_parquet_file(folder, rows, schema=ENVELOPE):
    """Write rows to a new Parquet file in `folder`."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), Path(folder, f"{uuid.uuid4()}.parquet")
    )


def message(offset, minute=0, value=None, partition=0, topic=ORDERS_TOPIC, **fields):
    """Build a message log row. Extra keyword arguments become the fields of a JSON payload."""
    value = json.dumps(fields).encode() if fields else value
    return topic, partition, offset, START + timedelta(minutes=minute), 0, None, value


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables from small sets of edge values, so nulls, ties and conflicts are common."""
    rng = random.Random(7)

    def generate_rows(size, *domains):
        rows = [tuple(rng.choice(domain) for domain in domains) for _ in range(size)]
        return rows + rng.sample(rows, size // 5)

    ids = [None, -2, -1, 0, 1, 1, 1, *range(2, 14), 2**40]
    days = [
        None,
        date(2021, 12, 27),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2022, 1, 3),
    ]
    days += [date(2022, 3, 31), date(2022, 10, 31), date(2022, 11, 1), date(2023, 2, 1)]
    statuses = [
        None,
        "",
        " ",
        "CLOSED",
        "CLOSED",
        " closed ",
        "cancelled",
        "HELD, CALL BACK",
        "ß",
    ]
    amounts = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        0.004,
        0.125,
        -0.125,
        2.675,
        19.99,
        1249.5,
    ]
    numbers = [None, 0, -3, 1, 2, 2**31 - 1]
    names = [None, "", "Ada", " ada ", "ADA", "Zoë", "Zoë", "\tAda", "😀", "Ａ"]
    ages = [None, "", " 41 ", "007", "120", "121", "41 yrs", "41\n", "-4", "٤١"]

    changes = [
        (3 * index - 20, START + timedelta(hours=hour), date(2023, 2, day), *change)
        for index, (hour, day, *change) in enumerate(
            generate_rows(
                70,
                range(9),
                [16, 17, 20],
                "IUUUDDd",
                [*ids, 99],
                days,
                ids,
                statuses[:4],
            )
        )
    ]
    messages = _make_edge_case_log(rng)
    errors = [None, "", "é", "z"]
    reports = generate_rows(
        30, [START, utc("2023-02-22")], ["other"], [None, 0], ids, errors
    )
    line_ids = [None, *range(-3, 150)]
    return {
        "order_items": generate_rows(
            300, line_ids, [*ids, 99], ids, numbers, amounts, amounts
        ),
        "retail_orders": generate_rows(30, ids, days, ids[:8], statuses),
        "retail_customers": generate_rows(
            40,
            ids,
            names[:5],
            names[:5],
            ages,
            names,
            names[:4],
            names,
            [None, "01", "1"],
            ids[:4],
        ),
        "retail_products": generate_rows(
            20, ids, numbers, names, names, [*amounts, 3e38, 1e16], names
        ),
        "retail_categories": generate_rows(8, ids, numbers, names),
        "retail_departments": generate_rows(5, ids, names),
        "csv_lines": _make_edge_case_export(rng),
        "order_changes": changes + rng.sample(changes, 10),
        "topic_messages": messages,
        "delivery_reports": reports
        + [(row[3], *row[:3], None) for row in rng.sample(messages, 90)],
        "counter_ticks": [(value, START) for value in range(12)],
        "product_categories": generate_rows(20, ids, ids[:9]),
        "category_departments": generate_rows(8, ids[:9], ids[:9]),
    }


def _make_edge_case_export(rng) -> list[tuple]:
    values_by_type = {
        "bigint": [
            "",
            '""',
            "1",
            "2",
            "3",
            "+4",
            "-1",
            "005",
            '"6"',
            "no12",
            "12.5",
            "9" * 21,
        ],
        "int": ["", "0", "3", "-2", "2147483648", "x"],
        "float": ["", "19.99", "-0.125", "7", "$9.99", '"1,249.00"'],
        "date": ["", "2022-01-01", "2023-02-16 00:00:00.0", "2023-02-30", "03/14/2023"],
        "string": [
            "",
            '""',
            "Ada",
            " closed ",
            '"a, b"',
            '"15\\" wide, flat"',
            "#ü",
            "x" * 9000,
        ],
    }
    lines = [("unknown_feed", "part-0", "1,2,3")]
    for feed, schema in FEEDS.items():
        texts = [
            "",
            "   ",
            ",".join(schema.names),
            schema.names[0],
            "," * (len(schema) - 1),
        ]
        for _ in range(0 if feed == "departments" else 40):
            values = [
                rng.choice(values_by_type[field.dataType.simpleString()])
                for field in schema
            ]
            texts.append(
                ",".join(rng.choice([values] * 5 + [values[:-1], [*values, ""]]))
            )
        if feed != "departments":
            file_names = ["part-0", "part-1", "_a b+c%20=é/.csv", ""]
            lines += [
                (feed, rng.choice(file_names), text) for text in texts + texts[-3:]
            ]
    return [
        (line_id, *line)
        for line_id, line in zip(rng.sample(range(9999), len(lines)), lines)
    ]


def _make_edge_case_log(rng) -> list[tuple]:
    domains = {
        "OrderID": [None, 7, "", "hot", "hot", "hot", *"abcdefghijklmnop"],
        "CustomerID": [None, 1, "ann", "ann", "bo"],
        "Status": [
            None,
            "pending",
            "Pending",
            "Pending",
            "Pending",
            "Shipped",
            "Delivered",
        ],
        "ProductID": [None, "😀", "Ａ", *"uvwxyz"],
        "Category": [None, "Toys", " toys", ["Toys"]],
        "Websites": [None, "Shop"],
        "Price": [None, "9.50", True, 9.5, 12, -0.25],
        "Quantity": [None, "2", 2.0, 2, -1, 3, 2**31],
        "PaymentMethod": [{"kind": "card"}, "Cash"],
        "orderid": ["miscased"],
        "Device": [{"OrderID": "nested", "Status": "Shipped"}],
    }
    payloads = [
        None,
        b"",
        b" ",
        b"ping",
        b"null",
        b"12",
        b'"text"',
        b'[{"OrderID": "a"}]',
        b"{}",
    ]
    payloads += [
        b'{"OrderID": "cut',
        b'{"OrderID": "\xff"}',
        b'{"OrderID": "a"} and more',
    ]
    payloads += [b"{'OrderID': 'a'}", b'{"OrderID": "a"}{"OrderID": "b"}']
    for _ in range(160):
        present_fields = [name for name in domains if rng.random() < 0.9]
        payloads.append(
            json.dumps(
                {name: rng.choice(domains[name]) for name in present_fields}
            ).encode()
        )
    payloads += rng.sample(payloads, 40)
    rng.shuffle(payloads)
    minutes = [0, 0, 30, 60, 61, 91, 122, 359, 360, 400, 2879, 2880, 2910, 2941, 3000]
    messages = [
        message(
            offset,
            rng.choice(minutes),
            payload,
            partition=rng.choice([0, 0, 1, 5]),
            topic=rng.choice([ORDERS_TOPIC] * 9 + ["Ecommerce_Orders"]),
        )
        for offset, payload in enumerate(payloads)
    ]
    return (
        messages
        + rng.sample(messages, 25)
        + [message(2**50, 5, partition=9, OrderID="far")]
    )
