"""Generators for small test tables with dense edge-case coverage.

All rows are synthetic, including the deliberately malformed CSV text.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from comeback.sources.schemas import EXPORT_COLUMNS, LINE_COLUMNS

_LINE_ARROW_TYPES = (
    *[pa.string()] * 3,
    pa.int32(),
    pa.timestamp("us"),
    pa.decimal128(12, 2),
    pa.int64(),
    pa.string(),
)
_LINE_FIELDS = dict(zip(LINE_COLUMNS, _LINE_ARROW_TYPES))
_ARCHIVE_FIELDS = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
ARROW_SCHEMAS = {
    "invoice_lines": _LINE_FIELDS,
    "invoice_feed": {
        "message_id": pa.int64(),
        "posted_at": pa.timestamp("us"),
        **_LINE_FIELDS,
    },
    "invoice_csv": _ARCHIVE_FIELDS,
    "branch_csv": _ARCHIVE_FIELDS,
    "snapshot_requests": dict.fromkeys(["run_name", "snapshot_month"], pa.string()),
    "billing_periods": dict.fromkeys(
        ["period_name", "begin_month", "end_month"], pa.string()
    ),
}

SKEWED_CUSTOMER_ID = 7
BOUNDARY_TIMESTAMPS = (
    datetime(2011, 4, 30, 23, 59, 59, 999999),
    datetime(2011, 5, 1),
    datetime(2011, 10, 1),
    datetime(2011, 10, 16, 0, 30),
    datetime(2011, 10, 31, 23, 59, 59, 999999),
    datetime(2011, 12, 1),
    datetime(2012, 2, 29, 12),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2040, 1, 31),
)
FILE_NAMES = ("a.csv", "007", "2011-05", "two words+%41=é.csv", "_hidden", "")
MALFORMED_VALUES = (
    "two",
    "1.234",
    " 5",
    "+5",
    "١٢",
    "9" * 19,
    '"open',
    'mid"dle',
    "2011-02-30 10:00:00",
)

REQUESTS = [
    ("summer", "2011-06"),
    ("summer", "2011-06"),
    ("summer", "2011-07"),
    ("Summer/2 = *", "2011-07"),
    ("", "2011-07"),
    ("42", "2013-01"),
    ("edges", "0000-01"),
    ("edges", "9999-12"),
    *[
        ("faulty", text)
        for text in (None, "", "2011-13", "2011-6", "2011-06\n", "٢٠١١-06")
    ],
]
PERIODS = [
    ("all", "1900-01", "2099-12"),
    ("spring", "2011-03", "2011-05"),
    ("spring again", "2011-03", "2011-05"),
    ("", "2011-05", "2011-05"),
    ("winter", "2010-11", "2011-04"),
    ("quiet", "2005-01", "2005-12"),
    ("reversed", "2011-05", "2011-03"),
    ("open", "2011-05", None),
    ("days", "2011-05-01", "2011-06-30"),
    ("words", "May", "June"),
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(ARROW_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _random_line(
    rng: Random, start_date: datetime, num_days: int, num_customers: int
) -> tuple:
    def maybe_edge_case(value, *edge_cases):
        return rng.choice((None, *edge_cases)) if rng.random() < 0.12 else value

    customer_id = (
        SKEWED_CUSTOMER_ID
        if rng.random() < 1 / 3
        else int(num_customers ** rng.random())
    )
    timestamp = start_date + timedelta(seconds=rng.randrange(num_days * 86400))
    invoice = f"{rng.choice(['', '', '', 'C'])}{rng.randrange(25)}"
    return (
        maybe_edge_case(invoice, "", "C", "c1", " C1"),
        maybe_edge_case(
            rng.choice(["POST", *"ABCDEFGHIJKL"]), "", "post", "POST ", "C1"
        ),
        maybe_edge_case("mug", "", ' "tall", blue; \\', "two\nlines", "é🌿￿", '""'),
        maybe_edge_case(rng.randint(-3, 12), 0, 50_000, -50_000),
        maybe_edge_case(timestamp, *BOUNDARY_TIMESTAMPS),
        maybe_edge_case(
            Decimal(rng.randrange(1, 40)) / 10,
            Decimal(0),
            Decimal("-0.01"),
            Decimal(99999),
        ),
        maybe_edge_case(customer_id, 0, -1, 2**63 - 1),
        maybe_edge_case(
            "United Kingdom", "", "UK", "United Kingdom ", "Korea, Republic of"
        ),
    )


def _random_archive(rng: Random, separator: str, date_format: str) -> list[tuple]:
    def format_field(value) -> str:
        text = (
            value.strftime(date_format) if isinstance(value, datetime) else str(value)
        )
        text = "" if value is None else text.replace("\n", "\r")
        should_quote = separator in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def generate_record() -> str:
        fields = [
            format_field(value)
            for value in _random_line(rng, datetime(2010, 10, 1), 430, 60)
        ]
        if rng.random() < 0.2:
            fields[rng.randrange(8)] = rng.choice(MALFORMED_VALUES)
        text = separator.join(fields)
        malformed_records = [
            "",
            " ",
            separator.join(EXPORT_COLUMNS),
            text[:20],
            text + separator,
        ]
        return rng.choice(malformed_records) if rng.random() < 0.08 else text

    return [
        (name, line_no, generate_record())
        for name in FILE_NAMES
        for line_no in range(1, 120)
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all six tables, skewed so one customer and one message each make up a third of their table."""
    rng = Random(5)
    lines = [_random_line(rng, datetime(2009, 11, 1), 770, 200) for _ in range(1500)]
    lines += rng.choices(lines, k=100)
    messages = [
        (
            rng.getrandbits(60),
            datetime(2011, 12, 10) + timedelta(hours=6 * index),
            *_random_line(rng, datetime(2011, 2, 1), 420, 260),
        )
        for index in range(300)
    ]
    late_message = next(
        msg for msg in messages if None not in msg and msg[6] < datetime(2011, 8, 1)
    )
    messages += rng.choices(messages, k=40) + [late_message] * 170
    rng.shuffle(messages)
    tables = {
        "invoice_lines": lines,
        "invoice_feed": messages,
        "invoice_csv": _random_archive(rng, ",", "%Y-%m-%d %H:%M:%S"),
        "branch_csv": _random_archive(rng, ";", "%d/%m/%Y %H:%M"),
        "snapshot_requests": REQUESTS,
        "billing_periods": PERIODS,
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
