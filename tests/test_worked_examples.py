"""Test the standard queries on a 13-line ledger against hand-computed results.

Customers 1 and 2 tie on spend. Customer 1 has no activity in May, and their invoice 2 spans two
months. Customer 2 has only cancellations after their first purchase, customer 3 never purchases,
and customer 4 first appears in August.
"""

from datetime import date, datetime

import pytest

from comeback.operators.features import DELAY_COLUMN
from comeback.queries import baselines, customers, lines, loading, streams, training
from tests.odd_tables import write_table
from tests.support import assert_same_rows, make_line

UK = "United Kingdom"
LEDGER = [
    make_line(1, "2011-04-10", "1", "A", 2, "5.00", UK),
    make_line(1, "2011-04-10", "1", "A", 2, "5.00", UK),
    make_line(1, "2011-04-30 23:59:59", "2", "POST", 1, "4.00"),
    make_line(1, "2011-06-09", "2", "A ", 1, None, ""),
    make_line(1, "2011-07-01", "C1", "A", -1, "5.00", UK),
    make_line(1, None, "7"),
    make_line(2, "2011-04-10", None, None, 4, "6.00", None),
    make_line(2, "2011-05-31", "C2", "B", 1, "2.00"),
    make_line(2, "2011-06-01", "C2", "B", -3, "2.00"),
    make_line(3, "2011-04-30", "C3", "A", -1, "5.00"),
    make_line(4, "2011-08-01", "c4", "A", 1, "-1.00"),
    make_line(4, "2011-08-21", "5", "A", 3, "1.00"),
    make_line(None, "2011-04-10", "6"),
]
FEED = [
    (1, make_line(1, "2012-01-02", quantity=3)),
    (1, make_line(1, "2012-01-02", quantity=3)),
    (2, make_line(1, "2012-01-02", quantity=3)),
    (3, make_line(2, "2011-01-02", "C9", quantity=-2)),
    (4, make_line(2, "2011-12-31 23:59:59", None, price=None)),
    (5, make_line(None, "2012-01-02")),
    (6, make_line(1, None)),
]
PERIODS = [
    ("spring", "2011-04", "2011-06"),
    ("june", "2011-06", "2011-06"),
    ("idle", "2011-09", "9999-12"),
    ("in days", "2011-04-01", "2011-06"),
]


def day(month: int, day_of_month: int) -> date:
    return date(2011, month, day_of_month)


def midnight(month: int, day_of_month: int) -> datetime:
    return datetime(2011, month, day_of_month)


EXPECTED_RESULTS = {
    lines.trading_days: [
        (day(4, 10), 4, 2, 2, None),
        (day(4, 30), 2, 2, 2, 20),
        (day(5, 31), 1, 1, 1, 31),
        (day(6, 1), 1, 1, 1, 1),
        (day(6, 9), 1, 1, 1, 8),
        (day(7, 1), 1, 1, 1, 22),
        (day(8, 1), 1, 1, 1, 31),
        (day(8, 21), 1, 1, 1, 20),
    ],
    lines.monthly_spend_by_flags: [
        ("2011-04", "P", "No_postage", 1, 2, 1, 1, 4, 20),
        ("2011-04", "P", "No_postage", 0, 1, 1, 0, 4, 24),
        ("2011-04", "P", "Postage", 0, 1, 1, 1, 1, 4),
        ("2011-04", "C", "No_postage", 0, 1, 1, 1, -1, -5),
        ("2011-05", "C", "No_postage", 0, 1, 1, 1, 1, 2),
        ("2011-06", "P", "No_postage", 0, 1, 1, 1, 1, 0),
        ("2011-06", "C", "No_postage", 0, 1, 1, 1, -3, -6),
        ("2011-07", "C", "No_postage", 1, 1, 1, 1, -1, -5),
        ("2011-08", "P", "No_postage", 0, 2, 1, 2, 4, 2),
    ],
    lines.line_quality_report: [
        ("2011-04", 6, 1, 1, 1, 0, 0, 0, 1),
        ("2011-05", 1, 0, 0, 0, 0, 0, 1, 0),
        ("2011-06", 2, 0, 0, 0, 1, 0, 0, 0),
        ("2011-07", 1, 0, 0, 0, 0, 0, 0, 0),
        ("2011-08", 2, 0, 0, 0, 0, 1, 0, 0),
        ("unknown", 1, 0, 0, 0, 0, 0, 0, 0),
    ],
    lines.billing_period_totals: [
        ("spring", 1, 24, 0, 2, 0, day(4, 10), day(6, 9)),
        ("spring", 2, 24, -4, 0, 1, day(4, 10), day(6, 1)),
        ("spring", 3, 0, -5, 0, 1, day(4, 30), day(4, 30)),
        ("june", 1, 0, 0, 1, 0, day(6, 9), day(6, 9)),
        ("june", 2, 0, -6, 0, 1, day(6, 1), day(6, 1)),
    ],
    lines.cancellation_matching: [
        (1, "C1", "A", midnight(7, 1), -1, midnight(4, 10), 4, 82, True),
        (2, "C2", "B", midnight(5, 31), 1, None, None, None, True),
        (2, "C2", "B", midnight(6, 1), -3, None, None, None, True),
        (3, "C3", "A", midnight(4, 30), -1, None, None, None, False),
    ],
    loading.any_format_scan: [
        (file_format, *totals)
        for file_format in ("parquet", "orc", "json")
        for totals in [
            ("2011-04", 6, 3, 44, 18, 0, datetime(2011, 4, 30, 23, 59, 59)),
            ("2011-05", 1, 1, 2, 3, 0, midnight(5, 31)),
            ("2011-06", 2, 2, -6, 6, 1, midnight(6, 9)),
            ("2011-07", 1, 1, -5, 3, 0, midnight(7, 1)),
            ("2011-08", 2, 1, 2, 6, 0, midnight(8, 21)),
            ("unknown", 1, 1, 1, 3, 0, None),
        ]
    ],
    streams.stream_daily_spend: [
        (date(2012, 1, 2), "P", 2, 6, 0, 0),
        (day(1, 2), "C", 1, -2, 1, -2),
        (day(12, 31), "P", 1, 0, 1, 0),
    ],
    customers.customer_month_days: [
        (1, "2011-04", day(4, 10), day(4, 30)),
        (1, "2011-06", day(6, 9), day(6, 9)),
        (1, "2011-07", day(7, 1), day(7, 1)),
        (1, None, None, None),
        (2, "2011-04", day(4, 10), day(4, 10)),
        (2, "2011-05", day(5, 31), day(5, 31)),
        (2, "2011-06", day(6, 1), day(6, 1)),
        (3, "2011-04", day(4, 30), day(4, 30)),
        (4, "2011-08", day(8, 1), day(8, 21)),
    ],
    customers.purchase_features: [
        (1, 24, 6, 3, 2, 2, 3, 20, 2 / 3),
        (2, 24, 4, 0, 0, 1, 1, 0, 0),
        (4, 2, 4, 1, 2, 1, 2, 10, 1 / 3),
    ],
    customers.cancel_features: [
        (1, -5, -1, 1, 1, 1),
        (2, -4, -2, 1, 2, 1),
        (3, -5, -1, 1, 1, 1),
    ],
    customers.buying_delay: [
        (1, [day(4, 10), day(4, 30), day(6, 9)], 3, 20, 2 / 3),
        (2, [day(4, 10)], 1, 0, 0),
        (4, [day(8, 1), day(8, 21)], 2, 10, 1 / 3),
    ],
    customers.buying_gap_histogram: [(20, 2, 2, 2 / 3), (40, 1, 1, 1)],
    customers.customers_by_spend: [(1, 24, 1), (2, 24, 2), (4, 2, 3)],
    customers.cohort_repurchase: [
        ("2011-04", 0, 2, 2, 1),
        ("2011-04", 1, 1, 2, 0.5),
        ("2011-04", 2, 2, 2, 1),
        ("2011-04", 3, 1, 2, 0.5),
        ("2011-08", 0, 1, 1, 1),
    ],
    customers.buyer_transitions: [
        ("2011-04", 3, 3, 0, 0, 0),
        ("2011-05", 1, 0, 1, 0, 2),
        ("2011-06", 2, 0, 1, 1, 0),
        ("2011-07", 1, 0, 1, 0, 1),
        ("2011-08", 1, 1, 0, 0, 1),
    ],
    training.extended_features: [
        ("2011-05", 1, 21, 1, 2, 4, 2 / 3, 0),
        ("2011-06", 1, 52, 32, 2, 4, 2 / 3, 1),
        ("2011-07", 1, 82, 22, 2, 4, 0.5, 1),
        ("2011-08", 1, 113, 53, 2, 4, 0.5, 0),
        ("2011-09", 1, 144, 84, 2, 4, 0.5, 0),
        ("2011-05", 2, 21, 21, 0, 0, 0, 1),
        ("2011-06", 2, 52, 52, 0, 0, 0, 1),
        ("2011-07", 2, 82, 82, 0, 0, 0, 0),
        ("2011-08", 2, 113, 113, 0, 0, 0, 0),
        ("2011-09", 2, 144, 144, 0, 0, 0, 0),
        ("2011-09", 4, 31, 11, 2, 0, 0, 0),
    ],
    training.snapshot_label_balance: [
        ("2011-05", 1, 0, 3, 1, 1, 1, 0.5),
        ("2011-06", 2, 0, 3, 1, 2, 0, 1),
        ("2011-07", 1, 0, 3, 1, 1, 1, 0.5),
        ("2011-08", 1, 1, 3, 1, 0, 2, 0),
        ("2011-09", 0, 0, 4, 1, 0, 3, 0),
        ("2011-10", 0, 0, 4, 1, 0, 3, 0),
        ("2011-11", 0, 0, 4, 1, 0, 3, 0),
    ],
    baselines.spend_roc_curve: [
        (24, 4, 6, 1, 6 / 7, 0.4, 5 / 11),
        (2, 4, 7, 1, 1, 4 / 11, 4 / 11),
    ],
    baselines.last_month_rule_accuracy: [
        ("2011-05", 1, 1, 0, 0, 0.5, 0.5),
        ("2011-06", 1, 0, 0, 1, 0.5, 0.5),
        ("2011-07", 1, 1, 0, 0, 0.5, 0.5),
        ("2011-08", 0, 1, 1, 0, 0.5, 0.5),
        ("2011-09", 0, 1, 2, 0, 2 / 3, 1 / 3),
        ("2011-10", 0, 0, 3, 0, 1, 0),
        ("2011-11", 0, 0, 3, 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    messages = [
        (message_id, datetime(2012, 1, 5), *fields) for message_id, fields in FEED
    ]
    tables = {
        "invoice_lines": LEDGER,
        "invoice_feed": messages,
        "billing_periods": PERIODS,
    }
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_same_rows(query(spark, worked_dir), EXPECTED_RESULTS[query])


def test_feature_profile(spark, worked_dir):
    profile = {
        row[:2]: row[2:]
        for row in baselines.feature_profile(spark, worked_dir).collect()
    }
    assert len(profile) == 6 * 12
    assert profile["2011-05", DELAY_COLUMN] == (2, 0, 10, 5, 1, 2)
    assert profile["2011-08", "total_spend"] == (2, 24, 24, 24, 0, 1)
    assert profile["2011-09", "total_spend"] == pytest.approx((3, 2, 24, 50 / 3, 0, 2))
    assert profile["2011-11", "total_spend_c"] == (3, -5, 0, -3, 1, 3)


def test_feature_drift(spark, worked_dir):
    drift = {
        row[0]: row[1:] for row in baselines.feature_drift(spark, worked_dir).collect()
    }
    assert len(drift) == 12
    assert drift["total_spend"] == pytest.approx((22, 50 / 3, 1 / 3 - 1 / 11))
    assert drift["total_invoice_c"] == pytest.approx((6 / 11, 2 / 3, 5 / 11 - 1 / 3))
