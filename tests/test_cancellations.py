"""Tests for matching cancellations to purchases at timestamp, day and month boundaries."""

from datetime import datetime

from comeback.operators.cancellations import match_cancellations
from tests.support import assert_same_rows, make_line, make_lines_df


def test_matches_latest_purchase_at_or_before_cancellation(spark, as_if_large):
    lines_df = make_lines_df(
        spark,
        make_line(1, "2011-01-31 23:00", quantity=None),
        make_line(1, "2011-02-01 12:00", quantity=2),
        make_line(1, "2011-02-01 12:00", quantity=3),
        make_line(1, "2011-02-01 18:00", quantity=7),
        make_line(1, "2011-02-01 08:00", item=None),
        make_line(2, "2011-02-01 08:00"),
        make_line(1, "2011-01-02 00:00", "C before all"),
        make_line(1, "2011-02-01 09:00", "C morning"),
        make_line(1, "2011-02-01 12:00", "C same instant"),
        make_line(1, "2011-02-01 12:00", "C same instant"),
        make_line(1, "2011-02-01 13:00", "C no item", item=None),
        make_line(1, "2011-03-01 00:00", "C next month"),
    )
    matched_df = match_cancellations(lines_df)
    expected = [
        ("C before all", None, None, None, False),
        ("C morning", datetime(2011, 1, 31, 23), 0, 1, False),
        *[("C same instant", datetime(2011, 2, 1, 12), 5, 0, False)] * 2,
        ("C no item", None, None, None, False),
        ("C next month", datetime(2011, 2, 1, 18), 7, 28, True),
    ]
    assert_same_rows(matched_df.select("invoice", *matched_df.columns[-4:]), expected)
