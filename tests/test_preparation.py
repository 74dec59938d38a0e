"""Tests for month helpers and row-level preparation of invoice lines."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from comeback.functions.months import (
    month_range,
    months_before,
    parse_month,
    parse_months,
)
from comeback.operators.preparation import (
    filter_billing_period,
    prepare_lines,
    rename_and_move_to_end,
)
from tests.support import make_line, make_lines_df


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "2011-5",
        "2011-13",
        "2011-00",
        "2011-05-01",
        " 2011-05",
        "2011-05\n",
        201105,
    ],
)
def test_parse_month_rejects_invalid_format(text):
    with pytest.raises(ValueError, match="yyyy-MM"):
        parse_month(text)


@pytest.mark.parametrize("months", [[], "2011-05", ["2011-05", "June"]])
def test_parse_months_rejects_invalid_lists(months):
    with pytest.raises(ValueError):
        parse_months(months)


def test_month_arithmetic_crosses_years():
    assert month_range("2010-11", "2011-01") == ["2010-11", "2010-12", "2011-01"]
    assert months_before("2011-02", 3) == ["2010-11", "2010-12", "2011-01"]


def test_flags_require_exact_string_match(spark):
    near_misses = [
        ("c1", "post", "UK"),
        (" C1", "POST ", "United Kingdom "),
        ("", "", ""),
    ]
    cases = [("C1", "POST", "United Kingdom"), *near_misses, (None, None, None)]
    lines = [
        make_line(1, "2011-01-01", invoice, stock_code, country=country)
        for invoice, stock_code, country in cases
    ]
    flags_df = prepare_lines(make_lines_df(spark, *lines)).select(
        "cancel_flag", "postage", "uk"
    )
    assert flags_df.collect() == [("C", "Postage", 1)] + [("P", "No_postage", 0)] * 4


def test_drops_null_customer_ids_and_keeps_other_nulls(spark):
    lines = make_lines_df(
        spark, make_line(None, "2011-01-01"), make_line(1, None, price=None)
    )
    prepared_df = prepare_lines(lines).select(
        "customer_id", "invoice_month", "invoice_day", "spend"
    )
    assert prepared_df.collect() == [(1, None, None, None)]


def test_derived_dates_ignore_time_zone(spark):
    lines = make_lines_df(
        spark,
        make_line(1, "2011-10-16 00:30"),
        make_line(1, "2011-10-31 23:59:59.999999"),
    )
    assert prepare_lines(lines).select("invoice_month", "invoice_day").collect() == [
        ("2011-10", date(2011, 10, 16)),
        ("2011-10", date(2011, 10, 31)),
    ]


def test_supports_custom_customer_column_and_extra_columns(spark):
    lines = make_lines_df(spark, make_line(5, "2011-01-01")).withColumn(
        "till.no", F.lit(3)
    )
    lines = lines.withColumnRenamed("customer_id", "Customer ID")
    prepared_df = prepare_lines(lines, "Customer ID", home_country="France")
    assert prepared_df.columns[6:9] == ["country", "till.no", "customer_id"]
    row = prepared_df.first()
    assert (row["till.no"], row.customer_id, row.uk) == (3, 5, 1)


def test_rename_rejects_missing_source_or_existing_target_column(spark):
    lines = make_lines_df(spark)
    with pytest.raises(ValueError, match="no column 'Customer Id'"):
        prepare_lines(lines, "Customer Id")
    with pytest.raises(ValueError, match="exists already"):
        rename_and_move_to_end(lines, "invoice", "customer_id")


def test_billing_period_includes_full_start_and_end_months(spark):
    timestamps = [
        "2010-11-30 23:59:59.999999",
        "2010-12-01",
        "2011-01-31 23:59:59.999999",
        "2011-02-01",
    ]
    lines = make_lines_df(
        spark,
        *[
            make_line(customer_id, ts)
            for customer_id, ts in enumerate([*timestamps, None])
        ]
    )
    filtered_df = filter_billing_period(lines, "2010-12", "2011-01")
    assert [row.customer_id for row in filtered_df.collect()] == [1, 2]
    with pytest.raises(ValueError, match="yyyy-MM"):
        filter_billing_period(lines, "2010-12-01", "2011-01-31")
