"""Operators that split customers into buyers and non-buyers for a given month.

A buyer is any customer with at least one invoice line in the month, including cancellations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.lines import invoice_day
from comeback.functions.months import (
    is_in_month_range,
    month_number,
    month_number_to_text,
    parse_month,
)
from comeback.operators.joins import anti_join_customers, semi_join_customers
from comeback.operators.preparation import drop_anonymous


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs."""
    return drop_anonymous(lines).select("customer_id").distinct()


def buyers(lines: DataFrame, month: str) -> DataFrame:
    """Return the customers with at least one line in ``month``."""
    month_num = parse_month(month)
    return distinct_customers(lines.filter(is_in_month_range(month_num, month_num)))


def non_buyers(lines: DataFrame, month: str) -> DataFrame:
    """Return the customers with no lines in ``month``, including those first seen later.

    Uses a single scan and no join.
    """
    month_num = parse_month(month)
    has_bought = F.max(is_in_month_range(month_num, month_num)).alias("bought")
    customers_df = drop_anonymous(lines).groupBy("customer_id").agg(has_bought)
    return customers_df.filter(~F.col("bought")).select("customer_id")


def lines_before_month(lines: DataFrame, month: str) -> DataFrame:
    """Return the non-anonymous lines dated before ``month``."""
    return drop_anonymous(lines).filter(is_in_month_range(None, parse_month(month) - 1))


def buyer_history(lines: DataFrame, month: str) -> DataFrame:
    """Return the lines before ``month`` for customers who are buyers in that month."""
    return semi_join_customers(lines_before_month(lines, month), buyers(lines, month))


def non_buyer_history(lines: DataFrame, month: str) -> DataFrame:
    """Return the lines before ``month`` for customers with no lines in that month."""
    return anti_join_customers(lines_before_month(lines, month), buyers(lines, month))


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Return the first and last active day and the line count per customer and month.

    Cancellations are included. Undated lines are grouped into a row with a null month and dates.
    """
    by_customer_month = drop_anonymous(lines).groupBy(
        "customer_id", month_number("invoice_date").alias("invoice_month")
    )
    activity_df = by_customer_month.agg(
        F.min(invoice_day()).alias("first_purchase_date"),
        F.max(invoice_day()).alias("last_purchase_date"),
        F.count("*").alias("line_count"),
    )
    return activity_df.withColumn(
        "invoice_month", month_number_to_text("invoice_month")
    )
