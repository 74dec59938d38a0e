"""Volume, spend and data quality reports over invoice lines.

There are only a few large groups, so every report relies on partial aggregation before the shuffle.
Distinct counts shuffle by group key and value, never by the group key alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.lines import (
    cancel_flag,
    invoice_day,
    is_cancellation,
    is_domestic,
    line_spend,
    money_sum,
    postage_flag,
    sum_or_zero,
)
from comeback.functions.months import (
    month_number,
    month_number_to_text,
    month_or_unknown,
)
from comeback.operators.preparation import filter_attributable_lines
from comeback.sources.schemas import LINE_COLUMNS


def _month_group_key() -> Column:
    """Return the numeric month key. It is formatted later, once per group instead of per line."""
    return month_number("invoice_date").alias("invoice_month")


def _format_month_column(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "invoice_month", month_or_unknown(month_number_to_text("invoice_month"))
    )


def trading_days(lines: DataFrame) -> DataFrame:
    """Return each trading day's volumes and the number of days since the previous trading day."""
    dated_lines = lines.filter(F.col("invoice_date").isNotNull())
    invoices = dated_lines.groupBy(
        invoice_day().alias("invoice_day"), "invoice", "customer_id"
    ).count()
    daily_totals = invoices.groupBy("invoice_day").agg(
        F.sum("count").alias("line_count"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    previous_day = F.lag("invoice_day").over(Window.orderBy("invoice_day"))
    return daily_totals.withColumn(
        "days_since_previous", F.datediff("invoice_day", previous_day)
    )


def spend_by_flags(lines: DataFrame) -> DataFrame:
    """Aggregate monthly volumes and spend by the cancellation, postage and domestic flags."""
    flags = {
        "cancel_flag": cancel_flag(),
        "postage": postage_flag(),
        "uk": is_domestic().cast("int"),
    }
    # Pre-aggregate by invoice so that the two distinct counts don't each duplicate every line.
    invoices = (
        filter_attributable_lines(lines)
        .withColumns(flags)
        .groupBy(_month_group_key(), *flags, "invoice", "customer_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.sum(line_spend()).alias("spend"),
        )
    )
    report = invoices.groupBy("invoice_month", *flags).agg(
        F.sum("line_count").alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        sum_or_zero("quantity").alias("quantity"),
        money_sum("spend").alias("spend"),
    )
    return _format_month_column(report)


def line_quality(lines: DataFrame) -> DataFrame:
    """Count lines per month that are dropped in preparation, ignored by features or suspicious."""
    quantity = F.col("quantity")
    price = F.col("price")
    occurrences = F.col("count")
    checks = {
        "anonymous_lines": F.col("customer_id").isNull(),
        "no_invoice_lines": F.col("invoice").isNull(),
        "no_item_lines": F.col("stock_code").isNull(),
        "no_spend_lines": quantity.isNull() | price.isNull(),
        "negative_price_lines": price < 0,
        "wrong_sign_lines": F.when(is_cancellation(), quantity > 0).otherwise(
            quantity < 0
        ),
    }
    distinct_lines = lines.groupBy(*LINE_COLUMNS).count()
    report = distinct_lines.groupBy(_month_group_key()).agg(
        F.sum(occurrences).alias("line_count"),
        *[
            sum_or_zero(F.when(failed, occurrences)).alias(name)
            for name, failed in checks.items()
        ],
        F.sum(occurrences - 1).alias("repeated_lines"),
    )
    return _format_month_column(report)


def control_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute monthly totals that detect lost rows, cents, text, empty strings or precision."""
    report = lines.groupBy(*group_cols, _month_group_key()).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum(line_spend()).alias("spend"),
        sum_or_zero(F.length("description")).alias("description_chars"),
        F.count_if(F.col("country") == "").alias("empty_countries"),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    return _format_month_column(report)


def daily_spend(messages: DataFrame) -> DataFrame:
    """Aggregate feed messages into daily purchase and cancellation totals.

    A line is late if it was posted in a later calendar month than its invoice date.
    """
    is_late = month_number("posted_at") > month_number("invoice_date")
    grouped = filter_attributable_lines(messages).groupBy(
        invoice_day().alias("invoice_day"), cancel_flag().alias("cancel_flag")
    )
    return grouped.agg(
        F.count("*").alias("line_count"),
        money_sum(line_spend()).alias("spend"),
        F.count_if(is_late).alias("late_lines"),
        money_sum(F.when(is_late, line_spend())).alias("late_spend"),
    )
