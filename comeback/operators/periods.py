"""Customer totals for a table of named, possibly overlapping month ranges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.lines import is_cancellation, line_spend, money_sum, sum_or_zero
from comeback.functions.months import (
    is_in_month_range,
    is_month,
    month_number_from_text,
    month_number,
)
from comeback.operators.joins import join_on_low_cardinality_key
from comeback.operators.preparation import filter_attributable_lines
from comeback.operators.totals import merge_partial_totals


def _invalid_reason() -> Column:
    return (
        F.when(~is_month("begin_month"), "begin_month is not written yyyy-MM")
        .when(~is_month("end_month"), "end_month is not written yyyy-MM")
        .when(
            F.col("begin_month") > F.col("end_month"), "begin_month is after end_month"
        )
    )


def invalid_periods(periods_df: DataFrame) -> DataFrame:
    """Return the invalid periods that ``period_totals`` excludes, each with a ``reason``."""
    return periods_df.withColumn("reason", _invalid_reason()).filter(
        F.col("reason").isNotNull()
    )


def _valid_periods(periods_df: DataFrame) -> DataFrame:
    begin = month_number_from_text("begin_month")
    end = month_number_from_text("end_month")
    valid_df = periods_df.filter(_invalid_reason().isNull())
    return valid_df.select("period_name", begin.alias("begin"), end.alias("end"))


def _explode_period_months(periods_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode each period into one row per month that has lines. This turns a range join into an
    equi-join, and a period ending far in the future costs no more than one spanning the ledger.
    """
    # Safe to collect: the result is bounded by the number of calendar months.
    (active_months,) = lines.agg(F.collect_set(month_number("invoice_date"))).first()
    months_array = F.expr(
        f"CAST(array({', '.join(map(str, active_months))}) AS array<int>)"
    )
    months_in_period = F.filter(
        months_array, lambda month: month.between(F.col("begin"), F.col("end"))
    )
    return periods_df.select(
        "period_name", "begin", F.explode(months_in_period).alias("month")
    )


def _monthly_invoices(lines: DataFrame) -> DataFrame:
    """Compute monthly customer totals, split by the month each invoice previously appeared in."""
    invoice_key = ["customer_id", "cancelled", "invoice"]
    invoices_df = (
        filter_attributable_lines(lines)
        .withColumns(
            {"cancelled": is_cancellation(), "month": month_number("invoice_date")}
        )
        .groupBy(*invoice_key, "month")
        .agg(
            F.sum(line_spend()).alias("spend"),
            F.col("invoice").isNotNull().cast("int").alias("invoices"),
            F.to_date(F.min("invoice_date")).alias("first_day"),
            F.to_date(F.max("invoice_date")).alias("last_day"),
        )
    )
    last_seen = F.lag("month").over(Window.partitionBy(*invoice_key).orderBy("month"))
    lagged_df = invoices_df.withColumn("last_seen", last_seen).drop("invoice")
    return merge_partial_totals(
        lagged_df, "customer_id", "cancelled", "month", "last_seen"
    )


def period_totals(lines: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Compute spend, invoice counts and first and last day per valid period and customer.

    Lines are pre-aggregated by month before the join to periods. An invoice that spans months is
    counted once, in its first month within the period: the one where ``last_seen`` is null or
    precedes the period.
    """
    cancelled = F.col("cancelled")
    last_seen = F.col("last_seen")
    new_invoices = F.when(
        last_seen.isNull() | (last_seen < F.col("begin")), F.col("invoices")
    )
    valid_df = _valid_periods(periods_df)
    in_range_df = lines.filter(
        is_in_month_range(*valid_df.agg(F.min("begin"), F.max("end")).first())
    )
    period_months_df = _explode_period_months(valid_df, in_range_df)
    # Repartition by customer before the join to avoid shuffling a copy per overlapping period.
    joined_df = join_on_low_cardinality_key(
        _monthly_invoices(in_range_df).repartition("customer_id"),
        period_months_df,
        "month",
    )
    return joined_df.groupBy("period_name", "customer_id").agg(
        money_sum(F.when(~cancelled, F.col("spend"))).alias("purchase_spend"),
        money_sum(F.when(cancelled, F.col("spend"))).alias("cancel_spend"),
        sum_or_zero(F.when(~cancelled, new_invoices)).alias("purchase_invoices"),
        sum_or_zero(F.when(cancelled, new_invoices)).alias("cancel_invoices"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
