"""Month-to-month customer activity, retention and churn.

Every window partitioned by customer runs over rows already aggregated to one per month or day, so
partition size is bounded by the date range, however many invoice lines the customer has.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.lines import is_cancellation
from comeback.functions.months import (
    is_in_month_range,
    format_month,
    month_number,
    month_number_to_text,
    parse_months,
)
from comeback.operators.features import buying_days
from comeback.operators.metrics import confusion_matrix
from comeback.operators.preparation import filter_attributable_lines
from comeback.sources.literals import create_small_df


def active_months(lines_df: DataFrame) -> DataFrame:
    """Return one row per customer and month with an invoice line, with a ``purchased`` flag."""
    grouped = filter_attributable_lines(lines_df).groupBy(
        "customer_id", month_number("invoice_date").alias("month")
    )
    return grouped.agg(F.max(~is_cancellation()).alias("purchased"))


def cohort_repurchase(lines_df: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase cohort that is active, by months since then."""
    month = F.col("month")
    cohort = F.min(F.when(F.col("purchased"), month)).over(
        Window.partitionBy("customer_id")
    )
    counts_df = (
        active_months(lines_df)
        .select(cohort.alias("cohort"), (month - cohort).alias("months_since"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort", "months_since")
        .agg(F.count("*").alias("buyers"))
    )
    # Every member buys in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return counts_df.select(
        month_number_to_text("cohort").alias("cohort_month"),
        "months_since",
        "buyers",
        cohort_size.alias("cohort_size"),
        (F.col("buyers") / cohort_size).alias("repurchase_rate"),
    )


def buyer_transitions(lines_df: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed buyers for each month that has buyers."""
    month, transition = F.col("month"), F.col("move")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    previous_month = F.lag(month).over(customer_window)
    next_month = F.lead(month).over(customer_window)
    entry_status = (
        F.when(previous_month.isNull(), "new")
        .when(previous_month == month - 1, "retained")
        .otherwise("returned")
    )
    exit_status = F.when(~next_month.eqNullSafe(month + 1), "lapsed")
    activity_df = active_months(lines_df).withColumns(
        {"arrival": entry_status, "departure": exit_status}
    )
    transitions_df = activity_df.select(
        F.stack(F.lit(2), "month", "arrival", month + 1, "departure").alias(
            "invoice_month", "move"
        )
    )
    statuses = ("new", "retained", "returned", "lapsed")
    counts_df = transitions_df.groupBy("invoice_month").agg(
        F.count_if(transition != "lapsed").alias("buyers"),
        *[
            F.count_if(transition == status).alias(f"{status}_buyers")
            for status in statuses
        ],
    )
    return counts_df.filter("buyers > 0").withColumn(
        "invoice_month", month_number_to_text("invoice_month")
    )


def purchase_gap_histogram(lines_df: DataFrame) -> DataFrame:
    """Compute the distribution of gaps between customers' consecutive purchase days."""
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    histogram_df = (
        buying_days(lines_df)
        .withColumn("gap_days", F.datediff("day", previous_day))
        .filter(F.col("gap_days").isNotNull())
        .groupBy("gap_days")
        .agg(
            F.count("*").alias("gaps"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    # Unpartitioned windows are safe: one row per gap length, bounded by the ledger's span in days.
    cumulative_gaps = F.sum("gaps").over(Window.orderBy("gap_days"))
    total_gaps = F.sum("gaps").over(Window.partitionBy())
    return histogram_df.withColumn("cumulative_share", cumulative_gaps / total_gaps)


def _customer_snapshot_status(lines_df: DataFrame, months: Sequence[int]) -> DataFrame:
    """Return each customer's status at each snapshot, computed in a single aggregation."""
    required_months = sorted({*months, *(month - 1 for month in months)})
    customers_df = (
        filter_attributable_lines(lines_df)
        .filter(is_in_month_range(None, months[-1]))
        .withColumn("month", month_number("invoice_date"))
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("first_line"),
            F.min(F.when(~is_cancellation(), F.col("month"))).alias("first_purchase"),
            *[
                F.max(F.col("month") == month).alias(f"active_{month}")
                for month in required_months
            ],
        )
    )
    first_line = F.col("first_line")
    first_purchase = F.col("first_purchase")
    status_structs = [
        F.struct(
            F.lit(format_month(month)).alias("snapshot_month"),
            (first_line < month).alias("has_history"),
            (first_purchase.isNotNull() & (first_purchase < month)).alias(
                "has_purchase"
            ),
            F.col(f"active_{month}").alias("buyer"),
            F.col(f"active_{month - 1}").alias("previous_buyer"),
        )
        for month in months
    ]
    return customers_df.select(F.inline(F.array(*status_structs)))


def label_balance(lines_df: DataFrame, months: Iterable[str]) -> DataFrame:
    """Count positive and negative training rows, and excluded customers, for each snapshot."""
    month_numbers = parse_months(months)
    buyer = F.col("buyer")
    has_history = F.col("has_history")
    has_purchase = F.col("has_purchase")
    by_snapshot = _customer_snapshot_status(lines_df, month_numbers).groupBy(
        "snapshot_month"
    )
    counts_df = by_snapshot.agg(
        F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & ~has_history).alias("new_buyers"),
        F.count_if(has_history).alias("history_customers"),
        F.count_if(has_history & ~has_purchase).alias("cancel_only_customers"),
        F.count_if(has_purchase & buyer).alias("positives"),
        F.count_if(has_purchase & ~buyer).alias("negatives"),
    )
    month_rows = [[format_month(month)] for month in month_numbers]
    months_df = create_small_df(
        lines_df.sparkSession, month_rows, "snapshot_month string"
    )
    positive_rate = F.try_divide("positives", F.col("positives") + F.col("negatives"))
    return (
        months_df.join(counts_df, "snapshot_month", "left")
        .fillna(0)
        .withColumn("positive_rate", positive_rate)
    )


def evaluate_last_month_baseline(
    lines_df: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Return a confusion matrix per snapshot for the baseline "last month's buyers buy again"."""
    eligible_df = _customer_snapshot_status(lines_df, parse_months(months)).filter(
        "has_purchase"
    )
    predictions_df = eligible_df.withColumns(
        {
            "label": F.col("buyer").cast("int"),
            "prediction": F.col("previous_buyer").cast("int"),
        }
    )
    return confusion_matrix(predictions_df, "prediction", ["snapshot_month"])
