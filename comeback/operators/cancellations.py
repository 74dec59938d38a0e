"""Match cancellations to the purchases that they reverse.

The as-of join avoids a pairwise range join. Lines are aggregated by timestamp, and the latest
purchase is forward-filled within each day and then across days, so window partitions are bounded
by the calendar, however skewed the ledger is toward one customer and item.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.lines import invoice_day, is_cancellation, sum_or_zero
from comeback.functions.months import month_number
from comeback.operators.activity import active_months
from comeback.operators.preparation import filter_attributable_lines
from comeback.sources.workspace import materialize_as_parquet

_ITEM_KEY = ["customer_id", "stock_code"]
_OUTPUT_COLUMNS = ["customer_id", "invoice", "stock_code", "invoice_date", "quantity"]


def match_cancellations(lines_df: DataFrame) -> DataFrame:
    """Join each cancellation line to the customer's latest purchase of the item at or before it.

    ``purchased_quantity`` sums all purchase lines at the matched timestamp. It, ``purchased_at``
    and ``days_to_cancel`` are null if there is no match, as for a line without a stock code.
    ``sets_label`` is true when a previous purchaser bought nothing in the month, yet counts as a
    buyer in it because of the cancellation.
    """
    lines_df = filter_attributable_lines(lines_df).select(*_OUTPUT_COLUMNS)
    cancellations_df = materialize_as_parquet(
        lines_df.filter(is_cancellation()), "cancellations"
    )
    purchases_df = lines_df.filter(~is_cancellation())
    cancelled_keys_df = materialize_as_parquet(
        cancellations_df.select(*_ITEM_KEY).distinct(), "cancelled-items"
    )
    events_df = purchases_df.join(
        cancelled_keys_df, _ITEM_KEY, "left_semi"
    ).unionByName(cancellations_df)
    matched_df = cancellations_df.join(
        _latest_purchases(events_df), [*_ITEM_KEY, "invoice_date"], "left"
    )
    with_month_df = matched_df.withColumn("month", month_number("invoice_date"))
    return with_month_df.join(
        _cancellation_only_months(lines_df), ["customer_id", "month"], "left"
    ).select(
        *_OUTPUT_COLUMNS,
        "purchase.*",
        F.datediff(invoice_day(), F.to_date("purchase.purchased_at")).alias(
            "days_to_cancel"
        ),
        F.col("sets_label").isNotNull().alias("sets_label"),
    )


def _latest_purchases(events_df: DataFrame) -> DataFrame:
    """Return the latest ``purchase`` as of each cancellation timestamp, per customer and item."""
    is_purchase = ~is_cancellation()
    purchase = F.struct(
        F.col("invoice_date").alias("purchased_at"),
        sum_or_zero(F.when(is_purchase, F.col("quantity"))).alias("purchased_quantity"),
    )
    timestamps_df = events_df.groupBy(
        *_ITEM_KEY, invoice_day().alias("day"), "invoice_date"
    ).agg(
        F.when(F.max(is_purchase), purchase).alias("purchase"),
        F.max(~is_purchase).alias("cancelled"),
    )
    timestamps_df = materialize_as_parquet(timestamps_df, "item-instants")

    prior_days_window = (
        Window.partitionBy(*_ITEM_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = timestamps_df.groupBy(*_ITEM_KEY, "day").agg(
        F.max("purchase").alias("last")
    )
    prior_purchases_df = daily_df.select(
        *_ITEM_KEY, "day", F.max("last").over(prior_days_window).alias("carried")
    )
    same_day_purchase = F.max("purchase").over(
        Window.partitionBy(*_ITEM_KEY, "day").orderBy("invoice_date")
    )
    cancelled_df = (
        timestamps_df.withColumn("today", same_day_purchase)
        .filter("cancelled")
        .join(prior_purchases_df, [*_ITEM_KEY, "day"])
    )
    return cancelled_df.select(
        *_ITEM_KEY, "invoice_date", F.coalesce("today", "carried").alias("purchase")
    )


def _cancellation_only_months(lines_df: DataFrame) -> DataFrame:
    """Return the months in which a customer with an earlier purchase has only cancellations."""
    has_purchased = F.max("purchased").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    months_df = active_months(lines_df).withColumn(
        "sets_label", has_purchased & ~F.col("purchased")
    )
    return months_df.filter("sets_label").drop("purchased")
