"""Mergeable customer aggregates from which all features are derived.

Lines are aggregated in two passes over a few columns: one by customer and month, the other by
customer and distinct item or invoice. Both aggregate partially before the shuffle, and neither is
keyed by customer alone. This avoids skew even if one wholesaler accounts for a third of the ledger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.lines import (
    is_cancellation,
    is_domestic,
    is_postage,
    line_spend,
)
from comeback.functions.months import month_number
from comeback.operators.preparation import filter_attributable_lines

# Merge function by column name prefix. Columns with any other prefix are summed.
_MERGE_AGGREGATES = {
    "first": "min",
    "last": "max",
    "label": "max",
    "sketch": "hll_union_agg",
}


def merge_aggregate_sql(col_name: str) -> str:
    """Return the SQL aggregate expression that merges a column's partial totals."""
    agg_function = _MERGE_AGGREGATES.get(col_name.partition("_")[0], "sum")
    return f"{agg_function}({col_name})"


def merge_partial_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial totals into one row per key, ignoring nulls."""
    value_cols = [name for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(
        *[F.expr(f"{merge_aggregate_sql(name)} AS {name}") for name in value_cols]
    )


def filter_has_purchases(totals: DataFrame) -> DataFrame:
    """Keep totals that include a purchase. Customers with only cancellations get no features."""
    return totals.filter(F.col("first_day").isNotNull())


def day_bitmask() -> Column:
    """Aggregate one month's lines into a bitmask with bit n set if day n has a line."""
    return F.expr("bit_or(shiftleft(1L, dayofmonth(invoice_date)))")


def monthly_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Total lines per ``customer_id`` and ``month``, in separate purchase and cancellation rows.

    A month's active days fit in one bitmask, and because each day belongs to a single month, the
    day counts are additive across months. Spark prunes the totals that a caller doesn't select.
    ``extra_aggs`` are additional aggregates over the purchases.
    """
    grouped = filter_attributable_lines(lines).groupBy(
        "customer_id",
        month_number("invoice_date").alias("month"),
        is_cancellation().alias("cancelled"),
    )
    totals = grouped.agg(
        F.sum(line_spend()).alias("total_spend"),
        F.sum("quantity").alias("total_quantity"),
        F.lit(1).alias("total_distinct_month"),
        F.bit_count(day_bitmask()).alias("total_buying_days"),
        F.to_date(F.min("invoice_date")).alias("first_day"),
        F.to_date(F.max("invoice_date")).alias("last_day"),
        F.sum(F.when(is_postage(), line_spend())).alias("postage_spend"),
        F.count("*").alias("purchase_lines"),
        F.count_if(is_domestic()).alias("domestic_lines"),
        *extra_aggs,
    )
    purchase_cols = totals.drop("customer_id", "month", "cancelled").columns
    cancellation_cols = ["total_spend", "total_quantity", "total_distinct_month"]
    return totals.selectExpr(
        "customer_id",
        "month",
        *[f"IF(cancelled, NULL, {name}) AS {name}" for name in purchase_cols],
        *[f"IF(cancelled, {name}, NULL) AS {name}_c" for name in cancellation_cols],
    )


def distinct_value_columns(count_names: Sequence[str]) -> dict[str, Column]:
    """Map each distinct count to the string value it counts, null where a line doesn't apply."""
    is_cancelled = is_cancellation()
    is_purchase = ~is_cancelled
    item = F.col("stock_code")
    invoice = F.col("invoice")
    definitions = {
        "total_distinct_items": (is_purchase, item),
        "total_invoice": (is_purchase, invoice),
        "total_distinct_items_c": (is_cancelled, item),
        "total_invoice_c": (is_cancelled, invoice),
    }
    return {name: F.when(*definitions[name]).cast("string") for name in count_names}


def explode_distinct_count_values(
    lines: DataFrame, count_names: Sequence[str]
) -> DataFrame:
    """Explode each line into one row per distinct count that it contributes to.

    Returns ``customer_id``, ``month``, ``kind`` (an index into ``count_names``) and ``value``.
    """
    values = F.posexplode(F.array(*distinct_value_columns(count_names).values())).alias(
        "kind", "value"
    )
    lines_with_month = filter_attributable_lines(lines).withColumn(
        "month", month_number("invoice_date")
    )
    return lines_with_month.select("customer_id", "month", values).filter(
        F.col("value").isNotNull()
    )


def pivot_distinct_counts(
    distinct_values: DataFrame, count_names: Sequence[str], *keys: str
) -> DataFrame:
    """Pivot already deduplicated values into partial totals, with one column per count."""
    return distinct_values.groupBy(*keys).agg(
        *[
            F.expr(f"count_if(kind = {kind}) AS {name}")
            for kind, name in enumerate(count_names)
        ]
    )


def compute_lifetime_totals(
    lines: DataFrame, count_names: Sequence[str] = ()
) -> DataFrame:
    """Compute each customer's totals over all ``lines``, including the named distinct counts."""
    totals = monthly_totals(lines).drop("month")
    if count_names:
        distinct_values = (
            explode_distinct_count_values(lines, count_names).drop("month").distinct()
        )
        distinct_counts = pivot_distinct_counts(
            distinct_values, count_names, "customer_id"
        )
        totals = totals.unionByName(distinct_counts, allowMissingColumns=True)
    return merge_partial_totals(totals, "customer_id")
