"""Point-in-time customer totals for the start of several months, computed in a single job.

A snapshot's *history* is the lines dated before its month, and its *label* indicates whether the
customer has any line in the month itself. Histories only grow, so once each item and invoice is
counted in the month it was first seen, every total is a running total over the customer's months.
Rows are exploded per snapshot only after the last shuffle, so additional snapshots are cheap.

``snapshot_months`` is always an ascending list of month numbers.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.months import is_in_month_range, format_month, parse_months
from comeback.operators.totals import (
    merge_aggregate_sql,
    pivot_distinct_counts,
    monthly_totals,
    explode_distinct_count_values,
    filter_has_purchases,
)

ROW_KEY = ("snapshot_month", "customer_id")


def snapshot_totals(
    lines: DataFrame, months: Iterable[str], count_names: Sequence[str] = ()
) -> DataFrame:
    """Return history totals and ``label`` per snapshot month and customer with a prior purchase.

    ``count_names`` selects the distinct item and invoice counts to include. If it is empty, the
    ledger is scanned only once.
    """
    snapshot_months = parse_months(months)
    return expand_to_snapshots(
        build_customer_timelines(lines, snapshot_months, count_names), snapshot_months
    )


def build_customer_timelines(
    lines: DataFrame, snapshot_months: Sequence[int], count_names: Sequence[str]
) -> DataFrame:
    """Compute each purchasing customer's running totals at the grain ``snapshot_months`` needs."""
    partial_totals = monthly_totals(
        lines.filter(is_in_month_range(None, snapshot_months[-1]))
    )
    if count_names:
        first_seen = (
            explode_distinct_count_values(
                lines.filter(is_in_month_range(None, snapshot_months[-1] - 1)),
                count_names,
            )
            .groupBy("customer_id", "kind", "value")
            .agg(collapse_early_months(F.min("month"), snapshot_months))
        )
        distinct_counts = pivot_distinct_counts(
            first_seen, count_names, "customer_id", "month"
        )
        partial_totals = partial_totals.unionByName(
            distinct_counts, allowMissingColumns=True
        )
    return filter_has_purchases(accumulate_totals(partial_totals, snapshot_months))


def collapse_early_months(month: Column, snapshot_months: Sequence[int]) -> Column:
    """Collapse all months before the first snapshot into one, since every history includes them."""
    return F.greatest(month, F.lit(snapshot_months[0] - 1)).alias("month")


def accumulate_totals(
    partial_totals: DataFrame, snapshot_months: Sequence[int]
) -> DataFrame:
    """Compute running totals per customer and active ``month``, with the next as ``next_month``.

    ``partial_totals`` may have a few rows per month; only the last one, which holds the complete
    totals, is kept. The size of each window partition is thus bounded by the number of months.
    """
    window_spec = "PARTITION BY customer_id ORDER BY month"
    running_exprs = [
        f"{merge_aggregate_sql(name)} OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name in partial_totals.columns
        if name not in ("customer_id", "month")
    ]
    next_month_expr = (
        f"lead(month, 1, {snapshot_months[-1] + 1}) OVER ({window_spec}) AS next_month"
    )
    totals = partial_totals.selectExpr(
        "customer_id", "month", next_month_expr, *running_exprs
    )
    return totals.filter(f"month < next_month AND next_month >= {snapshot_months[0]}")


def expand_to_snapshots(
    running_totals: DataFrame, snapshot_months: Sequence[int]
) -> DataFrame:
    """Explode running totals to one row per snapshot, adding ``snapshot_month`` and ``label``.

    Totals apply to every snapshot up to and including the customer's next active month. Only the
    snapshot for that month has label 1.
    """
    snapshots_sql = ", ".join(
        f"({month}, '{format_month(month)}')" for month in snapshot_months
    )
    return (
        running_totals.selectExpr(
            "*", f"inline(array({snapshots_sql})) AS (snapshot, snapshot_month)"
        )
        .filter("month < snapshot AND snapshot <= next_month")
        .selectExpr(
            "* EXCEPT (month, next_month, snapshot)",
            "int(snapshot = next_month) AS label",
        )
    )
