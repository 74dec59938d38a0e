"""Snapshot totals over a sliding lookback window of months.

An item can leave the window and re-enter it, so running totals don't apply. Instead, each snapshot
is assigned one bit of a bitmask. Lines are pre-aggregated into partial totals tagged with the bits
of the windows they fall in, and only those few rows per customer are replicated per snapshot.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.months import is_in_month_range, format_month, parse_months
from comeback.operators.snapshots import ROW_KEY
from comeback.operators.totals import (
    merge_partial_totals,
    pivot_distinct_counts,
    monthly_totals,
    explode_distinct_count_values,
    filter_has_purchases,
)

SNAPSHOTS_PER_PASS = 63


def lookback_totals(
    lines: DataFrame,
    months: Iterable[str],
    distinct_counts: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Like ``snapshot_totals``, but limited to the ``lookback`` months before each snapshot."""
    if lookback < 1:
        raise ValueError(f"a lookback must be at least one month, got {lookback}")
    snapshots = parse_months(months)
    pass_dfs = [
        _compute_lookback_pass(
            lines,
            snapshots[start : start + SNAPSHOTS_PER_PASS],
            distinct_counts,
            lookback,
        )
        for start in range(0, len(snapshots), SNAPSHOTS_PER_PASS)
    ]
    return reduce(DataFrame.unionByName, pass_dfs)


def _compute_lookback_pass(
    lines: DataFrame,
    snapshots: Sequence[int],
    distinct_counts: Sequence[str],
    lookback: int,
) -> DataFrame:
    history_bits = _to_bitmask(
        f"month BETWEEN {snapshot - lookback} AND {snapshot - 1}"
        for snapshot in snapshots
    )
    label_bits = _to_bitmask(f"month = {snapshot}" for snapshot in snapshots)
    first_month = snapshots[0] - lookback
    last_month = snapshots[-1]
    monthly_df = monthly_totals(
        lines.filter(is_in_month_range(first_month, last_month))
    )
    monthly_df = monthly_df.withColumns(
        {"history_bits": history_bits, "label_bits": label_bits}
    )
    values_df = (
        explode_distinct_count_values(
            lines.filter(is_in_month_range(first_month, last_month - 1)),
            distinct_counts,
        )
        .groupBy("customer_id", "kind", "value")
        .agg(F.bit_or(history_bits).alias("history_bits"))
    )
    counts_df = pivot_distinct_counts(
        values_df, distinct_counts, "customer_id", "history_bits"
    )
    partials_df = monthly_df.drop("month").unionByName(
        counts_df, allowMissingColumns=True
    )
    return filter_has_purchases(
        merge_partial_totals(_explode_snapshots(partials_df, snapshots), *ROW_KEY)
    )


def _to_bitmask(predicates: Iterable[str]) -> Column:
    """Build a bitmask whose n-th bit is set when the n-th SQL predicate is true."""
    return F.expr(
        " | ".join(
            f"IF({predicate}, {1 << bit}L, 0L)"
            for bit, predicate in enumerate(predicates)
        )
    )


def _explode_snapshots(partials_df: DataFrame, snapshots: Sequence[int]) -> DataFrame:
    """Explode each partial total into one row per snapshot set in its bitmasks.

    Totals are null outside the snapshot's lookback window. Rows are exploded after repartitioning
    by customer, so the subsequent aggregation needs no extra shuffle.
    """
    total_cols = partials_df.drop("customer_id", "history_bits", "label_bits").columns
    snapshot_months = F.lit([format_month(snapshot) for snapshot in snapshots])
    return (
        partials_df.repartition("customer_id")
        .select("*", F.posexplode(snapshot_months).alias("bit", "snapshot_month"))
        .filter("getbit(history_bits, bit) = 1 OR getbit(label_bits, bit) = 1")
        .selectExpr(
            *ROW_KEY,
            *[
                f"IF(getbit(history_bits, bit) = 1, {name}, NULL) AS {name}"
                for name in total_cols
            ],
            "coalesce(getbit(label_bits, bit), 0) AS label",
        )
    )
