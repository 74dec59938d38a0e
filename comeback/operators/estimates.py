"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Every row is read; nothing is sampled. Sketch size is bounded, so a very large group costs no more
to shuffle than a moderate one.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.lines import is_cancellation
from comeback.functions.months import (
    is_in_month_range,
    month_number,
    month_number_to_text,
    parse_months,
)
from comeback.operators.features import FEATURES, DISTINCT_COUNT_FEATURES
from comeback.operators.metrics import label_counts, pair_fraction, concordant_pairs
from comeback.operators.preparation import filter_attributable_lines
from comeback.operators.snapshots import (
    ROW_KEY,
    accumulate_totals,
    expand_to_snapshots,
    collapse_early_months,
)
from comeback.operators.totals import distinct_value_columns

# HyperLogLog precision (log2 of the register count): standard errors of about 1.6% and 0.8%.
CUSTOMER_SKETCH_BITS = 12
MONTH_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
AUC_POINTS = 2_000


def approximate_distinct_features(lines: DataFrame, months: Iterable[str]) -> DataFrame:
    """Return approximate distinct item and invoice counts and the exact label per training row."""
    snapshots = parse_months(months)
    # Hash the values first: sketches ignore empty strings, which are valid values here.
    hash_cols = {
        name: F.when(value_col.isNotNull(), F.xxhash64(value_col))
        for name, value_col in distinct_value_columns(DISTINCT_COUNT_FEATURES).items()
    }
    sketch_aggs = [
        F.hll_sketch_agg(name, CUSTOMER_SKETCH_BITS).alias(f"sketch_{name}")
        for name in hash_cols
    ]
    partials_df = (
        filter_attributable_lines(lines)
        .filter(is_in_month_range(None, snapshots[-1]))
        .withColumns({**hash_cols, "purchased": ~is_cancellation()})
        .groupBy(
            "customer_id",
            collapse_early_months(month_number("invoice_date"), snapshots),
        )
        .agg(F.count_if("purchased").alias("purchase_lines"), *sketch_aggs)
    )
    estimate_cols = [
        F.hll_sketch_estimate(f"sketch_{name}").alias(name) for name in hash_cols
    ]
    purchasers_df = accumulate_totals(partials_df, snapshots).filter(
        "purchase_lines > 0"
    )
    counts_df = purchasers_df.select(
        "customer_id", "month", "next_month", *estimate_cols
    )
    return expand_to_snapshots(counts_df, snapshots).select(
        *ROW_KEY, *DISTINCT_COUNT_FEATURES, "label"
    )


def approximate_monthly_buyers(lines: DataFrame) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct buyers from one sketch per month."""
    by_month = filter_attributable_lines(lines).groupBy(
        month_number("invoice_date").alias("month")
    )
    sketches_df = by_month.agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", MONTH_SKETCH_BITS).alias("sketch"),
    )
    # The unpartitioned windows are safe: there is only one row per calendar month.
    frame_starts = {
        "buyers": 0,
        "trailing_year_buyers": -11,
        "customers_to_date": Window.unboundedPreceding,
    }
    month_window = Window.orderBy("month")
    merged_sketches = {
        name: F.hll_union_agg("sketch").over(month_window.rangeBetween(start, 0))
        for name, start in frame_starts.items()
    }
    return sketches_df.select(
        month_number_to_text("month").alias("invoice_month"),
        "line_count",
        *[
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in merged_sketches.items()
        ],
    )


def approximate_feature_quantiles(
    rows: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles per feature and label. Results are observed values, not interpolated."""
    probabilities = F.lit([percent / 100 for percent in percents])
    quantiles_df = rows.groupBy("label").agg(
        *[
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, RANK_ACCURACY
            ).alias(name)
            for name in FEATURES
        ]
    )
    percentile_map = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    return quantiles_df.unpivot("label", list(FEATURES), "feature", "quantiles").select(
        "label", "feature", F.explode(percentile_map).alias("pct", "feature_value")
    )


def approximate_auc(
    rows: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return exact label counts and ROC AUC within 0.0015 per group, in one pass with no sort.

    Each label's scores are approximated by ``AUC_POINTS`` evenly spaced quantiles. This shifts the
    label's distribution, and therefore the AUC, by at most half a step plus the rank error.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / AUC_POINTS}D' for i in range(AUC_POINTS))})"
    )
    score = F.col(score_col).cast("double")
    quantile_aggs = [
        F.percentile_approx(
            F.when(F.col("label") == label, score), probabilities, RANK_ACCURACY
        )
        for label in (0, 1)
    ]
    summaries_df = rows.groupBy(*group_cols).agg(
        F.struct(*label_counts()).alias("exact"),
        F.array(*quantile_aggs).alias("by_label"),
    )
    points_df = (
        summaries_df.select(
            *group_cols, "exact", F.posexplode("by_label").alias("label", "quantiles")
        )
        .select(*group_cols, "exact", "label", F.explode("quantiles").alias("point"))
        .groupBy(*group_cols, "exact", "point")
        .agg(*label_counts())
    )
    # Each window partition has at most 2 * AUC_POINTS rows.
    point_window = Window.partitionBy(*group_cols).orderBy("point")
    curves_df = points_df.withColumn(
        "running_negatives", F.sum("negatives").over(point_window)
    )
    auc = pair_fraction(concordant_pairs("running_negatives")).alias("auc")
    return (
        curves_df.groupBy(*group_cols, "exact")
        .agg(auc)
        .select(*group_cols, "exact.*", "auc")
    )
