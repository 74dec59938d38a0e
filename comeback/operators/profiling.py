"""Exact per-feature summary statistics, drift and univariate predictive power."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.lines import sum_or_zero
from comeback.operators.features import FEATURES, unpivot_features
from comeback.operators.metrics import cumulative_label_counts, roc_auc
from comeback.sources.literals import create_small_df


def feature_profile(rows: DataFrame) -> DataFrame:
    """Compute the min, max, mean, and row, zero and distinct counts per snapshot and feature."""
    value, count = F.col("value"), F.col("count")
    long_df = unpivot_features(rows, ["snapshot_month"])
    value_counts_df = long_df.groupBy("snapshot_month", "feature", "value").count()
    return value_counts_df.groupBy("snapshot_month", "feature").agg(
        F.sum(count).alias("row_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * count) / F.sum(count)).alias("mean_value"),
        sum_or_zero(F.when(value == 0, count)).alias("zero_rows"),
        F.count("*").alias("distinct_values"),
    )


def feature_drift(rows: DataFrame, month: str) -> DataFrame:
    """Measure each feature's distribution drift between snapshot ``month`` and all the others.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic: the maximum absolute difference
    between the two empirical CDFs. It is null if either sample is empty.
    """
    labelled_df = rows.withColumn(
        "label", (F.col("snapshot_month") == month).cast("int")
    )
    counts_df = cumulative_label_counts(
        unpivot_features(labelled_df, ["label"]), "value", ["feature"]
    )
    month_cdf = F.try_divide("running_positives", "all_positives")
    baseline_cdf = F.try_divide("running_negatives", "all_negatives")
    mean_aggs = [
        F.try_divide(F.sum(F.col("value") * F.col(count_col)), F.sum(count_col)).alias(
            name
        )
        for name, count_col in (
            ("baseline_mean", "negatives"),
            ("month_mean", "positives"),
        )
    ]
    ks_statistic = F.max(F.abs(month_cdf - baseline_cdf)).alias("distance")
    return counts_df.groupBy("feature").agg(*mean_aggs, ks_statistic)


def feature_auc(rows: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each feature, as a baseline for trained models."""
    auc_df = roc_auc(unpivot_features(rows, ["label"]), "value", ["feature"])
    features_df = create_small_df(
        rows.sparkSession, [[name] for name in FEATURES], "feature string"
    )
    return features_df.join(auc_df, "feature", "left").fillna(
        0, ["positives", "negatives"]
    )
