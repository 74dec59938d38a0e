"""Feature profiling and model-free baseline metrics."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import activity, estimates, metrics, profiling
from comeback.operators.features import FEATURES, labelled_spend, build_training_set
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import (
    MODEL_MONTHS,
    SCORING_MONTH,
    TRAINING_MONTHS,
    MONITORED_MONTHS,
    read_ledger,
    build_training_rows,
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean, zero count and distinct count per snapshot."""
    return profiling.feature_profile(
        build_training_set(read_ledger(spark, data_dir), MODEL_MONTHS)
    )


FEATURE_PROFILE_SQL = f"""
SELECT snapshot_month, feature, count(*) AS row_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, count(*) FILTER (value = 0) AS zero_rows,
       count(DISTINCT value) AS distinct_values
FROM {sql.unpivot_features(sql.labelled_rows(sql.snapshots(MODEL_MONTHS)))} GROUP BY 1, 2"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training months and the scoring month.

    Lifetime totals only grow, so drift indicates when a model needs retraining.
    """
    features_df = build_training_set(read_ledger(spark, data_dir), MODEL_MONTHS)
    return profiling.feature_drift(features_df, SCORING_MONTH)


FEATURE_DRIFT_SQL = f"""
SELECT feature, avg(value) FILTER (NOT later) AS baseline_mean,
       avg(value) FILTER (later) AS month_mean, max(abs(month_share - baseline_share)) AS distance
FROM (
    SELECT *,
           sum(later::INT) OVER so_far / nullif(sum(later::INT) OVER whole, 0) AS month_share,
           sum(1 - later::INT) OVER so_far / nullif(sum(1 - later::INT) OVER whole, 0)
           AS baseline_share
    FROM (SELECT *, snapshot_month = '{SCORING_MONTH}' AS later
          FROM {sql.unpivot_features(sql.labelled_rows(sql.snapshots(MODEL_MONTHS)))})
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value))
GROUP BY 1"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature for buyers and non-buyers."""
    return estimates.approximate_feature_quantiles(build_training_rows(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature."""
    return profiling.feature_auc(build_training_rows(spark, data_dir))


FEATURE_AUC_SQL = f"""
SELECT feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN (
    SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY value)
                           + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM {sql.unpivot_features(sql.labelled_rows())}) USING (feature)
GROUP BY 1"""


def spend_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of past spend, with precision and accuracy per threshold."""
    spend_df = labelled_spend(read_ledger(spark, data_dir), TRAINING_MONTHS)
    return metrics.roc_curve(spend_df, "total_spend")


_TOTAL_SPEND_AGGREGATE = f"{sql.sum_money('spend', 'NOT cancelled')} AS total_spend"

SPEND_ROC_CURVE_SQL = f"""
SELECT total_spend AS threshold, hits AS true_positives, alarms AS false_positives,
       hits / nullif(positives, 0) AS true_positive_rate,
       alarms / nullif(negatives, 0) AS false_positive_rate,
       hits / (hits + alarms) AS precision_value,
       (hits + negatives - alarms) / (positives + negatives) AS accuracy
FROM (
    SELECT DISTINCT total_spend,
           count(*) FILTER (label = 1) OVER (ORDER BY total_spend DESC) AS hits,
           count(*) FILTER (label = 0) OVER (ORDER BY total_spend DESC) AS alarms,
           count(*) FILTER (label = 1) OVER () AS positives,
           count(*) FILTER (label = 0) OVER () AS negatives
    FROM {sql.labelled_rows(aggregates=_TOTAL_SPEND_AGGREGATE)})"""


def spend_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decile lift and cumulative recall per snapshot, ranking customers by past spend."""
    spend_df = labelled_spend(read_ledger(spark, data_dir), MODEL_MONTHS)
    return metrics.decile_lift(spend_df, "total_spend", ["snapshot_month"])


SPEND_DECILE_LIFT_SQL = f"""
SELECT snapshot_month, decile::INT AS decile, count(*) AS customers, sum(label)::BIGINT AS buyers,
       avg(label) / nullif(any_value(all_buyers / all_rows), 0) AS lift,
       max(reached) / nullif(any_value(all_buyers), 0) AS cumulative_recall
FROM (
    SELECT *, count(*) OVER whole AS all_rows, sum(label) OVER whole AS all_buyers,
           sum(label) OVER ranked AS reached,
           10 * (row_number() OVER ranked - 1) // count(*) OVER whole + 1 AS decile
    FROM {sql.labelled_rows(sql.snapshots(MODEL_MONTHS), aggregates=_TOTAL_SPEND_AGGREGATE)}
    WINDOW whole AS (PARTITION BY snapshot_month),
           ranked AS (PARTITION BY snapshot_month ORDER BY total_spend DESC, customer_id))
GROUP BY 1, 2"""


def approx_spend_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of past spend per snapshot without sorting the customers."""
    spend_df = labelled_spend(read_ledger(spark, data_dir), MODEL_MONTHS)
    return estimates.approximate_auc(spend_df, "total_spend", ["snapshot_month"])


def last_month_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the "last month's buyers buy again" baseline."""
    return activity.evaluate_last_month_baseline(
        read_ledger(spark, data_dir), MONITORED_MONTHS
    )


_BOUGHT_LAST_MONTH = """
bool_or(invoice_day >= (snapshot_month || '-01')::DATE - INTERVAL 1 MONTH)::INT AS prediction"""

LAST_MONTH_RULE_SQL = f"""
SELECT snapshot_month,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
       avg((prediction = label)::INT) AS accuracy, avg((prediction <> label)::INT) AS error_rate
FROM {sql.labelled_rows(sql.snapshots(MONITORED_MONTHS), aggregates=_BOUGHT_LAST_MONTH)}
GROUP BY 1"""
