"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest

from comeback.operators import estimates
from comeback.operators.features import FEATURES, DISTINCT_COUNT_FEATURES
from comeback.queries import baselines, customers, training
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import MODEL_MONTHS
from tests.support import (
    index_by_key,
    group_rows_by,
    pairwise_auc,
    run_sql,
    expected_snapshot_rows,
)


def is_near(estimate: int, exact: int, share: float = 0.05, slack: int = 2) -> bool:
    return abs(estimate - exact) <= max(share * exact, slack)


def assert_percentiles_within_tolerance(percentiles, rows):
    rows_by_label = group_rows_by(rows, "label")
    assert len(percentiles) == len(rows_by_label) * len(FEATURES) * len(
        estimates.PERCENTS
    )
    feature_values = {
        (label, name): np.array([row[name] for row in label_rows], float)
        for label, label_rows in rows_by_label.items()
        for name in FEATURES
    }
    for label, feature, pct, value in percentiles:
        values = feature_values[label, feature]
        assert value in values
        assert 100 * np.mean(values < value) <= pct + 0.5
        assert 100 * np.mean(values <= value) >= pct - 0.5


def test_approx_distinct_features_within_tolerance(spark, any_dir):
    estimated = index_by_key(
        training.approx_distinct_features(spark, any_dir).collect()
    )
    exact = index_by_key(expected_snapshot_rows(any_dir))
    assert estimated.keys() == exact.keys()
    assert all(estimated[key].label == exact[key].label for key in exact)
    for name in DISTINCT_COUNT_FEATURES:
        pairs = [(estimated[key][name], exact[key][name]) for key in exact]
        assert np.mean([is_near(*pair) for pair in pairs]) >= 0.99
        assert all(is_near(*pair, share=0.2, slack=4) for pair in pairs)
        assert all((estimate == 0) == (count == 0) for estimate, count in pairs)


def test_approx_monthly_buyers_within_tolerance(spark, any_dir):
    exact = run_sql(
        any_dir,
        f"""
        SELECT counted, count(*) FILTER (age = 0), count(DISTINCT customer_id) FILTER (age = 0),
               count(DISTINCT customer_id) FILTER (age < 12), count(DISTINCT customer_id)
        FROM (
            SELECT *, date_diff('month', invoice_day, (counted || '-01')::DATE) AS age
            FROM (SELECT DISTINCT invoice_month AS counted FROM {sql.dated_lines()})
            JOIN {sql.dated_lines()} ON invoice_month <= counted)
        GROUP BY 1 ORDER BY 1""",
    )
    estimated = sorted(customers.approx_monthly_buyers(spark, any_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert all(map(is_near, actual[2:], expected[2:]))


def test_approx_feature_quantiles_within_tolerance(spark, any_dir):
    percentiles = baselines.approx_feature_quantiles(spark, any_dir).collect()
    assert_percentiles_within_tolerance(percentiles, expected_snapshot_rows(any_dir))


def test_approx_spend_auc_within_tolerance(spark, any_dir):
    rows_by_month = group_rows_by(
        expected_snapshot_rows(any_dir, MODEL_MONTHS), "snapshot_month"
    )
    auc_rows = baselines.approx_spend_auc(spark, any_dir).collect()
    assert sorted(auc_row.snapshot_month for auc_row in auc_rows) == sorted(
        rows_by_month
    )
    for month, positives, negatives, auc in auc_rows:
        labels = [row.label for row in rows_by_month[month]]
        assert (positives, negatives) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(
            pairwise_auc(rows_by_month[month], "total_spend"), abs=0.0015
        )


def test_approximate_auc_with_saturated_and_merged_sketches(spark):
    """Odd IDs are positives, so the n-th positive outranks exactly n negatives."""
    num_pairs = 100_000
    rows = spark.range(0, 2 * num_pairs, numPartitions=16).selectExpr(
        "'both' AS month", "pow(id, 3) AS score", "int(id % 2) AS label"
    )
    single_class_df = spark.range(3).selectExpr("'one'", "double(id)", "1")
    auc_df = estimates.approximate_auc(rows.union(single_class_df), "score", ["month"])
    assert sorted(auc_df.collect()) == [
        (
            "both",
            num_pairs,
            num_pairs,
            pytest.approx((num_pairs + 1) / (2 * num_pairs), abs=0.0015),
        ),
        ("one", 3, 0, None),
    ]
