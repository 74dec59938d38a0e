"""Tests for distributed ranking and evaluation metrics against their reference definitions."""

import math
from random import Random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from comeback.operators import metrics
from comeback.operators.ordering import with_rank
from comeback.sources.literals import create_small_df
from tests.support import (
    assert_same_rows,
    group_rows_by,
    largest_task_share,
    pairwise_auc,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def scores(spark, *rows):
    return create_small_df(spark, rows, "score double, label int")


@pytest.fixture
def scored(spark):
    """Return scored rows for two months of unequal size, with a third of the scores tied."""
    rng = Random(3)
    rows = []
    for customer_id in range(1500):
        score = 0.5 if customer_id % 3 == 0 else round(rng.random(), 3)
        month = "small" if customer_id % 10 == 0 else "large"
        rows.append((month, customer_id, score, int(rng.random() < score)))
    schema = "month string, customer_id bigint, score double, label int"
    return create_small_df(spark, rows, schema)


def test_auc_matches_pairwise_definition(scored):
    auc_by_month = {
        row.month: row.auc
        for row in metrics.roc_auc(scored, "score", ["month"]).collect()
    }
    rows_by_month = group_rows_by(scored.collect(), "month")
    assert auc_by_month == pytest.approx(
        {month: pairwise_auc(rows_by_month[month], "score") for month in rows_by_month}
    )


def test_auc_matches_mllib(scored):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert metrics.overall_auc(scored, "score") == pytest.approx(
        evaluator.evaluate(scored)
    )


@pytest.mark.parametrize(
    ("rows", "auc"),
    [
        ([], None),
        ([(0.1, 1), (0.2, 1)], None),
        ([(0.0, 1), (-0.0, 0)], 0.5),
        ([(0.1, 1), (0.9, 0)], 0.0),
    ],
)
def test_auc_edge_cases(spark, rows, auc):
    assert metrics.overall_auc(scores(spark, *rows), "score") == auc


def test_ranks_are_exact_when_groups_span_partitions(scored):
    ranked_df = with_rank(
        scored, "rank", [-F.col("score"), "customer_id"], ["month"], size="size"
    )
    assert largest_task_share(ranked_df) < 0.3
    for rows in group_rows_by(ranked_df.collect(), "month").values():
        rows.sort(key=lambda row: (-row.score, row.customer_id))
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert {row.size for row in rows} == {len(rows)}


def test_decile_lift_with_fewer_than_ten_customers_and_no_positives(spark):
    rows = spark.range(3).selectExpr("id AS customer_id", "1.0 AS score", "0 AS label")
    expected = [(decile, 1, 0, None, None) for decile in (1, 4, 7)]
    assert_same_rows(metrics.decile_lift(rows, "score"), expected)


def test_calibration_bins_include_scores_of_zero_and_one(spark):
    rows = scores(spark, (0.0, 0), (0.05, 1), (0.1, 0), (0.9, 1), (1.0, 1))
    expected = [(1, 2, 1, 0.025, 0.5), (2, 1, 0, 0.1, 0.0), (10, 2, 2, 0.95, 1.0)]
    assert_same_rows(metrics.calibration_curve(rows, "score"), expected)


def test_log_loss_does_not_clip_probabilities(spark):
    def compute_loss(*rows):
        return metrics.log_loss(scores(spark, *rows), "score").first().log_loss

    assert compute_loss((0.8, 1), (0.4, 0)) == pytest.approx(-math.log(0.8 * 0.6) / 2)
    assert compute_loss((0.8, 1), (1.0, 0)) == math.inf
