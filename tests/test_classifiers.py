"""Tests for the classifiers and the exact rule tree on small edge-case training sets."""

import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from comeback.functions.months import month_range
from comeback.models import experiments, holdout
from comeback.models.classifiers import BoostedTrees, Classifier, RandomForest
from comeback.models.inspection import compute_feature_contributions
from comeback.models.rule_tree import fit_rule_tree
from comeback.operators.features import FEATURES
from comeback.operators.splits import with_folds
from comeback.plans.prediction import RunSettings
from comeback.queries.models import repurchase_rule_tree
from comeback.sources.literals import create_small_df
from tests.support import assert_same_rows, group_rows_by, expected_snapshot_rows

FEATURE_NAMES = ("visits", "returns", "constant")
SCHEMA = "visits int, returns int, constant int, label int"
BOOSTED = BoostedTrees(FEATURE_NAMES, trees=3, max_depth=2)
FOREST = RandomForest(FEATURE_NAMES, max_depth=3)
parametrize_learners = pytest.mark.parametrize(
    "learner", [BOOSTED, FOREST], ids=["boosted", "forest"]
)


@pytest.fixture
def rows(spark):
    """Return training data where the positive class (more than four visits) is the majority."""
    values = [(i % 20, i % 3, 7, int(i % 20 > 4)) for i in range(300)]
    return create_small_df(spark, values, SCHEMA).coalesce(2)


@parametrize_learners
def test_probability_refers_to_positive_class_when_it_is_the_majority(rows, learner):
    classifier = learner.fit(rows)
    assert all(
        (row.probability > 0.5) == row.label for row in classifier.score(rows).collect()
    )
    assert "led by visits" in classifier.summary()


@parametrize_learners
def test_holdout_rows_do_not_leak_into_single_class_training_set(rows, learner):
    split_df = rows.withColumn(
        "split", F.when(F.col("label") == 1, "test").otherwise("train")
    )
    scored_rows = holdout.train_and_rank(learner, split_df).scores.collect()
    assert {(row.prediction, row.test_auc) for row in scored_rows} == {(0, None)}


def test_metrics_are_null_without_test_rows(rows):
    train_only_df = rows.withColumn("split", F.lit("train"))
    row = holdout.train_and_classify(FOREST, train_only_df).scores.first()
    assert (row.test_accuracy, row.test_error) == (None, None)


@parametrize_learners
def test_fit_rejects_empty_training_set(rows, learner):
    with pytest.raises(ValueError, match="no training rows"):
        learner.fit(rows.filter("visits < 0"))


def test_reloaded_model_gives_same_scores_on_unlabelled_unseen_data(
    spark, rows, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, path)
    FOREST.fit(rows).save(spark, path)
    latest_model = BOOSTED.fit(rows)
    latest_model.save(spark, path)
    unseen_df = create_small_df(
        spark, [(-5, 99, 0, 0), (10**9, -1, 8, 0)], SCHEMA
    ).drop("label")
    scored_rows = Classifier.load(spark, path).score(unseen_df).collect()
    assert scored_rows == latest_model.score(unseen_df).collect()
    assert [row.probability > 0.5 for row in scored_rows] == [False, True]


def test_final_boosting_round_matches_full_model(rows):
    model = BOOSTED.fit(rows)
    final_round_df = experiments.staged_scores(model, rows).filter(
        F.col("round_no") == BOOSTED.trees
    )
    assert_same_rows(final_round_df.drop("round_no"), model.score(rows))


def make_recording_learner():
    """Return a small random forest and a list that records each training set it receives."""
    training_sets = []

    class RecordingForest(RandomForest):
        def prepare(self, rows):
            training_sets.append(rows.collect())
            return super().prepare(rows)

    return RecordingForest(FEATURE_NAMES, trees=1), training_sets


def make_snapshots_df(spark):
    months = month_range("2011-01", "2011-06")
    values = [
        (month, customer_id, 1, 0, 7, 0)
        for month in months
        for customer_id in range(30)
    ]
    return create_small_df(
        spark, values, f"snapshot_month string, customer_id bigint, {SCHEMA}"
    )


def test_backtest_trains_only_on_months_before_scored_month(spark):
    learner, training_sets = make_recording_learner()
    snapshots_df = make_snapshots_df(spark).withColumn(
        "label", F.expr("int(snapshot_month = '2011-04')")
    )
    scored_df = experiments.walk_forward(
        snapshots_df, ["2011-04", "2011-05"], 2, learner
    )
    months = sorted(
        sorted(group_rows_by(train_rows, "snapshot_month"))
        for train_rows in training_sets
    )
    assert months == [["2011-02", "2011-03"], ["2011-03", "2011-04"]]
    has_nonzero_score_df = scored_df.select(
        "snapshot_month", F.col("probability") > 0
    ).distinct()
    assert_same_rows(has_nonzero_score_df, [("2011-04", False), ("2011-05", True)])


def test_tuning_prepares_each_fold_once_and_never_trains_on_validation_fold(spark):
    learner, training_sets = make_recording_learner()
    snapshots_df = (
        with_folds(make_snapshots_df(spark), 3)
        .withColumn("label", F.expr("int(fold = 1)"))
        .drop("fold")
    )
    scored_rows = experiments.tune_depth(
        snapshots_df, [1, 2], 3, learner, concurrency=2
    ).collect()
    assert sorted(
        sorted(group_rows_by(train_rows, "fold")) for train_rows in training_sets
    ) == [[1, 2], [1, 3], [2, 3]]
    assert all((row.probability == 0) == (row.fold == 1) for row in scored_rows)


def test_contributions_sum_to_log_odds_and_reflect_informative_features(rows):
    train_df = rows.withColumn("label", F.expr("int(visits > 4 AND returns = 0)"))
    customers_df = train_df.selectExpr(
        "*", "3 * visits + returns AS customer_id"
    ).distinct()
    contributions = compute_feature_contributions(
        BOOSTED.fit(train_df), customers_df.drop("label")
    ).collect()
    assert len(contributions) == 60 * len(FEATURE_NAMES)
    for customer_rows in group_rows_by(contributions, "customer_id").values():
        customer_rows.sort(key=lambda row: row.reason_rank)
        log_odds = customer_rows[0].base_log_odds + sum(
            row.contribution for row in customer_rows
        )
        assert customer_rows[0].probability == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        )
        assert (
            abs(customer_rows[0].contribution)
            >= abs(customer_rows[1].contribution)
            >= abs(customer_rows[2].contribution)
        )
    by_feature = group_rows_by(contributions, "feature")
    assert sum(row.contribution for row in contributions) == pytest.approx(0, abs=1e-9)
    assert all(row.contribution == 0 for row in by_feature["constant"])
    assert all(
        (row.contribution > 0) == (row.value == 0) for row in by_feature["returns"]
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"features": []},
        {"features": ["shoe_size"]},
        {"features": ["total_spend"] * 2},
        {"test_share": 1},
        {"boosted_trees": 0},
        {"forest_trees": -1},
        {"max_depth": 31},
    ],
    ids=str,
)
def test_invalid_run_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        RunSettings(**settings)


def test_feature_elimination_keeps_informative_features(rows):
    train_df = rows.withColumn("label", F.expr("int(visits > 4 AND returns = 0)"))
    steps = experiments.eliminate_features(
        train_df, train_df, learner=BOOSTED
    ).collect()
    assert [step.feature_count for step in steps] == [3, 2, 1]
    assert [step.features for step in steps if step.is_selected] == [
        ["visits", "returns"]
    ]


def brute_force_tree_rules(rows, features, node_id=1):
    def weighted_gini(subset):
        positives = sum(row.label for row in subset)
        return Fraction(positives * (len(subset) - positives), len(subset))

    def split_rows(feature, threshold):
        return [
            [row for row in rows if (row[feature] > threshold) == is_right]
            for is_right in (0, 1)
        ]

    splits = [
        (
            sum(map(weighted_gini, split_rows(feature, threshold))),
            feature_index,
            threshold,
        )
        for feature_index, feature in enumerate(features if node_id < 8 else [])
        for threshold in sorted({row[feature] for row in rows})[:-1]
    ]
    counts = (len(rows), sum(row.label for row in rows))
    if not splits or min(splits)[0] >= weighted_gini(rows):
        return [(node_id, None, None, *counts)]
    _, feature_index, threshold = min(splits)
    left, right = split_rows(features[feature_index], threshold)
    return [
        (node_id, features[feature_index], float(threshold), *counts),
        *brute_force_tree_rules(left, features, 2 * node_id),
        *brute_force_tree_rules(right, features, 2 * node_id + 1),
    ]


def test_rule_tree_matches_brute_force_on_edge_case_tables(spark, odd_dir, as_if_large):
    expected = brute_force_tree_rules(expected_snapshot_rows(odd_dir), FEATURES)
    assert_same_rows(repurchase_rule_tree(spark, odd_dir), expected)


def _make_tied_rows():
    rng = Random(2)
    base_rows = [
        (*rng.choices(range(-2, 3), k=2), 7, rng.randrange(2)) for _ in range(12)
    ]
    return base_rows + [
        (returns, visits, 7, label) for visits, returns, _, label in base_rows
    ]


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([], id="no rows"),
        pytest.param(
            [(a, b, 7, a ^ b) for a in (0, 1) for b in (0, 1)], id="no split helps"
        ),
        pytest.param(_make_tied_rows(), id="tied splits"),
    ],
)
def test_rule_tree_matches_brute_force_on_degenerate_inputs(spark, values):
    train_df = create_small_df(spark, values, SCHEMA)
    expected = brute_force_tree_rules(train_df.collect(), FEATURE_NAMES)
    assert_same_rows(fit_rule_tree(train_df, features=FEATURE_NAMES), expected)
