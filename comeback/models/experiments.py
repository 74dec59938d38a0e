"""Experiments that train several models. All expect checkpointed or materialized feature rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.months import months_before
from comeback.models.classifiers import BoostedTrees, Classifier, Learner, RandomForest
from comeback.operators.features import filter_snapshots
from comeback.operators.metrics import log_loss, overall_auc, roc_auc
from comeback.operators.splits import with_folds
from comeback.parallel import CONCURRENT_ACTIONS, map_concurrently
from comeback.sources.literals import create_small_df
from comeback.sources.workspace import checkpoint

log = logging.getLogger(__name__)

BACKTEST_SNAPSHOTS = 5
# A ten-tree forest's AUC varies by about 0.002 with the seed alone, so a real drop must be larger.
AUC_TOLERANCE = 0.005
SELECTION_SCHEMA = (
    "step int, feature_count int, features array<string>, validation_auc double, "
    "weakest_feature string, is_selected boolean"
)


def _run_trials(trials: Sequence[tuple[Learner, DataFrame, DataFrame]]) -> DataFrame:
    """Run ``(learner, train_df, eval_df)`` trials concurrently and union the scored rows."""
    if not trials:
        raise ValueError("an experiment needs at least one model to train")

    def run_trial(trial: tuple[Learner, DataFrame, DataFrame]) -> DataFrame:
        learner, train_df, eval_df = trial
        return learner.fit(train_df).score(eval_df)

    scored_dfs = map_concurrently(trials[0][1].sparkSession, run_trial, trials)
    return checkpoint(reduce(DataFrame.unionByName, scored_dfs))


def _compute_auc_by_model(scored_df: DataFrame, model_col: str) -> dict:
    """Return the ROC AUC of each model, keyed by its ``model_col`` value."""
    return {
        row[model_col]: row.auc
        for row in roc_auc(scored_df, "probability", [model_col]).collect()
    }


def _lookup_model_metric(model_col: str, metric_by_model: Mapping) -> Column:
    """Map each row's ``model_col`` value to that model's metric."""
    cases = [
        F.when(F.col(model_col) == name, value)
        for name, value in metric_by_model.items()
    ]
    return F.coalesce(*cases, F.lit(None)).cast("double")


def compare_feature_sets(
    train_df: DataFrame,
    validation_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Score the validation rows once per ``feature_set``, adding ``probability`` and ``auc``."""
    trials = [
        (
            replace(learner, features=features),
            train_df,
            validation_df.withColumn("feature_set", F.lit(name)),
        )
        for name, features in feature_sets.items()
    ]
    scored_df = _run_trials(trials)
    return scored_df.withColumn(
        "auc",
        _lookup_model_metric(
            "feature_set", _compute_auc_by_model(scored_df, "feature_set")
        ),
    )


def backtest_snapshots(
    months: Sequence[str], window: int = BACKTEST_SNAPSHOTS
) -> list[str]:
    """Return the snapshot months that ``walk_forward`` needs in order to predict ``months``."""
    return sorted(
        {
            snapshot
            for month in months
            for snapshot in (*months_before(month, window), month)
        }
    )


def walk_forward(
    rows: DataFrame,
    months: Sequence[str],
    window: int = BACKTEST_SNAPSHOTS,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Score each month with a model trained on the prior ``window`` snapshots; add ``month_auc``."""
    trials = [
        (
            learner,
            filter_snapshots(rows, months_before(month, window)),
            filter_snapshots(rows, [month]),
        )
        for month in sorted(set(months))
    ]
    scored_df = _run_trials(trials)
    auc_by_month = _compute_auc_by_model(scored_df, "snapshot_month")
    return scored_df.withColumn(
        "month_auc", _lookup_model_metric("snapshot_month", auc_by_month)
    )


def tune_depth(
    rows: DataFrame,
    depths: Sequence[int],
    num_folds: int = 3,
    learner: Learner = BoostedTrees(),
    concurrency: int = CONCURRENT_ACTIONS,
) -> DataFrame:
    """Cross-validate tree depths, with folds grouped by customer.

    Returns the rows once per ``max_depth``, with their out-of-fold ``probability``, the depth's
    ``cv_auc``, and ``is_best`` for the highest AUC, the shallowest on ties. Each fold's training
    rows are encoded once for all depths. MLlib caches its own copy for every running fit, so
    ``concurrency`` trades memory for time.
    """
    spark = rows.sparkSession
    folds_df = with_folds(rows, num_folds)
    fold = F.col("fold")
    depths = sorted(set(depths))
    fold_ids = range(1, num_folds + 1)
    if not depths:
        raise ValueError("an experiment needs at least one model to train")
    train_dfs = [folds_df.filter(fold != held_out) for held_out in fold_ids]
    encoded_by_fold = dict(
        zip(fold_ids, map_concurrently(spark, learner.prepare, train_dfs, concurrency))
    )

    def run_trial(trial: tuple[int, int]) -> DataFrame:
        depth, held_out = trial
        classifier = replace(learner, max_depth=depth).grow(encoded_by_fold[held_out])
        validation_df = folds_df.filter(fold == held_out).withColumn(
            "max_depth", F.lit(depth)
        )
        return classifier.score(validation_df)

    # The deepest trees take longest to train, so submit them first.
    scored_dfs = map_concurrently(
        spark, run_trial, product(reversed(depths), fold_ids), concurrency
    )
    scored_df = checkpoint(reduce(DataFrame.unionByName, scored_dfs))
    auc_by_depth = _compute_auc_by_model(scored_df, "max_depth")
    best_depth = max(depths, key=lambda depth: auc_by_depth.get(depth) or 0)
    return scored_df.withColumns(
        {
            "cv_auc": _lookup_model_metric("max_depth", auc_by_depth),
            "is_best": F.col("max_depth") == best_depth,
        }
    )


def staged_scores(boosted_model: Classifier, rows: DataFrame) -> DataFrame:
    """Return the rows once per ``round_no``, with the ``probability`` after that boosting round."""
    ensemble = boosted_model.ensemble
    encoded_df = boosted_model.encode(rows)
    tree_outputs = []
    for tree_index, (tree, weight) in enumerate(
        zip(ensemble.trees, ensemble.treeWeights)
    ):
        tree.setFeaturesCol(ensemble.getFeaturesCol()).setPredictionCol(
            f"_tree_{tree_index}"
        )
        encoded_df = tree.transform(encoded_df)
        tree_outputs.append(F.col(f"_tree_{tree_index}") * weight)
    margins = F.posexplode(F.array(*accumulate(tree_outputs))).alias(
        "_position", "_margin"
    )
    return encoded_df.select(*rows.columns, margins).select(
        *rows.columns,
        (F.col("_position") + 1).alias("round_no"),
        # MLlib's margin is half the log-odds.
        (1 / (1 + F.exp(-2 * F.col("_margin")))).alias("probability"),
    )


def evaluate_boosting_rounds(
    boosted_model: Classifier, validation_df: DataFrame
) -> DataFrame:
    """Return staged scores with each round's ``log_loss``; ``is_best`` marks the first minimum."""
    staged_df = staged_scores(boosted_model, validation_df)
    loss_by_round = dict(log_loss(staged_df, "probability", ["round_no"]).collect())
    best_round = min(sorted(loss_by_round), key=loss_by_round.get, default=None)
    return staged_df.withColumns(
        {
            "log_loss": _lookup_model_metric("round_no", loss_by_round),
            "is_best": F.col("round_no") == best_round,
        }
    )


def eliminate_features(
    train_df: DataFrame,
    validation_df: DataFrame,
    tolerance: float = AUC_TOLERANCE,
    learner: Learner = RandomForest(),
) -> DataFrame:
    """Repeatedly drop the least important feature and retrain until the validation AUC drops.

    Returns one row per model trained. The search stops at the first AUC more than ``tolerance``
    below the best so far, and ``is_selected`` marks the last, smallest feature set before that. The
    models must be trained sequentially, so the default is the random forest, which fits all its
    trees in the same few passes.
    """
    features, steps, best_auc, selected_step = list(learner.features), [], 0.0, 1
    while features:
        classifier = replace(learner, features=tuple(features)).fit(train_df)
        auc = overall_auc(classifier.score(validation_df), "probability")
        weakest = min(reversed(features), key=classifier.importances().get)
        steps.append((len(steps) + 1, len(features), list(features), auc, weakest))
        log.info(
            "%d features: validation AUC %s, weakest is %s", len(features), auc, weakest
        )
        if auc is None or auc < best_auc - tolerance:
            break
        best_auc, selected_step = max(best_auc, auc), len(steps)
        features.remove(weakest)
    results = [(*step, step[0] == selected_step) for step in steps]
    return create_small_df(train_df.sparkSession, results, SELECTION_SCHEMA)
