"""Training, evaluating, comparing and explaining the repurchase classifiers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.months import month_range
from comeback.models import experiments, holdout
from comeback.models.classifiers import BoostedTrees, RandomForest
from comeback.models.inspection import extract_forest_rules, get_feature_importances
from comeback.models.rule_tree import fit_rule_tree
from comeback.operators import metrics
from comeback.operators.features import FEATURES, build_training_set
from comeback.operators.preparation import union_feed_messages
from comeback.operators.snapshots import ROW_KEY
from comeback.operators.splits import split_rows
from comeback.parallel import map_concurrently
from comeback.plans.prediction import (
    PredictionRun,
    RunSettings,
    explain_customers,
    rank_customers,
    run_predictions,
    train_and_save,
)
from comeback.plans.promotion import ModelRegistry
from comeback.queries.inputs import (
    SCORING_MONTH,
    STORE_DIALECT,
    TRAINING_MONTHS,
    VALIDATION_MONTH,
    read_ledger,
    restore_archive_table,
    build_training_and_later_rows,
    build_training_rows,
)
from comeback.sources.files import read_table
from comeback.sources.workspace import checkpoint, new_scratch_path

NEXT_MONTH = "2012-01"
CLOSED_MONTH = "2012-02"
BACKTEST_MONTHS = tuple(month_range("2011-08", "2011-11"))
CANDIDATE_DEPTHS = (3, 5, 7)

# Manually selected feature subset.
FIVE_FEATURES = (
    "total_spend",
    "total_distinct_items",
    "total_buying_days",
    "delay_between_2_buying_act",
    "total_distinct_items_c",
)
CONFIGURED_RUNS = {
    "five": RunSettings(
        FIVE_FEATURES, test_share=0.2, boosted_trees=20, forest_trees=30
    ),
    "stump": RunSettings(
        ("total_distinct_month",),
        test_share=0.5,
        boosted_trees=1,
        forest_trees=1,
        max_depth=1,
    ),
}


def _run_store_predictions(
    spark: SparkSession, data_dir: str, settings: Sequence[RunSettings]
) -> list[PredictionRun]:
    work_dir = new_scratch_path(spark, "prediction")
    input_path = restore_archive_table(spark, data_dir, "invoice_csv", work_dir)
    source_args = (input_path, "csv", f"{work_dir}/records")
    return run_predictions(
        spark,
        *source_args,
        TRAINING_MONTHS,
        SCORING_MONTH,
        STORE_DIALECT,
        settings=settings,
    )


def repurchase_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the store's CSVs and return both classifiers' scores and metrics."""
    (run,) = _run_store_predictions(spark, data_dir, [RunSettings()])
    return run.shown()


def configured_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline twice: with larger models on five features, and with decision stumps."""
    runs = _run_store_predictions(spark, data_dir, list(CONFIGURED_RUNS.values()))
    run_dfs = [
        run.shown().select(F.lit(name).alias("run_name"), "*")
        for name, run in zip(CONFIGURED_RUNS, runs)
    ]
    return reduce(DataFrame.unionByName, run_dfs)


def gbt_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GBT model on 70% of the training rows and evaluate its AUC on the rest."""
    split_df = checkpoint(split_rows(build_training_rows(spark, data_dir)))
    return holdout.train_and_rank(BoostedTrees(), split_df).shown().drop(*FEATURES)


def forest_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 70% of the training rows and evaluate its error on the rest."""
    split_df = checkpoint(split_rows(build_training_rows(spark, data_dir)))
    return holdout.train_and_classify(RandomForest(), split_df).shown().drop(*FEATURES)


def _score_out_of_time_month(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, scoring_df = build_training_and_later_rows(spark, data_dir, SCORING_MONTH)
    return holdout.fit_train_side(BoostedTrees(), split_rows(train_df)).score(
        scoring_df
    )


def gbt_out_of_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score an out-of-time month with the GBT model and evaluate its AUC."""
    scored_df = _score_out_of_time_month(spark, data_dir)
    return holdout.with_prediction_and_auc(scored_df).drop("snapshot_month", *FEATURES)


def gbt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GBT model's calibration curve for the scoring month."""
    return metrics.calibration_curve(
        _score_out_of_time_month(spark, data_dir), "probability"
    )


def gbt_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GBT model's decile lift and cumulative recall for the scoring month."""
    scored_df = _score_out_of_time_month(spark, data_dir).select(
        "customer_id", "label", "probability"
    )
    return metrics.decile_lift(scored_df, "probability")


def next_month_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a GBT model, then rank customers by next month's purchase propensity."""
    train_df, next_month_df = build_training_and_later_rows(spark, data_dir, NEXT_MONTH)
    work_dir = new_scratch_path(spark, "propensity")
    train_and_save(train_df, f"{work_dir}/model")
    return rank_customers(
        next_month_df.drop("label"), f"{work_dir}/model", f"{work_dir}/ranking"
    )


def propensity_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a GBT model, then attribute each customer's next-month score to features."""
    train_df, next_month_df = build_training_and_later_rows(spark, data_dir, NEXT_MONTH)
    model_path = new_scratch_path(spark, "explained-model")
    train_and_save(train_df, model_path)
    return explain_customers(next_month_df.drop("label"), model_path)


def month_end_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at month end, promote the better model, and publish the next month's scores."""
    lines_df = union_feed_messages(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "invoice_feed")
    )
    registry = ModelRegistry(spark, new_scratch_path(spark, "serving"))
    registry.open_with(lines_df, TRAINING_MONTHS)
    return registry.close_month(lines_df, CLOSED_MONTH)


def gbt_five_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GBT models trained on the five-feature subset and on all twelve features."""
    train_df, scoring_df = build_training_and_later_rows(spark, data_dir, SCORING_MONTH)
    feature_sets = {"all": FEATURES, "five": FIVE_FEATURES}
    scored_df = experiments.compare_feature_sets(train_df, scoring_df, feature_sets)
    return scored_df.select("feature_set", "customer_id", "label", "probability", "auc")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, scoring each month with a model trained on the previous five."""
    months = experiments.backtest_snapshots(BACKTEST_MONTHS)
    features_df = checkpoint(build_training_set(read_ledger(spark, data_dir), months))
    return experiments.walk_forward(features_df, BACKTEST_MONTHS).drop(*FEATURES)


def gbt_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate validation log loss after each boosting round to find the best number of trees."""
    train_df, validation_df = build_training_and_later_rows(
        spark, data_dir, VALIDATION_MONTH
    )
    rounds_df = experiments.evaluate_boosting_rounds(
        BoostedTrees().fit(train_df), validation_df
    )
    return rounds_df.select(
        "round_no", "customer_id", "label", "probability", "log_loss", "is_best"
    )


def gbt_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the GBT model's maximum depth using cross-validation grouped by customer."""
    scored_df = experiments.tune_depth(
        checkpoint(build_training_rows(spark, data_dir)), CANDIDATE_DEPTHS
    )
    return scored_df.select(
        "max_depth", *ROW_KEY, "label", "fold", "probability", "cv_auc", "is_best"
    )


def repurchase_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small, exact and deterministic decision tree that identifies repeat buyers."""
    return fit_rule_tree(build_training_rows(spark, data_dir))


def forest_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's decision rules, with row and buyer counts per node."""
    train_df = checkpoint(build_training_rows(spark, data_dir))
    return extract_forest_rules(RandomForest().fit(train_df), train_df)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the GBT and random forest models."""
    train_df = checkpoint(build_training_rows(spark, data_dir))
    estimators = {"gbt": BoostedTrees(), "forest": RandomForest()}
    models = map_concurrently(
        spark, lambda estimator: estimator.fit(train_df), estimators.values()
    )
    return get_feature_importances(spark, dict(zip(estimators, models)))


def backward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the least useful feature until the validation AUC decreases."""
    train_df, validation_df = build_training_and_later_rows(
        spark, data_dir, VALIDATION_MONTH
    )
    return experiments.eliminate_features(train_df, validation_df)
