"""The end-to-end pipeline from invoice files to trained classifiers and scores."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.months import parse_month, parse_months
from comeback.models import holdout
from comeback.models.classifiers import (
    BoostedTrees,
    Classifier,
    Learner,
    UnprunedForest,
)
from comeback.models.inspection import compute_feature_contributions
from comeback.operators.features import FEATURES, build_training_set
from comeback.operators.ordering import with_rank
from comeback.operators.splits import TEST_SHARE, split_rows
from comeback.parallel import map_concurrently
from comeback.plans.ingest import load_lines
from comeback.sources.delimited import Dialect
from comeback.sources.schemas import LINE_COLUMNS
from comeback.sources.tables import Table
from comeback.sources.workspace import checkpoint

log = logging.getLogger(__name__)

OUT_OF_TIME = "out_of_time"
SCORES_SCHEMA = (
    "snapshot_month string, customer_id bigint, label int, split string, gbt_probability double, "
    "forest_probability double, gbt_test_auc double, forest_test_error double"
)
RANKING_SCHEMA = (
    "customer_id bigint, total_spend double, total_distinct_month bigint, probability double, "
    "propensity_rank bigint"
)


@dataclass(frozen=True)
class RunSettings:
    """The features, test share and hyperparameters for a run's two classifiers."""

    features: Sequence[str] = FEATURES
    test_share: float = TEST_SHARE
    boosted_trees: int = Learner.trees
    forest_trees: int = Learner.trees
    max_depth: int = Learner.max_depth

    def __post_init__(self):
        if unknown := [name for name in self.features if name not in FEATURES]:
            raise ValueError(
                f"unknown features {unknown}; choose from {', '.join(FEATURES)}"
            )
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, got {self.test_share}"
            )
        self.learners()

    def learners(self) -> tuple[BoostedTrees, UnprunedForest]:
        """Return the gradient-boosted tree and random forest learners for these settings."""
        return (
            BoostedTrees(self.features, self.boosted_trees, self.max_depth),
            UnprunedForest(self.features, self.forest_trees, self.max_depth),
        )


@dataclass(frozen=True)
class PredictionRun(holdout.Evaluation):
    """A run's scores and report, its two classifiers, and their test set metrics."""

    boosted: Classifier
    forest: Classifier
    gbt_test_auc: float | None
    forest_test_error: float | None

    def save(self, run_dir: str) -> None:
        """Save the ``gbt`` and ``forest`` models and the ``scores`` table under ``run_dir``."""
        spark = self.scores.sparkSession
        self.boosted.save(spark, f"{run_dir}/gbt")
        self.forest.save(spark, f"{run_dir}/forest")
        get_scores_table(spark, run_dir).replace(self.scores)


def get_scores_table(spark: SparkSession, run_dir: str) -> Table:
    """Return the scores table of the run saved in ``run_dir``."""
    return Table(spark, f"{run_dir}/scores", SCORES_SCHEMA)


def run_predictions(
    spark: SparkSession,
    input_path: str,
    file_format: str,
    records_path: str,
    training_months: Sequence[str],
    scoring_month: str,
    dialect: Dialect = Dialect(),
    columns: Sequence[str] = LINE_COLUMNS,
    settings: Sequence[RunSettings] = (RunSettings(),),
) -> list[PredictionRun]:
    """Load invoice files, train and evaluate both classifiers, and score a later month.

    Returns one run per entry in ``settings``. The input is loaded and the features are computed
    once for all runs. By default, the classifiers are trained on a random 70% of the rows in
    ``training_months`` and evaluated on the rest. For CSV input, the typed lines and quarantined
    records are written to ``records_path``.
    """
    if parse_month(scoring_month) <= parse_months(training_months)[-1]:
        raise ValueError(
            f"the scoring month {scoring_month} must follow the training months"
        )
    lines = load_lines(spark, input_path, file_format, records_path, dialect, columns)
    rows = checkpoint(
        build_training_set(
            lines.select(*LINE_COLUMNS), [*training_months, scoring_month]
        )
    )
    return map_concurrently(
        spark, partial(_train_and_score, rows, scoring_month), settings
    )


def _train_and_score(
    rows: DataFrame, scoring_month: str, settings: RunSettings
) -> PredictionRun:
    is_scoring_month = F.col("snapshot_month") == scoring_month
    split = F.when(is_scoring_month, OUT_OF_TIME).otherwise(F.col("split"))
    rows = split_rows(rows, settings.test_share).withColumn("split", split)

    fit = partial(holdout.fit_train_side, rows=rows)
    boosted, forest = map_concurrently(rows.sparkSession, fit, settings.learners())
    scored = forest.score(boosted.score(rows, "gbt_probability"), "forest_probability")
    auc = holdout.holdout_auc(scored, "gbt_probability")
    error_rate = holdout.holdout_error_rate(scored, "forest_probability")
    scores = holdout.with_metrics(
        scored, gbt_test_auc=auc, forest_test_error=error_rate
    )
    report = [
        str(settings),
        f"{boosted.summary()}; test AUC {auc}",
        f"{forest.summary()}; test error {error_rate}",
        *holdout.format_preview(scored, forest.features, "forest_probability"),
    ]
    return PredictionRun(
        scores.drop(*FEATURES), report, boosted, forest, auc, error_rate
    )


def train_and_save(
    rows: DataFrame, model_path: str, learner: Learner = BoostedTrees()
) -> Classifier:
    """Train on all of the labelled feature rows and save the classifier with its encodings."""
    classifier = learner.fit(rows)
    classifier.save(rows.sparkSession, model_path)
    log.info("saved %s", classifier.summary())
    return classifier


def get_ranking_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``rank_customers`` writes."""
    return Table(spark, path, RANKING_SCHEMA)


def rank_customers(rows: DataFrame, model_path: str, ranking_path: str) -> DataFrame:
    """Rank one snapshot's customers by a saved model's purchase probability.

    Writes and returns the ranking. Labels are not required, so the snapshot month may be in the
    future. Ties are broken by ``customer_id``.
    """
    table = get_ranking_table(rows.sparkSession, ranking_path)
    scored = Classifier.load(rows.sparkSession, model_path).score(rows)
    scores = scored.select(*table.columns[:-1])
    table.replace(
        with_rank(scores, "propensity_rank", [-F.col("probability"), "customer_id"])
    )
    return table.read()


def explain_customers(rows: DataFrame, model_path: str) -> DataFrame:
    """Compute feature contributions to a saved GBT model's scores for one snapshot's customers."""
    return compute_feature_contributions(
        Classifier.load(rows.sparkSession, model_path), rows
    )
