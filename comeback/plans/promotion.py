"""The month-end job: retrain, promote the better model and publish the next month's scores."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comeback.functions.months import format_month, months_before, parse_month
from comeback.models.classifiers import BoostedTrees, Classifier, Learner
from comeback.models.holdout import with_metrics
from comeback.operators.features import filter_snapshots, build_training_set
from comeback.operators.metrics import overall_auc
from comeback.operators.snapshots import ROW_KEY
from comeback.plans.prediction import train_and_save
from comeback.sources.literals import create_small_df
from comeback.sources.tables import MonthlyTable
from comeback.sources.workspace import checkpoint

log = logging.getLogger(__name__)

INITIAL_MODEL = "first"
CANDIDATE_SNAPSHOTS = 5
DECISION_SCHEMA = (
    "closed_month string, current_model string, current_auc double, candidate_auc double, "
    "promoted boolean, serving_model string"
)
PUBLISHED_SCHEMA = (
    "snapshot_month string, customer_id bigint, total_spend double, probability double"
)
_PROBABILITY_COLUMNS = ("current_probability", "candidate_probability")


class ModelRegistry:
    """A directory of saved models, promotion ``decisions`` and published monthly ``scores``.

    A candidate is named after its evaluation month. Closing a month saves the candidate, records
    the decision and publishes the scores, in that order. Each step is idempotent, so a repeated or
    interrupted run produces no duplicates.
    """

    def __init__(
        self, spark: SparkSession, root_dir: str, learner: Learner = BoostedTrees()
    ):
        self.spark = spark
        self.folder = root_dir.rstrip("/")
        self.learner = learner
        decisions_path = f"{self.folder}/decisions"
        scores_path = f"{self.folder}/scores"
        self.decisions = MonthlyTable(
            spark, decisions_path, DECISION_SCHEMA, "closed_month"
        )
        self.scores = MonthlyTable(
            spark, scores_path, PUBLISHED_SCHEMA, "snapshot_month"
        )

    def model_path(self, name: str) -> str:
        """Return the path of the named model."""
        return f"{self.folder}/models/{name}"

    def open_with(self, lines: DataFrame, training_months: Sequence[str]) -> None:
        """Train and save the initial serving model if it doesn't exist yet."""
        if not Classifier.is_saved(self.spark, path := self.model_path(INITIAL_MODEL)):
            train_and_save(
                build_training_set(lines, training_months), path, self.learner
            )

    def serving_in(self, month: str) -> str:
        """Return the name of the serving model as of the latest decision before ``month``."""
        prior_months = [closed for closed in self.decisions.months() if closed < month]
        return (
            self._decision(max(prior_months)).serving_model
            if prior_months
            else INITIAL_MODEL
        )

    def close_month(self, lines: DataFrame, month: str) -> DataFrame:
        """Evaluate the serving model against a candidate on the labels for ``month``.

        The candidate is trained on the previous five months and promoted only if its ROC AUC is
        higher. Returns the rows for ``month`` and the next month, with both models' probabilities,
        the decision, and the serving model's ``probability``.
        """
        next_month = format_month(parse_month(month) + 1)
        training_months = months_before(month, CANDIDATE_SNAPSHOTS)
        closed_months = self.decisions.months()
        if month not in closed_months and any(
            closed > month for closed in closed_months
        ):
            raise ValueError(f"{month} can't be closed after {max(closed_months)}")
        current_name = self.serving_in(month)
        current = Classifier.load(self.spark, self.model_path(current_name))

        rows = checkpoint(
            build_training_set(lines, [*training_months, month, next_month])
        )
        if Classifier.is_saved(self.spark, path := self.model_path(month)):
            candidate = Classifier.load(self.spark, path)
        else:
            candidate = train_and_save(
                filter_snapshots(rows, training_months), path, self.learner
            )
        scored = filter_snapshots(rows, [month, next_month])
        scored = candidate.score(
            current.score(scored, _PROBABILITY_COLUMNS[0]), _PROBABILITY_COLUMNS[1]
        )
        label = F.when(F.col("snapshot_month") == month, F.col("label")).alias("label")
        scored = checkpoint(
            scored.select(*ROW_KEY, "total_spend", label, *_PROBABILITY_COLUMNS)
        )

        if month not in closed_months:
            self._decide(filter_snapshots(scored, [month]), month, current_name)
        decision = self._decision(month)
        log.info("month closed: %s", decision.asDict())
        auc_metrics = {
            name: decision[name] for name in ("current_auc", "candidate_auc")
        }
        result = with_metrics(scored, **auc_metrics).withColumn(
            "promoted", F.lit(decision.promoted)
        )
        result = result.withColumn(
            "probability", F.col(_PROBABILITY_COLUMNS[decision.promoted])
        )
        if next_month not in self.scores.months():
            self.scores.replace_months(result, [next_month])
        return result

    def _decide(self, labelled: DataFrame, month: str, current_name: str) -> None:
        current_auc, candidate_auc = (
            overall_auc(labelled, col_name) for col_name in _PROBABILITY_COLUMNS
        )
        promoted = current_auc is not None and candidate_auc > current_auc
        serving_name = month if promoted else current_name
        decision = (
            month,
            current_name,
            current_auc,
            candidate_auc,
            promoted,
            serving_name,
        )
        self.decisions.replace_months(
            create_small_df(self.spark, [decision], DECISION_SCHEMA), [month]
        )

    def _decision(self, month: str) -> Row:
        return self.decisions.read().filter(F.col("closed_month") == month).first()
