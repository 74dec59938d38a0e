"""Holdout evaluation: fit on the train split and compute metrics on the test split."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.models.classifiers import Classifier, Learner, predicted_label
from comeback.operators.encoding import feature_array
from comeback.operators.metrics import confusion_matrix, overall_auc
from comeback.operators.splits import TEST, TRAIN, select_split

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Evaluation:
    """Scored rows and a text report on the models that produced them."""

    scores: DataFrame
    report: list[str]

    def shown(self) -> DataFrame:
        """Print the report to stderr, regardless of the logging level, and return the scores."""
        print(*self.report, sep="\n", file=sys.stderr)
        return self.scores


def with_metrics(rows: DataFrame, **metrics: float | None) -> DataFrame:
    """Add each overall metric as a constant column."""
    return rows.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def fit_train_side(learner: Learner, rows: DataFrame) -> Classifier:
    """Fit the encoders and the ensemble on the train split only."""
    return learner.fit(select_split(rows, TRAIN))


def holdout_auc(
    scored_df: DataFrame, probability_col: str = "probability"
) -> float | None:
    """Return the ROC AUC on the test split."""
    return overall_auc(select_split(scored_df, TEST), probability_col)


def holdout_error_rate(
    scored_df: DataFrame, probability_col: str = "probability"
) -> float | None:
    """Return the misclassification rate on the test split."""
    predictions_df = select_split(scored_df, TEST).withColumn(
        "prediction", predicted_label(probability_col)
    )
    return confusion_matrix(predictions_df, "prediction").first().error_rate


def format_preview(
    scored_df: DataFrame, features: Sequence[str], probability_col: str = "probability"
) -> list[str]:
    """Format a few test rows, one per line, with their predicted label, true label and features."""
    preview_cols = [predicted_label(probability_col), "label", feature_array(features)]
    rows = select_split(scored_df, TEST).select(preview_cols).take(PREVIEW_ROWS)
    return [
        f"predicted {prediction}, label {label}, features {values}"
        for prediction, label, values in rows
    ]


def train_and_rank(learner: Learner, rows: DataFrame) -> Evaluation:
    """Fit on the train split; add ``probability``, ``prediction`` and ``test_auc`` to all rows."""
    classifier = fit_train_side(learner, rows)
    scored_df = classifier.score(rows).withColumn("prediction", predicted_label())
    auc = holdout_auc(scored_df)
    report = [classifier.summary(), f"test AUC {auc}"]
    return Evaluation(with_metrics(scored_df, test_auc=auc), report)


def train_and_classify(learner: Learner, rows: DataFrame) -> Evaluation:
    """Fit on the train split; add ``probability``, ``predicted_label``, test accuracy and error."""
    classifier = fit_train_side(learner, rows)
    scored_df = classifier.score(rows).withColumn("predicted_label", predicted_label())
    error_rate = holdout_error_rate(scored_df)
    return Evaluation(
        with_metrics(
            scored_df,
            test_accuracy=None if error_rate is None else 1 - error_rate,
            test_error=error_rate,
        ),
        [
            classifier.summary(),
            f"test error {error_rate}",
            *format_preview(scored_df, learner.features),
        ],
    )


def with_prediction_and_auc(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction`` and the overall ``auc`` to scored out-of-sample rows."""
    predictions_df = scored_df.withColumn("prediction", predicted_label())
    return with_metrics(predictions_df, auc=overall_auc(scored_df, "probability"))
