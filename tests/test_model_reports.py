"""Tests that the train-and-test queries print their reports without logging configured."""

import pytest

from comeback.queries import models

BOOSTED_REPORT_COUNTS = {"GBTClassificationModel: 10 trees": 1, "test AUC": 1}
FOREST_REPORT_COUNTS = {
    "RandomForest": 1,
    "10 trees": 1,
    "test error": 1,
    "predicted": 5,
}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (models.gbt_train_and_test, BOOSTED_REPORT_COUNTS),
        (models.forest_train_and_test, FOREST_REPORT_COUNTS),
        (
            models.repurchase_prediction_run,
            BOOSTED_REPORT_COUNTS
            | FOREST_REPORT_COUNTS
            | {"10 trees": 2, "share=0.3": 1},
        ),
    ],
    ids=["boosted", "forest", "both"],
)
def test_prints_model_summaries_metrics_and_sample_predictions(
    spark, odd_dir, capsys, query, expected
):
    query(spark, odd_dir)
    stderr = capsys.readouterr().err
    assert {phrase: stderr.count(phrase) for phrase in expected} == expected
