"""Tests that month-end close promotes the better model and is idempotent across retries."""

from pathlib import Path

import pytest

from comeback.functions.months import month_range
from comeback.models.classifiers import RandomForest
from comeback.plans.promotion import INITIAL_MODEL, ModelRegistry
from tests.support import assert_same_rows, make_line, make_lines_df, list_parquet_files

STUMP = RandomForest(["total_quantity"], trees=1, max_depth=1)


def test_close_month_promotes_better_model_and_is_idempotent(spark, tmp_path):
    # Only low-quantity customers repurchase in February; after that, only high-quantity ones do.
    low_qty_lines = [
        make_line(n, f"{month}-01")
        for n in range(4)
        for month in ("2011-01", "2011-02")
    ]
    months = ["2011-01", *month_range("2011-03", "2011-09")]
    high_qty_lines = [
        make_line(n, f"{month}-01", quantity=100)
        for n in range(4, 8)
        for month in months
    ]
    lines = make_lines_df(spark, *low_qty_lines, *high_qty_lines).coalesce(1)

    failing_registry = ModelRegistry(spark, str(tmp_path), STUMP)
    failing_registry.open_with(lines, ["2011-02"])
    failing_registry.scores.replace_months = None
    with pytest.raises(TypeError):
        failing_registry.close_month(lines, "2011-08")
    model_files = list_parquet_files(Path(tmp_path, "models"))

    registry = ModelRegistry(spark, str(tmp_path), STUMP)
    registry.open_with(lines, ["2011-07"])
    registry.close_month(lines, "2011-08")
    assert list_parquet_files(Path(tmp_path, "models")) == model_files
    registry.close_month(lines, "2011-09")
    all_files = list_parquet_files(tmp_path)
    assert registry.close_month(lines, "2011-08").first().promoted
    assert list_parquet_files(tmp_path) == all_files
    registry.close_month(lines, "2011-10")

    expected_decisions = [
        ("2011-08", INITIAL_MODEL, 0.0, 1.0, True, "2011-08"),
        ("2011-09", "2011-08", 1.0, 1.0, False, "2011-08"),
        ("2011-10", "2011-08", None, None, False, "2011-08"),
    ]
    assert_same_rows(registry.decisions.read(), expected_decisions)
    expected_scores = [
        (m, n, float(n >= 4))
        for m in month_range("2011-09", "2011-11")
        for n in range(8)
    ]
    assert_same_rows(registry.scores.read().drop("total_spend"), expected_scores)
    with pytest.raises(ValueError, match="can't be closed after 2011-10"):
        registry.close_month(lines, "2011-07")
