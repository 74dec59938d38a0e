"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from comeback import cli
from comeback.models.classifiers import Classifier
from comeback.plans.ingest import RecordTable
from comeback.plans.prediction import get_ranking_table, get_scores_table
from comeback.plans.training_tables import get_snapshot_table
from comeback.queries import sql_parts as sql
from comeback.queries.customers import BUYERS_SQL
from comeback.queries.streams import (
    FEED_DAILY_SPEND_SQL,
    OPEN_MONTH,
    OPEN_MONTH_LABELS_SQL,
)
from comeback.sources.files import table_path
from comeback.streaming.customers import LiveLabels
from comeback.streaming.lines import DailySpend
from tests.support import HEADER, assert_same_rows, run_sql, expected_snapshot_rows


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``{ledger}``, ``{feed}`` and ``{out}`` to test paths."""
    paths = {
        "ledger": table_path(odd_dir, "invoice_lines"),
        "feed": table_path(odd_dir, "invoice_feed"),
        "out": tmp_path,
    }
    return lambda command: cli.main([arg.format(**paths) for arg in command.split()])


def test_month_list_expands_ranges():
    assert cli.month_list("2011-03,2011-12..2012-01") == [
        "2011-03",
        "2011-12",
        "2012-01",
    ]


@pytest.mark.parametrize("months", ["2011-5", "2011-09..2011-05", "2011-05.."])
def test_invalid_months_exit_with_usage_message(months, capsys):
    with pytest.raises(SystemExit):
        cli.main(["train", "lines", "model", "--months", months])
    assert "--months" in capsys.readouterr().err


def test_ingests_csv_and_writes_snapshot(spark, run, tmp_path):
    # Two synthetic sales.
    sales = ["1;A;mug;2;05/01/2011;1.50;7;France", "2;B;jug;1;09/02/2011;4.00;7;France"]
    (tmp_path / "branch.csv").write_text("\n".join(sales))
    run(
        "ingest {out}/branch.csv {out}/lines --separator ; --no-header --date-format dd/MM/yyyy"
    )
    run("snapshots {out}/lines {out}/training --format records --months 2011-02")
    snapshot_df = get_snapshot_table(spark, f"{tmp_path}/training").read()
    assert snapshot_df.select("customer_id", "total_spend", "label").collect() == [
        (7, 3.0, 1)
    ]


def test_stores_csv_records_in_job_directory_and_logs_quarantine(
    spark, run, tmp_path, caplog
):
    # Synthetic data: one valid sale and one malformed record.
    records = [
        f"Till,{HEADER}",
        "4,1,A,mug,2,2011-01-05 08:00:00,1.50,7,France",
        "cut short",
    ]
    (tmp_path / "shop.csv").write_text("\n".join(records))
    run("snapshots {out}/shop.csv {out}/training --by-name --months 2011-02")
    assert f"quarantined 1 records in {tmp_path}/training/records" in caplog.text
    assert RecordTable(spark, f"{tmp_path}/training/records").quarantine().count() == 1
    assert get_snapshot_table(spark, f"{tmp_path}/training").read().count() == 1
    run("prepare {out}/training/records {out}/prepared --format records --by-name")
    prepared_df = spark.read.parquet(f"{tmp_path}/prepared/lines")
    assert prepared_df.select("Till", "spend").collect() == [("4", 3.0)]


def test_cli_options_set_model_features_and_hyperparameters(spark, run, tmp_path):
    run(
        "predict {ledger} {out} --format parquet --months 2011-05 --month 2011-08 --test-share 0.1"
        " --features total_spend,total_quantity --boosted-trees 2 --forest-trees 3 --max-depth 1"
    )
    for name, num_trees in (("gbt", 2), ("forest", 3)):
        model = Classifier.load(spark, f"{tmp_path}/{name}")
        assert model.features == ("total_spend", "total_quantity")
        assert [tree.depth <= 1 for tree in model.ensemble.trees] == [True] * num_trees
    run("explain {ledger} {out}/gbt {out} --format parquet --month 2011-09")
    explained_df = (
        spark.read.parquet(f"{tmp_path}/reasons").select("feature").distinct()
    )
    assert_same_rows(explained_df, [("total_spend",), ("total_quantity",)])


def test_merge_feed_predict_and_rank_end_to_end(spark, run, odd_dir, tmp_path, caplog):
    run("merge-feed {ledger} {feed} {out}/ledger --format parquet")
    run(
        "predict {out}/ledger {out}/run --format ledger --months 2011-05,2011-06 --month 2011-08"
    )
    expected_counts = {"10 trees": 2, "predicted": 5, "test AUC": 1, "test error": 1}
    assert {
        phrase: caplog.text.count(phrase) for phrase in expected_counts
    } == expected_counts
    run("rank {out}/ledger {out}/run/gbt {out}/ranking --format ledger --month 2012-03")
    assert Classifier.is_saved(spark, f"{tmp_path}/run/forest")
    expected_scored = expected_snapshot_rows(
        odd_dir, ["2011-05", "2011-06", "2011-08"], sql.LEDGER_AND_FEED
    )
    assert get_scores_table(spark, f"{tmp_path}/run").read().count() == len(
        expected_scored
    )
    expected_ranked = expected_snapshot_rows(odd_dir, ["2012-03"], sql.LEDGER_AND_FEED)
    ranking_df = get_ranking_table(spark, f"{tmp_path}/ranking").read()
    assert_same_rows(
        ranking_df.select("customer_id", "total_spend"),
        [row[1:3] for row in expected_ranked],
    )


def test_predict_rejects_scoring_a_training_month(run):
    with pytest.raises(ValueError, match="must follow the training months"):
        run(
            "predict {ledger} {out} --format parquet --months 2011-05..2011-09 --month 2011-09"
        )


def test_streaming_commands_match_sql(spark, run, odd_dir, tmp_path):
    run("follow-feed daily-spend {feed} {out}/spend")
    run(
        "live-labels {ledger} {feed} {out}/labels --format parquet --month "
        + OPEN_MONTH
    )
    spend_job = DailySpend(spark, f"{tmp_path}/spend")
    labels_job = LiveLabels(spark, f"{tmp_path}/labels", OPEN_MONTH)
    assert_same_rows(spend_job.result(), run_sql(odd_dir, FEED_DAILY_SPEND_SQL))
    assert_same_rows(labels_job.result(), run_sql(odd_dir, OPEN_MONTH_LABELS_SQL))


def test_query_reads_arguments_from_file(spark, run, odd_dir, tmp_path):
    (tmp_path / "settings").write_text(odd_dir)
    run("query month_buyers @{out}/settings --output {out}/buyers")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/buyers"), run_sql(odd_dir, BUYERS_SQL)
    )
