"""Test that streaming results do not depend on batching, input order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from comeback.models.classifiers import Classifier
from comeback.operators.features import TRAINING_SCHEMA
from comeback.queries import sql_parts as sql
from comeback.queries import streams
from comeback.queries.inputs import TRAINING_MONTHS, read_ledger
from comeback.sources.delimited import stream_text_lines
from comeback.sources.files import stream_messages, table_path
from comeback.sources.literals import create_small_df
from comeback.streaming.customers import LiveFeatures, LiveLabels, LiveScoresJob
from comeback.streaming.lines import (
    CustomerMonthDays,
    DailySpend,
    FileLoadJob,
    PreparedLines,
)
from tests.support import (
    HEADER,
    assert_ranks_well,
    assert_same_rows,
    run_sql,
    expected_snapshot_rows,
    list_parquet_files,
    join_features,
)


class FeedInputFolder:
    """Input folder that receives the feed as three files, with messages duplicated across them."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark, self.folder = spark, folder
        self.feed = pq.read_table(table_path(data_dir, "invoice_feed"))
        folder.mkdir()

    def deliver(self, *parts: int):
        """Write the given feed parts and return a stream that reads one file per micro-batch."""
        for part in parts:
            part_table = self.feed.take(list(range(part, len(self.feed), 3)))
            pq.write_table(part_table, self.folder / f"{part}.parquet")
        return stream_messages(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def inbox(spark, odd_dir, tmp_path) -> FeedInputFolder:
    return FeedInputFolder(spark, odd_dir, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def interrupt_before_commit(job, table, stream_df):
    """Fail the job after the second batch is written to ``table`` but before Spark commits it."""
    original_append = table.append

    def append_then_fail(df, tag=None):
        original_append(df, tag)
        if tag == "batch-1":
            raise RuntimeError("stopped")

    table.append = append_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job_class", "last_written", "statement"),
    [
        pytest.param(
            PreparedLines, "received", streams.PREPARED_MESSAGES_SQL, id="lines"
        ),
        pytest.param(
            CustomerMonthDays, "received", streams.FEED_MONTH_DAYS_SQL, id="month days"
        ),
        pytest.param(
            DailySpend, "table", streams.FEED_DAILY_SPEND_SQL, id="daily spend"
        ),
    ],
)
def test_feed_jobs_recover_after_failure(
    spark, odd_dir, inbox, folder, job_class, last_written, statement
):
    job = job_class(spark, folder)
    interrupt_before_commit(job, getattr(job, last_written), inbox.deliver(2, 0))
    restarted_job = job_class(spark, folder)
    assert_same_rows(
        restarted_job.catch_up(inbox.deliver(1)), run_sql(odd_dir, statement)
    )


def test_features_job_recovers_from_partially_written_batch(
    spark, odd_dir, inbox, folder
):
    job = LiveFeatures(spark, folder)
    job.open_with(read_ledger(spark, odd_dir))
    interrupt_before_commit(job, job.seen, inbox.deliver(2, 0))
    restarted_job = LiveFeatures(spark, folder)
    restarted_job.open_with(read_ledger(spark, odd_dir))
    expected = run_sql(odd_dir, streams.CURRENT_FEATURES_SQL)
    assert_same_rows(restarted_job.catch_up(inbox.deliver(1)), expected)


def test_features_job_recovers_from_failure_between_compaction_and_append(
    spark, odd_dir, inbox, folder
):
    def make_compacting_job():
        job = LiveFeatures(spark, folder)
        job.received.compact_after = job.seen.compact_after = (
            job.table.compact_after
        ) = 2
        return job

    job = make_compacting_job()
    job.open_with(read_ledger(spark, odd_dir))
    original_append = job.seen.append

    def fail_on_third_batch(df, tag):
        original_append(
            df.filter(F.raise_error("stopped").isNull()) if tag == "batch-2" else df,
            tag,
        )

    job.seen.append = fail_on_third_batch
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(inbox.deliver(2, 0, 1))
    assert job.seen.superseded_folders() and not job.table.superseded_folders()
    expected = run_sql(odd_dir, streams.CURRENT_FEATURES_SQL)
    assert_same_rows(make_compacting_job().catch_up(inbox.deliver()), expected)
    assert job.table.superseded_folders()


def test_labels_job_recovers_after_failure(spark, odd_dir, inbox, folder):
    job = LiveLabels(spark, folder, streams.OPEN_MONTH)
    job.open_with(read_ledger(spark, odd_dir))
    interrupt_before_commit(job, job.table, inbox.deliver(2, 0))
    labels_df = LiveLabels(spark, folder, streams.OPEN_MONTH).catch_up(inbox.deliver(1))
    assert_same_rows(labels_df, run_sql(odd_dir, streams.OPEN_MONTH_LABELS_SQL))


def test_labels_job_does_not_reuse_previous_month_state(spark, odd_dir, inbox, folder):
    LiveLabels(spark, folder, "2011-11").open_with(read_ledger(spark, odd_dir))
    with pytest.raises(RuntimeError, match="not been opened"):
        LiveLabels(spark, folder, "2011-12").start(inbox.deliver())


def test_scores_job_reuses_model_after_restart_and_matches_batch_scoring(
    spark, odd_dir, inbox, folder
):
    month = streams.LIVE_SCORING_MONTH
    ledger_df = read_ledger(spark, odd_dir)
    job = LiveScoresJob(spark, folder, month)
    job.open_with(ledger_df, TRAINING_MONTHS)
    model_files = list_parquet_files(Path(job.model_path))
    interrupt_before_commit(job, job.features.table, inbox.deliver(2, 0))
    restarted_job = LiveScoresJob(spark, folder, month)
    restarted_job.open_with(ledger_df, TRAINING_MONTHS)
    scores_df = restarted_job.catch_up(inbox.deliver(1))
    assert list_parquet_files(Path(job.model_path)) == model_files
    final_rows = expected_snapshot_rows(odd_dir, [month], sql.LEDGER_AND_FEED)
    saved_model = Classifier.load(spark, job.model_path)
    expected_df = saved_model.score(create_small_df(spark, final_rows, TRAINING_SCHEMA))
    assert_same_rows(scores_df, expected_df.select(scores_df.columns))


def test_live_scores_rank_buyers_above_non_buyers(spark, sample_dir):
    scores = streams.stream_propensity_scores(spark, sample_dir).collect()
    final_rows = expected_snapshot_rows(
        sample_dir, [streams.LIVE_SCORING_MONTH], sql.LEDGER_AND_FEED
    )
    assert_ranks_well(join_features(scores, final_rows))


def test_each_landed_file_is_loaded_exactly_once(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_csv_and_stream(file_name, *records):
        (landing_dir / file_name).write_text("\n".join([HEADER, *records]))
        return stream_text_lines(spark, str(landing_dir), files_per_batch=1)

    # These records, including the malformed one, are synthetic test data.
    sale = "1,A,mug,2,,1.50,7,France"
    anonymous_sale = "2,A,mug,1,,4.00,,France"
    write_csv_and_stream("a.csv", sale, sale, "cut short")
    job = FileLoadJob(spark, folder)
    interrupt_before_commit(
        job, job.records, write_csv_and_stream("b.csv", anonymous_sale)
    )
    write_csv_and_stream("only header.csv")
    restarted_job = FileLoadJob(spark, folder)
    report_df = restarted_job.catch_up(write_csv_and_stream("c.csv", sale))
    assert_same_rows(
        report_df, [("a.csv", 2, 1, 0, 6), ("b.csv", 1, 0, 1, 4), ("c.csv", 1, 0, 0, 3)]
    )
    assert restarted_job.records.lines().count() == 4
    assert_same_rows(
        restarted_job.records.quarantine(), [("a.csv", "cut short", "fields")]
    )
