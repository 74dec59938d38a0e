"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from comeback.queries import sql_parts as sql
from comeback.queries.inputs import (
    STORE_DIALECT,
    TRAINING_MONTHS,
    read_feed_stream,
    read_ledger,
    restore_archive_table,
)
from comeback.sources.delimited import stream_text_lines
from comeback.sources.workspace import new_scratch_path
from comeback.streaming.customers import LiveFeatures, LiveLabels, LiveScoresJob
from comeback.streaming.lines import (
    CustomerMonthDays,
    DailySpend,
    FileLoadJob,
    PreparedLines,
)

OPEN_MONTH = "2011-12"
LIVE_SCORING_MONTH = "2012-02"


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each store CSV file exactly once as it arrives, and return a per-file load report."""
    work_dir = new_scratch_path(spark, "file-loader")
    input_path = restore_archive_table(spark, data_dir, "invoice_csv", work_dir)
    stream_df = stream_text_lines(spark, input_path, STORE_DIALECT)
    return FileLoadJob(spark, work_dir, STORE_DIALECT).catch_up(stream_df)


LOAD_REPORT_SQL = f"""
SELECT file_name, count(*) FILTER (reason IS NULL) AS good_records, count(reason) AS bad_records,
       count(*) FILTER (reason IS NULL AND customer_id IS NULL) AS anonymous_records,
       {sql.sum_money(sql.SPEND, "reason IS NULL")} AS spend
FROM {sql.STORE_RECORDS} GROUP BY 1"""


def stream_prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare incoming feed lines, deduplicating messages and dropping anonymous sales."""
    job = PreparedLines(spark, new_scratch_path(spark, "prepared-lines"))
    return job.catch_up(read_feed_stream(spark, data_dir))


PREPARED_MESSAGES_SQL = f"""
SELECT message_id, {sql.PREPARED_COLUMNS} FROM {sql.DISTINCT_MESSAGES} WHERE customer_id IS NOT NULL"""


def stream_customer_month_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's first and last active day per month from the feed."""
    job = CustomerMonthDays(spark, new_scratch_path(spark, "month-days"))
    return job.catch_up(read_feed_stream(spark, data_dir))


FEED_MONTH_DAYS_SQL = f"""
SELECT customer_id, invoice_month, min(invoice_day) AS first_purchase_date,
       max(invoice_day) AS last_purchase_date, count(*) AS line_count
FROM {sql.dated_lines(sql.DISTINCT_MESSAGES)} GROUP BY 1, 2"""


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily feed totals, tracking late data posted after month end."""
    job = DailySpend(spark, new_scratch_path(spark, "daily-spend"))
    return job.catch_up(read_feed_stream(spark, data_dir))


FEED_DAILY_SPEND_SQL = f"""
SELECT invoice_day, if(cancelled, 'C', 'P') AS cancel_flag, count(*) AS line_count,
       {sql.sum_money("spend")} AS spend, count(*) FILTER (late) AS late_lines,
       {sql.sum_money("spend", "late")} AS late_spend
FROM (SELECT *, strftime(posted_at, '%Y-%m') > invoice_month AS late
      FROM {sql.dated_lines(sql.DISTINCT_MESSAGES)})
GROUP BY 1, 2"""


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the twelve customer features from the ledger, then update them from the feed."""
    job = LiveFeatures(spark, new_scratch_path(spark, "live-features"))
    job.open_with(read_ledger(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir))


CURRENT_FEATURES_SQL = f"""
SELECT customer_id, {sql.FEATURE_AGGREGATES} FROM {sql.dated_lines(sql.LEDGER_AND_FEED)}
GROUP BY 1 HAVING bool_or(NOT cancelled)"""


def stream_snapshot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer as a buyer as soon as their first line for the open month arrives."""
    job = LiveLabels(spark, new_scratch_path(spark, "live-labels"), OPEN_MONTH)
    job.open_with(read_ledger(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir))


OPEN_MONTH_LABELS_SQL = f"""
SELECT customer_id, (first_line_at IS NOT NULL)::INT AS label, first_line_at
FROM (SELECT DISTINCT customer_id FROM {sql.dated_lines()}
      WHERE invoice_month < '{OPEN_MONTH}' AND NOT cancelled)
LEFT JOIN (SELECT customer_id, min(invoice_date) AS first_line_at
           FROM {sql.dated_lines(sql.LEDGER_AND_FEED)}
           WHERE invoice_month = '{OPEN_MONTH}' GROUP BY 1) USING (customer_id)"""


def stream_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customers' propensity scores as their lines arrive, using a model trained once."""
    job = LiveScoresJob(
        spark, new_scratch_path(spark, "live-scores"), LIVE_SCORING_MONTH
    )
    job.open_with(read_ledger(spark, data_dir), TRAINING_MONTHS)
    return job.catch_up(read_feed_stream(spark, data_dir))
