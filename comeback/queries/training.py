"""Queries that build, persist and refresh labelled training sets."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.months import month_range
from comeback.operators import activity, estimates, features
from comeback.plans.requests import RunTables
from comeback.plans.training_tables import (
    RefreshableTrainingSet,
    backfill_snapshots,
    build_snapshots,
)
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import (
    SCORING_MONTH,
    TRAINING_MONTHS,
    MONITORED_MONTHS,
    read_ledger,
)
from comeback.queries.loading import STORE_LINES_SQL, csv_ingest
from comeback.sources.files import read_table
from comeback.sources.workspace import new_scratch_path

LOOKBACK_MONTHS = 6
BACKFILL_MONTHS = tuple(month_range("2010-01", "2011-12"))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twelve historical features per customer and training month, labelled by whether the
    customer returned in that month.
    """
    return features.build_training_set(read_ledger(spark, data_dir), TRAINING_MONTHS)


TRAINING_SET_SQL = f"SELECT * FROM {sql.labelled_rows()}"


def out_of_time_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features for the out-of-time month used to evaluate trained models."""
    return features.build_training_set(
        read_ledger(spark, data_dir), [SCORING_MONTH]
    ).drop("snapshot_month")


OUT_OF_TIME_SET_SQL = f"""
SELECT * EXCLUDE (snapshot_month) FROM {sql.labelled_rows(sql.snapshots([SCORING_MONTH]))}"""


def lookback_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set with a six-month lookback window to exclude stale behaviour."""
    return features.build_training_set(
        read_ledger(spark, data_dir), TRAINING_MONTHS, LOOKBACK_MONTHS
    )


_LOOKBACK_FILTER = f"""
date_diff('month', invoice_day, (snapshot_month || '-01')::DATE) BETWEEN 1 AND {LOOKBACK_MONTHS}"""

LOOKBACK_TRAINING_SET_SQL = (
    f"SELECT * FROM {sql.labelled_rows(history=_LOOKBACK_FILTER)}"
)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features not yet used by the models: tenure, recency, invoices, postage, UK share."""
    return features.extended_features(read_ledger(spark, data_dir), TRAINING_MONTHS)


_EXTENDED_AGGREGATES = f"""
((snapshot_month || '-01')::DATE - min(invoice_day))::INT AS days_since_first_purchase,
((snapshot_month || '-01')::DATE - max(invoice_day))::INT AS days_since_last_purchase,
count(DISTINCT invoice) AS total_invoice,
{sql.sum_money("spend", "stock_code = 'POST'")}::DOUBLE AS postage_spend,
avg(CASE WHEN country = 'United Kingdom' THEN 1 ELSE 0 END) AS uk_share"""

_PRIOR_PURCHASES_FILTER = "invoice_month < snapshot_month AND NOT cancelled"

EXTENDED_FEATURES_SQL = f"""
SELECT * FROM {sql.labelled_rows(history=_PRIOR_PURCHASES_FILTER, aggregates=_EXTENDED_AGGREGATES)}"""


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training set's distinct item and invoice counts using sketches."""
    return estimates.approximate_distinct_features(
        read_ledger(spark, data_dir), TRAINING_MONTHS
    )


def csv_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table from the store's raw CSV files and return its contents."""
    lines_df = csv_ingest(spark, data_dir)
    return build_snapshots(
        lines_df, TRAINING_MONTHS, new_scratch_path(spark, "store-training")
    )


STORE_TRAINING_SET_SQL = (
    f"SELECT * FROM {sql.labelled_rows(source=f'({STORE_LINES_SQL})')}"
)


def requested_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one training table per requested list of months and report malformed months."""
    run_tables = RunTables(spark, new_scratch_path(spark, "requested-training"))
    run_tables.build(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "snapshot_requests")
    )
    return run_tables.all_runs()


REQUESTED_TRAINING_SETS_SQL = f"""
WITH valid AS (
    SELECT DISTINCT * FROM snapshot_requests
    WHERE regexp_full_match(snapshot_month, {sql.MONTH_PATTERN}))
SELECT run_name, labelled.*
FROM valid JOIN {sql.labelled_rows("(SELECT DISTINCT snapshot_month FROM valid)")} AS labelled
USING (snapshot_month)"""


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a feature table with two years of monthly snapshots."""
    output_path = new_scratch_path(spark, "backfill")
    return backfill_snapshots(
        read_ledger(spark, data_dir), BACKFILL_MONTHS, output_path
    )


BACKFILLED_SNAPSHOTS_SQL = (
    f"SELECT * FROM {sql.labelled_rows(sql.snapshots(BACKFILL_MONTHS))}"
)


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the training set, merge late-arriving feed lines and return each row's status."""
    lines_df = read_ledger(spark, data_dir)
    table = RefreshableTrainingSet(
        spark, new_scratch_path(spark, "training"), TRAINING_MONTHS
    )
    table.open_with(lines_df)
    return table.refresh(lines_df, read_table(spark, data_dir, "invoice_feed"))


REFRESHED_TRAINING_SET_SQL = f"""
SELECT later.*,
       CASE WHEN earlier.label IS NULL THEN 'inserted'
            WHEN earlier = later THEN 'unchanged' ELSE 'updated' END AS row_status
FROM {sql.labelled_rows(source=sql.LEDGER_AND_FEED)} AS later
LEFT JOIN {sql.labelled_rows()} AS earlier USING (snapshot_month, customer_id)"""


def snapshot_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive labels, negative labels and excluded customers (by reason) per snapshot."""
    return activity.label_balance(read_ledger(spark, data_dir), MONITORED_MONTHS)


LABEL_BALANCE_SQL = f"""
SELECT snapshot_month, count(*) FILTER (buyer) AS buyers,
       count(*) FILTER (buyer AND NOT known) AS new_buyers,
       count(*) FILTER (known) AS history_customers,
       count(*) FILTER (known AND NOT purchased) AS cancel_only_customers,
       count(*) FILTER (purchased AND buyer) AS positives,
       count(*) FILTER (purchased AND NOT buyer) AS negatives,
       avg(buyer::INT) FILTER (purchased) AS positive_rate
FROM (
    SELECT snapshot_month, bool_or(invoice_month = snapshot_month) AS buyer,
           bool_or(invoice_month < snapshot_month) AS known,
           bool_or(invoice_month < snapshot_month AND NOT cancelled) AS purchased
    FROM {sql.snapshots(MONITORED_MONTHS)}
    LEFT JOIN {sql.dated_lines()} ON invoice_month <= snapshot_month
    GROUP BY snapshot_month, customer_id)
GROUP BY 1"""
