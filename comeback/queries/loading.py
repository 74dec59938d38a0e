"""Invoice line ingestion: CSV loads, format exports and feed merges."""

from pyspark.sql import DataFrame, SparkSession

from comeback.plans.ingest import audit_archive, export_and_reconcile, ingest_files
from comeback.plans.ledger import InvoiceLedger
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import (
    BRANCH_DIALECT,
    STORE_DIALECT,
    read_ledger,
    restore_archive_table,
)
from comeback.sources.files import read_table
from comeback.sources.workspace import new_scratch_path

EXPORT_FORMATS = ("parquet", "orc", "json")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the store's CSV files into a typed table, quarantining bad records."""
    work_dir = new_scratch_path(spark, "store-ingest")
    input_path = restore_archive_table(spark, data_dir, "invoice_csv", work_dir)
    return ingest_files(spark, input_path, f"{work_dir}/records", STORE_DIALECT).lines()


STORE_LINES_SQL = f"SELECT file_name, {sql.LINE_COLUMN_LIST} FROM {sql.STORE_RECORDS} WHERE reason IS NULL"


def branch_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch's CSV files (semicolon-delimited, no header, day-first dates)."""
    work_dir = new_scratch_path(spark, "branch-ingest")
    input_path = restore_archive_table(spark, data_dir, "branch_csv", work_dir)
    return ingest_files(
        spark, input_path, f"{work_dir}/records", BRANCH_DIALECT
    ).lines()


BRANCH_LINES_SQL = f"""
SELECT file_name, {sql.LINE_COLUMN_LIST} FROM {sql.BRANCH_RECORDS} WHERE reason IS NULL"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store's bad records with their file name, line number and rejection reason."""
    archive_df = read_table(spark, data_dir, "invoice_csv")
    return audit_archive(
        archive_df, new_scratch_path(spark, "quarantine"), STORE_DIALECT
    )


REJECTED_RECORDS_SQL = f"""
SELECT file_name, line_no, line_text, reason FROM {sql.STORE_RECORDS} WHERE reason IS NOT NULL"""


def any_format_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as Parquet, ORC and JSON, and return monthly control totals per format."""
    export_dir = new_scratch_path(spark, "export")
    return export_and_reconcile(
        read_ledger(spark, data_dir), export_dir, EXPORT_FORMATS
    )


CONTROL_TOTALS_SQL = f"""
SELECT unnest({list(EXPORT_FORMATS)}) AS file_format, *
FROM (
    SELECT coalesce({sql.MONTH}, 'unknown') AS invoice_month, count(*) AS line_count,
           count(DISTINCT customer_id) AS customers, {sql.sum_money(sql.SPEND)} AS spend,
           coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
           count(*) FILTER (country = '') AS empty_countries, max(invoice_date) AS last_invoice_date
    FROM invoice_lines GROUP BY 1)"""


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by month, merge the feed exactly once, and reconcile counts."""
    ledger = InvoiceLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.open_with(read_ledger(spark, data_dir))
    ledger.merge(read_table(spark, data_dir, "invoice_feed"))
    return ledger.reconciliation()


MERGED_MONTHS_SQL = f"""
SELECT coalesce({sql.MONTH}, 'unknown') AS invoice_month,
       count(*) FILTER (NOT added) AS lines_before, count(*) FILTER (added) AS lines_added,
       count(*) AS lines_after, {sql.sum_money(sql.SPEND)} AS spend_after
FROM (SELECT {sql.LINE_COLUMN_LIST}, false AS added FROM invoice_lines
      UNION ALL SELECT {sql.LINE_COLUMN_LIST}, true FROM {sql.DISTINCT_MESSAGES})
GROUP BY 1"""
