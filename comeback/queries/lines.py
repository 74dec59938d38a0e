"""Invoice line preparation and reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import reports
from comeback.operators.cancellations import match_cancellations
from comeback.operators.preparation import filter_billing_period, prepare_lines
from comeback.plans.requests import aggregate_billing_periods
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import read_ledger
from comeback.sources.files import read_table
from comeback.sources.workspace import new_scratch_path

CLOSED_PERIOD = ("2009-12", "2011-11")


def prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop anonymous lines and add cancellation, date, postage, spend and UK columns."""
    return prepare_lines(read_ledger(spark, data_dir))


PREPARED_LINES_SQL = f"""
SELECT {sql.PREPARED_COLUMNS} FROM invoice_lines WHERE customer_id IS NOT NULL"""


def bill_period_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared lines in the closed billing period."""
    return prepare_lines(
        filter_billing_period(read_ledger(spark, data_dir), *CLOSED_PERIOD)
    )


CLOSED_PERIOD_LINES_SQL = f"""
SELECT * FROM ({PREPARED_LINES_SQL})
WHERE invoice_month BETWEEN '{CLOSED_PERIOD[0]}' AND '{CLOSED_PERIOD[1]}'"""


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volumes and gaps between trading days, to check which months are complete."""
    return reports.trading_days(read_ledger(spark, data_dir))


TRADING_DAYS_SQL = """
SELECT *, (invoice_day - lag(invoice_day) OVER (ORDER BY invoice_day))::INT AS days_since_previous
FROM (
    SELECT invoice_date::DATE AS invoice_day, count(*) AS line_count,
           count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
    FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1)"""


def monthly_spend_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by the cancellation, postage and UK flags."""
    return reports.spend_by_flags(read_ledger(spark, data_dir))


SPEND_BY_FLAGS_SQL = f"""
SELECT invoice_month, cancel_flag, postage, uk, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, {sql.sum_money(sql.SPEND)} AS spend
FROM ({PREPARED_LINES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3, 4"""


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anonymous, incomplete, wrong-sign and duplicate lines per month."""
    return reports.line_quality(read_ledger(spark, data_dir))


LINE_QUALITY_SQL = f"""
SELECT coalesce({sql.MONTH}, 'unknown') AS invoice_month, count(*) AS line_count,
       count(*) FILTER (customer_id IS NULL) AS anonymous_lines,
       count(*) FILTER (invoice IS NULL) AS no_invoice_lines,
       count(*) FILTER (stock_code IS NULL) AS no_item_lines,
       count(*) FILTER (quantity IS NULL OR price IS NULL) AS no_spend_lines,
       count(*) FILTER (price < 0) AS negative_price_lines,
       count(*) FILTER (if({sql.CANCELLED}, quantity > 0, quantity < 0)) AS wrong_sign_lines,
       count(*) - count(DISTINCT ({sql.LINE_COLUMN_LIST})) AS repeated_lines
FROM invoice_lines GROUP BY 1"""


def billing_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchases and cancellations per valid billing period."""
    periods_df = read_table(spark, data_dir, "billing_periods")
    report_path = new_scratch_path(spark, "skipped-periods")
    return aggregate_billing_periods(
        read_ledger(spark, data_dir), periods_df, report_path
    )


PERIOD_TOTALS_SQL = f"""
SELECT period_name, customer_id,
       {sql.sum_money("spend", "NOT cancelled")} AS purchase_spend,
       {sql.sum_money("spend", "cancelled")} AS cancel_spend,
       count(DISTINCT invoice) FILTER (NOT cancelled) AS purchase_invoices,
       count(DISTINCT invoice) FILTER (cancelled) AS cancel_invoices,
       min(invoice_day) AS first_day, max(invoice_day) AS last_day
FROM billing_periods JOIN {sql.dated_lines()} ON invoice_month BETWEEN begin_month AND end_month
WHERE regexp_full_match(begin_month, {sql.MONTH_PATTERN})
  AND regexp_full_match(end_month, {sql.MONTH_PATTERN})
GROUP BY 1, 2"""


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join cancellations to purchases, flagging those that alone make a label positive."""
    return match_cancellations(read_ledger(spark, data_dir))


MATCHED_CANCELLATIONS_SQL = f"""
WITH purchases AS (FROM {sql.dated_lines()} WHERE NOT cancelled)
SELECT c.customer_id, invoice, c.stock_code, invoice_date, quantity, purchased_at,
       purchased_quantity, (invoice_day - purchased_at::DATE)::INT AS days_to_cancel,
       coalesce((SELECT max(invoice_month) < c.invoice_month FROM purchases
                 WHERE customer_id = c.customer_id AND invoice_month <= c.invoice_month),
                false) AS sets_label
FROM (FROM {sql.dated_lines()} WHERE cancelled) AS c
ASOF LEFT JOIN (SELECT customer_id, stock_code, invoice_date AS purchased_at,
                       coalesce(sum(quantity), 0)::BIGINT AS purchased_quantity
                FROM purchases GROUP BY ALL) AS p
     ON c.customer_id = p.customer_id AND c.stock_code = p.stock_code
        AND c.invoice_date >= p.purchased_at"""
