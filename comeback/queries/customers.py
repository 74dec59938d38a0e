"""Customer queries: purchase activity, spend, retention and churn."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import activity, customers, estimates, features
from comeback.operators.preparation import prepare_lines
from comeback.queries import sql_parts as sql
from comeback.queries.inputs import VALIDATION_MONTH, read_ledger
from comeback.queries.lines import PREPARED_LINES_SQL

_DATED_LINES_SQL = sql.dated_lines()


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null customer IDs."""
    return customers.distinct_customers(read_ledger(spark, data_dir))


CUSTOMERS_SQL = (
    "SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL"
)


def month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with at least one invoice line in the validation month."""
    return customers.buyers(read_ledger(spark, data_dir), VALIDATION_MONTH)


BUYERS_SQL = f"{CUSTOMERS_SQL} AND {sql.MONTH} = '{VALIDATION_MONTH}'"


def month_non_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with no invoice lines in the validation month."""
    return customers.non_buyers(read_ledger(spark, data_dir), VALIDATION_MONTH)


NON_BUYERS_SQL = f"{CUSTOMERS_SQL} EXCEPT {BUYERS_SQL}"

_HISTORY_SQL = f"""
SELECT customer_id, * EXCLUDE (customer_id) FROM ({PREPARED_LINES_SQL})
WHERE invoice_month < '{VALIDATION_MONTH}'"""


def buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared lines before the validation month for that month's buyers."""
    return customers.buyer_history(
        prepare_lines(read_ledger(spark, data_dir)), VALIDATION_MONTH
    )


BUYER_HISTORY_SQL = f"{_HISTORY_SQL} AND customer_id IN ({BUYERS_SQL})"


def non_buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared lines before the validation month for that month's non-buyers."""
    return customers.non_buyer_history(
        prepare_lines(read_ledger(spark, data_dir)), VALIDATION_MONTH
    )


NON_BUYER_HISTORY_SQL = f"{_HISTORY_SQL} AND customer_id NOT IN ({BUYERS_SQL})"


def customer_month_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last active day per month."""
    return customers.monthly_activity(read_ledger(spark, data_dir)).drop("line_count")


MONTH_DAYS_SQL = f"""
SELECT customer_id, invoice_month,
       min(invoice_day) AS first_purchase_date, max(invoice_day) AS last_purchase_date
FROM ({PREPARED_LINES_SQL}) GROUP BY 1, 2"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve model features over the full ledger for each customer with a purchase."""
    return features.customer_features(read_ledger(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, {sql.FEATURE_AGGREGATES} FROM {_DATED_LINES_SQL}
GROUP BY 1 HAVING bool_or(NOT cancelled)"""


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchases over the full ledger."""
    return features.purchase_features(read_ledger(spark, data_dir))


PURCHASE_FEATURES_SQL = f"""
SELECT customer_id, {", ".join(features.PURCHASE_FEATURES)}
FROM (SELECT customer_id, {sql.FEATURE_AGGREGATES}, count(DISTINCT invoice) AS total_invoice
      FROM {_DATED_LINES_SQL} WHERE NOT cancelled GROUP BY 1)"""


def cancel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's cancellations over the full ledger."""
    return features.cancel_features(read_ledger(spark, data_dir))


CANCEL_FEATURES_SQL = f"""
SELECT customer_id, {", ".join(features.CANCEL_FEATURES)}
FROM (SELECT customer_id, {sql.FEATURE_AGGREGATES} FROM {_DATED_LINES_SQL} WHERE cancelled GROUP BY 1)"""


def buying_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase dates and the mean interval between them."""
    return features.buying_delay(read_ledger(spark, data_dir))


_PURCHASE_GAPS_SQL = f"""(
SELECT *, invoice_day - lag(invoice_day) OVER (PARTITION BY customer_id ORDER BY invoice_day) AS gap
FROM (SELECT DISTINCT customer_id, invoice_day FROM {_DATED_LINES_SQL} WHERE NOT cancelled))"""

BUYING_DELAY_SQL = f"""
SELECT customer_id, list(invoice_day ORDER BY invoice_day) AS buying_dates,
       count(*)::INT AS total_buying_days,
       coalesce(sum(gap), 0) / count(*) AS delay_between_2_buying_act,
       coalesce(sum(gap), 0) / count(*) / 30 AS delay_in_month_between_2_buying_act
FROM {_PURCHASE_GAPS_SQL} GROUP BY 1"""


def buying_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days between purchases, to assess the one-month prediction horizon."""
    return activity.purchase_gap_histogram(read_ledger(spark, data_dir))


GAP_HISTOGRAM_SQL = f"""
SELECT *, sum(gaps) OVER (ORDER BY gap_days) / sum(gaps) OVER () AS cumulative_share
FROM (SELECT gap::INT AS gap_days, count(*) AS gaps, count(DISTINCT customer_id) AS customers
      FROM {_PURCHASE_GAPS_SQL} WHERE gap IS NOT NULL GROUP BY 1)"""


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total purchase spend, in descending order."""
    return features.rank_by_spend(read_ledger(spark, data_dir))


SPEND_RANKS_SQL = f"""
SELECT customer_id, spent::DOUBLE AS total_spend,
       row_number() OVER (ORDER BY spent DESC, customer_id) AS spend_rank
FROM (SELECT customer_id, {sql.sum_money("spend")} AS spent
      FROM {_DATED_LINES_SQL} WHERE NOT cancelled GROUP BY 1)"""


def cohort_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate by first-purchase cohort and months since first purchase."""
    return activity.cohort_repurchase(read_ledger(spark, data_dir))


COHORT_REPURCHASE_SQL = f"""
WITH members AS (
    SELECT customer_id, min(invoice_month) AS cohort_month
    FROM {_DATED_LINES_SQL} WHERE NOT cancelled GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_month,
       date_diff('month', (cohort_month || '-01')::DATE, invoice_day)::INT AS months_since,
       count(DISTINCT customer_id) AS buyers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS repurchase_rate
FROM {_DATED_LINES_SQL} JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
WHERE invoice_month >= cohort_month GROUP BY 1, 2, 4"""


def buyer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed buyers per month."""
    return activity.buyer_transitions(read_ledger(spark, data_dir))


BUYER_TRANSITIONS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_day) AS visited FROM {_DATED_LINES_SQL}),
standings AS (
    SELECT counted, bool_or(visited = counted) AS buyer, bool_or(visited < counted) AS known,
           bool_or(visited = counted - INTERVAL 1 MONTH) AS previous_buyer
    FROM (SELECT DISTINCT visited AS counted FROM visits) JOIN visits ON visited <= counted
    GROUP BY counted, customer_id)
SELECT strftime(counted, '%Y-%m') AS invoice_month, count(*) FILTER (buyer) AS buyers,
       count(*) FILTER (buyer AND NOT known) AS new_buyers,
       count(*) FILTER (buyer AND previous_buyer) AS retained_buyers,
       count(*) FILTER (buyer AND known AND NOT previous_buyer) AS returned_buyers,
       count(*) FILTER (previous_buyer AND NOT buyer) AS lapsed_buyers
FROM standings GROUP BY 1"""


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative buyer counts, to size snapshots in advance."""
    return estimates.approximate_monthly_buyers(read_ledger(spark, data_dir))
