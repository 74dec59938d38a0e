"""SQL fragments shared by the ``*_SQL`` statements."""

from collections.abc import Iterable

from comeback.operators.features import FEATURES
from comeback.queries.inputs import TRAINING_MONTHS

LINE_COLUMN_LIST = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
MONTH = "strftime(invoice_date, '%Y-%m')"
CANCELLED = "coalesce(starts_with(invoice, 'C'), false)"
SPEND = "quantity * price::DECIMAL(28,2)"
MONTH_PATTERN = "'[0-9]{4}-(0[1-9]|1[0-2])'"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM invoice_feed)"
LEDGER_AND_FEED = f"(SELECT {LINE_COLUMN_LIST} FROM invoice_lines UNION ALL SELECT {LINE_COLUMN_LIST} FROM {DISTINCT_MESSAGES})"
PREPARED_COLUMNS = f"""
    invoice, stock_code, description, quantity, invoice_date, price, country, customer_id,
    CASE WHEN {CANCELLED} THEN 'C' ELSE 'P' END AS cancel_flag,
    {MONTH} AS invoice_month,
    invoice_date::DATE AS invoice_day,
    CASE WHEN stock_code = 'POST' THEN 'Postage' ELSE 'No_postage' END AS postage,
    ({SPEND})::DOUBLE AS spend,
    CASE WHEN country = 'United Kingdom' THEN 1 ELSE 0 END AS uk"""


def sum_money(amount: str, condition: str = "true") -> str:
    """Build an exact decimal sum expression that returns 0 instead of NULL."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(38,2)"


def dated_lines(source: str = "invoice_lines") -> str:
    """Select lines with a customer and a date, adding month, day, cancellation flag and spend."""
    return f"""(
        SELECT *, {MONTH} AS invoice_month, invoice_date::DATE AS invoice_day,
               {CANCELLED} AS cancelled, {SPEND} AS spend
        FROM {source} WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)"""


def snapshots(months: Iterable[str]) -> str:
    """Build a subquery with one row per snapshot month."""
    return f"(SELECT unnest({list(months)}) AS snapshot_month)"


_BUYING_DELAY = """
    date_diff('day', min(invoice_day) FILTER (NOT cancelled),
                     max(invoice_day) FILTER (NOT cancelled))
    / count(DISTINCT invoice_day) FILTER (NOT cancelled)"""

FEATURE_AGGREGATES = f"""
    {sum_money("spend", "NOT cancelled")}::DOUBLE AS total_spend,
    coalesce(sum(quantity) FILTER (NOT cancelled), 0)::BIGINT AS total_quantity,
    count(DISTINCT stock_code) FILTER (NOT cancelled) AS total_distinct_items,
    count(DISTINCT invoice_month) FILTER (NOT cancelled) AS total_distinct_month,
    (count(DISTINCT invoice_day) FILTER (NOT cancelled))::INT AS total_buying_days,
    {_BUYING_DELAY} AS delay_between_2_buying_act,
    {_BUYING_DELAY} / 30 AS delay_in_month_between_2_buying_act,
    {sum_money("spend", "cancelled")}::DOUBLE AS total_spend_c,
    coalesce(sum(quantity) FILTER (cancelled), 0)::BIGINT AS total_quantity_c,
    count(DISTINCT stock_code) FILTER (cancelled) AS total_distinct_items_c,
    count(DISTINCT invoice_month) FILTER (cancelled) AS total_distinct_month_c,
    count(DISTINCT invoice) FILTER (cancelled) AS total_invoice_c"""


def labelled_rows(
    snapshots_sql: str = snapshots(TRAINING_MONTHS),
    source: str = "invoice_lines",
    history: str = "invoice_month < snapshot_month",
    aggregates: str = FEATURE_AGGREGATES,
) -> str:
    """Aggregate each purchasing customer's history as of each snapshot and add the label."""
    return f"""(
        WITH dated AS {dated_lines(source)},
        histories AS (
            SELECT snapshot_month, customer_id, {aggregates}
            FROM {snapshots_sql} JOIN dated ON {history}
            GROUP BY snapshot_month, customer_id HAVING bool_or(NOT cancelled)),
        buyers AS (
            SELECT DISTINCT invoice_month AS snapshot_month, customer_id, 1 AS bought FROM dated)
        SELECT histories.*, coalesce(bought, 0) AS label
        FROM histories LEFT JOIN buyers USING (snapshot_month, customer_id))"""


def unpivot_features(rows: str) -> str:
    """Unpivot the feature columns into (feature, value) rows."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"""(
        SELECT snapshot_month, customer_id, label,
               unnest({list(FEATURES)}) AS feature, unnest([{value_exprs}]) AS value
        FROM {rows})"""


def records(
    table_name: str, separator: str, header: str, date_pattern: str, date_format: str
) -> str:
    """Parse archived text lines into typed fields, with a rejection reason for bad records."""
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}]*)'
    record_pattern = f"'^{separator.join([field_pattern] * 8)}$'"
    field_exprs = ", ".join(
        f"""nullif(replace(regexp_replace(regexp_extract(line_text, {record_pattern}, {index}),
                                          '^"(.*)"$', '\\1', 's'), '""', '"'), '') AS f{index}"""
        for index in range(1, 9)
    )
    return f"""(
        SELECT file_name, line_no, line_text,
               f1 AS invoice, f2 AS stock_code, f3 AS description, try_cast(f4 AS INT) AS quantity,
               try_strptime(f5, '{date_format}') AS invoice_date,
               try_cast(f6 AS DECIMAL(12,2)) AS price, try_cast(f7 AS BIGINT) AS customer_id,
               f8 AS country,
               CASE WHEN NOT regexp_matches(line_text, {record_pattern}) THEN 'fields'
                    WHEN NOT regexp_full_match(f4, '-?[0-9]{{1,9}}') THEN 'quantity'
                    WHEN NOT regexp_full_match(f5, '{date_pattern}') OR year(invoice_date) < 1
                         OR strftime(invoice_date, '{date_format}') IS DISTINCT FROM f5
                         THEN 'invoice_date'
                    WHEN NOT regexp_full_match(f6, '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?') THEN 'price'
                    WHEN NOT regexp_full_match(f7, '[0-9]{{1,18}}') THEN 'customer_id'
               END AS reason
        FROM (SELECT *, {field_exprs} FROM {table_name} WHERE line_text NOT IN ('', '{header}')))"""


STORE_RECORDS = records(
    "invoice_csv",
    ",",
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "%Y-%m-%d %H:%M:%S",
)
BRANCH_RECORDS = records(
    "branch_csv",
    ";",
    "",
    "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}",
    "%d/%m/%Y %H:%M",
)
