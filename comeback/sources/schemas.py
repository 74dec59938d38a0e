"""Explicit schemas for the retailer's tables, so jobs don't rely on schema inference."""

LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "decimal(12,2)",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LINE_TYPES.items())

# Column names for the same eight fields in the point-of-sale exports.
EXPORT_COLUMNS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

MESSAGE_SCHEMA = f"message_id bigint, posted_at timestamp_ntz, {LINE_SCHEMA}"
ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "invoice_feed": MESSAGE_SCHEMA,
    "invoice_csv": ARCHIVE_SCHEMA,
    "branch_csv": ARCHIVE_SCHEMA,
    "snapshot_requests": "run_name string, snapshot_month string",
    "billing_periods": "period_name string, begin_month string, end_month string",
}


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a select or a DDL schema."""
    return "`" + name.replace("`", "``") + "`"
