"""Invoice line preparation. The row-level transformations need no shuffle and support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.lines import (
    HOME_COUNTRY,
    cancel_flag,
    invoice_day,
    is_domestic,
    line_spend,
    postage_flag,
)
from comeback.functions.months import (
    is_in_month_range,
    timestamp_to_month_text,
    parse_month,
)
from comeback.sources.schemas import LINE_COLUMNS, quoted


def rename_and_move_to_end(rows: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column and move it to the end.

    Unlike ``withColumnRenamed``, this raises if ``old_name`` is missing or ``new_name`` is taken.
    """
    if old_name not in rows.columns:
        raise ValueError(
            f"there is no column {old_name!r}; the columns are {rows.columns}"
        )
    other_cols = [name for name in rows.columns if name != old_name]
    if new_name in other_cols:
        raise ValueError(
            f"can't rename {old_name!r}: a column {new_name!r} exists already"
        )
    return rows.select(*map(quoted, [*other_cols, old_name])).toDF(
        *other_cols, new_name
    )


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``customer_id``."""
    return lines.filter(F.col("customer_id").isNotNull())


def filter_attributable_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with both a customer and an invoice date, as customer history requires."""
    return drop_anonymous(lines).filter(F.col("invoice_date").isNotNull())


def prepare_lines(
    lines: DataFrame,
    customer_col: str = "customer_id",
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Drop anonymous sales and add cancellation, calendar, postage, spend and domestic columns.

    ``customer_col`` is the source's customer ID column. It is renamed to ``customer_id`` and moved
    after the other source columns, which pass through unchanged.
    """
    renamed_df = rename_and_move_to_end(lines, customer_col, "customer_id")
    return drop_anonymous(renamed_df).withColumns(
        {
            "cancel_flag": cancel_flag(),
            "invoice_month": timestamp_to_month_text("invoice_date"),
            "invoice_day": invoice_day(),
            "postage": postage_flag(),
            "spend": line_spend().cast("double"),
            "uk": is_domestic(home_country).cast("int"),
        }
    )


def filter_billing_period(
    lines: DataFrame, begin_month: str, end_month: str
) -> DataFrame:
    """Keep lines dated from ``begin_month`` through ``end_month`` (``yyyy-MM``), inclusive."""
    return lines.filter(
        is_in_month_range(parse_month(begin_month), parse_month(end_month))
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered feed messages by ``message_id``."""
    return messages_df.dropDuplicates(["message_id"])


def union_feed_messages(lines: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Union the ledger's lines with the deduplicated feed messages, including late arrivals."""
    return lines.select(*LINE_COLUMNS).union(
        deduplicate_messages(messages_df).select(*LINE_COLUMNS)
    )
