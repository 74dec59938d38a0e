"""Business rules for individual invoice lines. All string comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger values that identify cancellations, postage and domestic sales.
CANCELLATION_PREFIX = "C"
POSTAGE_CODE = "POST"
HOME_COUNTRY = "United Kingdom"

MONEY_TYPE = "decimal(38,2)"


def is_cancellation() -> Column:
    """Return whether the line is a cancellation. A null invoice number counts as a purchase."""
    return F.expr(
        f"invoice IS NOT NULL AND startswith(invoice, '{CANCELLATION_PREFIX}')"
    )


def is_postage() -> Column:
    """Return whether the line is a postage charge."""
    return F.expr(f"stock_code <=> '{POSTAGE_CODE}'")


def is_domestic(home_country: str = HOME_COUNTRY) -> Column:
    """Return whether the line is a domestic sale. A null country counts as international."""
    return F.col("country").eqNullSafe(home_country)


def cancel_flag() -> Column:
    """Return ``C`` for a cancellation and ``P`` for a purchase."""
    return F.when(is_cancellation(), "C").otherwise("P")


def postage_flag() -> Column:
    """Return ``Postage`` for a postage charge and ``No_postage`` otherwise."""
    return F.when(is_postage(), "Postage").otherwise("No_postage")


def invoice_day() -> Column:
    """Return the date part of ``invoice_date``, without time zone conversion."""
    return F.to_date("invoice_date")


def line_spend() -> Column:
    """Return quantity times price as a decimal, so sums are exact regardless of row order."""
    return F.expr("quantity * price")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_TYPE)
