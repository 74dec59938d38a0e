"""Calendar month helpers: ``yyyy-MM`` strings for input and output, integers inside jobs.

A month number is ``12 * year + month - 1``, so month arithmetic is integer arithmetic. Months
are derived from the wall-clock date and never depend on the session time zone.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
UNKNOWN_MONTH = "unknown"


def parse_month(text: str) -> int:
    """Parse a ``yyyy-MM`` string into a month number. Raise ``ValueError`` for any other input."""
    if not isinstance(text, str) or not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"a month must be written yyyy-MM, got {text!r}")
    return int(text[:4]) * 12 + int(text[5:]) - 1


def parse_months(months: Iterable[str]) -> list[int]:
    """Parse a non-empty list of months into sorted, distinct month numbers."""
    if isinstance(months, str):
        raise ValueError(f"expected a list of months, got the single text {months!r}")
    numbers = sorted({parse_month(month) for month in months})
    if not numbers:
        raise ValueError("the list of months is empty")
    return numbers


def format_month(number: int) -> str:
    """Format a month number as ``yyyy-MM``."""
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Return all months from ``first`` to ``last``, inclusive."""
    return [
        format_month(number)
        for number in range(parse_month(first), parse_month(last) + 1)
    ]


def months_before(month: str, count: int) -> list[str]:
    """Return the ``count`` months immediately before ``month``, oldest first."""
    end = parse_month(month)
    return [format_month(number) for number in range(end - count, end)]


def is_month(col_name: str) -> Column:
    """Return whether the column exactly matches ``yyyy-MM``, or false if it is null."""
    return F.coalesce(F.col(col_name).rlike(rf"\A{MONTH_PATTERN}\z"), F.lit(False))


def month_number_from_text(col_name: str) -> Column:
    """Convert a ``yyyy-MM`` column to a month number."""
    year = F.substring(col_name, 1, 4)
    month = F.substring(col_name, 6, 2)
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def month_number(col_name: str) -> Column:
    """Convert a date or timestamp column to a month number."""
    return F.expr(f"year({col_name}) * 12 + month({col_name}) - 1")


def timestamp_to_month_text(timestamp: Column | str) -> Column:
    """Format a date or timestamp column as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def month_number_to_text(col_name: str) -> Column:
    """Format a month-number column as ``yyyy-MM``, preserving nulls."""
    return timestamp_to_month_text(
        F.expr(f"make_date(int(floor({col_name} / 12)), pmod({col_name}, 12) + 1, 1)")
    )


def month_or_unknown(month: Column) -> Column:
    """Replace the null month of undated lines with ``UNKNOWN_MONTH``."""
    return F.coalesce(month, F.lit(UNKNOWN_MONTH))


def is_in_month_range(first: int | None, last: int | None) -> Column:
    """Return whether a line's month is in ``first..last``, inclusive. ``None`` means unbounded.

    The filter compares the raw timestamp with constants to allow predicate pushdown.
    """

    def month_start_sql(number: int) -> str:
        return f"make_timestamp_ntz({number // 12}, {number % 12 + 1}, 1, 0, 0, 0)"

    predicates = ["invoice_date IS NOT NULL"]
    if first is not None:
        predicates.append(f"invoice_date >= {month_start_sql(first)}")
    if last is not None:
        predicates.append(f"invoice_date < {month_start_sql(last + 1)}")
    return F.expr(" AND ".join(predicates))
