"""Date column expressions, all independent of the session time zone."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, expr, when


def format_month_start(yyyymm_col: str) -> Column:
    """Format a YYYYMM column as a YYYY-MM-01 string. Values of any other length are only cast to string."""
    digits = f"CAST(`{yyyymm_col}` AS STRING)"
    formatted = f"concat(substr({digits}, 1, 4), '-', substr({digits}, 5), '-01')"
    return expr(f"IF(length({digits}) = 6, {formatted}, {digits})")


def parse_month_start(yyyymm_col: str) -> Column:
    """Parse a YYYYMM column as the first day of the month. Invalid values become null."""
    year = f"`{yyyymm_col}` DIV 100"
    month = f"`{yyyymm_col}` % 100"
    is_valid = f"{year} BETWEEN 1000 AND 9999 AND {month} BETWEEN 1 AND 12"
    return expr(f"IF({is_valid}, make_date({year}, {month}, 1), NULL)")


def month_number(date_col: str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return expr(f"year(`{date_col}`) * 12 + month(`{date_col}`) - 1")


def month_number_to_date(months: Column | str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return add_months(expr("DATE '0000-01-01'"), months)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date in years 0001..9999. Invalid values become null."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def latest_first(timestamp: Column | str) -> Column:
    """Return a sort key that orders dates or timestamps newest first, with nulls last."""
    timestamp = col(f"`{timestamp}`") if isinstance(timestamp, str) else timestamp
    sort_key = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - timestamp.cast(
        "timestamp_ntz"
    )
    return coalesce(sort_key, expr("INTERVAL '100000000' DAY"))


def is_in_dates(column: str, dates: Iterable[datetime.date]) -> Column:
    """Build an IN filter that supports predicate pushdown, using one ``expr`` call for any number of ``dates``."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return expr(f"`{column}` IN ({literals})" if literals else "false")
