"""Column expressions for parsing paths and extracting reporting periods from published file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

_EXTENSION = r"(?<=[^/])\.[^./]*\z"

# Quarter, month and year patterns for a cleaned file name, in priority order.
_PERIOD_FORMS = (r"\d{4}q[1-4]", r"\d{4}(?:0[1-9]|1[0-2])", r"(?<=itemindices)\d{4}")
_YEAR_PATTERN = r"19\d\d|20\d\d|2100"

# The atomic group prevents backtracking: only each pattern's leftmost match is checked for a plausible year.
_PERIOD = "|".join(
    f"^(?>.*?(?={form}))(?={_YEAR_PATTERN})({form}).*" for form in _PERIOD_FORMS
)
_PERIOD_REPLACEMENT = "$1$2$3"


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def url_file_name(url_col: str) -> Column:
    """Return the last segment of a URL, ignoring trailing slashes."""
    return base_name(expr(f"trim(TRAILING '/' FROM `{url_col}`)"))


def folder_name(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def extension(path: Column | str) -> Column:
    """Return the lowercase file extension, including the dot. A leading dot does not start an extension."""
    return lower(regexp_extract(path, _EXTENSION, 0))


def stem(name: Column | str) -> Column:
    """Return the file name without its extension."""
    return regexp_replace(name, _EXTENSION, "")


def is_zip(name: Column | str) -> Column:
    """Check whether a file name or URL ends with ``.zip`` (case-sensitive)."""
    return endswith(name, lit(".zip"))


def extract_period(name: Column | str) -> Column:
    """Extract the period (YYYYqN, YYYYMM or YYYY) from a file name, or an empty string if there is none."""
    return regexp_replace(
        _alphanumeric_stem(name), _PERIOD + "|.+", _PERIOD_REPLACEMENT
    )


def normalized_name(name: Column | str) -> Column:
    """Return a canonical name for all versions of a file: its period, or else its lowercase alphanumeric stem."""
    return regexp_replace(_alphanumeric_stem(name), _PERIOD, _PERIOD_REPLACEMENT)


def file_category(normalized_col: str) -> Column:
    """Classify normalized file names as 'yearly', 'quarterly', 'monthly' or 'unknown'."""
    return expr(rf"""CASE WHEN `{normalized_col}` RLIKE r'^\d{{4}}\z' THEN 'yearly'
                  WHEN `{normalized_col}` RLIKE r'^\d{{4}}.*q' THEN 'quarterly'
                  WHEN `{normalized_col}` RLIKE r'^\d{{6}}\z' THEN 'monthly'
                  ELSE 'unknown' END""")


def member_category(normalized_col: Column) -> Column:
    """Classify an archive member as 'quarterly', 'monthly' or 'other'. Any name containing 'q' is quarterly."""
    return (
        when(normalized_col.contains("q"), "quarterly")
        .when(normalized_col.rlike(r"^\d{6}\z"), "monthly")
        .otherwise("other")
    )


def _alphanumeric_stem(name: Column | str) -> Column:
    return lower(regexp_replace(name, _EXTENSION + r"|[^\p{L}\p{N}]", ""))
