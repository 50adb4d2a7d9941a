"""Column expressions for parsing, comparing and range-checking scalar values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, when
from pyspark.sql.types import DataType, DateType, FloatType, IntegralType, NumericType

from indexmill.functions.dates import parse_iso_date

# Spark's built-in casts are too permissive for cell values: they accept ' 12', '1d' and '1.5f' as numbers.
_INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"
_DECIMAL_PATTERN = r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|inf)\z"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    labels = [when(condition, label) for condition, label in cases]
    return coalesce(*labels) if labels else lit(None).cast("string")


def parse_cell(column: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``. Malformed values become null."""
    data_type = DataType.fromDDL(sql_type)
    value_expr = f"`{column}`"
    if isinstance(data_type, NumericType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        value_expr = f"IF({value_expr} RLIKE r'{pattern}', {value_expr}, NULL)"
    return expr(f"try_cast({value_expr} AS {sql_type})")


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def exceeds_tolerance(old: Column | str, new: Column | str, tolerance: float) -> Column:
    """Check whether two values, cast to double, differ by more than ``tolerance``.

    A NaN difference exceeds any tolerance. The result is null if either value is null.
    """
    old, new = (
        col(operand) if isinstance(operand, str) else operand for operand in (old, new)
    )
    return F.abs(new.cast("double") - old.cast("double")) > tolerance


def is_changed(
    old: Column, new: Column, target_type: DataType, tolerance: float
) -> Column:
    """Check whether ``new`` differs from the stored value. ``tolerance`` applies only to 32-bit floats."""
    if isinstance(target_type, FloatType):
        return exceeds_tolerance(old, new, tolerance)
    return old != new.cast(target_type)


def fails_cast(value: Column, target_type: DataType) -> Column:
    """Check whether casting a value to ``target_type`` would fail or overflow. Nulls never fail."""
    if isinstance(target_type, DateType):
        cast_failed = parse_iso_date(value.cast("string")).isNull()
    else:
        cast_value = value.try_cast(target_type)
        cast_failed = cast_value.isNull()
        if isinstance(target_type, FloatType):
            cast_failed |= is_finite(value.try_cast("double")) & ~is_finite(cast_value)
    return value.isNotNull() & cast_failed
