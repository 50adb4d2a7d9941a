"""Row validation against ordered rules, and deduplication.

All rules are combined into one expression and evaluated in a single pass. ``order_by`` lists the
columns that define the read order; together they must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, row_number, when

from indexmill.functions.dates import parse_month_start, format_month_start
from indexmill.functions.values import all_of, first_matching_label
from indexmill.operators.groups import first_row_per_key, detect_hot_keys, is_sampled
from indexmill.runtime import stage
from indexmill.settings import DUPLICATE_REASON, STANDARD_RULES, CleanSettings, Rule

MEASUREMENT_KEY = ("item_id", "date")


def is_broken(rule: Rule) -> Column:
    """Return a column that is true where the rule's condition is false or null."""
    return ~_rule_condition(rule).eqNullSafe(True)


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first failed rule, or null if the row passes all rules."""
    return first_matching_label((is_broken(rule), rule.reason) for rule in rules)


def filter_valid_rows(
    df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Keep rows that pass every rule, using a plain conjunction to allow predicate pushdown."""
    return df.filter(all_of(map(_rule_condition, rules)))


def validate_rows(
    df: DataFrame, settings: CleanSettings, order_by: Sequence[str]
) -> DataFrame:
    """Add a ``reason`` to every row: the first failed rule, a duplicate key, or null if retained.

    Invalid rows are not shuffled; valid rows are shuffled once. Regular keys are deduplicated with
    a window. For hot keys, the first row is found by aggregation and joined back on ``order_by``,
    so no single task receives all duplicates. ``df`` is read several times, so stage expensive inputs.
    """
    validated = df.withColumn("reason", first_failure_reason(settings.rules))
    key = settings.duplicate_key
    if not key:
        return validated

    def flag_duplicates(valid: DataFrame, is_duplicate: Column) -> DataFrame:
        return valid.select(
            *df.columns, when(is_duplicate, DUPLICATE_REASON).alias("reason")
        )

    # Stage the invalid rows and the sample for hot key detection in a single pass.
    staged = stage(
        validated.withColumn("_probed", is_sampled()).filter(
            "reason IS NOT NULL OR _probed"
        )
    )
    invalid = staged.filter("reason IS NOT NULL").drop("_probed")
    valid = filter_valid_rows(df, settings.rules)
    is_window_duplicate = (
        row_number().over(Window.partitionBy(*key).orderBy(*order_by)) > 1
    )
    is_hot = detect_hot_keys(staged.filter("_probed"), key, drawn=True)
    if is_hot is None:
        return flag_duplicates(valid, is_window_duplicate).union(invalid)
    hot_rows = valid.filter(is_hot)
    first_rows = first_row_per_key(
        hot_rows.select(*dict.fromkeys([*key, *order_by])), key, order_by
    ).select(*order_by, expr("true AS _first"))
    hot_rows = flag_duplicates(
        hot_rows.join(first_rows, list(order_by), "left"), isnull("_first")
    )
    return (
        flag_duplicates(valid.filter(~is_hot), is_window_duplicate)
        .union(hot_rows)
        .union(invalid)
    )


def with_date_text(validated: DataFrame, settings: CleanSettings) -> DataFrame:
    """Replace the month column with a string ``date`` column.

    Rows that passed the rules are formatted as YYYY-MM-01. Other rows keep the raw number, since
    it may be the cause of the failure.
    """
    month_col = settings.month_column
    if month_col is None:
        return validated
    is_invalid = col("reason") != DUPLICATE_REASON
    date = when(is_invalid, col(month_col).cast("string")).otherwise(
        format_month_start(month_col)
    )
    return validated.withColumn(month_col, date).withColumnRenamed(month_col, "date")


def get_valid_measurements(
    df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return valid index rows, including duplicates, with the first day of the month as ``date``."""
    return filter_valid_rows(df, rules).withColumn(
        "date", parse_month_start("index_date")
    )


def clean_batch(
    df: DataFrame, *columns: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return ``item_id``, ``date`` and ``columns`` from the first valid index row per item and month."""
    projected = get_valid_measurements(df, rules).select(
        *MEASUREMENT_KEY, *columns, "row_id"
    )
    return first_row_per_key(projected, MEASUREMENT_KEY, ["row_id"]).drop("row_id")


def _rule_condition(rule: Rule) -> Column:
    return expr(rule.condition) if isinstance(rule.condition, str) else rule.condition
