"""Jobs that validate rows against ordered rules, deduplicate by key and quarantine rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from indexmill.operators.groups import first_row_per_key
from indexmill.operators.validation import (
    validate_rows,
    first_failure_reason,
    with_date_text,
)
from indexmill.runtime import OutputFolders, write_and_count
from indexmill.settings import DUPLICATE_REASON, INDEX_CLEANING, CleanSettings, Rule
from indexmill.sinks.reports import save_rejected_rows
from indexmill.sources.tables import read_table

log = logging.getLogger(__name__)

# A stricter alternative to the standard rules, and a template for custom rules.
STRICT_RULES = (
    Rule("Date out of range", "index_date BETWEEN 199601 AND 203012"),
    Rule("Invalid month", "index_date % 100 BETWEEN 1 AND 12"),
    Rule("Non-numeric item ID", r"item_id RLIKE r'^[0-9]+\z'"),
    Rule("Empty description", "item_desc != ''"),
    Rule(
        "Untrimmed description",
        r"left(item_desc, 1) || right(item_desc, 1) NOT RLIKE r'\p{IsWhite_Space}'",
    ),
    Rule("Index out of range", "item_index BETWEEN 0 AND 1000"),
)


@dataclass(frozen=True)
class CleanedRows:
    """Result of a cleaning run: all rows with their ``reason``, plus retained and rejected counts."""

    checked: DataFrame
    rows_retained: int
    rejections: Mapping[str, int]

    @property
    def total_rows(self) -> int:
        return self.rows_retained + sum(self.rejections.values())

    def kept(self) -> DataFrame:
        return self.checked.filter("reason IS NULL").drop("reason")

    def rejected(self) -> DataFrame:
        return self.checked.filter("reason IS NOT NULL")


def clean_index_rows(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> DataFrame:
    """Validate and deduplicate the source rows for loading.

    Returns the valid row with the lowest ``row_id`` per month and item, with ``date`` formatted as
    YYYY-MM-01. Rejected rows are saved with their reasons, and the totals are logged.
    """
    retained = _clean_index_rows(spark, tables_dir, output_dir, cleaning).kept()
    return retained.select(
        "date", "item_id", "item_desc", "item_index", "source_file", "row_id"
    )


def quarantine_rows(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> DataFrame:
    """Quarantine the rows rejected during cleaning for review.

    Returns each rejected row with its first failure reason. Any rejected rows are also saved as a
    report.
    """
    rejected = _clean_index_rows(spark, tables_dir, output_dir, cleaning).rejected()
    return rejected.select(
        "row_id", "source_file", "date", "item_id", "item_desc", "item_index", "reason"
    )


def validate_custom_rules(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STRICT_RULES,
) -> DataFrame:
    """Validate the source rows against custom ordered rules, defaulting to ``STRICT_RULES``.

    Returns one row per ``row_id`` with its first failed rule, if any. Duplicates are not checked.
    Rejected rows are saved as a report.
    """
    validated = read_table(spark, tables_dir, "index_rows").withColumn(
        "reason", first_failure_reason(rules)
    )
    if not validated.filter("reason IS NOT NULL").isEmpty():
        save_rejected_rows(validated, OutputFolders.under(spark, output_dir).reports)
    return validated.selectExpr("row_id", "reason IS NULL AS passed", "reason")


def deduplicate_custom_key(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    key: Sequence[str] = ("name", "category", "date"),
) -> DataFrame:
    """Deduplicate shop prices on the ``key`` columns, using null-safe equality.

    Returns the row with the lowest ``row_id`` per key, with a ``duplicates`` count. The dropped
    duplicates are saved as a report.
    """
    prices = read_table(spark, tables_dir, "shop_prices")
    # Exact duplicates share a row_id, so only the file path and row index distinguish them.
    rows = prices.selectExpr("*", "_metadata.file_path", "_metadata.row_index")
    order_by = ["row_id", "row_index", "file_path"]
    first_rows = first_row_per_key(rows, key, order_by, duplicates="count(*) - 1")
    first_rows, counts = write_and_count(first_rows, {"repeated": "duplicates > 0"})
    if counts["repeated"]:
        duplicates = rows.join(first_rows, order_by, "left_anti").select(
            *prices.columns, lit(DUPLICATE_REASON).alias("reason")
        )
        save_rejected_rows(duplicates, OutputFolders.under(spark, output_dir).reports)
    return first_rows.select(*prices.columns, "duplicates")


def clean_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    report_dir: str,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> CleanedRows:
    """Validate ``rows`` once, save any rejected rows and log the totals.

    ``order_by`` lists the columns that define the read order; together they must uniquely identify a row.
    """
    reason = col("reason")
    reason_filters = {
        name: reason == name
        for name in [*(rule.reason for rule in cleaning.rules), DUPLICATE_REASON]
    }
    validated = with_date_text(validate_rows(rows, cleaning, order_by), cleaning)
    validated, counts = write_and_count(
        validated, {None: reason.isNull(), **reason_filters}
    )
    cleaned = CleanedRows(
        validated, counts.pop(None), {name: n for name, n in counts.items() if n}
    )
    if cleaned.rejections:
        save_rejected_rows(validated, report_dir)
    log.info("Retained %d of %d rows", cleaned.rows_retained, cleaned.total_rows)
    for name, n in cleaned.rejections.items():
        log.info("Rejected %d rows: %s", n, name)
    return cleaned


def _clean_index_rows(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    cleaning: CleanSettings,
) -> CleanedRows:
    report_dir = OutputFolders.under(spark, output_dir).reports
    return clean_rows(
        read_table(spark, tables_dir, "index_rows"), ["row_id"], report_dir, cleaning
    )


JOBS = (
    clean_index_rows,
    quarantine_rows,
    validate_custom_rules,
    deduplicate_custom_key,
)
