"""Read-only jobs that measure the data quality of the delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import quality
from indexmill.operators.validation import validate_rows
from indexmill.runtime import checkpoint
from indexmill.settings import (
    DEFAULT_TOLERANCE,
    INDEX_CLEANING,
    STANDARD_RULES,
    CleanSettings,
    Rule,
)
from indexmill.sources.tables import read_table


def problem_counts(
    spark: SparkSession, tables_dir: str, cleaning: CleanSettings = INDEX_CLEANING
) -> DataFrame:
    """Count rejected rows by rejection reason.

    Returns one row per observed reason, with its row count and share of all rows. Each row is counted
    under its first reason only.
    """
    return quality.reason_counts(read_table(spark, tables_dir, "index_rows"), cleaning)


def rule_failure_counts(
    spark: SparkSession, tables_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Evaluate each validation rule independently to show how many rows relaxing it would recover.

    Returns one row per rule, with counts of the rows that fail it, fail it first, and fail only
    that rule.
    """
    return quality.rule_failures(read_table(spark, tables_dir, "index_rows"), rules)


def duplicate_key_conflicts(
    spark: SparkSession, tables_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Distinguish harmless duplicates from conflicting values that keep-first deduplication would hide.

    Returns one row per month and item with multiple valid rows. ``conflicting`` is true if the range
    of their values exceeds ``tolerance``.
    """
    return quality.key_conflicts(read_table(spark, tables_dir, "index_rows"), tolerance)


def file_quality_scorecard(
    spark: SparkSession, tables_dir: str, cleaning: CleanSettings = INDEX_CLEANING
) -> DataFrame:
    """Score data quality per file to identify the files and publishers with the most rejected rows.

    Returns one row per source file: retained, invalid and duplicate row counts, and its most violated rule.
    """
    return quality.file_scores(read_table(spark, tables_dir, "index_rows"), cleaning)


def recover_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover otherwise valid rows by backfilling their missing descriptions from the item table.

    Returns one row per month and item that has no valid row, so the result can be appended to a clean batch.
    """
    rows = read_table(spark, tables_dir, "index_rows")
    items = read_table(spark, tables_dir, "stored_items")
    return quality.backfill_descriptions(rows, items)


def sample_quarantine(
    spark: SparkSession,
    tables_dir: str,
    size: int = 100,
    seed: int = 0,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> DataFrame:
    """Draw a uniform random sample of rejected rows per reason for manual review.

    Returns up to ``size`` rows per reason. The sample is deterministic for a given input and ``seed``,
    regardless of partitioning or row order.
    """
    validated = validate_rows(
        read_table(spark, tables_dir, "index_rows"), cleaning, ["row_id"]
    )
    rejected = checkpoint(
        validated.filter("reason IS NOT NULL").select("reason", "row_id", "source_file")
    )
    return quality.sample_per_reason(rejected, size, seed)


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor basket size cheaply with approximate distinct item counts, accurate to a few percent.

    Returns one row per month (YYYYMM), per year (YYYY) and for 'all', with the exact row count and
    the estimated number of distinct IDs.
    """
    return quality.estimate_distinct_items(read_table(spark, tables_dir, "index_rows"))


def approx_index_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of the index values to help detect months delivered on the wrong scale.

    Returns one row per month, with five approximate percentiles of its finite, positive values.
    """
    return quality.estimate_quantiles(read_table(spark, tables_dir, "index_rows"))


def item_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find IDs with extra zeros or spaces, which pass validation and would load as separate items.

    Returns one row per variant, with the most frequent form of the same ID and the row count of each.
    """
    return quality.id_variants(read_table(spark, tables_dir, "index_rows"))


JOBS = (
    problem_counts,
    rule_failure_counts,
    duplicate_key_conflicts,
    file_quality_scorecard,
    recover_quarantined_rows,
    sample_quarantine,
    approx_distinct_items,
    approx_index_quantiles,
    item_id_variants,
)
