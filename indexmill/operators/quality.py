"""Compute data quality metrics and profiles for ingested rows.

A key with n valid rows has one retained row and n - 1 duplicates, regardless of row order. The
counts here rely on that to avoid flagging individual rows as duplicates.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    percentile_approx,
    regexp_replace,
    struct,
    xxhash64,
)

from indexmill.functions.values import exceeds_tolerance, strip_whitespace
from indexmill.operators.groups import (
    apply_by_key_skew,
    salted_left_join,
    top_n_per_group,
)
from indexmill.operators.validation import (
    MEASUREMENT_KEY,
    first_failure_reason,
    is_broken,
    get_valid_measurements,
    filter_valid_rows,
)
from indexmill.runtime import checkpoint
from indexmill.settings import (
    DATE_RULES,
    DESCRIPTION_RULES,
    DUPLICATE_REASON,
    ID_RULES,
    VALUE_RULES,
    CleanSettings,
    Rule,
)

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%; an accuracy of 2000 gives a rank error of 0.05%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000

_COMPARED_VALUES = {
    "kept_index": "min_by(item_index, row_id)",
    "min_index": "min(item_index)",
    "max_index": "max(item_index)",
}


def reason_counts(df: DataFrame, settings: CleanSettings) -> DataFrame:
    """Return the row count ``n`` and ``share`` of all rows for each rejection reason."""
    totals = _outcome_counts(
        df, first_failure_reason(settings.rules), settings.duplicate_key
    ).selectExpr(
        "sum(n + kept) AS total",
        "collect_list(struct(reason, n)) FILTER (WHERE n > 0) AS reasons",
    )
    return totals.selectExpr("inline(reasons)", "total").selectExpr(
        "reason", "n", "n / total AS share"
    )


def compute_run_metrics(records: DataFrame, settings: CleanSettings) -> DataFrame:
    """Count the files, rows and rejections in parsed ``records`` in one pass, as ``measure`` and ``n``."""
    file_status = "CASE WHEN error IS NOT NULL THEN 'failed_files' WHEN row_no = 0 THEN 'successful_files' END"
    label = coalesce(F.expr(file_status), first_failure_reason(settings.rules))
    counts = _outcome_counts(records, label, settings.duplicate_key)
    counts = counts.selectExpr(
        "*", "reason IN ('failed_files', 'successful_files') AS of_files"
    )
    metric_exprs = {
        "total_files": "IF(of_files, n, 0)",
        "successful_files": "IF(reason = 'successful_files', n, 0)",
        "failed_files": "IF(reason = 'failed_files', n, 0)",
        "total_rows": "IF(of_files, 0, n + kept)",
        "rows_retained": "kept",
    }
    base_metrics = ", ".join(
        f"struct('{name}' AS reason, coalesce(sum({expr}), 0) AS n)"
        for name, expr in metric_exprs.items()
    )
    rejection_metrics = (
        "collect_list(struct(reason, n)) FILTER (WHERE n > 0 AND NOT of_files)"
    )
    return counts.selectExpr(
        f"inline(array({base_metrics}) || {rejection_metrics}) AS (measure, n)"
    )


def _outcome_counts(
    df: DataFrame, reason: Column, duplicate_key: Sequence[str]
) -> DataFrame:
    """Count rows per ``reason`` as ``n``.

    Rows with a null reason share one output row, split into duplicates (``n``) and ``kept``.
    """
    key_exprs = [
        F.expr(f"IF(reason IS NULL, `{name}`, NULL)") for name in duplicate_key
    ]
    per_key = df.withColumn("reason", reason).groupBy("reason", *key_exprs).count()
    per_reason = per_key.groupBy("reason").agg(
        F.expr("sum(count) AS total"),
        F.expr(f"sum(IF(reason IS NULL, {1 if key_exprs else 'count'}, 0)) AS kept"),
    )
    return per_reason.selectExpr(
        f"coalesce(reason, '{DUPLICATE_REASON}') AS reason", "total - kept AS n", "kept"
    )


def rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only that rule.

    Rows are counted by their combination of failed rules, and the metrics are derived from that
    small aggregate.
    """
    flags = [f"broke_{rule_no}" for rule_no in range(1, len(rules) + 1)]
    patterns = df.groupBy(
        *[is_broken(rule).alias(flag) for rule, flag in zip(rules, flags)]
    ).count()
    patterns = patterns.selectExpr(
        "*",
        f"array_position(array({', '.join(flags)}), true) AS first_broken",
        f"size(array_remove(array({', '.join(flags)}), false)) AS n_broken",
    )

    def count_rows_where(condition: str, alias: str) -> Column:
        return F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {alias}")

    per_rule = [
        struct(
            F.expr(f"{rule_no} AS rule_no"),
            lit(rule.reason).alias("reason"),
            count_rows_where(flag, "failing_rows"),
            count_rows_where(f"first_broken = {rule_no}", "first_failures"),
            count_rows_where(f"{flag} AND n_broken = 1", "sole_failures"),
        )
        for rule_no, (rule, flag) in enumerate(zip(rules, flags), start=1)
    ]
    return patterns.agg(array(*per_rule).alias("rules")).select(inline("rules"))


def file_scores(df: DataFrame, settings: CleanSettings) -> DataFrame:
    """Return each source file's retained, invalid and duplicate row counts and its top failure reason."""
    reasons = list(dict.fromkeys(rule.reason for rule in settings.rules))
    reason = col("reason")
    per_file = (
        df.select("source_file", first_failure_reason(settings.rules).alias("reason"))
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr("count(reason) AS invalid_rows"),
            array(*[count_if(reason == name) for name in reasons]).alias("by_rule"),
        )
    )
    valid_by_key = filter_valid_rows(df, settings.rules).groupBy(
        *settings.duplicate_key or ["row_id"]
    )
    retained_counts = (
        valid_by_key.agg(F.expr("min_by(source_file, row_id) AS source_file"))
        .groupBy("source_file")
        .count()
    )
    scores = per_file.join(retained_counts, "source_file", "left").withColumn(
        "reasons", lit(reasons)
    )
    return scores.selectExpr(
        "source_file",
        "total_rows",
        "coalesce(count, 0) AS kept_rows",
        "invalid_rows",
        "total_rows - invalid_rows - kept_rows AS duplicate_rows",
        "invalid_rows / total_rows AS invalid_share",
        "IF(invalid_rows > 0, reasons[array_position(by_rule, array_max(by_rule)) - 1], NULL) AS top_reason",
    )


def key_conflicts(df: DataFrame, tolerance: float) -> DataFrame:
    """Summarize duplicate measurement keys and flag those whose values differ beyond ``tolerance``."""
    duplicates = apply_by_key_skew(
        get_valid_measurements(df),
        MEASUREMENT_KEY,
        ordinary=_summarize_duplicates_by_sort,
        hot=_summarize_duplicates,
    )
    return duplicates.withColumn(
        "conflicting", exceeds_tolerance("min_index", "max_index", tolerance)
    )


def _summarize_duplicates(measurements: DataFrame) -> DataFrame:
    """Aggregate counts and values per duplicate key, distributing each key's distinct counts across tasks."""
    per_key = measurements.groupBy("date", "item_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT source_file) AS n_files"),
        F.expr("count(DISTINCT item_desc) AS n_descriptions"),
        *[F.expr(expr).alias(name) for name, expr in _COMPARED_VALUES.items()],
    )
    return per_key.filter("n_rows > 1")


def _summarize_duplicates_by_sort(measurements: DataFrame) -> DataFrame:
    """Compute ``_summarize_duplicates`` with a single sort, for rows already partitioned by key.

    Spark triples the rows for two distinct counts, and with few rows per key its hash tables hold nearly all of them.
    """
    window_spec = "PARTITION BY item_id, date ORDER BY source_file"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    duplicates = measurements.selectExpr(
        "*",
        f"count(*) {unbounded_window} AS n_rows",
        f"row_number() OVER ({window_spec}) AS place",
        f"lag(source_file) OVER ({window_spec}) AS previous_file",
    ).filter("n_rows > 1")
    summary = duplicates.selectExpr(
        "date",
        "item_id",
        "n_rows",
        f"count(nullif(source_file, previous_file)) {unbounded_window} AS n_files",
        f"bigint(size(collect_set(item_desc) {unbounded_window})) AS n_descriptions",
        *[
            f"{expr} {unbounded_window} AS {name}"
            for name, expr in _COMPARED_VALUES.items()
        ],
        "place",
    )
    return summary.filter("place = 1").drop("place")


def backfill_descriptions(df: DataFrame, items: DataFrame) -> DataFrame:
    """Return the measurements that have no description in any row, backfilled from the item table."""
    candidates = get_valid_measurements(df, DATE_RULES + ID_RULES + VALUE_RULES)
    per_key = candidates.groupBy(*MEASUREMENT_KEY).agg(
        bool_and(reduce(operator.or_, map(is_broken, DESCRIPTION_RULES))).alias(
            "never_described"
        ),
        F.expr("min_by(item_index, row_id) AS item_index"),
        F.expr("min(row_id) AS row_id"),
    )
    backfilled = per_key.filter("never_described").join(
        filter_valid_rows(items, DESCRIPTION_RULES), "item_id"
    )
    return backfilled.select("date", "item_id", "item_desc", "item_index", "row_id")


def id_variants(df: DataFrame) -> DataFrame:
    """Find ids that differ from a more frequent id only by leading zeros or surrounding whitespace."""
    normalized_id = regexp_replace(strip_whitespace("item_id"), "^0+", "")
    id_counts = (
        df.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.expr("count(*) AS n_rows"))
    )
    id_counts = checkpoint(id_counts.withColumn("bare_id", normalized_id))
    canonical_ids = id_counts.groupBy("bare_id").agg(
        F.expr("min_by(item_id, struct(-n_rows, item_id)) AS usual_id"),
        F.expr("max(n_rows) AS usual_rows"),
    )
    variants = salted_left_join(
        id_counts, canonical_ids, ["bare_id"], spread_by="item_id"
    ).filter("item_id != usual_id")
    return variants.select("item_id", "n_rows", "usual_id", "usual_rows")


def sample_per_reason(rejected: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows per reason by lowest ``row_id`` hash, which is unbiased and deterministic."""
    sampled = top_n_per_group(
        rejected,
        ["reason"],
        [xxhash64(lit(seed), "row_id"), "row_id"],
        sample_size,
        "row_id",
    )
    return sampled.join(rejected.groupBy("reason").count(), "reason").selectExpr(
        "reason",
        "row_number() OVER (PARTITION BY reason ORDER BY row_id) AS sample_no",
        "row_id",
        "source_file",
        "count AS reason_rows",
    )


def estimate_distinct_items(df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct item counts per month, per year and overall.

    One scan builds a HyperLogLog sketch per month; these are merged for the years and the total.
    Ids are hashed first because the sketch ignores empty strings.
    """
    monthly_sketches = (
        filter_valid_rows(df, DATE_RULES + ID_RULES)
        .groupBy("index_date")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"hll_sketch_agg(xxhash64(item_id), {_SKETCH_BITS}) AS items"),
        )
    )
    period_expr = "explode(array(string(index_date), string(index_date DIV 100), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("n", "items", period_expr)
        .groupBy("period")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(items)) AS distinct_items"),
        )
    )


def estimate_quantiles(df: DataFrame) -> DataFrame:
    """Return the count and approximate ``QUANTILES`` of finite, positive values for each month in the data."""
    valid_rows = filter_valid_rows(df, DATE_RULES + VALUE_RULES).filter(
        "item_index < double('inf')"
    )
    estimates = percentile_approx(
        "item_index", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly = valid_rows.groupBy("index_date").agg(
        F.expr("count(*) AS n"), estimates.alias("estimates")
    )
    return monthly.selectExpr(
        "index_date",
        "n",
        *[f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
    )
