"""Reconstruct the history that upserts overwrite, using the delivered rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, lower, sha2, when

from indexmill.functions.values import exceeds_tolerance, is_finite, strip_whitespace
from indexmill.operators.graph import connected_components
from indexmill.operators.groups import apply_by_key_skew, salted_left_join
from indexmill.operators.merge import replay
from indexmill.operators.validation import MEASUREMENT_KEY, filter_valid_rows
from indexmill.runtime import checkpoint
from indexmill.settings import DESCRIPTION_RULES

_RUN_MONTH = "trunc(date(received_at), 'month') AS run_month"


def build_version_history(measurements: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per version of each measurement, with its validity interval (SCD Type 2).

    A version starts at a delivery that differs from the previous one. An ordinary key uses one
    window partition; a hot key, such as a catch-all id, is further partitioned by hour.
    """
    versions = apply_by_key_skew(
        measurements,
        MEASUREMENT_KEY,
        ordinary=lambda df: _detect_changes(
            _deduplicate_deliveries_by_sort(df), "item_id, date", tolerance
        ),
        hot=lambda df: _detect_changes_by_hour(_deduplicate_deliveries(df), tolerance),
    )
    return versions.selectExpr(
        "date",
        "item_id",
        "CAST(version_no AS INT)",
        "item_index",
        "received_at AS valid_from",
        "valid_to",
    )


def _deduplicate_deliveries(measurements: DataFrame) -> DataFrame:
    return measurements.groupBy(*MEASUREMENT_KEY, "received_at").agg(
        expr("min_by(item_index, row_id) AS item_index")
    )


def _deduplicate_deliveries_by_sort(measurements: DataFrame) -> DataFrame:
    """Deduplicate key-partitioned rows like ``_deduplicate_deliveries``, reusing the sort ``_detect_changes`` needs.

    Most deliveries are a single row, so an aggregate would hold nearly all of a task's rows in hash tables as well.
    """
    by_time = (
        "OVER (PARTITION BY item_id, date ORDER BY received_at, row_id NULLS LAST)"
    )
    is_first_row = (
        f"row_number() {by_time} = 1 OR NOT received_at <=> lag(received_at) {by_time}"
    )
    deduplicated = measurements.withColumn("opens_delivery", expr(is_first_row)).filter(
        "opens_delivery"
    )
    return deduplicated.selectExpr(
        *MEASUREMENT_KEY,
        "received_at",
        "IF(row_id IS NULL, NULL, item_index) AS item_index",
    )


def _detect_changes(
    deliveries: DataFrame, partition_by: str, tolerance: float
) -> DataFrame:
    """Keep each group's first delivery and those that change its value, adding ``version_no`` and ``valid_to``."""
    by_time = f"OVER (PARTITION BY {partition_by} ORDER BY received_at)"
    changed = exceeds_tolerance(
        expr(f"lag(item_index) {by_time}"), "item_index", tolerance
    )
    changes = (
        deliveries.withColumn("changed", changed)
        .filter("changed IS NOT FALSE")
        .drop("changed")
    )
    return changes.selectExpr(
        "*",
        f"row_number() {by_time} AS version_no",
        f"lead(received_at) {by_time} AS valid_to",
    )


def _detect_changes_by_hour(deliveries: DataFrame, tolerance: float) -> DataFrame:
    """Detect each key's changes in hourly buckets. Only each hour's first delivery enters the per-key window."""
    hour_key = [*MEASUREMENT_KEY, "hour"]
    partition_by = ", ".join(hour_key)
    hour_window = f"OVER (PARTITION BY {partition_by})"
    hourly = deliveries.selectExpr(
        "*", "unix_date(date(received_at)) * 24L + hour(received_at) AS hour"
    )
    hourly = hourly.selectExpr(
        "*", f"max_by(item_index, received_at) {hour_window} AS closing_index"
    )
    hourly = _detect_changes(hourly, partition_by, tolerance).selectExpr(
        "*", f"count(*) {hour_window} - 1 AS changes"
    )
    hourly = checkpoint(hourly)

    by_hour = "PARTITION BY item_id, date ORDER BY hour"
    later_hours = f"{by_hour} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    changed = exceeds_tolerance(
        expr(f"lag(closing_index) OVER ({by_hour})"), "item_index", tolerance
    )
    first_per_hour = hourly.filter("version_no = 1").withColumn(
        "opens_version", coalesce(changed, lit(True))
    )
    hour_boundaries = first_per_hour.selectExpr(
        *hour_key,
        "opens_version",
        f"sum(int(opens_version) + changes) OVER ({by_hour}) - changes AS opening_version",
        f"min(IF(opens_version, received_at, valid_to)) OVER ({later_hours}) AS later_change",
    )
    return (
        hourly.join(hour_boundaries, hour_key)
        .filter("opens_version OR version_no > 1")
        .selectExpr(
            *deliveries.columns,
            "opening_version + version_no - 1 AS version_no",
            "coalesce(valid_to, later_change) AS valid_to",
        )
    )


def as_of(measurements: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Return each measurement received before ``cutoff``, with its point-in-time and current values."""
    is_before_cutoff = col("received_at") < lit(str(cutoff)).cast("timestamp_ntz")
    recency = "struct(received_at, ~row_id)"
    return (
        measurements.withColumn("known", is_before_cutoff)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            expr(f"max_by(item_index, IF(known, {recency}, NULL)) AS index_then"),
            expr("max(IF(known, received_at, NULL)) AS received_then"),
            expr(f"max_by(item_index, {recency}) AS index_now"),
        )
        .filter("received_then IS NOT NULL")
        .select("date", "item_id", "index_then", "received_then", "index_now")
    )


def revision_sizes(measurements: DataFrame, tolerance: float) -> DataFrame:
    """Return the number of revised first releases and the mean revision percentage for each month.

    The signed mean shows whether first releases are biased. Non-finite values are excluded.
    """
    releases = measurements.filter(is_finite(col("item_index"))).groupBy(
        *MEASUREMENT_KEY
    )
    releases = releases.agg(
        expr("min_by(item_index, struct(received_at, row_id)) AS first"),
        expr("max_by(item_index, struct(received_at, ~row_id)) AS latest"),
    )
    revision = when(
        exceeds_tolerance("first", "latest", tolerance),
        expr("100 * (latest / first - 1)"),
    )
    return (
        releases.withColumn("revision", revision)
        .groupBy("date")
        .agg(
            expr("count(*) AS measurements"),
            expr("count_if(revision > 0) AS revised_up"),
            expr("count_if(revision < 0) AS revised_down"),
            expr("avg(revision) AS mean_revision_pct"),
            expr("avg(abs(revision)) AS mean_absolute_revision_pct"),
        )
    )


def release_lags(measurements: DataFrame, grace_days: int) -> DataFrame:
    """Compute the days from month end to first delivery per feed and month, and compare with the feed's median.

    Each feed's window partition holds only one row per month.
    """
    months = measurements.groupBy("feed_id", "date").agg(
        expr("min(received_at) AS first_received")
    )
    lags = months.selectExpr(
        "*", "datediff(date(first_received), last_day(date)) AS lag_days"
    )
    lags = lags.selectExpr(
        "*", "percentile(lag_days, 0.5) OVER (PARTITION BY feed_id) AS usual_lag_days"
    )
    return lags.selectExpr(
        "*", f"lag_days > usual_lag_days + {grace_days:d} AS is_late"
    )


def replay_monthly_loads(
    measurements: DataFrame, existing: DataFrame, tolerance: float
) -> DataFrame:
    """Replay one load per month of receipt. Existing rows are applied first, with a null ``run_month``."""
    batches = measurements.groupBy(*MEASUREMENT_KEY, expr(_RUN_MONTH))
    batches = batches.agg(expr("min_by(item_index, row_id) AS item_index"))
    loads = batches.unionByName(existing, allowMissingColumns=True)
    return replay(
        loads, MEASUREMENT_KEY, "run_month", {"item_index": "float"}, tolerance
    )


def monthly_load_counts(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Return row counts for each run of ``replay_monthly_loads``. The window holds only one row per month."""
    received = rows.selectExpr(_RUN_MONTH)
    combined = loads.select("run_month", "is_new", "is_update").unionByName(
        received, allowMissingColumns=True
    )
    runs = combined.groupBy("run_month").agg(
        expr("count_if(is_new IS NULL) AS rows_received"),
        expr("count(is_new) AS rows_loaded"),
        expr("count_if(is_new) AS new_measurements"),
        expr("count_if(is_update) AS updated_measurements"),
    )
    running_total = (
        "sum(new_measurements) OVER (ORDER BY run_month) AS measurement_count"
    )
    return runs.selectExpr("*", running_total).filter("run_month IS NOT NULL")


def build_description_history(batch: DataFrame) -> DataFrame:
    """Return each item's periods with an unchanged description. ``batch`` has one row per item and month."""
    by_date = "PARTITION BY item_id ORDER BY date"
    periods = (
        batch.selectExpr(
            "*",
            f"NOT item_desc <=> lag(item_desc) OVER ({by_date}) AS renamed",
            f"lead(date) OVER ({by_date}) IS NULL AS is_latest",
        )
        .selectExpr("*", f"CAST(count_if(renamed) OVER ({by_date}) AS INT) AS spell_no")
        .groupBy("item_id", "spell_no", "item_desc")
    )
    return periods.agg(
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("count(*) AS months"),
        expr("bool_or(is_latest) AS is_current"),
    )


def build_item_lineages(rows: DataFrame) -> DataFrame:
    """Group item ids linked by shared descriptions, returning each with its group's lowest id and size.

    Ids and descriptions are the nodes of a bipartite graph, so a description that many ids share
    needs one edge per id rather than one per pair.
    """
    descriptions = (
        rows.filter("item_id != ''").select("item_id", "item_desc").distinct()
    )
    edges = filter_valid_rows(descriptions, DESCRIPTION_RULES).select(
        expr("'id:' || item_id AS one"),
        concat(lit("label:"), sha2(lower(strip_whitespace("item_desc")), 256)).alias(
            "other"
        ),
    )
    ids = connected_components(edges).filter("startswith(node, 'id:')")
    ids = checkpoint(ids.selectExpr("substr(node, 4) AS item_id", "component"))
    lineages = ids.groupBy("component").agg(
        expr("min(item_id) AS lineage_id"), expr("count(*) AS lineage_size")
    )
    return salted_left_join(ids, lineages, ["component"], spread_by="item_id").drop(
        "component"
    )
