"""Operators on each item's monthly time series in the index table.

The table has one row per item and date, so an item's window partition is bounded at twelve rows
per year, regardless of table size. The same bound applies to windows over one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, broadcast, col, expr

from indexmill.functions.dates import month_number_to_date, month_number
from indexmill.operators.groups import number_rows, top_n_per_group
from indexmill.runtime import stage

ITEM_MONTH_WINDOW = "PARTITION BY item_id ORDER BY month"
MONTH_COLUMNS = {f"m{month:02d}": month for month in range(1, 13)}

_USABLE = "item_index > 0 AND item_index < float('inf')"


def usable_values(indices: DataFrame) -> DataFrame:
    """Return finite, positive month-start measurements, adding a ``month`` number and a double ``value``."""
    return (
        _filter_month_starts(indices)
        .filter(_USABLE)
        .selectExpr("*", "CAST(item_index AS DOUBLE) AS value")
    )


def ratio_to_lag(lag_months: int) -> Column:
    """Divide each value by the item's value exactly ``lag_months`` earlier; null if that month is missing."""
    frame = f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
    return expr(f"value / max(value) OVER ({ITEM_MONTH_WINDOW} {frame})")


def latest_values(items: DataFrame, values: DataFrame) -> DataFrame:
    """Return every item with the length, date range and latest value of its series."""
    item_stats = values.groupBy("item_id").agg(
        expr("count(*) AS months"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("max_by(item_index, date) AS last_index"),
    )
    is_current = col("last_date") == values.agg(F.max("date")).scalar()
    items_with_stats = items.join(
        item_stats.withColumn("is_current", is_current), "item_id", "left"
    )
    return items_with_stats.fillna({"months": 0, "is_current": False})


def compute_change_rates(values: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year percentage changes."""
    monthly, annual = (100 * (ratio_to_lag(months) - 1) for months in (1, 12))
    return values.select(
        "date",
        "item_id",
        "item_index",
        monthly.alias("monthly_pct"),
        annual.alias("annual_pct"),
    )


def summarize_annual_rates(values: DataFrame, trim_pct: int) -> DataFrame:
    """Compute each month's exact trimmed mean and median of annual rates, and the share of positive rates.

    Each month has a rate for every item, so the ranking is distributed across tasks.
    """
    annual_rates = stage(
        compute_change_rates(values)
        .filter("annual_pct IS NOT NULL")
        .selectExpr("date", "item_id", "annual_pct AS rate")
    )
    # Safe to broadcast: there is only one row per month.
    item_counts = broadcast(
        annual_rates.groupBy("date").agg(expr("count(*) AS n_items"))
    )
    ranked = number_rows(annual_rates, ["date"], ["rate", "item_id"], "place").join(
        item_counts, "date"
    )
    ranked = ranked.selectExpr("*", "least(place, n_items + 1 - place) AS from_an_end")
    return ranked.groupBy("date", "n_items").agg(
        expr(
            f"avg(IF(from_an_end > {trim_pct:d} * n_items DIV 100, rate, NULL)) AS trimmed_pct"
        ),
        expr("avg(IF(2 * from_an_end >= n_items, rate, NULL)) AS median_pct"),
        expr("count_if(rate > 0) / n_items AS rising_share"),
    )


def seasonally_adjust(values: DataFrame, min_years: int) -> DataFrame:
    """Apply classical multiplicative decomposition with a centred twelve-month moving average, in one shuffle."""
    window_13m, window_11m = (
        f"OVER ({ITEM_MONTH_WINDOW} RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"
        for radius in (6, 5)
    )
    season_window = "OVER (PARTITION BY item_id, season)"
    item_window = "OVER (PARTITION BY item_id)"
    trends = values.selectExpr(
        "*",
        "month % 12 AS season",
        f"IF(count(*) {window_13m} = 13, (sum(value) {window_13m} + sum(value) {window_11m}) / 24, NULL) AS trend",
    )
    factors = trends.selectExpr(
        "*",
        f"IF(count(trend) {season_window} >= {min_years:d}, median(value / trend) {season_window}, NULL) AS raw_factor",
        f"month = min(month) {season_window} AS opens_season",
    ).selectExpr("*", "IF(opens_season, raw_factor, NULL) AS once")
    return factors.selectExpr(
        "*",
        f"IF(count(once) {item_window} = 12, raw_factor / avg(once) {item_window}, NULL) AS seasonal_factor",
    ).selectExpr(
        "date",
        "item_id",
        "trend",
        "seasonal_factor",
        "value / seasonal_factor AS adjusted_index",
    )


def rebase_series(values: DataFrame, base_year: int) -> DataFrame:
    """Rescale each series to average 100 in ``base_year``, dropping series with no data in that year."""
    in_base_year = values.filter(
        f"date BETWEEN make_date({base_year:d}, 1, 1) AND make_date({base_year:d}, 12, 1)"
    )
    base_means = in_base_year.groupBy("item_id").agg(
        expr("avg(value) AS base"), expr("count(*) AS base_months")
    )
    return values.join(base_means, "item_id").selectExpr(
        "date", "item_id", "100 * value / base AS rebased_index", "base_months"
    )


def period_means(values: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of each item's monthly values per quarter and per year."""
    with_periods = values.selectExpr(
        "*", "year(date) AS year", "quarter(date) AS quarter"
    )
    grouping_sets = [["item_id", "year", "quarter"], ["item_id", "year"]]
    period_stats = with_periods.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr("count(*) AS months"),
        expr("avg(value) AS mean_index"),
        expr("min(item_index) AS min_index"),
        expr("max(item_index) AS max_index"),
    )
    return period_stats.selectExpr(
        "item_id",
        "concat_ws('q', lpad(year, 4, '0'), string(quarter)) AS period",
        "months",
        "mean_index",
        "min_index",
        "max_index",
        "months = IF(quarter IS NULL, 12, 3) AS complete",
    )


def largest_moves(values: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most extreme year-over-year ratios per month and ``direction``."""
    moves = values.select(
        "date", "item_id", ratio_to_lag(12).alias("annual_ratio")
    ).filter("annual_ratio != 1")
    moves = moves.selectExpr("*", "IF(annual_ratio > 1, 'up', 'down') AS direction")
    most_extreme_first = [
        expr("IF(annual_ratio > 1, -annual_ratio, annual_ratio)"),
        "item_id",
    ]
    return top_n_per_group(
        moves, ["date", "direction"], most_extreme_first, limit, spread_by="item_id"
    )


def find_gaps(indices: DataFrame) -> DataFrame:
    """Find runs of missing or unusable months between two usable values of an item."""
    numbered = _filter_month_starts(indices).selectExpr(
        "*", f"row_number() OVER ({ITEM_MONTH_WINDOW}) AS place"
    )
    intervals = numbered.filter(_USABLE).selectExpr(
        "item_id",
        "month + 1 AS first_missing",
        f"lead(month) OVER ({ITEM_MONTH_WINDOW}) - 1 AS last_missing",
        f"lead(place) OVER ({ITEM_MONTH_WINDOW}) - place - 1L AS unusable_rows",
    )
    return intervals.filter("first_missing <= last_missing").select(
        "item_id",
        month_number_to_date("first_missing").alias("gap_start"),
        month_number_to_date("last_missing").alias("gap_end"),
        expr("last_missing - first_missing + 1 AS months"),
        "unusable_rows",
    )


def fill_missing_months(values: DataFrame) -> DataFrame:
    """Fill the gaps in each series, returning both forward-filled and linearly interpolated values."""
    intervals = values.selectExpr(
        "item_id",
        "month",
        "value",
        f"coalesce(lead(month) OVER ({ITEM_MONTH_WINDOW}) - month, 1) AS distance",
        f"coalesce(lead(value) OVER ({ITEM_MONTH_WINDOW}) - value, 0) AS rise",
    )
    return intervals.selectExpr(
        "*", "explode(sequence(0, distance - 1)) AS step"
    ).select(
        month_number_to_date(expr("month + step")).alias("date"),
        "item_id",
        expr("step > 0 AS filled"),
        expr("value AS carried_index"),
        expr("value + rise * step / distance AS interpolated_index"),
    )


def find_outliers(
    values: DataFrame, radius: int, factor: float, min_neighbours: int
) -> DataFrame:
    """Find values more than ``factor`` times above or below the median of their neighbours within ``radius`` months."""
    window_values = f"collect_list(value) OVER ({ITEM_MONTH_WINDOW} RANGE BETWEEN {radius:d} PRECEDING AND {radius:d} FOLLOWING)"
    value = col("value")
    median = col("local_median")
    # Prefilter on the cheaper min and max: a value far from the median is also far from one of them.
    candidates = values.withColumn("around", expr(window_values)).filter(
        (value > array_min("around") * factor) | (value * factor < array_max("around"))
    )
    with_median = candidates.selectExpr(
        "*",
        "sort_array(filter(around, (x, i) -> i + 1 != array_position(around, value))) AS others",
        "size(around) - 1L AS neighbours",
        "(get(others, int((neighbours - 1) DIV 2)) + get(others, int(neighbours DIV 2))) / 2 AS local_median",
    )
    is_outlier = (value > median * factor) | (value * factor < median)
    return with_median.filter(
        is_outlier & (col("neighbours") >= min_neighbours)
    ).selectExpr(
        "date",
        "item_id",
        "item_index",
        "neighbours",
        "local_median",
        "value / local_median AS ratio",
    )


def compute_turnover(indices: DataFrame) -> DataFrame:
    """Count the continuing, entering, re-entering and dropped basket items per calendar year."""
    item_years = indices.selectExpr("item_id", "year(date) AS year").distinct()
    yearly_counts = (
        item_years.selectExpr(
            "year", "year - lag(year) OVER (PARTITION BY item_id ORDER BY year) AS away"
        )
        .groupBy("year")
        .agg(
            expr("count(*) AS basket_items"),
            expr("count_if(away = 1) AS continuing"),
            expr("count_if(away IS NULL) AS entering"),
            expr("count_if(away > 1) AS re_entering"),
        )
    )
    dropped_expr = (
        "lag(basket_items, 1, 0L) OVER (ORDER BY year) - continuing AS dropped"
    )
    return with_empty_periods(yearly_counts, "year").selectExpr("*", dropped_expr)


def pivot_by_month(indices: DataFrame) -> DataFrame:
    """Pivot to one row per item and year, with the stored values in columns ``m01`` to ``m12``."""
    monthly = _filter_month_starts(indices).selectExpr(
        "item_id", "year(date) AS year", "month(date) AS month", "item_index"
    )
    aggs = [
        expr(f"max(IF(month = {month}, item_index, NULL)) AS {name}")
        for name, month in MONTH_COLUMNS.items()
    ]
    return monthly.groupBy("item_id", "year").agg(*aggs)


def with_empty_periods(totals: DataFrame, period_col: str) -> DataFrame:
    """Add zero-filled rows for gaps in ``totals``, which must have one row per year or month number."""
    gap_expr = f"coalesce(lead({period_col}) OVER (ORDER BY {period_col}) - {period_col} - 1, 0) AS _missing"
    value_exprs = [
        f"IF(_step = 0, {name}, 0) AS {name}"
        for name in totals.columns
        if name != period_col
    ]
    return (
        totals.selectExpr("*", gap_expr)
        .selectExpr("*", "explode(sequence(0, _missing)) AS _step")
        .selectExpr(f"{period_col} + _step AS {period_col}", *value_exprs)
    )


def _filter_month_starts(indices: DataFrame) -> DataFrame:
    return indices.filter("day(date) = 1").withColumn("month", month_number("date"))
