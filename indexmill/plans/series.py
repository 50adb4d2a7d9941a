"""Jobs that analyse each item's monthly time series in the index table.

Unless stated otherwise, jobs use only valid values: finite, positive and dated on the first of a month.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import series
from indexmill.operators.price_indices import chained_jevons
from indexmill.runtime import OutputFolders, make_run_timestamp
from indexmill.sources.tables import read_table

log = logging.getLogger(__name__)


def latest_item_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each item with its latest index value and the date range of its series.

    Returns one row per stored item. ``is_current`` is true if its series includes the table's latest month.
    """
    return series.latest_values(
        read_table(spark, tables_dir, "stored_items"),
        read_index_values(spark, tables_dir),
    )


def inflation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year percentage changes from index levels.

    Returns one row per value. A rate is null if its comparison month is missing.
    """
    return series.compute_change_rates(read_index_values(spark, tables_dir))


def underlying_inflation(
    spark: SparkSession, tables_dir: str, trim_pct: int = 15
) -> DataFrame:
    """Compute trimmed-mean inflation, median inflation and the share of items with rising prices.

    Returns one row per month that has year-over-year rates. The trimmed mean excludes the lowest
    and highest ``trim_pct`` percent of those rates. All statistics are exact.
    """
    return series.summarize_annual_rates(read_index_values(spark, tables_dir), trim_pct)


def seasonally_adjust_indices(
    spark: SparkSession, tables_dir: str, min_years: int = 3
) -> DataFrame:
    """Decompose each series into a trend and seasonal factors, and remove the seasonality.

    Returns one row per value. ``trend`` requires six months on either side. An item gets seasonal factors,
    normalised to a mean of 1, only if every calendar month has a trend in at least ``min_years`` years.
    """
    return series.seasonally_adjust(read_index_values(spark, tables_dir), min_years)


def rebase_indices(
    spark: SparkSession, tables_dir: str, base_year: int = 2018
) -> DataFrame:
    """Rebase each series to a mean of 100 in ``base_year`` so that series are comparable.

    Returns one row per value for items with data in that year; ``base_months`` counts their base-year values.
    """
    return series.rebase_series(read_index_values(spark, tables_dir), base_year)


def period_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each item's series by quarter and by year.

    Returns one row per item and period (YYYYqN or YYYY), with the mean, minimum, maximum and a
    ``complete`` flag.
    """
    return series.period_means(read_index_values(spark, tables_dir))


def chained_basket_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate all items into a chained Jevons index that is not distorted by basket turnover.

    Returns one row per month. ``link`` is the geometric mean of the month-over-month ratios of items
    present in both months, and the index is 100 times the cumulative product of the links.
    """
    return chained_jevons(read_index_values(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Rank each month's ``limit`` largest year-over-year increases and decreases.

    Returns one row per month, ``direction`` and rank. Ties are broken by ascending item ID.
    """
    movers = series.largest_moves(read_index_values(spark, tables_dir), limit)
    enriched_movers = movers.join(
        read_table(spark, tables_dir, "stored_items"), "item_id", "left"
    )
    return enriched_movers.select(
        "date", "direction", "rank_no", "item_id", "item_desc", "annual_ratio"
    )


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps in each series, such as those caused by seasonality, suspensions or invalid values.

    Returns one row per run of consecutive missing months between two of an item's values, with the
    count of invalid rows stored in that range.
    """
    return series.find_gaps(read_table(spark, tables_dir, "stored_indices"))


def fill_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing months for methods that require a complete series.

    Returns one row per item and month from its first value to its last. Months flagged as ``filled``
    get both a forward-filled and a linearly interpolated value.
    """
    return series.fill_missing_months(read_index_values(spark, tables_dir))


def index_outliers(
    spark: SparkSession,
    tables_dir: str,
    reach: int = 3,
    factor: float = 2.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Detect outliers, such as misplaced decimal points, by comparing values with a rolling median.

    Returns one row per value that differs by more than a factor of ``factor`` from the median of the
    item's other values within ``reach`` months. At least ``min_neighbours`` such values are required.
    """
    return series.find_outliers(
        read_index_values(spark, tables_dir), reach, factor, min_neighbours
    )


def basket_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the annual turnover of items in the basket.

    Returns one row per year, with counts of continuing, entering, re-entering and dropped items. An
    item is in a year's basket if it has any stored row in that year, valid or not.
    """
    return series.compute_turnover(read_table(spark, tables_dir, "stored_indices"))


def export_year_matrix(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the index table by month and export it in wide format for spreadsheet users.

    Returns one row per item and year, with all stored values, valid or not, in columns ``m01`` to
    ``m12``. The Parquet directory name includes the run timestamp.
    """
    pivoted = series.pivot_by_month(read_table(spark, tables_dir, "stored_indices"))
    matrix = pivoted.join(
        read_table(spark, tables_dir, "stored_items"), "item_id", "left"
    )
    matrix = matrix.select("item_id", "year", "item_desc", *series.MONTH_COLUMNS)
    path = f"{OutputFolders.under(spark, output_dir).exports}/year_matrix_{make_run_timestamp()}"
    matrix.write.parquet(path)
    log.info("Exported the year matrix to %s", path)
    return spark.read.schema(matrix.schema).parquet(path)


def read_index_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the valid values from the stored index table."""
    return series.usable_values(read_table(spark, tables_dir, "stored_indices"))


JOBS = (
    latest_item_indices,
    inflation_rates,
    underlying_inflation,
    seasonally_adjust_indices,
    rebase_indices,
    period_averages,
    chained_basket_index,
    top_movers,
    series_gaps,
    fill_series_gaps,
    index_outliers,
    basket_turnover,
    export_year_matrix,
)
