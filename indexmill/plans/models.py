"""Jobs that fit models to the index table: price levels, forecasts, seasonality and replacement items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import seasonality
from indexmill.operators.descriptions import find_replacements
from indexmill.operators.price_indices import time_product_dummy
from indexmill.plans.series import read_index_values
from indexmill.sources.tables import read_table


def time_product_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate a time-product dummy headline index, including items with gaps that monthly chaining skips.

    Returns one row per month, with the level from a least-squares fit of item and month effects to log
    values. The first month is 100; months not connected to it through shared items have no level.
    """
    return time_product_dummy(read_index_values(spark, tables_dir))


def forecast_indices(
    spark: SparkSession, tables_dir: str, min_history: int = 24
) -> DataFrame:
    """Backtest a one-year forecast for each current item based on its trend and seasonality.

    The latest twelve months are held out. Returns one row per holdout month and item with at least
    ``min_history`` months of training data, with the forecast and the ``actual`` value.
    """
    return seasonality.backtest_forecasts(
        read_index_values(spark, tables_dir), min_history
    )


def cluster_seasonal_patterns(
    spark: SparkSession, tables_dir: str, clusters: int = 5, min_years: int = 3
) -> DataFrame:
    """Cluster basket items by seasonal pattern, such as sales periods or harvest cycles.

    Returns one row per item with at least ``min_years`` of changes for every calendar month, with its
    seasonal ``amplitude`` and k-means cluster.
    """
    profiles = seasonality.seasonal_profiles(
        read_index_values(spark, tables_dir), min_years
    )
    return seasonality.cluster_profiles(profiles, clusters).select(
        "item_id", "amplitude", "cluster_no"
    )


def match_replacement_items(
    spark: SparkSession,
    tables_dir: str,
    min_similarity: float = 0.55,
    max_gap_months: int = 12,
) -> DataFrame:
    """Match discontinued items to likely replacements so that their series can be linked.

    Returns one row per item whose series ends before the table's latest month. The replacement is the
    item with the most similar description among those introduced within ``max_gap_months`` of the
    series end, or null if none reaches ``min_similarity``.
    """
    items = read_table(spark, tables_dir, "stored_items")
    indices = read_table(spark, tables_dir, "stored_indices")
    return find_replacements(items, indices, min_similarity, max_gap_months)


JOBS = (
    time_product_index,
    forecast_indices,
    cluster_seasonal_patterns,
    match_replacement_items,
)
