"""Forecasting and clustering based on each item's seasonal price pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log

from indexmill.functions.dates import month_number_to_date
from indexmill.operators.series import ITEM_MONTH_WINDOW, ratio_to_lag
from indexmill.runtime import checkpoint, run_in_parallel

HORIZON = 12

# A price that more than doubles or halves between two observations is treated as a recording error.
_PLAUSIBLE_FACTOR = 2
# Each k-means iteration lowers the cost, so no iteration limit is needed: it converges once the
# centroids move only by rounding error.
_KMEANS_MAX_ITER = 2**31 - 1
_KMEANS_TOLERANCE = 1e-9
_KMEANS_SEEDS = (1, 2, 3)


def backtest_forecasts(values: DataFrame, min_history: int) -> DataFrame:
    """Hold out the latest twelve months and return their forecasts with the ``actual`` values.

    The model is a seasonal random walk: each calendar month applies the item's mean log change
    for that month, which also captures the trend. A change across a gap of up to a year is spread
    evenly over the gap's months. Implausible changes are excluded from training, and an implausible
    last value is replaced by the median of the last three.
    """
    origin = values.agg(F.max("month") - HORIZON).scalar()
    observations = values.withColumn("origin", origin).selectExpr(
        "item_id",
        "origin",
        "item_index",
        "value",
        "month - origin AS ahead",
        f"month - lag(month) OVER ({ITEM_MONTH_WINDOW}) AS gap",
        f"lag(value, 1) OVER ({ITEM_MONTH_WINDOW}) AS before",
        f"lag(value, 2) OVER ({ITEM_MONTH_WINDOW}) AS before_that",
    )
    plausible_range = f"BETWEEN 1D / {_PLAUSIBLE_FACTOR} AND {_PLAUSIBLE_FACTOR}"
    observations = observations.selectExpr(
        "*",
        f"IF(ahead <= 0 AND gap <= 12 AND value / before {plausible_range}, ln(value / before) / gap, NULL) AS change",
        "greatest(least(value, before), least(greatest(value, before), before_that)) AS median",
    )
    steps = range(1, HORIZON + 1)
    change_exprs = [
        f"coalesce(avg(IF(pmod(ahead - {step}, 12) < gap, change, NULL)), 0)"
        for step in steps
    ]
    actual_exprs = [f"max(IF(ahead = {step}, item_index, NULL))" for step in steps]
    models = observations.groupBy("item_id", "origin").agg(
        expr("count_if(ahead <= 0) AS history"),
        expr(
            f"max(IF(ahead = 0, IF(value / median {plausible_range}, value, median), NULL)) AS level"
        ),
        expr(f"array({', '.join(change_exprs)}) AS changes"),
        expr(f"array({', '.join(actual_exprs)}) AS actuals"),
    )
    forecast_steps = models.filter(
        f"level IS NOT NULL AND history >= {min_history:d}"
    ).selectExpr("*", "posexplode(actuals) AS (step, actual)")
    return forecast_steps.select(
        month_number_to_date(expr("origin + step + 1")).alias("date"),
        "item_id",
        expr(
            "level * exp(aggregate(slice(changes, 1, step + 1), 0D, (sum, x) -> sum + x)) AS forecast"
        ),
        "actual",
    )


def seasonal_profiles(values: DataFrame, min_years: int) -> DataFrame:
    """Compute each item's median log change per calendar month, centred on zero.

    Only items with at least ``min_years`` changes in every calendar month get a ``profile``.
    """
    changes = values.select(
        "item_id", expr("month % 12 AS season"), log(ratio_to_lag(1)).alias("change")
    )
    medians = (
        changes.groupBy("item_id", "season")
        .agg(expr("median(change) AS median"), expr("count(change) AS years"))
        .filter(col("years") >= min_years)
        .groupBy("item_id")
        .agg(
            expr("sort_array(collect_list(struct(season, median))).median AS medians"),
            expr("avg(median) AS mean"),
        )
    )
    return medians.filter("size(medians) = 12").selectExpr(
        "item_id",
        "array_max(medians) - array_min(medians) AS amplitude",
        "transform(medians, x -> x - mean) AS profile",
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no`` using k-means, keeping the best of several seeds to avoid poor local minima."""
    profiles = checkpoint(
        profiles.withColumn("profile", array_to_vector(col("profile")))
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))

    def make_fit_task(seed: int):
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_KMEANS_MAX_ITER,
            tol=_KMEANS_TOLERANCE,
            solver="row",
        )
        k_means.setFeaturesCol("profile").setPredictionCol("cluster_no")
        return lambda: k_means.fit(profiles)

    models = run_in_parallel(profiles.sparkSession, *map(make_fit_task, _KMEANS_SEEDS))
    return min(models, key=lambda model: model.summary.trainingCost).transform(profiles)
