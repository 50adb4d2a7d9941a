"""Compute aggregate price indices across items."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log

from indexmill.functions.dates import parse_iso_date, month_number_to_date, month_number
from indexmill.operators.groups import first_row_per_key
from indexmill.operators.series import ratio_to_lag, with_empty_periods
from indexmill.runtime import checkpoint

# For up to 200 years of months, the dense month-by-month matrix (46 MB) is built in one pass.
_DENSE_MONTHS = 2400
_CELLS_PER_CHUNK = 4_000_000

LinearMap = Callable[[np.ndarray], np.ndarray]


def chained_jevons(prices: DataFrame) -> DataFrame:
    """Compute the cumulative product of each month's geometric mean price ratio over matched items."""
    log_changes = prices.select("month", log(ratio_to_lag(1)).alias("change"))
    monthly = log_changes.groupBy("month").agg(
        expr("count(change) AS matched_items"),
        expr("coalesce(avg(change), 0) AS mean_change"),
    )
    return with_empty_periods(monthly, "month").select(
        month_number_to_date("month").alias("date"),
        "matched_items",
        expr("exp(mean_change) AS link"),
        expr("100 * exp(sum(mean_change) OVER (ORDER BY month)) AS chained_index"),
    )


def bilateral_indices(sales: DataFrame) -> DataFrame:
    """Compute month-over-month Laspeyres, Paasche and Fisher indices per category.

    Rows are deduplicated by item and day, keeping the latest batch. An item's monthly price is
    its unit value.
    """
    parsed = (
        sales.withColumn("date", parse_iso_date(col("date")))
        .drop("name")
        .dropna(subset=["item_id", "date"])
    )
    latest_sales = first_row_per_key(
        parsed, ["item_id", "date"], [expr("~batch_no"), "row_id"]
    ).filter(
        "category IS NOT NULL AND price > 0 AND price < double('inf') AND quantity BETWEEN 1 AND 2147483647"
    )
    monthly = latest_sales.groupBy(
        "item_id", "category", month_number("date").alias("month")
    ).agg(
        expr("sum(quantity) AS q1"), expr("sum(price * quantity) / sum(quantity) AS p1")
    )
    window = "OVER (PARTITION BY item_id, category ORDER BY month)"
    matched = monthly.selectExpr(
        "*",
        f"lag(month) {window} AS month0",
        f"lag(p1) {window} AS p0",
        f"lag(q1) {window} AS q0",
    ).filter("month0 = month - 1")
    indices = matched.groupBy(
        "category", month_number_to_date("month").alias("month")
    ).agg(
        expr("count(*) AS matched_items"),
        expr("sum(p1 * q0) / sum(p0 * q0) AS laspeyres"),
        expr("sum(p1 * q1) / sum(p0 * q1) AS paasche"),
    )
    return indices.selectExpr("*", "sqrt(laspeyres * paasche) AS fisher")


def time_product_dummy(
    prices: DataFrame, max_dense_months: int = _DENSE_MONTHS
) -> DataFrame:
    """Estimate monthly price levels by a least-squares fit of log value = item effect + month effect.

    Demeaning each series removes the item effects and leaves one equation per month. Spark sums
    the coefficients over items; only vectors with one entry per month are collected to the driver.
    Above ``max_dense_months`` months the solver is matrix-free and scans the items on every
    iteration. Months not connected to the first month through shared items get a null level.
    """
    series = prices.groupBy("item_id").agg(
        expr("collect_list(struct(month, ln(value) AS level)) AS points"),
        expr("avg(ln(value)) AS mean"),
    )
    series = checkpoint(series.drop("item_id"))
    totals = (
        series.selectExpr("mean", "inline(points)")
        .groupBy("month")
        .agg(expr("count(*) AS n_items"), expr("sum(level - mean) AS deviation"))
        .toArrow()
        .sort_by("month")
    )
    months, n_items, deviation = (column.to_numpy() for column in totals.columns)
    effects = np.full(len(months), np.nan)
    if len(months):
        overlap = _overlap_operator(
            series.select("points.month"), months, dense=len(months) <= max_dense_months
        )
        connected = _connected_to_first_month(overlap, len(months))
        free_mask = connected & (months > months[0])
        solution = _conjugate_gradient(
            lambda x: free_mask * (n_items * x - overlap(x)),
            free_mask * deviation,
            n_items,
        )
        effects[connected] = solution[connected]
    levels = totals.append_column(
        "price_level", pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    )
    result = prices.sparkSession.createDataFrame(levels)
    return result.select(
        month_number_to_date("month").alias("date"), "n_items", "price_level"
    )


def _overlap_operator(
    item_months: DataFrame, months: np.ndarray, dense: bool
) -> LinearMap:
    """Return a linear operator that averages x over each item's months, then sums the averages per month."""
    if dense:
        return _overlap_product(item_months, months, None).dot
    return lambda x: _overlap_product(item_months, months, x[:, None])[:, 0]


def _overlap_product(
    item_months: DataFrame, months: np.ndarray, factor: np.ndarray | None
) -> np.ndarray:
    """Compute the overlap matrix, multiplied by ``factor`` if given, from per-partition partial sums."""
    shape = (len(months), len(months) if factor is None else factor.shape[1])
    chunk_rows = max(_CELLS_PER_CHUNK // len(months), 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.column(0).slice(start, chunk_rows)
                lengths = chunk.value_lengths().to_numpy()
                incidence = np.zeros((len(chunk), len(months)))
                incidence[
                    np.repeat(np.arange(len(chunk)), lengths),
                    months.searchsorted(chunk.flatten()),
                ] = 1
                total += (incidence.T / lengths) @ (
                    incidence if factor is None else incidence @ factor
                )
        nonzero_idx = total.nonzero()
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, nonzero_idx), pa.array(total[nonzero_idx])], ["i", "j", "x"]
        )

    sums = (
        item_months.mapInArrow(compute_partial_sums, "i bigint, j bigint, x double")
        .groupBy("i", "j")
        .sum("x")
    )
    row_idx, col_idx, cell_sums = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    product = np.zeros(shape)
    product[row_idx, col_idx] = cell_sums
    return product


def _connected_to_first_month(overlap: LinearMap, n_months: int) -> np.ndarray:
    connected = np.arange(n_months) == 0
    while (expanded := overlap(connected.astype(float)) > 0).sum() > connected.sum():
        connected = expanded
    return connected


def _conjugate_gradient(
    matvec: LinearMap, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` using a diagonal ``preconditioner``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    error = residual @ direction
    tolerance = error * 1e-26
    while error > tolerance:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    return solution
