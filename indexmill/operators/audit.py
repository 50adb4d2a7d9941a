"""Read-only audits that compare a validated batch with the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexmill.functions.values import exceeds_tolerance
from indexmill.operators.merge import merge
from indexmill.operators.validation import MEASUREMENT_KEY


def find_value_mismatches(
    measurements: DataFrame, stored: DataFrame, tolerance: float
) -> DataFrame:
    """Return measurements whose ``new_index`` differs from ``stored_index`` by more than ``tolerance``."""
    incoming = measurements.withColumnRenamed("item_index", "new_index")
    joined = incoming.join(
        stored.withColumnRenamed("item_index", "stored_index"), list(MEASUREMENT_KEY)
    )
    return joined.filter(exceeds_tolerance("stored_index", "new_index", tolerance))


def find_orphan_items(batch: DataFrame, items: DataFrame) -> DataFrame:
    """Return batch items missing from the item table, aggregating to one row per item before the anti join."""
    item_summary = batch.groupBy("item_id").agg(
        F.expr("max_by(item_desc, date) AS item_desc"),
        F.expr("count(*) AS measurements"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )
    return item_summary.join(items, "item_id", "left_anti")


def reconcile(batch: DataFrame, stored: DataFrame, tolerance: float) -> DataFrame:
    """Count, per date, the unmatched keys on each side and the matched keys by comparison result."""
    return (
        merge(stored, batch, MEASUREMENT_KEY, tolerance)
        .groupBy("date")
        .agg(
            F.expr("count_if(action = 'untouched') AS only_stored"),
            F.expr("count_if(action = 'inserted') AS only_delivered"),
            F.expr(
                "count_if(action = 'same' AND previous_item_index IS NULL) AS stored_null"
            ),
            F.expr("count_if(action = 'updated') AS differing"),
            F.expr(
                "count_if(action = 'same' AND previous_item_index IS NOT NULL) AS agreeing"
            ),
        )
    )


def check_key_constraints(items: DataFrame, indices: DataFrame) -> DataFrame:
    """Return one row per key constraint, with violation counts (``items``, ``n_rows``) and an ``example_id``.

    Counts from both tables are unioned and aggregated per item, which avoids a join.
    """
    key_counts = indices.groupBy(*MEASUREMENT_KEY).agg(
        F.expr("count(*) AS measurements"), F.expr("0 AS entries")
    )
    combined = key_counts.union(items.selectExpr("item_id", "NULL", "0", "1"))
    violation_exprs = {
        "null_key": "sum(IF(item_id IS NULL OR date IS NULL, measurements, 0) + IF(item_id IS NULL, entries, 0))",
        "repeated_item": "greatest(sum(entries) - 1, 0)",
        "repeated_measurement": "sum(greatest(measurements - 1, 0))",
        "measurement_without_item": "IF(sum(entries) = 0, sum(measurements), 0)",
        "item_without_measurement": "IF(sum(measurements) = 0, sum(entries), 0)",
    }
    per_item = combined.groupBy("item_id").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in violation_exprs.items()]
    )
    stack_args = ", ".join(
        f"'{name}', count_if({name} > 0), coalesce(sum({name}), 0), min(IF({name} > 0, item_id, NULL))"
        for name in violation_exprs
    )
    return per_item.selectExpr(
        f"stack({len(violation_exprs)}, {stack_args}) AS (problem, items, n_rows, example_id)"
    )
