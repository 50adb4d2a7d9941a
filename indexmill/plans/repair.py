"""Repair item and index tables that were written without key constraints."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, isnull, lit, struct

from indexmill.operators.groups import salted_left_join
from indexmill.operators.validation import MEASUREMENT_KEY, validate_rows
from indexmill.runtime import (
    OutputFolders,
    run_in_parallel,
    create_small_dataframe,
    stage,
    write_and_count,
)
from indexmill.settings import (
    DUPLICATE_REASON,
    INDEX_STAR,
    CleanSettings,
    Rule,
    StarLayout,
)
from indexmill.sinks.reports import save_report
from indexmill.sinks.warehouse import Warehouse
from indexmill.sources.tables import read_table

log = logging.getLogger(__name__)

_ITEM_CHECKS = CleanSettings(
    [Rule("Null key", "item_id IS NOT NULL")], duplicate_key=["item_id"]
)
_INDEX_CHECKS = CleanSettings(
    [
        Rule("Null key", "item_id IS NOT NULL AND date IS NOT NULL"),
        Rule("Missing item", "has_item"),
    ],
    duplicate_key=MEASUREMENT_KEY,
)
_REPLACED = "Replaced"


def repair_warehouse(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Rebuild a warehouse from restored tables, removing null keys, duplicate keys and orphaned rows.

    Deduplication keeps the last written row per key, as in an upsert. Rejected rows are saved
    with their table name and reason, along with a count report. Valid rows are loaded into the
    warehouse under ``output_dir`` with the usual key and referential integrity checks. Returns
    one row per valid measurement, with its ``row_id`` and item description.
    """
    folders = OutputFolders.under(spark, output_dir)
    items, indices = (
        read_table(spark, tables_dir, name)
        for name in ("restored_items", "restored_indices")
    )
    item_ids = items.selectExpr("item_id", "true AS has_item").distinct()
    (items, item_counts), (indices, index_counts) = run_in_parallel(
        spark,
        partial(_stage_with_rejection_reasons, items, _ITEM_CHECKS),
        lambda: _stage_with_rejection_reasons(
            stage(salted_left_join(indices, item_ids, ["item_id"], spread_by="row_id")),
            _INDEX_CHECKS,
        ),
    )
    valid_items = items.filter("reason IS NULL")
    valid_indices = indices.filter("reason IS NULL")
    warehouse = Warehouse(spark, folders.warehouse, star_layout)
    with warehouse.store.transaction():
        warehouse.create_tables()
        run_in_parallel(
            spark,
            partial(warehouse.upsert, valid_items, valid_indices),
            partial(
                _report_rejected_rows,
                star_layout.entity_table,
                items,
                item_counts,
                folders.reports,
            ),
            partial(
                _report_rejected_rows,
                star_layout.measurement_table,
                indices.drop("has_item"),
                index_counts,
                folders.reports,
            ),
        )
    enriched_indices = valid_indices.join(
        valid_items.select("item_id", "item_desc"), "item_id"
    )
    return enriched_indices.select(
        "date", "item_id", "item_desc", "item_index", "row_id"
    )


def _stage_with_rejection_reasons(
    rows: DataFrame, checks: CleanSettings
) -> tuple[DataFrame, dict[str, int]]:
    """Stage the rows with a rejection ``reason`` column and return them with the row count per outcome."""
    validated = validate_rows(
        rows.withColumn("age", bitwise_not("row_id")), checks, ["age"]
    ).drop("age")
    reasons = [*(rule.reason for rule in checks.rules), _REPLACED]
    outcome_conditions = {
        "Kept": isnull("reason"),
        **{reason: col("reason") == reason for reason in reasons},
    }
    return write_and_count(
        validated.replace(DUPLICATE_REASON, _REPLACED, "reason"), outcome_conditions
    )


def _report_rejected_rows(
    table: str, checked: DataFrame, counts: dict[str, int], report_dir: str
) -> None:
    log.info(
        "Repaired %s: %s",
        table,
        ", ".join(f"{n} {outcome}" for outcome, n in counts.items()),
    )
    totals = [(table, *outcome_count) for outcome_count in counts.items()]
    totals = create_small_dataframe(
        checked.sparkSession, totals, "table string, outcome string, n_rows bigint"
    )
    save_report(totals.coalesce(1), report_dir, f"repair_counts_{table}")
    if counts["Kept"] < sum(counts.values()):
        row_struct = struct(*checked.drop("reason").columns).alias("row")
        rejected_rows = checked.filter("reason IS NOT NULL").select(
            lit(table).alias("table"), row_struct, "reason"
        )
        save_report(rejected_rows, report_dir, f"set_aside_{table}")


JOBS = (repair_warehouse,)
