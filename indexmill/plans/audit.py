"""Read-only jobs that audit the warehouse tables and reconcile them with the source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import audit
from indexmill.operators.validation import clean_batch
from indexmill.settings import DEFAULT_TOLERANCE, INDEX_STAR
from indexmill.sinks.store import TableStore
from indexmill.sinks.warehouse import preview_tables, compute_table_stats
from indexmill.sources.tables import read_table


def warehouse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the warehouse tables.

    Returns one row with both row counts and the date range. Also logs a preview of each table.
    """
    items = read_table(spark, tables_dir, "stored_items")
    indices = read_table(spark, tables_dir, "stored_indices")
    preview_tables(items, indices, INDEX_STAR)
    return compute_table_stats(items, indices, INDEX_STAR)


def changed_indices(
    spark: SparkSession, tables_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Preview the published index values that a load would update.

    Returns one row per stored measurement whose first valid source value differs by more than ``tolerance``.
    """
    batch = clean_batch(
        read_table(spark, tables_dir, "index_rows"), "item_index", "source_file"
    )
    changes = audit.find_value_mismatches(
        batch, read_table(spark, tables_dir, "stored_indices"), tolerance
    )
    return changes.selectExpr(
        "date",
        "item_id",
        "stored_index",
        "new_index",
        "new_index - stored_index AS difference",
        "source_file",
    )


def orphan_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the items that must be added before the source measurements can be loaded.

    Returns one row per source ID missing from the item table, with its latest description and the
    date range of its measurements.
    """
    batch = clean_batch(read_table(spark, tables_dir, "index_rows"), "item_desc")
    return audit.find_orphan_items(batch, read_table(spark, tables_dir, "stored_items"))


def reconcile_warehouse(
    spark: SparkSession, tables_dir: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Reconcile the index table with the source rows by month.

    Returns one row per date. Each item is counted in exactly one of ``only_stored``,
    ``only_delivered``, ``stored_null``, ``differing`` or ``agreeing``.
    """
    batch = clean_batch(read_table(spark, tables_dir, "index_rows"), "item_index")
    return audit.reconcile(
        batch, read_table(spark, tables_dir, "stored_indices"), tolerance
    )


def check_warehouse_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the warehouse tables for primary and foreign key violations and for unused items.

    Returns one row per ``problem`` type, even if it does not occur, with the affected item and row
    counts and an example ID.
    """
    items = read_table(spark, tables_dir, "stored_items")
    indices = read_table(spark, tables_dir, "stored_indices")
    return audit.check_key_constraints(items, indices)


def list_unused_folders(spark: SparkSession, location: str) -> DataFrame:
    """List the folders under a warehouse or stream ``location`` that can be deleted to reclaim space.

    Returns one row per folder used only by older versions or aborted jobs. Run this only when no
    job is writing there: in-progress writes are not yet committed and would also be listed.
    """
    return TableStore(spark, location).unused_folders()


JOBS = (
    warehouse_stats,
    changed_indices,
    orphan_measurements,
    reconcile_warehouse,
    check_warehouse_keys,
    list_unused_folders,
)
