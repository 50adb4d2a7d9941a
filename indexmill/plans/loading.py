"""Jobs that load delivered rows or landed files into the item and index tables.

All jobs write to the warehouse under their ``output_dir``. Missing tables are initialized from
``stored_items`` or ``stored_indices``, which are referenced rather than copied and never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from indexmill.operators import history
from indexmill.operators.groups import MAX_BROADCAST_KEYS, filter_by_key_hash
from indexmill.operators.merge import entity_rows, merge
from indexmill.operators.validation import clean_batch, get_valid_measurements
from indexmill.plans.cleaning import clean_rows
from indexmill.plans.files import clean_files, read_files
from indexmill.runtime import (
    OutputFolders,
    run_in_parallel,
    create_small_dataframe,
    stage,
)
from indexmill.settings import (
    INDEX_CLEANING,
    INDEX_FILES,
    INDEX_STAR,
    STANDARD_RULES,
    CleanSettings,
    FileLayout,
    Rule,
    StarLayout,
)
from indexmill.sinks.store import Table
from indexmill.sinks.warehouse import LOADED_FILES, LINEAGE_COLUMN, Warehouse
from indexmill.sources.folders import list_folder, read_listed_files
from indexmill.sources.tables import (
    read_documents,
    read_table,
    repartition_documents,
    table_path,
)
from indexmill.sources.tabular import READING_ORDER, has_extension

log = logging.getLogger(__name__)

RUN_LOG = Table(
    "replayed_runs",
    {
        "run_month": "date",
        "rows_received": "bigint",
        "rows_loaded": "bigint",
        "new_measurements": "bigint",
        "updated_measurements": "bigint",
        "measurement_count": "bigint",
    },
)

_LOAD_REPORT = (
    "new_items bigint, updated_items bigint, new_measurements bigint, updated_measurements bigint, "
    "item_count bigint, measurement_count bigint, min_date date, max_date date"
)


class IncrementCounts(NamedTuple):
    files_loaded: int
    files_failed: int
    rows_kept: int
    new_measurements: int
    measurement_count: int


_INCREMENT_REPORT = ", ".join(f"{name} bigint" for name in IncrementCounts._fields)


def load_warehouse(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Upsert the cleaned delivered rows into the item and index tables and report load metrics.

    Returns one row: counts of new and updated items and measurements, table sizes and the date range.
    Every matched row is overwritten, but a value counts as updated only if it changes by more than
    the tolerance.
    """
    warehouse = open_warehouse(spark, tables_dir, output_dir, star_layout)
    return load_batch(stage_clean_batch(spark, tables_dir, rules), warehouse)


def rebuild_warehouse(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Run a full refresh of the item and index tables from the cleaned delivered rows.

    Returns the new index table with descriptions. The drop and load are committed atomically, so a
    failed rebuild leaves the existing tables intact.
    """
    warehouse = open_warehouse(spark, tables_dir, output_dir, star_layout)
    with warehouse.store.transaction():
        warehouse.create_tables(recreate=True)
        warehouse.load(stage_clean_batch(spark, tables_dir, rules))
    return warehouse.described_measurements()


def load_directory(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Reprocess the landed files without landing new ones, for example after a rule change.

    Cleans all landed files, upserts the retained rows and returns the index table with descriptions.
    If cleaning fails, nothing is loaded.
    """
    folders = OutputFolders.under(spark, output_dir)
    cleaned = clean_files(
        read_documents(spark, tables_dir, "landed_files"),
        folders.reports,
        file_layout,
        cleaning,
    )
    warehouse = open_warehouse(spark, tables_dir, folders.root, star_layout)
    warehouse.load(cleaned.kept())
    return warehouse.described_measurements()


def load_new_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[str | None] = ("2022-01-01", None, None),
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Run a series of incremental loads, each skipping files that are already loaded.

    Runs one load and returns one row of counts per cutoff. Each run considers the files landed before
    its cutoff, or all files if the cutoff is empty. Failed files are retried, and a run with no new
    files is not an error.
    """
    folders = OutputFolders.under(spark, output_dir)
    warehouse = open_warehouse(spark, tables_dir, folders.root, star_layout)
    files = read_table(spark, tables_dir, "landed_files").filter(
        has_extension(file_layout.extensions)
    )
    runs = []
    for run_no, cut_off in enumerate(cut_offs, start=1):
        eligible_files = (
            files.filter(col("landed_at") < lit(cut_off).cast("timestamp_ntz"))
            if cut_off
            else files
        )
        new_files = repartition_documents(
            _filter_files(
                eligible_files, find_unloaded_files(eligible_files, warehouse)
            )
        )
        runs.append(
            (
                run_no,
                *load_increment(
                    new_files, warehouse, folders.reports, file_layout, cleaning
                ),
            )
        )
    return create_small_dataframe(spark, runs, f"run_no int, {_INCREMENT_REPORT}")


def load_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    incremental: bool = False,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Clean the files under ``data_dir`` and upsert their rows into the warehouse under ``output_dir``.

    An ``incremental`` run reads only the files that no earlier incremental run has loaded.
    """
    folders = OutputFolders.under(spark, output_dir)
    warehouse = Warehouse(spark, folders.warehouse, star_layout)
    listing = list_folder(spark, data_dir).filter(has_extension(file_layout.extensions))
    if not incremental:
        cleaned = clean_files(
            read_listed_files(listing, data_dir), folders.reports, file_layout, cleaning
        )
        return load_batch(cleaned.kept(), warehouse)
    warehouse.create_tables()
    new_files = read_listed_files(find_unloaded_files(listing, warehouse), data_dir)
    counts = load_increment(
        new_files, warehouse, folders.reports, file_layout, cleaning
    )
    return create_small_dataframe(spark, [counts], _INCREMENT_REPORT)


def load_clean_batch(
    spark: SparkSession,
    batch_dir: str,
    warehouse_dir: str,
    recreate: bool = False,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Upsert a Parquet directory of cleaned rows, such as a saved cleaning result, into a warehouse.

    Returns the same metrics row as ``load_warehouse``. With ``recreate``, the batch replaces all
    existing data in the warehouse.
    """
    return load_batch(
        spark.read.parquet(batch_dir),
        Warehouse(spark, warehouse_dir, star_layout),
        recreate,
    )


def replay_deliveries(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Backfill the index table by simulating one load for each month in which rows were received.

    Returns one row of counts per run. All runs are computed together, so a multi-year backfill needs
    one pass and one write. The counts always use ``stored_indices`` as the baseline. The final values
    are upserted into the warehouse's index table and committed atomically with the run log.
    """
    rows = read_table(spark, tables_dir, "index_rows")
    stored = read_table(spark, tables_dir, "stored_indices")
    replayed = stage(
        history.replay_monthly_loads(
            get_valid_measurements(rows, rules), stored, star_layout.tolerance
        )
    )
    warehouse = open_warehouse(
        spark, tables_dir, output_dir, star_layout, only="stored_indices"
    )
    store = warehouse.store
    final_values = replayed.filter("is_final AND run_month IS NOT NULL")
    with store.transaction():
        store.create(RUN_LOG)
        run_in_parallel(
            spark,
            lambda: warehouse.merge_into(warehouse.measurement_table, final_values),
            lambda: store.replace(RUN_LOG, history.monthly_load_counts(rows, replayed)),
        )
    return store.read(RUN_LOG)


def upsert_items(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Upsert only the item table and return the merge action for each item.

    Each item gets the description from its latest delivered month. ``action`` is 'inserted',
    'updated', 'same' or, if the item is not in the batch, 'untouched'.
    """
    valid_rows = get_valid_measurements(
        read_table(spark, tables_dir, "index_rows"), rules
    )
    warehouse = open_warehouse(
        spark, tables_dir, output_dir, star_layout, only="stored_items"
    )
    merged = _upsert_table(
        warehouse,
        warehouse.entity_table,
        entity_rows(valid_rows, star_layout, ["row_id"]),
    )
    return merged.selectExpr(
        "item_id", "item_desc", "previous_item_desc AS previous_desc", "action"
    )


def upsert_indices(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Upsert only the index table and return the merge action for each measurement.

    ``action`` is 'inserted', 'updated', 'same' (overwritten, but within the tolerance or previously
    null) or, if the measurement is not in the batch, 'untouched'.
    """
    incoming = clean_batch(
        read_table(spark, tables_dir, "index_rows"), "item_index", rules=rules
    )
    warehouse = open_warehouse(
        spark, tables_dir, output_dir, star_layout, only="stored_indices"
    )
    merged = _upsert_table(warehouse, warehouse.measurement_table, incoming)
    return merged.select("date", "item_id", "item_index", "action")


def open_warehouse(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    star_layout: StarLayout = INDEX_STAR,
    only: str | None = None,
) -> Warehouse:
    """Open the warehouse under ``output_dir``, seeding missing tables from both stored tables or ``only`` one."""
    warehouse = Warehouse(
        spark, OutputFolders.under(spark, output_dir).warehouse, star_layout
    )
    tables = {
        "stored_items": warehouse.entity_table,
        "stored_indices": warehouse.measurement_table,
    }
    missing = [
        name
        for name, table in tables.items()
        if only in (None, name) and not warehouse.store.exists(table)
    ]
    with warehouse.store.transaction():
        for name in missing:
            warehouse.store.create(tables[name], table_path(tables_dir, name))
            log.info(
                "Created table %s in %s from %s",
                tables[name].name,
                warehouse.store.location,
                name,
            )
    return warehouse


def load_batch(
    batch: DataFrame, warehouse: Warehouse, recreate: bool = False
) -> DataFrame:
    """Load a clean batch, creating tables if needed, and return one row of change counts and table statistics."""
    with warehouse.store.transaction():
        warehouse.create_tables(recreate=recreate)
        counts = warehouse.load(batch)
    return create_small_dataframe(
        batch.sparkSession, [(*counts, *warehouse.report())], _LOAD_REPORT
    )


def find_unloaded_files(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return ``path`` and ``landed_at`` for files not in the warehouse's ledger, without reading their content."""
    warehouse.store.create(LOADED_FILES)
    return stage(
        listing.select("path", "landed_at").join(
            warehouse.store.read(LOADED_FILES), "path", "left_anti"
        )
    )


def load_increment(
    files: DataFrame,
    warehouse: Warehouse,
    report_dir: str,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> IncrementCounts:
    """Clean and upsert new files, recording usable files in the ledger in the same transaction as their rows."""
    parsed = read_files(files, report_dir, file_layout)
    rows_kept = new_measurements = 0
    if parsed.successful_files:
        cleaned = clean_rows(parsed.rows(), READING_ORDER, report_dir, cleaning)
        rows_kept = cleaned.rows_retained
        with warehouse.store.transaction():
            load_counts, _ = run_in_parallel(
                files.sparkSession,
                lambda: warehouse.load(cleaned.kept()),
                lambda: warehouse.store.append(LOADED_FILES, parsed.usable_paths()),
            )
        new_measurements = load_counts.new_measurements
    else:
        log.info("There is nothing new to load")
    measurement_count = warehouse.measurements().count()
    return IncrementCounts(
        parsed.successful_files,
        parsed.failed_files,
        rows_kept,
        new_measurements,
        measurement_count,
    )


def stage_clean_batch(
    spark: SparkSession, tables_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    """Stage the first valid delivered row per month and item for loading."""
    return stage(
        clean_batch(
            read_table(spark, tables_dir, "index_rows"),
            "item_desc",
            "item_index",
            rules=rules,
        )
    )


def _filter_files(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``files`` to the paths in ``wanted``.

    A ``landed_at`` range filter prunes the scan. If ``wanted`` is small enough to broadcast, other
    files are dropped before the shuffle.
    """
    count, *time_range = wanted.selectExpr(
        "count(*)", "string(min(landed_at))", "string(max(landed_at))"
    ).first()
    files = files.filter(
        col("landed_at").between(
            *[lit(bound).cast("timestamp_ntz") for bound in time_range]
        )
    )
    if count <= MAX_BROADCAST_KEYS:
        files = filter_by_key_hash(files, wanted.select("path"))
    return files.join(wanted, "path", "left_semi")


def _upsert_table(warehouse: Warehouse, table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert a single table and compare the incoming rows with its pre-upsert snapshot."""
    snapshot = warehouse.store.read(table).drop(LINEAGE_COLUMN)
    incoming = stage(incoming)
    warehouse.merge_into(table, incoming)
    return merge(snapshot, incoming, table.key, warehouse.layout.tolerance)


JOBS = (
    load_warehouse,
    rebuild_warehouse,
    load_directory,
    load_new_files,
    load_folder,
    load_clean_batch,
    replay_deliveries,
    upsert_items,
    upsert_indices,
)
