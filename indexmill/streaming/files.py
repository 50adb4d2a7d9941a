"""Streaming jobs that ingest landed files into the same warehouse as the batch loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators.validation import first_failure_reason, get_valid_measurements
from indexmill.plans.loading import open_warehouse
from indexmill.runtime import OutputFolders, run_in_parallel
from indexmill.settings import (
    AVAILABLE_NOW,
    INDEX_FILES,
    INDEX_STAR,
    STANDARD_RULES,
    FileLayout,
    Rule,
    StarLayout,
    StreamSettings,
)
from indexmill.sinks.store import Table
from indexmill.sinks.warehouse import WATCHED_FILES, Warehouse
from indexmill.sources.folders import list_folder, read_listed_files
from indexmill.sources.tables import repartition_documents, stream_table
from indexmill.sources.tabular import (
    READING_ORDER,
    select_data_rows,
    has_extension,
    is_large_file,
    parse_files,
)
from indexmill.streaming.batches import apply_batches, upsert_latest_measurements

FILE_ERRORS = Table(
    "file_errors", {"path": "string", "landed_at": "timestamp_ntz", "error": "string"}
)
# New or modified files found by the latest poll of a watched folder.
_ARRIVED_FILES = Table("arrived_files", WATCHED_FILES.columns)


def stream_file_load(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_layout: FileLayout = INDEX_FILES,
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Upsert landed files into the item and index tables, so corrections overwrite earlier values.

    Keeps the valid row from the most recently landed file for each month and item. Failed files and
    invalid rows are written to separate tables. Returns the index table with descriptions.
    """
    warehouse = open_warehouse(spark, tables_dir, output_dir, star_layout)
    files = stream_table(spark, tables_dir, "landed_files", streaming.batch_bytes)
    load = partial(_load_files, warehouse, file_layout, rules)
    data_files = files.filter(has_extension(file_layout.extensions))
    apply_batches(
        "file_load",
        data_files,
        warehouse.store,
        lambda batch: load(repartition_documents(batch)),
        streaming,
    )
    return warehouse.described_measurements()


def watch_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    file_layout: FileLayout = INDEX_FILES,
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Poll ``data_dir`` for new or modified files, then clean and upsert their rows.

    The most recently modified file takes precedence. Returns the index table with descriptions.
    Spark's file source skips names that start with ``_`` or ``.``, so the executors list the folder
    on each trigger, and all entries not yet recorded in ``WATCHED_FILES`` form one micro-batch.
    """
    warehouse = Warehouse(
        spark, OutputFolders.under(spark, output_dir).warehouse, star_layout
    )
    store = warehouse.store
    with store.transaction():
        warehouse.create_tables()
        store.create(WATCHED_FILES)
        store.create(_ARRIVED_FILES)

    def poll_folder(trigger_batch: DataFrame) -> None:
        listing = list_folder(spark, data_dir).filter(
            has_extension(file_layout.extensions)
        )
        store.replace(
            _ARRIVED_FILES,
            listing.join(store.read(WATCHED_FILES), listing.columns, "left_anti"),
        )
        if store.has_data(_ARRIVED_FILES):
            _load_files(
                warehouse,
                file_layout,
                rules,
                read_listed_files(store.read(_ARRIVED_FILES), data_dir),
            )
            store.append(WATCHED_FILES, store.read(_ARRIVED_FILES))

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    apply_batches("folder_load", trigger_stream, store, poll_folder, streaming)
    return warehouse.described_measurements()


def _load_files(
    warehouse: Warehouse,
    file_layout: FileLayout,
    rules: Sequence[Rule],
    files: DataFrame,
) -> None:
    store = warehouse.store
    lineage_schema = {
        "landed_at": "timestamp_ntz",
        "source_file": "string",
        "row_no": "bigint",
    }
    data_schema = {field.name: field.type for field in file_layout.fields}
    rejected_table = Table(
        "rejected_file_rows", {**lineage_schema, **data_schema, "reason": "string"}
    )
    store.create(FILE_ERRORS)
    store.create(rejected_table)

    # Cache instead of staging, so a long-running stream does not accumulate staged tables.
    records = parse_files(
        files, file_layout, in_pieces=not files.filter(is_large_file()).isEmpty()
    ).persist()
    valid = get_valid_measurements(select_data_rows(records), rules)
    rejected = (
        select_data_rows(records)
        .withColumn("reason", first_failure_reason(rules))
        .filter("reason IS NOT NULL")
    )
    try:
        store.append(FILE_ERRORS, records.filter("error IS NOT NULL"))
        run_in_parallel(
            store.spark,
            lambda: upsert_latest_measurements(
                warehouse, valid, ["landed_at", *READING_ORDER]
            ),
            lambda: store.append(rejected_table, rejected),
        )
    finally:
        records.unpersist()


JOBS = (stream_file_load, watch_folder)
