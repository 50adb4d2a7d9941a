"""Apply micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, expr, when

from indexmill.filesystem import HadoopPath
from indexmill.functions.dates import latest_first
from indexmill.operators.groups import first_row_per_key
from indexmill.operators.merge import merge
from indexmill.runtime import force_evaluation, run_in_parallel
from indexmill.settings import StreamSettings
from indexmill.sinks.store import BatchStats, Table, TableStore
from indexmill.sinks.warehouse import (
    LINEAGE_COLUMN,
    LINEAGE_TYPE,
    STREAM_METADATA_KEY,
    Warehouse,
)

_SETTINGS_LOCK = threading.Lock()


class LostProgressError(RuntimeError):
    """A stream's checkpoint does not match the one its tables were written with."""


def apply_batches(
    name: str,
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    streaming: StreamSettings,
    state_partitions: int | None = None,
) -> None:
    """Update the store with ``process_batch`` once per micro-batch of new or updated rows in stream ``name``.

    The batch ID and query ID are committed atomically with the batch's changes. A batch replayed
    after a restart is therefore a no-op, and a checkpoint that is missing or out of sync with the
    tables raises ``LostProgressError`` instead of skipping rows. A streaming aggregation
    splits its state into ``state_partitions``, fixed for the lifetime of its checkpoint.
    """
    with store.transaction():
        defaults = {
            "progress": f"_progress/{name}-{uuid.uuid4().hex[:8]}",
            "query_id": None,
            "last_batch": -1,
        }
        metadata = store.notes.setdefault(STREAM_METADATA_KEY, {}).setdefault(
            name, defaults
        )
    checkpoint_dir = f"{store.location}/{metadata['progress']}"
    mismatch_error = LostProgressError(
        f"{checkpoint_dir} does not match the tables; restore it, or stream into recreated tables"
    )
    last_offsets = HadoopPath(
        store.spark, f"{checkpoint_dir}/offsets/{metadata['last_batch']}"
    )
    if metadata["query_id"] and not (
        metadata["query_id"] == _read_query_id(store.spark, checkpoint_dir)
        and last_offsets.exists()
    ):
        raise mismatch_error
    store.keep_versions = streaming.keep_versions

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        # A batch job may have written to the tables since the last micro-batch.
        store.refresh()
        last_commit = store.notes.get(STREAM_METADATA_KEY, {}).get(name)
        if (
            not last_commit
            or last_commit["progress"] != metadata["progress"]
            or batch_id - last_commit["last_batch"] not in (0, 1)
        ):
            raise mismatch_error
        if batch_id == last_commit["last_batch"]:
            # A streaming aggregation updates its state only when the batch is evaluated.
            force_evaluation(batch)
            return
        with store.transaction():
            process_batch(batch)
            last_commit.update(
                query_id=_read_query_id(store.spark, checkpoint_dir),
                last_batch=batch_id,
            )

    trigger = (
        {"processingTime": streaming.interval}
        if streaming.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_once)
        .trigger(**trigger)
    )
    with (
        _override_shuffle_partitions(store.spark, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_and_collect_stats(
    rows: DataFrame,
    is_incoming: Column,
    tables: Sequence[Table],
    write: Callable[[DataFrame], None],
) -> dict[str, BatchStats]:
    """Call ``write(rows)`` and collect batch statistics in the same pass.

    Returns the incoming row count and affected partitions for each partitioned table.
    """
    observation = Observation()
    partitioned_tables = [table for table in tables if table.part]
    # These sets are bounded by the number of periods and buckets, regardless of batch size.
    partition_sets = [
        collect_set(when(is_incoming, expr(table.part))).alias(table.name)
        for table in partitioned_tables
    ]
    write(
        rows.observe(observation, count_if(is_incoming).alias("_rows"), *partition_sets)
    )
    metrics = observation.get
    return {
        table.name: BatchStats(metrics["_rows"], set(metrics[table.name]))
        for table in partitioned_tables
    }


def upsert_latest_measurements(
    warehouse: Warehouse,
    measurements: DataFrame,
    lineage_exprs: Sequence[str],
    stats: Mapping[str, BatchStats] | None = None,
) -> None:
    """Upsert streamed ``measurements`` into the measurement table and, if it exists, the entity table.

    ``lineage_exprs`` are SQL expressions for a row's delivery time, source file and row number.
    The latest delivery takes precedence, with ties going to the first file and row, and streamed
    rows always override non-streamed rows. An item's description comes from the row retained for
    its latest date. ``stats`` holds any known batch statistics for the measurements, by table name.
    """
    store, stats = warehouse.store, stats or {}
    rows = measurements.withColumn(
        LINEAGE_COLUMN,
        expr(f"CAST(struct(date, {', '.join(lineage_exprs)}) AS {LINEAGE_TYPE})"),
    )
    lineage = col(LINEAGE_COLUMN)
    delivery_order = [
        latest_first(lineage.delivered_at),
        lineage.source_file,
        lineage.row_no,
    ]
    sort_orders = [(warehouse.measurement_table, delivery_order)]
    if store.exists(warehouse.entity_table):
        sort_orders.append(
            (warehouse.entity_table, [latest_first(lineage.date), *delivery_order])
        )
    updates = [
        partial(keep_first, store, table, rows, order, stats.get(table.name))
        for table, order in sort_orders
    ]
    run_in_parallel(store.spark, *updates)


def keep_first(
    store: TableStore,
    table: Table,
    incoming: DataFrame,
    order: Sequence[Column | str],
    extent: BatchStats | None = None,
    **totals: str,
) -> None:
    """Deduplicate stored and incoming rows by key, keeping the first row in ``order``.

    ``totals`` are aggregated over all rows for each key. The table stores the ``order`` columns,
    so a late-arriving row can still be ranked against the stored one.
    """
    incoming = incoming.select(*table.columns)
    rows, partitions = store.prepare_update(
        table,
        incoming,
        lambda stored: first_row_per_key(
            stored.union(incoming), table.key, order, **totals
        ),
        extent,
    )
    store.replace(table, rows, partitions)


def replace_by_key(store: TableStore, table: Table, changed: DataFrame) -> None:
    """Upsert the ``changed`` rows of a streaming aggregation, caching them so they are computed only once."""
    changed = changed.persist()
    try:
        rows, partitions = store.prepare_update(
            table, changed, lambda stored: merge(stored, changed, table.key, 0)
        )
        store.replace(table, rows, partitions)
    finally:
        changed.unpersist()


def _read_query_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    metadata = HadoopPath(spark, f"{checkpoint_dir}/metadata")
    return json.loads(metadata.read_text())["id"] if metadata.exists() else None


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A stream copies the session config on start; there is no other way to set its state partition count.
    """
    config_key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(config_key)
        spark.conf.set(config_key, number)
        try:
            yield
        finally:
            spark.conf.set(config_key, original_value)
