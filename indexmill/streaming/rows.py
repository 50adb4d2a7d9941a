"""Streaming jobs that process delivered index rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from indexmill.functions.dates import is_in_dates, parse_month_start, format_month_start
from indexmill.functions.values import exceeds_tolerance
from indexmill.operators.groups import first_row_per_key, salted_left_join
from indexmill.operators.validation import (
    MEASUREMENT_KEY,
    first_failure_reason,
    get_valid_measurements,
    filter_valid_rows,
)
from indexmill.plans.cleaning import clean_rows
from indexmill.plans.loading import open_warehouse
from indexmill.runtime import OutputFolders
from indexmill.settings import (
    AVAILABLE_NOW,
    DEFAULT_TOLERANCE,
    INDEX_STAR,
    STANDARD_RULES,
    CleanSettings,
    Rule,
    StarLayout,
    StreamSettings,
)
from indexmill.sinks.store import Table, TableStore
from indexmill.sinks.warehouse import LINEAGE_COLUMN, STREAM_METADATA_KEY, Warehouse
from indexmill.sources.tables import read_table, stream_table
from indexmill.streaming.batches import (
    apply_batches,
    keep_first,
    upsert_latest_measurements,
    replace_by_key,
    write_and_collect_stats,
)

REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "row_id": "bigint",
        "source_file": "string",
        "received_at": "timestamp_ntz",
        "index_date": "bigint",
        "item_id": "string",
        "item_desc": "string",
        "item_index": "double",
        "reason": "string",
    },
)
FIRST_RELEASES = Table(
    "first_releases",
    {
        "date": "string",
        "item_id": "string",
        "item_desc": "string",
        "item_index": "double",
        "row_id": "bigint",
        "received_at": "timestamp_ntz",
        "repeats": "bigint",
    },
    key=MEASUREMENT_KEY,
    period="left(date, 7)",
)
DAILY_COUNTS = Table(
    "daily_counts",
    {"day": "date", "outcome": "string", "n": "bigint"},
    key=("day", "outcome"),
)
ALERTS = Table(
    "alerts",
    {
        "row_id": "bigint",
        "received_at": "timestamp_ntz",
        "date": "date",
        "item_id": "string",
        "stored_index": "float",
        "new_index": "double",
    },
)
NEW_ITEMS = Table(
    "new_items",
    {
        "item_id": "string",
        "item_desc": "string",
        "feed_id": "bigint",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "n_rows": "bigint",
    },
    key=("item_id",),
)


def stream_index_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Upsert incoming rows into the index table without letting out-of-order rows overwrite corrections.

    Keeps the most recently received valid row for each month and item. Invalid rows are written to
    a separate table. The warehouse's item table is also updated if it exists. Returns the index
    table; ``received_at`` is null for rows that were not streamed.
    """
    warehouse = open_warehouse(
        spark, tables_dir, output_dir, star_layout, only="stored_indices"
    )
    rows = stream_table(spark, tables_dir, "index_rows", streaming.batch_bytes)
    _upsert_streaming_rows("index_upsert", rows, warehouse, rules, streaming)
    indices = warehouse.store.read(warehouse.measurement_table)
    return indices.withColumn("received_at", col(LINEAGE_COLUMN).delivered_at).drop(
        LINEAGE_COLUMN
    )


def backfill_then_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    hand_over: str = "2021-01-01",
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Backfill rows received before the ``hand_over`` cutoff in one batch, then stream the rest into the same tables.

    A streamed row replaces any stored or backfilled value. The backfill is committed atomically
    with a completion marker, so it is skipped on restart. Rejected backfill rows are saved as a
    report, and rejected streaming rows in a table. Returns the index table with descriptions.
    """
    folders = OutputFolders.under(spark, output_dir)
    warehouse = open_warehouse(spark, tables_dir, folders.root, star_layout)
    is_backfill = col("received_at") < lit(hand_over).cast("timestamp_ntz")
    with warehouse.store.transaction():
        metadata = warehouse.store.notes.setdefault(STREAM_METADATA_KEY, {})
        if "backfilled_until" not in metadata:
            backfill_rows = read_table(spark, tables_dir, "index_rows").filter(
                is_backfill
            )
            warehouse.load(
                clean_rows(
                    backfill_rows, ["row_id"], folders.reports, CleanSettings(rules)
                ).kept()
            )
        if metadata.setdefault("backfilled_until", str(hand_over)) != str(hand_over):
            raise ValueError(
                f"This warehouse was handed over at {metadata['backfilled_until']}"
            )
    rows = stream_table(spark, tables_dir, "index_rows", streaming.batch_bytes).filter(
        ~is_backfill
    )
    _upsert_streaming_rows("after_backfill", rows, warehouse, rules, streaming)
    return warehouse.described_measurements()


def stream_deduplicate(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
    buckets: int = INDEX_STAR.measurement_buckets,
) -> DataFrame:
    """Deduplicate measurements, keeping the first release however often or late duplicates arrive.

    Returns one row per month and item, with the duplicate count in ``repeats``. Keys must never
    expire, so the table itself serves as deduplication state; Spark's state store would hold a
    second copy of it. The table is partitioned by month and bucketed by item into ``buckets``.
    """
    store = _open_store(spark, output_dir, "deduplicate")
    table = replace(FIRST_RELEASES, buckets=buckets)
    store.create(table)
    rows = filter_valid_rows(
        stream_table(spark, tables_dir, "index_rows", streaming.batch_bytes), rules
    )
    rows = rows.withColumns(
        {"date": format_month_start("index_date"), "repeats": lit(0)}
    ).select(*table.columns)

    def deduplicate(batch: DataFrame) -> None:
        keep_first(
            store,
            table,
            batch,
            ["received_at", "row_id"],
            repeats="sum(repeats + 1) - 1",
        )

    apply_batches("deduplicate", rows, store, deduplicate, streaming)
    return store.read(table)


def stream_problem_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of validation outcomes for a data quality dashboard.

    Returns one row per received date and outcome, which is the first failed rule or 'Passed'.
    Late rows are counted under their own ``received_at`` date.
    """
    store = _open_store(spark, output_dir, "problem_counts")
    store.create(DAILY_COUNTS)
    outcome = coalesce(first_failure_reason(rules), lit("Passed"))
    rows = stream_table(spark, tables_dir, "index_rows", streaming.batch_bytes)
    counts = rows.groupBy(
        expr("date(received_at) AS day"), outcome.alias("outcome")
    ).agg(expr("count(*) AS n"))
    # The state holds only a few rows per day, regardless of input volume.
    apply_batches(
        "counts",
        counts,
        store,
        partial(replace_by_key, store, DAILY_COUNTS),
        streaming,
        state_partitions=4,
    )
    return store.read(DAILY_COUNTS)


def stream_revision_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
    streaming: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Record an alert when an incoming value differs from the published one.

    Returns one row per valid row that differs from its stored value by more than ``tolerance``.
    Each batch is compared only with stored rows for the months it contains.
    """
    store = _open_store(spark, output_dir, "revision_alerts")
    store.create(ALERTS)
    stored = read_table(spark, tables_dir, "stored_indices").withColumnRenamed(
        "item_index", "stored_index"
    )
    rows = get_valid_measurements(
        stream_table(spark, tables_dir, "index_rows", streaming.batch_bytes)
    )
    rows = rows.selectExpr(
        "row_id", "received_at", "date", "item_id", "item_index AS new_index"
    )

    def append_alerts(batch: DataFrame) -> None:
        # Safe to collect: the list is bounded by the number of months, regardless of batch size.
        months = [month for (month,) in batch.select("date").distinct().collect()]
        joined = salted_left_join(
            batch,
            stored.filter(is_in_dates("date", months)),
            MEASUREMENT_KEY,
            spread_by="row_id",
        )
        store.append(
            ALERTS,
            joined.filter(exceeds_tolerance("stored_index", "new_index", tolerance)),
        )

    apply_batches("revision_alerts", rows, store, append_alerts, streaming)
    return store.read(ALERTS)


def stream_new_items(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    streaming: StreamSettings = AVAILABLE_NOW,
    state_partitions: int = 0,
    buckets: int = INDEX_STAR.entity_buckets,
) -> DataFrame:
    """Report incoming item IDs that are missing from the item table.

    Returns one row per unknown ID, with its first delivery and valid row count. Rows are aggregated
    per item first, so a hot key such as a catch-all ID reaches the join as one row. The state is
    split into ``state_partitions``, by default one per core, and the table into ``buckets``.
    """
    store = _open_store(spark, output_dir, "new_items")
    table = replace(NEW_ITEMS, buckets=buckets)
    store.create(table)
    stored_items = read_table(spark, tables_dir, "stored_items")
    rows = filter_valid_rows(
        stream_table(spark, tables_dir, "index_rows", streaming.batch_bytes), rules
    )
    items = first_row_per_key(
        rows.selectExpr(
            "item_id", "item_desc", "feed_id", "received_at AS first_seen", "row_id"
        ),
        ["item_id"],
        ["first_seen", "row_id"],
        last_seen="max(first_seen)",
        n_rows="count(*)",
    )

    def upsert_new_items(changed: DataFrame) -> None:
        replace_by_key(store, table, changed.join(stored_items, "item_id", "left_anti"))

    state_partitions = state_partitions or spark.sparkContext.defaultParallelism
    apply_batches(
        "new_items", items, store, upsert_new_items, streaming, state_partitions
    )
    return store.read(table)


def _upsert_streaming_rows(
    name: str,
    rows: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    streaming: StreamSettings,
) -> None:
    store = warehouse.store
    store.create(REJECTED_ROWS)
    tables = (warehouse.entity_table, warehouse.measurement_table)
    is_valid = isnull("reason")

    def save_rejected(batch: DataFrame) -> None:
        store.append(REJECTED_ROWS, batch.filter(~is_valid))

    def upsert(batch: DataFrame) -> None:
        # Each action on a batch rescans its files without column pruning, so collect stats during the write.
        stats = write_and_collect_stats(batch, is_valid, tables, save_rejected)
        upsert_latest_measurements(
            warehouse, batch.filter(is_valid), ["received_at", "NULL", "row_id"], stats
        )

    validated = rows.withColumns(
        {"reason": first_failure_reason(rules), "date": parse_month_start("index_date")}
    )
    apply_batches(name, validated, store, upsert, streaming)


def _open_store(
    spark: SparkSession, output_dir: str | None, stream_name: str
) -> TableStore:
    return TableStore(
        spark, f"{OutputFolders.under(spark, output_dir).streams}/{stream_name}"
    )


JOBS = (
    stream_index_upsert,
    backfill_then_stream,
    stream_deduplicate,
    stream_problem_counts,
    stream_revision_alerts,
    stream_new_items,
)
