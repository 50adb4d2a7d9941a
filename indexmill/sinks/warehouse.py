"""Star-schema warehouse of entities and their measurements by date, shared by batch and streaming loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import any_value, expr, isnull

from indexmill.functions.values import any_of
from indexmill.operators.merge import (
    entity_rows,
    measurement_rows,
    merge,
    require_columns,
)
from indexmill.runtime import run_in_parallel
from indexmill.settings import INDEX_STAR, StarLayout
from indexmill.sinks.reports import log_preview
from indexmill.sinks.store import Table, TableStore

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
# Tracks the files already ingested by incremental loads.
LOADED_FILES = Table("loaded_files", {"path": "string"})
# Tracks the files ingested from a watched directory, where modified files are reloaded.
WATCHED_FILES = Table("watched_files", {"path": "string", "landed_at": "timestamp_ntz"})
# Key in the store's ``notes`` under which streams record their progress.
STREAM_METADATA_KEY = "streams"

# Both tables record the source delivery of each streamed row, so late-arriving data can't overwrite
# a correction. The column is null for all other rows and is hidden from readers.
LINEAGE_COLUMN = "_origin"
LINEAGE_TYPE = "struct<date: date, delivered_at: timestamp_ntz, source_file: string, row_no: bigint>"

_PARTITION_EXPRESSIONS = {
    "year": "year(`{0}`)",
    "month": "year(`{0}`) * 100 + month(`{0}`)",
}


class IntegrityError(ValueError):
    """Raised when a load has null keys, duplicate keys, or measurements with no matching entity."""


class LoadCounts(NamedTuple):
    new_items: int
    updated_items: int
    new_measurements: int
    updated_measurements: int


class Warehouse:
    """The entity and measurement tables defined by ``layout``, stored at ``location``.

    Each method is atomic across both tables. Wrap several calls in ``store.transaction()`` to
    commit them together.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: StarLayout = INDEX_STAR
    ):
        self.layout = layout
        self.store = TableStore(spark, location)
        self.entity_table, self.measurement_table = build_star_tables(layout)

    def create_tables(self, *, recreate: bool = False) -> list[str]:
        """Create any missing tables and return their names.

        ``recreate`` first drops the existing tables, along with the load history and streaming
        progress.
        """
        tables = (self.entity_table, self.measurement_table)
        with self.store.transaction():
            if recreate:
                log.warning(
                    "Recreating the tables in %s: their data will be lost",
                    self.store.location,
                )
                for table in (*tables, LOADED_FILES, WATCHED_FILES):
                    self.store.drop(table)
                self.store.notes.pop(STREAM_METADATA_KEY, None)
            created = [table.name for table in tables if self.store.create(table)]
        log.info(
            "Tables created in %s: %s",
            self.store.location,
            ", ".join(created) or "none",
        )
        return created

    def load(self, batch: DataFrame, order_by: Sequence[str] = ()) -> LoadCounts:
        """Upsert the entities and measurements in ``batch``, which must have the layout's columns.

        Each entity takes its values from its latest date. Duplicate measurements are deduplicated
        to the first row by ``order_by``; without an ordering, they fail the load. The batch is
        read several times, so stage it if it is expensive to compute.
        """
        require_columns(batch, self.layout)
        batch = _cast_key_columns(batch, self.measurement_table)
        # Both inputs derive from the same rows, so no referential integrity check is needed.
        return self._merge_both(
            entity_rows(batch, self.layout, order_by),
            measurement_rows(batch, self.layout, order_by),
        )

    def upsert(self, entities: DataFrame, measurements: DataFrame) -> LoadCounts:
        """Upsert rows by key. Invalid keys raise ``IntegrityError`` and leave both tables unchanged."""
        entities = _cast_key_columns(entities, self.entity_table)
        measurements = _cast_key_columns(measurements, self.measurement_table)
        id_column = self.layout.id_column
        entity_ids = self.entities().select(id_column).union(entities.select(id_column))

        def check_referential_integrity() -> None:
            if (
                orphans := measurements.select(id_column)
                .distinct()
                .join(entity_ids, id_column, "left_anti")
                .take(1)
            ):
                raise IntegrityError(
                    f"Some measurements have no entity, such as those of {orphans[0]}"
                )

        return self._merge_both(entities, measurements, check_referential_integrity)

    def merge_into(self, table: Table, incoming: DataFrame) -> tuple[int, int]:
        """Upsert into one table, validating keys during the write, and return the inserted and updated counts."""
        value_aggs = [
            any_value(name).alias(name)
            for name in table.columns
            if name not in (*table.key, LINEAGE_COLUMN)
        ]
        # The join needs this shuffle anyway, and partial aggregation reduces a hot key to a few rows first.
        deduplicated = incoming.groupBy(*table.key).agg(
            expr("count(*) AS _copies"), *value_aggs
        )
        deduplicated = deduplicated.withColumn(
            LINEAGE_COLUMN, expr(f"CAST(NULL AS {LINEAGE_TYPE})")
        )
        merged, partitions = self.store.prepare_update(
            table,
            incoming,
            lambda existing: merge(
                existing, deduplicated, table.key, self.layout.tolerance
            ),
        )
        action_conditions = {
            action: f"action = '{action}'" for action in ("inserted", "updated")
        }
        violation_conditions = {
            "repeated": "_copies > 1",
            "null": any_of(map(isnull, table.key)),
        }
        with self.store.transaction():
            counts = self.store.replace(
                table, merged, partitions, action_conditions | violation_conditions
            )
            for violation in violation_conditions:
                if counts[violation]:
                    raise IntegrityError(
                        f"The load has {counts[violation]} {violation} keys for table {table.name}"
                    )
        return counts["inserted"], counts["updated"]

    def entities(self) -> DataFrame:
        return self.store.read(self.entity_table).drop(LINEAGE_COLUMN)

    def measurements(self, *, for_totals: bool = False) -> DataFrame:
        read_fn = self.store.read_for_totals if for_totals else self.store.read
        return read_fn(self.measurement_table).drop(LINEAGE_COLUMN)

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by their configured names."""
        return {
            self.layout.entity_table: self.entities(),
            self.layout.measurement_table: self.measurements(),
        }

    def described_measurements(self) -> DataFrame:
        """Return all measurements, left-joined with their entity attributes."""
        layout = self.layout
        joined = self.measurements().join(self.entities(), layout.id_column, "left")
        return joined.select(
            layout.date_column,
            layout.id_column,
            *layout.entity_columns,
            *layout.measurement_columns,
        )

    def register_views(self) -> None:
        """Register both tables as temporary views, refreshed after every commit made through this instance."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"`{name}`")
        self.store.on_publish = self.register_views

    def preview(self, limit: int = PREVIEW_ROWS) -> dict[str, DataFrame]:
        """Return up to ``limit`` rows of each table, keyed by table name."""
        return {name: df.limit(limit) for name, df in self.tables().items()}

    def report(self) -> Row:
        """Log a preview of each table and the table statistics, and return the statistics."""
        entities = self.entities()
        measurements = self.measurements(for_totals=True)
        stats, _ = run_in_parallel(
            self.store.spark,
            compute_table_stats(entities, measurements, self.layout).first,
            lambda: preview_tables(entities, measurements, self.layout),
        )
        log.info(
            "The warehouse holds %d entities and %d measurements, from %s to %s", *stats
        )
        return stats

    def _merge_both(
        self, entities: DataFrame, measurements: DataFrame, *checks: Callable[[], None]
    ) -> LoadCounts:
        with self.store.transaction():
            entity_counts, measurement_counts, *_ = run_in_parallel(
                self.store.spark,
                lambda: self.merge_into(self.entity_table, entities),
                lambda: self.merge_into(self.measurement_table, measurements),
                *checks,
            )
        counts = LoadCounts(*entity_counts, *measurement_counts)
        log.info(
            "Loaded %d new and %d updated entities, %d new and %d updated measurements",
            *counts,
        )
        return counts


def build_star_tables(layout: StarLayout) -> tuple[Table, Table]:
    """Build the entity and measurement table definitions for ``layout``."""
    id_column = layout.id_column
    date_column = layout.date_column
    entity_table = Table(
        layout.entity_table,
        {id_column: "string", **layout.entity_columns, LINEAGE_COLUMN: LINEAGE_TYPE},
        key=(id_column,),
        buckets=layout.entity_buckets,
    )
    measurement_table = Table(
        layout.measurement_table,
        {
            date_column: "date",
            id_column: "string",
            **layout.measurement_columns,
            LINEAGE_COLUMN: LINEAGE_TYPE,
        },
        key=(id_column, date_column),
        period=_PARTITION_EXPRESSIONS[layout.stored_by].format(date_column),
        buckets=layout.measurement_buckets,
    )
    return entity_table, measurement_table


def compute_table_stats(
    entities: DataFrame, measurements: DataFrame, layout: StarLayout
) -> DataFrame:
    """Return one row with both tables' row counts and the date range, even if the tables are empty."""
    date_column = f"`{layout.date_column}`"
    # Aggregate pushdown to Parquet footers only applies to an aggregate directly over the table scan.
    totals = measurements.selectExpr(
        "count(*) AS n",
        f"min({date_column}) AS min_date",
        f"max({date_column}) AS max_date",
    )
    return totals.unionByName(
        entities.selectExpr("true AS is_entity"), allowMissingColumns=True
    ).selectExpr(
        "count_if(is_entity) AS entity_count",
        "coalesce(sum(n), 0) AS measurement_count",
        "min(min_date) AS min_date",
        "max(max_date) AS max_date",
    )


def preview_tables(
    entities: DataFrame,
    measurements: DataFrame,
    layout: StarLayout,
    limit: int = PREVIEW_ROWS,
) -> None:
    """Log up to ``limit`` rows of each table."""
    log_preview(f"Table {layout.entity_table}", entities, limit)
    log_preview(f"Table {layout.measurement_table}", measurements, limit)


def _cast_key_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns(
        {name: expr(f"CAST(`{name}` AS {table.columns[name]})") for name in table.key}
    )
