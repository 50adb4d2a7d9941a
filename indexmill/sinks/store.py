"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no MERGE, and a table can't be overwritten while it is being read. Every write
therefore goes to a new directory, and a small versioned JSON manifest, written last, lists the
directories that make up each table. Readers never see partial writes from a failed job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace

from indexmill.filesystem import HadoopPath
from indexmill.operators.groups import MAX_BROADCAST_KEYS, filter_by_key_hash
from indexmill.runtime import (
    build_aggregate_pushdown_session,
    create_small_dataframe,
    stage,
    write_and_count,
)
from indexmill.sources.folders import list_children

_DEFAULT_PARTITION = "all"
_VERSION_FILE = "_versions/{:010d}.json"
# Number of appended directories at one level that triggers compaction into one at the next level.
_FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class Table:
    """A table definition: column types, unique key and partitioning. Partitions are rewritten independently.

    Rows are partitioned by the ``period`` SQL expression and into ``buckets`` hash buckets on the first key column.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    period: str | None = None
    buckets: int = 1

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST(`{name}` AS {sql_type})" for name, sql_type in self.columns.items()
        ]

    @property
    def part(self) -> str | None:
        """SQL expression for a row's partition name, or None if the table is unpartitioned."""
        exprs = [self.period] if self.period else []
        if self.buckets > 1:
            exprs.append(f"pmod(xxhash64(`{self.key[0]}`), {self.buckets:d})")
        return (
            " || '-' || ".join(f"coalesce(string({expr}), 'null')" for expr in exprs)
            or None
        )


class BatchStats(NamedTuple):
    """Row count and target partitions of an incoming batch."""

    rows: int
    parts: Set[str]


class TableStore:
    """The latest committed snapshot of the tables under ``location``. Supports one writer at a time.

    ``notes`` is a small metadata dictionary committed along with the tables. If ``keep_versions``
    is set, files written by this instance are deleted after being unreferenced for that many
    versions. No other files are ever deleted.
    """

    def __init__(
        self, spark: SparkSession, location: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.location = location
        self.keep_versions = keep_versions
        self.on_publish: Callable[[], None] | None = None
        self._in_transaction = False
        self._last_used: dict[str, int] = {}
        self.refresh()

    def refresh(self) -> None:
        """Reload the latest manifest to pick up commits from other jobs."""
        manifest_names = [
            name for name in self._children("_versions") if name.endswith(".json")
        ]
        self._version = int(max(manifest_names, default="0").removesuffix(".json"))
        manifest = (
            json.loads(self._version_file(self._version).read_text())
            if manifest_names
            else {}
        )
        self._tables = manifest.get("tables", {})
        self.notes = manifest.get("notes", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on failure. Nested blocks join the outer transaction."""
        if self._in_transaction:
            yield
            return
        manifest_before = self._describe()
        version_before = self._version
        self._in_transaction = True
        try:
            yield
            if self._describe() != manifest_before:
                self._publish()
        except BaseException:
            self.refresh()
            raise
        finally:
            self._in_transaction = False
        if self._version > version_before:
            self._retire_own_folders()
            if self.on_publish:
                self.on_publish()

    def create(self, table: Table, initial_path: str | None = None) -> bool:
        """Create ``table`` if it does not exist, and return whether it was created.

        The Parquet data at ``initial_path`` is referenced as the initial content and is never
        copied or modified. The first update partitions the table.
        """
        if self.exists(table):
            self._require_layout(table)
            return False
        partitions = (
            {_DEFAULT_PARTITION: HadoopPath(self.spark, initial_path).uri}
            if initial_path
            else {}
        )
        with self.transaction():
            self._tables[table.name] = {
                "definition": asdict(table),
                "parts": partitions,
            }
        return True

    def drop(self, table: Table) -> None:
        """Remove ``table`` from the manifest. Its files are retained for active readers."""
        with self.transaction():
            self._tables.pop(table.name, None)

    def clear(self, table: Table) -> None:
        """Truncate ``table``."""
        self._set_parts(table, {})

    def exists(self, table: Table) -> bool:
        return table.name in self._tables

    def has_data(self, table: Table) -> bool:
        return bool(self._parts(table))

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> Table:
        """Return the definition that the table was created with."""
        return Table(**self._entry(name)["definition"])

    def read(self, table: Table, partitions: Set[str] | None = None) -> DataFrame:
        """Read ``table``, optionally pruned to the given partitions."""
        return self._scan(
            table,
            [
                path
                for name, path in self._parts(table).items()
                if partitions is None or name in partitions
            ],
        )

    def read_for_totals(self, table: Table) -> DataFrame:
        """Read ``table`` with aggregate pushdown, so row counts and date ranges come from Parquet footers.

        Initial data and null-period partitions may lack min/max statistics, so those tables fall back to a scan.
        """
        partitions = self._parts(table)
        if any(
            partition.startswith((_DEFAULT_PARTITION, "null"))
            for partition in partitions
        ):
            return self.read(table)
        return self._scan(
            table, partitions.values(), build_aggregate_pushdown_session(self.spark)
        )

    def prepare_update(
        self,
        table: Table,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        stats: BatchStats | None = None,
    ) -> tuple[DataFrame, Set[str] | None]:
        """Return the rows and partitions to pass to ``replace`` to merge ``incoming`` into ``table``.

        ``merge_fn`` takes existing rows and returns them merged with the incoming rows. Partitions
        without incoming rows are not rewritten. For small batches, ``merge_fn`` receives only the
        existing rows that may match an incoming key, and the rest are copied unchanged. Passing
        ``stats`` avoids an extra scan of ``incoming``.
        """
        partitions = self._parts(table)
        if table.part is None or not partitions or _DEFAULT_PARTITION in partitions:
            return merge_fn(self.read(table)), None
        if stats is None:
            # Collects one row per partition, so the size is bounded by the number of periods and buckets.
            partition_counts = dict(
                incoming.groupBy(F.expr(table.part)).count().collect()
            )
            stats = BatchStats(sum(partition_counts.values()), partition_counts.keys())
        existing = self.read(table, stats.parts)
        if stats.rows > MAX_BROADCAST_KEYS:
            return merge_fn(existing), stats.parts
        keys = incoming.select(*table.key)
        merged = merge_fn(filter_by_key_hash(existing, keys))
        unchanged = filter_by_key_hash(existing, keys, "left_anti")
        return unchanged.unionByName(merged, allowMissingColumns=True), stats.parts

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Set[str] | None = None,
        count_conditions: Mapping | None = None,
    ) -> dict:
        """Overwrite ``table``, or only the given partitions, with ``df``.

        Returns the number of rows matching each condition in ``count_conditions``.
        """
        existing = {} if partitions is None else self._parts(table)
        written, counts = self._write(table, df, count_conditions or {})
        self._set_parts(
            table,
            {name: path for name, path in existing.items() if name not in partitions}
            | written,
        )
        return counts

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned table. Tiered compaction keeps the directory count logarithmic."""
        directories, level = dict(self._parts(table)), 0
        while written := self._write(table, df, {})[0]:
            directories[f"{level}:{written[_DEFAULT_PARTITION]}"] = written[
                _DEFAULT_PARTITION
            ]
            level_keys = [name for name in directories if name.startswith(f"{level}:")]
            if len(level_keys) < _FOLDERS_PER_MERGE:
                break
            df, level = self._scan(table, map(directories.pop, level_keys)), level + 1
        self._set_parts(table, directories)

    def unused_folders(self) -> DataFrame:
        """List each table ``folder`` used only by older versions or failed jobs. Deletion is left to the caller."""
        tables = create_small_dataframe(
            self.spark, [(name,) for name in self._tables], "path string"
        )
        used = create_small_dataframe(
            self.spark, [(path,) for path in self._used_folders()], "path string"
        )
        used_parents = used.select(regexp_replace("path", "/[^/]*$", "").alias("path"))
        write_dirs = list_children(tables, self.location)
        partitions = list_children(
            write_dirs.join(used_parents, "path", "left_semi"), self.location
        )
        candidates = write_dirs.join(used_parents, "path", "left_anti").union(
            partitions.filter("path NOT RLIKE '/[_.][^/]*$'")
        )
        unused = candidates.join(used, "path", "left_anti").select(
            concat(lit(f"{self.location}/"), "path")
        )
        # Materialize now: a lazy listing would report directories from later commits as unused.
        return stage(unused.toDF("folder")).orderBy("folder")

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise LookupError(
                f"There is no table {name} in {self.location}, only {self.table_names()}"
            )
        return self._tables[name]

    def _parts(self, table: Table) -> dict[str, str]:
        self._require_layout(table)
        return self._entry(table.name)["parts"]

    def _require_layout(self, table: Table) -> None:
        existing = self.table(table.name)
        if (existing.schema, existing.part) != (table.schema, table.part):
            raise ValueError(
                f"Table {table.name} exists with another layout: {existing}"
            )

    def _set_parts(self, table: Table, partitions: dict[str, str]) -> None:
        with self.transaction():
            self._entry(table.name)["parts"] = partitions

    def _scan(
        self,
        table: Table,
        directories: Iterable[str],
        session: SparkSession | None = None,
    ) -> DataFrame:
        paths = [
            directory if ":" in directory else f"{self.location}/{directory}"
            for directory in directories
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], table.schema)
        return (session or self.spark).read.schema(table.schema).parquet(*paths)

    def _write(
        self, table: Table, df: DataFrame, count_conditions: Mapping
    ) -> tuple[dict[str, str], dict]:
        """Write ``df`` and return the new directory of each non-empty partition and the count per condition."""
        write_dir = f"{table.name}/{self._version + 1:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.location}/{write_dir}"
        partition_by = ["stored_part"] if table.part else []
        if table.part:
            # Rebalance to write one file per partition, unless a partition is too large for one task.
            df = df.withColumn("stored_part", F.expr(table.part)).hint(
                "rebalance", "stored_part"
            )

        def write_parquet(observed: DataFrame) -> None:
            observed.selectExpr(*table.casts, *partition_by).write.parquet(
                path, partitionBy=partition_by or None
            )

        _, counts = write_and_count(
            df, {None: "true", **count_conditions}, write_parquet
        )
        if not counts.pop(None):
            HadoopPath(self.spark, path).remove()
            return {}, counts
        partitions = {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in self._children(write_dir)
            if "=" in name
        }
        partitions = partitions or {_DEFAULT_PARTITION: write_dir}
        self._last_used.update(dict.fromkeys(partitions.values(), self._version + 1))
        return partitions, counts

    def _publish(self) -> None:
        if self._version and not self._version_file(self._version).exists():
            raise FileExistsError(
                f"Another job has written to {self.location} since this one read it"
            )
        self._version_file(self._version + 1).create_text(self._describe())
        self._version += 1
        self._last_used[_VERSION_FILE.format(self._version)] = self._version

    def _retire_own_folders(self) -> None:
        used = self._used_folders()
        for path, last_used_version in list(self._last_used.items()):
            if path in used:
                self._last_used[path] = self._version
            elif self.keep_versions is None:
                del self._last_used[path]
            elif self._version - last_used_version > self.keep_versions:
                HadoopPath(self.spark, f"{self.location}/{path}").remove()
                del self._last_used[path]

    def _used_folders(self) -> set[str]:
        return {
            directory
            for entry in self._tables.values()
            for directory in entry["parts"].values()
        }

    def _children(self, directory: str) -> list[str]:
        return HadoopPath(self.spark, f"{self.location}/{directory}").children()

    def _version_file(self, version: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.location}/{_VERSION_FILE.format(version)}"
        )

    def _describe(self) -> str:
        return json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
