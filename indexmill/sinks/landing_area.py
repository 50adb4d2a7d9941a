"""Output directories and persistent state for landing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, spark_partition_id

from indexmill.filesystem import HadoopPath
from indexmill.operators.groups import first_row_per_key, salted_left_join
from indexmill.runtime import make_run_timestamp, create_small_dataframe, stage
from indexmill.sinks.files import stored_path, write_files
from indexmill.sinks.store import Table, TableStore
from indexmill.sources.folders import list_folder, read_listed_files

# Files landed by previous runs. ``kind`` is 'download', 'member', 'extracted' (an archive member
# that no link requested) or 'archive' (an extracted archive, which has no path).
LANDED = Table(
    "landed",
    {"feed_id": "bigint", "file_name": "string", "kind": "string", "path": "string"},
)
# Links already covered, plus links to extracted yearly archives with their ``member_periods``.
PROCESSED_LINKS = Table(
    "settled_links",
    {"feed_id": "bigint", "url": "string", "member_periods": "array<string>"},
)
# Files from a run that started writing but has not completed.
PENDING_FILES = Table("unfinished", {"path": "string"})


class LandingArea:
    """A landing area made up of four directories under ``base_dir``.

    ``data`` holds the feed directories, and ``reports`` holds each run's summary and failed links.
    ``ledger/<run time>`` holds each feed's sorted archive names as ``<feed_id>_<part>.txt``, one
    per line. ``memory`` backs ``store``, which tracks state that can't be derived from ``data``:
    the original paths of files with hashed names, archive contents, and the current ledger version.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.data_dir = f"{base_dir}/data"
        self.report_dir = f"{base_dir}/reports"
        self._ledger_dir = f"{base_dir}/ledger"
        self.store = TableStore(spark, f"{base_dir}/memory")
        with self.store.transaction():
            for table in (LANDED, PROCESSED_LINKS, PENDING_FILES):
                self.store.create(table)

    def list_files(self, feeds: DataFrame) -> DataFrame:
        """List the original ``path`` and ``stored`` path of each file in ``data``, including externally added ones.

        Files from an incomplete run are excluded so that the next run produces the same plan.
        """
        spark = self.store.spark
        if not HadoopPath(spark, self.data_dir).exists():
            return create_small_dataframe(spark, [], "path string, stored string")
        listing = list_folder(spark, self.data_dir).selectExpr("path AS stored")
        pending_files = self.store.read(PENDING_FILES).select(
            stored_path("path").alias("stored")
        )
        listing = stage(listing.join(pending_files, "stored", "left_anti"))
        unhashed, hashed = (
            listing.filter(f"contains(stored, '%') = {has_marker}")
            for has_marker in (False, True)
        )
        unhashed = unhashed.selectExpr("stored AS path", "stored")
        return (
            unhashed
            if hashed.isEmpty()
            else unhashed.union(stage(self._true_paths(hashed, feeds)))
        )

    def read_files(self, listing: DataFrame) -> DataFrame:
        """Return the ``path`` and ``content`` of each file in a ``list_files`` result."""
        files = read_listed_files(
            listing.selectExpr("stored AS path", "path AS true_path"), self.data_dir
        )
        return files.selectExpr("true_path AS path", "content")

    def known_names(self) -> DataFrame:
        """Return the names of previously extracted archives and landed archive members."""
        return (
            self.store.read(LANDED)
            .filter("kind IN ('archive', 'member')")
            .select("feed_id", "file_name")
        )

    def has_ledger(self) -> bool:
        return "ledger" in self.store.notes

    def ledger(self) -> DataFrame:
        """Read the current ledger as ``feed_id`` and ``file_name`` rows."""
        return self.store.spark.read.text(
            f"{self._ledger_dir}/{self.store.notes['ledger']}", lineSep="\n"
        ).selectExpr(
            "CAST(split_part(_metadata.file_name, '_', 1) AS BIGINT) AS feed_id",
            "value AS file_name",
        )

    def write_ledger(self, names: DataFrame) -> None:
        """Write ``names(feed_id, file_name)`` as the new ledger, with one file per feed and range partition."""
        partitioned = names.repartitionByRange("feed_id", "file_name").withColumn(
            "part", spark_partition_id()
        )
        parts = partitioned.groupBy("feed_id", "part").agg(
            expr("sort_array(collect_list(file_name)) AS lines")
        )
        files = parts.selectExpr(
            "format_string('%d_%06d.txt', feed_id, part) AS path",
            r"CAST(array_join(lines, '\n') || '\n' AS BINARY) AS content",
        )
        run_timestamp = make_run_timestamp()
        if (
            failures := write_files(files, f"{self._ledger_dir}/{run_timestamp}")
        ) is not None:
            raise OSError(f"The ledger could not be written: {failures.first().error}")
        with self.store.transaction():
            self.store.notes["ledger"] = run_timestamp

    def _true_paths(self, listing: DataFrame, feeds: DataFrame) -> DataFrame:
        """Resolve original paths by longest-prefix match against landed files and feed directories."""
        lookup = (
            self.store.read(LANDED)
            .select("path")
            .union(feeds.select("data_dir"))
            .distinct()
        )
        lookup = lookup.select(
            stored_path("path").alias("start"), col("path").alias("true_start")
        )
        prefixes = listing.selectExpr(
            "stored", "explode(sequence(1, size(split(stored, '/')))) AS depth"
        )
        prefixes = prefixes.selectExpr(
            "*", "substring_index(stored, '/', depth) AS start"
        )
        matched = salted_left_join(
            prefixes,
            lookup.filter("start != true_start"),
            ["start"],
            spread_by="stored",
        )
        longest = first_row_per_key(
            matched, ["stored"], [isnull("true_start"), -col("depth")]
        )
        return longest.selectExpr(
            "coalesce(true_start || substr(stored, length(start) + 1), stored) AS path",
            "stored",
        )
