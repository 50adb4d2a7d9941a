"""Read a directory tree on shared storage as a DataFrame of files.

Spark's ``binaryFile`` source skips names that start with ``_`` or ``.``, and an unreadable file
either fails the job or is silently dropped. Data directories contain both kinds, and both must be
accounted for, so this module lists and reads the files directly on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from indexmill.filesystem import HadoopPath, get_arrow_filesystem
from indexmill.functions.arrow import flat_map_values
from indexmill.sources.tabular import has_extension

_LISTING_ENTRY_TYPE = "struct<path: string, landed_at: timestamp_ntz>"
_REPARTITIONED_LEVELS = 2


def list_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """List files recursively, returning ``path`` (relative to ``base_dir``) and ``landed_at`` (UTC).

    The top levels are listed one at a time, repartitioning after each to distribute subdirectories across tasks.
    """
    location = HadoopPath(spark, base_dir)
    if not location.exists():
        raise FileNotFoundError(base_dir)
    fs, root = get_arrow_filesystem(location.uri)
    prefix = root.rstrip("/") + "/"

    def expand_entry(entry: dict, recursive: bool) -> Iterator[tuple]:
        """Yield a file entry unchanged, or the contents of a directory entry (null ``landed_at``)."""
        if entry["landed_at"] is not None:
            yield (entry,)
            return
        for file_info in fs.get_file_info(
            FileSelector(prefix + entry["path"], recursive=recursive)
        ):
            if file_info.type in (FileType.File, FileType.Directory):
                landed_at = (
                    file_info.mtime.replace(tzinfo=None) if file_info.is_file else None
                )
                yield (
                    {
                        "path": file_info.path.removeprefix(prefix),
                        "landed_at": landed_at,
                    },
                )

    entries = spark.range(1, numPartitions=1).selectExpr(
        f"CAST(struct('', NULL) AS {_LISTING_ENTRY_TYPE}) AS entry"
    )
    for _ in range(_REPARTITIONED_LEVELS):
        entries = flat_map_values(
            entries,
            "entry",
            partial(expand_entry, recursive=False),
            f"entry {_LISTING_ENTRY_TYPE}",
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "entry.path"
        )
    entries = flat_map_values(
        entries,
        "entry",
        partial(expand_entry, recursive=True),
        f"entry {_LISTING_ENTRY_TYPE}",
    )
    return entries.select("entry.*").filter("landed_at IS NOT NULL")


def list_children(parents: DataFrame, base_dir: str) -> DataFrame:
    """List the immediate children of each ``path`` in ``parents``. All paths are relative to ``base_dir``.

    Unlike ``list_folder``, the result includes directories, even empty ones.
    """
    spark = parents.sparkSession
    fs, root = get_arrow_filesystem(HadoopPath(spark, base_dir).uri)

    def list_child_paths(path: str) -> list[tuple]:
        selector = FileSelector(f"{root.rstrip('/')}/{path}", allow_not_found=True)
        return [
            (f"{path}/{file_info.base_name}",)
            for file_info in fs.get_file_info(selector)
        ]

    repartitioned = parents.repartition(spark.sparkContext.defaultParallelism, "path")
    return flat_map_values(repartitioned, "path", list_child_paths, "path string")


def read_listed_files(listing: DataFrame, base_dir: str) -> DataFrame:
    """Add a ``content`` column to a ``list_folder`` result; it is null if a file can't be opened."""
    spark = listing.sparkSession
    fs, root = get_arrow_filesystem(HadoopPath(spark, base_dir).uri)

    def read_file(path: str) -> list[tuple]:
        try:
            with fs.open_input_file(f"{root}/{path}") as stream:
                return [(path, stream.read())]
        except (FileNotFoundError, PermissionError):
            return [(path, None)]

    repartitioned = listing.repartition(spark.sparkContext.defaultParallelism, "path")
    return flat_map_values(
        repartitioned, "path", read_file, "path string, content binary"
    ).select(*listing.columns, "content")


def read_folder(
    spark: SparkSession, base_dir: str, extensions: Sequence[str]
) -> DataFrame:
    """Recursively read files with the given extensions as ``path``, ``landed_at`` and ``content`` rows."""
    return read_listed_files(
        list_folder(spark, base_dir).filter(has_extension(extensions)), base_dir
    )
