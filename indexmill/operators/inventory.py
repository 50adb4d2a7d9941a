"""Inventory of landed files: file metadata, header variants and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    expr,
    regexp_replace,
    transform,
)

from indexmill.functions.names import base_name, extension, folder_name, stem
from indexmill.functions.values import all_of
from indexmill.operators.groups import salted_left_join
from indexmill.runtime import checkpoint
from indexmill.settings import FileLayout
from indexmill.sources.tabular import has_extension, read_headers


def data_files(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Return the path components and size of every file with one of the given extensions."""
    return files.filter(has_extension(extensions)).select(
        "path",
        folder_name("path").alias("folder"),
        base_name("path").alias("file_name"),
        stem(base_name("path")).alias("stem"),
        extension("path").alias("extension"),
        expr("CAST(length(content) AS BIGINT) AS size_bytes"),
        "landed_at",
    )


def header_variants(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per lowercased header with its file count, time range and whether it matches ``layout``.

    Column names are pipe-delimited; a pipe or backslash within a name is escaped with a backslash.
    """
    headers = read_headers(
        files.filter(has_extension(layout.extensions)), layout.extensions
    )
    variants = headers.groupBy("header").agg(
        expr("count(header) AS files"),
        expr("min(landed_at) AS first_landed"),
        expr("max(landed_at) AS last_landed"),
        expr("min(path) AS example_path"),
    )
    variants = variants.filter("files > 0").selectExpr(
        "*", "transform(header, x -> lower(x)) AS cells"
    )
    has_all_fields = all_of(
        array_contains("cells", field.header.lower()) for field in layout.fields
    )
    escaped = transform("cells", lambda cell: regexp_replace(cell, r"[|\\]", r"\\$0"))
    return variants.groupBy(array_join(escaped, "|").alias("layout")).agg(
        expr("sum(files) AS files"),
        expr("count(*) AS spellings"),
        bool_or(has_all_fields).alias("usable"),
        expr("min(first_landed) AS first_landed"),
        expr("max(last_landed) AS last_landed"),
        expr("min(example_path) AS example_path"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files whose content already landed under another path. Hashes are shuffled, not content."""
    hashes = files.filter("length(content) > 0").selectExpr(
        "path",
        "landed_at",
        "CAST(length(content) AS BIGINT) AS size_bytes",
        "sha2(content, 256) AS sha256",
    )
    hashes = checkpoint(hashes)
    originals = hashes.groupBy("sha256").agg(
        expr("min_by(path, struct(landed_at, path)) AS original_path"),
        expr("count(*) AS copies"),
    )
    matched = salted_left_join(
        hashes, originals.filter("copies > 1"), ["sha256"], spread_by="path"
    )
    return matched.filter("path != original_path").select(
        "path", "landed_at", "size_bytes", "original_path", "copies"
    )
