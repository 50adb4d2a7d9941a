"""Write rows of ``path`` and ``content`` as individual files."""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    sha2,
    split,
    struct,
    transform,
    when,
)

from indexmill.filesystem import HadoopPath, get_arrow_filesystem
from indexmill.functions.arrow import map_values
from indexmill.runtime import write_and_count

log = logging.getLogger(__name__)

_MAX_NAME_BYTES = 255
# Matches names that allow path traversal, are invalid, or could collide with a hashed name.
_UNSAFE_NAME_PATTERN = r"^(?:\.{0,2}|%[0-9a-f]{64})\z|\x00"


def stored_path(path: Column | str) -> Column:
    """Return the sanitized storage path for ``path``, relative to the output directory.

    A segment that is empty, ``.``, ``..``, too long, contains a null character or already looks
    hashed is replaced with ``%`` followed by its SHA-256. Other segments are unchanged. This
    prevents path traversal and keeps distinct paths distinct.
    """

    def sanitize_segment(segment: Column) -> Column:
        is_unsafe = segment.rlike(_UNSAFE_NAME_PATTERN) | (
            octet_length(segment) > _MAX_NAME_BYTES
        )
        return when(is_unsafe, concat(lit("%"), sha2(segment, 256))).otherwise(segment)

    return array_join(transform(split(path, "/"), sanitize_segment), "/")


def write_files(files: DataFrame, output_dir: str) -> DataFrame | None:
    """Write each file to its ``stored_path`` in ``output_dir`` on the executors, skipping existing files.

    Each write is atomic, so task retries and job restarts are safe.
    Returns the ``path`` and ``error`` of the failed writes, or None if there were no failures.
    """
    fs, root = get_arrow_filesystem(HadoopPath(files.sparkSession, output_dir).uri)
    temp_dir = f"{root}/.drafts"
    fs.create_dir(temp_dir)

    def write_file(file: dict) -> str:
        target_path = f"{root}/{file['path']}"
        temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
        try:
            target_type = fs.get_file_info(target_path).type
            if target_type != FileType.NotFound:
                return (
                    "present"
                    if target_type == FileType.File
                    else "A folder has its name"
                )
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(file["content"])
            fs.move(temp_path, target_path)
        except OSError as error:
            return f"{type(error).__name__}: {error}"
        return "written"

    result_col = map_values(
        struct(stored_path("path").alias("path"), "content"), write_file, "string"
    )
    is_failed = "result NOT IN ('written', 'present')"
    count_conditions = {
        "written": "result = 'written'",
        "present": "result = 'present'",
        "failed": is_failed,
    }
    results, counts = write_and_count(
        files.select("path", result_col.alias("result")), count_conditions
    )
    log.info(
        "In %s, %d files were written, %d were there already and %d could not be stored",
        output_dir,
        *counts.values(),
    )
    return (
        results.filter(is_failed).withColumnRenamed("result", "error")
        if counts["failed"]
        else None
    )
