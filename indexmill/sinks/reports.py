"""Human-readable reports: timestamped JSON Lines output and table previews in the log."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from indexmill.runtime import make_run_timestamp

log = logging.getLogger(__name__)


def save_report(records: DataFrame, report_dir: str, name: str) -> None:
    """Write ``records`` to ``<report_dir>/<name>_<run time>`` from the executors."""
    path = f"{report_dir}/{name}_{make_run_timestamp()}"
    records.write.json(path, ignoreNullFields=False)
    log.info("Saved %s to %s", name.replace("_", " "), path)


def save_rejected_rows(df: DataFrame, report_dir: str) -> None:
    """Save rows with a non-null ``reason`` as ``{"row": {...}, "reason": ...}`` records."""
    row_struct = struct(*df.drop("reason").columns).alias("row")
    save_report(
        df.where("reason IS NOT NULL").select(row_struct, "reason"),
        report_dir,
        "rejected_rows",
    )


def save_file_errors(
    files: DataFrame, report_dir: str, id_columns: Sequence[str] = ("path",)
) -> None:
    """Save the ``id_columns`` and error message of each file with a non-null ``error``."""
    save_report(
        files.where("error IS NOT NULL").select(*id_columns, "error"),
        report_dir,
        "file_errors",
    )


def log_preview(
    title: str, df: DataFrame, limit: int, level: int = logging.INFO
) -> int:
    """Log up to ``limit`` rows, if there are any, and return the number logged."""
    sample = pd.DataFrame(df.take(limit), columns=df.columns, dtype=object)
    if len(sample):
        log.log(
            level, "%s:\n%s", title, sample.to_string(index=False, max_colwidth=120)
        )
    return len(sample)
