"""Jobs that discover, read and clean landed CSV files and spreadsheets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import inventory
from indexmill.operators.quality import compute_run_metrics
from indexmill.plans.cleaning import CleanedRows, clean_rows
from indexmill.runtime import OutputFolders, write_and_count
from indexmill.settings import (
    INDEX_CLEANING,
    INDEX_FILES,
    CleanSettings,
    Field,
    FileLayout,
)
from indexmill.sinks.reports import log_preview, save_file_errors
from indexmill.sources.folders import read_folder
from indexmill.sources.tables import read_documents, read_table
from indexmill.sources.tabular import (
    READING_ORDER,
    ParsedFiles,
    validate_files,
    has_extension,
    read_records,
    stage_files,
)

log = logging.getLogger(__name__)

CSV_FILES = replace(INDEX_FILES, extensions=(".csv",))
SPREADSHEET_FILES = replace(INDEX_FILES, extensions=(".xlsx",))

# Legacy headers that publishers used before the current layout.
OLDER_FILES = FileLayout(
    fields=(
        Field("PERIOD", "index_date", "bigint"),
        Field("CODE", "item_id"),
        Field("LABEL", "item_desc"),
        Field("INDEX_VALUE", "item_index", "double"),
        Field("WEIGHT", "weight", "double"),
    ),
    extensions=(".csv",),
)

_PREVIEW_ROWS = 10


class NoUsableFilesError(ValueError):
    """Raised when a cleaning run finds no readable data files."""


def discover_data_files(
    spark: SparkSession,
    tables_dir: str,
    extensions: Sequence[str] = INDEX_FILES.extensions,
) -> DataFrame:
    """List the files that a cleaning run would process, without parsing them.

    Returns one row per file matching ``extensions`` (case-insensitive), with its path components
    and size.
    """
    return inventory.data_files(
        read_table(spark, tables_dir, "landed_files"), extensions
    )


def header_layouts(
    spark: SparkSession, tables_dir: str, file_layout: FileLayout = CSV_FILES
) -> DataFrame:
    """Summarize CSV header variants to detect schema drift before it causes failures.

    Returns one row per lowercased header, with its file count, landing times and whether it is
    ``usable``.
    """
    return inventory.header_variants(
        read_table(spark, tables_dir, "landed_files"), file_layout
    )


def duplicate_landed_files(
    spark: SparkSession,
    tables_dir: str,
    extensions: Sequence[str] = INDEX_FILES.extensions,
) -> DataFrame:
    """Find data files that are byte-identical to an earlier landed file and so only add duplicate rows.

    Returns one row per duplicate file, with the ``original_path`` and the number of files with that
    content. Empty files are ignored.
    """
    return inventory.find_duplicate_files(
        read_table(spark, tables_dir, "landed_files").filter(has_extension(extensions))
    )


def read_csv_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all CSV files into one DataFrame, regardless of header order and case.

    Returns one row per record, numbered per file. Empty cells and malformed numbers become null,
    and text is left unchanged. Unusable files are skipped and listed in an error report.
    """
    return read_custom_mapping(spark, tables_dir, output_dir, CSV_FILES)


def read_spreadsheet_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all workbooks into one DataFrame with the same schema as the CSV files.

    Returns the non-empty rows of each workbook's first sheet, numbered per file. Unusable files are
    skipped and listed in an error report.
    """
    return read_custom_mapping(spark, tables_dir, output_dir, SPREADSHEET_FILES)


def read_custom_mapping(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_layout: FileLayout = OLDER_FILES,
) -> DataFrame:
    """Read files using a custom header-to-column mapping, defaulting to the legacy layout.

    Returns one row per record from files that have all of the layout's headers. Other files are
    listed in an error report.
    """
    report_dir = OutputFolders.under(spark, output_dir).reports
    return read_files(
        read_documents(spark, tables_dir, "landed_files"), report_dir, file_layout
    ).rows()


def report_file_errors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_layout: FileLayout = INDEX_FILES,
) -> DataFrame:
    """List every unusable file with its error, so that all can be fixed at once.

    ``problem`` is 'unreadable' or 'missing_columns'. The list is also saved as a report, unless it
    is empty.
    """
    files = read_documents(spark, tables_dir, "landed_files").filter(
        has_extension(file_layout.extensions)
    )
    validation_results = validate_files(files, file_layout).select(
        "path", "problem", "missing_columns", "error"
    )
    # Stage before filtering, or Spark would inline the whole validation into the filter several times.
    validation_results, counts = write_and_count(
        validation_results, {"failed": "problem IS NOT NULL"}
    )
    if counts["failed"]:
        save_file_errors(
            validation_results, OutputFolders.under(spark, output_dir).reports
        )
    return validation_results.filter("problem IS NOT NULL")


def processing_summary(
    spark: SparkSession,
    tables_dir: str,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> DataFrame:
    """Compute reconciliation counts for a cleaning run, counting every landed file and row exactly once.

    Returns one row per ``measure``. Files are counted as successful or failed, and rows as retained
    or rejected, with one measure per rejection reason that occurs.
    """
    return compute_run_metrics(
        read_records(read_documents(spark, tables_dir, "landed_files"), file_layout),
        cleaning,
    )


def clean_directory(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> DataFrame:
    """Combine all landed files into one validated, deduplicated DataFrame.

    Returns the first valid row per month and item, by path and row number, with ``date`` formatted
    as YYYY-MM-01. Failed files and rejected rows are saved as reports. Raises
    ``NoUsableFilesError`` if no file can be read.
    """
    files = read_documents(spark, tables_dir, "landed_files")
    folders = OutputFolders.under(spark, output_dir)
    return (
        clean_files(files, folders.reports, file_layout, cleaning).kept().drop("row_no")
    )


def clean_folder(
    spark: SparkSession,
    data_dir: str,
    report_dir: str,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> DataFrame:
    """Recursively read and clean the files under ``data_dir``, without loading them into the warehouse.

    Returns the retained rows. Failed files and rejected rows are reported in ``report_dir``. Raises
    ``NoUsableFilesError`` if no file can be read.
    """
    files = read_folder(spark, data_dir, file_layout.extensions)
    return clean_files(files, report_dir, file_layout, cleaning).kept().drop("row_no")


def read_files(
    files: DataFrame, report_dir: str, file_layout: FileLayout = INDEX_FILES
) -> ParsedFiles:
    """Parse the data files in ``files(path, content)`` once and save a report of any failures."""
    parsed = stage_files(
        files.select("path", "content").filter(has_extension(file_layout.extensions)),
        file_layout,
    )
    if parsed.failed_files:
        save_file_errors(parsed.records, report_dir)
    num_read = parsed.successful_files
    num_failed = parsed.failed_files
    log.info(
        "Found %d data files: %d were read and %d failed",
        num_read + num_failed,
        num_read,
        num_failed,
    )
    return parsed


def clean_files(
    files: DataFrame,
    report_dir: str,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
) -> CleanedRows:
    """Read and clean ``files(path, content)``. Raises ``NoUsableFilesError`` if none can be read."""
    parsed = read_files(files, report_dir, file_layout)
    if not parsed.successful_files:
        raise NoUsableFilesError(
            f"No usable data file was found; {parsed.failed_files} failed"
        )
    rows = parsed.rows().select(
        *[field.name for field in file_layout.fields], *READING_ORDER
    )
    cleaned = clean_rows(rows, READING_ORDER, report_dir, cleaning)
    log_preview("Clean rows", cleaned.kept(), _PREVIEW_ROWS)
    return cleaned


JOBS = (
    discover_data_files,
    header_layouts,
    read_csv_files,
    read_spreadsheet_files,
    read_custom_mapping,
    report_file_errors,
    processing_summary,
    clean_directory,
    clean_folder,
    duplicate_landed_files,
)
