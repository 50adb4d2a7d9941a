"""Read CSV files and spreadsheets with differing headers into a common schema.

Spark's CSV source maps columns by position for every file in a scan, and can't report which
files are invalid. Here each file is a row with ``path`` and ``content``. Built-in functions split
it into records and resolve columns against its own header, without a shuffle, and an invalid
file produces an error row instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract, when

from indexmill.functions.names import extension
from indexmill.functions.values import parse_cell
from indexmill.runtime import write_and_count
from indexmill.settings import FileLayout
from indexmill.sources.workbooks import read_first_sheet

WORKBOOK_EXTENSIONS = (".xlsx", ".xlsm")
READING_ORDER = ("source_file", "row_no")

# A quote is special only at the start of a cell. A record never starts at a byte-order mark
# or an empty line. Possessive quantifiers prevent a Java regex stack overflow on long cells.
_QUOTED_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_CELL_PATTERN = rf"{_QUOTED_CELL_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

_FILE_STATUS_CONDITIONS = {
    "successful_files": "row_no = 0 AND error IS NULL",
    "failed_files": "error IS NOT NULL",
}
_LARGE_FILE_BYTES = 4 << 20
_RECORDS_PER_PIECE = 20_000

# Split a record into cells, preserving quotes. Most records have none and use the cheaper split().
_SPLIT_CELLS_SQL = f"""IF(contains(record, '"'),
                regexp_extract_all(record || ',', r'({_QUOTED_CELL_PATTERN}[^,]*+),', 1),
                split(record, ','))"""
_UNQUOTE_SQL = (
    """IF({0} LIKE '"%"', replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0})"""
)


@dataclass(frozen=True)
class ParsedFiles:
    """Staged status and data rows for a set of files, with counts of successful and failed files."""

    records: DataFrame
    successful_files: int
    failed_files: int

    def rows(self) -> DataFrame:
        return select_data_rows(self.records)

    def usable_paths(self) -> DataFrame:
        return self.records.filter(_FILE_STATUS_CONDITIONS["successful_files"]).select(
            "path"
        )


def has_extension(extensions: Sequence[str]) -> Column:
    """Check whether ``path`` has one of the given extensions, ignoring case."""
    return extension("path").isin([ext.lower() for ext in extensions])


def is_large_file() -> Column:
    """Check whether a file exceeds the size threshold for chunked parsing."""
    return expr(f"(length(content) > {_LARGE_FILE_BYTES}) IS TRUE")


def read_headers(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Replace each file's ``content`` with its decoded ``text``, ``header`` cells and ``error``.

    If the file can't be read, ``header`` is null and ``error`` gives the reason.
    """
    decoded = expr(
        "struct(try_validate_utf8(string(content)) AS text, 'Not valid UTF-8' AS error)"
    )
    if any(ext.lower() in WORKBOOK_EXTENSIONS for ext in extensions):
        workbook = when(has_extension(WORKBOOK_EXTENSIONS), F.col("content"))
        decoded = coalesce(read_first_sheet(workbook), decoded)
    return (
        files.withColumn("decoded", decoded)
        .withColumn("record", regexp_extract("decoded.text", _RECORD_PATTERN, 0))
        .selectExpr(
            *_passthrough_columns(files),
            "decoded.text",
            f"IF(record != '', transform({_SPLIT_CELLS_SQL}, cell -> {_UNQUOTE_SQL.format('cell')}), NULL) AS header",
            """CASE WHEN content IS NULL THEN 'The file could not be opened'
                    WHEN record IS NULL THEN decoded.error
                    WHEN record = '' THEN 'The file has no header' END AS error""",
        )
    )


def validate_files(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's ``text``, zero-based ``positions`` of the layout's fields, and validation status.

    Header matching is case-insensitive and uses the last of any duplicates. ``problem`` is
    'unreadable', 'missing_columns', or null for a valid file.
    """
    last_match = "array_max(transform(header, (name, position) -> IF(lower(name) = lower(wanted), position, NULL)))"
    return (
        read_headers(files, layout.extensions)
        .withColumn("required", lit([field.header for field in layout.fields]))
        .selectExpr("*", f"transform(required, wanted -> {last_match}) AS positions")
        .selectExpr(
            "*",
            "filter(required, (_, n) -> error IS NULL AND positions[n] IS NULL) AS missing_columns",
        )
        .selectExpr(
            *_passthrough_columns(files),
            "text",
            "positions",
            """CASE WHEN error IS NOT NULL THEN 'unreadable'
                    WHEN size(missing_columns) > 0 THEN 'missing_columns' END AS problem""",
            "missing_columns",
            "IF(size(missing_columns) > 0, 'The header lacks ' || array_join(missing_columns, ', '), error) AS error",
        )
    )


def read_records(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Run ``parse_files`` on the files that have one of the layout's extensions."""
    return parse_files(files.filter(has_extension(layout.extensions)), layout)


def parse_files(
    files: DataFrame, layout: FileLayout, *, in_pieces: bool = False
) -> DataFrame:
    """Parse files into status and data rows in a single pass over their content.

    Each file produces a status row with ``row_no`` 0 and its ``error``, if any. A valid file also
    produces data rows numbered from 1. Columns of ``files`` other than ``content`` are passed
    through. ``in_pieces`` splits each file across tasks, at the cost of shuffling its text.
    """
    file_cols = [*_passthrough_columns(files), "error"]
    chunks = validate_files(files, layout).selectExpr(
        *file_cols,
        "positions",
        "IF(error IS NULL, text, NULL) AS text",
        "0L AS first_row_no",
    )
    if in_pieces:
        chunks = _split_into_chunks(chunks)
    explode_records_sql = f"posexplode_outer(regexp_extract_all(text, r'{_RECORD_PATTERN}', 0)) AS (place, record)"
    cell_cols = [f"cell_{i}" for i in range(len(layout.fields))]
    raw_rows = (
        chunks.selectExpr("*", explode_records_sql)
        .selectExpr(
            *file_cols,
            "coalesce(first_row_no + place, 0) AS row_no",
            "positions",
            f"{_SPLIT_CELLS_SQL} AS cells",
        )
        .selectExpr(
            *file_cols,
            "row_no",
            *[
                f"get(cells, positions[{i}]) AS {col}"
                for i, col in enumerate(cell_cols)
            ],
        )
        .selectExpr(
            *file_cols,
            "row_no",
            *[f"nullif({_UNQUOTE_SQL.format(col)}, '') AS {col}" for col in cell_cols],
        )
    )
    typed_cols = [
        parse_cell(col, field.type).alias(field.name)
        for col, field in zip(cell_cols, layout.fields)
    ]
    return raw_rows.select(*file_cols, "row_no", *typed_cols)


def stage_files(files: DataFrame, layout: FileLayout) -> ParsedFiles:
    """Parse, stage and count files, splitting large ones to avoid straggler tasks.

    The first pass parses small files and only counts large ones. If there are any, a second pass
    parses them in chunks.
    """

    def stage_small_files(
        observed_files: DataFrame,
    ) -> tuple[DataFrame, dict[str, int]]:
        return write_and_count(
            parse_files(observed_files.filter(~is_large_file()), layout),
            _FILE_STATUS_CONDITIONS,
        )

    (records, counts), skipped_counts = write_and_count(
        files, {"large": is_large_file()}, stage_small_files
    )
    if skipped_counts["large"]:
        large_records, large_counts = write_and_count(
            parse_files(files.filter(is_large_file()), layout, in_pieces=True),
            _FILE_STATUS_CONDITIONS,
        )
        records, counts = records.union(large_records), {
            name: n + large_counts[name] for name, n in counts.items()
        }
    return ParsedFiles(records, **counts)


def select_data_rows(records: DataFrame) -> DataFrame:
    """Return the data rows from ``parse_files`` output, with ``path`` renamed to ``source_file``."""
    return (
        records.filter("row_no > 0")
        .drop("error")
        .withColumnRenamed("path", "source_file")
    )


def standardize_columns(
    df: DataFrame, layout: FileLayout, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and the layout's fields from an already parsed DataFrame.

    Fields are matched by header, ignoring case. Raises ``ValueError`` listing any missing headers.
    """
    # Spark resolves column names case-insensitively, so rename the columns by position first.
    positional_names = {name: f"column_{i}" for i, name in enumerate(df.columns)}
    cols_by_header = {
        name.lower(): (positional_names[name], dtype) for name, dtype in df.dtypes
    }
    if missing := [
        field.header
        for field in layout.fields
        if field.header.lower() not in cols_by_header
    ]:
        raise ValueError(f"The header lacks {', '.join(missing)}")
    output_cols = [
        F.col(positional_names[name]).alias(name) for name in passthrough_cols
    ]
    for field in layout.fields:
        column, dtype = cols_by_header[field.header.lower()]
        value = (
            parse_cell(column, field.type)
            if dtype == "string"
            else F.col(column).try_cast(field.type)
        )
        output_cols.append(value.alias(field.name))
    return df.toDF(*[f"column_{i}" for i in range(len(df.columns))]).select(output_cols)


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's text into chunks of whole records and repartition them.

    A quoted cell can span lines, so finding the chunk boundaries requires one scan of the text.
    """
    pattern = rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{_RECORDS_PER_PIECE}}}+"
    chunks = files.selectExpr(
        "*",
        f"posexplode_outer(regexp_extract_all(text, r'{pattern}', 0)) AS (piece_no, piece)",
    )
    chunks = chunks.drop("text").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path", "piece_no"
    )
    # Prepend a newline so a chunk's first character is not mistaken for a byte-order mark.
    return chunks.withColumns(
        {
            "text": expr(r"'\n' || piece"),
            "first_row_no": expr(f"piece_no * {_RECORDS_PER_PIECE}L"),
        }
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]
