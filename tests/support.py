"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from indexmill.sinks.store import TableStore
from indexmill.sources.tables import SCHEMAS

HEADER = "INDEX_DATE,ITEM_ID,ITEM_DESC,ALL_GM_INDEX"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def add_rows(directory: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to an input table as a new Parquet file."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    table_dir = directory / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        add_rows(directory, table_name, tables.get(table_name, []))
    return str(directory)


def read_arrow(tables_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet")


def read_rows(tables_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(read_arrow(tables_dir, table_name))


def run_sql(sql: str, tables_dir: str | Path) -> pa.Table:
    """Run ``sql`` against the input tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.from_arrow(read_arrow(tables_dir, table_name)).create(table_name)
        return connection.sql(sql).to_arrow_table()


def read_stored_table(
    spark: SparkSession, location: Path, table_name: str
) -> DataFrame:
    store = TableStore(spark, str(location))
    return store.read(store.table(table_name))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, treating NaNs as equal and comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.5g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def read_reports(directory: Path, report_name: str) -> list[dict]:
    """Return the records of all reports named ``report_name`` under ``directory``."""
    part_files = sorted(directory.rglob(f"{report_name}_*/*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def write_test_files(directory: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def csv_bytes(*lines: str, header: str = HEADER) -> bytes:
    return "\n".join([header, *lines, ""]).encode()


def zip_bytes(
    members: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def workbook_bytes(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from its first sheet's XML. The archive stores that sheet after an empty second sheet."""
    sheets = '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
    targets = {"a": "worksheets/sheet1.xml", "b": "/xl/worksheets/sheet2.xml"}
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_SHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SHEET_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SHEET_XMLNS}>{shared_strings}</sst>",
    }
    return zip_bytes(parts.items())


def sheet_bytes(rows: Sequence[Sequence[str | float | None]]) -> bytes:
    """Build an XLSX workbook from cell values. None omits the cell; rows alternate between shared and inline strings."""
    shared_strings, row_elements = [], []
    for row_no, row in enumerate(rows, start=1):
        cells = []
        for column, value in zip("ABCDEFGH", row):
            if isinstance(value, str) and row_no % 2:
                cells.append(
                    f'<c r="{column}{row_no}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif isinstance(value, str):
                cells.append(
                    f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{column}{row_no}"><v>{value}</v></c>')
        row_elements.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return workbook_bytes("".join(row_elements), "".join(shared_strings))
