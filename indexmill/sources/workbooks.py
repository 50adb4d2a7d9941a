"""Convert the first sheet of an xlsx workbook to CSV text, so that both formats share one reader."""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column

from indexmill.functions.arrow import map_values

_MAX_COLUMNS = 16384


def read_first_sheet(content: Column) -> Column:
    """Return a struct with the first sheet as CSV ``text``, or an ``error`` if the workbook can't be read."""
    return map_values(content, _convert_workbook, "text string, error string")


def _convert_workbook(content: bytes) -> dict:
    buffer = io.StringIO()
    # A corrupt workbook can fail in the zip layer, the XML layer or any lookup between parts.
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            csv.writer(buffer).writerows(_iter_non_empty_rows(workbook))
    except Exception as error:
        return {"error": f"Not a readable workbook: {type(error).__name__}: {error}"}
    return {"text": buffer.getvalue()}


def _iter_non_empty_rows(workbook: zipfile.ZipFile) -> Iterator[list[str]]:
    """Yield the first sheet's non-empty rows, padding gaps to preserve column positions."""
    parts = {}
    for relationship, _ in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        parts[relationship.get("Id")] = parts[
            posixpath.basename(relationship.get("Type", ""))
        ] = part
    strings_part = parts.get("sharedStrings", "xl/sharedStrings.xml")
    shared_strings = []
    if strings_part in workbook.namelist():
        shared_strings = [
            _rich_text(item, ns)
            for item, ns in _iter_elements(workbook, strings_part, "si")
        ]
    sheets = [
        dict(sheet.attrib)
        for sheet, _ in _iter_elements(workbook, "xl/workbook.xml", "sheet")
    ]
    (sheet_id,) = (value for name, value in sheets[0].items() if name.endswith("}id"))

    for row, namespace in _iter_elements(workbook, parts[sheet_id], "row"):
        values, column = {}, 0
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            column = _column_number(address) if address else column + 1
            if text := _cell_text(cell, namespace, shared_strings):
                values[column] = text
        if values:
            yield [values.get(column, "") for column in range(1, max(values) + 1)]


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Stream the elements named ``tag``, with their namespace, freeing each after use."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number


def _rich_text(item: Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    runs = [item, *item.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _cell_text(cell: Element, namespace: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        return "".join(
            _rich_text(item, namespace) for item in cell.findall(namespace + "is")
        )
    if not value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "true" if value == "1" else "false"
    return _number_text(value) if cell_type == "n" else value


def _number_text(value: str) -> str:
    """Format a number in plain decimal notation, omitting the decimal point for integers."""
    if value.isdigit() or value.isalpha():
        return value
    return format(Decimal(repr(float(value))), "f").removesuffix(".0")
