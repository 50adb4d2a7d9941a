"""Tests for validation rules, deduplication and cleaning reports."""

from __future__ import annotations

import logging
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from indexmill.operators.validation import validate_rows
from indexmill.plans import cleaning, files
from indexmill.settings import (
    INDEX_CLEANING,
    INDEX_FILES,
    CleanSettings,
    Field,
    FileLayout,
    Rule,
)
from indexmill.sources.tabular import standardize_columns
from tests.support import (
    assert_rows,
    csv_bytes,
    write_test_files,
    read_reports,
    collect_rows,
    sheet_bytes,
    write_tables,
)

ROW_SCHEMA = "row_id bigint, index_date bigint, item_id string, item_desc string, item_index double"

VALIDATION_CASES = [
    ((None, None, None, None), "Missing date"),
    ((99912, "1", "Tea", 1.0), "Invalid date format"),
    ((1000001, "1", "Tea", 1.0), "Invalid date format"),
    ((202400, "1", "Tea", 1.0), "Invalid month"),
    ((202413, None, "Tea", 1.0), "Invalid month"),
    ((202401, None, "", 1.0), "Missing item ID"),
    ((202401, "1", None, 1.0), "Missing or Empty description"),
    ((202401, "1", "", 1.0), "Empty description after trimming"),
    (
        (202401, "1", " \t\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", 1.0),
        "Empty description after trimming",
    ),
    ((202401, "1", "Tea", 0.0), "Invalid index value"),
    ((202401, "1", "Tea", -inf), "Invalid index value"),
    ((202401, "1", "Tea", None), "Invalid index value"),
    ((202401, "1", " Tea ", nan), None),
    ((202401, "1", "Tea", 2.0), "Duplicate entries"),
    ((202401, "01", "\N{ZERO WIDTH SPACE}", inf), None),
    ((202401, "", "é", 1e-300), None),
]


def make_index_row(row_id, *values):
    return row_id, 1, "file.csv", datetime(2024, 2, 1), *values


def test_rejection_reason_is_first_failed_rule(spark):
    df = spark.createDataFrame(
        [(n, *row) for n, (row, _) in enumerate(VALIDATION_CASES)][::-1], ROW_SCHEMA
    )
    validated_df = validate_rows(df, INDEX_CLEANING, ["row_id"]).select(
        "row_id", "reason"
    )
    assert_rows(
        validated_df, [(n, reason) for n, (_, reason) in enumerate(VALIDATION_CASES)]
    )


def test_rules_accept_column_expressions_and_treat_null_as_failure(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, None), (3, 50), (4, 5)], "row_id int, size int"
    )
    settings = CleanSettings([Rule("Too large", col("size") < 10)], duplicate_key=())
    validated_df = validate_rows(df, settings, ["row_id"]).drop("size")
    assert_rows(
        validated_df, [(1, None), (2, "Too large"), (3, "Too large"), (4, None)]
    )


def test_standardizes_and_cleans_parsed_table(spark, tmp_path):
    schema = "line int, All_Gm_Index string, item_id int, ITEM_DESC string, item_desc string, INDEX_DATE int"
    rows = [
        (1, "100", 7, "?", "Tea", 202301),
        (2, "101", 7, "?", "Tea 2", 202301),
        (3, "1d", 8, "?", "Jam", 202301),
    ]
    standardized_df = standardize_columns(
        spark.createDataFrame(rows, schema), INDEX_FILES, "line"
    )
    cleaned = cleaning.clean_rows(standardized_df, ["line"], str(tmp_path))
    assert_rows(cleaned.kept(), [(1, "2023-01-01", "7", "Tea", 100.0)])
    assert (cleaned.total_rows, cleaned.rejections) == (
        3,
        {"Invalid index value": 1, "Duplicate entries": 1},
    )


def test_standardize_columns_reports_all_missing_headers(spark):
    with pytest.raises(ValueError, match="INDEX_DATE, ITEM_DESC, ALL_GM_INDEX"):
        standardize_columns(spark.range(1).toDF("Item_Id"), INDEX_FILES)


def test_rejected_rows_are_saved_with_their_reason(spark, tmp_path):
    rows = [make_index_row(n, *row) for n, (row, _) in enumerate(VALIDATION_CASES)]
    cleaning.quarantine_rows(
        spark, write_tables(tmp_path / "in", index_rows=rows), str(tmp_path / "out")
    )
    rejected = {
        record["row"]["row_id"]: record
        for record in read_reports(tmp_path / "out", "rejected_rows")
    }
    assert {n: record["reason"] for n, record in rejected.items()} == {
        n: r for n, (_, r) in enumerate(VALIDATION_CASES) if r
    }
    assert [rejected[n]["row"]["date"] for n in (0, 3, 13)] == [
        None,
        "202400",
        "2024-01-01",
    ]


@pytest.mark.parametrize(
    "job",
    [
        *cleaning.JOBS,
        files.clean_directory,
        files.report_file_errors,
        files.read_csv_files,
    ],
)
def test_writes_no_reports_for_valid_input(spark, tmp_path, job):
    tables_dir = write_tables(
        tmp_path / "in",
        index_rows=[make_index_row(1, 202401, "1", "Tea", 100.0)],
        shop_prices=[(1, 1, "A", "2024-01-01", "Tea", "Drinks", 1.0, 1)],
        landed_files=[("a.csv", datetime(2024, 2, 1), csv_bytes("202401,1,Tea,100"))],
    )
    collect_rows(job(spark, tables_dir, str(tmp_path / "out")))
    assert not (tmp_path / "out").exists()


def test_exact_copies_of_retained_row_are_reported_as_duplicates(spark, tmp_path):
    first = (1, 1, "A", None, "Tea", None, 1.0, 1)
    second = (2, 1, "B", None, "Tea", "Drinks", 2.0, 1)
    tables_dir = write_tables(
        tmp_path / "in", shop_prices=[second, first, first, second]
    )
    assert_rows(
        cleaning.deduplicate_custom_key(spark, tables_dir, str(tmp_path), key=["name"]),
        [(*first, 3)],
    )
    rejected = [
        (record["row"]["row_id"], record["reason"])
        for record in read_reports(tmp_path, "rejected_rows")
    ]
    assert sorted(rejected) == [(row_id, "Duplicate entries") for row_id in (1, 2, 2)]


def test_clean_folder_returns_valid_rows_and_reports_errors(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "indexmill")
    header = ["item_id", "ITEM_DESC", "all_gm_index", "index_date"]
    content_by_path = {
        "_first é.CSV": csv_bytes("202401,1,Tea,100", "202413,1,Tea,100"),
        "a b/deep/er/.sheet.xlsx": sheet_bytes(
            [header, [1, "Tea", 5, 202401], [2.0, "Jam", 7.5, 202401.0]]
        ),
        "a b/other.csv": b"PERIOD,CODE\n",
        "empty.csv": b"",
        "notes.txt": b"Not a data file",
    }
    valid_df = files.clean_folder(
        spark,
        write_test_files(tmp_path / "data dir", content_by_path),
        str(tmp_path / "reports"),
    )
    assert_rows(
        valid_df,
        [
            ("2024-01-01", "1", "Tea", 100.0, "_first é.CSV"),
            ("2024-01-01", "2", "Jam", 7.5, "a b/deep/er/.sheet.xlsx"),
        ],
    )
    assert {record["path"] for record in read_reports(tmp_path, "file_errors")} == {
        "a b/other.csv",
        "empty.csv",
    }
    reasons = [record["reason"] for record in read_reports(tmp_path, "rejected_rows")]
    assert sorted(reasons) == ["Duplicate entries", "Invalid month"]
    for line in (
        "Found 4 data files: 2 were read and 2 failed",
        "Retained 2 of 4 rows",
        "Clean rows:",
    ):
        assert line in caplog.text


def test_cleans_layout_without_month_column(spark, tmp_path):
    layout = FileLayout(
        [Field("Shop", "shop"), Field("Units sold", "units", "int")],
        extensions=[".TXT"],
    )
    settings = CleanSettings(
        [Rule("No sales", "units > 0")], duplicate_key=["shop"], month_column=None
    )
    data_dir = write_test_files(
        tmp_path / "data",
        {"a.txt": csv_bytes("0,x", "3,x", "4,x", header="UNITS SOLD,shop")},
    )
    assert_rows(
        files.clean_folder(
            spark, data_dir, str(tmp_path / "reports"), layout, settings
        ),
        [("x", 3, "a.txt")],
    )


def test_cleaning_fails_after_reporting_if_no_file_is_usable(spark, tmp_path):
    with pytest.raises(files.NoUsableFilesError):
        files.clean_folder(
            spark,
            write_test_files(tmp_path / "data", {"a.csv": b"x;y\n"}),
            str(tmp_path / "reports"),
        )
    assert [record["path"] for record in read_reports(tmp_path, "file_errors")] == [
        "a.csv"
    ]
