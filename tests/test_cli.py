"""Tests for the CLI and settings file parsing."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from indexmill.cli import main
from indexmill.jobs import JOBS
from indexmill.settings import INDEX_STAR
from indexmill.settings_file import read_settings
from indexmill.sinks.warehouse import Warehouse
from tests.support import (
    assert_rows,
    csv_bytes,
    write_test_files,
    read_reports,
    write_tables,
)

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "examples" / "older_layout.toml"


@pytest.fixture(autouse=True)
def restore_logging(spark):
    handlers = logging.root.handlers[:]
    yield
    logging.basicConfig(handlers=handlers, force=True)
    logging.getLogger("indexmill").setLevel(logging.NOTSET)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    rows = [(date(2020, 1, 1), "1", 50.0), (date(2021, 1, 1), "1", 75.0)]
    tables_dir = write_tables(tmp_path, stored_indices=rows)
    result_dir = str(tmp_path / "result")
    assert (
        main(
            ["rebase_indices", tables_dir, "--base-year", "2020", "--save", result_dir]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(result_dir).select("rebased_index"), [(100.0,), (150.0,)]
    )


def test_loads_custom_layout_from_settings_file(spark, tmp_path):
    content = csv_bytes(
        "201001,7,Tea,99.5,2.5",
        "201001,8,Jam,99.5,-1",
        header="period,code,label,index_value,weight",
    )
    data_dir = write_test_files(tmp_path / "data", {"old.csv": content})
    assert (
        main(
            [
                "load_folder",
                data_dir,
                str(tmp_path / "out"),
                "--settings",
                str(EXAMPLE_SETTINGS),
            ]
        )
        == 0
    )
    layout = replace(
        INDEX_STAR, measurement_columns={"item_index": "float", "weight": "double"}
    )
    stored_df = Warehouse(
        spark, str(tmp_path / "out" / "warehouse"), layout
    ).described_measurements()
    assert_rows(stored_df, [(date(2010, 1, 1), "7", "Tea", 99.5, 2.5)])
    assert [record["reason"] for record in read_reports(tmp_path, "rejected_rows")] == [
        "Negative weight"
    ]


def test_recreate_rebuilds_warehouse_from_saved_clean_batch(spark, tmp_path):
    for item in ("old", "new"):
        data_dir = write_test_files(
            tmp_path / item, {"a.csv": csv_bytes(f"202401,{item},Tea,100")}
        )
        assert (
            main(
                [
                    "clean_folder",
                    data_dir,
                    str(tmp_path / "reports"),
                    "--save",
                    f"{data_dir}-clean",
                ]
            )
            == 0
        )
        assert (
            main(
                [
                    "load_clean_batch",
                    f"{data_dir}-clean",
                    str(tmp_path / "warehouse"),
                    "--recreate",
                ]
            )
            == 0
        )
    assert_rows(
        Warehouse(spark, str(tmp_path / "warehouse")).entities(), [("new", "Tea")]
    )


def test_job_failure_is_logged_and_returns_nonzero_exit_code(tmp_path):
    log_file = tmp_path / "logs" / "run.log"
    assert (
        main(
            [
                "clean_folder",
                str(tmp_path / "absent"),
                str(tmp_path),
                "--log-file",
                str(log_file),
            ]
        )
        == 1
    )
    assert "The job clean_folder failed" in log_file.read_text()


def test_rejects_unknown_settings_section(tmp_path):
    (tmp_path / "settings.toml").write_text("[claening]\nduplicate_key = []\n")
    with pytest.raises(ValueError, match="unknown sections: claening"):
        read_settings(tmp_path / "settings.toml")
