"""Tests for landing job outputs and the state persisted between runs."""

from __future__ import annotations

import hashlib
import logging
from datetime import datetime

import pytest

from indexmill.plans import landing, links, refresh
from indexmill.plans.files import NoUsableFilesError
from indexmill.settings import LinkSettings
from indexmill.sinks.files import write_files
from indexmill.sinks.landing_area import LandingArea
from indexmill.sinks.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import Expected
from tests.support import (
    add_rows,
    assert_rows,
    csv_bytes,
    read_files_recursively,
    write_test_files,
    read_reports,
    collect_rows,
    write_tables,
    zip_bytes,
)

SITE_URL = "https://site.example"


def write_feed_tables(tables_dir, files, data_dir="feed", **tables):
    """Write input tables for one feed that links to ``files(name, content)`` in order, with one page per file."""
    start_html = "".join(
        f'<a href="/itemindices/{n}">Previous versions</a>' for n in range(len(files))
    )
    pages = [
        (f"{SITE_URL}/itemindices/{n}", f'<a href="/itemindices/{n}/{name}">')
        for n, (name, _) in enumerate(files)
    ]
    responses = [
        (f"{SITE_URL}/itemindices/{n}/{name}", 1, 200, data)
        for n, (name, data) in enumerate(files)
        if data
    ]
    return write_tables(
        tables_dir,
        feeds=[(1, SITE_URL, SITE_URL, data_dir)],
        site_pages=[(SITE_URL, start_html), *pages],
        site_files=responses,
        **tables,
    )


def make_archive(*names):
    return zip_bytes((name, name) for name in names)


def outcomes(result_df):
    return [row[4:] for row in sorted(collect_rows(result_df))]


def test_writes_files_ledger_and_reports_and_rerun_lands_no_new_files(
    spark, awkward_dir, tmp_path
):
    expected = Expected(awkward_dir)
    first_outcomes = outcomes(
        landing.land_published_files(spark, awkward_dir, str(tmp_path))
    )
    assert (
        read_files_recursively(tmp_path / "landing" / "data") == expected.landing.files
    )
    ledger_lines = [
        line
        for path in sorted(tmp_path.glob("landing/ledger/*/*.txt"))
        for line in path.read_text().splitlines()
    ]
    assert ledger_lines == [
        name for _, name, _, _ in sorted(expected.update_zip_ledger())
    ]
    assert (
        len(read_reports(tmp_path, "failed_links"))
        == first_outcomes.count(("failed", 0))
        > 0
    )
    assert sorted(
        tuple(row.values()) for row in read_reports(tmp_path, "landing_summary")
    ) == sorted(expected.landing_summary())

    second_outcomes = outcomes(
        landing.land_published_files(spark, awkward_dir, str(tmp_path))
    )
    assert {outcome for outcome, _ in second_outcomes} == {"known", "covered", "failed"}
    assert (
        read_files_recursively(tmp_path / "landing" / "data") == expected.landing.files
    )


def test_rerun_completes_interrupted_run(spark, awkward_dir, tmp_path, stop_at):
    data_dir = tmp_path / "landing" / "data"
    expected = Expected(awkward_dir)
    with stop_at(landing, "write_files"):
        landing.land_published_files(spark, awkward_dir, str(tmp_path))
    written_paths = [
        path for path in expected.landing.files if path.endswith((".zip", "2.csv"))
    ]
    write_test_files(
        data_dir, {path: expected.landing.files[path] for path in written_paths}
    )
    assert_rows(
        landing.land_published_files(spark, awkward_dir, str(tmp_path)),
        expected.land_published_files(),
    )
    assert read_files_recursively(data_dir) == expected.landing.files


def test_sync_uses_current_directory_contents(spark, tmp_path):
    files = [
        ("early202201.csv", b"early"),
        ("by_hand.csv", b"published"),
        (
            "itemindices2022.zip",
            make_archive("m202201.csv", "m202202.csv", "notes.csv"),
        ),
        ("late202201.csv", b"late"),
    ]
    feed_dir = tmp_path / "landing" / "data" / "feed"
    write_test_files(feed_dir, {"by_hand.csv": b"mine"})
    first_run_df = landing.sync_data_folders(
        spark, write_feed_tables(tmp_path / "in", files), str(tmp_path)
    )
    assert outcomes(first_run_df) == [
        ("downloaded", 1),
        ("known", 0),
        ("unpacked", 3),
        ("covered", 0),
    ]

    (feed_dir / "early202201.csv").unlink()
    updated_tables_dir = write_feed_tables(
        tmp_path / "more", [*files, ("new202202.csv", b"new"), ("notes.csv", b"other")]
    )
    second_outcomes = outcomes(
        landing.sync_data_folders(spark, updated_tables_dir, str(tmp_path))
    )
    assert [outcome for outcome, _ in second_outcomes] == [
        "downloaded",
        "known",
        "known",
        "covered",
        "covered",
        "known",
    ]
    downloads = {path.name: path.read_bytes() for path in feed_dir.glob("*.csv")}
    assert downloads == {"by_hand.csv": b"mine", "early202201.csv": b"early"}


@pytest.mark.parametrize("data_dir", ["/feeds/a", "../data/a"])
def test_unsafe_paths_stay_in_landing_dir_and_cleaning_uses_original_paths(
    spark, tmp_path, data_dir
):
    standalone_csv = csv_bytes("202401,1,Tea,101")
    member_csv = csv_bytes("202402,1,Tea,102")
    files = [
        ("upload202401.csv", standalone_csv),
        ("other.zip", zip_bytes([("é" * 130 + ".csv", member_csv)])),
    ]
    later_by_path = [
        (
            f"{data_dir}/z.csv",
            datetime(2024, 1, 1),
            csv_bytes("202401,1,Tea,99", "202402,1,Tea,99"),
        )
    ]
    tables_dir = write_feed_tables(
        tmp_path / "in", files, data_dir, landed_files=later_by_path
    )
    output_dir = tmp_path / "a" / "b"
    for _ in ("with the new files", "with the stored files"):
        result_df = refresh.refresh_warehouse(spark, tables_dir, str(output_dir))
        assert_rows(result_df.select("item_index"), [(101.0,), (102.0,)])
    assert [
        row["skipped_files"] for row in read_reports(output_dir, "landing_summary")
    ] == [0, 2]
    assert (
        sum(
            content in (standalone_csv, member_csv)
            for content in read_files_recursively(tmp_path).values()
        )
        == 2
    )
    assert sorted(read_files_recursively(output_dir / "landing" / "data").values()) == [
        standalone_csv,
        member_csv,
    ]

    extracted_df = landing.extract_archive_members(
        spark, tables_dir, str(tmp_path / "c")
    )
    assert_rows(
        extracted_df.select("path"), [(f"{data_dir}/extracted_files/{'é' * 130}.csv",)]
    )
    assert list(
        read_files_recursively(tmp_path / "c" / "landing" / "data").values()
    ) == [member_csv]


def test_failed_write_is_reported_and_retried_on_next_run(spark, tmp_path):
    tables_dir = write_feed_tables(
        tmp_path / "in",
        [
            ("a.zip", make_archive("m.csv")),
            ("a.zip", make_archive("m.csv")),
            ("b.csv", b"b"),
        ],
    )
    conflicting_file = tmp_path / "landing" / "data" / "feed" / "extracted_files"
    write_test_files(
        conflicting_file.parent,
        {conflicting_file.name: b"A file where the member folder belongs"},
    )
    assert_rows(landing.update_zip_ledger(spark, tables_dir, str(tmp_path)), [])
    errors = [record["error"] for record in read_reports(tmp_path, "failed_links")]
    assert len(errors) == 2 and all(
        "feed/extracted_files/m.csv" in error for error in errors
    )
    conflicting_file.unlink()
    second_run_df = landing.land_published_files(spark, tables_dir, str(tmp_path))
    assert outcomes(second_run_df) == [("unpacked", 1), ("known", 0), ("known", 0)]


def test_failed_download_is_retried_on_next_run(spark, tmp_path):
    tables_dir = write_feed_tables(tmp_path / "in", [("a.csv", b"a"), ("b.csv", None)])
    first_run_df = landing.land_published_files(spark, tables_dir, str(tmp_path))
    assert outcomes(first_run_df) == [("downloaded", 1), ("failed", 0)]
    add_rows(
        tmp_path / "in",
        "site_files",
        [(f"{SITE_URL}/itemindices/1/b.csv", 1, 200, b"b")],
    )
    second_run_df = landing.land_published_files(spark, tables_dir, str(tmp_path))
    assert outcomes(second_run_df) == [("known", 0), ("downloaded", 1)]


def test_coverage_uses_only_last_extracted_archive_per_year(spark, tmp_path):
    files = [
        ("early202201.csv", b"x"),
        ("itemindices2022.zip", make_archive("m202201.csv", "m2022q2.csv")),
        *[("a202201.csv", b"x")] * 600,
        ("a202204.csv", b"x"),
        ("itemindices2022new.zip", make_archive("m202202.csv")),
        ("a202202.csv", None),
        ("a202201.csv", b"x"),
    ]
    actual = outcomes(
        landing.land_published_files(spark, write_feed_tables(tmp_path, files))
    )
    downloaded = ("downloaded", 1)
    covered = ("covered", 0)
    assert actual == [
        downloaded,
        ("unpacked", 2),
        *[covered] * 600,
        downloaded,
        ("unpacked", 1),
        covered,
        downloaded,
    ]


def test_lands_random_feeds_with_links_spanning_multiple_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("indexmill.operators.coverage._BLOCK", 3)
    tables_dir = write_tables(
        tmp_path / "in", **generate_edge_case_tables(seed=2, feed_count=80)
    )
    expected = Expected(tables_dir)
    assert_rows(
        landing.land_published_files(spark, tables_dir, str(tmp_path)),
        expected.land_published_files(),
    )
    ledger_df = LandingArea(spark, str(tmp_path / "landing")).ledger()
    assert_rows(ledger_df, [row[:2] for row in expected.update_zip_ledger()])


def test_skips_link_with_same_name_as_extracted_nested_archive(spark, tmp_path):
    names = ["a.zip", "b.zip", "c.zip", "d.zip", "e.csv"]
    files = [(outer, make_archive(inner)) for outer, inner in zip(names, names[1:])] + [
        ("e.csv", b"e")
    ]
    actual = outcomes(
        landing.land_published_files(spark, write_feed_tables(tmp_path, files))
    )
    assert actual == [
        ("unpacked", 1),
        ("known", 0),
        ("unpacked", 1),
        ("known", 0),
        ("downloaded", 1),
    ]


def test_extracted_members_match_checksums_and_are_never_overwritten(
    spark, awkward_dir, tmp_path
):
    checksums = collect_rows(
        landing.extract_archive_members(spark, awkward_dir, str(tmp_path)).select(
            "path", "sha256"
        )
    )
    written_files = read_files_recursively(tmp_path / "landing" / "data")
    assert {
        path: hashlib.sha256(content).hexdigest()
        for path, content in written_files.items()
    } == dict(checksums)
    edited_files = dict.fromkeys(written_files, b"Changed by hand")
    write_test_files(tmp_path / "landing" / "data", edited_files)
    assert_rows(
        landing.extract_archive_members(spark, awkward_dir, str(tmp_path)).select(
            "path", "sha256"
        ),
        checksums,
    )
    assert read_files_recursively(tmp_path / "landing" / "data") == edited_files


def test_write_files_prevents_overwrites_and_path_traversal(spark, tmp_path):
    def write(*files):
        return write_files(
            spark.createDataFrame(files, "path string, content binary"),
            str(tmp_path / "data"),
        )

    assert write(("a/50% é:1.csv.gz", b"old")) is None
    edge_case_paths = [
        "../escape.csv",
        "a/" + "x" * 300,
        "/a/b",
        "a//b",
        "a/./b",
        "a/b",
        "c/",
        "\0",
    ]
    edge_case_paths.append(f"%{hashlib.sha256(b'..').hexdigest()}/escape.csv")
    failures_df = write(
        ("a/50% é:1.csv.gz", b"new"),
        ("a", b"a folder's name"),
        *[(p, p.encode()) for p in edge_case_paths],
    )
    assert_rows(failures_df.select("path"), [("a",)])
    assert sorted(read_files_recursively(tmp_path / "data").values()) == sorted(
        [b"old", *map(str.encode, edge_case_paths)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["data"]


def test_link_filters_are_configurable_and_counts_are_logged(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "indexmill")
    start_html = (
        "<a href=/rents/a.ods>A</a><a href=/rents/b.csv>B</a>"
        + "<a href=/rents/old>OLDER editions</a>" * 2
    )
    pages = [
        (SITE_URL, start_html),
        (f"{SITE_URL}/rents/old", "<a href=/rents/v1/a.ods>A</a>"),
    ]
    tables_dir = write_tables(
        tmp_path, feeds=[(1, SITE_URL, SITE_URL, "feed")], site_pages=pages
    )
    links_df = links.collect_data_links(
        spark, tables_dir, LinkSettings(["/rents/"], [".ods"], ["Older Editions"])
    )
    assert_rows(
        links_df.select("link_no", "origin"),
        [(1, "main"), (2, "previous"), (3, "previous")],
    )
    assert (
        "Found 1 links on start pages and 2 on 2 previous-version pages" in caplog.text
    )


def test_refresh_resumes_after_interruptions(spark, tmp_path, stop_at):
    files = [
        (
            "itemindices2022.zip",
            zip_bytes([("in/m202201.csv", csv_bytes("202201,1,Tea,100"))]),
        ),
        ("covered202201.csv", csv_bytes("202201,1,Tea,55")),
        ("single202202.csv", csv_bytes("202202,1,Tea,102")),
    ]
    tables_dir = write_feed_tables(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    with stop_at(LandingArea, "write_ledger"):
        refresh.refresh_warehouse(spark, tables_dir, output_dir)
    with stop_at(Warehouse, "report"):
        refresh.refresh_warehouse(spark, tables_dir, output_dir)
    assert_rows(
        refresh.refresh_warehouse(spark, tables_dir, output_dir).select("item_index"),
        [(100.0,), (102.0,)],
    )
    landed_files = read_files_recursively(tmp_path / "out" / "landing" / "data")
    assert sorted(landed_files) == [
        "feed/extracted_files/m202201.csv",
        "feed/single202202.csv",
    ]


def test_stage_failure_is_logged_and_aborts_refresh(spark, tmp_path, caplog):
    with pytest.raises(NoUsableFilesError):
        refresh.refresh_warehouse(
            spark,
            write_feed_tables(tmp_path / "in", [("a.csv", b"x")]),
            str(tmp_path / "out"),
        )
    assert "because cleaning failed" in caplog.text
    assert not (tmp_path / "out" / "warehouse").exists()
