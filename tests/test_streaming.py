"""Tests that streaming results match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql.streaming import StreamingQuery

from indexmill.plans import loading
from indexmill.settings import StreamSettings
from indexmill.sinks.warehouse import Warehouse
from indexmill.streaming import files, rows, rows_sql
from indexmill.streaming.batches import LostProgressError
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import Expected, get_rejection_reason
from tests.support import (
    add_rows,
    assert_rows,
    csv_bytes,
    write_test_files,
    read_reports,
    collect_rows,
    run_sql,
    read_stored_table,
    write_tables,
)

ONE_FILE_PER_BATCH = StreamSettings(batch_bytes=1)


def run_with_restart(spark, job, source_table, base_dir):
    """Stream a third of a table, simulate a crash before the checkpoint commit, then restart with the remaining rows."""
    tables = generate_edge_case_tables(seed=3, feed_count=3)
    source_rows = tables.pop(source_table)
    tables_dir = write_tables(
        base_dir / "in", **tables, **{source_table: source_rows[::3]}
    )
    job(spark, tables_dir, str(base_dir / "out"), streaming=ONE_FILE_PER_BATCH)
    last_commit = max(base_dir.glob("out/**/_progress/*/commits/[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)
    add_rows(base_dir / "in", source_table, source_rows[1::3])
    add_rows(base_dir / "in", source_table, source_rows[2::3])
    return (
        job(spark, tables_dir, str(base_dir / "out"), streaming=ONE_FILE_PER_BATCH),
        source_rows,
    )


@pytest.mark.parametrize("job", rows.JOBS)
def test_row_streams_handle_late_rows_and_batch_replay(spark, tmp_path, job):
    result_df, source_rows = run_with_restart(spark, job, "index_rows", tmp_path)
    assert_rows(
        result_df,
        collect_rows(run_sql(getattr(rows_sql, job.__name__.upper()), tmp_path / "in")),
    )
    if job is rows.stream_index_upsert:
        rejected_df = read_stored_table(
            spark, tmp_path / "out/warehouse", "rejected_rows"
        ).select("row_id", "reason")
        assert_rows(
            rejected_df,
            [
                (row[0], get_rejection_reason(*row[4:]))
                for row in source_rows
                if get_rejection_reason(*row[4:])
            ],
        )


def test_file_stream_handles_late_files_and_batch_replay(spark, tmp_path):
    result_df, _ = run_with_restart(
        spark, files.stream_file_load, "landed_files", tmp_path
    )
    expected = Expected(str(tmp_path / "in"))
    warehouse_dir = tmp_path / "out/warehouse"
    assert_rows(result_df, expected.stream_file_load())
    failed_paths = [row[:1] for row in expected.report_file_errors()]
    assert_rows(
        read_stored_table(spark, warehouse_dir, "file_errors").select("path"),
        failed_paths,
    )
    counts = dict(expected.processing_summary())
    invalid_count = (
        counts["total_rows"] - counts["rows_retained"] - counts["Duplicate entries"]
    )
    assert (
        read_stored_table(spark, warehouse_dir, "rejected_file_rows").count()
        == invalid_count
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    def append_row(row_id):
        add_rows(
            tmp_path,
            "index_rows",
            [(row_id, 1, "a.csv", datetime(2024, 2, 9), 202401, "1", "Tea", 1.0)],
        )

    append_row(1)
    stream_settings = StreamSettings(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            rows.stream_problem_counts, spark, str(tmp_path), streaming=stream_settings
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_row(2)
            while (
                query.isActive
                and sum(progress.numInputRows for progress in query.recentProgress) < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [(date(2024, 2, 9), "Passed", 2)])


def test_watch_folder_keeps_latest_record_by_file_modification_time(spark, tmp_path):
    def write_and_ingest(name, modified_at, *lines):
        data_dir = write_test_files(
            tmp_path / "data",
            {name: csv_bytes(*lines), "notes.txt": b"Not a data file"},
        )
        os.utime(tmp_path / "data" / name, (modified_at, modified_at))
        return files.watch_folder(spark, data_dir, str(tmp_path / "out"))

    write_and_ingest("feed/correction.csv", 1_700_000_000, "202301,1,Tea,105")
    write_test_files(
        tmp_path / "data",
        {
            "_x.csv": csv_bytes("202301,2,Jam,1"),
            "_old/.x.csv": csv_bytes("202301,3,Oil,2"),
        },
    )
    result_df = write_and_ingest(
        "feed/by hand/original.CSV",
        1_600_000_000,
        "202301,1,TEA,100",
        "202212,1,TEA,99",
    )
    hidden_file_rows = [
        (date(2023, 1, 1), "2", "Jam", 1.0),
        (date(2023, 1, 1), "3", "Oil", 2.0),
    ]
    assert_rows(
        result_df,
        [
            (date(2023, 1, 1), "1", "Tea", 105.0),
            (date(2022, 12, 1), "1", "Tea", 99.0),
            *hidden_file_rows,
        ],
    )


def make_index_row(row_id, year, item_id, description, value):
    return row_id, 1, "a.csv", datetime(year, 1, 1), 202001, item_id, description, value


def test_batch_and_streaming_loads_can_alternate_on_same_warehouse(spark, tmp_path):
    def run_job():
        result_df = rows.backfill_then_stream(
            spark, tables_dir, str(tmp_path), hand_over="2022-01-01"
        )
        return result_df.drop("date")

    backfill_rows = [
        make_index_row(1, 2021, "1", "Tea", 100.0),
        make_index_row(2, 2021, "2", "Jam", 50.0),
        make_index_row(3, 2021, "3", "", 1),
    ]
    stream_rows = [
        make_index_row(4, 2024, "1", "Green tea", 104.0),
        make_index_row(5, 2022, None, "Oil", 1.0),
    ]
    tables_dir = write_tables(tmp_path / "in", index_rows=backfill_rows + stream_rows)
    assert_rows(run_job(), [("1", "Green tea", 104.0), ("2", "Jam", 50.0)])

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(
        warehouse.described_measurements().filter("item_id = '2'").replace(50.0, 51.0)
    )
    add_rows(
        tmp_path / "in",
        "index_rows",
        [
            make_index_row(6, 2023, "1", "Late", 103.0),
            make_index_row(7, 2022, "4", "Oil", 7.0),
        ],
    )
    assert_rows(
        run_job(), [("1", "Green tea", 104.0), ("2", "Jam", 51.0), ("4", "Oil", 7.0)]
    )
    assert [
        record["row"]["row_id"] for record in read_reports(tmp_path, "rejected_rows")
    ] == [3]
    assert_rows(
        read_stored_table(spark, tmp_path / "warehouse", "rejected_rows").select(
            "row_id"
        ),
        [(5,)],
    )


@pytest.mark.parametrize(("max_broadcast_keys", "passes"), [(0, 3), (100, 5)])
def test_stream_finds_affected_partitions_without_extra_scan(
    spark, tmp_path, monkeypatch, max_broadcast_keys, passes
):
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def record_progress_and_stop(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    monkeypatch.setattr("indexmill.sinks.store.MAX_BROADCAST_KEYS", max_broadcast_keys)
    backfill_rows = [
        make_index_row(1, 2020, "1", "Tea", 100.0),
        make_index_row(2, 2020, "2", "Jam", 50.0),
    ]
    duplicate_rows = [
        make_index_row(3, 2024, "1", "Green tea", 104.0),
        make_index_row(4, 2022, None, "Oil", 1.0),
    ] * 2
    source_rows = [
        *backfill_rows,
        *duplicate_rows,
        make_index_row(5, 2023, "2", None, 51.0),
        make_index_row(6, 2023, "", "No id", 7.0),
    ]
    tables_dir = write_tables(
        tmp_path / "in",
        index_rows=source_rows,
        stored_indices=[(date(2020, 1, 1), "9", None)],
    )

    result_df = rows.backfill_then_stream(spark, tables_dir, str(tmp_path)).drop("date")
    assert_rows(
        result_df,
        [
            ("1", "Green tea", 104.0),
            ("2", "Jam", 50.0),
            ("", "No id", 7.0),
            ("9", None, None),
        ],
    )
    assert_rows(
        read_stored_table(spark, tmp_path / "warehouse", "rejected_rows").select(
            "row_id"
        ),
        [(4,), (4,), (5,)],
    )
    assert sum(input_row_counts) == passes * len(source_rows)


def test_batches_without_valid_rows_do_not_rewrite_partitions(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", index_rows=[make_index_row(1, 2020, "1", "Tea", 100.0)]
    )
    add_rows(tmp_path / "in", "index_rows", [make_index_row(2, 2023, "1", None, 101.0)])
    add_rows(tmp_path / "in", "index_rows", [])
    result_df = rows.backfill_then_stream(
        spark, tables_dir, str(tmp_path), streaming=ONE_FILE_PER_BATCH
    )
    assert_rows(result_df.drop("date"), [("1", "Tea", 100.0)])
    assert len(list(tmp_path.glob("warehouse/*/*/stored_part=*"))) == 2


def test_missing_checkpoint_raises_until_tables_are_recreated(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", index_rows=[make_index_row(1, 2021, "1", "Tea", 100.0)]
    )
    rows.stream_index_upsert(spark, tables_dir, str(tmp_path))
    (tmp_path / "warehouse" / "_progress").rename(tmp_path / "mislaid")
    add_rows(
        tmp_path / "in", "index_rows", [make_index_row(2, 2022, "1", "Tea", 101.0)]
    )
    with pytest.raises(LostProgressError):
        rows.stream_index_upsert(spark, tables_dir, str(tmp_path))
    loading.open_warehouse(spark, tables_dir, str(tmp_path)).create_tables(
        recreate=True
    )
    assert_rows(
        rows.stream_index_upsert(spark, tables_dir, str(tmp_path)).select("item_index"),
        [(101.0,)],
    )
