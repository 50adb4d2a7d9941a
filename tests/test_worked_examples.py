"""Tests for individual job settings and reports, using small inputs with hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from indexmill.plans import audit, cleaning, files, history, quality, series, shop
from indexmill.plans.shop import SHOP_STAR
from indexmill.settings import Rule
from tests.support import assert_rows, read_reports, write_tables

JANUARY = date(2024, 1, 1)
RECEIVED_AT = datetime(2024, 2, 1)


def write_index_tables(base_dir, *rows, **tables):
    """Write test tables with index rows for a single feed, given as (received_at, month, item_id, value) tuples."""
    index_rows = [
        (n, 1, "a.csv", received_at, month, item, "Tea", value)
        for n, (received_at, month, item, value) in enumerate(rows)
    ]
    return write_tables(base_dir / "in", index_rows=index_rows, **tables)


def test_rows_failing_custom_rules_are_saved_as_rejected(spark, tmp_path):
    tables_dir = write_index_tables(
        tmp_path, (RECEIVED_AT, 202401, "1", 99.0), (RECEIVED_AT, 202401, "2", 7.0)
    )
    result_df = cleaning.validate_custom_rules(
        spark, tables_dir, str(tmp_path), [Rule("Too low", "item_index > 50")]
    )
    assert_rows(result_df, [(0, True, None), (1, False, "Too low")])
    rejected_rows = [
        (record["row"]["item_id"], record["reason"])
        for record in read_reports(tmp_path, "rejected_rows")
    ]
    assert rejected_rows == [("2", "Too low")]


@pytest.mark.parametrize(
    ("tolerance", "changed"),
    [(0.125, [("1", 0.25), ("2", -2.0)]), (0.25, [("2", -2.0)])],
)
def test_change_detection_respects_tolerance(spark, tmp_path, tolerance, changed):
    tables_dir = write_index_tables(
        tmp_path,
        (RECEIVED_AT, 202401, "1", 100.25),
        (RECEIVED_AT, 202401, "2", 98.0),
        stored_indices=[(JANUARY, "1", 100.0), (JANUARY, "2", 100.0)],
        shop_prices=[
            (n, batch, item, "2024-01-01", "Tea", "Drinks", price, 1)
            for n, (batch, item, price) in enumerate(
                [(1, "1", 9.0), (1, "2", 9.0), (2, "1", 9.25), (2, "2", 7.0)]
            )
        ],
    )
    assert_rows(
        audit.changed_indices(spark, tables_dir, tolerance).select(
            "item_id", "difference"
        ),
        changed,
    )
    deltas_df = shop.custom_star_deltas(
        spark, tables_dir, replace(SHOP_STAR, tolerance=tolerance)
    )
    assert_rows(deltas_df, [(1, 2, 0, 2, 0), (2, 0, 0, 0, len(changed))])


@pytest.mark.parametrize(
    ("cut_off", "known"),
    [("2024-02-01", []), ("2024-03-01", [100.0]), ("2024-03-02", [101.0])],
)
def test_as_of_query_returns_latest_value_before_cut_off(
    spark, tmp_path, cut_off, known
):
    tables_dir = write_index_tables(
        tmp_path,
        *[(datetime(2024, 2 + n, 1), 202401, "1", 100.0 + n) for n in range(3)],
    )
    result_df = history.indices_as_of(spark, tables_dir, cut_off).select(
        "index_then", "index_now"
    )
    assert_rows(result_df, [(value, 102.0) for value in known])


def test_revisions_are_measured_from_first_to_last_release(spark, tmp_path):
    releases = {
        "up": [100.0, 500.0, 110.0],
        "down": [200.0, 160.0],
        "barely": [100.0, 100.0005],
        "never": [100.0],
    }
    rows = [
        (datetime(2024, 2 + n, 1), 202401, item, value)
        for item, values in releases.items()
        for n, value in enumerate(values)
    ]
    assert_rows(
        history.revision_summary(spark, write_index_tables(tmp_path, *rows)),
        [(JANUARY, 4, 1, 1, -5.0, 15.0)],
    )


def test_late_delivery_is_flagged_relative_to_typical_feed_lag(spark, tmp_path):
    deliveries = [
        (202401, (2, 10)),
        (202401, (9, 1)),
        (202402, (3, 12)),
        (202403, (4, 27)),
    ]
    tables_dir = write_index_tables(
        tmp_path,
        *[(datetime(2024, *day), month, "1", 100.0) for month, day in deliveries],
    )
    result_df = history.delivery_timeliness(spark, tables_dir).select(
        "lag_days", "usual_lag_days", "is_late"
    )
    assert_rows(result_df, [(10, 12.0, False), (12, 12.0, False), (27, 12.0, True)])


def test_item_id_variants_map_to_most_frequent_form(spark, tmp_path):
    tables_dir = write_index_tables(
        tmp_path,
        *[(RECEIVED_AT, 202401, item, 1.0) for item in "7|7|007|7 |70".split("|")],
    )
    assert_rows(
        quality.item_id_variants(spark, tables_dir),
        [("007", 1, "7", 2), ("7 ", 1, "7", 2)],
    )


def test_duplicate_files_reference_earliest_landed_file(spark, tmp_path):
    contents = {
        "z.csv": b"same",
        "a.csv": b"same",
        "b.txt": b"same",
        "c.csv": b"other",
        "d.csv": b"",
        "e.csv": b"",
    }
    landed_files = [
        (path, datetime(2024, 1, 1 + n), content)
        for n, (path, content) in enumerate(contents.items())
    ]
    result_df = files.duplicate_landed_files(
        spark, write_tables(tmp_path, landed_files=landed_files)
    )
    assert_rows(result_df, [("a.csv", datetime(2024, 1, 2), 4, "z.csv", 2)])


def test_pipe_in_header_cell_produces_distinct_layout(spark, tmp_path):
    landed_files = [
        (f"{n}.csv", datetime(2024, 1, 1), header)
        for n, header in enumerate([b"a,b", b"A,B", b"a|b", b"a\\,b"])
    ]
    result_df = files.header_layouts(
        spark, write_tables(tmp_path, landed_files=landed_files)
    ).select("layout", "files")
    assert_rows(result_df, [("a|b", 2), (r"a\|b", 1), (r"a\\|b", 1)])


def test_underlying_inflation_trims_one_value_from_each_tail(spark, tmp_path):
    current_values = [50.0, 100.0, 100.0, 125.0, 150.0, 150.0, 400.0, 400.0]
    rows = [
        (day, str(n), value)
        for n in range(8)
        for day, value in ((date(2023, 1, 1), 100.0), (JANUARY, current_values[n]))
    ]
    result_df = series.underlying_inflation(
        spark, write_tables(tmp_path, stored_indices=rows)
    )
    assert_rows(
        result_df, [(JANUARY, 8, (0 + 0 + 25 + 50 + 50 + 300) / 6, 37.5, 5 / 8)]
    )
