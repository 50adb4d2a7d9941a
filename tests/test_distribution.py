"""Tests for code paths specific to large or skewed data: many tasks, no broadcasts, hot keys and retries."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import nan
from random import Random
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from indexmill.operators.descriptions import predict_categories
from indexmill.operators.graph import connected_components
from indexmill.operators.groups import (
    detect_hot_keys,
    salted_left_join,
    number_rows,
    top_n_per_group,
)
from indexmill.operators.landing import list_existing_names
from indexmill.operators.validation import validate_rows
from indexmill.plans import (
    files,
    history,
    history_sql,
    landing,
    links,
    loading,
    quality,
    quality_sql,
    series,
)
from indexmill.runtime import get_checkpoint_dir, stage, write_and_count
from indexmill.settings import CleanSettings, Rule
from indexmill.sinks.files import write_files
from indexmill.sinks.landing_area import LandingArea
from indexmill.streaming import rows as row_streams
from indexmill.streaming import rows_sql
from indexmill.streaming.files import stream_file_load
from tests.brute_force import Expected, group_rows
from tests.support import (
    assert_rows,
    read_files_recursively,
    read_reports,
    collect_rows,
    run_sql,
    write_tables,
)

ROWS = 60_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where every third row has hot key -1 and all other keys have two rows."""
    return spark.range(ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 3) AS key")


def max_partition_fraction(df):
    return (
        max(n for _, n in collect_rows(df.groupBy(spark_partition_id()).count())) / ROWS
    )


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_detects_only_hot_keys(lopsided):
    assert_rows(
        lopsided.filter(detect_hot_keys(lopsided, ["key"])).select("key").distinct(),
        [(-1,)],
    )
    assert detect_hot_keys(lopsided, ["id"]) is None


def test_salted_join_distributes_hot_key_across_partitions(lopsided):
    counts_df = lopsided.filter("key != 5").groupBy("key").count()
    joined_df = salted_left_join(lopsided, counts_df, ["key"], spread_by="id")
    assert_rows(
        joined_df.groupBy(col("count").alias("size")).count(),
        [(20_000, 20_000), (2, 39_998), (None, 2)],
    )
    assert max_partition_fraction(joined_df.filter("count > 0")) < 0.15


def test_deduplication_distributes_hot_key_across_partitions(lopsided):
    validated_df = validate_rows(
        lopsided, CleanSettings(rules=(), duplicate_key=["key"]), ["id"]
    )
    assert_rows(
        validated_df.filter("reason IS NULL").select("id"),
        [(0,), *[(n,) for n in range(1, ROWS, 3)]],
    )
    assert max_partition_fraction(validated_df.filter("reason IS NOT NULL")) < 0.15


def test_deduplication_uses_single_shuffle_of_valid_rows_only(spark):
    df = spark.range(900).selectExpr("id", "id % 100 AS key")
    validated_df = validate_rows(
        stage(df),
        CleanSettings([Rule("Too low", "key >= 10")], duplicate_key=["key"]),
        ["id"],
    )
    plan = validated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    exchange_child = plan.partition("Exchange")[2].splitlines()[1]
    assert "Filter" in exchange_child and ">= 10" in exchange_child
    assert_rows(
        validated_df.groupBy("reason").count(),
        [(None, 90), ("Too low", 90), ("Duplicate entries", 720)],
    )


def test_deduplication_scans_input_twice_and_preserves_edge_case_rows(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = spark.range(3000, numPartitions=1).selectExpr(
        "id DIV 2 AS row_id",
        "nullif(row_id % 100, 0) AS key",
        "IF(row_id < 1000, NULL, 'Tea') AS text",
    )
    settings = CleanSettings([Rule("No text", "text != ''")], duplicate_key=["key"])
    validated_df = validate_rows(
        df.mapInArrow(count_scans, df.schema), settings, ["row_id"]
    )
    invalid_rows = [(n, n % 100 or None, None, "No text") for n in range(1000)] * 2
    valid_rows = [(n, n % 100 or None, "Tea", None) for n in range(1000, 1100)]
    duplicate_rows = [
        (n, n % 100 or None, "Tea", "Duplicate entries")
        for n in [*range(1000, 1500), *range(1100, 1500)]
    ]
    assert_rows(validated_df, invalid_rows + valid_rows + duplicate_rows)
    assert scan_count.value == 2
    assert_rows(validate_rows(df.filter("false"), settings, ["row_id"]), [])


def test_category_prediction_salts_hot_token(spark, capsys):
    examples = [("fresh tea", "Drinks"), ("fresh jam", "Food"), ("pie", "Food")]
    names_df = spark.range(20_000).selectExpr(
        "id AS item_id", "IF(id % 4 = 0, 'Fresh tea', 'Fresh thing') AS name"
    )
    predictions_df = predict_categories(
        spark.createDataFrame(examples, "name string, category string"), names_df
    )
    assert "_salt" in physical_plan(predictions_df, capsys)
    assert_rows(
        predictions_df.groupBy("predicted_category").count(),
        [("Drinks", 5000), ("Food", 15_000)],
    )


def test_skewed_feed_uses_salted_name_lookup_and_multipart_ledger(
    spark, tmp_path, capsys
):
    feeds_df = spark.range(3).selectExpr("id AS feed_id", "'feed' || id AS data_dir")
    names_df = spark.range(24_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 4) AS feed_id", "id || '.zip' AS file_name"
    )
    existing_df = list_existing_names(
        feeds_df,
        names_df,
        names_df.selectExpr("'feed' || feed_id || '/' || file_name AS path"),
    )
    assert "_salt" in physical_plan(existing_df, capsys)
    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.write_ledger(existing_df.filter("known AND in_ledger"))
    assert_rows(
        landing_area.ledger().groupBy("feed_id").count(), [(0, 12_000), (1, 6000)]
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("ledger/*/0_*.txt"))
    ]
    assert len(parts) > 1 and sum(parts, []) == sorted(
        f"{n}.zip" for n in range(0, 24_000, 2)
    )


@pytest.mark.parametrize("job", [landing.land_published_files, loading.load_new_files])
def test_runs_with_too_many_new_files_to_broadcast(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr("indexmill.operators.landing.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("indexmill.plans.loading.MAX_BROADCAST_KEYS", 0)
    assert_rows(job(spark, awkward_dir), getattr(Expected(awkward_dir), job.__name__)())


def test_assigns_row_numbers_to_large_group_across_partitions(lopsided):
    numbered_df = number_rows(lopsided, ["key"], ["id"], "place").select("id", "place")
    assert_rows(numbered_df, [(n, n % 3 or n // 3 + 1) for n in range(ROWS)])


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_handles_large_group(lopsided, limit):
    top_df = (
        top_n_per_group(lopsided, ["key"], ["id"], limit, spread_by="id")
        .filter("key = -1")
        .select("id", "rank_no")
    )
    assert_rows(top_df, [(3 * n, n + 1) for n in range(limit)])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.revision_history, history_sql.REVISION_HISTORY),
        (quality.duplicate_key_conflicts, quality_sql.DUPLICATE_KEY_CONFLICTS),
        (row_streams.stream_revision_alerts, rows_sql.STREAM_REVISION_ALERTS),
    ],
    ids=["history", "conflicts", "alerts"],
)
def test_job_matches_reference_sql_with_hot_keys(spark, tmp_path, job, sql):
    rng, rows = Random(4), []
    for row_id in range(30_000):
        timestamp = datetime(2024, 2, 1) + timedelta(
            minutes=int(rng.expovariate(1 / 3000))
        )
        item = rng.choice(["hot", "hotter", str(row_id % 900)])
        value = rng.choice([100.0] * 20 + [100.0005, 101.0])
        rows.append(
            (
                row_id,
                1,
                f"{timestamp}.csv",
                timestamp,
                202401,
                item,
                rng.choice(["Tea", "TEA"]),
                value,
            )
        )
    stored_rows = [(date(2024, 1, 1), item, 100.0) for item in ("hot", "5")]
    tables_dir = write_tables(tmp_path, index_rows=rows, stored_indices=stored_rows)
    assert_rows(job(spark, tables_dir), collect_rows(run_sql(sql, tables_dir)))


def test_revision_history_uses_single_sort_for_non_skewed_keys(spark, tmp_path):
    days = [datetime(2024, 2, day) for day in range(1, 5)]
    records = [
        (9, "tea", days[0], 90.0),
        (8, "tea", days[0], 100.0),
        (6, "tea", days[1], 100.0008),
        (7, "tea", days[1], 120.0),
        (5, "tea", days[2], 100.0016),
        (4, "tea", days[3], 100.0016),
        (3, "tea", days[3], 101.0),
        (3, "tea", days[3], 101.0),
        (2, "jam", None, 60.0),
        (1, "jam", None, 50.0),
        (0, "jam", days[0], 60.0),
    ]
    rows = [
        (row_id, 1, "a.csv", timestamp, 202401, item, "Food", value)
        for row_id, item, timestamp, value in records
    ]
    history_df = history.revision_history(
        spark, write_tables(tmp_path, index_rows=rows)
    )
    plan = history_df._jdf.queryExecution().executedPlan().toString()
    expected_versions = [
        ("tea", 1, 100.0, days[0], days[3]),
        ("tea", 2, 101.0, days[3], None),
        ("jam", 1, 50.0, None, days[0]),
        ("jam", 2, 60.0, days[0], None),
    ]
    assert_rows(
        history_df, [(date(2024, 1, 1), *version) for version in expected_versions]
    )
    assert "Aggregate" not in plan
    assert plan.count("Exchange") == plan.count("Sort [") == 1


@pytest.mark.parametrize("hot_rows", [0, 12_000])
def test_conflict_detection_uses_single_sort_for_non_skewed_keys(
    spark, tmp_path, hot_rows
):
    records = [
        (3, "a.csv", "tea", "Tea", 100.0),
        (3, "a.csv", "tea", "Tea", 100.0),
        (2, "b.csv", "tea", "TEA", 100.0005),
        (None, None, "tea", "Tea", 100.0),
        (4, None, "jam", "Jam", nan),
        (5, None, "jam", "Jam", 50.0),
        (None, "a.csv", "pie", "Pie", 1.0),
        (None, "", "pie", "Pie", 2.0),
        (6, "a.csv", "oil", "Oil", 7.0),
        (7, "a.csv", "oil", None, 8.0),
        (8, "a.csv", None, "Salt", 9.0),
        (9, "a.csv", None, "Salt", 9.0),
        *[
            (10 + n, f"{n % 70}.csv", "hot", f"Other {n % 3}", 1.0 + n % 2)
            for n in range(hot_rows)
        ],
    ]
    rows = [
        (row_id, 1, file, datetime(2024, 2, 1), 202401, *values)
        for row_id, file, *values in records
    ]
    conflicts_df = quality.duplicate_key_conflicts(
        spark, write_tables(tmp_path, index_rows=rows)
    )
    plan = conflicts_df._jdf.queryExecution().executedPlan().toString()
    expected_conflicts = [
        ("tea", 4, 2, 2, 100.0005, 100.0, 100.0005, False),
        ("jam", 2, 0, 1, nan, 50.0, nan, True),
        ("pie", 2, 2, 1, None, 1.0, 2.0, True),
    ]
    if hot_rows:
        expected_conflicts.append(("hot", hot_rows, 70, 3, 1.0, 1.0, 2.0, True))
    assert_rows(
        conflicts_df, [(date(2024, 1, 1), *conflict) for conflict in expected_conflicts]
    )
    assert plan.count("Sort [") == 1
    assert ("Expand" in plan) == ("Aggregate" in plan) == bool(hot_rows)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(1000)]
    star = [("s", f"s{n}") for n in range(1000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("x", "x")], "one string, other string"
    ).repartition(8, "other")
    components = group_rows(
        collect_rows(connected_components(edges_df)), lambda row: row[1]
    ).values()
    assert sorted(
        (len(nodes), {node[0] for node, _ in nodes}.pop()) for nodes in components
    ) == [
        (1, "x"),
        (1001, "c"),
        (1001, "s"),
    ]


@pytest.mark.parametrize(
    "job", [files.read_csv_files, files.clean_directory, stream_file_load]
)
def test_large_files_are_parsed_in_chunks(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("indexmill.sources.tabular._LARGE_FILE_BYTES", 100)
    monkeypatch.setattr("indexmill.sources.tabular._RECORDS_PER_PIECE", 2)
    expected = Expected(awkward_dir)
    assert_rows(
        job(spark, awkward_dir, str(tmp_path)), getattr(expected, job.__name__)()
    )
    if job is files.clean_directory:
        assert len(read_reports(tmp_path, "file_errors")) == len(
            list(expected.report_file_errors())
        )


def test_item_lineage_matches_reference_sql_across_partitions(spark, awkward_dir):
    assert_rows(
        history.item_lineage(spark, awkward_dir),
        collect_rows(run_sql(history_sql.ITEM_LINEAGE, awkward_dir)),
    )


def test_crawls_start_page_shared_by_all_feeds(spark, tmp_path):
    pages = [
        (f"site/itemindices/{n}", f"<a href=/itemindices/{n + 1}>Previous versions</a>")
        for n in range(2)
    ]
    feeds = [(n, "site", "site/itemindices/0", str(n)) for n in range(12_000)]
    crawled_df = links.crawl_version_history(
        spark, write_tables(tmp_path, feeds=feeds, site_pages=pages)
    )
    assert_rows(
        crawled_df.groupBy("hops", "found").count(),
        [(0, True, 12_000), (1, True, 12_000), (2, False, 12_000)],
    )


def test_crawls_deep_history_with_shortcut_and_cycle(spark, tmp_path):
    def get_page_path(n):
        return f"/itemindices/{n:03d}"

    adjacency = {n: [n + 1] for n in range(400)} | {20: [21, 300], 399: [0, 400]}
    pages = [
        (
            "site" + get_page_path(n),
            "".join(
                f"<a href={get_page_path(target)}>Previous versions</a>"
                for target in targets
            ),
        )
        for n, targets in adjacency.items()
    ]
    feeds = [
        (1, "site", "site" + get_page_path(0), "a"),
        (2, "elsewhere", "site" + get_page_path(7), "b"),
    ]
    tables_dir = write_tables(tmp_path, feeds=feeds, site_pages=pages)
    assert_rows(
        links.crawl_version_history(spark, tables_dir),
        Expected(tables_dir).crawl_version_history(),
    )


def test_retried_tasks_count_and_write_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This loss of an executor is made up for the test")

    df = spark.range(40, numPartitions=4).selectExpr(
        "string(id) AS path", "binary(string(id)) AS content"
    )
    df = df.mapInArrow(fail_on_first_attempt, df.schema)
    staged_df, counts = write_and_count(df, {"all": "true"})
    assert counts["all"] == staged_df.count() == 40
    assert write_files(df, str(tmp_path)) is None
    assert read_files_recursively(tmp_path) == {
        str(n): str(n).encode() for n in range(40)
    }


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, empty_dir, capsys):
    plan = physical_plan(quality.approx_index_quantiles(spark, empty_dir), capsys)
    assert "GreaterThan(all_gm_index,0.0)" in plan
    assert "ReadSchema: struct<index_date:bigint,all_gm_index:double>" in plan


def test_top_movers_applies_partial_limit_before_shuffle(spark, empty_dir, capsys):
    assert "row_number(), 10, Partial" in physical_plan(
        series.top_movers(spark, empty_dir), capsys
    )
