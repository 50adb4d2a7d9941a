"""Jobs that idempotently ingest each feed's published files into its data directory.

Each feed's site URL, start page and data directory are configured in the ``feeds`` table.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from indexmill.functions.names import is_zip
from indexmill.operators import catalogue
from indexmill.operators.groups import salted_left_join
from indexmill.operators.landing import (
    LandingPlan,
    list_existing_names,
    pending_links,
    plan_landing,
)
from indexmill.plans.links import read_links
from indexmill.runtime import OutputFolders, run_in_parallel, stage
from indexmill.settings import INDEX_LINKS, LinkSettings
from indexmill.sinks.files import write_files
from indexmill.sinks.landing_area import (
    LANDED,
    PROCESSED_LINKS,
    PENDING_FILES,
    LandingArea,
)
from indexmill.sinks.reports import log_preview, save_report
from indexmill.sources.archives import extract_members
from indexmill.sources.tables import read_documents, read_table

log = logging.getLogger(__name__)

_LOGGED_FAILURES = 20
_OUTCOME = ["feed_id", "link_no", "url", "file_name", "outcome", "files_landed"]


class LandingRun(NamedTuple):
    """Result of a landing run: its plan, the files written (``path``, ``content``) and the prior file listing."""

    plan: LandingPlan
    new_files: DataFrame
    found_files: DataFrame


def pending_downloads(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """List the linked files that a crawler still needs to download for each feed.

    Returns one row per feed and file name, with its first link. Names already in the feed's ledger
    or at the top level of its directory are excluded.
    """
    return pending_links(
        read_links(spark, tables_dir, link_settings),
        _read_existing_file_names(spark, tables_dir),
    )


def landing_summary(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """Summarize a dry run of the landing job without landing any files.

    Returns one row per feed: extracted archives and their members by category, direct downloads,
    skipped names, names known after the run, and archives with no parsable period in their name.
    """
    return _build_landing_plan(
        spark, tables_dir, link_settings, _read_existing_file_names(spark, tables_dir)
    ).summary()


def land_published_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    link_settings: LinkSettings = INDEX_LINKS,
) -> DataFrame:
    """Idempotently write each feed's new downloads and archive members to its directory.

    Returns one row per link. ``outcome`` is 'known' if the name already exists for the feed, 'covered'
    if an extracted yearly archive includes its period, and otherwise 'failed', 'unpacked' or 'downloaded'.
    The files, ledger and reports are written to ``<output_dir>/landing`` and persist across runs.
    A file counts as existing if it is in the feed's directory there or in the ``landed_files`` table.
    """
    area = LandingArea(spark, OutputFolders.under(spark, output_dir).landing)
    return land_feeds(spark, tables_dir, area, link_settings).plan.outcomes.select(
        *_OUTCOME
    )


def sync_data_folders(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    link_settings: LinkSettings = INDEX_LINKS,
) -> DataFrame:
    """Land files using the directories under ``<output_dir>/landing/data`` as the source of truth.

    Like ``land_published_files``, but ignores the ``landed_files`` table. Deleted downloads are
    landed again, and manually added files are marked 'known' and left unchanged.
    """
    area = LandingArea(spark, OutputFolders.under(spark, output_dir).landing)
    return land_feeds(
        spark, tables_dir, area, link_settings, folders_only=True
    ).plan.outcomes.select(*_OUTCOME)


def update_zip_ledger(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    link_settings: LinkSettings = INDEX_LINKS,
) -> DataFrame:
    """Land new files and return the ledger that later runs use to skip processed archives.

    Returns one row per feed and archive name, numbered in sorted order to match the written ledger.
    Failed archives are excluded.
    """
    area = LandingArea(spark, OutputFolders.under(spark, output_dir).landing)
    return land_feeds(spark, tables_dir, area, link_settings).plan.ledger()


def extract_archive_members(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archives, linked or not, into a single member directory per feed.

    Returns one row per extracted member, with its digest. Members are deduplicated by name, keeping
    the first by URL and listing order. Names that already exist for the feed are skipped. Failed
    writes are reported and retried on the next run.
    """
    area = LandingArea(spark, OutputFolders.under(spark, output_dir).landing)
    feeds = read_table(spark, tables_dir, "feeds")
    ledger = read_table(spark, tables_dir, "processed_zips")
    existing_names = _get_existing_names_in_area(
        area, feeds, ledger, read_table(spark, tables_dir, "landed_files")
    )
    archives = catalogue.published_archives(
        read_documents(spark, tables_dir, "site_files")
    )
    members = catalogue.members_to_extract(feeds, archives, existing_names)
    failures = write_files(extract_members(archives, members), area.data_dir)
    if failures is not None:
        _report_failures(failures, area.report_dir, "unstored_files")
        members = members.join(failures, "path", "left_anti")
    new_members = members.join(area.store.read(LANDED), "path", "left_anti")
    area.store.append(LANDED, new_members.withColumn("kind", lit("extracted")))
    return members.select(
        "feed_id", "path", "url", "member_path", "size_bytes", "sha256"
    )


def land_feeds(
    spark: SparkSession,
    tables_dir: str,
    area: LandingArea,
    link_settings: LinkSettings = INDEX_LINKS,
    *,
    folders_only: bool = False,
) -> LandingRun:
    """Plan and execute a landing run in ``area``.

    State is committed only for successfully written files, and only after all writes finish. After an
    interruption, the next run builds the same plan and writes only the missing files. Failed links
    and failed writes are reported by name and retried on the next run.
    """
    feeds = read_table(spark, tables_dir, "feeds")
    ledger = read_table(spark, tables_dir, "processed_zips")
    existing_files = area.list_files(feeds)
    paths = existing_files.select("path")
    if not folders_only:
        paths = paths.union(
            read_table(spark, tables_dir, "landed_files").select("path")
        )
    elif area.has_ledger():
        # The rewritten ledger supersedes the input ledger and contains only archive entries.
        ledger = ledger.filter(is_zip("file_name"))
    processed_links = (
        area.store.read(PROCESSED_LINKS)
        if area.store.has_data(PROCESSED_LINKS)
        else None
    )
    plan = _build_landing_plan(
        spark,
        tables_dir,
        link_settings,
        _get_existing_names_in_area(area, feeds, ledger, paths),
        processed_links,
    )

    new_files, _ = run_in_parallel(
        spark,
        lambda: stage(plan.files(read_table(spark, tables_dir, "site_files"))),
        lambda: area.store.append(
            PENDING_FILES, plan.claims.filter("path IS NOT NULL")
        ),
    )
    failures = write_files(new_files, area.data_dir)
    if failures is not None:
        plan, new_files = plan.without(failures), new_files.join(
            failures, "path", "left_anti"
        )
    failed_links = plan.outcomes.filter("outcome = 'failed'").select(
        "feed_id", "url", "error"
    )
    with area.store.transaction():
        run_in_parallel(
            spark,
            lambda: area.write_ledger(plan.archive_names()),
            lambda: area.store.append(LANDED, plan.claims),
            lambda: area.store.append(PROCESSED_LINKS, plan.settled_links()),
            lambda: _report_failures(failed_links, area.report_dir, "failed_links"),
            lambda: _report_summary(plan, area.report_dir),
        )
        area.store.clear(PENDING_FILES)
    return LandingRun(plan, new_files, existing_files)


def with_file_digests(
    links: DataFrame, feeds: DataFrame, area: LandingArea
) -> DataFrame:
    """Add the ``sha256`` of each link's file, looked up by name in its feed's directory; null if it is missing."""
    link_paths = salted_left_join(
        links, feeds.select("feed_id", "data_dir"), ["feed_id"], spread_by="link_no"
    )
    link_paths = link_paths.withColumn("path", expr("data_dir || '/' || file_name"))
    files = area.read_files(
        area.list_files(feeds).join(link_paths.select("path").distinct(), "path")
    )
    digests = stage(files.selectExpr("path", "sha2(content, 256) AS sha256"))
    return salted_left_join(link_paths, digests, ["path"], spread_by="link_no").select(
        *links.columns, "sha256"
    )


def _build_landing_plan(
    spark: SparkSession,
    tables_dir: str,
    link_settings: LinkSettings,
    held: DataFrame,
    settled: DataFrame | None = None,
) -> LandingPlan:
    links, existing_names = run_in_parallel(
        spark, lambda: read_links(spark, tables_dir, link_settings), lambda: stage(held)
    )
    feeds = read_table(spark, tables_dir, "feeds")
    site_files = read_table(spark, tables_dir, "site_files")
    return plan_landing(feeds, links, site_files, existing_names, settled)


def _read_existing_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read each feed's existing file names from the input tables."""
    return list_existing_names(
        *[
            read_table(spark, tables_dir, name)
            for name in ("feeds", "processed_zips", "landed_files")
        ]
    )


def _get_existing_names_in_area(
    area: LandingArea, feeds: DataFrame, ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each feed's existing file names from ``ledger``, the paths in ``files`` and earlier runs in ``area``."""
    return list_existing_names(
        feeds,
        ledger.union(area.ledger()) if area.has_ledger() else ledger,
        files,
        area.known_names(),
    )


def _report_failures(failures: DataFrame, report_dir: str, name: str) -> None:
    if log_preview(
        "These failed and will be tried again",
        failures,
        _LOGGED_FAILURES,
        logging.WARNING,
    ):
        save_report(failures, report_dir, name)


def _report_summary(plan: LandingPlan, report_dir: str) -> None:
    summary, totals = plan.summary(), Observation()
    sum_exprs = [
        F.sum(name).alias(name)
        for name in summary.drop("feed_id", "unknown_names").columns
    ]
    save_report(summary.observe(totals, *sum_exprs), report_dir, "landing_summary")
    log.info(
        "Landing summary: %s",
        ", ".join(f"{n or 0} {name}" for name, n in totals.get.items()),
    )


JOBS = (
    pending_downloads,
    landing_summary,
    land_published_files,
    sync_data_folders,
    update_zip_ledger,
    extract_archive_members,
)
