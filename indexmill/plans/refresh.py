"""End-to-end pipeline: land new files, clean the landed data and load the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from indexmill.plans.files import clean_files
from indexmill.plans.landing import LandingRun, land_feeds
from indexmill.plans.loading import open_warehouse
from indexmill.runtime import OutputFolders
from indexmill.settings import (
    INDEX_CLEANING,
    INDEX_FILES,
    INDEX_LINKS,
    INDEX_STAR,
    CleanSettings,
    FileLayout,
    LinkSettings,
    StarLayout,
)
from indexmill.sinks.landing_area import LandingArea
from indexmill.sources.tables import read_table, repartition_documents
from indexmill.sources.tabular import has_extension

log = logging.getLogger(__name__)


def refresh_warehouse(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    link_settings: LinkSettings = INDEX_LINKS,
    file_layout: FileLayout = INDEX_FILES,
    cleaning: CleanSettings = INDEX_CLEANING,
    star_layout: StarLayout = INDEX_STAR,
) -> DataFrame:
    """Run the full pipeline: land new files, clean all landed files, and upsert their rows.

    Returns the index table with descriptions. Failed downloads, invalid files and rejected rows
    are written to reports without failing the job. If a step fails, its exception is logged and
    re-raised, so later steps do not run. The job is idempotent: a rerun with the same
    ``output_dir`` skips files that have already landed and produces the same tables.
    """
    folders = OutputFolders.under(spark, output_dir)
    landing_area = LandingArea(spark, folders.landing)
    with _log_step("landing"):
        run = land_feeds(spark, tables_dir, landing_area, link_settings)
    with _log_step("cleaning"):
        files = _all_landed_files(
            read_table(spark, tables_dir, "landed_files"),
            run,
            landing_area,
            file_layout,
        )
        cleaned = clean_files(files, folders.reports, file_layout, cleaning)
    with _log_step("loading"):
        warehouse = open_warehouse(spark, tables_dir, folders.root, star_layout)
        warehouse.load(cleaned.kept())
        warehouse.report()
    return warehouse.described_measurements()


def _all_landed_files(
    table: DataFrame,
    run: LandingRun,
    landing_area: LandingArea,
    file_layout: FileLayout,
) -> DataFrame:
    """Union the files in ``table``, the run's newly staged files and any other data files it found."""
    other_files = run.found_files.filter(has_extension(file_layout.extensions)).join(
        table, "path", "left_anti"
    )
    files = repartition_documents(table.select("path", "content")).union(
        repartition_documents(run.new_files)
    )
    return (
        files
        if run.found_files.isEmpty()
        else files.union(landing_area.read_files(other_files))
    )


@contextmanager
def _log_step(name: str) -> Iterator[None]:
    log.info("Started %s", name)
    try:
        yield
    except Exception:
        log.exception("The refresh stopped because %s failed", name)
        raise
    log.info("Finished %s", name)


JOBS = (refresh_warehouse,)
