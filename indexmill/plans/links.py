"""Jobs that extract data file links from the publishers' stored pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from indexmill.operators import links
from indexmill.runtime import run_in_parallel, write_and_count
from indexmill.settings import INDEX_LINKS, LinkSettings
from indexmill.sources.pages import extract_anchors
from indexmill.sources.tables import read_documents, read_table

log = logging.getLogger(__name__)

QUOTES_AND_GUIDES = LinkSettings(
    search_terms=("pricequotes", "/guides/"), file_types=(".csv", ".pdf")
)


def extract_page_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse stored HTML into a table of anchors, the input to every link search.

    Returns one row per page and ``anchor_no``, with the decoded ``href`` (null if absent) and text.
    """
    return extract_anchors(read_documents(spark, tables_dir, "site_pages"))


def search_page_links(
    spark: SparkSession,
    tables_dir: str,
    link_settings: LinkSettings = QUOTES_AND_GUIDES,
) -> DataFrame:
    """Search pages for non-index downloads using custom terms (price quotes and guides by default).

    Returns one row per page and normalized file name, with its first matching anchor and the number
    of ``matches``. Links are not followed.
    """
    return links.matching_links(
        read_documents(spark, tables_dir, "site_pages"), link_settings
    )


def collect_data_links(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """List each feed's data links in the order a landing run processes them.

    Returns one row per link, numbered per feed. Start page links (origin 'main') come first,
    followed by the links on each previous-version page one hop away. Links are deduplicated by
    normalized name within a page, but not across pages.
    """
    data_links = report_links(spark, tables_dir, link_settings)
    return data_links.select("feed_id", "link_no", "origin", "url", "normalized_name")


def previous_version_pages(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """Check that the previous-version pages linked from each start page are reachable.

    Returns one row per previous-version anchor, with whether the target page was ``found`` and its
    data link count.
    """
    feeds, page_links = _read_feeds_and_page_links(spark, tables_dir, link_settings)
    return links.previous_pages(
        feeds, page_links, read_table(spark, tables_dir, "site_pages")
    )


def link_origin_counts(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """Show how much each feed's previous-version pages add to its start page.

    One row per feed, even one without links: links by origin, and different addresses per origin,
    in both and in all.
    """
    feeds, page_links = _read_feeds_and_page_links(spark, tables_dir, link_settings)
    return links.origin_counts(feeds, links.feed_links(feeds, page_links))


def broken_data_links(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """Find broken data links and suggest fallback URLs for the same period.

    Returns one row per feed and URL that returned no content. ``fallback_url`` is the feed's first
    working link with the same normalized name.
    """
    site_files = read_table(spark, tables_dir, "site_files")
    return links.broken_links(read_links(spark, tables_dir, link_settings), site_files)


def crawl_version_history(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings = INDEX_LINKS
) -> DataFrame:
    """Crawl previous-version pages from each start page, beyond the one-hop limit of a landing run.

    Returns one row per feed and reachable page, with the minimum number of ``hops``. Pages that were
    not ``found`` are listed but have no links to follow.
    """
    feeds = read_table(spark, tables_dir, "feeds")
    pages = read_documents(spark, tables_dir, "site_pages")
    return links.reachable_pages(feeds, pages, link_settings)


def read_links(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings
) -> DataFrame:
    """Return the numbered data links of every feed."""
    return links.feed_links(
        *_read_feeds_and_page_links(spark, tables_dir, link_settings)
    )


def report_links(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings
) -> DataFrame:
    """Like ``read_links``, but stage the result and log the link and page counts."""
    feeds, page_links = _read_feeds_and_page_links(spark, tables_dir, link_settings)
    origin_filters = {origin: f"origin = '{origin}'" for origin in ("main", "previous")}
    (data_links, counts), page_count = run_in_parallel(
        spark,
        lambda: write_and_count(links.feed_links(feeds, page_links), origin_filters),
        links.previous_version_visits(feeds, page_links).count,
    )
    log.info(
        "Found %d links on start pages and %d on %d previous-version pages",
        *counts.values(),
        page_count,
    )
    return data_links


def _read_feeds_and_page_links(
    spark: SparkSession, tables_dir: str, link_settings: LinkSettings
) -> tuple[DataFrame, DataFrame]:
    pages = read_documents(spark, tables_dir, "site_pages")
    return read_table(spark, tables_dir, "feeds"), links.extract_page_links(
        pages, link_settings
    )


JOBS = (
    extract_page_anchors,
    search_page_links,
    collect_data_links,
    previous_version_pages,
    link_origin_counts,
    broken_data_links,
    crawl_version_history,
)
