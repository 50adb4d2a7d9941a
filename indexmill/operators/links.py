"""Extract each feed's ordered list of data links from publisher pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lower, when

from indexmill.functions.names import normalized_name, url_file_name
from indexmill.functions.values import any_of
from indexmill.operators.crawl import find_shortest_paths
from indexmill.operators.groups import first_row_per_key, salted_left_join
from indexmill.runtime import checkpoint, stage
from indexmill.settings import LinkSettings
from indexmill.sources.pages import extract_anchors


def matching_links(pages: DataFrame, settings: LinkSettings) -> DataFrame:
    """Return each page's first data link per normalized name, with the number of ``matches``."""
    links = extract_anchors(pages, settings.search_terms).filter(
        _is_data_link(settings)
    )
    links = links.select(
        "page_url", _link_name().alias("normalized_name"), "anchor_no", "href"
    )
    return first_row_per_key(
        links, ["page_url", "normalized_name"], ["anchor_no"], matches="count(*)"
    )


def extract_page_links(pages: DataFrame, settings: LinkSettings) -> DataFrame:
    """Parse every page once and stage its data links and previous-version links.

    A page's first data link per normalized name gets a ``position``; ``data_links`` counts them.
    No window partition is larger than one page.
    """
    anchors = extract_anchors(pages, settings.search_terms).select(
        "page_url",
        "anchor_no",
        "href",
        when(_is_data_link(settings), _link_name()).alias("normalized_name"),
        _is_previous_link(settings).alias("is_previous"),
    )
    page_window = Window.partitionBy("page_url")
    is_first = (
        "anchor_no = min(anchor_no) OVER (PARTITION BY page_url, normalized_name)"
    )
    link_count = count_if("listed")
    return stage(
        anchors.filter("is_previous OR normalized_name IS NOT NULL")
        .repartition("page_url")
        .withColumn("listed", expr(f"normalized_name IS NOT NULL AND {is_first}"))
        .withColumn(
            "position",
            when(col("listed"), link_count.over(page_window.orderBy("anchor_no"))),
        )
        .withColumn("data_links", link_count.over(page_window))
    )


def feed_links(feeds: DataFrame, page_links: DataFrame) -> DataFrame:
    """Return each feed's data links, numbered from its start page through each previous-version page.

    The columns are ``feed_id``, ``data_dir``, ``link_no``, ``link_count``, ``origin``, ``url`` and
    ``normalized_name``. ``link_no`` is the position on the page plus the link counts of preceding
    pages, so the window processes one row per visited page rather than every link of a feed.
    """
    start_pages = feeds.selectExpr("*", "0 AS anchor_no", "target_url AS page_url")
    visits = start_pages.unionByName(previous_version_visits(feeds, page_links)).join(
        _page_link_counts(page_links), "page_url"
    )
    visits = visits.selectExpr(
        "feed_id",
        "data_dir",
        "base_url",
        "page_url",
        "IF(anchor_no = 0, 'main', 'previous') AS origin",
        "sum(data_links) OVER (PARTITION BY feed_id ORDER BY anchor_no) - data_links AS links_before",
        "sum(data_links) OVER (PARTITION BY feed_id) AS link_count",
    )
    return visits.join(
        page_links.filter("position IS NOT NULL"), "page_url"
    ).selectExpr(
        "feed_id",
        "data_dir",
        "CAST(links_before + position AS INT) AS link_no",
        "link_count",
        "origin",
        "base_url || href AS url",
        "normalized_name",
    )


def previous_version_visits(feeds: DataFrame, page_links: DataFrame) -> DataFrame:
    """Return one row per feed and previous-version anchor on its start page, with the linked ``page_url``."""
    anchors = page_links.filter("is_previous").selectExpr(
        "page_url AS target_url", "anchor_no", "href"
    )
    visits = feeds.join(anchors, "target_url")
    return visits.selectExpr(
        *feeds.columns, "anchor_no", "base_url || href AS page_url"
    )


def previous_pages(
    feeds: DataFrame, page_links: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the previous-version pages linked from each start page, with a ``found`` flag and data link count."""
    visits = previous_version_visits(feeds, page_links).join(
        _page_link_counts(page_links), "page_url", "left"
    )
    return _with_found(visits, pages).selectExpr(
        "feed_id",
        "anchor_no",
        "page_url",
        "found",
        "coalesce(data_links, 0) AS data_links",
    )


def origin_counts(feeds: DataFrame, links: DataFrame) -> DataFrame:
    """Count each feed's links by origin, with and without duplicates."""
    per_url = links.groupBy("feed_id", "url").agg(
        expr("count_if(origin = 'main') AS main"),
        expr("count_if(origin = 'previous') AS previous"),
    )
    per_feed = per_url.groupBy("feed_id").agg(
        expr("sum(main) AS main_links"),
        expr("sum(previous) AS previous_links"),
        expr("count_if(previous > 0) AS distinct_previous"),
        expr("count_if(main > 0 AND previous > 0) AS in_both"),
        expr("count(*) AS distinct_links"),
    )
    return feeds.select("feed_id").join(per_feed, "feed_id", "left").fillna(0)


def broken_links(links: DataFrame, site_files: DataFrame) -> DataFrame:
    """Find URLs that return no content, each with the feed's first working link for the same period."""
    period_key = ["feed_id", "normalized_name"]
    responses = site_files.selectExpr(
        "url", "http_status", "nullif(content IS NOT NULL, false) AS works"
    )
    targets = links.groupBy(*period_key, "url").agg(
        expr("count(*) AS times_linked"), expr("min(link_no) AS link_no")
    )
    targets = checkpoint(targets.join(responses, "url", "left"))
    fallbacks = (
        targets.filter("works")
        .groupBy(*period_key)
        .agg(expr("min_by(url, link_no) AS fallback_url"))
    )
    return salted_left_join(
        targets.filter("works IS NULL"), fallbacks, period_key, spread_by="url"
    ).select(
        "feed_id",
        "url",
        "normalized_name",
        "http_status",
        "times_linked",
        "fallback_url",
    )


def reachable_pages(
    feeds: DataFrame, pages: DataFrame, settings: LinkSettings
) -> DataFrame:
    """Find the pages reachable from each start page via previous-version links, with the minimum ``hops``."""
    edges = extract_anchors(pages, settings.search_terms).filter(
        _is_previous_link(settings)
    )
    edges = stage(edges.groupBy("page_url").agg(expr("collect_set(href) AS hrefs")))
    reachable = find_shortest_paths(
        feeds.selectExpr("feed_id", "base_url", "target_url AS page_url"), edges
    )
    return _with_found(reachable, pages).select("feed_id", "page_url", "hops", "found")


def _page_link_counts(page_links: DataFrame) -> DataFrame:
    return page_links.filter("position = 1").select("page_url", "data_links")


def _with_found(visits: DataFrame, pages: DataFrame) -> DataFrame:
    fetched = pages.filter("html IS NOT NULL").selectExpr(
        "url AS page_url", "true AS found"
    )
    return visits.join(fetched, "page_url", "left").fillna({"found": False})


def _link_name() -> Column:
    return normalized_name(url_file_name("href"))


def _has_search_term(settings: LinkSettings) -> Column:
    return any_of(map(col("href").contains, settings.search_terms))


def _is_data_link(settings: LinkSettings) -> Column:
    return _has_search_term(settings) & any_of(
        map(col("href").endswith, settings.file_types)
    )


def _is_previous_link(settings: LinkSettings) -> Column:
    text = lower("anchor_text")
    has_previous_term = any_of(
        text.contains(term.lower()) for term in settings.previous_terms
    )
    return _has_search_term(settings) & has_previous_term
