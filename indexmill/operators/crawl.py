"""Shortest paths from each feed's start page through the link graph.

Version histories are long, narrow chains, and one join per hop would take as many Spark jobs as
the longest chain has pages. Instead, pages are partitioned once into small blocks of similar
URLs, and each block is traversed locally. Only a path that leaves its block needs another
iteration, which shuffles just the blocks on the frontier and writes just the new visits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from indexmill.operators.groups import detect_hot_keys, salted_left_join, with_salt
from indexmill.runtime import stage, write_and_count

_VISIT_KEY = ["feed_id", "base_url", "page_url"]
_VISIT_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "base_url": pa.string(),
        "page_url": pa.string(),
        "hops": pa.int32(),
        "done": pa.bool_(),
    }
)
_PAGES_PER_BLOCK = 1000
_VISITS_PER_BATCH = 10_000
_IS_PENDING = "NOT done AND block IS NOT NULL"


def find_shortest_paths(start_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pages reachable from ``start_pages(feed_id, base_url, page_url)`` with their minimum ``hops``.

    ``links`` has one row per ``page_url`` with its ``hrefs``, which resolve to ``base_url || href``.
    A visit is ``done`` once its page's links have been followed at that hop count.
    """
    sorted_links = links.repartitionByRange("page_url").sortWithinPartitions("page_url")
    blocks = stage(
        sorted_links.selectExpr(
            "*", f"monotonically_increasing_id() DIV {_PAGES_PER_BLOCK} AS block"
        )
    )
    new_visits = start_pages.selectExpr(*_VISIT_KEY, "0 AS hops", "false AS done")
    visited = None
    while True:
        with_block = salted_left_join(
            new_visits, blocks.drop("hrefs"), ["page_url"], spread_by="feed_id"
        )
        visits, counts = write_and_count(with_block, {"open": _IS_PENDING})
        visited = visits if visited is None else visited.union(visits)
        if not counts["open"]:
            return visited.groupBy(*_VISIT_KEY).agg(F.min("hops").alias("hops"))
        new_visits = stage(
            _find_shorter_visits(
                _traverse_blocks(visits.where(_IS_PENDING), blocks), visited
            )
        )


def _find_shorter_visits(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return each page's shortest visit, unless an earlier iteration reached it in as few hops."""
    shortest = candidates.groupBy(*_VISIT_KEY).agg(
        expr("min(hops) AS hops"),
        expr("min(IF(done, hops, NULL)) <=> min(hops) AS done"),
    )
    earlier = visited.toDF(*[f"earlier_{name}" for name in visited.columns])
    keys_match = " AND ".join(f"earlier_{name} = {name}" for name in _VISIT_KEY)
    return shortest.join(
        earlier, expr(f"{keys_match} AND earlier_hops <= hops"), "left_anti"
    )


def _traverse_blocks(frontier: DataFrame, blocks: DataFrame) -> DataFrame:
    """Co-partition each block's pages and visits, then traverse it. Hot blocks are replicated across tasks."""
    keys = ["block", "_salt"]
    frontier = with_salt(
        frontier, detect_hot_keys(frontier, ["block"]), spread_by="feed_id"
    )
    pages = blocks.join(frontier.select(*keys).distinct(), "block")
    combined = frontier.unionByName(pages, allowMissingColumns=True).select(
        *keys, *_VISIT_KEY, "hops", "hrefs"
    )
    # Page rows have a null feed_id, so they sort before the block's visits.
    return (
        combined.repartition(*keys)
        .sortWithinPartitions(*keys, "feed_id")
        .mapInArrow(_traverse_partition, from_arrow_schema(_VISIT_SCHEMA))
    )


def _traverse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    visits = _iter_visits(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    while chunk := list(islice(visits, _VISITS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _VISIT_SCHEMA)


def _iter_visits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield visits using Dijkstra's algorithm, holding only one block's pages and one feed's visits in memory."""
    hrefs: dict[str, list[str]] = {}
    for (_, _, feed_id, base_url), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        if feed_id is None:
            hrefs = {page: targets for *_, page, _, targets in group}
            continue
        queue = sorted((hops, page) for *_, page, hops, _ in group)
        visited = set()
        while queue:
            hops, page = heapq.heappop(queue)
            if page not in visited:
                visited.add(page)
                yield feed_id, base_url, page, hops, page in hrefs
                for href in hrefs.get(page, ()):
                    heapq.heappush(queue, (hops + 1, base_url + href))
