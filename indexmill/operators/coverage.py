"""Flag links made redundant by a yearly archive extracted earlier in the same feed's link list.

A yearly archive is active from its own link until the feed's next archive for that year. Links
are range-joined to these spans within blocks of link numbers, so neither window partition size
nor the join candidates per link grow with the number of archive versions in a feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from indexmill.functions.names import file_category, member_category
from indexmill.operators.groups import first_row_per_key

_BLOCK = 256


def with_covered(links: DataFrame, archives: DataFrame) -> DataFrame:
    """Add a ``covered`` flag to numbered links, true if the active archive contains the link's period.

    ``archives`` is the subset of links that can be extracted, with their ``member_periods``.
    """
    join_condition = expr(
        f"""feed_id = span_feed AND normalized_name = period AND link_no DIV {_BLOCK} = block
            AND link_no > since AND link_no < until"""
    )
    return links.join(_coverage_spans(archives), join_condition, "left").selectExpr(
        *links.columns, "period IS NOT NULL AS covered"
    )


def _coverage_spans(archives: DataFrame) -> DataFrame:
    """Return one row per yearly archive, member period within its year, and block that its span overlaps."""
    year = col("normalized_name")
    periods = F.filter(
        "member_periods",
        lambda name: name.startswith(year) & (member_category(name) != "other"),
    )
    yearly_archives = archives.filter(
        file_category("normalized_name") == "yearly"
    ).select(
        "feed_id",
        "file_name",
        "link_no",
        "link_count",
        year.alias("year"),
        periods.alias("periods"),
    )
    unique_archives = _with_next_archive(
        first_row_per_key(yearly_archives, ["feed_id", "file_name"], ["link_no"])
    )
    spans = unique_archives.selectExpr(
        "feed_id AS span_feed",
        "periods",
        "link_no AS since",
        "coalesce(next_edition, link_count + 1) AS until",
    )
    span_blocks = spans.selectExpr(
        "*", f"explode(sequence(since DIV {_BLOCK}, until DIV {_BLOCK})) AS block"
    )
    return span_blocks.selectExpr(
        "span_feed", "since", "until", "block", "explode(periods) AS period"
    )


def _with_next_archive(archives: DataFrame) -> DataFrame:
    """Add the link number of the feed's next archive for the same year, or null if there is none."""
    block_window = (
        f"OVER (PARTITION BY feed_id, year, link_no DIV {_BLOCK} ORDER BY link_no)"
    )
    windowed = archives.selectExpr(
        "*",
        f"lead(link_no) {block_window} AS next_in_block",
        f"min(link_no) {block_window} AS first_in_block",
    )
    # Only the last archive in each block has a null next_in_block, so only those rows share a window partition.
    cross_block_window = (
        "OVER (PARTITION BY feed_id, year, next_in_block ORDER BY link_no)"
    )
    return windowed.selectExpr(
        "*",
        f"coalesce(next_in_block, lead(first_in_block) {cross_block_window}) AS next_edition",
    )
