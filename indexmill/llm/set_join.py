"""An exact Jaccard similarity join restricted to pairs from different connected components.

``token_sets`` DataFrames have a doc_id and ``tokens``, an array of distinct integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
)

from indexmill.llm.joins import join_lookup_table, tiled_skew_join
from indexmill.operators.groups import salted_left_join
from indexmill.runtime import stage

# Relax bounds by this factor so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9
# Bitmap size in longs, enough to distinguish sets of up to a few thousand tokens.
_BITMAP_LONGS = 16


def verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep ``pairs`` (doc_id, other_id) with Jaccard similarity of at least ``threshold``. Handles skew in other_id."""
    other_sets = token_sets.selectExpr("doc_id AS other_id", "tokens AS other_tokens")
    joined = salted_left_join(stage(pairs), other_sets, ["other_id"], "doc_id").join(
        token_sets.select("doc_id", "tokens"), "doc_id"
    )
    # Jaccard(A, B) >= t if and only if the overlap is at least t / (1 + t) * (|A| + |B|).
    min_overlap = (size("tokens") + size("other_tokens")) * (
        threshold / (1 + threshold) * _TOLERANCE_FACTOR
    )
    return joined.filter(
        size(array_intersect("tokens", "other_tokens")) >= min_overlap
    ).select("doc_id", "other_id")


def find_cross_component_candidates(
    token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return a superset of the pairs (doc_id, other_id) that meet ``threshold`` and differ in ``component``.

    Uses positional prefix filtering (Xiao et al., WWW 2008). Tokens are ordered by ascending frequency,
    and two sets match on their first shared token only if enough tokens follow it in both. This prunes
    sets that share only a common passage. Members of the same component are never paired: each set is
    joined to a summary of every other component first, and then only to members that could match.
    Variants of one text share even their rare tokens, so bitmaps prune most of them inside the
    join (Sandes et al., "Bitmap Filter", 2020). High-frequency tokens use a tiled join to handle skew.
    """
    overlap_ratio = threshold / (1 + threshold) * _TOLERANCE_FACTOR
    prefixes = stage(
        _build_prefixes(token_sets, threshold).join(
            _build_bitmaps(token_sets), "doc_id"
        )
    )

    def may_match(and_bits_col: str, or_bits_col: str, max_size_col: str) -> Column:
        """Test whether a set could match any set in a group, given the AND and OR of the group's bitmaps.

        Set sizes in the group range from other_size to ``max_size_col``. The smallest set requires
        the least overlap, while the largest allows the most differing tokens.
        """
        long_indices = range(_BITMAP_LONGS)
        hamming_terms = (
            f"bit_count((bits[{n}] & ~{or_bits_col}[{n}]) | (~bits[{n}] & {and_bits_col}[{n}]))"
            for n in long_indices
        )
        passes_bitmap_filter = expr(" + ".join(hamming_terms)) <= (
            1 - 2 * overlap_ratio
        ) * expr(f"size + least(size, {max_size_col})")
        is_eligible = expr(
            "component != other_component AND size BETWEEN other_size AND largest_partner"
        )
        return (
            is_eligible
            & (col("rest") >= overlap_ratio * expr("size + other_size"))
            & passes_bitmap_filter
        )

    # The smaller set in a pair must share a larger fraction of its tokens, so its prefix is shorter.
    short_prefixes = prefixes.filter(
        col("rest") >= 2 * overlap_ratio * col("size")
    ).select(
        "token",
        col("doc_id").alias("other_id"),
        *[col(name).alias(f"other_{name}") for name in ("component", "size", "bits")],
        (col("rest") / overlap_ratio - col("size")).alias("largest_partner"),
    )
    summaries = short_prefixes.groupBy("token", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_size").alias("max_other_size"),
        F.max("largest_partner").alias("largest_partner"),
        _map_bitmap_longs("bit_and(other_bits[{n}])").alias("in_all"),
        _map_bitmap_longs("bit_or(other_bits[{n}])").alias("in_any"),
    )
    probes = tiled_skew_join(
        prefixes, summaries, ["token"], ("doc_id", "other_component")
    )
    probes = probes.filter(may_match("in_all", "in_any", "max_other_size"))
    probes = stage(probes.select(*prefixes.columns, "other_component"))
    pairs = tiled_skew_join(
        probes, short_prefixes, ["token", "other_component"], ("doc_id", "other_id")
    )
    return (
        pairs.filter(may_match("other_bits", "other_bits", "other_size"))
        .select("doc_id", "other_id")
        .distinct()
    )


def _build_prefixes(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix of cross-component tokens, with ``rest`` counting those from each position onward."""
    sized = token_sets.withColumn("size", size("tokens"))
    postings = sized.select(
        "doc_id", "component", "size", explode("tokens").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        expr("count(*) holders"), expr("min(component) < max(component) crosses")
    )
    postings = join_lookup_table(
        postings, token_stats.filter("crosses").drop("crosses"), "token", "doc_id"
    ).filter("holders IS NOT NULL")
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("token")
    )
    postings = postings.withColumn(
        "rest", row_number().over(frequency_desc_window)
    ).drop("holders")
    return postings.filter(col("rest") >= col("size") * (threshold * _TOLERANCE_FACTOR))


def _build_bitmaps(token_sets: DataFrame) -> DataFrame:
    """Build an XOR bitmap (``bits``) per set. Hamming distance is a lower bound on the number of differing tokens."""
    postings = token_sets.withColumn("row", monotonically_increasing_id()).selectExpr(
        "doc_id", "row", "explode(tokens) token"
    )
    bit_positions = postings.withColumn(
        "spot", pmod(F.hash("token"), lit(64 * _BITMAP_LONGS))
    )
    bits = _map_bitmap_longs(
        "bit_xor(IF(spot DIV 64 = {n}, shiftleft(1L, spot % 64), 0))"
    )
    return bit_positions.groupBy("doc_id", "row").agg(bits.alias("bits")).drop("row")


def _map_bitmap_longs(sql_template: str) -> Column:
    return expr(
        f"array({', '.join(sql_template.format(n=n) for n in range(_BITMAP_LONGS))})"
    )
