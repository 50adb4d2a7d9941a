"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. One scan computes each text's digest and the LSH bands of its BagMinHash signature. Exact
   duplicates are linked by digest, and only one representative is processed further.
2. Documents that share enough bands with others are candidates. Only their texts are read again.
3. Members of each LSH bucket are verified against its leader, the member with the most band
   collisions. This connects a cluster of any size with linear work.
4. Documents that still share enough buckets with other components go through an exact similarity
   join. This recovers links the leaders missed without capping buckets or expanding them into all pairs.

Every link is verified on the full shingle multisets. A false negative occurs only if two texts
share fewer than ``min_shared_bands`` bands: by default 1 in 80,000 at a similarity of 0.8.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    max_by,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from indexmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    expand_run_lengths,
)
from indexmill.llm.bag_minhash import compute_signatures
from indexmill.llm.joins import join_lookup_table, join_by_id, min_id_components
from indexmill.llm.set_join import find_cross_component_candidates, verify_pairs
from indexmill.llm.texts import (
    Hashes,
    to_list_array,
    hash_spans,
    map_texts,
    text_bytes,
    word_spans,
)
from indexmill.runtime import stage


@dataclass(frozen=True)
class DuplicateSettings:
    """Similarity and LSH settings. A lower ``threshold`` needs more or shorter bands for the same recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    min_shared_bands: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= self.min_shared_bands <= self.bands:
            raise ValueError(
                "threshold must be above 0 and at most 1, and min_shared_bands from 1 to bands"
            )


def find_duplicate_clusters(
    documents: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return ``class_id`` (the cluster's smallest id) and ``kept`` for each doc_id in ``documents`` (doc_id, text).

    Texts are lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts are duplicates of each other. Rows that share a doc_id
    are treated as one document with the union of their links. Rows with a null doc_id are ignored.
    """
    ids = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    clusters = ids.join(
        _find_duplicate_components(documents, settings), "doc_id", "left"
    )
    return clusters.selectExpr(
        "doc_id", "coalesce(component, doc_id) AS class_id", "class_id = doc_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Deduplicate documents, keeping one full row with the smallest doc_id in each cluster.

    If several rows have that id, keep the one whose text sorts last. Rows with a null doc_id are all kept.
    """
    dropped_ids = (
        _find_duplicate_components(documents, settings)
        .filter("doc_id != component")
        .selectExpr("doc_id", "true AS goes")
    )
    repeated_ids = (
        documents.groupBy("doc_id").agg(expr("count(*) AS n_rows")).filter("n_rows > 1")
    )
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    flagged_ids = stage(
        dropped_ids.join(repeated_ids.filter("doc_id IS NOT NULL"), "doc_id", "full")
    )
    unique_rows = join_by_id(
        rows.drop("text"), flagged_ids.select("doc_id"), "doc_id", "left_anti"
    )
    repeated_rows = join_by_id(
        rows, flagged_ids.filter("goes IS NULL").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        max_by("row", struct("text", to_json("row"))).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _find_duplicate_components(
    documents: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the doc_id and connected ``component`` of each document that has a duplicate."""
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    bands = map_texts("text", partial(_band_keys, settings), "array<bigint>")
    sketches = stage(
        texts.select(
            "doc_id", unhex(sha2("text", 256)).alias("digest"), bands.alias("bands")
        )
    )
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    sketches = join_lookup_table(
        sketches,
        digest_groups.filter("other_id < last_id").drop("last_id"),
        "digest",
        "doc_id",
    )
    is_exact_duplicate = expr("coalesce(other_id != doc_id, false)")

    candidates = _find_candidates(texts, sketches.filter(~is_exact_duplicate), settings)
    leader_components = min_id_components(
        verify_pairs(
            _pair_with_bucket_leaders(candidates, settings),
            candidates,
            settings.threshold,
        )
    )
    leader_components = leader_components.toDF("doc_id", "component")
    unresolved = _find_unresolved_candidates(candidates, leader_components, settings)
    cross_edges = verify_pairs(
        find_cross_component_candidates(unresolved, settings.threshold),
        unresolved,
        settings.threshold,
    )
    edges = (
        sketches.filter(is_exact_duplicate)
        .select("doc_id", "other_id")
        .union(leader_components)
        .union(cross_edges)
    )
    return min_id_components(edges).toDF("doc_id", "component")


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return each candidate's doc_id, shared ``bands``, ``typicality`` (total bucket size) and shingle ``tokens``."""
    members = sketches.select("doc_id", explode("bands").alias("band"))
    shared_bands = members.groupBy("band").count().filter("count > 1")
    members = join_lookup_table(members, shared_bands, "band", "doc_id").filter(
        "count IS NOT NULL"
    )
    candidates = members.groupBy("doc_id").agg(
        collect_set("band").alias("bands"), F.sum("count").alias("typicality")
    )
    candidates = join_by_id(
        texts, candidates.filter(size("bands") >= settings.min_shared_bands), "doc_id"
    ).distinct()
    tokens = map_texts("text", partial(_shingle_tokens, settings), "array<bigint>")
    return stage(candidates.withColumn("tokens", tokens).drop("text"))


def _pair_with_bucket_leaders(
    candidates: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Pair each candidate with every document that leads at least ``min_shared_bands`` of its buckets."""
    members = candidates.select("doc_id", "typicality", explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(
        max_by("doc_id", struct("typicality", "doc_id")).alias("other_id")
    )
    pair_counts = (
        join_lookup_table(members, leaders, "band", "doc_id")
        .filter("doc_id != other_id")
        .groupBy("doc_id", "other_id")
        .count()
    )
    return pair_counts.filter(col("count") >= settings.min_shared_bands).drop("count")


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return doc_id, component and tokens for candidates that share enough buckets with other components."""
    members = candidates.join(components, "doc_id", "left")
    members = stage(
        members.selectExpr(
            "doc_id",
            "coalesce(component, doc_id) AS component",
            "explode(bands) AS band",
        )
    )
    buckets = members.groupBy("band").agg(
        expr("min(component) < max(component) AS is_mixed")
    )
    members = join_lookup_table(
        members, buckets.filter("is_mixed"), "band", "doc_id"
    ).filter("is_mixed")
    unresolved_ids = (
        members.groupBy("doc_id", "component")
        .count()
        .filter(col("count") >= settings.min_shared_bands)
    )
    return join_by_id(
        candidates.select("doc_id", "tokens"), unresolved_ids.drop("count"), "doc_id"
    )


def shingle_bags(texts: pa.Array, shingle_words: int) -> tuple[Hashes, np.ndarray]:
    """Return each text's distinct lowercase word shingles and their counts."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    return (
        hash_spans(data, offsets, *word_spans(data, offsets))
        .shingles(len(texts), shingle_words)
        .bags()
    )


def _band_keys(settings: DuplicateSettings, texts: pa.Array) -> pa.Array:
    signature_size = settings.bands * settings.band_size
    signatures = compute_signatures(
        *shingle_bags(texts, settings.shingle_words), signature_size
    ).view(np.uint64)
    salted_hashes = mix64(
        signatures + np.arange(signature_size, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return to_list_array(
        salted_hashes.reshape(len(texts), settings.bands, settings.band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def _shingle_tokens(settings: DuplicateSettings, texts: pa.Array) -> pa.Array:
    """Encode each text's shingle multiset as a set, with a distinct token for every occurrence."""
    shingles, counts = shingle_bags(texts, settings.shingle_words)
    shingle_idx, occurrence_idx = expand_run_lengths(counts)
    tokens = shingles.value[shingle_idx] + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA
    return to_list_array(
        tokens.view(np.int64),
        lengths_to_offsets(np.bincount(shingles.text[shingle_idx])),
    )
