"""Cluster near-duplicate embeddings using lattice LSH and cosine similarity verification.

Identical vectors are deduplicated first, keeping their copy count. Only the lattice cell keys are
shuffled to find collisions, and vectors are then joined to the colliding cells only. An oversized
cell is split into slices, and each pair of slices (a tile) is compared with one matrix product in
its own task. A pair is counted only in its first shared cell, so tasks emit just a link count and
a spanning edge per vector, and pairs are never materialized as rows.

Dense clusters skip pairwise comparison. Vectors within half the threshold angle of an oversized
cell's centroid form a ball, in which the triangle inequality guarantees that every pair is linked.
A ball therefore costs one cosine per member, and its members are compared only with vectors outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    hypot,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from indexmill.llm.arrays import lengths_to_offsets
from indexmill.llm.joins import join_lookup_table, min_id_components
from indexmill.llm.lattice import LatticeHash, first_shared_cell
from indexmill.llm.texts import to_list_array
from indexmill.operators.graph import label_components
from indexmill.operators.groups import salted_left_join
from indexmill.runtime import stage

_VECTORS_PER_STEP = 256
# Tighten a ball's cosine bound by this margin so rounding error never admits a pair below the threshold.
_BALL_MARGIN = 1e-9


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    lattice: LatticeHash = LatticeHash(),
    slice_rows: int = 512,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of ``embeddings`` (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``min_cosine``. There are no false positives; with the defaults, recall is over 99%
    at the threshold and nearly 100% for closer pairs. ``component_id`` is the smallest vec_id in
    the connected component, and that row is marked as kept. A row has no links if its vec_id or
    label is null, or if its vector is null, empty, all zeros or has a null or non-finite element.
    Duplicate rows count as copies and are linked to each other.
    """
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(
        *[
            xxhash64(lit(seed), "label", "embedding").alias(f"half_{seed}")
            for seed in (1, 2)
        ]
    )
    hashed = embeddings.select(
        "vec_id", "label", "embedding", when(is_valid, digest).alias("digest")
    )
    grouped = hashed.filter("digest IS NOT NULL").groupBy(
        "digest", "label", "embedding"
    )
    nodes = grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    cells = _hash_to_cells(lattice, min_cosine, col("embedding"), xxhash64("label"))
    nodes = stage(
        nodes.withColumns({"cells": cells, "node": monotonically_increasing_id()})
    )

    collisions = _find_cell_collisions(nodes, lattice)
    balls = _assign_balls(
        nodes, collisions.filter(col("size") > slice_rows), min_cosine
    )
    compare = partial(_compare_tiles, lattice, min_cosine)
    tile_links = _tiles(nodes, collisions, balls, slice_rows).mapInArrow(
        compare, "node bigint, root bigint, links bigint"
    )
    all_links = stage(tile_links).unionByName(balls)
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = min_id_components(all_links.select("node", "root").distinct())
    linked = nodes.join(link_counts.join(components, "node"), "node", "left").filter(
        "links > 0 OR copies > 1"
    )
    linked = stage(
        linked.selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + copies - 1 n_links",
            "nvl(component, node) name",
        )
    )
    min_ids = linked.groupBy("name").agg(F.min("first_id").alias("smallest_id"))
    linked = join_lookup_table(linked, min_ids, "name", "first_id").select(
        "digest", "n_links", "smallest_id"
    )
    return join_lookup_table(
        hashed.select("vec_id", "digest"), linked, "digest", "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest_id, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _hash_to_cells(
    lattice: LatticeHash, min_cosine: float, embedding: Column, group: Column
) -> Column:
    def hash_batch(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), lattice.tables, lattice.probes + 1), np.int64)
        dims = pc.list_value_length(vectors).to_numpy()
        for dim in np.unique(dims):
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.split(
                dim_rows, range(_VECTORS_PER_STEP, len(dim_rows), _VECTORS_PER_STEP)
            ):
                cells[rows] = lattice.cells(
                    _l2_normalize_rows(vectors.take(rows)),
                    groups.to_numpy()[rows],
                    min_cosine,
                )
        return to_list_array(cells.reshape(len(vectors), -1))

    return arrow_udf(hash_batch, "array<bigint>")(embedding, group)


def _find_cell_collisions(nodes: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Return node, cell and cell ``size`` for cells that hold several vectors and are the home cell of at least one."""
    probes = nodes.select("node", posexplode("cells").alias("probe", "cell"))
    is_home = col("probe") % (lattice.probes + 1) == 0
    cell_sizes = probes.groupBy("cell").agg(
        count("*").alias("size"), bool_or(is_home).alias("is_home")
    )
    shared_cells = cell_sizes.filter("size > 1 AND is_home").drop("is_home")
    return join_lookup_table(probes.drop("probe"), shared_cells, "cell", "node").filter(
        "size IS NOT NULL"
    )


def _assign_balls(
    nodes: DataFrame, hot_cell_rows: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each ball member's node, ``root`` (the ball's smallest node) and in-ball link count, including copies.

    A vector is tested only against its largest cell, so it belongs to at most one ball.
    """
    largest_cells = hot_cell_rows.groupBy("node").agg(
        max_by("cell", struct("size", "cell")).alias("cell")
    )
    candidates = nodes.join(largest_cells, "node").select(
        "node", "copies", "cell", _l2_normalize("embedding").alias("unit")
    )
    candidates = stage(candidates)
    means = (
        candidates.select("cell", posexplode("unit"))
        .groupBy("cell", "pos")
        .agg(avg("col").alias("mean"))
    )
    centroids = means.groupBy("cell").agg(
        expr("sort_array(collect_list(struct(pos, mean))).mean AS centre")
    )

    half_angle_cosine = sqrt((1 + min_cosine) / 2) + _BALL_MARGIN
    is_in_ball = _dot("unit", "centre") > half_angle_cosine * F.sqrt(
        _dot("unit", "unit") * _dot("centre", "centre")
    )
    members = stage(
        salted_left_join(candidates, stage(centroids), ["cell"], "node")
        .filter(is_in_ball)
        .drop("unit", "centre")
    )
    totals = members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return join_lookup_table(members, totals, "cell", "node").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _l2_normalize(embedding: str) -> Column:
    """Scale a valid vector to unit norm, using ``hypot`` to avoid overflow and underflow when squaring."""
    norm = aggregate(embedding, lit(0.0), lambda acc, x: hypot(acc, x))
    return zip_with(
        embedding, array_repeat(norm, size(embedding)), lambda x, divisor: x / divisor
    )


def _dot(vector: str, other: str) -> Column:
    return expr(
        f"aggregate(zip_with({vector}, {other}, (x, y) -> x * y), 0d, (total, term) -> total + term)"
    )


def _tiles(
    nodes: DataFrame, visits: DataFrame, balls: DataFrame, slice_rows: int
) -> DataFrame:
    """Return one row per pair of slices to compare within a cell, with the ``members`` of both slices.

    A cell's largest ball occupies its last slices, which are paired only with the preceding ``outer`` slices.
    """
    visits = visits.join(balls.selectExpr("node", "root AS ball"), "node", "left")
    ball_sizes = visits.filter("ball IS NOT NULL").groupBy("cell", "ball").count()
    largest_balls = ball_sizes.groupBy("cell").agg(
        expr("max(struct(count AS inner_size, ball AS inner_ball)) AS largest")
    )
    visits = join_lookup_table(
        visits, largest_balls.select("cell", "largest.*"), "cell", "node"
    ).selectExpr(
        "node",
        "cell",
        "coalesce(ball, node) AS ball",
        "coalesce(ball = inner_ball, false) AS is_inner",
        f"ceil(zeroifnull(inner_size) / {slice_rows:d}) AS inner_slices",
        f"ceil((size - zeroifnull(inner_size)) / {slice_rows:d}) AS outer_slices",
    )
    visits = visits.filter("outer_slices > 0").join(
        nodes.select("node", "copies", "embedding", "cells"), "node"
    )
    visits = visits.selectExpr(
        "*",
        "if(is_inner, outer_slices, 0) + pmod(xxhash64(node), if(is_inner, inner_slices, outer_slices)) AS own",
        "explode(sequence(0, outer_slices + if(is_inner, 0, inner_slices) - 1)) AS other",
    )
    tiled = visits.selectExpr(
        "cell",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "struct(node, own <= other AS is_low, own >= other AS is_high, copies, ball, embedding, cells) AS member",
    )
    tile_key = "cell", "low", "high"
    return (
        tiled.repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(collect_list("member").alias("members"))
        .drop("low", "high")
    )


def _compare_tiles(
    lattice: LatticeHash, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the node, tile-local component root and link count of each linked vector in each tile.

    Link counts include copies and exclude links within the vector's own ball.
    """
    for batch in batches:
        members = batch["members"].flatten()
        node, is_low, is_high, copies, ball = (
            members.field(i).to_numpy(zero_copy_only=False) for i in range(5)
        )
        vectors = members.field("embedding")
        cells = (
            members.field("cells")
            .flatten()
            .to_numpy()
            .reshape(len(node), lattice.tables, lattice.probes + 1)
        )
        links = np.zeros(len(node), np.int64)
        root = node.copy()
        offsets = lengths_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        for cell, (start, end) in zip(
            batch["cell"].to_numpy(), pairwise(offsets.tolist())
        ):
            tile = slice(start, end)
            left, right = _find_similar_pairs(
                _l2_normalize_rows(vectors[tile]),
                node[tile],
                is_low[tile],
                is_high[tile],
                min_cosine,
            )
            should_count = (ball[tile][left] != ball[tile][right]) & (
                first_shared_cell(cells[tile], left, right) == cell
            )
            if should_count.any():
                left = left[should_count]
                right = right[should_count]
                np.add.at(links[tile], left, copies[tile][right])
                np.add.at(links[tile], right, copies[tile][left])
                root[tile] = node[tile][label_components(end - start, left, right)]
        yield pa.record_batch({"node": node, "root": root, "links": links}).filter(
            links > 0
        )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    node: np.ndarray,
    is_low: np.ndarray,
    is_high: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs between a tile's two slices, which may be the same slice.

    Each pair appears once, with the smaller node first.
    """
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(is_high)
    is_similar = unit_vectors[low] @ unit_vectors[high].T >= min_cosine
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if is_low[0] and is_high[0] else is_similar
    )
    left, right = low[rows], high[columns]
    in_order = node[left] < node[right]
    return np.where(in_order, left, right), np.where(in_order, right, left)


def _l2_normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to unit-norm rows, rescaling first to avoid overflow and underflow when squaring."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
