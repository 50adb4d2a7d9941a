"""Test the lattice against its definition, and edges and components against all-pairs cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np

from indexmill.llm import embedding_duplicates
from indexmill.llm.embedding_duplicates import embedding_components
from indexmill.llm.lattice import (
    NEIGHBOUR_OFFSETS,
    LatticeHash,
    first_shared_cell,
    nearest_point,
)
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import documents
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )


def assert_matches_brute_force(spark, ids, unit_vectors, labels):
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (n, match_count - 1, component_ids[n], component_ids[n] == n)
        for n, match_count in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]
    embeddings_df = documents(
        spark,
        zip(ids.tolist(), unit_vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    assert_rows(embedding_components(embeddings_df, slice_rows=40), expected)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    decoded = nearest_point(points)
    assert (
        len(NEIGHBOUR_OFFSETS) == 240
        and not (decoded.sum(axis=1) % 2).any()
        and not ((decoded - decoded[:, :1]) % 1).any()
    )
    # A neighbour is closer if and only if the point lies more than halfway towards it.
    assert ((points - decoded) @ NEIGHBOUR_OFFSETS.T).max() <= 1


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    rng, size = np.random.default_rng(2), 1000
    vectors = l2_normalize(rng.normal(size=(size, 64)))
    vectors = np.vstack([vectors, rotate_to_cosine(rng, vectors, 0.98)])

    def compute_collision_rate(lattice, offset):
        cells = lattice.cells(vectors, np.zeros(2 * size, np.int64), 0.98)
        return (
            first_shared_cell(cells, np.arange(size), np.arange(size) + offset) != 0
        ).mean()

    assert (
        compute_collision_rate(LatticeHash(), size)
        > 0.99
        > compute_collision_rate(LatticeHash(probes=0), size)
    )
    assert compute_collision_rate(LatticeHash(), 1) == 0


def test_edges_and_components_match_brute_force(spark, without_broadcasts):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.normal(size=(60, 32)))
    cluster = rotate_to_cosine(rng, np.tile(centres[0], (150, 1)), 0.997)
    arc = [
        np.cos(angle) * np.eye(32)[0] + np.sin(angle) * np.eye(32)[1]
        for angle in np.arange(0, 3, 0.13)
    ]
    vectors = np.vstack(
        [
            centres,
            rotate_to_cosine(rng, centres, 0.979),
            cluster,
            cluster[:5],
            cluster[:2],
            arc,
        ]
    )
    labels = (np.arange(len(vectors)) % 17 == 0).astype(int)
    ids = rng.permutation(len(vectors)) - 50
    assert_matches_brute_force(spark, ids, vectors, labels)


def test_edges_are_counted_once_within_between_and_outside_balls(spark):
    rng = np.random.default_rng(4)
    centre = l2_normalize(rng.normal(size=(1, 32)))
    # Two overlapping dense clusters, points straddling half the threshold angle, and outliers that match only some points.
    shells = [
        (centre, 120, 0.9995),
        (rotate_to_cosine(rng, centre, 0.99), 90, 0.9995),
        (centre, 30, 0.995),
        (centre, 9, 0.98),
    ]
    vectors = np.vstack(
        [
            rotate_to_cosine(rng, np.repeat(shell_centre, size, axis=0), cosine)
            for shell_centre, size, cosine in shells
        ]
    )
    vectors = np.vstack([vectors, vectors[::20]])
    assert_matches_brute_force(
        spark, rng.permutation(len(vectors)), vectors, np.zeros(len(vectors), int)
    )


def test_dense_cluster_is_connected_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    size = 3000
    captured_tiles = []
    make_tiles = embedding_duplicates._tiles

    def capture_tiles(*args):
        captured_tiles.append(make_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(embedding_duplicates, "_tiles", capture_tiles)
    cluster = rotate_to_cosine(
        rng, np.tile(np.eye(32)[0], (size, 1)), 0.9999
    ) * 10.0 ** rng.integers(-300, 300, (size, 1))
    embeddings_df = documents(
        spark,
        [(n, vector, 1) for n, vector in enumerate(cluster.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    assert_rows(
        embedding_components(embeddings_df),
        [(n, size - 1, 0, n == 0) for n in range(size)],
    )
    assert captured_tiles[0].isEmpty()


def test_invalid_vectors_are_isolated_and_matching_is_scale_invariant(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0, 0.0], 1), ([1.0, 2.0], 2)]
    isolated_rows = [(10 + n, *row) for n, row in enumerate(singletons)] + [
        (None, [1.0, 2.0], 1)
    ]
    duplicate_rows = [
        (3, [1e300, 2e300], 1),
        (2, [1e-300, 2e-300], 1),
        (4, [1.0, 2.0], 1),
        (4, [1.0, 2.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 3, 2, row[0] == 2) for row in duplicate_rows
    ]
    assert_rows(
        embedding_components(
            documents(spark, isolated_rows + duplicate_rows, EMBEDDINGS_SCHEMA)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_components(documents(spark, [], EMBEDDINGS_SCHEMA)), [])
