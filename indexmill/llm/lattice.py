"""Locality-sensitive hashing of unit vectors onto the E8 lattice (Jégou et al., ICASSP 2008).

E8 is the densest sphere packing in eight dimensions, so its cells are nearly spherical and split
fewer close pairs than cubes of the same volume. Its points are the vectors whose coordinates are
all integers or all half-integers and have an even sum. Each point has 240 neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from indexmill.llm.arrays import mix64


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each point along the last axis (Conway and Sloane, 1982)."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_nearer = ((points - integers) ** 2).sum(axis=-1) <= (
        (points - half_integers) ** 2
    ).sum(axis=-1)
    return np.where(is_integer_nearer[..., None], integers, half_integers)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + np.copysign(
        is_max_error * (rounded.sum(axis=-1, keepdims=True) % 2), error
    )


def _build_neighbour_offsets() -> np.ndarray:
    offsets = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return offsets[((offsets**2).sum(axis=1) == 2) & (offsets.sum(axis=1) % 2 == 0)]


NEIGHBOUR_OFFSETS = _build_neighbour_offsets()


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH on the E8 lattice.

    Each of the ``tables`` hash tables projects a vector onto ``blocks`` lattices, whose nearest
    points together identify its home cell. The vector is also hashed to the ``probes`` nearest
    cells that differ from its home cell in one block. ``spread`` is the distance per projected
    coordinate between a pair at the similarity threshold. More blocks reduce collisions between
    unrelated vectors but require more tables for the same recall.
    """

    tables: int = 12
    blocks: int = 2
    probes: int = 2
    spread: float = 0.15
    seed: int = 0

    def cells(
        self, vectors: np.ndarray, groups: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return the cell keys of unit vectors, indexed by vector, table and probe, with the home cell first.

        Vectors with different dimensions or different 64-bit ``groups`` get different keys.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = self.tables, self.blocks, 8
        scale = self.spread / np.sqrt(max(2 - 2 * min_cosine, 1e-6))
        projection = rng.normal(0, scale, (vectors.shape[1], *shape))
        points = np.tensordot(vectors, projection, 1) + rng.uniform(0, 2, shape)
        home = nearest_point(points)

        # A key is a random linear combination of the doubled coordinates, so each neighbour offset adds a constant.
        coefficients = rng.integers(1 << 63, size=shape)
        home_keys = ((2 * home).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        ) + groups[:, None]
        home_keys += rng.integers(1 << 63, size=self.tables)
        key_deltas = (
            coefficients @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).reshape(self.tables, -1)

        probe_scores = ((points - home).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T).reshape(
            len(vectors), self.tables, -1
        )
        keys = [home_keys]
        for _ in range(self.probes):
            nearest = probe_scores.argmax(axis=2)
            keys.append(home_keys + key_deltas[np.arange(self.tables), nearest])
            np.put_along_axis(probe_scores, nearest[..., None], -np.inf, axis=2)
        return mix64(np.stack(keys, axis=2).view(np.uint64)).view(np.int64)


def first_shared_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair of rows in ``cells``, return the first home cell of either that both hash to, or 0 if none."""
    shared_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in np.moveaxis(cells, 0, 2):
        for home_side, probe_side in ((left, right), (right, left)):
            home_keys, probe_rows = table[0][home_side[pending]], probe_side[pending]
            is_match = np.logical_or.reduce(
                [probe[probe_rows] == home_keys for probe in table]
            )
            shared_cells[pending[is_match]], pending = (
                home_keys[is_match],
                pending[~is_match],
            )
        if not len(pending):
            break
    return shared_cells
