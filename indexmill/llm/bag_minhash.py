"""Vectorized BagMinHash signatures for batches of weighted sets (Ertl, KDD 2018).

Weights are integers. Each unit of an element's weight has a Poisson process of rate 1. Each point
is assigned to a random signature component, and each component stores its minimum arrival time.
Two bags match in a component if and only if that point comes from a shared unit, so the collision
probability equals their weighted Jaccard similarity.

Processes are hierarchical to keep large weights cheap. One process covers each power-of-two weight
range and is split only while it has a point early enough to affect the signature: one child
inherits the first point, and the other restarts from that time. All random draws are hashes of the
element and the weight range, and times are integers, so a signature depends only on its own bag.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from indexmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    expand_run_lengths,
)
from indexmill.llm.texts import Hashes

_TICK_BITS = 40
_MAX_TIME = np.iinfo(np.int64).max


class _UnitProcesses(NamedTuple):
    """Unit-weight Poisson processes, stored as arrays of bag index, PRNG state and next arrival time."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def take(self, indexer: np.ndarray) -> _UnitProcesses:
        return _UnitProcesses(
            self.bag[indexer], self.state[indexer], self.time[indexer]
        )


def compute_signatures(
    elements: Hashes, weights: np.ndarray, n_components: int
) -> np.ndarray:
    """Compute one signature of length ``n_components`` per bag. Bags must be non-empty.

    Processes are simulated up to a time horizon by which most bags have a point in every component.
    Incomplete bags are retried with the horizon doubled, so the horizon never affects the result.
    """
    total_weight = np.bincount(elements.text, weights)
    signatures = np.full((len(total_weight), n_components), _MAX_TIME)
    horizon = np.ceil(
        n_components * (np.log(n_components) + 2) * 2**_TICK_BITS / total_weight
    ).astype(np.int64)
    bag_idx, hashes = elements
    while len(bag_idx):
        _record_points(
            _find_active_units(bag_idx, hashes, weights, horizon), horizon, signatures
        )
        pending = np.flatnonzero((signatures.max(axis=1) > horizon)[bag_idx])
        bag_idx = bag_idx[pending]
        hashes = hashes[pending]
        weights = weights[pending]
        horizon = 2 * horizon
    return signatures


def _find_active_units(
    bag_idx: np.ndarray, hashes: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> _UnitProcesses:
    """Return the unit processes within their element's weight that have a point at or before their bag's horizon."""

    def hash_range(
        element_idx: np.ndarray | slice, low: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        return mix64(
            hashes[element_idx] + (2 * low + width).view(np.uint64) * GOLDEN_GAMMA
        )

    state = hash_range(slice(None), np.array([0]), np.array([1]))
    first_units = _UnitProcesses(bag_idx, state, _exponential_waiting_times(state))
    active_units = [
        first_units.take(np.flatnonzero(first_units.time <= horizon[bag_idx]))
    ]

    # Cover the remaining units with ranges (low, low + width] that double in size.
    multi_unit_idx = np.flatnonzero(weights > 1)
    run_idx, exponent = expand_run_lengths(np.frexp(weights[multi_unit_idx] - 1)[1])
    element_idx, low, width = multi_unit_idx[run_idx], 1 << exponent, 1 << exponent
    state = hash_range(element_idx, low, width)
    time = _exponential_waiting_times(state) // width
    while len(element_idx):
        is_active = (low < weights[element_idx]) & (
            time <= horizon[bag_idx[element_idx]]
        )
        active_units.append(
            _UnitProcesses(bag_idx[element_idx], state, time).take(
                is_active & (width == 1)
            )
        )
        parent = np.repeat(np.flatnonzero(is_active & (width > 1)), 2)
        is_upper = np.arange(len(parent)) % 2
        inherits_point = (state[parent] & 1).view(np.int64) == is_upper
        element_idx, width = element_idx[parent], width[parent] // 2
        low = low[parent] + is_upper * width
        state = hash_range(element_idx, low, width)
        time = time[parent] + np.where(
            inherits_point, 0, _exponential_waiting_times(state) // width
        )
    return _UnitProcesses(*map(np.concatenate, zip(*active_units)))


def _record_points(
    units: _UnitProcesses, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Advance each process past its horizon, updating ``signatures`` in place with the minimum arrival times.

    Each iteration draws the expected number of remaining points in one batch.
    """
    n_components = signatures.shape[1]
    while len(units.bag):
        counts = 1 + ((horizon[units.bag] - units.time) >> _TICK_BITS)
        unit_idx, point_idx = expand_run_lengths(counts)
        draws = mix64(
            units.state[unit_idx] + (point_idx + 1).view(np.uint64) * GOLDEN_GAMMA
        )
        cumulative_waits = lengths_to_offsets(_exponential_waiting_times(draws))
        wait_offsets = cumulative_waits[lengths_to_offsets(counts)]
        component_idx = ((draws & 0xFFFFFF) * np.uint64(n_components) >> 24).view(
            np.int64
        )
        arrival_times = (units.time - wait_offsets[:-1])[unit_idx] + cumulative_waits[
            :-1
        ]
        np.minimum.at(
            signatures.ravel(),
            (units.bag * n_components)[unit_idx] + component_idx,
            arrival_times,
        )
        units = _UnitProcesses(
            units.bag,
            units.state + counts.view(np.uint64) * GOLDEN_GAMMA,
            units.time + np.diff(wait_offsets),
        )
        units = units.take(np.flatnonzero(units.time <= horizon[units.bag]))


def _exponential_waiting_times(draws: np.ndarray) -> np.ndarray:
    """Convert the top 40 bits of each draw to an exponential waiting time with mean 1, scaled to ticks."""
    uniform = ((draws >> 24).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * -(2.0**_TICK_BITS)).astype(np.int64)
