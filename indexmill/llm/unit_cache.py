"""Tokenization cache that encodes each distinct word in a corpus once rather than on every occurrence."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from indexmill.llm.texts import text_bytes

# Longer units rarely repeat and are not cached, which keeps a cache entry at about 150 bytes.
_MAX_UNIT_CHARS = 32


class UnitCache:
    """Splits texts into units that a tokenizer encodes independently, and caches their token ids.

    ``safe_splits[a, b]`` is true if splitting between bytes ``a`` and ``b`` never changes a token.
    ``encode_units`` returns the token ids of each unit in a list. The cache holds about ``capacity`` units.
    """

    def __init__(
        self,
        safe_splits: np.ndarray,
        encode_units: Callable[[list[str]], Iterable[list[int]]],
        capacity: int,
    ):
        is_char_start = np.arange(256) >> 6 != 0b10
        self._can_cut = (safe_splits & is_char_start).ravel()
        self._encode_units = encode_units
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = text_bytes(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        units = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        units = units.dictionary_encode()
        packed_ids = self._look_up(
            units.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, unit_offsets = text_bytes(
            pa.array(packed_ids, pa.large_binary()).take(units.indices)
        )
        return (
            ids.view(np.int32),
            unit_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _look_up(self, units: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Evict the newest entries, since the units seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), self._capacity * 3 // 4))
        packed_ids = list(map(self._known.get, units))
        cache_misses = [n for n, ids in enumerate(packed_ids) if ids is None]
        for n, ids in zip(
            cache_misses, self._encode_units([units[n] for n in cache_misses])
        ):
            packed_ids[n] = array("i", ids).tobytes()
            if len(units[n]) <= _MAX_UNIT_CHARS:
                self._known[units[n]] = packed_ids[n]
        return packed_ids


def adjacent_byte_pairs(strings: Iterable[str]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are adjacent in any of the strings."""
    is_adjacent = np.zeros((256, 256), bool)
    for string in strings:
        data = np.frombuffer(string.encode(), np.uint8)
        is_adjacent[data[:-1], data[1:]] = True
    return is_adjacent
