"""Compress blocks of token ids with a static range asymmetric numeral system (rANS; Duda, 2013).

The id at index ``n`` of a block belongs to lane ``n % lanes``. Each lane has its own coder state and
all share one stream of 32-bit words (Giesen, "Interleaved Entropy Coders", 2014), so NumPy can
vectorize across lanes. Decoding a block requires only its frequency table. The little-endian layout is:

* a header: the magic bytes ``rANS``, the id count, the lane count, the ids per segment, and the
  CRC-32 of the frequency table;
* one checkpoint per segment: its stream offset, the CRC-32 of its ids, and the lane states,
  so that the segment can be decoded and verified independently;
* the encoded stream.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"rANS"
_HEADER = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
# Frequencies sum to 2**_PRECISION, and states stay between _STATE_LOWER_BOUND and 2**63.
_PRECISION = 20
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 1024
_STEPS_PER_SEGMENT = 512


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class RansCoder:
    """Encodes and decodes blocks using the serialized frequency table ``table``."""

    def __init__(self, table: bytes):
        self.table = table
        self._frequency = np.frombuffer(zlib.decompress(table), "<u4").astype(np.int64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._id_of_slot = np.repeat(
            np.arange(len(self._frequency), dtype=np.int32), self._frequency
        )

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> RansCoder:
        """Build a coder from id counts. Each observed id gets one slot; the rest are allocated proportionally."""
        is_present = counts > 0
        remaining_slots = (1 << _PRECISION) - int(is_present.sum())
        if remaining_slots < 0 or not is_present.any():
            raise ValueError(f"A table needs from 1 to {1 << _PRECISION} different ids")
        frequency = is_present + counts * remaining_slots // counts.sum()
        frequency[counts.argmax()] += (1 << _PRECISION) - frequency.sum()
        return cls(zlib.compress(frequency.astype("<u4").tobytes()))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as a block. Every id must be present in the frequency table.

        Encoding runs backwards so that decoding runs forwards.
        """
        lanes = min(len(ids) // _STEPS_PER_SEGMENT + 1, _MAX_LANES)
        segment_size = lanes * _STEPS_PER_SEGMENT
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND)
        chunks = []
        n_words = 0
        for start in reversed(range(0, len(ids), lanes)):
            symbols = ids[start : start + lanes].astype(np.int64)
            state = states[: len(symbols)]
            frequency = self._frequency[symbols]
            renorm_lanes = np.flatnonzero(state >> (63 - _PRECISION) >= frequency)
            chunks.append(state[renorm_lanes].astype("<u4").tobytes())
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << _PRECISION) + remainder + self._first_slot[symbols]
            if start % segment_size == 0:
                checksum = zlib.crc32(ids[start : start + segment_size].astype("<u4"))
                checkpoints[start // segment_size] = n_words, checksum, states
        checkpoints["place"] = n_words - checkpoints["place"]
        header = struct.pack(
            _HEADER, _MAGIC, len(ids), lanes, segment_size, zlib.crc32(self.table)
        )
        return b"".join([header, checkpoints.tobytes(), *reversed(chunks)])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the ids at positions ``[start, end)`` as little-endian 32-bit integers.

        Only the segments covering that range are decoded, and each is verified against its checksum.
        """
        try:
            magic, n_ids, lanes, segment_size, table_checksum = struct.unpack_from(
                _HEADER, block
            )
            if magic != _MAGIC or table_checksum != zlib.crc32(self.table):
                raise ValueError("wrong mark or frequency table")
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(lanes),
                -(-n_ids // segment_size),
                _HEADER_BYTES,
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
            aligned_start, end = start - start % segment_size, (
                n_ids if end is None else end
            )
            ids = np.empty(min(end + -end % segment_size, n_ids) - aligned_start, "<u4")
            for offset in range(0, len(ids), segment_size):
                self._fill(
                    ids[offset : offset + segment_size],
                    checkpoints[(aligned_start + offset) // segment_size],
                    words,
                )
        except (ValueError, ArithmeticError, struct.error) as error:
            raise CorruptBlockError(f"Damaged block of token ids: {error}") from error
        return ids[start - aligned_start : end - aligned_start]

    def _fill(
        self, segment: np.ndarray, checkpoint: np.void, words: np.ndarray
    ) -> None:
        states = checkpoint["states"].astype(np.int64)
        offset = int(checkpoint["place"])
        for start in range(0, len(segment), len(states)):
            state = states[: len(segment) - start]
            slot = state & ((1 << _PRECISION) - 1)
            symbols = segment[start : start + len(state)] = self._id_of_slot[
                slot
            ].astype(np.int64)
            state[:] = (
                self._frequency[symbols] * (state >> _PRECISION)
                + slot
                - self._first_slot[symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(segment) != checkpoint["checksum"]:
            raise ValueError("wrong checksum")


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<i8"), ("checksum", "<u4"), ("states", "<i8", (lanes,))]
    )
