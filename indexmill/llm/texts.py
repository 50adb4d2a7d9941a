"""Utilities for processing text columns as Arrow and NumPy arrays in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from indexmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    batch_slices,
    mix64,
    expand_run_lengths,
)

Built = TypeVar("Built")

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 6 << 20
# Per-row overhead added to each text's size, which also caps the row count in slices of short texts.
_ROW_BYTES = 1024
# Number of hash bits kept in a bag's sort key; the remaining bits hold the text index.
_VALUE_BITS = 48


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to slices of whole texts, so memory use scales with the longest text rather than the batch.

    Nulls are replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(
                pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes
            ):
                yield func(texts[row_slice])

    limit_arrow_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return arrow_udf(map_batches, return_type).asNondeterministic()(
        make_valid_utf8(coalesce(text, lit("")))
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default a batch can reach 64 MB, and several copies of it are held outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def cache_per_worker(factory: Callable[..., Built], *args: Any) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data whose size does not depend on the corpus.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the value offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from ``values`` split at ``offsets``, or from the rows of a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


class Hashes(NamedTuple):
    """Hashes of text spans, such as words or lines, in reading order, each with the index of its text."""

    text: np.ndarray
    value: np.ndarray

    def shingles(self, n_texts: int, width: int) -> Hashes:
        """Hash every sliding window of ``width`` spans. A shorter or empty text yields exactly one shingle."""
        lengths = np.bincount(self.text, minlength=n_texts)
        starts = lengths_to_offsets(np.maximum(lengths, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[
            np.arange(len(self.text))
            + (starts - lengths_to_offsets(lengths))[self.text]
        ] = self.value
        rolling_hashes = padded[: len(padded) - width + 1].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        text_indices, positions = expand_run_lengths(np.diff(starts) - width + 1)
        return Hashes(
            text_indices, mix64(rolling_hashes[starts[text_indices] + positions])
        )

    def bags(self) -> tuple[Hashes, np.ndarray]:
        """Return each text's distinct hashes, truncated to 48 bits, and their counts within that text."""
        keys = (self.text.astype(np.uint64) << _VALUE_BITS) | (
            self.value >> (64 - _VALUE_BITS)
        )
        keys, counts = np.unique(keys, return_counts=True)
        return (
            Hashes(
                (keys >> _VALUE_BITS).view(np.int64), keys & ((1 << _VALUE_BITS) - 1)
            ),
            counts,
        )


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Hashes:
    """Hash byte spans in eight-byte chunks. The spans must be sorted and non-empty."""
    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def read_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return windows[start] << (8 * np.maximum(start + 8 - end, 0)).view(np.uint64)

    lengths = ends - starts
    hashes = mix64(read_chunk(starts, ends) + lengths.view(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    run_indices, positions = expand_run_lengths((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[run_indices]
    tail_hashes = mix64(
        read_chunk(starts[span_indices] + 8 * (positions + 1), ends[span_indices])
    )
    np.add.at(hashes, span_indices, mix64(tail_hashes + positions.view(np.uint64)))
    return Hashes(
        np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        ),
        hashes,
    )
