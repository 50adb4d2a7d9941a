"""Character, word, line and repetition statistics that measure how closely a text resembles prose."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from indexmill.llm.arrays import mix64
from indexmill.llm.texts import Hashes, hash_spans, text_bytes, word_spans

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics, each with one finite value per text. All values are 0 for an empty text."""
    data, offsets = text_bytes(texts)
    return _byte_statistics(data, offsets) | _word_statistics(data, offsets)


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return ``text_statistics`` as a matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _byte_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    shares = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return {
        f"{name}_share": shares[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _word_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n_texts = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    words = hash_spans(data, offsets, starts, ends)
    lengths = ends - starts
    lines = _hash_lines(
        words, np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    )

    def sum_per_text(hashes: Hashes, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(hashes.text, weights, n_texts)

    def compute_duplicate_share(hashes: Hashes) -> np.ndarray:
        distinct, counts = hashes.bags()
        return sum_per_text(distinct, counts - 1) / np.maximum(sum_per_text(hashes), 1)

    n_words = sum_per_text(words)
    inv_n_words = 1 / np.maximum(n_words, 1)
    vocabulary, word_counts = words.bags()
    # Count repeats rather than occurrences, so that a two-word text does not score as repetitive.
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, vocabulary.text, word_counts - 1)
    return {
        "words": n_words,
        "mean_word_length": sum_per_text(words, lengths) * inv_n_words,
        "short_word_share": sum_per_text(words, lengths <= 3) * inv_n_words,
        "long_word_share": sum_per_text(words, lengths >= 20) * inv_n_words,
        "repeated_word_share": sum_per_text(vocabulary, word_counts - 1) * inv_n_words,
        "top_repeat_share": max_repeats * inv_n_words,
        "repeated_pair_share": compute_duplicate_share(words.shingles(n_texts, 2)),
        "repeated_phrase_share": compute_duplicate_share(words.shingles(n_texts, 5)),
        "lines_per_word": sum_per_text(lines) * inv_n_words,
        "repeated_line_share": compute_duplicate_share(lines),
    }


def _hash_lines(words: Hashes, break_indices: np.ndarray) -> Hashes:
    """Hash each non-blank line, given the indices of the words that follow a line break."""
    is_line_start = np.diff(words.text, prepend=-1) > 0
    is_line_start[break_indices[break_indices < len(is_line_start)]] = True
    line_starts = np.flatnonzero(is_line_start)
    return Hashes(
        words.text[line_starts], mix64(np.add.reduceat(words.value, line_starts))
    )
