"""A SentencePiece model compiled to a weighted finite-state transducer.

The input text is composed with three automata in sequence:

* the normalizer, which rewrites the longest match at each position and normalizes spaces;
* the lexicon, which has an arc for every piece, plus fallback arcs that encode any other
  character as bytes;
* a filter whose state is the previous piece.

The encoding is the shortest path in the tropical semiring, where weights are summed along a path
and minimized across paths. In a unigram model a piece's weight is its negative log probability and
the filter accepts every path. In a BPE model scores are merge ranks, which are not additive.
The filter instead assigns infinite weight to adjacent pieces that merging would never produce,
which leaves exactly one finite path: the BPE encoding (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Filter arcs are built lazily.

User-defined pieces, such as chat template markers, pass through the normalizer unchanged. In a
unigram model their arcs have the lowest weights. In a BPE model every path must include them.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable
from functools import partial
from itertools import chain, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa

from indexmill.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
    parse_model,
)
from indexmill.llm.texts import text_bytes
from indexmill.llm.unit_cache import UnitCache, adjacent_byte_pairs

# In a unigram model, a fallback arc's weight is the maximum piece weight plus this penalty.
_FALLBACK_PENALTY = 10.0
# In a unigram model, a user-defined piece gets this bonus for each byte after the first.
_USER_BONUS = 0.1
_MAX_FILTER_ARCS = 300_000
_CACHED_UNITS = 300_000


class Normalizer:
    """Deterministic transducer that normalizes raw text before it is segmented into pieces."""

    def __init__(self, model: PieceModel):
        self._prefix = " " if model.adds_prefix else ""
        self._squeezes_spaces = model.squeezes_spaces
        self._rules = _build_automaton(
            {source: (len(source), target) for source, target in model.rewrites.items()}
        )
        user_pieces = [
            piece.text.replace(" ", SPACE_MARK)
            for piece in model.pieces
            if piece.kind == USER_DEFINED
        ]
        self._exceptions = _build_automaton(
            {text: (len(text), text) for text in user_pieces}
        )

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if len(self._rules):
            text = self._rewritten(text)
        if self._squeezes_spaces:
            return (
                (self._prefix + re.sub(" +", " ", text.lstrip(" ")))
                .replace(SPACE_MARK, " ")
                .rstrip(" ")
            )
        return self._prefix + text.replace(SPACE_MARK, " ")

    def _rewritten(self, text: str) -> str:
        # Matches are ordered by end position, so the longest match at each start overwrites the shorter ones.
        matches = chain.from_iterable(
            rules.iter(text) for rules in (self._rules, self._exceptions) if len(rules)
        )
        longest_matches = {
            last_pos + 1 - length: (last_pos + 1, target)
            for last_pos, (length, target) in matches
        }
        parts, cursor = [], 0
        for start, (end, target) in sorted(longest_matches.items()):
            if start >= cursor:
                parts += text[cursor:start], target
                cursor = end
        return "".join([*parts, text[cursor:]])


class PieceTransducer:
    """Batch encoder and decoder built from the bytes of a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        model = parse_model(content)
        normal_pieces = {
            n: piece for n, piece in enumerate(model.pieces) if piece.kind == NORMAL
        }
        self._normalizer = Normalizer(model)
        self._is_bpe = model.kind == BPE
        weights = {
            n: 0.0 if self._is_bpe else -piece.score
            for n, piece in normal_pieces.items()
        }
        arcs = {
            piece.text: (n, len(piece.text), weights[n])
            for n, piece in normal_pieces.items()
        }
        user_piece_ids = {
            piece.text: n
            for n, piece in enumerate(model.pieces)
            if piece.kind == USER_DEFINED
        }
        arcs |= {
            text: (n, len(text), _USER_BONUS * (1 - len(text.encode())))
            for text, n in user_piece_ids.items()
        }
        self._lexicon = _build_automaton(arcs)
        self._alphabet = frozenset(text for text in arcs if len(text) == 1)

        # The unknown piece labels the fallback arcs, and is also the filter's start state.
        self._unknown = next(
            n for n, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
        )
        self._fallback_arc = self._unknown, 1, max(weights.values()) + _FALLBACK_PENALTY
        self._byte_ids = {
            int(piece.text[1:-1], 16): n
            for n, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }

        self._texts = [
            piece.text if piece.kind in (NORMAL, USER_DEFINED) else ""
            for piece in model.pieces
        ]
        self._scores = {piece.text: piece.score for piece in normal_pieces.values()}
        self._filter_arcs: dict[int, float] = {}
        if self._is_bpe and not self._alphabet.issuperset("".join(self._scores)):
            raise ValueError("Every character of a BPE piece must be a piece itself")

        encode_unit = self.shortest_path
        if self._is_bpe and user_piece_ids:
            user_piece_pattern = "|".join(
                map(re.escape, sorted(user_piece_ids, key=len, reverse=True))
            )
            encode_unit = partial(
                self._path_through,
                re.compile(f"({user_piece_pattern})"),
                user_piece_ids,
            )
        # All paths converge at positions that no arc spans, so the units between them are encoded independently.
        self._cache = UnitCache(
            ~adjacent_byte_pairs(arcs), partial(map, encode_unit), _CACHED_UNITS
        )
        self._spellings = pa.array(
            [_decode_piece(piece, model) for piece in model.pieces], pa.large_binary()
        )
        self._drops_prefix = model.adds_prefix or model.squeezes_spaces
        blank_pieces = (b"", b" ") if model.squeezes_spaces else ()
        self._can_open_text = np.array(
            [decoded not in blank_pieces for decoded in self._spellings.to_pylist()]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = self._cache.encode(
            pa.array(map(self._normalizer, texts.to_pylist()), pa.large_string())
        )
        if self._byte_ids:
            return ids, offsets
        # Without byte fallback, consecutive unknown characters collapse into one token.
        repeats = np.setdiff1d(
            np.flatnonzero((ids[:-1] == self._unknown) & (ids[1:] == self._unknown))
            + 1,
            offsets,
        )
        return np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids into texts. Out-of-vocabulary ids are decoded as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, byte_offsets = text_bytes(self._spellings.take(ids))
        start_candidates = np.flatnonzero(np.append(self._can_open_text[ids], True))
        starts = byte_offsets[
            start_candidates[np.searchsorted(start_candidates, offsets[:-1])]
        ]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts, byte_offsets[offsets[1:]])
        ]
        return (
            [text.removeprefix(" ") for text in texts] if self._drops_prefix else texts
        )

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids along the minimum-weight path for a normalized text.

        Arcs are ordered by end position, so a single pass relaxes them all. Each position is
        reachable in only one BPE filter state, so one distance per position is enough.
        """
        distance = [0.0] + [inf] * len(text)
        label = [self._unknown] * (len(text) + 1)
        is_bpe = self._is_bpe
        filter_weight = self._filter_weight
        for last_pos, (piece_id, length, weight) in self._arcs(text):
            end = last_pos + 1
            weight += distance[end - length]
            if is_bpe and weight < distance[end]:
                weight += filter_weight(label[end - length], piece_id)
            if weight < distance[end]:
                distance[end], label[end] = weight, piece_id

        ids, end = [], len(text)
        while end:
            if label[end] == self._unknown and self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
            else:
                ids.append(label[end])
            end -= len(self._texts[label[end]]) or 1
        return ids[::-1]

    def _path_through(
        self, pattern: re.Pattern, forced_ids: dict[str, int], text: str
    ) -> list[int]:
        """Return the shortest path that emits each ``pattern`` match as one piece, resetting the filter after it."""
        paths = (
            [forced_ids[part]] if part in forced_ids else self.shortest_path(part)
            for part in pattern.split(text)
        )
        return list(chain.from_iterable(paths))

    def _arcs(self, text: str) -> Iterable[tuple[int, tuple[int, int, float]]]:
        """Compose the text with the lexicon, giving each arc's last character index and (piece id, length, weight)."""
        if self._alphabet.issuperset(text):
            return self._lexicon.iter(text)
        fallbacks = (
            (n, self._fallback_arc)
            for n, char in enumerate(text)
            if char not in self._alphabet
        )
        return heapq.merge(self._lexicon.iter(text), fallbacks)

    def _filter_weight(self, state: int, piece_id: int) -> float:
        key = state << 32 | piece_id
        weight = self._filter_arcs.get(key)
        if weight is None:
            if len(self._filter_arcs) > _MAX_FILTER_ARCS:
                self._filter_arcs.clear()
            pair = [
                text for text in (self._texts[state], self._texts[piece_id]) if text
            ]
            weight = self._filter_arcs[key] = (
                0.0 if self._merged("".join(pair)) == pair else inf
            )
        return weight

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text until none remain, highest score first and leftmost on ties."""
        symbols = list(text)
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            if best_score == -inf:
                return symbols
            merge_pos = scores.index(best_score)
            symbols[merge_pos] += symbols.pop(merge_pos + 1)


def _build_automaton(entries: dict[str, tuple]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, value in entries.items():
        automaton.add_word(text, value)
    automaton.make_automaton()
    return automaton


def _decode_piece(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return (
        {NORMAL: piece.text, USER_DEFINED: piece.text, UNKNOWN: model.unknown_text}
        .get(piece.kind, "")
        .encode()
    )
