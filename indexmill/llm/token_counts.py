"""Exact token counts for texts of any length, using chunked tokenization.

A tokenizer needs about 100 bytes of memory per character, and splitting a text at an arbitrary
position changes the nearby tokens. Long texts are therefore encoded in overlapping chunks with
offsets, and adjacent chunks are spliced at a shared token boundary that more distant text cannot
affect. If an overlap has no such boundary, it is widened until one is found or the text ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column

from indexmill.llm.texts import map_texts, cache_per_worker

# Ignore boundaries this close to a chunk edge, because normalizers rewrite several characters at once.
_MARGIN_CHARS = 16
_GROWTH_FACTOR = 4


class Chunk(NamedTuple):
    """The tokens of ``text[start:end]``. ``is_stable(n)`` is true if it is safe to splice before token ``n``."""

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    is_stable: Callable[[int], bool]

    def boundaries(self, start_pos: int, end_pos: int) -> dict[tuple, int]:
        """Map each stable boundary between two text positions to the number of tokens before it in this chunk.

        Boundaries are keyed by the ids and spans of their two adjacent tokens.
        """
        low, high = (
            bisect_left(self.offsets, (pos - self.start,))
            for pos in (start_pos, end_pos)
        )
        return {
            (
                *self.ids[n - 1 : n + 1],
                *[self.start + pos for pos in self.offsets[n - 1] + self.offsets[n]],
            ): n
            for n in range(max(low, 1), high)
            if self.is_stable(n)
        }


class PieceTokenizer:
    """Wrapper for a SentencePiece model. A boundary is stable if no piece contains the character pair around it."""

    margin = _MARGIN_CHARS

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (
            self._model.id_to_piece(n)
            for n in range(len(self._model))
            if not self._model.is_byte(n)
        )
        self._neighbours = {pair for piece in pieces for pair in pairwise(piece)}

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._model.encode_as_offset_mapping(text[start:end])
        ids = encoding["ids"]
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]

        def get_token_text(n: int) -> str:
            return (
                text[start + offsets[n][0]]
                if self._model.is_byte(ids[n])
                else pieces[n]
            )

        def is_stable(n: int) -> bool:
            is_char_boundary = offsets[n - 1][0] < offsets[n - 1][1]
            return (
                is_char_boundary
                and (get_token_text(n - 1)[-1], get_token_text(n)[0])
                not in self._neighbours
            )

        return Chunk(start, end, ids, offsets, is_stable)


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` model, which splits text into words left to right and encodes each separately."""

    def __init__(self, model: bytes):
        self._model = load_json_tokenizer(model)
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.margin = max(
            [_MARGIN_CHARS, *(len(token.content) for token in added_tokens)]
        )

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._model.encode(text[start:end], add_special_tokens=False)
        words = encoding.word_ids
        # The last word may be truncated, so its start is not a stable boundary either.
        return Chunk(
            start,
            end,
            encoding.ids,
            encoding.offsets,
            lambda n: words[n - 1] != words[n] != words[-1],
        )


def load_json_tokenizer(model: bytes) -> tokenizers.Tokenizer:
    """Load a tokenizer from the bytes of a ``.json`` file, with truncation and padding disabled."""
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_count(
    text: Column | str,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> Column:
    """Return the exact token count of each text, using a ``.model`` or ``.json`` tokenizer file.

    No special tokens are added. Null and empty texts have zero tokens. No shuffle is needed,
    and the result does not depend on ``chunk_chars`` or ``overlap_chars``.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    path = Path(tokenizer_path)
    tokenizer_classes = {".model": PieceTokenizer, ".json": JsonTokenizer}
    if path.suffix not in tokenizer_classes:
        raise ValueError(f"{path.name} is neither a .model nor a .json file")
    get_tokenizer = cache_per_worker(tokenizer_classes[path.suffix], path.read_bytes())

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            count_tokens_in_chunks(get_tokenizer(), doc, chunk_chars, overlap_chars)
            for doc in texts.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    return map_texts(text, count_tokens, "bigint")


def count_tokens_in_chunks(
    tokenizer: PieceTokenizer | JsonTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> int:
    """Count the tokens in one text. A text that fits in a single chunk needs no splicing or offsets."""
    if len(text) <= chunk_chars + overlap_chars:
        return tokenizer.count(text)
    left = tokenizer.chunk(text, 0, chunk_chars + overlap_chars)
    overlap_start = chunk_chars
    # Converts a token index in the left chunk to its index in the full text.
    token_offset = 0
    while left.end < len(text):
        right = tokenizer.chunk(text, overlap_start, left.end + chunk_chars)
        overlap = overlap_start + tokenizer.margin, left.end - tokenizer.margin
        left_boundaries, right_boundaries = left.boundaries(*overlap), right.boundaries(
            *overlap
        )
        shared_boundary = next(
            (boundary for boundary in left_boundaries if boundary in right_boundaries),
            None,
        )
        if shared_boundary is None:
            left = tokenizer.chunk(
                text,
                left.start,
                overlap_start + _GROWTH_FACTOR * (left.end - overlap_start),
            )
        else:
            token_offset += (
                left_boundaries[shared_boundary] - right_boundaries[shared_boundary]
            )
            left = right
            overlap_start = right.end - overlap_chars
    return token_offset + len(left.ids)
