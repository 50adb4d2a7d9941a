"""Encode texts with a ``tokenizers`` model, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import string
from functools import partial

import numpy as np
from tokenizers import Tokenizer

from indexmill.llm.token_counts import load_json_tokenizer
from indexmill.llm.unit_cache import UnitCache, adjacent_byte_pairs

# Pre-tokenizer pattern of lowercasing BPE vocabularies with end-of-word suffixes; unmatched text is dropped.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that never combine an ASCII character with a preceding visible character.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Letters below this code point (Latin, Greek and Cyrillic) never combine with the preceding letter.
_END_OF_PLAIN_LETTERS = 0x530
_CACHED_UNITS = 1_000_000


def cached_tokenizer(model: bytes) -> UnitCache:
    """Build a caching encoder from ``.json`` file bytes. It matches the library's ids and adds no special tokens."""
    config = json.loads(model)
    tokenizer = load_json_tokenizer(model)
    safe_splits = find_safe_splits(config)
    encodings = (
        _get_letter_encodings(tokenizer)
        if safe_splits.any() and _encodes_letters_independently(config)
        else {}
    )
    letters = frozenset(encodings)
    translation_table = str.maketrans(encodings)
    tokenize = tokenizer.model.tokenize

    def encode_unit(unit: str) -> list[int]:
        word = unit.lstrip(string.whitespace)
        if word and letters.issuperset(word):
            # A run of letters is one word, so skip pre-tokenization, which costs several times more than the merges.
            return [token.id for token in tokenize(word.translate(translation_table))]
        return tokenizer.encode(unit, add_special_tokens=False).ids

    return UnitCache(safe_splits, partial(map, encode_unit), _CACHED_UNITS)


def find_safe_splits(config: dict) -> np.ndarray:
    """Return a mask of byte pairs that are always word boundaries; all false for an unsupported tokenizer pipeline.

    Both the byte-level pattern and ``_WORD_PATTERN`` end a word after its last letter. ``_WORD_PATTERN``
    drops whitespace, whereas the byte-level pattern attaches it to the following word.
    """
    first_split = next(
        iter(_get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")), {}
    )
    drops_spaces = first_split == _WORD_SPLIT
    keeps_spaces = (
        first_split.get("type") == "ByteLevel"
        and first_split.get("use_regex", True)
        and not first_split["add_prefix_space"]
    )
    added_tokens = config.get("added_tokens", [])
    is_local = all(
        step in _LOCAL_NORMALIZERS
        for step in _get_stage_steps(config.get("normalizer"), "normalizers")
    ) and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
        for token in added_tokens
    )

    safe_splits = np.zeros((256, 256), bool)
    if is_local and (drops_spaces or keeps_spaces):
        byte = np.arange(256)
        is_letter, is_space = (
            np.isin(byte, list(chars.encode()))
            for chars in (string.ascii_letters, string.whitespace)
        )
        is_visible = (byte > ord(" ")) & (byte <= ord("~"))
        safe_splits = np.outer(is_letter, (byte < 128) & ~is_letter) | np.outer(
            is_visible | drops_spaces, is_space
        )
    return safe_splits & ~adjacent_byte_pairs(
        token["content"] for token in added_tokens
    )


def _encodes_letters_independently(config: dict) -> bool:
    """Check whether preprocessing a run of letters only normalizes and byte-encodes each letter."""
    first, *rest = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = [token["content"].strip() for token in config["added_tokens"]]
    return (
        first == _WORD_SPLIT
        and all(
            step["type"] == "ByteLevel"
            and not (step["add_prefix_space"] or step["use_regex"])
            for step in rest
        )
        and all(text and not text.isalpha() for text in added_tokens)
    )


def _get_letter_encodings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each plain letter to its normalized and pre-tokenized form."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    letters = {
        letter: normalize(letter)
        for letter in map(chr, range(_END_OF_PLAIN_LETTERS))
        if letter.isalpha()
    }
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        letter: pre_tokenize(normalized)[0][0]
        for letter, normalized in letters.items()
        if normalized.isalpha()
    }


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
