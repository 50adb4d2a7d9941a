"""Brute-force reference implementations of the corpus operators, using all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def count_shingles(text: str | None) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_clusters(
    rows: Iterable[tuple[int, str | None]],
) -> dict[int, int]:
    multisets = {
        doc_id: {
            (shingle, occurrence)
            for shingle, count in count_shingles(text).items()
            for occurrence in range(count)
        }
        for doc_id, text in rows
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        return 5 * min_size >= 4 * max_size and 9 * len(left & right) >= 4 * (
            min_size + max_size
        )

    return find_connected_components(
        multisets,
        (
            pair
            for pair in combinations(multisets, 2)
            if meets_jaccard_threshold(*map(multisets.get, pair))
        ),
    )
