"""Test BagMinHash against exact similarities, and duplicate clusters against an all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from indexmill.llm import queries
from indexmill.llm.bag_minhash import compute_signatures
from indexmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    shingle_bags,
)
from indexmill.llm.set_join import find_cross_component_candidates, verify_pairs
from indexmill.runtime import create_small_dataframe
from tests.llm.brute_force import find_near_duplicate_clusters
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_prose
from tests.support import assert_rows, read_rows, collect_rows

TOKEN_SETS_SCHEMA = "doc_id bigint, component bigint, tokens array<bigint>"


def bag_to_text(bag):
    return " ".join(bag.elements())


def expected_clusters(rows):
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in find_near_duplicate_clusters(rows).items()
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (Counter("abcdef"), Counter("defgh")),
        (Counter(a=3, b=1), Counter(a=4, b=2)),
        (Counter(a=70_000, b=900), Counter(a=41_000, b=9000, c=5)),
        (Counter(a=5), Counter(b=5)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    n_hashes = 16_384
    similarity = (one & other).total() / (one | other).total()
    left, right = compute_signatures(
        *shingle_bags(pa.array([bag_to_text(one), bag_to_text(other)]), 1), n_hashes
    )
    assert (left == right).mean() == pytest.approx(
        similarity, abs=4 * np.sqrt(similarity * (1 - similarity) / n_hashes)
    )


def test_signatures_are_independent_of_batching():
    rng = Random(1)
    texts = pa.array(
        ["", "one", "la " * 999, *[generate_prose(rng, 3 * n) for n in range(40)]]
    )
    unbatched = np.vstack(
        [
            compute_signatures(*shingle_bags(texts[n : n + 1], 5), 64)
            for n in range(len(texts))
        ]
    )
    assert np.array_equal(compute_signatures(*shingle_bags(texts, 5), 64), unbatched)


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    rows = [row[:2] for row in read_rows(sample_dir, "documents")]
    assert_rows(
        queries.find_near_duplicates(spark, sample_dir), expected_clusters(rows)
    )


def test_transitive_chains_large_clusters_and_shared_passages_match_brute_force(
    spark, without_broadcasts
):
    rng = Random(2)
    chain_words = generate_prose(rng, 700).split()
    passage = generate_prose(rng, 120)
    template_words = generate_prose(rng, 150).split()
    texts = [
        " ".join(chain_words[start : start + 104])
        for start in [*range(0, 300, 11), *range(320, 500, 12)]
    ]
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(8, 40))}" for _ in range(120)
    ]
    texts += [
        " ".join([*template_words[:n], "edit", *template_words[n + 1 :]])
        for n in range(150)
    ]
    texts += [passage[:200]] * 100 + ["ho " * count for count in (84, 104, 129, 200)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = expected_clusters(rows)
    assert 30 < sum(is_representative for *_, is_representative in expected) < 140
    assert_rows(find_duplicate_clusters(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = generate_prose(Random(3), 60_000)
    retained_rows = [
        (1, None),
        (4, "Two  words"),
        (6, "two words more"),
        (7, long_text),
        (9, "z"),
        (None, long_text),
        (None, long_text),
    ]
    duplicate_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two\nWORDS"),
        (8, long_text + " end"),
        (8, long_text),
        (9, "a"),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + retained_rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in retained_rows],
    )


def test_exact_similarity_join_finds_all_cross_component_pairs(spark):
    rng = Random(4)
    token_sets = [
        (n, n % 40, rng.sample(range(14), rng.randrange(4, 12))) for n in range(120)
    ]
    expected = {
        (left[0], right[0])
        for left, right in combinations(token_sets, 2)
        if left[1] != right[1]
        and 5 * len({*left[2]} & {*right[2]}) >= 4 * len({*left[2], *right[2]})
    }
    token_sets_df = create_small_dataframe(spark, token_sets, TOKEN_SETS_SCHEMA)
    actual = collect_rows(
        verify_pairs(
            find_cross_component_candidates(token_sets_df, 0.8), token_sets_df, 0.8
        )
    )
    assert {tuple(sorted(pair)) for pair in actual} == expected != set()


def test_small_set_does_not_mask_larger_match_in_same_component(spark):
    token_sets, expected = [], []
    for n in range(0, 10_000, 1000):
        core, passage, extra = (
            range(n, n + 80),
            range(n + 80, n + 100),
            range(n + 100, n + 124),
        )
        token_sets += [
            (n, n, [*core, *passage, *extra]),
            (n + 1, n + 1, [*core, *passage]),
            (n + 2, n + 1, [*core]),
        ]
        # Unrelated sets make the passage tokens frequent, so the sets of 124, 100 and 80 tokens join on a core token.
        token_sets += [
            (n + k, n + k, [*passage, *range(n + 100 * k, n + 100 * k + 50)])
            for k in (3, 4, 5)
        ]
        expected.append((n, n + 1))
    token_sets_df = create_small_dataframe(spark, token_sets, TOKEN_SETS_SCHEMA)
    assert_rows(
        verify_pairs(
            find_cross_component_candidates(token_sets_df, 0.8), token_sets_df, 0.8
        ),
        expected,
    )


def test_common_passage_and_large_component_produce_no_candidates(spark):
    shared_passage_rows = [
        (n, n, [*range(85), *range(1000 * n, 1000 * n + 15)]) for n in range(1, 200)
    ]
    same_component_rows = [(-n, 0, [*range(-99, 0), -1000 * n]) for n in range(1, 200)]
    assert find_cross_component_candidates(
        create_small_dataframe(
            spark, shared_passage_rows + same_component_rows, TOKEN_SETS_SCHEMA
        ),
        0.8,
    ).isEmpty()
