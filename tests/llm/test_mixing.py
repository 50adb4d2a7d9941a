"""Test source targets against hand-computed values, and sampling against its inclusion probabilities."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from indexmill.llm import queries
from indexmill.llm.mixing import MixSettings, SourceMix, assign_round_robin_weights
from indexmill.runtime import create_small_dataframe
from tests.brute_force import group_rows
from tests.llm.brute_force import split_words
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents
from tests.support import assert_rows, read_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "Ａ", "\U0001f600", None]
    corpus_df = documents(
        spark, [(1, "x", source) for source in sources * 2], DOCUMENTS_SCHEMA
    )
    assert_rows(
        assign_round_robin_weights(corpus_df, (1, 2, 3)),
        zip(sources, [1.0, 2.0, 3.0] * 3),
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, without_broadcasts
):
    rng = Random(1)
    word_counts = {
        "large": [rng.randint(1, 39) for _ in range(399)],
        "medium": [10] * 100,
        "tiny": [4, 6],
        None: [990],
    }
    word_counts["large"].append(10_000 - sum(word_counts["large"]))
    rows = [
        ("w w\v" * n_words, source)
        for source in word_counts
        for n_words in word_counts[source]
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*rows, (None, "tiny"), (" \n", "blank"), ("a b", "unweighted")]
        )
    ]
    rows += [(None, "w " * 499, "medium")] * 2
    weights = [
        ("large", 1.0),
        ("medium", 1.0),
        ("tiny", 30.0),
        (None, 1.0),
        ("blank", 5.0),
    ]
    mix = SourceMix(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        create_small_dataframe(spark, weights, WEIGHTS_SCHEMA),
    )

    # Of 13,000 words, "tiny" is capped at 30. A third of the remainder exceeds the null source's cap of 2,970.
    targets = {
        "large": 5000,
        "medium": 5000,
        "tiny": 30,
        None: 2970,
        "blank": 0,
        "unweighted": 0,
    }
    allocation = collect_rows(mix.allocation())
    assert len(allocation) == len(rows)
    for source, group in group_rows(allocation, lambda row: row[5]).items():
        _, n_words, source_words, target_words, sampled_words, _, copies = zip(*group)
        assert set(source_words) == {sum(n_words)} and target_words[0] == pytest.approx(
            targets[source]
        )
        assert abs(sum(sampled_words) - targets[source]) <= max(n_words) * (
            1 if source == "medium" else 0.5
        )
        assert (
            sampled_words == tuple(n * n_copies for n, n_copies in zip(n_words, copies))
            and max(copies) <= 3
        )
    copies_by_id = {row[0]: row[6] for row in allocation}
    assert_rows(
        mix.documents(),
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in rows
            for _ in range(copies_by_id[row[0]])
        ],
    )


def test_sampling_is_fixed_size_importance_weighted_and_deterministic(spark):
    def allocate(n_partitions):
        corpus_df = spark.range(9000, numPartitions=n_partitions).selectExpr(
            "id doc_id", "'a b' text", "'web' source"
        )
        settings = MixSettings(share=1.5, importance="array(1, 4, 64)[doc_id % 3]")
        mix = SourceMix(
            corpus_df,
            create_small_dataframe(spark, [("web", 1.0)], WEIGHTS_SCHEMA),
            settings,
        )
        return dict(collect_rows(mix.allocation().select("doc_id", "copies")))

    copies_by_id = allocate(1)
    assert copies_by_id == allocate(5) and sum(copies_by_id.values()) == 13_500
    # The highest-importance tier is capped at 3 copies; the other two split the remaining 1.5 as 0.3 and 1.2.
    frequencies = {
        key: count / 3000
        for key, count in Counter(
            (n % 3, n_copies) for n, n_copies in copies_by_id.items()
        ).items()
    }
    assert frequencies == pytest.approx(
        {(0, 0): 0.7, (0, 1): 0.3, (1, 1): 0.8, (1, 2): 0.2, (2, 3): 1}, abs=0.02
    )


def test_sample_documents_mix_is_within_tolerance_of_source_targets(spark, sample_dir):
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text, *_ in read_rows(sample_dir, "documents")
    }
    allocation = collect_rows(queries.mix_sources(spark, sample_dir))
    assert dict(row[:2] for row in allocation) == word_counts
    sources = sorted(group_rows(allocation, lambda row: row[5]).items())
    weights = [index % 3 + 1 for index in range(len(sources))]
    for weight, (_, rows) in zip(weights, sources):
        _, n_words, _, target_words, sampled_words, *_ = zip(*rows)
        assert target_words[0] == pytest.approx(
            sum(word_counts.values()) * weight / sum(weights)
        )
        assert abs(sum(sampled_words) - target_words[0]) <= max(n_words) / 2
