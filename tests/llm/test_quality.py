"""Test statistics against hand-computed values, trees against naive traversal, and the classifier on held-out labels."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from indexmill.llm import queries
from indexmill.llm.boosting import Forest, fit_forest
from indexmill.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
)
from indexmill.llm.text_statistics import statistics_matrix, text_statistics
from indexmill.runtime import create_small_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.support import assert_rows, read_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_short_text_statistics_match_expected_values():
    actual = {
        name: values[1]
        for name, values in text_statistics(
            pa.array(["x", "Go on\nGo on\n\n12 ##.", ""])
        ).items()
    }
    expected = {
        "words": 6,
        "upper_case_share": 2 / 19,
        "digit_share": 2 / 19,
        "symbol_share": 2 / 19,
        "mean_word_length": 13 / 6,
        "repeated_word_share": 2 / 6,
        "top_repeat_share": 1 / 6,
        "repeated_pair_share": 1 / 5,
        "lines_per_word": 3 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    unbatched = np.vstack(
        [statistics_matrix(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert np.isfinite(unbatched).all() and not unbatched[0].any()
    assert np.array_equal(statistics_matrix(texts), unbatched)


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(float)
    forest = Forest.from_json(fit_forest(features[:2500], labels[:2500]).to_json())
    assert ((forest.probability(features[2500:]) > 0.5) == labels[2500:]).mean() > 0.97

    def predict_by_traversal(row):
        margin = forest.base
        for feature, threshold, leaves in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin = margin + leaves[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probability(features[:20]) == pytest.approx(
        [predict_by_traversal(row) for row in features[:20]]
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels_by_id = {
        doc_id: label for doc_id, label, _ in read_rows(sample_dir, "labels")
    }
    scored_rows = collect_rows(queries.score_quality(spark, sample_dir))
    assert len(scored_rows) == len(read_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
        assert predicted == (score >= 0.7)
    for label in (0, 1):
        label_matches = [
            row[3] == label
            for row in scored_rows
            if row[1] and labels_by_id.get(row[0]) == label
        ]
        assert len(label_matches) > 5 and np.mean(label_matches) >= 0.9


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(1)
    prose_rows = [(n, generate_prose(rng, 80)) for n in range(60)] + [
        (None, generate_prose(rng, 100_000))
    ]
    spam_rows = [(100 + n, "BUY!! $$$ " * (n + 1)) for n in range(60)]
    corpus_df = documents(
        spark, [*prose_rows, *spam_rows, prose_rows[0], (None, spam_rows[0][1])]
    )
    labels = [
        (doc_id, int(row in prose_rows))
        for row in prose_rows + spam_rows
        for doc_id in row[:1]
    ]
    labels += [(0, 1), (1, 0), (2, None), (3, 7), (999, 0)]
    model = fit_quality_model(
        corpus_df,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        max_training_rows=100,
    )
    assert_rows(
        filter_by_quality_score(corpus_df, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in [*prose_rows, prose_rows[0]]],
    )
    scores = [
        row[0]
        for row in collect_rows(
            documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
                quality_score("text", model)
            )
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_model_without_training_data_accepts_all_documents(spark):
    model = fit_quality_model(
        documents(spark, []), create_small_dataframe(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert filter_by_quality_score(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)
    assert filter_by_quality_score(documents(spark, []), model).count() == 0
