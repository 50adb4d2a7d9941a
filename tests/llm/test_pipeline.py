"""Test the corpus pipeline stage by stage, and end to end on edge-case and empty inputs."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from indexmill.llm.queries import PIECE_MODEL
from indexmill.llm.tables import SCHEMAS, read_corpus
from indexmill.runtime import create_small_dataframe, stage
from tests.llm.brute_force import find_near_duplicate_clusters, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_tokenizer_path
from tests.support import read_rows, collect_rows


@pytest.fixture(autouse=True)
def with_a_tokenizer():
    get_tokenizer_path(PIECE_MODEL)


def write_corpus(spark, directory, rows):
    documents(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_small_dataframe(spark, [], SCHEMAS["labels"]).write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir, "documents")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, sample_dir))
        stage_outputs.append(collect_rows(docs_df))
    filtered, deduplicated, mixed, encoded = stage_outputs
    assert (
        set(read_rows(sample_dir, "documents"))
        > set(filtered)
        > set(deduplicated)
        > set(mixed)
    )

    retained_ids = {row[0] for row in filtered}
    label_matches = [
        (doc_id in retained_ids) == quality
        for doc_id, quality, _ in read_rows(sample_dir, "labels")
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)
    assert sorted(row[0] for row in deduplicated) == sorted(
        {*find_near_duplicate_clusters(row[:2] for row in filtered).values()}
    )
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows) for rows in (deduplicated, mixed)
    )
    assert (
        words_after == pytest.approx(words_before, rel=0.02)
        and max(Counter(mixed).values()) <= 3
    )
    assert Counter(row[0] for row in encoded) == Counter(
        row[0] for row in mixed
    ) and all(row[3] for row in encoded)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "y", None, None, None)]
    copies_by_id = Counter(
        row[0]
        for row in collect_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
        )
    )
    assert (
        copies_by_id
        and set(copies_by_id) <= {None, *range(3, len(EDGE_CASE_TEXTS))}
        and max(copies_by_id.values()) <= 3
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
        and result_df.isEmpty()
    )
