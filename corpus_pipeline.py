"""Corpus preprocessing pipeline: quality filtering, near-deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All stages
except the last return rows of ``docs`` with the schema unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from indexmill.cli import main
from indexmill.llm.mixing import SourceMix, assign_round_robin_weights
from indexmill.llm.near_duplicates import drop_near_duplicates
from indexmill.llm.quality import (
    fit_quality_model,
    is_held_out,
    filter_by_quality_score,
)
from indexmill.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from indexmill.llm.sentence_pieces import encode_documents
from indexmill.llm.tables import read_corpus, tokenizer_file
from indexmill.runtime import stage
from indexmill.sources.tables import repartition_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``. Keep all rows if there are no labels."""
    train_labels_df = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality_score(
        docs,
        fit_quality_model(read_corpus(spark, sf_dir, "documents"), train_labels_df),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest doc_id. Rows with a null doc_id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, using each row at most three times. Documents with no words are dropped."""
    return SourceMix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, n_tokens and round_trips. Null text yields no tokens."""
    return encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = repartition_documents(read_corpus(spark, sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
