"""Jobs that apply each operator to a full corpus table, callable as ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from indexmill.llm.embedding_duplicates import embedding_components
from indexmill.llm.fingerprints import Fingerprinter
from indexmill.llm.main_text import main_text
from indexmill.llm.mixing import SourceMix, assign_round_robin_weights
from indexmill.llm.near_duplicates import find_duplicate_clusters
from indexmill.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from indexmill.llm.sentence_pieces import encode_documents
from indexmill.llm.sharding import build_slot_table, write_shards
from indexmill.llm.tables import read_corpus, tokenizer_file
from indexmill.llm.token_counts import token_count
from indexmill.llm.token_files import read_token_files, write_token_files
from indexmill.runtime import OutputFolders
from indexmill.sources.tables import repartition_documents

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)

_N_BYTES = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 75% of the labels.

    Returns per document: doc_id, held_out (excluded from training), score from 0 to 1, and predicted (1: keep).
    """
    documents = read_corpus(spark, tables_dir, "documents")
    model = fit_quality_model(
        documents, read_corpus(spark, tables_dir, "labels").filter(~is_held_out())
    )
    scores = _read_texts(spark, tables_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def count_tokens(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Count tokens and flag documents that exceed the context window.

    Returns per document: doc_id, n_bytes, n_tokens and over_limit.
    """
    n_tokens = token_count("text", tokenizer_file(PIECE_MODEL, tokenizer_dir))
    counts = _read_texts(spark, tables_dir).select(
        "doc_id", expr(_N_BYTES), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > context_tokens)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a weighted Jaccard similarity of at least 0.8.

    Returns per document: doc_id, class_id (the cluster's smallest doc_id) and kept.
    """
    return find_duplicate_clusters(read_corpus(spark, tables_dir, "documents"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 64-byte fingerprints for estimating how much documents change between crawls.

    Returns per document: doc_id and fingerprint, for use with ``Fingerprinter.likeness``.
    """
    return read_corpus(spark, tables_dir, "documents").select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )


def shard_documents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    n_shards: int = 128,
) -> DataFrame:
    """Write the documents to ``n_shards`` balanced shards and read back their shard assignments.

    Returns per document: doc_id, shard, slot and n_bytes (text size).
    """
    slot_table = build_slot_table(
        f"shard-{shard_idx:05d}" for shard_idx in range(n_shards)
    )
    path = f"{OutputFolders.under(spark, output_dir).exports}/shards"
    written = write_shards(
        read_corpus(spark, tables_dir, "documents"), path, slot_table
    )
    return written.selectExpr("doc_id", "shard", "slot", _N_BYTES)


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text from raw HTML pages.

    Returns per page: page_id, url, text (empty if there is no article) and n_chars.
    """
    pages = repartition_documents(
        read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html")
    )
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def encode_sentence_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check whether the round trip is lossless.

    Returns per document: doc_id, token_ids, n_tokens and round_trips.
    """
    return encode_documents(
        _read_texts(spark, tables_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the allocation for a corpus-sized mix, with source weights 1, 2, 3 assigned round-robin.

    Returns per document: doc_id, size, source_size, target, taken (all in words), source and copies.
    """
    documents = read_corpus(spark, tables_dir, "documents")
    return SourceMix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    ).allocation()


def export_token_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as entropy-coded token files and read them back for verification.

    Returns per document: doc_id, start, n_tokens (including the EOS token) and ids_crc32.
    """
    path = f"{OutputFolders.under(spark, output_dir).exports}/tokens"
    documents = read_corpus(spark, tables_dir, "documents")
    write_token_files(
        documents, path, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def find_embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster vectors with the same label and a cosine similarity of at least 0.98.

    Returns per vector: vec_id, n_links, component_id (the cluster's smallest vec_id) and kept.
    """
    return embedding_components(read_corpus(spark, tables_dir, "embeddings"))


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_documents(
        read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    )


JOBS = (
    extract_main_text,
    score_quality,
    find_near_duplicates,
    find_embedding_duplicates,
    fingerprint_documents,
    mix_sources,
    count_tokens,
    encode_sentence_pieces,
    shard_documents,
    export_token_files,
)
