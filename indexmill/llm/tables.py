"""Read corpus tables and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from indexmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The stored schema may have wider types and extra columns."""
    return spark.read.parquet(table_path(tables_dir, table_name))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file; executors receive its bytes by broadcast.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
