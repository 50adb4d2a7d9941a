"""Helpers for building small test corpora. All texts, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from indexmill.llm.tables import tokenizer_file
from indexmill.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a" * 700,
    " " * 333 + "x" + "\n" * 40,
    "ab" * 400,
    "▁a▁▁ b",
    "<s>x</s> <unk><|endoftext|> a<|endoftext|>b",
    "日本語のテキスト\U00020000\U0001f600\x00\r\n;\r",
    "it's Don'T 'll é  ΑΣ. x\x1c y\x85 z ﬁ １２34567",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row size bands digest tokens component score slot shard copies draw rank node goes part".split()

_SYLLABLES = "an ber ci do en fa gue hi is jo ka lé mo nu or pa ri st te ü".split()


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return create_small_dataframe(spark, rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return tokenizer_file(name)
