"""Test chunked token counts against whole-text counts from the tokenizer libraries."""

from __future__ import annotations

from pathlib import Path
from random import Random
from unittest import mock

import pytest
import sentencepiece

from indexmill.llm import queries
from indexmill.llm.token_counts import (
    JsonTokenizer,
    PieceTokenizer,
    count_tokens_in_chunks,
    token_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import assert_rows, read_rows

TOKENIZER_CLASSES = {
    "piece_bpe_32k.model": PieceTokenizer,
    "byte_bpe_50k.json": JsonTokenizer,
    "word_bpe_49k.json": JsonTokenizer,
}


@pytest.fixture(scope="module", params=TOKENIZER_CLASSES)
def model(request):
    return TOKENIZER_CLASSES[request.param](
        Path(get_tokenizer_path(request.param)).read_bytes()
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(7, 1), (50, 40), (301, 64)]
)
def test_chunked_count_matches_whole_text_count(model, chunk_chars, overlap_chars):
    rng = Random(chunk_chars)
    for _ in range(12):
        text = "".join(
            rng.choices([*EDGE_CASE_TEXTS[1:], generate_prose(rng, 40)], k=9)
        )
        assert count_tokens_in_chunks(
            model, text, chunk_chars, overlap_chars
        ) == model.count(text)


def test_widens_overlaps_only_as_needed(model):
    rng = Random(1)
    text = f"{generate_prose(rng, 3000)} {'a' * 1500} {generate_prose(rng, 3000)}"
    with mock.patch.object(model, "chunk", wraps=model.chunk) as chunk_spy:
        assert count_tokens_in_chunks(model, text, 500, 100) == model.count(text)
    assert (
        1500
        < max(call.args[2] - call.args[1] for call in chunk_spy.call_args_list)
        < len(text) / 4
    )


def test_counts_tokens_in_edge_case_duplicate_and_long_texts(spark):
    tokenizer_path = get_tokenizer_path(queries.PIECE_MODEL)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, generate_prose(Random(2), 40_000)),
    ]
    reference = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
    expected = [(doc_id, len(reference.encode(text or ""))) for doc_id, text in rows]
    assert_rows(
        documents(spark, rows).select("doc_id", token_count("text", tokenizer_path)),
        expected,
    )
    assert_rows(documents(spark, []).select(token_count("text", tokenizer_path)), [])


def test_counts_tokens_in_sample_documents(spark, sample_dir):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    doc_ids, texts, *_ = zip(*read_rows(sample_dir, "documents"))
    counts = map(len, reference.encode(list(texts)))
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert_rows(queries.count_tokens(spark, sample_dir), expected)
