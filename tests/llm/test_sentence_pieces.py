"""Test that the transducer encodes and decodes exactly like the SentencePiece library."""

from __future__ import annotations

import struct
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from indexmill.llm import queries
from indexmill.llm.sentence_pieces import decode_ids, encode_documents
from indexmill.llm.transducer import PieceTransducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import assert_rows, read_rows


def encode_protobuf_field(field_number, message):
    """Encode a nested protobuf message. When appended to a model file, its settings override the existing ones."""
    length_bytes = [len(message) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_bytes, len(message) >> 21]) + message


def nfkc_normalizer_spec():
    return sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()


def without_extreme_scores(model_path):
    """Return the model with its -1e9 whitespace-run scores replaced, as they lose precision in the library's float32 sums."""
    return (
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<Bf", 0x15, -1e9), struct.pack("<Bf", 0x15, -40_000))
    )


VARIANTS = {
    "as published": lambda: b"",
    "read as unigram": lambda: encode_protobuf_field(2, b"\x18\x01"),
    "without prefix": lambda: encode_protobuf_field(3, b"\x18\x00"),
    "with rewrites and squeezed spaces": lambda: encode_protobuf_field(
        3, nfkc_normalizer_spec() + b"\x18\x01\x20\x01\x28\x01"
    ),
}


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.mark.parametrize("variant", VARIANTS)
def test_shortest_path_encoding_matches_sentencepiece(model_path, variant, monkeypatch):
    monkeypatch.setattr("indexmill.llm.transducer._CACHED_UNITS", 50)
    model_bytes = Path(model_path).read_bytes() + VARIANTS[variant]()
    rng = Random(1)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    transducer = PieceTransducer(model_bytes)
    if variant == "read as unigram":
        # The library sums in single precision, which is exact for these scores on short texts only.
        batches = [[generate_prose(rng, 2).replace("ü", "u") for _ in range(300)]]
    else:
        random_texts = [
            "".join(rng.choices("aaeinst  .=-\r\né", k=60)) for _ in range(300)
        ]
        batches = [EDGE_CASE_TEXTS[1:], [generate_prose(rng, 500)], random_texts, [""]]
    for texts in batches:
        ids, offsets = transducer.encode(pa.array(texts))
        expected = reference.encode(texts)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
        assert transducer.decode(ids, offsets) == [
            reference.decode(encoding) for encoding in expected
        ]


@pytest.mark.parametrize("variant", VARIANTS)
def test_user_defined_piece_encoding_matches_sentencepiece(model_path, variant):
    # Synthetic pieces that overlap, are prefixes of one another, contain spaces, or would be changed by normalization.
    user_pieces = ["<turn>", "<turn>!", "rn>the", "▁<b>▁", "ﬁn", "①", "qqq"]
    piece_fields = b"".join(
        encode_protobuf_field(1, encode_protobuf_field(1, piece.encode()) + b"\x18\x04")
        for piece in user_pieces
    )
    model_bytes = (
        without_extreme_scores(model_path) + piece_fields + VARIANTS[variant]()
    )
    rng = Random(3)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    transducer = PieceTransducer(model_bytes)
    fragments = [*user_pieces, " <b> ", " ", "the", " house", "<", "!", "ﬁ"]
    texts = ["".join(rng.sample(fragments, 5)) for _ in range(400)]
    ids, offsets = transducer.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert set(ids.tolist()) >= set(reference.piece_to_id(user_pieces))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert transducer.decode(ids, offsets) == [
        reference.decode(encoding) for encoding in expected
    ]


@pytest.mark.parametrize("variant", VARIANTS)
def test_leading_space_decoding_matches_sentencepiece(model_path, variant):
    model_bytes = Path(model_path).read_bytes() + VARIANTS[variant]()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    sequences = np.array(
        list(product(reference.piece_to_id(["<s>", "▁", "▁▁", "▁a", "b"]), repeat=3))
    )
    decoded = PieceTransducer(model_bytes).decode(
        sequences.ravel(), 3 * np.arange(len(sequences) + 1)
    )
    assert decoded == reference.decode(sequences.tolist())


def test_rejects_unsupported_model_type(model_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceTransducer(
            Path(model_path).read_bytes() + encode_protobuf_field(2, b"\x18\x04")
        )


def test_edge_case_duplicate_and_long_texts_round_trip(spark, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "a" * 30_000 + generate_prose(Random(2), 5000)),
    ]
    encoded_df = encode_documents(documents(spark, rows), model_path)
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_rows(
        encoded_df.withColumn("text", decode_ids("token_ids", model_path)),
        [
            (doc_id, ids, len(ids), "▁" not in text, reference.decode(ids))
            for doc_id, ids, text in expected
        ],
    )
    assert_rows(encode_documents(documents(spark, []), model_path), [])


def test_decodes_null_special_and_out_of_range_ids(spark, model_path):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 264, 2], "a"),
        ([264, None, 99_999], "a ⁇  ⁇ "),
        ([258], "�"),
    ]
    cases_df = documents(spark, cases, "ids array<bigint>, expected string")
    assert_rows(cases_df.select("ids", decode_ids("ids", model_path)), cases)


def test_encodes_sample_documents(spark, sample_dir, model_path):
    doc_ids, texts, *_ = zip(*read_rows(sample_dir, "documents"))
    encodings = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        list(texts)
    )
    expected = [
        (doc_id, ids, len(ids), True) for doc_id, ids in zip(doc_ids, encodings)
    ]
    assert_rows(queries.encode_sentence_pieces(spark, sample_dir), expected)
