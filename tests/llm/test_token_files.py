"""Test lossless round trips through the rANS coder and through written token files."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from indexmill.llm import queries
from indexmill.llm.rans import CorruptBlockError, RansCoder
from indexmill.llm.token_files import read_token_files, write_token_files
from indexmill.llm.token_ids import cached_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import assert_rows, read_rows


def expected_documents(rows, tokenizer_path):
    """Return the doc_id, start offset, length and packed token ids of each row. Rows must already be sorted."""
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    packed_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, packed_ids), initial=0)
    return [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, offsets, packed_ids)
    ]


@pytest.mark.parametrize("length", [1, 511, 512, 513, 40_001, 1_100_000])
def test_blocks_round_trip_compress_near_entropy_and_decode_from_checkpoints(length):
    ids = np.random.default_rng(length).zipf(1.3, length) % 70_000
    counts = np.bincount(ids)
    coder = RansCoder.for_counts(counts)
    block = coder.encode(ids)
    decoder = RansCoder(coder.table)
    for start, end in (
        (0, length),
        (length // 2, length - length // 9),
        (length - 1, length),
        (length, length),
    ):
        assert np.array_equal(decoder.decode(block, start, end), ids[start:end])
    assert len(block) < 1.04 * -np.log2(counts[ids] / length).sum() / 8 + 64


def test_single_repeated_id_encodes_without_payload():
    coder = RansCoder.for_counts(np.array([0, 9]))
    assert (
        coder.decode(block := coder.encode(np.ones(500, int))).tolist() == [1] * 500
        and len(block) < 64
    )


def test_detects_corrupt_blocks():
    ids = np.random.default_rng(1).integers(50, size=700)
    coder = RansCoder.for_counts(np.bincount(ids))
    block = coder.encode(ids)
    # Flip one bit in each of the magic bytes, the length, a checksum, a coder state and the encoded stream.
    bit_flipped_blocks = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in (0, 4, 33, 38, 200)
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-8], b""]:
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        RansCoder.for_counts(np.ones(50, int)).decode(block)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "with a prefix space"]
)
def test_per_word_encoding_matches_reference_tokenizer(name):
    reference = Tokenizer.from_file(
        get_tokenizer_path(name if name.endswith(".json") else "byte_bpe_50k.json")
    )
    if not name.endswith(".json"):
        reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    rng = Random(1)
    fragments = [*"aslvet  '\n\t.1É́  <|", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ]
    texts += [
        f"a{chr(code_point)}{chr(code_point)} {chr(code_point)}Σ"
        for code_point in range(0x600)
    ]
    ids, offsets = cached_tokenizer(reference.to_str().encode()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_edge_case_rows_round_trip_across_blocks_and_partitions(spark, tmp_path):
    rng = Random(2)
    tokenizer_path = get_tokenizer_path(queries.WORD_TOKENIZER)
    rows = [
        (None, "no id"),
        (-(2**62) - 1, "low"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [
        (100 + n, generate_prose(rng, 20_000 if n == 7 else 30)) for n in range(400)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            documents(spark, rng.sample(rows, len(rows))),
            str(tmp_path),
            tokenizer_path,
            2,
            block_bytes=500,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = expected_documents(rows, tokenizer_path)
    assert len(list(Path(tmp_path, "blocks").glob("*.parquet"))) > 1
    assert_rows(read_token_files(spark, str(tmp_path)), expected)
    assert_rows(
        read_token_files(spark, str(tmp_path), (-1, 105)),
        [row for row in expected[1:] if -1 <= row[0] <= 105],
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.WORD_TOKENIZER),
        2,
    )
    assert_rows(read_token_files(spark, str(tmp_path)), [])


def test_exports_sample_documents(spark, sample_dir):
    expected = expected_documents(
        sorted(read_rows(sample_dir, "documents")),
        get_tokenizer_path(queries.WORD_TOKENIZER),
    )
    assert_rows(
        queries.export_token_files(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
