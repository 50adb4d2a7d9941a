"""Test fingerprints against exact Jaccard similarity and a Python reference implementation using the same hashes."""

from __future__ import annotations

import runpy
import struct
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from indexmill.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.brute_force import count_shingles, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_rows


@pytest.mark.parametrize(("bits", "n_words"), [(1, 400), (4, 12), (4, 400)])
def test_jaccard_estimate_is_unbiased_with_few_bits_or_empty_bins(spark, bits, n_words):
    rng = Random(n_words)
    fingerprinter = Fingerprinter(bits=bits)
    word_lists = [generate_prose(rng, n_words * 5 // 4).split() for _ in range(150)]
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[-n_words:])) for words in word_lists
    ]
    shingle_sets = [[set(count_shingles(text)) for text in pair] for pair in pairs]
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    estimates = np.ravel(
        collect_rows(
            documents(spark, pairs, "one string, other string").select(similarity)
        )
    )
    errors = estimates - [
        len(left & right) / len(left | right) for left, right in shingle_sets
    ]
    assert abs(errors.mean()) < 0.025 and errors.std() < 0.17


def test_filled_bins_store_low_bits_of_min_hash_and_empty_bins_are_densified(spark):
    def compute_signed_hash(shingle):
        state = xxhash.xxh64_intdigest(bytes(4), seed=42)
        for word in shingle.split():
            state = xxhash.xxh64_intdigest(word.encode(), seed=state)
        return state - (state >> 63 << 64)

    text = generate_prose(Random(1), 60)
    hashes = sorted(map(compute_signed_hash, count_shingles(text)), reverse=True)
    filled_bins = {(value >> 58) + 32: value >> 1 for value in hashes}
    ((fingerprint_hex,),) = collect_rows(
        spark.range(1).select(
            as_hex(Fingerprinter(bins=64, bits=16).fingerprint(lit(text)))
        )
    )
    assert len(filled_bins) < len(fingerprint_hex) / 4 == 64
    for bin_index in range(64):
        seeds = [
            xxhash.xxh64_intdigest(struct.pack("<q", value), seed=42)
            for value in filled_bins.values()
        ]
        densified_hashes = [
            xxhash.xxh64_intdigest(struct.pack("<i", bin_index), seed=seed)
            for seed in seeds
        ]
        candidates = (
            [filled_bins[bin_index]] if bin_index in filled_bins else densified_hashes
        )
        assert int(fingerprint_hex[4 * bin_index : 4 * bin_index + 4], 16) in [
            value & 0xFFFF for value in candidates
        ]


def test_fingerprints_edge_case_texts_without_python_udfs(spark, capsys):
    long_text = generate_prose(Random(2), 50_000)
    fingerprinter = Fingerprinter()
    docs_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, long_text, long_text.replace(" ", "\n ")])
    ).repartition(1)
    docs_df = docs_df.withColumn("print", fingerprinter.fingerprint("text"))
    result_df = docs_df.select(
        as_hex("print"), fingerprinter.likeness("print", "print")
    )
    fingerprints, similarities = zip(*collect_rows(result_df))
    tokenized_texts = [
        tuple(split_words(text)) for text in [*EDGE_CASE_TEXTS, long_text, long_text]
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        tokenized_texts.index(words) for words in tokenized_texts
    ]
    assert set(map(len, fingerprints)) == {128} and set(similarities) == {1.0}
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert documents(spark, []).select(fingerprinter.fingerprint("text")).isEmpty()


def test_cli_saves_one_fingerprint_per_document(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "a b"), (2, "A  b"), (3, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(
        "sys.argv",
        ["", "fingerprint_documents", str(tmp_path), "--save", f"{tmp_path}/prints"],
    )
    monkeypatch.setattr("indexmill.cli._start_logging", lambda log_file: None)
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("indexmill.llm")
    fingerprints = dict(collect_rows(spark.read.parquet(f"{tmp_path}/prints")))
    assert (
        fingerprints[1] == fingerprints[2] != fingerprints[3]
        and len(fingerprints[3]) == 8
    )
