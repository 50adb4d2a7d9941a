"""Test the balance and stability of the slot lookup table, and the write/read round trip of shards."""

from __future__ import annotations

from collections import Counter

import pytest

from indexmill.llm import queries
from indexmill.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, read_rows, collect_rows

NAMES = [f"s{index}" for index in range(20)]


def test_assigns_slots_round_robin_in_preference_order(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        "indexmill.llm.sharding._preferred_slots",
        lambda name, _: iter(preferences[name]),
    )
    assert "".join(build_slot_table("cab", 7)) == "babacca"


def test_slot_counts_are_balanced_or_proportional_to_weights():
    assert set(Counter(build_slot_table(NAMES, 2003)).values()) == {100, 101}
    assert Counter(build_slot_table({"large": 3, "small": 1}, 2003)) == {
        "large": 1503,
        "small": 500,
    }


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    reassigned = [
        old
        for old, new in zip(build_slot_table(NAMES), build_slot_table(NAMES[1:]))
        if old not in (new, NAMES[0])
    ]
    assert len(reassigned) < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [(NAMES, 2001), (NAMES, 19), ([], 7), ({"a": 0}, 7), ("a", 2**31 - 1)],
)
def test_rejects_invalid_slot_table_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, n_slots)


@pytest.mark.parametrize(
    "rows", [[*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "a"), (None, "b")], []]
)
def test_writes_each_row_to_shard_for_its_key(spark, tmp_path, rows):
    slot_table = build_slot_table(NAMES[:3], 101)
    written_df = write_shards(
        documents(spark, rows), str(tmp_path / "shards"), slot_table
    )
    assert_rows(
        written_df, collect_rows(assign_shards(documents(spark, rows), slot_table))
    )
    assert_rows(written_df.select("doc_id", "text"), rows)
    assignments = set(collect_rows(written_df.select("doc_id", "slot", "shard")))
    assert len(assignments) == len(dict(rows)) and all(
        slot_table[slot] == shard for _, slot, shard in assignments
    )


def test_distributes_sample_documents_evenly(spark, sample_dir):
    sharded_df = queries.shard_documents(spark, sample_dir, n_shards=4)
    expected = [
        (doc_id, len(text.encode()))
        for doc_id, text, *_ in read_rows(sample_dir, "documents")
    ]
    assert_rows(sharded_df.select("doc_id", "n_bytes"), expected)
    assert all(
        0.2 < n_rows / len(expected) < 0.3
        for _, n_rows in collect_rows(sharded_df.groupBy("shard").count())
    )
