"""Test the tiled skew join against a nested-loop join."""

from __future__ import annotations

from indexmill.llm.joins import tiled_skew_join
from indexmill.runtime import create_small_dataframe
from tests.support import assert_rows


def test_tiled_join_emits_each_pair_once_with_skew_on_either_side(
    spark, without_broadcasts
):
    row_counts = {
        "both": (40, 30),
        "left": (40, 2),
        "right": (1, 30),
        "neither": (2, 2),
        "alone": (0, 30),
        None: (20, 20),
    }
    left_rows, right_rows = (
        [
            (key, n // 2)
            for key, counts in row_counts.items()
            for n in range(counts[side])
        ]
        for side in (0, 1)
    )
    input_dfs = create_small_dataframe(
        spark, left_rows, "key string, one int"
    ), create_small_dataframe(spark, right_rows, "key string, other int")
    expected = [
        (key, left_value, right_value)
        for key, left_value in left_rows
        for right_key, right_value in right_rows
        if key and key == right_key
    ]
    assert_rows(tiled_skew_join(*input_dfs, ["key"], ("one", "other")), expected)
