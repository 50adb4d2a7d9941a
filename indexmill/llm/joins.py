"""Joins and connected components that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, ceil, col, count_if, xxhash64

from indexmill.operators.graph import connected_components
from indexmill.operators.groups import salted_left_join
from indexmill.runtime import write_and_count

# Keeps a broadcast under about 20 MB, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 200_000
# Approximate number of rows from each side in one tile of a skew join.
SLICE_ROWS = 4096


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Eagerly materialize and left-join ``lookup``, which has one row of a few numeric columns per ``key``.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise, the hot keys in
    ``df`` are salted using its ``salt_col`` column.
    """
    return _broadcast_or_salted_join(
        df, *_materialize_and_check_size(lookup), key, salt_col
    )


def join_by_id(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup_table``, with any join type, on a ``key`` that is unique in ``df`` and needs no salt."""
    lookup, is_small = _materialize_and_check_size(lookup)
    return df.join(broadcast(lookup) if is_small else lookup, key, how)


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_cols: tuple[str, str]
) -> DataFrame:
    """Inner-join on ``keys`` that may be heavily skewed on either or both sides.

    Each side's rows for a hot key are split into slices by that side's column in ``salt_cols``, and
    each pair of slices gets its own join key. Both sides are scanned more than once.
    """
    sides = [side.withColumn("_key", xxhash64(*keys)) for side in (left, right)]
    key_hashes = (
        sides[0]
        .selectExpr("_key", "0 AS side")
        .union(sides[1].selectExpr("_key", "1 AS side"))
    )
    n_slices = array(
        [ceil(count_if(col("side") == side) / SLICE_ROWS) for side in (0, 1)]
    )
    hot_keys = _materialize_and_check_size(
        key_hashes.groupBy("_key")
        .agg(n_slices.alias("_slices"))
        .filter("array_max(_slices) > 1")
    )

    def salt_side(this: int, other: int) -> DataFrame:
        df = _broadcast_or_salted_join(
            sides[this], *hot_keys, "_key", salt_cols[this]
        ).filter(f"nvl(_slices[{other}], 1) > 0")
        return df.selectExpr(
            "* EXCEPT (_key, _slices)",
            f"pmod(xxhash64(`{salt_cols[this]}`), nvl(_slices[{this}], 1)) AS _slice_{this}",
            f"explode(sequence(0, nvl(_slices[{other}], 1) - 1)) AS _slice_{other}",
        )

    return (
        salt_side(0, 1)
        .join(salt_side(1, 0), [*keys, "_slice_0", "_slice_1"])
        .drop("_slice_0", "_slice_1")
    )


def min_id_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the two integer columns of ``edges`` with its ``component`` (smallest reachable id)."""
    components = connected_components(
        edges.select([col(column).cast("string") for column in edges.columns])
    )
    components = components.selectExpr(
        "bigint(node) AS node", "bigint(component) AS name"
    )
    min_ids = components.groupBy("name").agg(F.min("node").alias("component"))
    return join_lookup_table(components, min_ids, "name", "node").select(
        "node", "component"
    )


def _broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, is_small: bool, key: str, salt_col: str
) -> DataFrame:
    return (
        df.join(broadcast(lookup), key, "left")
        if is_small
        else salted_left_join(df, lookup, [key], salt_col)
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    df, counts = write_and_count(df, {"rows": "true"})
    return df, counts["rows"] <= MAX_BROADCAST_ROWS
