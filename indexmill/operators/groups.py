"""Per-group operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    min_by,
    rand,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from indexmill.runtime import checkpoint

_MAX_SALTS = 16384
# Keys are broadcast as 8-byte hashes, so this many take 16 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Approximate row count at which a key is hot. Any key outside the top thousand holds at most 0.1% of rows.
_HOT_ROWS = 5000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01


def first_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], **aggs: str
) -> DataFrame:
    """Return the first row by ``order_by`` for each ``key``, with the SQL aggregates ``aggs`` over the group.

    Uses an aggregate rather than a window, so every task reduces its part of a group to one row
    before the shuffle. Rows that tie on ``order_by`` must be exact duplicates.
    """
    value_cols = [name for name in rows.columns if name not in key and name not in aggs]
    agg_cols = [F.expr(expr).alias(name) for name, expr in aggs.items()]
    if len(order_by) == 1:
        # Aggregating each column separately lets Spark prune unused columns and hash-aggregate numeric ones.
        return rows.groupBy(*key).agg(
            *[min_by(name, *order_by).alias(name) for name in value_cols], *agg_cols
        )
    grouped = rows.groupBy(*key).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_first"), *agg_cols
    )
    return grouped.select(*key, "_first.*", *aggs)


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered by ``rank_no``.

    Avoids shuffling a whole group to one task. For a small limit, Spark keeps only each task's
    top rows before the shuffle; for a larger one, groups are first ranked within salted buckets.
    """

    def take_top_n(df: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit:d}")

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(rows, *group_by, _salt(spread_by, _salt_count(rows)))
    return take_top_n(rows, *group_by)


def number_rows(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, sorting a large group across many tasks.

    Rows are split into range partitions of similar size. A row's number is its position within
    its group and partition, plus the group's row count in earlier partitions.
    """
    sorted_df = rows.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    sorted_df = checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _place"
        )
    )
    range_key = [*group_by, "_range"]
    range_stats = sorted_df.groupBy(*range_key).agg(
        F.expr("count(*) AS size"), F.expr("max(_place) AS last_place")
    )
    running_count = F.sum("size").over(Window.partitionBy(*group_by).orderBy("_range"))
    offsets = range_stats.select(
        *range_key, (running_count - col("last_place")).alias("_shift")
    )
    return sorted_df.join(offsets, range_key).select(
        *rows.columns, F.expr("_place + _shift").alias(output_col)
    )


def is_sampled() -> Column:
    """Return a predicate that samples rows for ``detect_hot_keys``, for use in an existing full scan."""
    return rand(seed=0) < _SAMPLE_FRACTION


def detect_hot_keys(
    rows: DataFrame, key: Sequence[str], *, drawn: bool = False
) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none.

    Hot keys are estimated from a sample. The estimate only affects partitioning: no row is
    dropped from a result, and a wrong estimate only costs time. Set ``drawn`` if ``rows`` has
    already been sampled with ``is_sampled``.
    """
    key_hash = "xxhash64(" + ", ".join(f"`{name}`" for name in key) + ")"
    sample = rows if drawn else rows.select(*key).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(F.expr(key_hash)).count()
    hot_keys = (
        counts.filter(f"count >= {_HOT_ROWS * _SAMPLE_FRACTION}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return (
        F.expr(f"{key_hash} IN ({', '.join(str(value) for value, _ in hot_keys)})")
        if hot_keys
        else None
    )


def apply_by_key_skew(
    rows: DataFrame,
    key: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute a per-key result, using the skew-resistant ``hot`` for hot keys and the cheaper ``ordinary`` otherwise.

    ``ordinary`` receives its rows partitioned by ``key``, so its aggregates and windows share one shuffle.
    """
    is_hot = detect_hot_keys(rows, key)
    if is_hot is None:
        return ordinary(rows.repartition(*key))
    return ordinary(rows.filter(~is_hot).repartition(*key)).unionByName(
        hot(rows.filter(is_hot))
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, which has few rows per ``key``, spreading each hot key over many tasks.

    A hot key's rows are salted by ``spread_by``, and its ``lookup`` rows are replicated for every
    salt. ``rows`` is read twice, unless ``lookup`` is small enough for Spark to broadcast.
    """
    is_hot = None if _is_broadcastable(lookup) else detect_hot_keys(rows, key)
    if is_hot is None:
        return rows.join(lookup, list(key), "left")
    max_salt = when(is_hot, _salt_count(rows) - 1).otherwise(0)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return (
        with_salt(rows, is_hot, spread_by)
        .join(replicated, [*key, "_salt"], "left")
        .drop("_salt")
    )


def with_salt(rows: DataFrame, is_hot: Column | None, spread_by: str) -> DataFrame:
    """Add a ``_salt`` column: a hash bucket of ``spread_by`` for rows matching ``is_hot``, and 0 otherwise."""
    salt = (
        lit(0)
        if is_hot is None
        else when(is_hot, _salt(spread_by, _salt_count(rows))).otherwise(0)
    )
    return rows.withColumn("_salt", salt)


def filter_by_key_hash(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key hash matches one of ``keys``, or drop them with "left_anti", without a shuffle.

    The hashes are broadcast, so the caller must ensure there are at most ``MAX_BROADCAST_KEYS``.
    """
    key_hash = xxhash64(*[f"`{name}`" for name in keys.columns])
    return rows.join(
        broadcast(keys.select(key_hash.alias("_digest"))),
        key_hash == col("_digest"),
        how,
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salt_count(rows: DataFrame) -> int:
    """Return the number of salts: several per shuffle partition, so that hashing spreads them evenly."""
    return min(
        16 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )


def _salt(column: str, num_salts: int) -> Column:
    return F.expr(f"pmod(xxhash64(`{column}`), {num_salts})")
