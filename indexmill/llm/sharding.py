"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard derives a permutation of the slots of a prime-sized lookup table from its name. Shards
then take their next preferred free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016).
Slot counts are balanced to within one round, and adding or removing a shard moves few rows between
the other shards. Assigning a row costs one hash and one lookup in the broadcast table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import cycle, islice
from math import isqrt

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from indexmill.runtime import create_small_dataframe

# Limits the size of the broadcast table. 100 slots per shard keep the imbalance within 1%.
MAX_SLOTS = 1 << 21


def build_slot_table(
    shards: Iterable[str] | Mapping[str, int], n_slots: int = 65_537
) -> list[str]:
    """Build the slot-to-shard lookup table. Pass a mapping to set each shard's weight (slots per round).

    The result does not depend on the order of ``shards``.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(f"n_slots must be a prime of at most {MAX_SLOTS}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > n_slots:
        raise ValueError(
            "There must be a shard, each needs a turn, and all turns must fit into the table"
        )

    preferences = {name: _preferred_slots(name, n_slots) for name in weights}
    shard_by_slot: dict[int, str] = {}
    for name in islice(
        cycle(name for name in sorted(weights) for _ in range(weights[name])), n_slots
    ):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(n_slots)]


def assign_shards(
    df: DataFrame, slot_table: Sequence[str], key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on ``key_cols``, which may contain nulls. Duplicate rows therefore
    share a shard, and adding or removing rows never reassigns the others.
    """
    lookup_df = create_small_dataframe(
        df.sparkSession, enumerate(slot_table), "slot int, shard string"
    )
    hashed_df = df.withColumn(
        "slot", pmod(xxhash64(*key_cols), lit(len(slot_table))).cast("int")
    ).drop("shard")
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    slot_table: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path``, and return the rows read back.

    Spark splits a shard that is too large for one task across several files, even if a single hot
    key causes the skew. Empty shards have no partition directory.
    """
    sharded_df = assign_shards(df, slot_table, key_cols)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _preferred_slots(shard_name: str, n_slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``n_slots`` is prime, so any step size visits every slot once."""
    offset = xxhash.xxh64_intdigest(shard_name.encode(), seed=0) % n_slots
    step = xxhash.xxh64_intdigest(shard_name.encode(), seed=1) % (n_slots - 1) + 1
    return ((offset + rank * step) % n_slots for rank in range(n_slots))
