"""Connected components by iterative graph contraction.

In each pass, every task contracts its partition's edges into local components, each labelled with
one of its nodes. A node that appears in several components links their labels, and those links
form the next, smaller graph. Labels are chosen in a new pseudo-random order each pass, so even a
long chain shrinks by a constant factor. A node is emitted at most once per chunk of edges, so a
high-degree node does not send all of its edges to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from indexmill.runtime import write_and_count

_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges``, which has two string columns.

    Each component is labelled with an arbitrary one of its nodes.
    """
    levels = []
    for pass_no in count():
        # Sort so that a retried task splits its edges into the same chunks.
        edges = edges.sortWithinPartitions(edges.columns)
        labels = edges.mapInArrow(
            partial(_local_components, pass_no),
            "node string, name string, priority bigint",
        )
        by_priority = "OVER (PARTITION BY node ORDER BY priority, name)"
        labels = labels.selectExpr(
            "node",
            "name",
            f"first(name) {by_priority} AS component",
            f"row_number() {by_priority} = 1 AS is_best",
        )
        labels, counts = write_and_count(labels, {"ties": "name != component"})
        levels.append(labels.where("is_best").select("node", "component"))
        if not counts["ties"]:
            break
        # Coalesce, since a pass contracts little when the few remaining edges are spread over many partitions.
        num_partitions = ceil(counts["ties"] / _EDGES_PER_TASK)
        edges = (
            labels.where("name != component")
            .select("name", "component")
            .distinct()
            .coalesce(num_partitions)
        )

    resolved = levels.pop()
    for level in reversed(levels):
        joined = level.join(resolved.toDF("component", "merged"), "component", "left")
        resolved = joined.selectExpr("node", "coalesce(merged, component) AS component")
    return resolved


def _local_components(
    pass_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch.column(side) for side in (0, 1) for batch in chunk]
        ).dictionary_encode()
        hashes = pd.util.hash_array(
            endpoints.dictionary.to_numpy(zero_copy_only=False),
            hash_key=f"{pass_no:016d}",
        )
        priority = hashes.view(np.int64)
        order = np.argsort(priority)
        nodes = endpoints.dictionary.take(order)
        src, dst = np.argsort(order)[endpoints.indices.to_numpy()].reshape(
            2, len(endpoints) // 2
        )
        roots = label_components(len(nodes), src, dst)
        columns = [nodes, nodes.take(roots), pa.array(priority[order][roots])]
        yield pa.RecordBatch.from_arrays(columns, ["node", "name", "priority"])


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in 0..num_nodes-1 with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
