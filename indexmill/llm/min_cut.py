"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge
    from the node to the sink. An edge (u, v, capacity) costs its capacity if the cut separates u and v.

    Each node pushes its supply along shortest augmenting paths. When a search finds no path to the
    sink, every node it visited is permanently assigned to the source side and skipped from then on.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    is_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            path = _find_augmenting_path(start, supply, residual, is_source_side)
            if path:
                flow = min(
                    supply[start],
                    -supply[path[-1]],
                    *(residual[u][v] for u, v in pairwise(path)),
                )
                supply[start] -= flow
                supply[path[-1]] += flow
                for u, v in pairwise(path):
                    residual[u][v] -= flow
                    residual[v][u] += flow
    return is_source_side


def _find_augmenting_path(
    start: int, supply: list[int], residual: list[dict], is_source_side: list[bool]
) -> list[int]:
    """Find the shortest path to a node with remaining sink capacity, using breadth-first search.

    If there is none, mark every visited node in ``is_source_side`` and return an empty list.
    """
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if supply[node] < 0:
            path = [node]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            return path[::-1]
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    for node in queue:
        is_source_side[node] = True
    return []
