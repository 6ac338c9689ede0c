"""Brute-force reference implementations of the operators."""

from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def alignment_distance(a: str, b: str) -> int:
    cost = {(i, 0): i for i in range(len(a) + 1)} | {
        (0, j): j for j in range(len(b) + 1)
    }
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            candidates = [
                cost[i - 1, j] + 1,
                cost[i, j - 1] + 1,
                cost[i - 1, j - 1] + (x != y),
            ]
            if i > 1 and j > 1 and (x, y) == (b[j - 2], a[i - 2]):
                candidates.append(cost[i - 2, j - 2] + 1)
            cost[i, j] = min(candidates)
    return cost[len(a), len(b)]


def merge_overlapping_sets(sets: Iterable[Iterable[Hashable]]) -> set[frozenset]:
    """Merge sets until no two overlap."""
    groups: set[frozenset] = set()
    for members in map(frozenset, sets):
        overlapping = {group for group in groups if group & members}
        groups = (groups - overlapping) | {members.union(*overlapping)}
    return groups


def find_shortest_paths(edges: set[tuple], root: Hashable) -> dict[Hashable, tuple]:
    """Return the BFS depth and smallest parent of every node reachable from ``root``."""
    visited, depth = {root: (0, None)}, 0
    while frontier_edges := sorted(
        (a, b) for a, b in edges if a in visited and b not in visited
    )[::-1]:
        depth += 1
        visited |= {b: (depth, a) for a, b in frontier_edges}
    return visited


def solve_pagerank(
    nodes: list, weights: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving for the random walk's stationary distribution."""
    size = len(nodes)
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((size, size))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores, strict=True))
