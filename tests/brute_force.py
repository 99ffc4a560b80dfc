"""Brute-force reference implementations for verifying distributed algorithms on small graphs."""

import itertools
import math
from collections.abc import Iterable

import numpy as np


def compute_shortest_paths(edges: dict[tuple, int]) -> dict[tuple, tuple[int, int]]:
    """Return the minimum (cost, hops) for each connected pair of distinct nodes.

    Uses Floyd-Warshall, breaking cost ties by hop count.
    """
    shortest = {edge: (cost, 1) for edge, cost in edges.items()}
    nodes = set(itertools.chain(*edges))
    for via, source, target in itertools.product(nodes, repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            (in_cost, in_hops), (out_cost, out_hops) = (
                shortest[source, via],
                shortest[via, target],
            )
            current = shortest.get((source, target), (math.inf, 0))
            shortest[source, target] = min(
                current, (in_cost + out_cost, in_hops + out_hops)
            )
    return shortest


def compute_stationary_distribution(
    nodes: Iterable, weights: dict[tuple, int], damping: float = 0.85
) -> dict:
    """Solve the linear system for a damped random walk's stationary distribution (PageRank)."""
    node_index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, ranks, strict=True))
