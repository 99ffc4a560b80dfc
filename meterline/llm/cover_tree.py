"""Cover trees over unit vectors and dual-tree traversal, run per task by `embedding_dedup`.

Levels are nested, since a node shares its centre with its first child, and the radius halves at
each level (Beygelzimer, Kakade and Langford, 2006). Distances are Euclidean:
`sqrt(2 - 2 * cosine)`.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterline.llm.arrays import find_run_offsets, union_components

# Margin added to distance bounds; far larger than any floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6

# Chosen so that the level below the root separates orthogonal vectors.
_ROOT_RADIUS = 2 * math.sqrt(2)
_LEAF_POINTS = 32
_TRIAL_CENTRES = 256
_PAIRS_PER_STEP = 2**19


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """Array-backed cover tree in which node `i` covers `points[first[i]:end[i]]`.

    A node's centre is its first point, and `radius` is the distance to its furthest point. Node 0
    is the root, and the children of node `i` are `range(child[i], child[i + 1])`. Every point is
    a leaf.
    """

    points: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's direct children."""
        return np.arange(self.child[node], self.child[node + 1])


def assign_cover_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`. Centres are more than `radius` apart."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(assignments < 0)):
        candidates = uncovered[:_TRIAL_CENTRES]
        centres = candidates[
            ~np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1).any(
                axis=0
            )
        ]
        cosines = points[uncovered] @ points[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[uncovered[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
        assignments[centres] = centres
    return assignments


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a tree top-down from one or more unit vectors. Return it with its point permutation."""
    order = np.arange(len(points))
    nodes = [(0, len(points))]
    radii = []
    child_offsets = []
    for start, end in nodes:
        child_offsets.append(len(nodes))
        if end - start == 1:
            radii.append(0.0)
            continue
        node_points = points[order[start:end]]
        radii.append(
            distance((node_points @ node_points[0]).min()) + DISTANCE_TOLERANCE
        )
        bounds = np.arange(len(node_points) + 1)
        if len(node_points) > _LEAF_POINTS and radii[-1] > 8 * DISTANCE_TOLERANCE:
            # Skip levels at which the node would be its own only child.
            level = math.ceil(
                math.log2(_ROOT_RADIUS / (radii[-1] - 2 * DISTANCE_TOLERANCE))
            )
            assignments = assign_cover_centres(node_points, _ROOT_RADIUS / 2**level)
            centres_first = np.lexsort(
                (assignments != np.arange(len(node_points)), assignments)
            )
            order[start:end] = order[start:end][centres_first]
            bounds = find_run_offsets(assignments[centres_first])
        nodes += zip((start + bounds[:-1]).tolist(), (start + bounds[1:]).tolist())
    start, end = np.array(nodes).T
    child_offsets.append(len(nodes))
    return (
        CoverTree(points[order], start, end, np.array(radii), np.array(child_offsets)),
        order,
    )


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fully linked node pairs, covering each point pair that meets `threshold` exactly once.

    A node pair is pruned if its bounding balls are too far apart for any link, and accepted if
    even its furthest points link. Otherwise the node with the larger radius is expanded.
    """
    max_distance = float(distance(threshold))
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) * len(right_nodes) > _PAIRS_PER_STEP and len(left_nodes) > 1:
            stack += [(half, right_nodes) for half in np.array_split(left_nodes, 2)]
            continue
        cosines = (
            left.points[left.first[left_nodes]]
            @ right.points[right.first[right_nodes]].T
        )
        search_radius = (
            max_distance
            + DISTANCE_TOLERANCE
            + left.radius[left_nodes, None]
            + right.radius[right_nodes].max()
        )
        candidates = np.flatnonzero(cosines >= 1 - search_radius**2 / 2)
        row, column = np.divmod(candidates, len(right_nodes))
        left_nodes, right_nodes, cosines = (
            left_nodes[row],
            right_nodes[column],
            cosines.take(candidates),
        )

        radius_sum = left.radius[left_nodes] + right.radius[right_nodes]
        centre_distance = distance(cosines)
        fully_linked = np.where(
            radius_sum == 0,
            cosines >= threshold,
            centre_distance + radius_sum <= max_distance,
        )
        if fully_linked.any():
            yield left_nodes[fully_linked], right_nodes[fully_linked]
        undecided = (
            ~fully_linked
            & (radius_sum > 0)
            & (centre_distance - radius_sum <= max_distance)
        )
        left_nodes, right_nodes = left_nodes[undecided], right_nodes[undecided]
        expand_left = left.radius[left_nodes] >= right.radius[right_nodes]
        stack += _expand_children(
            left, left_nodes[expand_left], right_nodes[expand_left]
        )
        stack += [
            pair[::-1]
            for pair in _expand_children(
                right, right_nodes[~expand_left], left_nodes[~expand_left]
            )
        ]


def _expand_children(
    tree: CoverTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> list[tuple]:
    """Group pairs by node and return a `(children, paired nodes)` tuple for each group."""
    order = np.argsort(nodes)
    runs = np.split(order, find_run_offsets(nodes[order])[1:])[:-1]
    return [(tree.children(nodes[run[0]]), paired_nodes[run]) for run in runs]


def count_links_and_find_roots(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cross-tree link count and component root (lowest connected index).

    Left points come before right points. Node pairs are never expanded into point pairs, so the
    cost of a tight cluster is linear in its size.
    """
    n_points = len(left.points) + len(right.points)
    link_deltas, chain_deltas = np.zeros((2, n_points + 1), np.int64)
    roots = np.arange(n_points)
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, threshold):
        left_ranges = left.first[left_nodes], left.end[left_nodes]
        right_ranges = right.first[right_nodes] + len(left.points), right.end[
            right_nodes
        ] + len(left.points)
        for (start, end), (other_start, other_end) in (
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ):
            np.add.at(link_deltas, start, other_end - other_start)
            np.add.at(link_deltas, end, other_start - other_end)
            np.add.at(chain_deltas, start, 1)
            np.add.at(chain_deltas, end - 1, -1)
        roots = union_components(roots, left_ranges[0], right_ranges[0])
    connected_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    return np.cumsum(link_deltas[:-1]), union_components(
        roots, connected_to_next, connected_to_next + 1
    )
