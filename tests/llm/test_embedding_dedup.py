"""Tests for the cosine similarity join, checked against the full similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from meterline.llm.cover_cells import partition_into_cells, filter_undecided
from meterline.llm.cover_tree import (
    build_tree,
    count_links_and_find_roots,
    distance,
    find_linked_node_pairs,
)
from meterline.llm.embedding_dedup import find_near_duplicate_vectors
from meterline.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import compute_component_labels

pytestmark = pytest.mark.slow

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate unit vectors: duplicates, a dense cluster, near-threshold clusters and outliers."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=dimensions) + spread * rng.normal(size=(size, dimensions))
        for size, spread in [
            (40, 0),
            (200, 0.03),
            (90, 0.3),
            (70, 0.4),
            (3, 0.1),
            (200, 50),
        ]
    ]
    points = rng.permutation(np.vstack(clusters))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_clusters(points: np.ndarray, threshold: float) -> tuple[list, list]:
    adjacency = (points @ points.T >= threshold) & ~np.eye(len(points), dtype=bool)
    pairs = np.argwhere(adjacency).tolist()
    return adjacency.sum(axis=1).tolist(), compute_component_labels(len(points), pairs)


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.99), (32, 0.9)])
def test_links_and_components_match_brute_force_across_blocks(
    spark, dimensions, threshold
):
    points = make_clustered_vectors(dimensions)
    embeddings_df = create_literal_df(
        spark, enumerate((7 * points).tolist()), EMBEDDING_SCHEMA
    )
    link_counts, labels = brute_force_clusters(points, threshold)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings_df, threshold, block_vectors=64)
    ) == [
        (vec_id, link_counts[vec_id], label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("dimensions", [1, 2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.3, 0.9, 0.999])
def test_dual_tree_links_match_brute_force(dimensions, threshold):
    left, right = (
        build_tree(half)[0]
        for half in np.array_split(make_clustered_vectors(dimensions, 1), 2)
    )
    adjacency = left.points @ right.points.T >= threshold
    link_counts, roots = count_links_and_find_roots(left, right, threshold)
    assert link_counts.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    pairs = (np.argwhere(adjacency) + [0, len(left.points)]).tolist()
    assert roots.tolist() == compute_component_labels(len(link_counts), pairs)


def test_tree_satisfies_nesting_and_covering_invariants():
    tree, _ = build_tree(make_clustered_vectors(8))
    for node in np.flatnonzero(tree.end - tree.first > 1):
        node_points = tree.points[tree.first[node] : tree.end[node]]
        children = tree.children(node)
        assert (
            np.linalg.norm(node_points - node_points[0], axis=1).max()
            <= tree.radius[node]
        )
        assert [*tree.first[children], tree.end[node]] == [
            tree.first[node],
            *tree.end[children],
        ]


def test_links_dense_cluster_without_enumerating_pairs():
    points = 1 + 0.01 * np.random.default_rng(2).normal(size=(3000, 16))
    tree, _ = build_tree(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert (
        sum(
            len(left_nodes) for left_nodes, _ in find_linked_node_pairs(tree, tree, 0.9)
        )
        == 1
    )


def make_circle_vectors(spark, count: int, angle_expr: str):
    """Create `count` unit-circle vectors at angles given by a SQL expression over `id`."""
    return spark.range(count).selectExpr(
        "id", f"array(cos({angle_expr}), sin({angle_expr}))"
    )


def test_multilevel_partitioning_pairs_only_neighbouring_cells(spark):
    count, step = 12_000, 2 * math.pi / 12_000
    circle_df = make_circle_vectors(spark, count, f"id * {step}d")
    threshold = math.cos(2.5 * step)
    leaves = partition_into_cells(
        circle_df.toDF("node", "vector"), float(distance(threshold)), block_vectors=16
    )
    assert (
        leaves.members.count()
        == leaves.members.select("node").distinct().count()
        == count
    )
    assert filter_undecided(leaves.cells, leaves.pairs).filter("size > 16").isEmpty()
    assert leaves.pairs.count() < 4 * leaves.cells.count()


def test_resolves_duplicate_groups_either_side_of_threshold_at_cell_level(spark):
    vectors_df = make_circle_vectors(
        spark, 3001, "if(id = 3000, 0.1, array(0, 0.44, 0.9)[id % 3])"
    )
    leaves = partition_into_cells(
        vectors_df.toDF("node", "vector"), float(distance(0.9)), block_vectors=50
    )
    assert leaves.pairs.filter("NOT whole").isEmpty()
    result_df = find_near_duplicate_vectors(
        vectors_df.toDF("vec_id", "embedding"), block_vectors=50
    )
    assert collect_sorted_rows(
        result_df.groupBy("component_id", "n_links").count()
    ) == [
        (0, 2000, 2001),
        (2, 999, 1000),
    ]


def test_links_duplicate_groups_at_exact_threshold_across_blocks(spark):
    embeddings_df = create_literal_df(
        spark, enumerate([[1, 0, 0, 0], [9, 3, 3, 1]] * 20), EMBEDDING_SCHEMA
    )
    result_df = find_near_duplicate_vectors(embeddings_df, block_vectors=2)
    assert collect_sorted_rows(result_df) == [
        (vec_id, 39, 0, vec_id == 0) for vec_id in range(40)
    ]


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
    ] * 2
    rows = [
        (20, [1e300, 0, 0, 0]),
        (21, [9, 3, 3, 1]),
        (22, [9, -3, -3, -1.01]),
        (23, [1, 0]),
    ]
    rows += [(None, [0, 0, 1e-300]), (24, [0, 0, 2]), (24, [0, 0, 2])]
    embeddings_df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *rows], EMBEDDING_SCHEMA
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings_df.withColumn("node", lit(1)))
    ) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True), (23, 0, 23, True)],
        *[(24, 2, 24, True), (24, 2, 24, True), (None, 2, 24, False)],
    ]


def test_empty_input_returns_no_components(spark):
    assert (
        find_near_duplicate_vectors(
            create_literal_df(spark, [], EMBEDDING_SCHEMA)
        ).count()
        == 0
    )
