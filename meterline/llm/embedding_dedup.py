"""Find near-duplicate vectors with an exact cosine self-join on a distributed cover tree.

The tree's upper levels are DataFrames whose cell pairs are pruned with joins (see `cover_cells`).
Each undecided cell is built into a `CoverTree` within a task, and each pair is resolved by
dual-tree traversal. Links are counted and merged into components without being enumerated.

Pruning depends on the data distribution. Clustered vectors leave few cell pairs. Uniformly
distributed high-dimensional vectors leave nearly all of them, making the cost quadratic in the
number of vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from meterline.llm.arrays import to_list_array, to_struct_array
from meterline.llm.components import find_connected_components
from meterline.llm.cover_cells import (
    LeafCells,
    explode_blocks,
    partition_into_cells,
    filter_undecided,
    to_unit_vectors,
)
from meterline.llm.cover_tree import (
    CoverTree,
    build_tree,
    count_links_and_find_roots,
    distance,
)
from meterline.llm.scratch import stored
from meterline.operators.staging import checkpointed

BLOCK_VECTORS = 8192

_TREE_SCHEMA = (
    "nodes array<long>, points array<double>, first array<long>, end array<long>, "
    "radius array<double>, child array<long>"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows link when the double-precision cosine similarity of their `embedding` is at least
    `threshold`. `component_id` is the smallest id in the connected component, and rows with that
    id are marked `kept`. Null, empty and zero vectors never link, nor do vectors with a null or
    non-finite element. Vectors of different dimensions never link to each other. Duplicate rows
    are counted separately, and `component_id` is null only if every id in the component is null.
    """
    if not -1 < threshold < 1:
        raise ValueError(
            f"a cosine threshold lies between -1 and 1, not at {threshold}"
        )
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    rows = stored(
        embeddings.select(
            "vec_id",
            monotonically_increasing_id().alias("node"),
            when(is_finite & exists(vector, lambda value: value != 0), vector).alias(
                "vector"
            ),
        )
    )
    vectors = rows.select("node", "vector").dropna()
    leaves = partition_into_cells(vectors, float(distance(threshold)), block_vectors)
    links = stored(
        _links_from_traversal(leaves, threshold).union(
            _links_from_fully_linked_pairs(leaves)
        )
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked_rows = rows.join(degrees, "node").join(
        find_connected_components(links.select("node", "other")), "node"
    )
    component_ids = linked_rows.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    singletons = rows.join(degrees, "node", "left_anti").select(
        "vec_id", lit(0), "vec_id"
    )
    assignments = (
        linked_rows.join(component_ids, "root")
        .select("vec_id", "n_links", "component_id")
        .union(singletons)
    )
    return assignments.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _links_from_fully_linked_pairs(leaves: LeafCells) -> DataFrame:
    """Derive links for fully linked cell pairs from cell sizes alone.

    The output has the same layout as `_links_from_traversal`.
    """
    linked_pairs = leaves.pairs.filter("whole").select("one", "other")
    sizes = leaves.cells.select("cell", "size", "first")
    neighbours = (
        linked_pairs.union(linked_pairs.filter("one != other").select("other", "one"))
        .toDF("cell", "partner")
        .join(sizes.drop("size"), "cell")
        .join(sizes.toDF("partner", "size", "other"), "partner")
    )
    link_count = F.sum(expr("size - int(cell = partner)")).alias("links")
    linked_cells = (
        neighbours.groupBy("cell", "first").agg(link_count).filter("links > 0")
    )
    member_links = leaves.members.join(linked_cells, "cell").select(
        "node", "links", "first"
    )
    return member_links.union(
        neighbours.filter("first < other").select("first", lit(0), "other")
    )


def _links_from_traversal(leaves: LeafCells, threshold: float) -> DataFrame:
    """Resolve undecided cell pairs by dual-tree traversal.

    Each output row has a `node`, a partial `links` count and an `other` node in its component.
    """

    def build_block_tree(block: pa.Table) -> pa.Table:
        tree, order = build_tree(to_unit_vectors(block["vector"]))
        fields = {"nodes": np.asarray(block["node"])[order], **tree._asdict()}
        list_arrays = {
            name: to_list_array(values.ravel(), [values.size])
            for name, values in fields.items()
        }
        return pa.table(
            {"block": block["block"][:1], "tree": to_struct_array(**list_arrays)}
        )

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _traverse_tree_pair(left, right, threshold)

    blocks = stored(explode_blocks(filter_undecided(leaves.cells, leaves.pairs)))
    trees = checkpointed(
        leaves.members.select("block", "node", "vector")
        .join(blocks, "block", "left_semi")
        .groupBy("block")
        .applyInArrow(build_block_tree, f"block string, tree struct<{_TREE_SCHEMA}>")
    )
    return (
        _build_block_pairs(leaves.pairs.filter("NOT whole"), blocks)
        .join(trees.toDF("left_block", "left"), "left_block")
        .join(trees.toDF("right_block", "right"), "right_block")
        .mapInArrow(traverse_batches, "node long, links long, other long")
    )


def _build_block_pairs(cell_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand cell pairs into block pairs, emitting each unordered pair once."""
    block_pairs = (
        cell_pairs.join(blocks.toDF("one", "ours"), "one")
        .join(blocks.toDF("other", "theirs"), "other")
        .filter("one != other OR ours <= theirs")
    )
    # Swap half of the pairs to avoid skew: each block is on the right about equally often.
    return block_pairs.withColumn("turned", xxhash64("ours", "theirs") < 0).selectExpr(
        "if(turned, theirs, ours) AS left_block",
        "if(turned, ours, theirs) AS right_block",
    )


def _traverse_tree_pair(
    left: pa.StructScalar, right: pa.StructScalar, threshold: float
) -> pa.RecordBatch:
    def unpack_tree(tree_struct: pa.StructScalar) -> tuple[np.ndarray, CoverTree]:
        node_ids, points, *rest = (
            np.asarray(field.values) for field in tree_struct.values()
        )
        return node_ids, CoverTree(points.reshape(len(node_ids), -1), *rest)

    (left_ids, left_tree), (right_ids, right_tree) = unpack_tree(left), unpack_tree(
        right
    )
    link_counts, roots = count_links_and_find_roots(left_tree, right_tree, threshold)
    node_ids = np.append(left_ids, right_ids)
    if left_ids[0] == right_ids[0]:
        # A self-join counts each link on both sides and matches each point with itself.
        link_counts = np.append(
            link_counts[: len(left_ids)] - 1, np.zeros_like(right_ids)
        )
    return pa.record_batch(
        {"node": node_ids, "links": link_counts, "other": node_ids[roots]}
    ).filter(link_counts > 0)
