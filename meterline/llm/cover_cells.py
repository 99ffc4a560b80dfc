"""The upper levels of a cover tree as DataFrames, with dual-tree traversal implemented as joins.

A cell is a ball of unit vectors, identified by its path from the root. At each level, oversized
cells are split around centres chosen at half their radius or less, and each cell pair is replaced
by the child pairs that cannot be pruned by their covering radii. Centres come from a sample, but
radii are measured over all members, so sampling affects only performance. Nothing is collected to
the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.arrays import flatten_lists
from meterline.llm.cover_tree import DISTANCE_TOLERANCE, assign_cover_centres, distance
from meterline.llm.scratch import stored, materialize_with_metric
from meterline.operators.reshape import union_all
from meterline.session import get_shuffle_partitions

_BLOCK_VALUES = 2**22
_MAX_CHILDREN = 64
_SAMPLE_VECTORS = 2048
_ROOT_RADIUS = 2.0
# Vectors within this radius are duplicates up to rounding error and cannot be split further.
_MIN_RADIUS = 8 * DISTANCE_TOLERANCE


class LeafCells(NamedTuple):
    """The leaf cells and candidate pairs produced by the traversal.

    `cells` has each `cell` with its `size`, smallest node (`first`) and number of `blocks`.
    `members` has each `node` with its `vector`, `cell` and `block`. `pairs` has one row per cell
    pair (`one`, `other`) that may contain a match; if `whole` is true, all their vector pairs match.
    """

    cells: DataFrame
    members: DataFrame
    pairs: DataFrame


def partition_into_cells(
    vectors: DataFrame, max_distance: float, block_vectors: int
) -> LeafCells:
    """Partition (`node`, `vector`) rows into cells until every undecided cell fits in one block.

    Vectors match within `max_distance`, and each dimensionality has its own root cell. Oversized
    cells whose pairs are all `whole`, or that contain only duplicates, are salted into blocks
    instead of being split.
    """
    members = vectors.withColumns(
        {"cell": size("vector").cast("string"), "distance": lit(_ROOT_RADIUS)}
    )
    cells = stored(_compute_cell_stats(members, block_vectors))
    levels = [members]
    pairs = cells.selectExpr("cell AS one", "cell AS other", "false AS whole")
    while True:
        splittable = cells.filter((col("blocks") > 1) & (col("radius") > _MIN_RADIUS))
        cells_to_split, count = materialize_with_metric(
            filter_undecided(splittable, pairs), F.count("*")
        )
        if not count:
            return LeafCells(cells, _assign_blocks(union_all(levels), cells), pairs)
        parent_members = _assign_blocks(levels[-1], cells_to_split)
        centres = stored(_compute_child_centres(parent_members, max_distance))
        levels.append(
            stored(_assign_to_children(parent_members, cells_to_split, centres))
        )
        children = _compute_cell_stats(levels[-1], block_vectors).join(centres, "cell")
        unsplit = cells.join(cells_to_split, "cell", "left_anti").withColumn(
            "parent", col("cell")
        )
        cells = stored(union_all([children, unsplit]))
        pairs = stored(_find_child_pairs(pairs, cells, max_distance))


def filter_undecided(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep rows whose `cell` is in at least one pair not known to match in full (`whole`)."""
    undecided_cells = pairs.filter("NOT whole").select(
        explode(array("one", "other")).alias("cell")
    )
    return df.join(undecided_cells.distinct(), "cell", "left_semi")


def explode_blocks(cells: DataFrame) -> DataFrame:
    """Explode each `cell` into one row per `block`."""
    salted = cells.select("cell", expr("explode(sequence(0, blocks - 1)) AS salt"))
    return salted.select("cell", _salted_block_key(col("salt")))


def to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """L2-normalise one or more non-zero vectors of the same dimension and return them as a matrix."""
    matrix = flatten_lists(vectors)[0].reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _salted_block_key(salt: Column) -> Column:
    return concat_ws("#", "cell", salt).alias("block")


def _compute_cell_stats(members: DataFrame, block_vectors: int) -> DataFrame:
    """Compute cell statistics. `load` is the larger size in blocks, by vector or by value count."""
    load = greatest(F.count("*") / block_vectors, F.sum(size("vector")) / _BLOCK_VALUES)
    return members.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.max("distance").alias("radius"),
        load.alias("load"),
        ceil(load).alias("blocks"),
    )


def _assign_blocks(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the members of `cells`, each with its cell's statistics and a salted `block` key."""
    cell_stats = cells.select("cell", "size", "radius", "load", "blocks")
    return members.join(cell_stats, "cell").select(
        "*", _salted_block_key(pmod(xxhash64("node"), "blocks"))
    )


def _compute_child_centres(members: DataFrame, max_distance: float) -> DataFrame:
    """Return each child's `parent`, `cell` and `centre`, plus a radius `bound` for core cells."""
    core_radius = max(max_distance, _MIN_RADIUS) / 2

    def build_children(key: tuple, sample: pa.Table) -> pa.Table:
        parent, radius, load = (value.as_py() for value in key)
        points = to_unit_vectors(sample.sort_by("draw")["vector"])
        indices, bounds = zip(*_select_centres(points, radius, load, core_radius))
        return pa.table(
            {
                "parent": [parent] * len(indices),
                "cell": [f"{parent}/{child}" for child in range(len(indices))],
                "centre": [points[index] for index in indices],
                "bound": pa.array(bounds, pa.float64()),
            }
        )

    return (
        members.withColumn("draw", xxhash64("node", "cell"))
        .filter(pmod("draw", "size") < _SAMPLE_VECTORS)
        .select("cell", "radius", "load", "draw", "vector")
        .groupBy("cell", "radius", "load")
        .applyInArrow(
            build_children,
            "parent string, cell string, centre array<double>, bound double",
        )
    )


def _select_centres(
    points: np.ndarray, radius: float, load: float, core_radius: float
) -> list[tuple[int, float | None]]:
    """Select centres from a cell's sample, as (row index, optional radius bound) tuples.

    The radius is halved until no centre covers more than an even share of the sample, or it reaches
    `core_radius`. A centre with over half a block of vectors close to it gets a second child for
    them: a core cell, whose radius is bounded so that outliers cannot inflate it.
    """
    target_children = min(math.ceil(1.25 * load), _MAX_CHILDREN)
    while True:
        radius /= 2
        indices, counts = np.unique(
            assign_cover_centres(points, radius), return_counts=True
        )
        if counts.max() * target_children <= len(points) or radius <= core_radius:
            break
    indices, bound = indices[np.argsort(-counts, kind="stable")[:target_children]], min(
        radius, core_radius
    )
    core_loads = load * (distance(points[indices] @ points.T) <= bound).mean(axis=1)
    return [(index, None) for index in indices] + [
        (index, bound) for index in indices[core_loads > 0.5]
    ]


def _assign_to_children(
    members: DataFrame, cells_to_split: DataFrame, centres: DataFrame
) -> DataFrame:
    """Assign each member to a core cell that covers it, or else the nearest child, block by block."""

    def assign_members(table: pa.Table) -> pa.Table:
        block = table.filter(table["node"].is_valid())
        children = table.filter(table["node"].is_null()).sort_by("cell")
        distances = np.zeros((0, len(children)))
        if len(block):
            distances = distance(
                to_unit_vectors(block["vector"]) @ to_unit_vectors(children["centre"]).T
            )
        bounds = np.asarray(children["bound"].fill_null(math.inf))
        costs = np.where(np.isinf(bounds), distances + _ROOT_RADIUS, distances)
        assignments = np.where(distances <= bounds, costs, math.inf).argmin(axis=1)
        return pa.table(
            {
                "node": block["node"],
                "vector": block["vector"],
                "cell": children["cell"].take(assignments),
                "distance": distances[np.arange(len(block)), assignments]
                + DISTANCE_TOLERANCE,
            }
        )

    num_partitions = get_shuffle_partitions(members.sparkSession)
    blocks = (
        explode_blocks(cells_to_split)
        .toDF("parent", "block")
        .repartition(num_partitions, "block")
    )
    return (
        union_all(
            [members.select("block", "node", "vector"), blocks.join(centres, "parent")]
        )
        .groupBy("block")
        .applyInArrow(
            assign_members,
            "node long, vector array<double>, cell string, distance double",
        )
    )


def _find_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return the pairs of child cells whose bounding balls are within `max_distance`."""
    balls = cells.select("parent", struct("cell", "centre", "radius"))
    squared_diffs = zip_with(
        "ours.centre", "theirs.centre", lambda x, y: (x - y) * (x - y)
    )
    centre_distance = when(expr("ours.cell = theirs.cell"), 0).otherwise(
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )
    return (
        pairs.join(balls.toDF("one", "ours"), "one")
        .repartition(get_shuffle_partitions(pairs.sparkSession), "ours.cell", "other")
        .join(balls.toDF("other", "theirs"), "other")
        .filter("one != other OR ours.cell <= theirs.cell")
        .withColumns(
            {"apart": centre_distance, "spread": expr("ours.radius + theirs.radius")}
        )
        .filter(expr("apart - spread") <= max_distance)
        .select(
            "ours.cell",
            "theirs.cell",
            col("whole") | (expr("apart + spread") <= max_distance),
        )
        .toDF("one", "other", "whole")
    )
