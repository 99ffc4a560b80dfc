"""Spatial analysis of pickups. Points are binned into grid cells to avoid pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    struct,
    try_add,
)

from meterline.functions.trips import PICKUP, zone_id
from meterline.operators.graphs import connected_components
from meterline.operators.joins import broadcast_if_small
from meterline.operators.staging import checkpointed, checkpoint_with_metrics
from meterline.silver.locations import filter_known_zones

COORDINATES = ("pickupLongitude", "pickupLatitude")
CELL_COLUMNS = ["cell_x", "cell_y"]

# Adjacency is symmetric, so only four of the eight neighbour offsets are needed.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _with_grid_cell(trips: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add grid cell columns, dropping null or zero coordinates, which indicate a missing position."""
    located_trips = trips.filter(
        (col(COORDINATES[0]) != 0) & (col(COORDINATES[1]) != 0)
    )
    x, y = (
        floor(col(coordinate_col) * cells_per_degree) for coordinate_col in COORDINATES
    )
    return located_trips.withColumns({"cell_x": x, "cell_y": y})


def find_hotspots(
    valid_trips: DataFrame, cells_per_degree: int = 500, min_density_ratio: float = 2
) -> DataFrame:
    """Assign each dense cell to a hotspot, a connected component of adjacent dense cells.

    A cell is dense if its trip count is at least `min_density_ratio` times the mean across
    non-empty cells. Each hotspot is identified by its minimum (`cell_x`, `cell_y`).
    """
    cell_counts, metrics = checkpoint_with_metrics(
        _with_grid_cell(valid_trips, cells_per_degree)
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("trip_count")),
        mean=avg("trip_count"),
    )
    dense_cells = cell_counts.filter(
        col("trip_count") >= min_density_ratio * (metrics["mean"] or 0)
    )
    nodes = dense_cells.select(struct(*CELL_COLUMNS).alias("node"), "trip_count")
    neighbour_cells = [
        struct(
            *[
                try_add(name, lit(delta)).alias(name)
                for name, delta in zip(CELL_COLUMNS, offset)
            ]
        )
        for offset in _NEIGHBOUR_OFFSETS
    ]
    neighbour = explode(array(*neighbour_cells))
    candidate_edges = dense_cells.select(
        struct(*CELL_COLUMNS).alias("source"), neighbour.alias("target")
    )
    edges = candidate_edges.join(
        nodes.select(col("node").alias("target")), "target", "left_semi"
    )

    labelled_cells = checkpointed(connected_components(nodes, edges))
    totals = labelled_cells.groupBy("component").agg(
        F.min("node").cell_x.alias("hotspot_x"),
        F.min("node").cell_y.alias("hotspot_y"),
        count("*").alias("hotspot_cells"),
        F.sum("trip_count").alias("hotspot_trips"),
    )
    return labelled_cells.join(totals, "component").select(
        "node.*", "trip_count", *totals.columns[1:]
    )


def backfill_zones(
    trips: DataFrame, zones: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Assign the grid cell's most frequent zone to trips with coordinates but no `puLocationId`.

    `vote_share` is that zone's share of the cell's trips with a known zone. Both `zone_id` and
    `vote_share` are null if the cell has no such trips.
    """
    located_trips = _with_grid_cell(trips, cells_per_degree).withColumn(
        "zone_id", zone_id("puLocationId")
    )
    zone_counts = (
        filter_known_zones(located_trips, zones, "zone_id")
        .groupBy(*CELL_COLUMNS, "zone_id")
        .count()
    )
    top_zones = zone_counts.groupBy(*CELL_COLUMNS).agg(
        F.min(struct(-col("count"), "zone_id")).zone_id.alias("zone_id"),
        (F.max("count") / F.sum("count")).alias("vote_share"),
    )
    return (
        located_trips.filter(isnull("puLocationId"))
        .drop("zone_id")
        .join(broadcast_if_small(top_zones), CELL_COLUMNS, "left")
        .select("vendorID", PICKUP, *COORDINATES, "zone_id", "vote_share")
    )
