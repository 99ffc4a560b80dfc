"""Exact solver for the transportation problem, applied to many groups in parallel."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from meterline.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_min_cost_transport(lanes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the minimum-cost maximum flow within each group.

    Each lane is an edge from a `source` with a `supply` to a `target` with a `demand`, at an
    integer `cost` per unit. Lanes with positive flow are returned with their `units`. Each group is
    solved in one task, so its sources and targets must come from a bounded set, such as a lookup
    table.
    """
    schema = StructType([*lanes.schema, StructField("units", LongType())])
    # Groups are small in bytes but slow to solve, so Spark must not coalesce their partitions.
    repartitioned = lanes.repartition(
        get_shuffle_partitions(lanes.sparkSession), *group_cols
    )
    return repartitioned.groupBy(*group_cols).applyInPandas(_solve_group, schema)


def _solve_group(lanes: pd.DataFrame) -> pd.DataFrame:
    _, first_source_idx, row_idx = np.unique(
        lanes["source"], return_index=True, return_inverse=True
    )
    _, first_target_idx, col_idx = np.unique(
        lanes["target"], return_index=True, return_inverse=True
    )
    supply = lanes["supply"].to_numpy()[first_source_idx]
    demand = lanes["demand"].to_numpy()[first_target_idx]
    cost = np.full((len(supply), len(demand)), np.inf)
    cost[row_idx, col_idx] = lanes["cost"]
    solved = lanes.assign(units=min_cost_flow(supply, demand, cost)[row_idx, col_idx])
    return solved[solved["units"] > 0]


def min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Compute the flow matrix by successive shortest paths. An infinite cost means no edge."""
    supply, demand = supply.copy(), demand.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while path := _find_augmenting_path(supply, demand, cost, flow):
        forward_edges, reverse_edges = path[::2], path[1::2]
        source = forward_edges[-1][0]
        target = forward_edges[0][1]
        units = min(
            supply[source], demand[target], *(flow[edge] for edge in reverse_edges)
        )
        for i, edge in enumerate(path):
            flow[edge] += -units if i % 2 else units
        supply[source] -= units
        demand[target] -= units
    return flow


def _find_augmenting_path(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray, flow: np.ndarray
) -> list[tuple[int, int]]:
    """Return the shortest augmenting path as alternating forward and reverse edges.

    Edges are ordered from a target with unmet demand back to a source with remaining supply.
    """
    reverse_cost = np.where(flow > 0, -cost, np.inf)
    source_dist = np.where(supply > 0, 0.0, np.inf)
    target_dist = np.full(len(demand), np.inf)
    prev_target = np.full(len(supply), -1)
    prev_source = np.full(len(demand), -1)
    frontier = np.flatnonzero(supply > 0)
    while frontier.size:
        frontier = _relax(cost, source_dist, frontier, target_dist, prev_source)
        frontier = _relax(
            reverse_cost.T, target_dist, frontier, source_dist, prev_target
        )

    unmet_target_dist = np.where(demand > 0, target_dist, np.inf)
    target = unmet_target_dist.argmin() if np.isfinite(unmet_target_dist).any() else -1
    path = []
    while target >= 0:
        source = prev_source[target]
        path.append((source, target))
        if (target := prev_target[source]) >= 0:
            path.append((source, target))
    return path


def _relax(
    cost: np.ndarray,
    from_dist: np.ndarray,
    frontier: np.ndarray,
    to_dist: np.ndarray,
    prev: np.ndarray,
) -> np.ndarray:
    """Relax edges out of `frontier`, updating `to_dist` and `prev`; return the improved nodes."""
    if not frontier.size:
        return frontier
    candidate_dist = from_dist[frontier, None] + cost[frontier]
    min_dist = candidate_dist.min(axis=0)
    improved = np.flatnonzero(min_dist < to_dist)
    to_dist[improved] = min_dist[improved]
    prev[improved] = frontier[candidate_dist[:, improved].argmin(axis=0)]
    return improved
