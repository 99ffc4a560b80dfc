"""Graph algorithms implemented as iterative joins on a (`source`, `target`) edge list.

Each runs to convergence with no iteration limit and checkpoints between passes.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from meterline.operators.joins import broadcast_if_small, broadcast_if_within_limit
from meterline.operators.reshape import explode_records
from meterline.operators.staging import checkpoint_with_metrics
from meterline.session import get_shuffle_partitions

_HOP_BITS = 20
_PATH_ROW_BYTES = 32
_STEPS_PER_PASS = 6


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost` and its fewest `hops` for each connected pair of distinct nodes.

    Costs must be non-negative integers. A shortest path of up to 2n hops is a shortest path of
    exactly n or zero hops followed by one of at most n. Each iteration therefore doubles the hop
    limit, extending only the paths that have reached the current limit.
    """
    # Pack cost and hops into one integer so that addition and min operate on both at once.
    source = col("source")
    target = col("target")
    length = col("length")
    cost = shiftright(length, _HOP_BITS)
    hops = (length % 2**_HOP_BITS).cast("int")
    edge_length = col("cost").cast("long") * 2**_HOP_BITS + 1
    candidates = edges.select(
        explode_records(
            [
                {"source": source, "target": target, "length": edge_length},
                {"source": source, "target": source, "length": lit(0)},
                {"source": target, "target": target, "length": lit(0)},
            ]
        )
    )
    for max_hops in (2**iteration for iteration in count()):
        paths, metrics = checkpoint_with_metrics(
            candidates.groupBy(source, target).agg(F.min(length).alias("length")),
            bytes=F.count("*") * _PATH_ROW_BYTES,
            extendable=count_if(hops == max_hops),
        )
        if not metrics["extendable"]:
            break
        suffix_paths = broadcast_if_within_limit(
            paths.toDF("via", "target", "onward"), metrics["bytes"]
        )
        candidates = (
            paths.filter(hops.isin(0, max_hops))
            .toDF("source", "via", "length")
            .repartition(get_shuffle_partitions(edges.sparkSession), source)
            .join(suffix_paths, "via")
            .select(source, target, (length + col("onward")).alias("length"))
        )
    non_self_paths = paths.filter(source != target)
    return non_self_paths.select(source, target, cost.alias("cost"), hops.alias("hops"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with a `component`, the representative node of its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node maps to the node with
    the lowest hash among itself and its neighbours, and the graph is contracted. Each iteration
    removes a constant fraction of the nodes, so even long chains take O(log n) iterations.
    """
    edges = edges.select("source", "target").union(edges.select("target", "source"))
    contractions = []
    for iteration in count():
        edges, metrics = checkpoint_with_metrics(
            edges.filter("source != target").distinct(), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
        min_priority = F.min(
            least(
                _random_priority("source", iteration),
                _random_priority("target", iteration),
            )
        )
        leaders = edges.groupBy("source").agg(min_priority.node.alias("leader"))
        contractions.append(leaders)
        edges = (
            edges.join(leaders, "source")
            .join(leaders.toDF("target", "other_leader"), "target")
            .select(col("leader").alias("source"), col("other_leader").alias("target"))
        )

    # Propagate labels back from the smallest graph to join each contraction once, at its own size.
    labels = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select(
            col("source").alias("node"),
            coalesce("component", "leader").alias("component"),
        )
    labelled_nodes = nodes.join(labels, "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def _random_priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(node_col, lit(seed)).alias("draw"), col(node_col).alias("node")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-5
) -> DataFrame:
    """Compute each `node`'s PageRank `score`, following edges in proportion to their `weight`.

    The random walk teleports with probability 1 - `damping`, and always from a dangling node.
    Teleportation is uniform, so up to a common factor a node's visits equal one plus its incoming
    contributions. Iteration stops when no node's visits change by more than `tolerance`, which
    bounds the relative error of every score by twice the tolerance.
    """
    transitions = broadcast_if_small(_transition_probabilities(nodes, edges, damping))
    visits = nodes.select("node", lit(1 / (1 - damping)).alias("visits"))
    while True:
        for _ in range(_STEPS_PER_PASS):
            visits = _page_rank_step(visits, transitions)
        delta = col("visits") - col("before")
        visits, metrics = checkpoint_with_metrics(
            visits,
            change=F.max(F.abs(delta)),
            total=F.sum("visits"),
            leaving=avg(1 - delta),
        )
        if (metrics["change"] or 0) <= tolerance:
            return visits.select(
                "node", (col("visits") / metrics["total"]).alias("score")
            )
        # The total mass converges slowest, so rescale it to balance teleport outflow and inflow.
        visits = visits.select(
            "node", (col("visits") / metrics["leaving"]).alias("visits")
        )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's probability as `chance`, adding a zero-probability self-loop per node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = col("weight") / col("outgoing") * damping
    transitions = edges.join(out_weights, "source").select(
        "source", "target", probability.alias("chance")
    )
    return transitions.union(nodes.select("node", "node", lit(0.0)))


def _page_rank_step(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one PageRank iteration, keeping each node's previous visits in `before`."""
    source_visits = visits.select(col("node").alias("source"), "visits")
    return (
        source_visits.join(transitions, "source")
        .groupBy(col("target").alias("node"))
        .agg(
            expr("1 + sum(visits * chance)").alias("visits"),
            expr("max(if(source = target, visits, 0))").alias("before"),
        )
    )
