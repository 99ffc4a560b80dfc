"""Connected components for grouping duplicate pairs into clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from meterline.llm.scratch import stored, materialize_with_metric
from meterline.operators.reshape import explode_records


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its smallest reachable node as `root`.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. This takes a logarithmic number of iterations, and none if the edges already form stars,
    as duplicate pairs usually do. A node's neighbours are aggregated, never collected into a list.
    """
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")
    # Orient every edge from the larger node to the smaller one.
    oriented = pairs.select(greatest(*pairs.columns), least(*pairs.columns))
    edges = oriented.toDF("node", "other").filter(node != neighbour)
    while True:
        edges = stored(edges.distinct())
        symmetric_edges = edges.select(
            explode_records(
                [{"node": node, "other": neighbour}, {"node": neighbour, "other": node}]
            )
        )
        node_stats, unconverged_count = materialize_with_metric(
            symmetric_edges.groupBy(node).agg(
                F.min(neighbour).alias("least"), count("*").alias("degree")
            ),
            count_if((min_neighbour < node) & (col("degree") > 1)),
        )
        roots = node_stats.select(node, least(node, min_neighbour).alias("root"))
        if not unconverged_count:
            return roots
        large_star_edges = edges.join(roots.toDF("other", "root"), "other").select(
            node, "root"
        )
        min_roots = large_star_edges.groupBy(node).agg(F.min("root").alias("other"))
        source_node = when(col("root") == neighbour, node).otherwise(col("root"))
        edges = large_star_edges.join(min_roots, "node").select(
            source_node.alias("node"), neighbour
        )
