"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volgauge.llm.frames import broadcast_if_small
from volgauge.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, the smallest reachable node id. Root nodes are omitted.

    ``input_edges`` must have two non-null integer columns. Each iteration is a partial aggregation and an equi-join
    on materialized tables, so it tolerates skew from high-degree nodes as well as executor loss.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("least")
    pairs = input_edges.toDF("node", "other").filter(node != other)
    edges = pairs.select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    is_large_star = True
    while True:
        edges = materialize(edges.distinct())
        adjacency = edges.union(edges.select(other, node))
        node_stats = broadcast_if_small(
            adjacency.groupBy(node).agg(
                F.min(F.least(node, other)).alias("least"), F.count("*").alias("n")
            )
        )
        if node_stats.filter((min_node < node) & (F.col("n") > 1)).isEmpty():
            return edges.toDF("node", "component")
        to_relink = adjacency.filter(
            other > node if is_large_star else other < node
        ).join(node_stats, "node")
        edges = to_relink.select(
            F.when(other == min_node, node).otherwise(other).alias("node"),
            min_node.alias("other"),
        )
        is_large_star = not is_large_star
