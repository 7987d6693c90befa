"""Connected components, using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest chain, the number of edges
never grows, and no step collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from topicsieve.operators.skew import lookup_join
from topicsieve.workspace import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node.

    `edges` holds undirected (`node`, `peer`) pairs. Nodes with only self-loops are excluded.
    """
    directed_edges = edges.filter(col("node") != col("peer")).select(
        greatest("node", "peer").alias("node"), least("node", "peer").alias("peer")
    )
    with scratch(edges.sparkSession) as keep_result:
        directed_edges = materialize(directed_edges.distinct())
        while not _is_star_forest(directed_edges):
            directed_edges = materialize(
                _small_star(_large_star(directed_edges)).distinct()
            )
        leaves = directed_edges.select("node", col("peer").alias("component"))
        roots = leaves.select(col("component").alias("node"), "component").distinct()
        return keep_result(leaves.unionByName(roots))


def _min_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(F.min("peer").alias("lowest"))


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Redirect each edge to its peer's minimum neighbour, if the peer has a lower neighbour."""
    peer_minima = _min_neighbours(directed_edges).withColumnRenamed("node", "peer")
    return lookup_join(directed_edges, peer_minima, ["peer"]).select(
        "node", coalesce("lowest", "peer").alias("peer")
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum peer, and reconnect its other peers to that minimum."""
    is_lowest = col("peer") == col("lowest")
    return lookup_join(
        directed_edges, _min_neighbours(directed_edges), ["node"], "inner"
    ).select(
        when(is_lowest, col("node")).otherwise(col("peer")).alias("node"),
        col("lowest").alias("peer"),
    )


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = directed_edges.select(
        posexplode(array("node", "peer")).alias("is_peer", "end")
    )
    role_count = count_if(col("is_peer") == 0) + F.max("is_peer")
    return (
        endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )
