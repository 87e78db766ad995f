"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Even a long chain
converges in a logarithmic number of steps, the edge count never grows, and adjacency lists are
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from faultsift.llm.frames import look_up
from faultsift.operators.partitioning import materialize, release_materialized


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _with_min_neighbour(directed_edges: DataFrame, n_edges: int) -> DataFrame:
    """Add `least`, the minimum of each edge's source node and that node's neighbours."""
    min_neighbours = directed_edges.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    return look_up(
        directed_edges, min_neighbours, "node", spread_by="other", size=2 * n_edges
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = _with_min_neighbour(_symmetrize_edges(edges), n_edges)
    return directed_edges.where(col("other") > col("node")).select("other", "least")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    directed_edges = _with_min_neighbour(edges.toDF("node", "other"), n_edges)
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return directed_edges.select(source_node, "least")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("node", "root").distinct())


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Roots have no row of their own. At most two steps' edges are materialized at any time.
    """
    node_pairs = node_pairs.toDF("a", "b").where(col("a") != col("b"))
    edges = _materialize_edges(node_pairs.select(greatest("a", "b"), least("a", "b")))
    while True:
        degrees = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(
                count_if(col("other") < col("node")).alias("down"),
                count("*").alias("all"),
            )
        )
        # Converged when the graph is a star forest: any node with a smaller neighbour has degree 1.
        n_edges, n_unconverged = degrees.agg(
            F.sum("down"), count_if((col("down") > 0) & (col("all") > 1))
        ).first()
        if not n_unconverged:
            return edges
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = _materialize_edges(step(edges, n_edges))
            release_materialized(previous_edges)
