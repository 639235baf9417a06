"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from wardsight.llm.frames import with_group_aggregates
from wardsight.runtime import resolve_output_dir
from wardsight.sources.tables import write_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list. A component's root is its minimum node.

    The number of iterations is logarithmic in the longest path. No step collects a node's adjacency list, and each
    iteration is checkpointed to shared storage, so losing an executor only recomputes the current iteration.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    while True:
        edges = write_table(
            edges.filter("node > other").distinct(),
            resolve_output_dir(edge_list.sparkSession, None, "stars"),
        )
        if _is_forest_of_stars(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return neighbours.selectExpr("other AS node", "least(lowest, node) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.filter("lowest < node AND degree > 1").count() == 0
