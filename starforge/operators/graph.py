"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few aggregations and joins over the edge list, no node ever collects its
neighbours, and the number of rounds grows with the logarithm of the graph
size rather than with its diameter. Edges are checkpointed every round, so
the plan does not grow and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import shared_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge: (u, v) for each neighbour v of u."""
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) \
        .distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """One row per undirected edge, smaller end first."""
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = _neighbours(edges)
    low = nbr.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _undirected(nbr.join(low, "u").where(F.col("v") > F.col("u"))
                       .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    nbr = _neighbours(edges).where(F.col("v") < F.col("u"))
    low = nbr.groupBy("u").agg(F.min("v").alias("m"))
    linked = nbr.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return _undirected(linked.unionByName(own).where(F.col("u") != F.col("v")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node id.

    Self-loops and edges with a NULL end are ignored. Nodes without edges are
    not listed: callers add them as components of their own.
    """
    shared_dir(edges.sparkSession)  # checkpoints go to the cluster's shared folder
    current = _undirected(
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    ).checkpoint()
    for _ in range(max_rounds):
        after_large = _large_star(current).checkpoint()
        after_small = _small_star(after_large).checkpoint()
        unchanged = (after_small.count() == current.count()
                     and after_small.exceptAll(current).limit(1).count() == 0)
        current = after_small
        if unchanged:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    nbr = _neighbours(current)
    return nbr.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component")) \
        .withColumnRenamed("u", "node")
