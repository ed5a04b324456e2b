"""Connected components of an edge list, as a loop of DataFrame jobs.

Each round applies the large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): every vertex points
its neighbours at the smallest vertex it knows. The graph shrinks into stars
around each component's smallest vertex in a logarithmic number of rounds;
the loop ends when a round changes no edge. Every step is a join or a
partially aggregated group-by, so a vertex with very many edges is combined
on each executor before its shuffle. Each round's edges are written as a
reliable checkpoint in the session's checkpoint folder, which cuts the
lineage and keeps the convergence check from recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of the vertex and its neighbours."""
    e = _both_ways(edges)
    low = e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return e.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller-or-equal neighbour of a vertex (and itself) to the smallest of them."""
    e = _both_ways(edges).where(F.col("dst") <= F.col("src"))
    low = e.groupBy("src").agg(F.min("dst").alias("m"))
    linked = e.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = low.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: each vertex of the edges labelled with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; self-loops
    and repeats are allowed.
    """
    shared_root(edges.sparkSession)
    start = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    current = start
    while True:
        nxt = _small_star(_large_star(current)).distinct().checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    vertices = _both_ways(start).select(F.col("src").alias("vertex")).distinct()
    labels = current.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("component"))
    return vertices.join(labels, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))
