"""Connected components of a graph given as edges.

Two steps alternate until the edges form stars around the smallest node of each
component: a large star links a node's larger neighbours to its smallest one,
and a small star does so for its smaller neighbours.  Each step links the roots
of whole clusters, so the number of rounds grows with the logarithm of a
component's size even for long chains.  Only grouped minima and joins are used,
and a node with very many edges is aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """(larger neighbour, smallest neighbour) of each node, itself included."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, F.col("a") == F.col("_a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a")).where("b > m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.withColumnRenamed("m", "b")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of columns ``a`` and ``b`` can reach.

    Edges have no direction; those with a null end are left out.  A node that
    only has an edge to itself is its own label.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    alone = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")))
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if mark == before:
            break
        before = mark
    return (alone.unionByName(stars.select(F.col("a").alias("node"), F.col("b").alias("label")))
            .groupBy("node").agg(F.min("label").alias("label")))
