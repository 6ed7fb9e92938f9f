"""Connected components of an undirected graph given as an edge table.

Alternating star contraction: a *large star* links every node's larger
neighbours to its smallest neighbour, a *small star* does the same for its
smaller ones. Each round is grouped minima and equi-joins, the number of rounds
grows with the logarithm of the longest path, and the loop ends only when the
edges no longer change, at which point each node points at the smallest id it
can reach. A node with very many neighbours is reduced by partial aggregation
and joined as a plain key, so adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.sources.workspace import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per node that has an edge to another one: ``node`` and ``component``, the smallest id it can reach.

    ``left`` and ``right`` name the two id columns; repeated edges, loops and
    edges with a null end add nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (
        edges.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = state
        pairs = _small_star(_large_star(pairs)).checkpoint()


def _large_star(pairs: DataFrame) -> DataFrame:
    ends = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    both = ends.union(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("hi"), F.col("low").alias("lo")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = pairs.join(lowest, "hi").where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.union(lowest.select("hi", F.col("low").alias("lo"))).distinct()
