"""Connected components of a graph of any size, by joins.

Large-star and small-star steps alternate: every node first links its larger
neighbours to its smallest one, then its smaller neighbours.  The edges turn
into one star around the smallest node of each component in few rounds.  Each
round is checkpointed to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import cut_lineage, release_finished


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge.

    Edges have no direction; repeated ones, loops and rows with a null add nothing.
    """
    stars = _distinct(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    ))
    stars, mark = _fixed(stars)
    while True:
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = _distinct(both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = mark
        stars, mark = _fixed(_distinct(moved.union(smallest)))
        if mark == before:
            break
        release_finished(edges.sparkSession)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.filter("u != v").distinct()


def _fixed(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs, checkpointed, and a mark that equal sets of pairs share."""
    pairs = cut_lineage(pairs)
    return pairs, tuple(pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())
