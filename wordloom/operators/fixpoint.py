"""Recursive closures as loops of DataFrame joins.

Each round joins only the rows found in the round before (semi-naive
evaluation), removes what is already known with an anti join, and
checkpoints the new rows to the shared checkpoint folder, so a lost executor
costs at most one round.  The known rows are the union of the checkpointed
rounds; every few rounds that union is compacted into one checkpoint, so
the plan stays small without rewriting all known rows every round.  The loop
ends when a round finds nothing new, which happens on any finite graph,
cycles included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import cut_lineage

# Rounds after which the checkpointed rounds are compacted into one.
COMPACT_EVERY = 8


class _Known:
    """Known rows as a short list of checkpointed parts."""

    def __init__(self, first: DataFrame):
        self.parts = [first]

    def add(self, part: DataFrame) -> None:
        self.parts.append(part)
        if len(self.parts) >= COMPACT_EVERY:
            self.parts = [cut_lineage(self.all())]

    def all(self) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), self.parts)


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(src, dst, hops): every pair joined by one or more edges, least hops.

    A node on a cycle reaches itself, with hops the cycle length; a
    self-loop gives hops 1.  Repeated edges count once.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    ).distinct()
    e = cut_lineage(e)
    frontier = cut_lineage(e.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).alias("hops")))
    known = _Known(frontier)
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = frontier.join(e, frontier["dst"] == e["a"]).select(frontier["src"], e["b"].alias("dst")).distinct()
        new = step.join(known.all().select("src", "dst"), ["src", "dst"], "left_anti")
        frontier = cut_lineage(new.withColumn("hops", F.lit(hops)))
        known.add(frontier)
    return known.all()


def fixpoint(seed: DataFrame, step, key: list[str]) -> DataFrame:
    """Least fixpoint of ``step`` from ``seed``.

    ``step(delta, known)`` returns rows derived from the newest rows; rows
    already known (compared on ``key``) are dropped each round.
    """
    delta = cut_lineage(seed.select(*key).distinct())
    known = _Known(delta)
    while not delta.isEmpty():
        everything = known.all()
        derived = step(delta, everything).select(*key).distinct()
        delta = cut_lineage(derived.join(everything, key, "left_anti"))
        known.add(delta)
    return known.all()
