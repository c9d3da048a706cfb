"""Topic models over a vocabulary of any size.

A document is a mixture of topics, a topic a distribution over terms, and both are
smoothed by a constant prior.  The topics are a table with one row per term and one
column per topic, never held whole by the driver or a task: each round takes the
rows that a part of the documents needs there by a join, infers the mixtures of
these documents, and sums what each term gained per topic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import bucketed_table, cut_lineage, drop_table, release_finished

# Rows of term counts in a part of the documents, which one task handles at a time.  Every part
# takes its terms' topics from the table and sends its gains back, so few large parts move less.
PART_ROWS = 500_000
# Fewest rows that are worth a part, while there are cores without one.
LEAST_ROWS = 50_000
# Rows whose mixtures are inferred together; their arrays fit into a processor's cache.
STEP_ROWS = 4_096
# Steps that infer the mixture of a document in each round.
MIXTURE_STEPS = 10
# Counts added to each topic of a document and to each term of a topic.
TOPIC_PRIOR, TERM_PRIOR = 0.05, 0.05


@dataclass
class Topics:
    """Fitted topics: (term_id, t0, t1, ...) with counts, their sums, and the log likelihood of the documents."""

    counts: DataFrame
    totals: list[float]
    terms: int
    log_likelihood: float
    tokens: int

    def weights(self) -> DataFrame:
        """(topic, term_id, weight): every term of every topic; the weights of a topic add up to 1."""
        parts = [F.struct(F.lit(t).alias("topic"), ((F.col(f"t{t}") + TERM_PRIOR) / (total + TERM_PRIOR * self.terms)).alias("weight"))
                 for t, total in enumerate(self.totals)]
        return self.counts.select("term_id", F.explode(F.array(*parts)).alias("w")).select("w.topic", "term_id", "w.weight")


def _by_size(docs: np.ndarray) -> np.ndarray:
    """The order of rows that puts short documents first and keeps each document together."""
    place = np.empty(docs.max(initial=-1) + 1, np.int64)
    place[np.argsort(np.bincount(docs), kind="stable")] = np.arange(len(place))
    return np.argsort(place[docs], kind="stable")


def infer(docs: np.ndarray, terms: np.ndarray, n: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """What each term gains per topic, and the log likelihood, from rows (document, term, n).

    Documents and terms are numbered from 0 without gaps.
    ``weights`` has the probability of each term (row) in each topic (column).
    Documents with equally many rows are inferred together, as a stack of matrices.
    """
    order = _by_size(docs)
    docs, terms, n = docs[order], terms[order], n[order].astype(np.float64)
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    sizes = np.diff(first, append=len(docs))
    joint = np.empty((len(n), weights.shape[1]))
    log_likelihood = 0.0
    alike = np.flatnonzero(np.diff(sizes, prepend=-1))
    for begin, end in zip(alike, [*alike[1:], len(sizes)], strict=True):
        size = sizes[begin]
        step = max(1, STEP_ROWS // size)
        for start in range(begin, end, step):
            some = slice(first[start], first[start] + (min(end, start + step) - start) * size)
            given, count = weights[terms[some]].reshape(-1, size, weights.shape[1]), n[some].reshape(-1, 1, size)
            turned = given.transpose(0, 2, 1)
            mix = np.full((len(given), 1, weights.shape[1]), 1.0 / weights.shape[1])
            for _ in range(MIXTURE_STEPS):
                mix = mix * (count / (mix @ turned) @ given) + TOPIC_PRIOR
                mix /= mix.sum(axis=2, keepdims=True)
            likely = mix @ turned
            joint[some] = (mix * given * (count / likely).transpose(0, 2, 1)).reshape(-1, weights.shape[1])
            log_likelihood += float((count * np.log(likely)).sum())
    gained = np.stack([np.bincount(terms, column, len(weights)) for column in joint.T], axis=1)
    return gained, log_likelihood


def _pack(rows: pa.Table) -> pa.Table:
    """One row for a part: its different terms, the number of rows of each document, and each row's term (by place) and count."""
    ids, terms = np.unique(np.asarray(rows["term_id"]), return_inverse=True)
    docs = np.asarray(rows["doc_id"].combine_chunks().dictionary_encode().indices).astype(np.int64)
    order = _by_size(docs)
    sizes = np.sort(np.bincount(docs))
    lists = [ids.astype(np.int32), sizes, terms[order].astype(np.int32), np.asarray(rows["n"])[order]]
    return pa.table([rows["part"][:1], *(pa.array([x]) for x in lists)], ["part", "ids", "sizes", "terms", "n"])


def _learn(columns: list[str], scale: np.ndarray):
    def run(mine: pa.Table, known: pa.Table) -> pa.Table:
        if not len(mine):
            return pa.table([pa.array([], pa.float64())] * len(columns) + [pa.array([], pa.int32()), pa.array([], pa.float64())], [*columns, "term_id", "gain"])
        ids, sizes, terms, n = (mine[c].combine_chunks().flatten().to_numpy() for c in ("ids", "sizes", "terms", "n"))
        weights = np.stack([np.asarray(known[c]) for c in columns], axis=1)[np.argsort(np.asarray(known["term_id"]))]
        gained, likelihood = infer(np.repeat(np.arange(len(sizes)), sizes), terms, n, (weights + TERM_PRIOR) / scale)
        # The likelihood of a part travels with its first term.
        return pa.table([*gained.T, ids, np.where(np.arange(len(ids)) == 0, likelihood, 0.0)], [*columns, "term_id", "gain"])

    return run


def fit(counts: DataFrame, k: int, rounds: int, seed: int = 0) -> Topics:
    """Fit ``k`` topics to term counts (doc_id, term_id, n)."""
    spark = counts.sparkSession
    columns = [f"t{t}" for t in range(k)]
    counts = cut_lineage(counts.select("doc_id", "term_id", "n"))
    rows, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(rows // PART_ROWS + 1, min(spark.sparkContext.defaultParallelism, rows // LEAST_ROWS + 1))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")
    # Each part is sorted and numbered once, not in every round.
    packed = counts.select(part, "doc_id", "term_id", "n").groupBy("part").applyInArrow(
        _pack, "part long, ids array<int>, sizes array<long>, terms array<int>, n array<long>")
    docs, docs_table = bucketed_table(packed, "part", buckets, "topic_docs")
    needs, needs_table = bucketed_table(docs.select("part", F.explode("ids").alias("term_id")), "term_id", buckets, "topic_needs")
    start = [(F.col("n") * (0.5 + F.pmod(F.xxhash64("term_id", F.lit(t), F.lit(seed)), F.lit(1 << 20)) / (1 << 20)) / k).alias(c)
             for t, c in enumerate(columns)]
    topics = cut_lineage(counts.groupBy("term_id").agg(F.sum("n").alias("n")).select("term_id", *start, F.lit(0.0).alias("gain")))
    for done in range(rounds + 1):
        terms, gain, *totals = topics.agg(F.count(F.lit(1)), F.sum("gain"), *(F.sum(c) for c in columns)).first()
        if done == rounds or not terms:
            break
        scale = np.array(totals) + TERM_PRIOR * terms
        known = needs.join(topics.drop("gain"), "term_id")
        schema = ", ".join(f"{c} double" for c in columns) + ", term_id int, gain double"
        learned = docs.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_learn(columns, scale), schema)
        topics = cut_lineage(learned.groupBy("term_id").agg(*(F.sum(c).alias(c) for c in [*columns, "gain"])))
    for table in (docs_table, needs_table):
        drop_table(spark, table)
    release_finished(spark)
    return Topics(topics.drop("gain"), [t or 0.0 for t in totals], terms, gain or 0.0, tokens)
