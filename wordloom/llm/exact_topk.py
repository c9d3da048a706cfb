"""The k highest inner products of each query, exactly, by histogram selection.

Every query is scored against every candidate, block by block.  No score
leaves its block: a round only counts, for each query, the scores in equal
bins of the range that must hold its k-th highest one.  The summed counts tell
in which bin that score lies, which is the next round's range, until a bin is
one value wide.  A last round returns the candidates that reach that value,
and ties go to the smaller id.

A block needs to report only its fullest bins from the top until they hold k
scores, so what is shuffled besides the blocks grows with queries times blocks,
never with pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.vectors import matrix, usable_vectors
from wordloom.session import cut_lineage
from wordloom.sources.tables import table_path

NEIGHBORS = 5
QUERY_STEP = 50
SCALE = 256
QUERY_BLOCK, CANDIDATE_BLOCK, ROWS_AT_ONCE = 2_048, 8_192, 128
BINS = 4_096
# Scores beyond this are taken as this.
LARGEST = 2**61


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    largest = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -LARGEST, LARGEST).astype(np.int64)


def _scored(queries: pa.Table, candidates: pa.Table):
    """(query rows, their scores, who is a candidate) for a few queries at a time."""
    a, b = matrix(queries["vector"]), matrix(candidates["vector"])
    ids, others = np.asarray(queries["id"]), np.asarray(candidates["id"])
    for k in range(0, len(a), ROWS_AT_ONCE):
        rows = slice(k, k + ROWS_AT_ONCE)
        yield rows, _products(a[rows], b), ids[rows][:, None] != others


def _histograms(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """(id, bin, n): the top bins of each query's range that hold the scores it still needs."""
    ids, low, width, need = (np.asarray(queries[c]) for c in ("id", "low", "width", "need"))
    found = [(np.zeros(0, np.int64),) * 3]
    for rows, scores, allowed in _scored(queries, candidates):
        bins = (scores - low[rows][:, None]) // width[rows][:, None]
        row, column = np.nonzero(allowed & (bins >= 0) & (bins < BINS))
        counts = np.bincount(row * BINS + bins[row, column], minlength=len(scores) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, column = np.nonzero((counts > 0) & (above < need[rows][:, None]))
        found.append((ids[rows][row], column, counts[row, column]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["id", "bin", "n"])


def _winners(k: int):
    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """(query_id, vec_id, score): the k best of the block that reach each query's k-th score."""
        ids, low, others = (np.asarray(x) for x in (queries["id"], queries["low"], candidates["id"]))
        found = [(np.zeros(0, np.int64),) * 3]
        for rows, scores, allowed in _scored(queries, candidates):
            row, column = np.nonzero(allowed & (scores >= low[rows][:, None]))
            order = np.lexsort((others[column], -scores[row, column], row))
            row, column = row[order], column[order]
            chosen = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[chosen], column[chosen]
            found.append((ids[rows][row], others[column], scores[row, column]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return best


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner product.

    Both sides have (id long, vector array<double> of whole numbers).  Vectors
    meet only those of their length; a row is never its own candidate.
    """
    count = candidates.count()
    largest = candidates.union(queries).agg(
        F.max(F.size("vector") * F.pow(F.array_max(F.transform("vector", F.abs)), F.lit(2)))
    ).first()[0] or 0
    bound = int(min(LARGEST, largest)) + 1
    blocks = [max(1, -(-n // size)) for n, size in ((queries.count(), QUERY_BLOCK), (count, CANDIDATE_BLOCK))]

    def cells(rows: DataFrame, own: str, other: str, n: int, m: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn("size", F.size("vector"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>")))

    def meet(state: DataFrame, work, schema: str) -> DataFrame:
        left = cells(queries.join(state, "id"), "q", "c", *blocks).groupBy("size", "q", "c")
        # New column names tell the two sides apart where one is a part of the other.
        right = cells(candidates.toDF("id", "vector"), "c", "q", *blocks[::-1]).groupBy("size", "q", "c")
        return left.cogroup(right).applyInArrow(work, schema)

    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    state = queries.select("id", F.lit(-bound).cast("long").alias("low"), F.lit(width).cast("long").alias("width"), F.lit(k).cast("long").alias("need"))
    while True:
        counts = meet(state, _histograms, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        downwards = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counts.withColumn("above", F.sum("n").over(downwards) - F.col("n")).join(state, "id").filter("above < need")
        # The lowest bin that still has fewer than the needed scores above it holds the k-th one.
        last = reached.groupBy("id").agg(F.min(F.struct("bin", "above", "low", "width", "need")).alias("s"))
        finer = width // BINS or 1
        state = cut_lineage(last.select(
            "id", (F.col("s.low") + F.col("s.bin") * F.col("s.width")).alias("low"),
            F.lit(finer).cast("long").alias("width"), (F.col("s.need") - F.col("s.above")).alias("need"),
        ))
        if width == 1:
            break
        width = finer
    best = meet(state, _winners(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _floor(x: Column) -> Column:
    """The floor of a double as a double, for values beyond the whole-number types too."""
    return F.when(F.abs(x) < 2**52, F.floor(x).cast("double")).otherwise(x)


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest products for every 50th stored vector against all others.

    Components are scaled to whole numbers, so scores are exact and ties real.
    """
    rows = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id", "embedding")
    scaled = cut_lineage(rows.select("id", F.transform("vector", lambda x: _floor(x * SCALE)).alias("vector")))
    return top_products(scaled.filter(F.pmod("id", F.lit(QUERY_STEP)) == 0), scaled, NEIGHBORS)
