"""Near-equal vectors of one label, found by a forest of random-projection trees.

Each tree cuts the vectors of a label again and again at the median of a random
projection.  Vectors close to a cut go to both sides, so near neighbours part
rarely, and hardly ever in every tree.  The vectors of each leaf are compared
by cosine, and the links of a leaf are reduced to one star for each connected
part before they leave it.  The stars of all leaves are united to components,
and inside each component every pair is compared once more, so that link counts
are complete.

Equal vectors are compared as one.  Leaves and components of any size are
compared in pairs of blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.components import components
from wordloom.llm.vectors import matrix, usable_vectors
from wordloom.session import cut_lineage
from wordloom.sources.tables import table_path

SIMILARITY = 0.98
TREES = 6
LEAF = 1_024
# Rows of a node that its cuts are fitted on, at most (in expectation), and cuts from root to leaf fitted at once.
SAMPLE, DEPTH = 2_048, 5
# Half-width of the band around a cut that goes to both sides, in expected distances of the least similar linked pair.
SPILL = 0.5
# A node whose larger side would keep more than this share is not cut: its vectors are too alike.
KEPT_SHARE = 0.8


def _direction(node: int, size: int) -> np.ndarray:
    """The random direction on which a node's vectors are cut."""
    direction = np.random.default_rng(node & (2**63 - 1)).standard_normal(size)
    return direction / np.linalg.norm(direction)


def _children(node: int) -> tuple[int, int]:
    """Ids of the two sides of a cut: pseudo-random 64-bit numbers, like the node's own."""
    left, right = np.random.default_rng(node & (2**63 - 1)).bit_generator.random_raw(2)
    return int(np.int64(left)), int(np.int64(right))


def _margin(similarity: float, size: int) -> float:
    """Unit vectors of that cosine differ by about this much on a random direction."""
    return SPILL * np.sqrt(2 * (1 - similarity) / size)


def _sides(vectors: np.ndarray, node: int, cut: float, margin: float) -> tuple[np.ndarray, np.ndarray]:
    places = vectors @ _direction(node, vectors.shape[1])
    return places <= cut + margin, places >= cut - margin


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_cuts(similarity: float):
    def fit(rows: pa.Table) -> pa.Table:
        """(root, node, cut) for a root node and those below it, from a sample of its vectors."""
        vectors, root = _unit(matrix(rows["vector"])), rows["node"][0].as_py()
        margin, found = _margin(similarity, vectors.shape[1]), []
        waiting = [(root, vectors, len(vectors) * LEAF / rows["rows"][0].as_py(), 0)]
        while waiting:
            node, own, enough, depth = waiting.pop()
            if depth == DEPTH or len(own) <= max(enough, 8):
                continue
            cut = float(np.median(own @ _direction(node, own.shape[1])))
            sides = _sides(own, node, cut, margin)
            if max(side.sum() for side in sides) <= KEPT_SHARE * len(own):
                found.append((root, node, cut))
                waiting += [(child, own[side], enough, depth + 1) for child, side in zip(_children(node), sides, strict=True)]
        return pa.table(list(zip(*found, strict=True)) or [[], [], []], schema=pa.schema([("root", pa.int64()), ("at", pa.int64()), ("cut", pa.float64())]))

    return fit


def _route(similarity: float):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Follow the cuts of each row's node; a row leaves once for each leaf it reaches."""
        for batch in batches:
            nodes = np.asarray(batch.column("node"))
            out_rows, out_nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            _, first, which = np.unique(nodes, return_index=True, return_inverse=True)
            for k, example in enumerate(first.tolist()):
                cuts = dict(batch.column("cuts")[example].as_py())
                rows = np.flatnonzero(which == k)
                vectors = _unit(matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))])))
                waiting = [(int(nodes[example]), np.arange(len(rows)))]
                while waiting:
                    node, own = waiting.pop()
                    if node in cuts and len(own):
                        sides = _sides(vectors[own], node, cuts[node], _margin(similarity, vectors.shape[1]))
                        waiting += [(child, own[side]) for child, side in zip(_children(node), sides, strict=True)]
                    else:
                        out_rows.append(rows[own])
                        out_nodes.append(np.full(len(own), node))
            chosen = pa.array(np.concatenate(out_rows))
            columns = [batch.column(c).take(chosen) for c in ("id", "n", "vector")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(out_nodes))], ["id", "n", "vector", "node"])

    return route


def forest_leaves(rows: DataFrame, similarity: float) -> DataFrame:
    """(id, n, vector, node): each row (id, n, group, vector) in its leaves of every tree."""
    trees = F.explode(F.array(*(F.lit(t) for t in range(TREES))))
    open_rows = rows.withColumn("tree", trees).select("id", "n", "vector", F.xxhash64("tree", "group", F.size("vector")).alias("node"))
    leaves = []
    while True:
        open_rows = cut_lineage(open_rows)
        sizes = open_rows.groupBy("node").agg(F.count(F.lit(1)).alias("rows"))
        sampled = open_rows.join(sizes.filter(F.col("rows") > LEAF), "node").filter(
            F.pmod(F.xxhash64("id", "node"), F.col("rows")) < SAMPLE
        )
        cuts = sampled.groupBy("node").applyInArrow(_fit_cuts(similarity), "root long, at long, cut double")
        cuts = cut_lineage(cuts.groupBy(F.col("root").alias("node")).agg(F.map_from_entries(F.collect_list(F.struct("at", "cut"))).alias("cuts")))
        leaves.append(open_rows.join(cuts, "node", "left_anti").select("id", "n", "vector", "node"))
        if cuts.isEmpty():
            break
        open_rows = open_rows.join(cuts, "node").mapInArrow(_route(similarity), "id long, n long, vector array<double>, node long")
    out = leaves[0]
    for part in leaves[1:]:
        out = out.union(part)
    return out


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Add (low, high, block): every two rows of a group share one pair of blocks (low, high)."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / LEAF).alias("blocks")).filter("blocks >= 1")
    block: Column = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = rows.join(sizes, group).withColumn("block", block)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")


def _links(rows: pa.Table, similarity: float) -> np.ndarray:
    """Which rows of a pair of blocks are linked; pairs inside one block count in its own cell only."""
    vectors = _unit(matrix(rows["vector"]))
    linked = vectors @ vectors.T >= similarity
    np.fill_diagonal(linked, False)
    if rows["low"][0].as_py() != rows["high"][0].as_py():
        block = np.asarray(rows["block"])
        linked &= block[:, None] != block
    return linked


def _stars(similarity: float):
    def stars(rows: pa.Table) -> pa.Table:
        """(a, b): each linked row and the smallest one that it reaches inside these blocks."""
        ids, linked = np.asarray(rows["id"]), _links(rows, similarity)
        own = np.flatnonzero(linked.any(axis=1))
        ids, linked = ids[own], linked[np.ix_(own, own)]
        least = ids
        while len(ids):
            lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
            if (lower == least).all():
                break
            least = lower
        return pa.table([ids, least], ["a", "b"])

    return stars


def _counts(similarity: float):
    def counts(rows: pa.Table) -> pa.Table:
        """(id, links): how many vectors each row is linked with inside these blocks."""
        linked = _links(rows, similarity)
        return pa.table([rows["id"].combine_chunks(), pa.array((linked @ np.asarray(rows["n"]).astype(float)).astype(np.int64))], ["id", "links"])

    return counts


def near_equal_vectors(
    rows: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id, kept) for each id of ``rows``.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``similarity``.  A null label, a zero vector, or one with a null or
    non-finite component links with nothing.  A null id has a null component
    and is kept.
    """
    clean = usable_vectors(rows.withColumn("group", F.col(label_col)), id_col, vector_col, "group")
    clean = cut_lineage(clean.filter(F.col("group").isNotNull() & F.exists("vector", lambda x: x != 0)))
    # -0.0 + 0.0 is 0.0, so equal vectors are equal bytes.
    clean = clean.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    key = F.xxhash64("group", "vector"), F.sha2(F.to_json(F.struct("vector")), 256)
    clean = clean.select("id", "group", "vector", F.concat_ws("-", key[0].cast("string"), key[1]).alias("key"))
    equal = cut_lineage(clean.groupBy("group", "key").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("vector").alias("vector")
    ))
    single = equal.select(F.col("first").alias("id"), "n", "group", "vector")
    leaves = in_blocks(forest_leaves(single, similarity), "node")
    stars = leaves.groupBy("node", "low", "high").applyInArrow(_stars(similarity), "a long, b long")
    parts = cut_lineage(components(stars).toDF("id", "component"))
    members = in_blocks(single.join(parts, "id"), "component")
    links = members.groupBy("component", "low", "high").applyInArrow(_counts(similarity), "id long, links long")
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = equal.select("group", "key", "n", F.col("first").alias("id")).join(parts, "id", "left").join(links, "id", "left").select(
        "group", "key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component")
    )
    each = clean.select("id", "group", "key").join(found, ["group", "key"]).select("id", "links", "component")
    ids = rows.select(F.col(id_col).alias("id")).distinct()
    component = F.coalesce("component", "id")
    return ids.join(each, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal stored vectors, and the one of each group that stays."""
    return near_equal_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
