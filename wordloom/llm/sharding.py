"""Shards of even size from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash values.  A row goes to the
first node clockwise of its own hash.  A shard takes no more rows than it has
room for; those that overflow go on clockwise to the next node whose shard has
room.  So no shard is overfull, and another number of shards moves few rows.

Which rows overflow depends only on how many hash to each node.  These counts,
one for each virtual node, are all that leaves the cluster.  The rows are
numbered in ring order across all tasks, and runs of numbers get their shards.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from wordloom.llm.textarrays import mix
from wordloom.operators.numbering import number_rows
from wordloom.sources.tables import table_path

SHARDS = 8
# Virtual nodes of each shard; more of them spread the rows more evenly before any overflow.
NODES = 128


def ring(shards: int, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """(positions, shards) of all virtual nodes, in ring order; those of a shard never depend on the others."""
    owners = np.repeat(np.arange(shards), nodes)
    keys = (owners.astype(np.uint64) << np.uint64(32)) + np.tile(np.arange(1, nodes + 1, dtype=np.uint64), shards)
    positions = mix(mix(keys)).view(np.int64)
    order = np.argsort(positions, kind="stable")
    return positions[order], owners[order]


def fill(counts: np.ndarray, owners: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (first row, rows, shard) that place all rows, numbered in ring order.

    ``counts`` tells how many rows hash to each node.  Each node first takes its
    own rows, as far as its shard has room; what is left goes on clockwise.
    """
    room, runs, waiting = room.copy(), [], deque()
    begins = np.cumsum(counts) - counts
    own = np.zeros(len(counts), np.int64)
    for node, shard in enumerate(owners):
        own[node] = min(counts[node], room[shard])
        room[shard] -= own[node]
        runs.append((int(begins[node]), int(own[node]), int(shard)))
    for lap in range(2):
        for node, shard in enumerate(owners):
            if lap == 0 and counts[node] > own[node]:
                waiting.append((int(begins[node] + own[node]), int(counts[node] - own[node])))
            while waiting and room[shard]:
                first, rows = waiting.popleft()
                taken = int(min(rows, room[shard]))
                room[shard] -= taken
                runs.append((first, taken, int(shard)))
                if taken < rows:
                    waiting.appendleft((first + taken, rows - taken))
    return sorted(run for run in runs if run[1])


def assign_shards(rows: DataFrame, shards: int = SHARDS, slack: float = 0.0, id_col: str = "doc_id", nodes: int = NODES) -> DataFrame:
    """The rows with their ``shard`` and ``slot``, the place in the shard, from 0 without gaps.

    A shard takes up to ``1 + slack`` times its even share of the rows.  Without
    slack the numbers of rows are at most one apart; with more, fewer rows move
    when the table grows or shards are added.  A null id is an id like any
    other, and rows that repeat one are placed each.  Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    positions, owners = ring(shards, nodes)
    place = F.xxhash64(F.lit("ring"), F.col(id_col).cast("string"))
    numbered = number_rows(rows.select(F.struct("*").alias("row"), place.alias("place")), [F.col("place"), F.col(f"row.`{id_col}`")], "number")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(positions), np.int64)
        for batch in batches:
            node = np.searchsorted(positions, np.asarray(batch.column(0))) % len(positions)
            found += np.bincount(node, minlength=len(positions))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["node", "n"])

    counts = np.zeros(len(positions), np.int64)
    for node, n in numbered.select("place").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n")).collect():
        counts[node] = n
    # Rows behind the last node belong to the first one, but have the highest numbers.
    behind = int(numbered.filter(F.col("place") > int(positions[-1])).count())
    total = int(counts.sum())
    allowed = max(total, int((1 + slack) * total))
    runs = fill(counts, owners, allowed // shards + (np.arange(shards) < allowed % shards))
    begins, sizes, shard = (np.array(x, np.int64) for x in zip(*runs, strict=True)) if runs else (np.zeros(0, np.int64),) * 3
    slots = np.zeros(len(runs), np.int64)
    for k in range(shards):
        own = shard == k
        slots[own] = np.cumsum(sizes[own]) - sizes[own]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = (np.asarray(batch.column(1)) + behind) % max(total, 1)
            run = np.searchsorted(begins, number, side="right") - 1
            arrays = [batch.column(0), pa.array(shard[run].astype(np.int32)), pa.array(slots[run] + number - begins[run])]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "shard", "slot"])

    schema = StructType().add("row", numbered.schema["row"].dataType).add("shard", IntegerType()).add("slot", LongType())
    return numbered.select("row", "number").mapInArrow(assign, schema).select("row.*", "shard", "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows that have their ``shard`` and ``slot`` as Parquet, one folder for each shard, in order of the slots."""
    order = [F.col("shard"), F.col("slot")]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of eight shards that hold equally many; with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sizes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
