"""Removal of passages that occurred before, byte by byte, at any offset.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.

As in suffix sorting with a difference cover, only a sample of the positions is
compared, chosen so that any two equal strings of ``LENGTH`` bytes hold a sampled
position at the same distance from their starts; all other positions are decided
through the sampled one they reach.  Residues of the position would need two
thirds of all suffixes in the sample.  Here the text itself chooses: of each
string of ``LENGTH`` bytes, the place of its lowest hashed ``SEED``-byte word is
sampled, about one position in thirty-five.

1. Name each sample by its seed word, and hash its context: all strings that it
   stands for.  A sample whose name is unique repeats nothing.
2. Equal contexts repeat as a whole, except the first.
3. Where one name has several contexts, name their strings anew by a longer word
   around the sampled place, which hardly repeats by chance.  Equal runs of
   strings repeat as a whole again; where one longer name has several runs,
   compare the strings of the first of each one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.textarrays import byte_view, pieces, prefix_codes, span_hashes
from wordloom.session import work_path
from wordloom.sources.tables import table_path

LENGTH = 100
SEED = 32
# Each string holds this many bytes more on one side of its seed word at least.
REACH = (LENGTH - SEED) // 2
_SECTION = 1 << 20
# Contexts named anew at once.
_CONTEXTS = 10_000
# Samples that a task gathers before it hands them on.
_GATHERED = 1_000_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def samples(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, firsts, lasts): each sampled place and the first and last string start that it stands for."""
    found = []
    for low in range(0, max(0, len(data) - LENGTH + 1), _SECTION - LENGTH + 1):
        high = min(len(data), low + _SECTION)
        if high - low < LENGTH:
            break
        starts = np.arange(low, high - SEED + 1)
        hashes = span_hashes(sums, starts, starts + SEED)
        # Hash above, place below: of equal words the leftmost counts.
        ranked = (hashes & ~np.uint64(_SECTION - 1)) | (starts - low).astype(np.uint64)
        least = _sliding_least(ranked, LENGTH - SEED + 1)
        places = low + (least & np.uint64(_SECTION - 1)).astype(np.int64)
        begins = np.arange(low, low + len(places))
        ends = offsets[np.searchsorted(offsets, begins, side="right").clip(max=len(offsets) - 1)]
        inside = begins + LENGTH <= ends
        begins, places, ends = begins[inside], places[inside], ends[inside]
        if len(begins):
            fresh = np.ones(len(begins), bool)
            fresh[1:] = (places[1:] != places[:-1]) | (begins[1:] != begins[:-1] + 1) | (ends[1:] != ends[:-1])
            at = np.flatnonzero(fresh)
            found.append((places[at], begins[at], begins[np.append(at[1:], len(begins)) - 1]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _named(shards: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Samples with the hashes of their seed word (name) and context, packed by the shard that owns the name.

        Contexts that a task met before repeat for certain, and where it sees
        several contexts of a name their strings must be compared; these samples
        go by their context to the shards below 0.  Of each name or context a
        shard gets one unsettled sample from a task at most.
        """
        waiting: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*waiting, strict=True)]
            waiting.clear()
            order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
            names, contexts, docs, firsts, counts = (x[order] for x in columns)
            new_name = np.append(True, names[1:] != names[:-1])
            new_context = new_name | np.append(True, contexts[1:] != contexts[:-1])
            several = np.bincount(np.cumsum(new_name) - 1, new_context)[np.cumsum(new_name) - 1] > 1
            kinds = np.where(~new_context, AGAIN, np.where(several, UNSURE, ASKED)).astype(np.int8)
            # A name with several contexts still tells its shard so, by a sample without a document.
            told = new_name & several
            names, contexts, docs, firsts, counts = (
                np.append(x, x[told]) for x in (names, contexts, docs, firsts, counts)
            )
            kinds = np.append(kinds, np.full(told.sum(), TOLD, np.int8))
            shard = (names % np.uint64(shards)).astype(np.int64)
            shard = np.where((kinds == AGAIN) | (kinds == UNSURE), -1 - (contexts % np.uint64(shards)).astype(np.int64), shard)
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0))
            packed = []
            for a, b in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
                own = order[a:b]
                packed.append((int(shard[own[0]]), *(x[own].tobytes() for x in (names, contexts, docs, firsts, counts, kinds))))
            types = [pa.int32()] + [pa.binary()] * 6
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*packed, strict=True), types, strict=True)], _PACKED)

        for batch in batches:
            for start, stop in pieces(batch.column(1), _SECTION):
                data, offsets = byte_view(batch.column(1).slice(start, stop - start))
                sums = prefix_codes(data)
                places, firsts, lasts = samples(data, offsets, sums)
                rows = np.searchsorted(offsets, firsts, side="right") - 1
                waiting.append((
                    span_hashes(sums, places, places + SEED), span_hashes(sums, firsts, lasts + LENGTH),
                    np.asarray(batch.column(0).slice(start, stop - start))[rows],
                    (firsts - offsets[rows]).astype(np.int32), (lasts - firsts).astype(np.uint8),
                ))
                if sum(len(x[0]) for x in waiting) > _GATHERED:
                    yield flush()
        if any(len(x[0]) for x in waiting):
            yield flush()

    return gather


ASKED, AGAIN, UNSURE, TOLD = range(4)
_PACKED = ["shard", "names", "contexts", "docs", "firsts", "counts", "kinds"]
_TYPES = np.uint64, np.uint64, np.int64, np.int32, np.uint8, np.int8


def _settled(rows: pa.Table) -> pa.Table:
    """(id, first, last, again) of a shard's samples that repeat, or whose strings must be compared."""
    names, contexts, docs, firsts, counts, kinds = (
        np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in zip(_PACKED[1:], _TYPES, strict=True)
    )
    order = np.lexsort((firsts, docs, contexts, names))
    names, contexts, docs, firsts, counts, kinds = (x[order] for x in (names, contexts, docs, firsts, counts, kinds))
    new_name = np.append(True, names[1:] != names[:-1])
    new_context = new_name | np.append(True, contexts[1:] != contexts[:-1])
    if rows["shard"][0].as_py() >= 0:
        # A told name has contexts elsewhere; the sample that tells it stands for none here.
        name, told = np.cumsum(new_name) - 1, kinds == TOLD
        several = (np.bincount(name, new_context) > 1) | (np.bincount(name, told) > 0)
        real = np.flatnonzero(~told)
        first = np.zeros(len(names), bool)
        first[real] = np.append(True, (names[real][1:] != names[real][:-1]) | (contexts[real][1:] != contexts[real][:-1]))[: len(real)]
        kinds = np.where(told, TOLD, np.where(~first, AGAIN, np.where(several[name], UNSURE, ASKED)))
    else:
        kinds = np.where(new_context & (kinds == UNSURE), UNSURE, AGAIN)
    kept = (kinds == AGAIN) | (kinds == UNSURE)
    last = firsts[kept] + counts[kept].astype(np.int32)
    return pa.table([docs[kept], firsts[kept], last, kinds[kept] == AGAIN], ["id", "first", "last", "again"])


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read again; smaller there than a checkpoint."""
    path = work_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, run, id, first, last, bytes): the strings of each listed context, parted by the side on which they reach farther.

    All strings of a part hold the seed word and the ``REACH`` bytes on that
    side of it; ``word`` is the hash of both, ``run`` that of all bytes.  Strings
    of parts with different words differ.
    """
    window = np.arange(LENGTH - SEED + 1)
    for batch in batches:
        for row in range(len(batch)):
            data, _ = byte_view(batch.column("text").slice(row, 1))
            sums = prefix_codes(data)
            spans = batch.column("spans")[row].values
            for k in range(0, len(spans), _CONTEXTS):
                firsts, lasts = (np.asarray(spans.field(c)[k : k + _CONTEXTS]).astype(np.int64) for c in ("first", "last"))
                words = firsts[:, None] + window
                places = firsts + (span_hashes(sums, words, words + SEED) & ~np.uint64(_SECTION - 1)).argmin(axis=1)
                before = places - REACH
                begins = np.concatenate([firsts, np.maximum(firsts, before + 1)])
                ends = np.concatenate([np.minimum(lasts, before), lasts]) + LENGTH
                held = np.concatenate([before, places])
                some = begins + LENGTH <= ends
                begins, ends, held = begins[some], ends[some], held[some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(sums, held, held + SEED + REACH).view(np.int64)), pa.array(span_hashes(sums, begins, ends).view(np.int64)),
                    pa.array(np.full(len(begins), batch.column("id")[row].as_py())), pa.array(begins, pa.int32()), pa.array(ends - LENGTH, pa.int32()),
                    pa.array([data[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary()),
                ], ["word", "run", "id", "first", "last", "bytes"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string, id, start) for each string of each part."""
    for batch in batches:
        for start, stop in pieces(batch.column("bytes")):
            part = batch.slice(start, stop - start)
            data, offsets = byte_view(part.column("bytes"))
            counts = np.diff(offsets) - LENGTH + 1
            rows = np.repeat(np.arange(len(part)), counts)
            turn = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            begins = offsets[rows] + turn
            hashes = span_hashes(prefix_codes(data), begins, begins + LENGTH)
            starts = np.asarray(part.column("first"))[rows] + turn
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), part.column("id").take(pa.array(rows)), pa.array(starts, pa.int32())], ["string", "id", "start"]
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_removed, n_spans, kept) for each text and its removed spans [first, last + LENGTH)."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            pairs = spans.values
            if pairs is not None and len(pairs):
                np.add.at(edges, np.asarray(pairs.field("first")), 1)
                np.add.at(edges, np.asarray(pairs.field("last")) + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            rows.append((int(gone.sum()), int(begins.sum()), data[~gone].tobytes()))
        removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for each document, kept being the remaining bytes.

    A null text is empty.  Rows that repeat an id are one document, with the
    largest text; rows without an id are left out.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.filter("id is not null")
    if not texts.groupBy("id").count().filter("count > 1").isEmpty():
        texts = _stored(texts.groupBy("id").agg(F.max("text").alias("text")), "texts")
    packed = texts.mapInArrow(_named(shards), "shard int, names binary, contexts binary, docs binary, firsts binary, counts binary, kinds binary")
    found = _stored(packed.groupBy("shard").applyInArrow(_settled, "id long, first int, last int, again boolean"), "samples")

    span = F.struct("first", "last")
    unsure = found.filter(~F.col("again")).groupBy("id").agg(F.collect_list(span).alias("spans"))
    parts = _stored(texts.join(unsure, "id").mapInArrow(_parts, "word long, run long, id long, first int, last int, bytes binary"), "parts")
    runs = _stored(parts.groupBy("word", "run").agg(F.min(F.struct("id", "first")).alias("one"), F.count(F.lit(1)).alias("n")), "runs")
    one = F.struct("id", "first")
    repeated = parts.join(runs.filter("n > 1"), ["word", "run"]).filter(one != F.col("one")).select("id", "first", "last")
    several = runs.groupBy("word").count().filter("count > 1")
    compared = runs.join(several, "word", "left_semi").select("one.id", "one.first", "word", "run")
    strings = parts.join(compared, ["id", "first", "word", "run"], "left_semi").mapInArrow(_strings, "string long, id long, start int")
    strings = _stored(strings, "strings")
    earliest = strings.groupBy("string").agg(F.min(F.struct("id", "start")).alias("one"))
    later = strings.join(earliest, "string").filter("id != one.id or start != one.start")
    later = later.select("id", F.col("start").alias("first"), F.col("start").alias("last"))
    spans = found.filter("again").select("id", "first", "last").union(repeated).union(later).groupBy("id").agg(F.collect_list(span).alias("spans"))

    cut = texts.join(spans, "id", "left").select("id", F.col("text").cast("binary").alias("text"), "spans").mapInArrow(
        _cut, "id long, n_removed long, n_spans long, kept binary"
    )
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes")
    return cut.select(F.col("id").alias(id_col), n_bytes, "n_removed", "n_spans", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes or more that occurred before."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    cut = remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
