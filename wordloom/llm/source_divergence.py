"""How far the word use of each source is from that of the others of its language.

Each source is a column of counts over the vocabulary of its language.  Words with
equal counts in all sources are put together, and these groups are sorted, so that
equal counts stand in long runs.  The columns are run-length encoded.  For two
sources the boundaries of their runs are intersected; between two boundaries both
counts are constant, so one difference times the length covers all words there.

The sorted vocabulary is cut into blocks, one for each task.  No task holds all of
it, and since sums over blocks are exact, no result depends on the cuts.  All
arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.llm.textarrays import byte_view, lower_ascii, pieces, prefix_codes, span_hashes, word_spans
from wordloom.session import cut_lineage
from wordloom.sources.tables import table_path

# A language keeps the terms that so many of its documents hold.
LEAST_DOCS = 30
TOP_TERMS = 50
# Added to each count, and the unit of shares.
SMOOTHING, UNIT = 5, 1_000_000_000
# Sources whose pairs one task compares, and groups of words that it unfolds at once.
_SLICE, _UNFOLDED = 64, 4096
# Letters of any alphabet: A to Z and a to z, and every byte of characters beyond ASCII.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of runs of texts."""
    for batch in batches:
        for start, stop in pieces(batch.column("text")):
            part = batch.slice(start, stop - start)
            data, offsets = byte_view(part.column("text"))
            data = np.where(_IN_TERM[data], lower_ascii(data), np.uint8(32))
            begins, ends, rows = word_spans(data, offsets)
            if not len(begins):
                continue
            langs, sources = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
            _, first, term = np.unique(span_hashes(prefix_codes(data), begins, ends), return_index=True, return_inverse=True)
            texts, times = np.unique(rows * len(first) + term, return_counts=True)
            keys, which = np.unique(group[texts // len(first)] * len(first) + texts % len(first), return_inverse=True)
            group, term = keys // len(first), first[keys % len(first)]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                _strings(data, begins[term], ends[term]),
                pa.array(np.bincount(which, times).astype(np.int64)), pa.array(np.bincount(which)),
            ], ["lang", "source", "term", "n", "docs"])


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as an array of strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    places = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)
    return pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])])


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * (count + SMOOTHING) / total), three digits at a time, so that no product overflows."""
    rest = counts + SMOOTHING
    found = rest // total
    for _ in range(3):
        rest = rest % total * 1000
        found = found * 1000 + rest // total
    return 1 + found


def run_lengths(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first places, values) of the runs of equal values."""
    starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
    return starts, column[starts]


def _pair_sums(rows: pa.Table, sides: pa.Table) -> pa.Table:
    """(lang, source, item, value): differences of each source of a slice from all others, over one block of words."""
    names, n = sides["source"].to_pylist(), len(sides)
    place = {name: k for k, name in enumerate(names)}
    own, totals = sides["own"].to_pylist(), sides["total"].to_pylist()
    sums = np.zeros((n, n), np.int64)
    for k in range(0, len(rows), _UNFOLDED):
        part = rows.slice(k, _UNFOLDED)
        words = np.concatenate([[0], np.cumsum(np.asarray(part["words"]))])
        columns = np.zeros((n, len(part)), np.int64)
        for at, uses in enumerate(part["uses"].to_pylist()):
            for use in uses:
                columns[place[use["source"]], at] = use["n"]
        runs = [run_lengths(column) for column in columns]
        runs = [(starts, shares(counts, total)) for (starts, counts), total in zip(runs, totals, strict=True)]
        for a in range(n):
            for b in range(n) if own[a] else ():
                if a != b:
                    cuts = np.union1d(runs[a][0], runs[b][0])
                    p, q = (values[np.searchsorted(starts, cuts, side="right") - 1] for starts, values in (runs[a], runs[b]))
                    lengths = np.diff(words[np.append(cuts, len(part))])
                    sums[a, b] += int((np.abs(p - q) * lengths).sum())
    a, b = np.nonzero(np.asarray(own)[:, None] & ~np.eye(n, dtype=bool))
    source = sides["source"].combine_chunks()
    lang = pa.repeat(sides["lang"][0], len(a)) if n else sides["lang"]
    return pa.table([lang, source.take(pa.array(a)), source.take(pa.array(b)), pa.array(sums[a, b])], ["lang", "source", "item", "value"])


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", least_docs: int = LEAST_DOCS, top: int = TOP_TERMS
) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` has every other source of the language and the summed difference
    of their word shares, in billionths.  Part ``term`` has the ``top`` words that
    the source uses more than its language does.  Terms are runs of letters,
    A to Z in lower case, that ``least_docs`` documents of the language hold.
    Null texts, languages and sources count as empty ones; a source without terms
    has all pairs too, and repeated rows count each.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    docs = docs.select(*columns)
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    uses = F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses")
    words = counts.groupBy("lang", "term").agg(uses, F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = cut_lineage(words.filter(F.col("docs") >= least_docs).select("lang", "term", "n", "uses"))

    used = words.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("lang_n"))
    sources = docs.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    more = F.coalesce("words", F.lit(0)) * SMOOTHING
    sides = sources.join(langs, "lang", "left").select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + more).alias("total"), (F.coalesce("lang_n", F.lit(0)) + more).alias("lang_total")
    )
    sides = cut_lineage(sides)
    pairs = _pairs(words, sides).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    used = used.join(sides, ["lang", "source"])
    above = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", place).union(above.filter("value > 0").select("*", place).filter(F.col("rank") <= top))


def _share(count: str, total: str):
    """The same as ``shares``, as a column."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * ({count} + {SMOOTHING})) div {total}")


def _pairs(words: DataFrame, sides: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all ordered pairs of sources of a language."""
    alike = words.groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("words"))
    # The first counts tell nearly all groups apart, and keep the keys short that Spark samples for its ranges.
    ordered = alike.repartitionByRange("lang", F.slice("uses", 1, 2), F.xxhash64("uses")).sortWithinPartitions("lang", "uses")
    ordered = cut_lineage(ordered.withColumn("block", F.spark_partition_id()))
    # Each source is compared in one slice; block -1 has no words, and gives languages without terms their pairs.
    slices = sides.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / _SLICE).cast("int").alias("slices"))
    tasks = ordered.select("lang", "block").distinct().union(sides.select("lang", F.lit(-1)).distinct())
    tasks = tasks.join(slices, "lang").select("lang", "block", "slices", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    own = F.pmod(F.hash("source"), "slices") == F.col("slice")
    compared = tasks.join(sides, "lang").select("lang", "block", "slice", "source", "total", own.alias("own"))
    keys = ["lang", "block", "slice"]
    blocks = ordered.join(tasks, ["lang", "block"]).select(*keys, "uses", "words")
    # Columns of both sides get new names once, so that Spark can tell them apart.
    blocks = blocks.toDF(*blocks.columns)
    sums = blocks.groupBy(*keys).cogroup(compared.groupBy(*keys)).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
