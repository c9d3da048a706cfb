"""Language-model scores of texts from a probabilistic suffix tree.

The tree holds contexts of up to three words.  A context counts if the texts use
it ``LEAST_COUNT`` times, however many texts there are, and is kept only if what
follows it diverges enough from what follows its shorter suffix.  Its
distribution is smoothed towards that suffix's.  A word is scored in the state of
the longest kept context before it.

The tree grows with the texts, so it stays distributed.  The texts are cut into
words once and stored in parts, each word as its number in the part.  Each part
asks the shards that own its word sequences how often all texts use them, once
for each distinct sequence, and gets back what it cannot know itself.  Words come first, then longer sequences, only where the context is
frequent and the shorter sequence may be used elsewhere.  As a sequence is the
context of the word after it, its count serves twice.  The answers are stored by
part, like the texts, so that no later step moves them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.sampling import fold
from wordloom.llm.textarrays import byte_view, lower_ascii, mix, pieces, prefix_codes, span_hashes, word_spans
from wordloom.session import bucketed_table, cut_lineage, drop_table, release_finished, work_path
from wordloom.sources.tables import table_path

FOLDS, HELD_OUT = 7, 2
DEPTH = 3
# A context counts if the learning texts use it so often.
LEAST_COUNT = 5
# Gain in nats that a context must bring over its shorter suffix, each word predicted from the others.
DIVERGENCE = 2.0
# The shorter suffix's distribution weighs as this power of a context's count; its different followers grow about so.
SPREAD = 0.75
# Gains are summed as whole multiples of this part of a nat, so that their order doesn't matter.
_UNITS = 1 << 10
# Hash that stands for the end of a text among those of words, and before its first word.  Hashes have 63 bits.
_END_WORD = np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
_PART_BYTES, _RUN_TOKENS = 16 << 20, 1 << 18
_ASKED = "shard int, part long, keys binary, counts binary"
_KNOWN = "part long, kept boolean, keys binary, counts binary"


def tokens(texts: pa.Array) -> np.ndarray:
    """The hashes of the words of all texts, with one end after those of each text."""
    data, offsets = byte_view(texts)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(prefix_codes(data), starts, ends) >> _ONE
    return np.insert(words, np.cumsum(np.bincount(rows, minlength=len(texts))), _END_WORD)


def _bytes(values: np.ndarray) -> bytes:
    """Compressed values: the first bytes of all, then the second ones and so on, as small numbers shrink well that way."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _values(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, planes.size // np.dtype(kind).itemsize).T).view(kind).ravel()


def _key_bytes(keys: np.ndarray) -> bytes:
    """Ascending keys, each as the difference from the one before."""
    return _bytes(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(_values(data, np.uint64), dtype=np.uint64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_values(x, kind) for x in column.to_pylist())])


def _joined_keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(_keys, column.to_pylist())])


def _table(rows: list[tuple], names: str = "shard part keys counts") -> pa.Table:
    kinds = {"shard": pa.int32(), "part": pa.int64(), "kept": pa.bool_(), "keys": pa.binary(), "counts": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names.split())
    return pa.table({name: pa.array(x, kinds[name]) for name, x in zip(names.split(), columns, strict=True)})


def _packed(part: int, shards: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Rows (shard, part, keys, values) of distinct ascending keys; each shard owns one range of them."""
    cuts = np.searchsorted(keys, np.arange(1, shards, dtype=np.uint64) * np.uint64(2**63 // shards))
    cuts = [0, *cuts.tolist(), len(keys)]
    return _table([(k, part, _key_bytes(keys[a:b]), _bytes(values[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a])


def _stored_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, ids, learns, words, numbers) for runs of a task's texts of about ``_PART_BYTES`` together.

    ``words`` holds the hash of each different word in order of first use, the
    end first, and ``numbers`` the place there of every word of the texts.
    """
    part = size = 0
    waiting: list[tuple] = []

    def stored() -> pa.RecordBatch:
        ids, learns, words = zip(*waiting, strict=True)
        coded = pa.array(np.concatenate([[_END_WORD], *words])).dictionary_encode()
        ids, numbers = pa.concat_arrays(ids), np.asarray(coded.indices)[1:]
        row = [
            pa.array([(task << 24) + part]), pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([_bytes(np.concatenate(learns))]),
            pa.array([_bytes(np.asarray(coded.dictionary))]), pa.array([_bytes(numbers)]),
        ]
        return pa.RecordBatch.from_arrays(row, ["part", "ids", "learns", "words", "numbers"])

    for batch in batches:
        for start, stop in pieces(batch.column("text")):
            run = batch.slice(start, stop - start)
            task = run.column("task")[0].as_py()
            waiting.append((run.column("id"), np.asarray(run.column("learns")).astype(np.uint8), tokens(run.column("text"))))
            size += len(byte_view(run.column("text"))[0])
            if size > _PART_BYTES:
                yield stored()
                waiting.clear()
                part, size = part + 1, 0
    if waiting:
        yield stored()


class Told:
    """What a part was told: the counts of word sequences over all texts, and which contexts are kept.

    Each sequence has a place, and all those that nothing was told of share the last one.
    """

    def __init__(self, known: pa.Table | None):
        known = _table([], "part kept keys counts") if known is None else known
        counts, kept = known.filter(pc.invert(known["kept"])), known.filter(known["kept"])
        keys = _joined_keys(counts["keys"])
        order = np.argsort(keys)
        self.missing = len(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.counts = np.append(_joined(counts["counts"], np.int64)[order], 0)
        self.kept = np.zeros(len(self.keys), bool)
        self.kept[np.searchsorted(self.keys, _joined_keys(kept["keys"]))] = True
        # Hashes are spread evenly, so their first bits tell about where each one stands.
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(63 - bits)
        self.begins = np.searchsorted(self.keys[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def places(self, keys: np.ndarray) -> np.ndarray:
        at = self.begins[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return np.where(self.keys[at] == keys, at, np.int32(self.missing))

    def uses(self, places: np.ndarray, learns: np.ndarray) -> np.ndarray:
        """A sequence that nothing was told of occurs only here: once if the text is learned from, else never."""
        return np.where(places < self.missing, self.counts[places], learns)


class Followed(NamedTuple):
    """Words (``at``) after a frequent context: the context's place and count, and the sequence of both with its count."""

    at: np.ndarray
    context: np.ndarray
    uses: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


class Run:
    """Consecutive texts of a part, before them an end as before every text."""

    def __init__(self, told: Told, words: np.ndarray, places: np.ndarray, numbers: np.ndarray, learns: np.ndarray):
        self.told, self.words = told, words[numbers]
        ends = numbers == 0
        self.texts = np.cumsum(ends) - ends - 1
        self.learns = learns[self.texts].astype(np.int64)
        self.begins = np.append(False, ends[:-1])
        self.places = places[numbers]
        self.counts = told.uses(self.places, self.learns)

    def contexts(self, depth: int, ask: bool = False) -> Iterator[Followed]:
        """The words that follow frequent contexts of each length from 1 to ``depth``.

        A sequence is asked for only if its shorter one is used elsewhere or
        again; with ``ask``, the longest sequences are just those to ask for.
        """
        at, keys, places, counts, missing = np.arange(len(self.words)), self.words, self.places, self.counts, self.told.missing
        for length in range(1, depth + 1):
            shorter = np.full(len(self.words), missing, places.dtype)
            shorter[at] = places
            some = np.flatnonzero(counts >= LEAST_COUNT)
            some = some[at[some] + 1 < len(self.words)]
            if length > 1:
                # A context of several words reaches back to the end before its text, no further.
                some = some[~self.begins[at[some] + 1]]
            if ask and length == depth:
                some = some[shorter[at[some] + 1] < missing]
            context, uses, at = places[some], counts[some], at[some] + 1
            keys = mix(keys[some] * _ODD + self.words[at]) >> _ONE
            places, counts = np.full(len(at), missing, places.dtype), self.learns[at]
            if not ask or length < depth:
                asked = np.flatnonzero(shorter[at] < missing)
                places[asked] = self.told.places(keys[asked])
                counts = self.told.uses(places, counts)
            yield Followed(at, context, uses, keys, counts)

    def chances(self, n_tokens: int, new: float) -> Iterator[tuple[Followed, np.ndarray, np.ndarray]]:
        """For each length of context, the chances of the words after it: by the shorter suffix, and by the context."""
        chance = self.unconditional(n_tokens, new)
        for found in self.contexts(DEPTH):
            lower, weight = chance[found.at], found.uses**SPREAD
            own = (found.counts + weight * lower) / (found.uses + weight)
            chance[found.at] = own
            yield found, lower, own

    def unconditional(self, n_tokens: int, new: float) -> np.ndarray:
        """The chance of each word without a context; all words never learned count as one."""
        return np.where(self.counts > 0, (1 - new) * self.counts / max(1, n_tokens), new)


def _runs(rows: pa.Table, told: Told) -> Iterator[tuple[slice, Run]]:
    """The texts of a part in runs of about ``_RUN_TOKENS``, or of one longer text."""
    for row in range(len(rows)):
        words, numbers = (_values(rows[c][row].as_py(), kind) for c, kind in (("words", np.uint64), ("numbers", np.int32)))
        learns, places = _values(rows["learns"][row].as_py(), np.uint8), told.places(words)
        borders = np.append(0, np.flatnonzero(numbers == 0) + 1)
        start = 0
        while start < len(learns):
            stop = max(start + 1, int(np.searchsorted(borders, borders[start] + _RUN_TOKENS, side="right")) - 1)
            run = np.append(np.int32(0), numbers[borders[start] : borders[stop]])
            yield slice(start, stop), Run(told, words, places, run, learns[start:stop])
            start = stop


def _part(rows: pa.Table) -> int:
    return rows["part"][0].as_py() if len(rows) else 0


def _asks(shards: int, length: int) -> Callable[[pa.Table, pa.Table | None], pa.Table]:
    """Ask for the sequences with contexts of this length, and tell how often the part's learning texts use them."""

    def ask(rows: pa.Table, known: pa.Table | None = None) -> pa.Table:
        # The last bit of each number tells whether the text is learned from.
        found = [np.zeros(0, np.uint64)]
        for _, run in _runs(rows, Told(known)):
            if length:
                *_, last = run.contexts(length, ask=True)
                keys, learns = last.keys, run.learns[last.at]
            else:
                keys, learns = run.words[1:], run.learns[1:]
            found.append(keys << _ONE | learns.astype(np.uint64))
        marked = np.concatenate(found)
        marked.sort()
        keys = marked >> _ONE
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        all_uses = np.diff(first, append=len(keys))
        uses = np.diff(np.append(0, np.cumsum((marked & _ONE).astype(np.int64)))[np.append(first, len(keys))])
        # The last bit tells that a text not learned from asks too.
        return _packed(_part(rows), shards, keys[first], (2 * uses + (all_uses > uses)).astype(np.uint32))

    return ask


def _answer(rows: pa.Table) -> pa.Table:
    """The counts over all parts, for each part that cannot know them; a row of part -1 sums them up."""
    lists = [_keys(x) for x in rows["keys"].to_pylist()]
    keys, which = np.unique(np.concatenate(lists), return_inverse=True)
    asked = _joined(rows["counts"], np.uint32)
    counts = np.bincount(which, asked >> 1, len(keys)).astype(np.int64)
    told = (counts > 1) | ((counts == 1) & (np.bincount(which, asked & 1, len(keys)) > 0))
    cuts = np.cumsum([0] + [len(x) for x in lists])
    found = []
    for part, a, b in zip(rows["part"].to_pylist(), cuts[:-1], cuts[1:], strict=True):
        own = which[a:b][told[which[a:b]]]
        if len(own):
            found.append((part, False, _key_bytes(keys[own]), _bytes(counts[own])))
    none = _key_bytes(keys[:0])
    found.append((-1, False, none, _bytes(np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()], np.int64))))
    return _table(found, "part kept keys counts")


def _gains(shards: int, n_tokens: int, new: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def gain(rows: pa.Table, known: pa.Table) -> pa.Table:
        """What each context of a part gains there over its shorter suffix."""
        told = Told(known)
        gains, used = np.zeros(len(told.keys)), np.zeros(len(told.keys), bool)
        for _, run in _runs(rows, told):
            for found, lower, _ in run.chances(n_tokens, new):
                weight = found.uses**SPREAD
                # Each word is predicted from the other uses of its context, so that a chance meeting gains nothing.
                own = np.log((np.maximum(found.counts - 1, 0) + weight * lower) / (found.uses - 1 + weight) / lower)
                gains += np.bincount(found.context, own * run.learns[found.at], len(gains))
                used[found.context] = True
        return _packed(_part(rows), shards, told.keys[used], np.rint(gains[used] * _UNITS).astype(np.int64))

    return gain


def _keeps(rows: pa.Table) -> pa.Table:
    """The contexts of each part that gain enough over all parts."""
    lists = [_keys(x) for x in rows["keys"].to_pylist()]
    keys, which = np.unique(np.concatenate(lists), return_inverse=True)
    kept = np.bincount(which, _joined(rows["counts"], np.int64), len(keys)) > DIVERGENCE * _UNITS
    found = []
    for part, own in zip(rows["part"].to_pylist(), lists, strict=True):
        own = own[kept[np.searchsorted(keys, own)]]
        if len(own):
            found.append((part, True, _key_bytes(own), b""))
    return _table(found, "part kept keys counts")


def _scores(n_tokens: int, n_words: int, new: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        told, found = Told(known), []
        for texts, run in _runs(rows, told):
            best = run.unconditional(n_tokens, new)
            for contexts, _, chance in run.chances(n_tokens, new):
                kept = told.kept[contexts.context]
                best[contexts.at[kept]] = chance[kept]
            n, of, times = texts.stop - texts.start, run.texts[1:], run.counts[1:]
            lengths = np.bincount(of, minlength=n)
            base = np.bincount(of, np.log10(times + 1.0), n) - lengths * np.log10(n_tokens + n_words + 1)
            found.append((lengths, np.bincount(of, times > 0, n).astype(np.int64), np.full(n, n_tokens), base, np.bincount(of, np.log10(best[1:]), n)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3 + [np.zeros(0)] * 2
        ids = pc.list_flatten(rows["ids"])
        return pa.table([ids, *columns], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, learns: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row.

    ``learns`` names a boolean column that tells which rows the model learns
    from; by default all.  Words are separated by white space, A-Z count as
    lower case, and each text has one end more; a null text has only that.
    ``score`` is the log10 probability under the model, where all words never
    learned count as one; ``base_score`` is that of single words with one added
    to each count.
    """
    spark = docs.sparkSession
    flag = F.lit(True) if learns is None else F.coalesce(F.col(learns), F.lit(False))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), flag.alias("learns"),
        F.spark_partition_id().cast("long").alias("task"),
    )
    kind = columns.schema["id"].dataType.simpleString()
    # Stored by part, the texts are never shuffled.
    stored = columns.mapInArrow(_stored_parts, f"part long, ids array<{kind}>, learns binary, words binary, numbers binary")
    texts, name = bucketed_table(stored, "part", shards, "scored_texts")
    by_part = texts.groupBy("part")
    known = f"{name}_known"
    path = work_path(spark, "sequence-counts")

    def add(rows: DataFrame) -> None:
        """Store what the parts are told, each part in its own bucket."""
        writer = rows.repartition(shards, "part").write.mode("append").option("path", path)
        writer.bucketBy(shards, "part").saveAsTable(known)
        release_finished(spark)

    def with_known(work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return by_part.cogroup(spark.table(known).filter("part >= 0").groupBy("part")).applyInArrow(work, schema)

    ask = _asks(shards, 0)
    add(by_part.applyInArrow(lambda rows: ask(rows), _ASKED).groupBy("shard").applyInArrow(_answer, _KNOWN))
    sums = np.zeros(3, np.int64)
    for row in spark.table(known).filter("part = -1").toLocalIterator():
        sums += _values(row["counts"], np.int64)
    n_tokens, n_words, once = (int(x) for x in sums)
    # The share of words never met is that of words met once, kept off 0 and 1.
    new = (once + 0.5) / (n_tokens + once + 1)
    for length in range(1, DEPTH + 1):
        add(with_known(_asks(shards, length), _ASKED).groupBy("shard").applyInArrow(_answer, _KNOWN))
    add(with_known(_gains(shards, n_tokens, new), _ASKED).groupBy("shard").applyInArrow(_keeps, _KNOWN))
    scored = cut_lineage(with_known(
        _scores(n_tokens, n_words, new), f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ))
    drop_table(spark, name)
    drop_table(spark, known)
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw one fold in seven."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scored = score_texts(docs.select("doc_id", "text", (fold("doc_id", FOLDS) != HELD_OUT).alias("learns")), "learns")
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(True)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
