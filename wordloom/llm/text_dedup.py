"""Near-equal texts by weighted minwise signatures made of darts.

A text is a bag of shingles, five words each; a shingle that occurs w times has
weight w.  Hashes throw darts at the strip of each unit of weight: every dart
has a height and falls to one of ``COORDINATES`` coordinates, and the lowest dart
of each coordinate is kept.  A heavier shingle owns more strips and so more
darts; two texts keep the same dart in a coordinate with a probability equal to
their weighted Jaccard similarity.  The number of darts thrown for a text does
not depend on its length, only the ceiling under which they are looked for.

Texts that share a band of coordinates are candidates.  Equal texts are first
reduced to one.  In each band's group every text is compared with one member,
the one that shares most groups with others, so a group of any size gives no more
pairs than it has members; the texts of a group that are still in different classes are then compared directly, so no link
between different texts is lost to that shortcut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.components import components
from wordloom.llm.textarrays import byte_view, lower_ascii, mix, pieces, prefix_codes, span_hashes, word_spans
from wordloom.session import cut_lineage
from wordloom.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 6
COORDINATES = BANDS * BAND_SIZE
# Expected darts of a text: enough to reach all coordinates of 49 texts in 50; a band with a gap is left out.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
# Texts of one side of a cell in which a group's classes are compared.
BLOCK = 256
# Heights at which the strips are cut; above 1 every unit is a cell.
_LOW_CELLS = (0.0, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_KEY_SEEDS = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def shingle_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows): one hash for each unit of weight of each shingle, sorted within a row.

    Words are separated by white space, A-Z count as lower case.  A text of
    fewer than five words is one shingle; one without words has none.
    """
    data, offsets = byte_view(texts)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = span_hashes(prefix_codes(data), starts, ends)
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    counts = np.diff(first)
    shingles = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles[: len(words) - k] = mix(shingles[: len(words) - k] + words[k:] + _GOLDEN)
    whole = np.arange(len(words)) + SHINGLE_WORDS <= first[rows + 1]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    for row in short.tolist():
        value = np.zeros(1, np.uint64)
        for word in words[first[row] : first[row + 1]]:
            value = mix(value + word)
        shingles[first[row]], whole[first[row]] = value[0], True
    shingles, rows = shingles[whole], rows[whole]
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    place = np.arange(len(rows))
    unit = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(shingles + unit.astype(np.uint64) * _GOLDEN), rows


def _poisson(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Poisson numbers from uniform ones by the inverse distribution."""
    terms, total = [np.exp(-mean)], 0.0
    while terms[-1] > 1e-17 or len(terms) < 4:
        terms.append(terms[-1] * mean / len(terms))
    return np.searchsorted(np.cumsum(terms), uniform, side="right")


def signatures(units: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The lowest dart of each coordinate for each of ``n`` texts, as [text, coordinate]; 0: none."""
    weights = np.bincount(rows, minlength=n)
    ceiling = DARTS / np.maximum(weights, 1)
    lowest = np.full(n * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    cell = 0
    while len(units):
        low, high = _LOW_CELLS[cell : cell + 2] if cell < len(_LOW_CELLS) - 1 else (cell - 4.0, cell - 3.0)
        inside = ceiling[rows] > low
        units, rows = units[inside], rows[inside]
        seeds = mix(units ^ np.uint64((cell + 1) * 0xD6E8FEB86659FD93 % 2**64))
        darts = _poisson((seeds >> np.uint64(11)) * 2.0**-53, high - low)
        which = np.repeat(np.arange(len(units)), darts)
        turn = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seeds[which] + (turn.astype(np.uint64) + np.uint64(1)) * _GOLDEN)
        coordinate = (dart % np.uint64(COORDINATES)).astype(np.int64)
        height = low + (high - low) * ((mix(dart) >> np.uint64(11)) * 2.0**-53)
        # Height above, identity below, in one number; heights stay under 2**12.
        value = ((height * 2**20).astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
        np.minimum.at(lowest, rows[which] * COORDINATES + coordinate, value)
        cell += 1
    lowest[lowest == np.iinfo(np.uint64).max] = 0
    return lowest.reshape(n, COORDINATES)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text_key, bands) for each text with words; the key is equal for equal bags of shingles."""
    for batch in batches:
        for start, stop in pieces(batch.column(1), 2 << 20):
            part = batch.slice(start, stop - start)
            units, rows = shingle_units(part.column(1))
            kept = signatures(units, rows, len(part)).reshape(len(part), BANDS, BAND_SIZE)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(part), 1))
            for k in range(BAND_SIZE):
                bands = mix(bands + kept[:, :, k] * _GOLDEN)
            bands[(kept == 0).any(axis=2)] = 0
            worded = np.flatnonzero(np.bincount(rows, minlength=len(part)))
            keys = []
            ends = np.searchsorted(rows, np.arange(len(part) + 1))
            for seed in _KEY_SEEDS:
                totals = np.zeros(len(units) + 1, np.uint64)
                np.cumsum(mix(units ^ seed), out=totals[1:])
                keys.append((totals[ends[1:]] - totals[ends[:-1]]).view(np.int64)[worded])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(worded) + 1) * BANDS, pa.int32()), pa.array(bands[worded].ravel().view(np.int64))
            )
            ids = part.column(0).take(pa.array(worded))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys[0]), pa.array(keys[1]), lists], ["id", "key1", "key2", "bands"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) of the pairs whose weighted Jaccard similarity reaches ``SIMILARITY``."""
    for batch in batches:
        linked = []
        for k in range(0, len(batch), 64):
            part = batch.slice(k, 64)
            (left, left_rows), (right, right_rows) = (shingle_units(part.column(c)) for c in (2, 3))
            places = np.arange(len(part) + 1)
            left_at, right_at = np.searchsorted(left_rows, places), np.searchsorted(right_rows, places)
            for i in range(len(part)):
                a, b = left[left_at[i] : left_at[i + 1]], right[right_at[i] : right_at[i + 1]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                if common >= SIMILARITY * (len(a) + len(b) - common):
                    linked.append(k + i)
        yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))


def near_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, group_id, kept) for each id of ``docs``.

    Two texts are linked if the weighted Jaccard similarity of their shingles
    is at least 0.8.  The group is the smallest id that links lead to; only that
    one is kept.  A text without words (null, empty, blank) links with nothing.
    Rows that repeat an id are one document, with the smallest text; a null id
    has a null group and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(texts.filter("id is not null").mapInArrow(_signed, "id long, key1 long, key2 long, bands array<long>"))
    firsts = signed.groupBy("key1", "key2").agg(F.min("id").alias("first"))
    equal = signed.join(firsts, ["key1", "key2"]).select("id", "first").distinct()
    members = (
        signed.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
        .select("id", F.posexplode("bands").alias("band", "value")).filter("value != 0").distinct()
    )
    sizes = members.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = cut_lineage(members.join(sizes, ["band", "value"]).select(F.xxhash64("band", "value").alias("bucket"), "id", "size"))
    # The member that meets most others is the likeliest to be near them all: copies often differ more from each other than from their source.
    met = members.join(members.groupBy("id").agg(F.sum("size").alias("met")), "id")
    centers = met.groupBy("bucket").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("center"))
    members = cut_lineage(members.join(centers, "bucket").select("bucket", "id", "center"))
    stars = cut_lineage(
        members.filter("id != center").select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    )
    needed = cut_lineage(texts.join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))

    def linked(pairs: DataFrame) -> DataFrame:
        left, right = needed.toDF("a", "text_a"), needed.toDF("b", "text_b")
        both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return cut_lineage(both.mapInArrow(_compared, "a long, b long"))

    # First each text's likeliest partner, then the pairs that this leaves in different classes.
    ends = stars.select("a", "b", "shared", F.explode(F.array("a", "b")).alias("id"))
    likeliest = ends.groupBy("id").agg(F.max(F.struct("shared", -F.col("a"), -F.col("b"))).alias("p")).select("p.*").distinct()
    likeliest = cut_lineage(likeliest.toDF("shared", "a", "b").select((-F.col("a")).alias("a"), (-F.col("b")).alias("b")))
    links = equal.filter("id != first").toDF("a", "b").union(linked(likeliest))
    classes = cut_lineage(components(links).toDF("id", "class"))
    apart = _between_classes(stars.join(likeliest, ["a", "b"], "left_anti"), classes)
    links = links.union(linked(apart))
    classes = cut_lineage(components(links).toDF("id", "class"))
    cells = _cells(members, classes).join(needed, "id").groupBy("bucket", "row", "column")
    links = links.union(cut_lineage(cells.applyInArrow(_across, "a long, b long")))
    classes = components(links).toDF("id", "class")
    group = F.coalesce("class", "id")
    every = docs.select(F.col(id_col).alias("id")).distinct()
    return every.join(classes, "id", "left").select(
        F.col("id").alias(id_col), group.alias("group_id"), F.coalesce(group == F.col("id"), F.lit(True)).alias("kept")
    )


def _between_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are in different classes."""
    a, b = classes.toDF("a", "class_a"), classes.toDF("b", "class_b")
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    return joined.filter(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")


def _cells(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(bucket, row, column, id, class, minor): blocks in which all members of a bucket's smaller classes meet all its members.

    A cell holds at most about two blocks of texts, so a bucket of any size
    spreads over many tasks, and its texts are copied once for each block, not
    once for each pair.
    """
    placed = members.join(classes, "id", "left").select("bucket", "id", F.coalesce("class", "id").alias("class"))
    sizes = placed.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "class")).alias("most"), F.count(F.lit(1)).alias("classes"), F.sum("n").alias("all")
    ).filter("classes > 1")
    blocks = lambda n: F.ceil(n / BLOCK).cast("long")
    mixed = mixed.select("bucket", F.col("most.class").alias("main"), blocks(F.col("all") - F.col("most.n")).alias("rows"), blocks(F.col("all")).alias("columns"))
    placed = cut_lineage(placed.join(mixed, "bucket"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    minor = placed.filter("class != main").select("bucket", own("rows").alias("row"), every("columns").alias("column"), "id", "class", F.lit(True).alias("minor"))
    return minor.union(placed.select("bucket", every("rows").alias("row"), own("columns").alias("column"), "id", "class", F.lit(False).alias("minor")))


def _across(cell: pa.Table) -> pa.Table:
    """(a, b): the links of a cell between a text of a smaller class and one of another class."""
    ids, classes, minor = (np.asarray(cell[c]) for c in ("id", "class", "minor"))
    texts = cell["text"].combine_chunks()
    bags = [np.zeros(0, np.uint64)] * len(texts)
    for start, stop in pieces(texts):
        units, rows = shingle_units(texts.slice(start, stop - start))
        bags[start:stop] = np.split(units, np.searchsorted(rows, np.arange(1, stop - start)))
    sizes = np.array([len(x) for x in bags])
    others = np.flatnonzero(~minor)
    units, rows = np.concatenate([np.zeros(0, np.uint64), *(bags[k] for k in others)]), np.repeat(np.arange(len(others)), sizes[others])
    found = [(np.zeros(0, np.int64),) * 2]
    for k in np.flatnonzero(minor):
        own = np.sort(bags[k])
        hit = own[np.searchsorted(own, units).clip(max=len(own) - 1)] == units
        common = np.bincount(rows[hit], minlength=len(others))
        linked = others[(classes[others] != classes[k]) & (common >= SIMILARITY * (sizes[k] + sizes[others] - common))]
        found.append((np.full(len(linked), ids[k]), ids[linked]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["a", "b"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents, and the one of each group that stays."""
    return near_equal_texts(spark.read.parquet(table_path(data_dir, "documents")))
