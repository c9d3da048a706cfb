"""Toxic texts, found by subword embeddings under a linear softmax.

The words of a text are cut into character n-grams, word edges included, and
each n-gram shares an embedding with all others of its hash bucket; so a
misspelled insult still shares most of its vectors with the usual spelling.
The embeddings of a window of words are averaged and fed to a linear softmax;
both are learned together.  A text is as toxic as its most toxic window, which
keeps a few words from vanishing in the average of a long text.

Labels belong to whole texts, so after a first pass over all windows only the
most toxic window of each toxic text stays an example of toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.sampling import class_sample, fold
from wordloom.llm.textarrays import byte_view, lower_ascii, pieces, word_spans
from wordloom.sources.tables import table_path

# Labelled texts of each class that the model learns from, at most (in expectation).
TEXTS_PER_CLASS = 2_000
FOLDS, HELD_OUT = 5, 0
WINDOW_WORDS = 12
ORDERS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
RATE, BATCH = 0.5, 500
# Passes over all windows, then over chosen ones; small samples take more, to make as many steps in all.
PASSES, STEPS = (2, 4), (100, 200)


@dataclass
class SubwordSoftmax:
    """Embeddings [bucket, dimension], weights [dimension, class] and the bias of each class."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """What each bucket adds to the toxic class's lead; averaging and the linear layer commute."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


def subwords(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """[(buckets, windows) of each order] and the text of each window; texts without words have none."""
    # One blank after each text and before the first: every word has an edge on both sides.
    blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    padded = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), blank, nothing)
    data, offsets = byte_view(pa.concat_arrays([pa.array([" "], pa.large_string()), padded]))
    data = lower_ascii(data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(begins):
        return [], np.zeros(0, np.int64)
    rows = np.searchsorted(offsets, begins, side="right") - 2
    first = np.searchsorted(rows, rows)
    opens = (np.arange(len(begins)) - first) % WINDOW_WORDS == 0
    word_window = np.cumsum(opens) - 1
    # For each position, the window of the word at the next position, and the next space after that.
    window = np.repeat(word_window.astype(np.int32), np.diff(np.append(begins, len(data))))
    window = np.concatenate([np.zeros(begins[0], np.int32), window])[1:]
    spaces = np.flatnonzero(space)
    gap = np.diff(np.concatenate([[-1], spaces]))
    next_space = np.repeat(spaces, gap)[1:]
    found = []
    mixed = np.zeros(len(data), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        size = max(0, len(data) - n + 1)
        mixed = (mixed[:size] ^ data[n - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n in ORDERS:
            inside = np.flatnonzero(next_space[:size] >= np.arange(n - 1, n - 1 + size))
            found.append(((mixed[inside] & np.uint32(BUCKETS - 1)).astype(np.int32), window[inside]))
    return found, rows[opens]


def windows_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The text of each window, and which of the texts it comes from."""
    windows, owners = [pa.array([], pa.large_string())], [np.zeros(0, np.int64)]
    for start, stop in pieces(texts):
        data, offsets = byte_view(texts.slice(start, stop - start))
        begins, ends, rows = word_spans(data, offsets)
        opens = np.flatnonzero((np.arange(len(begins)) - np.searchsorted(rows, rows)) % WINDOW_WORDS == 0)
        if len(opens):
            # What stands between two windows is white space and adds no word to the first.
            cuts = np.append(begins[opens], ends[-1])
            spans = pa.Array.from_buffers(pa.large_string(), len(opens), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
            windows.append(spans)
            owners.append(rows[opens] + start)
    return pa.concat_arrays(windows), np.concatenate(owners)


def learn(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> SubwordSoftmax:
    """Fit embeddings and softmax together, by stochastic gradients with a rate for each value.

    Only the texts are held; the n-grams of a batch of windows are cut when it
    is its turn.  Without words of both classes, nothing is toxic.
    """
    random = np.random.default_rng(seed)
    model = SubwordSoftmax(
        random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32),
        np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32),
    )
    windows, owner = windows_of(texts)
    labels = toxic[owner].astype(np.int64)
    if len(np.unique(labels)) < 2:
        model.bias[1] = -np.inf
        return model
    past = [np.full(x.shape, 1e-6, np.float32) for x in (model.embeddings, model.weights, model.bias)]

    def step(value: np.ndarray, sums: np.ndarray, gradient: np.ndarray) -> None:
        sums += gradient**2
        value -= RATE * gradient / np.sqrt(sums)

    turns = [max(n, -(-steps * BATCH // len(labels))) for n, steps in zip(PASSES, STEPS, strict=True)]
    chosen = np.arange(len(labels))
    for turn in range(sum(turns)):
        if turn >= turns[0]:
            toxic_windows = np.flatnonzero(labels)
            lead = window_leads(windows.take(pa.array(toxic_windows)), model.margins())
            top = np.full(len(toxic), -np.inf)
            np.maximum.at(top, owner[toxic_windows], lead)
            chosen = np.concatenate([np.flatnonzero(labels == 0), toxic_windows[lead >= top[owner[toxic_windows]]]])
        order = random.permutation(chosen)
        for k in range(0, len(order), BATCH):
            batch = order[k : k + BATCH]
            cells, window = (np.concatenate(x) for x in zip(*subwords(windows.take(pa.array(batch)))[0], strict=True))
            count = np.maximum(np.bincount(window, minlength=len(batch)), 1)[:, None]
            vectors = model.embeddings[cells]
            means = np.stack([np.bincount(window, vectors[:, d], len(batch)) for d in range(DIMENSIONS)], axis=1) / count
            scores = means @ model.weights + model.bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = scores / scores.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            pull = (error @ model.weights.T / count)[window]
            gradient = np.stack([np.bincount(cells, pull[:, d], BUCKETS) for d in range(DIMENSIONS)], axis=1)
            step(model.weights, past[1], (means.T @ error).astype(np.float32))
            step(model.bias, past[2], error.sum(axis=0).astype(np.float32))
            step(model.embeddings, past[0], gradient.astype(np.float32))
    return model


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    limit: int = TEXTS_PER_CLASS,
) -> SubwordSoftmax:
    """Learn from about ``limit`` labelled texts of each class; the sample is fitted on the driver.

    Rows without a text or a label are no examples.
    """
    chosen = class_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")), "id", "toxic", limit)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return learn(rows["text"].combine_chunks(), np.asarray(rows["toxic"]) > 0)


def window_leads(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    """The highest lead of the toxic class over a window of each text, without the bias."""
    lead = np.full(len(texts), -np.inf)
    for start, stop in pieces(texts):
        found, rows = subwords(texts.slice(start, stop - start))
        total, count = np.zeros(len(rows)), np.zeros(len(rows))
        for buckets, windows in found:
            total += np.bincount(windows, margins[buckets], minlength=len(rows))
            count += np.bincount(windows, minlength=len(rows))
        np.maximum.at(lead, rows + start, total / np.maximum(count, 1))
    return lead


def scores_of(texts: pa.Array, margins: np.ndarray, bias: float) -> np.ndarray:
    """Probability of the toxic class for each text, that of its most toxic window."""
    return 1 / (1 + np.exp(-np.clip(window_leads(texts, margins) + bias, -700, 700)))


def score_toxicity(docs: DataFrame, model: SubwordSoftmax, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for each row; a text without words, null included, scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.margins(), float(model.bias[1] - model.bias[0])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scores_of(batch.column(1), *shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: SubwordSoftmax, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below one half."""
    shared = docs.sparkSession.sparkContext.broadcast((model.margins(), float(model.bias[1] - model.bias[0])))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores_of(batch.column(place), *shared.value) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of one fold in five."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = learn_toxicity(docs, labels.filter(fold("doc_id", FOLDS) != HELD_OUT))
    held_out = (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)
