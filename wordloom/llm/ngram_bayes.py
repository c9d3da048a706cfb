"""Multinomial naive Bayes over hashed character n-grams.

The model is one matrix, buckets by labels, of log probabilities.  Its size is
fixed by the number of buckets and labels, so it is broadcast; each task
scores its texts by looking up only the n-grams they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.textarrays import PIECE_BYTES, byte_view, pieces

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5


@dataclass
class NgramBayes:
    """Labels in order, the log prior of each, and log probabilities [label, bucket]."""

    labels: list
    priors: np.ndarray
    table: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Probability of each label for each text; a text without characters gets the priors."""
        codes, offsets = char_codes(texts)
        scores = np.tile(self.priors, (len(texts), 1))
        for buckets, rows in hashed_ngrams(codes, offsets):
            for k, logs in enumerate(self.table):
                scores[:, k] += np.bincount(rows, logs[buckets], minlength=len(texts))
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def char_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code points, offsets) of texts, A-Z in lower case."""
    data, _ = byte_view(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    lengths = np.asarray(pc.utf8_length(texts).fill_null(0)).astype(np.int64)
    return codes, np.concatenate([[0], np.cumsum(lengths)])


def hashed_ngrams(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, rows) of all n-grams of each order; none spans two texts."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        size = max(0, len(codes) - n + 1)
        mixed = (mixed[:size] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n in ORDERS:
            inside = rows[:size] == rows[n - 1 :]
            yield (mixed[inside] & np.uint32(BUCKETS - 1)).astype(np.int32), rows[:size][inside]


def fit(rows: DataFrame, text_col: str, label_col: str, priors: dict) -> NgramBayes | None:
    """Learn from all ``rows``; ``priors`` has the weight of each label.  None if there is no label."""
    if not priors:
        return None
    labels = sorted(priors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(labels), BUCKETS), np.int64)
        for batch in batches:
            known = pc.index_in(batch.column(1), pa.array(labels, batch.schema.types[1]))
            for start, stop in pieces(batch.column(0), PIECE_BYTES):
                which = np.asarray(known.slice(start, stop - start)).astype(np.int64)
                for buckets, texts in hashed_ngrams(*char_codes(batch.column(0).slice(start, stop - start))):
                    cells = which[texts] * BUCKETS + buckets
                    totals += np.bincount(cells, minlength=totals.size).reshape(totals.shape)
        label, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(totals[label, bucket])], ["label", "bucket", "n"])

    counts = (
        rows.filter(F.col(label_col).isin(labels)).select(F.make_valid_utf8(F.col(text_col).cast("string")), F.col(label_col))
        .mapInArrow(count, "label long, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.full((len(labels), BUCKETS), SMOOTHING)
    totals[np.asarray(counts["label"]), np.asarray(counts["bucket"])] += np.asarray(counts["n"])
    weights = np.array([priors[x] for x in labels], float)
    return NgramBayes(labels, np.log(weights / weights.sum()), np.log(totals / totals.sum(axis=1, keepdims=True)))
