"""Sampling rates that mix documents to target shares of domains.

Documents belong to domains softly: a classifier fitted on the labelled table
gives each one a probability for every domain.  The rates r >= 0 make the
expected tokens of domain k, the sum of r * tokens * probability, match its
target: weighted least squares, solved by projected gradient steps from r = 1.

A step moves a document's rate by its probabilities times one number for each
domain, so a document's rate follows from its own row and the few numbers of
the steps so far.  A round is one distributed sum over narrow rows, and no
state but those numbers passes from round to round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.ngram_bayes import NgramBayes, fit
from wordloom.llm.sampling import class_sample
from wordloom.llm.textarrays import byte_view, pieces, word_spans
from wordloom.session import cut_lineage
from wordloom.sources.tables import table_path

# Labelled texts of each domain that the classifier learns from, at most (in expectation).
TEXTS_PER_DOMAIN = 2_000
# Shares of tokens wanted from good texts, plain ones and toxic ones.
TARGETS = {"good": 0.97, "plain": 0.03, "toxic": 0.0}
# The steps end when the squared error falls by less than this share of the first one.
PROGRESS = 1e-6


def quality_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of a table of (doc_id, quality, toxic): toxic, good or plain; null if a label is missing."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labels.select("doc_id", domain.alias("domain"))


def learn_domains(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = TEXTS_PER_DOMAIN) -> NgramBayes | None:
    """Fit the classifier on about ``limit`` labelled texts (id, domain) of each domain."""
    known = labels.select(F.col(id_col).alias("id"), "domain").filter("id is not null and domain is not null")
    priors = {r[0]: r[1] for r in known.groupBy("domain").count().collect()}
    chosen = class_sample(known, "id", "domain", limit)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    return fit(texts.join(F.broadcast(chosen), "id"), "text", "domain", priors)


def domain_shares(docs: DataFrame, model: NgramBayes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, shares): words of each text and its probability for each label of the model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pieces(batch.column(1)):
                part = batch.slice(start, stop - start)
                shares = shared.value.posteriors(part.column(1))
                counts = np.bincount(word_spans(*byte_view(part.column(1)))[2], minlength=len(part))
                offsets = pa.array(np.arange(len(part) + 1) * shares.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(shares.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), lists], ["id", "n_tokens", "shares"])

    columns = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, n_tokens long, shares array<double>")


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after all steps, from the document's shares."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    pull = lambda step: sum((F.col("shares")[k] * step[k] for k in range(len(steps[0]))), F.lit(0.0))
    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - pull(step)))


def mixing_rates(
    shares: DataFrame, labels: list[str], targets: dict[str, float], budget: float | None = None, whole: str | None = None
) -> DataFrame:
    """Add ``rate``: how often each document should be drawn on average.

    ``budget`` is the number of tokens wanted; by default as many as the
    targets allow without drawing the documents of a domain more than once.
    ``whole`` names a domain to take whole instead: the budget follows from its
    tokens, and a domain too scarce for its own target is taken whole as well.
    A domain without a target gets none of the tokens.  Documents without
    words keep the rate that their probabilities give them.
    """
    sums = lambda rate: [F.sum(rate * F.col("n_tokens") * F.col("shares")[k]) for k in range(len(labels))]
    totals = np.array([x or 0.0 for x in shares.agg(*sums(F.lit(1.0))).first()])
    wanted = np.array([targets.get(x, 0.0) for x in labels])
    if not totals.sum() or not wanted.sum():
        return shares.withColumn("rate", F.lit(1.0))
    wanted = wanted / wanted.sum()
    if whole is None:
        budget = budget or min(t / w for t, w in zip(totals, wanted, strict=True) if w > 0)
        goal = budget * wanted
    elif whole in labels and wanted[labels.index(whole)] > 0:
        k = labels.index(whole)
        goal = np.minimum(totals, totals[k] / wanted[k] * wanted)
    else:
        # Nothing sets a budget, so every domain with a target stays as it is.
        goal = np.where(wanted > 0, totals, 0.0)
    scale = np.maximum(totals, 1.0)
    steps: list[np.ndarray] = []
    reached, error, first = totals, np.inf, None
    while True:
        gap = reached - goal
        before, error = error, float((gap**2 / scale).sum())
        first = error if first is None else first
        if before - error <= PROGRESS * first:
            break
        steps.append(gap / scale)
        reached = np.array([x or 0.0 for x in shares.agg(*sums(_rate(steps))).first()])
    return shares.withColumn("rate", _rate(steps))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, whole: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, domain shares by name, rate) for each row of ``docs``; without labels all rates are 1.

    ``whole`` names a domain whose documents are all wanted, as in ``mixing_rates``.
    """
    model = learn_domains(docs, labels)
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("long").alias("n_tokens"), F.lit(1.0).alias("rate"))
    shares = cut_lineage(domain_shares(docs, model))
    named = [F.col("shares")[k].alias(f"share_{x}") for k, x in enumerate(model.labels)]
    return mixing_rates(shares, model.labels, targets, whole=whole).select(F.col("id").alias("doc_id"), "n_tokens", *named, "rate")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates of all documents for the wanted shares of good, plain and toxic text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_documents(docs, quality_domains(spark.read.parquet(table_path(data_dir, "labels"))))
