"""The distributed topic model against the same rounds on one matrix, and on documents with known topics."""

from __future__ import annotations

import numpy as np
import pytest

from wordloom.operators import topics


def _documents():
    # Made-up documents: three topics with 30 terms each, most words of a document from one of them.
    rng = np.random.default_rng(2)
    rows = []
    for doc in range(240):
        own = rng.random(80) < 0.95
        drawn = np.where(own, doc % 3 * 30 + rng.integers(0, 30, 80), rng.integers(0, 90, 80))
        rows += [(doc, int(t), int(n)) for t, n in zip(*np.unique(drawn, return_counts=True))]
    return rows


def test_finds_planted_topics_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(topics, "PART_ROWS", 1_000)
    counts = spark.createDataFrame(_documents(), "doc_id long, term_id int, n long")
    model = topics.fit(counts, 3, 20, seed=1)
    weights = np.zeros((3, 90))
    for r in model.weights().collect():
        weights[r.topic, r.term_id] = r.weight
    assert weights.sum(axis=1) == pytest.approx(1)
    shares = weights.reshape(3, 3, 30).sum(axis=2)
    assert sorted(shares.argmax(axis=1)) == [0, 1, 2] and shares.max(axis=1).min() > 0.9
    # One part gives the same topics as several, and more rounds a better likelihood.
    monkeypatch.setattr(topics, "PART_ROWS", 10**9)
    whole = topics.fit(counts, 3, 20, seed=1)
    assert whole.log_likelihood == pytest.approx(model.log_likelihood)
    assert topics.fit(counts, 3, 2, seed=1).log_likelihood < whole.log_likelihood


def test_no_documents(spark):
    model = topics.fit(spark.createDataFrame([], "doc_id long, term_id int, n long"), 3, 2)
    assert model.weights().count() == 0 and model.log_likelihood == 0


def test_steps_give_what_all_documents_give_at_once(monkeypatch):
    docs, terms, n = np.array(_documents()).T
    weights = np.random.default_rng(3).random((90, 4))
    gained, likelihood = topics.infer(docs, terms, n, weights / weights.sum(axis=0))
    monkeypatch.setattr(topics, "STEP_ROWS", 100)
    in_steps = topics.infer(docs, terms, n, weights / weights.sum(axis=0))
    assert in_steps[0] == pytest.approx(gained) and in_steps[1] == pytest.approx(likelihood)


def test_large_parts_move_few_rows(spark, monkeypatch):
    """A term's topics are sent to each part that holds it, so parts must not be smaller than a task can take."""
    sent = spark.sparkContext.accumulator(0)
    learn = topics._learn

    def counted(columns, scale):
        run = learn(columns, scale)

        def count(mine, known):
            sent.add(len(known))
            return run(mine, known)

        return count

    monkeypatch.setattr(topics, "_learn", counted)
    # Made-up documents: 150 terms each, of 300 in all.
    rows = spark.range(10_000).selectExpr("id AS doc_id", "explode(sequence(0, 149)) AS i").selectExpr(
        "doc_id", "cast((i * 2 + doc_id % 2) AS int) AS term_id", "1L AS n")
    topics.fit(rows, 2, 1)
    assert 300 <= sent.value <= 300 * spark.sparkContext.defaultParallelism


def test_parts_reach_each_round_sorted_and_numbered(spark, monkeypatch):
    """A part is one row, made once, so that no round has to sort its documents again."""
    rows = spark.sparkContext.accumulator(0)
    learn = topics._learn

    def counted(columns, scale):
        run = learn(columns, scale)

        def count(mine, known):
            rows.add(len(mine))
            return run(mine, known)

        return count

    monkeypatch.setattr(topics, "_learn", counted)
    topics.fit(spark.createDataFrame(_documents(), "doc_id long, term_id int, n long"), 3, 2)
    assert rows.value == 2
