"""Gazetteer mention jobs against a brute-force scan written independently."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tests.oracle import assert_same
from wordloom.operators import gazetteer
from wordloom.plans import entities as en


def brute_mentions(text: str, phrases: list[str]) -> list[tuple[int, int, str]]:
    """Every boundary-checked occurrence, then greedy longest-first selection."""
    by_first: dict[str, list[str]] = {}
    for p in phrases:
        if p:
            by_first.setdefault(p[0], []).append(p)
    cands = []
    for i, ch in enumerate(text):
        for p in by_first.get(ch, ()):
            if text.startswith(p, i):
                before = text[i - 1] if i > 0 else ""
                after = text[i + len(p)] if i + len(p) < len(text) else ""
                if before.isalnum() or after.isalnum():
                    continue
                cands.append((i, i + len(p), p))
    cands.sort(key=lambda c: (-(c[1] - c[0]), c[0]))
    chosen = []
    for c in cands:
        if all(c[1] <= d[0] or c[0] >= d[1] for d in chosen):
            chosen.append(c)
    return sorted(chosen)


def _expected_entity_mentions(folder: str) -> Counter:
    corpus = pd.read_parquet(f"{folder}/corpus.parquet")
    gaz = pd.read_parquet(f"{folder}/gazetteer.parquet").drop_duplicates()
    phrases = sorted(set(gaz.phrase.dropna()))
    types = gaz.groupby("phrase").ner.apply(set).to_dict()
    out = Counter()
    for doc_id, body in zip(corpus.doc_id, corpus.body):
        if body is None:
            continue
        for _, _, p in brute_mentions(body, phrases):
            for t in types[p]:
                out[(doc_id, t, p)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entity_mentions_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.doc_id, r.ner, r.phrase): r.n for r in en.entity_mentions(spark, data_dir).collect()}
    assert got == dict(_expected_entity_mentions(data_dir))


@pytest.mark.parametrize("at_once", [100, 1])
def test_greedy_overlaps_made_up_text(spark, monkeypatch, at_once):
    from wordloom.operators import gazetteer
    from wordloom.operators.gazetteer import match_phrases

    monkeypatch.setattr(gazetteer, "PHRASES_AT_ONCE", at_once)
    # Made-up text and dictionary for the overlap rules.
    texts = [(1, "New York City is not NewYork; York City, york."), (2, None), (3, "")]
    df = spark.createDataFrame(texts, "doc_id long, body string")
    gaz = spark.createDataFrame([("New York",), ("York City",), ("New York City",), ("York",)], "phrase string")
    rows = match_phrases(df, "body", gaz, "mentions").orderBy("doc_id").collect()
    got = [(m.start, m.end, m.phrase) for m in rows[0].matches]
    assert got == brute_mentions(texts[0][1], ["New York", "York City", "New York City", "York"])
    assert rows[1].matches == [] and rows[2].matches == []
    contained = match_phrases(df.filter("doc_id = 1"), "body", gaz, "contains").first().matches
    assert [(m.start, m.phrase, m.n) for m in contained] == [(0, "New York", 1), (0, "New York City", 1), (4, "York", 3), (4, "York City", 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_organization_search_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(en.organization_mentions_search(spark, data_dir), data_dir, en.ORGANIZATION_MENTIONS_SQL)


def test_chains_index_and_pairs_agree_with_mentions(spark, sf_dir):
    from pyspark.sql import functions as F

    m = en.entity_mentions(spark, sf_dir)
    total = m.agg(F.sum("n")).first()[0]
    assert en.entity_index(spark, sf_dir).agg(F.sum("n")).first()[0] == total
    assert en.mention_chains(spark, sf_dir).agg(F.sum("n")).first()[0] == total
    pairs = en.entity_cooccurrence(spark, sf_dir)
    assert pairs.filter(F.col("a") >= F.col("b")).count() == 0
    per_doc = m.select("doc_id", "phrase").distinct().groupBy("doc_id").count().collect()
    expected_pairs = sum(r["count"] * (r["count"] - 1) // 2 for r in per_doc)
    assert pairs.agg(F.sum("docs")).first()[0] == expected_pairs


def test_question_answers_are_top_phrases(spark, sf_dir):
    ans = en.entity_question_answering_job(spark, sf_dir)
    assert ans.count() > 0
    assert ans.filter("rank < 1 or rank > 5").count() == 0


def test_matches_are_held_for_few_texts_at_once():
    texts = pd.DataFrame({"doc_id": range(1_000), "body": "made-up text"})
    frames = list(gazetteer.few_texts(iter([texts, texts[:0], texts[:3]])))
    assert max(map(len, frames)) <= gazetteer.TEXTS_AT_ONCE
    assert pd.concat(frames).equals(pd.concat([texts, texts[:3]]))
