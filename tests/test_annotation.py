"""Annotation jobs: sentiment rule, relation triples and the annotated tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows
from wordloom.plans import annotation as an
from wordloom.plans.corpus_text import SENTENCE_SPLIT_SQL


def test_triples_from_made_up_sentences(spark):
    # Made-up sentences for the extraction rules.
    rows = [(1, 0, "In Paris, John Smith works for Acme Corp today."), (1, 1, "The park is in the north, near town."),
            (2, 0, "is nothing here")]
    df = spark.createDataFrame(rows, "doc_id long, sent_id int, sentence string")
    got = {(r.doc_id, r.sent_id, r.subject, r.predicate, r.object) for r in an.extract_triples(df).collect()}
    assert (1, 0, "John Smith", "works for", "Acme Corp today") in got
    assert (1, 1, "The park", "is in", "the north") in got
    assert all(r[0] != 2 for r in got)


def test_long_phrases_are_whole(spark):
    # Made-up sentences with ends of more than three words, and a clause mark right after the predicate.
    rows = [(1, 0, "Last year, the old man from the north coast works for a small firm of boat builders; it pays."),
            (1, 1, "As it is, we all stay here.")]
    df = spark.createDataFrame(rows, "doc_id long, sent_id int, sentence string")
    got = {(r.sent_id, r.subject, r.predicate, r.object) for r in an.extract_triples(df).collect()}
    assert got == {(0, "the old man from the north coast", "works for", "a small firm of boat builders"), (1, "As it", "is", "")}


def test_sentiment_of_longest_sentence(spark):
    # Made-up messages: the longest sentence decides the class.
    rows = [(1, "Subject: x\n\nIt was a good and great and excellent day for all of us here. Bad."),
            (2, "Short. This one is terrible and awful and the worst of all times!"), (3, None)]
    corpus = spark.createDataFrame(rows, "doc_id long, body string")
    words = [("Good", 1), ("great", 1), ("excellent", 2), ("bad", -1), ("terrible", -2), ("TERRIBLE", -2), ("day", 1), ("day", -1), ("all", None)]
    polarity = an.word_polarity(spark.createDataFrame(words, "word string, polarity int"))
    got = {r.doc_id: r["class"] for r in an.sentiment_of(corpus, polarity).collect()}
    assert got == {1: 4, 2: 0, 3: 2}


def test_annotation_tables(spark, sf_dir, tmp_path):
    summary = an.annotation_job(spark, sf_dir, str(tmp_path / "a"))
    n_docs = spark.read.parquet(f"{sf_dir}/corpus.parquet").count()
    assert summary.count() == n_docs
    tokens = spark.read.parquet(str(tmp_path / "a" / "tokens"))
    assert tokens.filter(F.col("pos").isNull()).count() == 0
    assert summary.agg(F.sum("tokens")).first()[0] == tokens.count()


def test_openie_appends(spark, sf_dir, tmp_path):
    store = str(tmp_path / "ext")
    first = an.openie_extraction_job(spark, sf_dir, store).count()
    assert first > 0
    assert an.openie_extraction_job(spark, sf_dir, store).count() == 2 * first


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_entity_opinions_by_hand(spark, data_root, folder):
    """Each sentence is searched for every phrase, longest mentions first."""
    data_dir = f"{data_root}/{folder}"
    polarity = defaultdict(int)
    for word, value in duck_rows(data_dir, "SELECT DISTINCT lower(word), polarity FROM sentiment_words WHERE polarity IS NOT NULL")[1]:
        polarity[word] += value
    phrases = [r[0] for r in duck_rows(data_dir, "SELECT DISTINCT phrase FROM gazetteer WHERE phrase IS NOT NULL")[1]]
    found = defaultdict(list)
    for (sentence,) in (r[2:] for r in duck_rows(data_dir, SENTENCE_SPLIT_SQL)[1]):
        spots = [(-len(p), m.start(), p) for p in phrases if p in sentence for m in re.finditer(f"(?={re.escape(p)})", sentence)]
        taken, own = set(), set()
        for size, start, phrase in sorted(spots):
            place = range(start, start - size)
            beside = sentence[start - 1 : start] + sentence[place.stop : place.stop + 1]
            if not any(map(str.isalnum, beside)) and taken.isdisjoint(place):
                taken.update(place)
                own.add(phrase)
        score = 2 + sum(polarity[w] for w in re.findall(r"[^\W\d_]+", sentence.lower()))
        for phrase in own:
            found[phrase].append(min(4, max(0, score)))
    expected = {p: (len(x), sum(c < 2 for c in x), sum(c > 2 for c in x), pytest.approx(sum(x) / len(x))) for p, x in found.items()}
    assert {r[0]: tuple(r)[1:] for r in an.entity_opinion_job(spark, data_dir).collect()} == expected


def test_every_message_has_a_sentiment(spark, data_root):
    rows = an.doc_sentiment(spark, f"{data_root}/odd").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in duck_rows(f"{data_root}/odd", "SELECT doc_id FROM corpus")[1])
