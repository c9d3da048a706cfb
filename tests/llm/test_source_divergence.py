from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm.source_divergence import run_lengths, shares, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def by_hand(rows, least, top=50):
    docs, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        docs[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    found = set()
    for (lang, source), own in used.items():
        kept = {t for t, n in docs[lang].items() if n >= least}

        def weights(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p = weights(own)
        others = [(s, weights(c)) for (k, s), c in used.items() if k == lang and s != source]
        pairs = [(sum(abs(p[t] - q[t]) for t in kept), s) for s, q in others]
        q = weights(sum((c for (k, _), c in used.items() if k == lang), Counter()))
        terms = [(p[t] - q[t], t) for t in kept if own[t] and p[t] > q[t]]
        for part, values in (("pair", pairs), ("term", terms)):
            values.sort(key=lambda x: (-x[0], x[1].encode()))
            found |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(values, 1) if part == "pair" or k <= top}
    return found


ODD = [
    ("en", "a", "Stone stone river, ÄPFEL äpfel"), ("en", "a", None), ("en", "b", "river River ropes"), ("en", None, "123 ..."),
    ("en", "c", "stone river stone"), ("en", "c", "stone river stone"), (None, "a", "alone"), ("de", "a", "Äpfel"), ("de", "b", ""),
]


@pytest.mark.parametrize("least", [1, 2, 3, 99])
def test_odd_rows(spark, least):
    rows = spark.createDataFrame(ODD, "lang string, source string, text string").withColumn("term", F.lit(1)).withColumn("n", F.lit(1))
    result = source_divergence(rows, least_docs=least)
    assert set(map(tuple, result.collect())) == by_hand(ODD, least)
    assert result.count() == len(by_hand(ODD, least))


def test_stored_documents(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/documents.parquet").select("lang", "source", "text")
    rows = list(map(tuple, docs.collect()))
    assert set(map(tuple, source_divergence(docs, least_docs=5).collect())) == by_hand(rows, 5)
    assert source_divergence(docs.limit(0)).count() == 0


def test_many_sources_are_compared_in_slices(spark):
    rows = [("en", f"s{k}", "stone " * (k % 7) + "river") for k in range(150)]
    result = source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), least_docs=2)
    assert set(map(tuple, result.collect())) == by_hand(rows, 2)


def test_shares_of_huge_counts_are_exact():
    counts, total = np.array([0, 7, 10**15]), 3 * 10**15 + 1
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 5) // total for c in counts]


def test_run_lengths():
    starts, values = run_lengths(np.array([4, 4, 0, 0, 0, 4]))
    assert starts.tolist() == [0, 2, 5] and values.tolist() == [4, 0, 4]
