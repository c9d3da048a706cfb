"""Tags in context against every possible sequence of tags."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from wordloom.plans import context_tags as ct
from wordloom.plans.corpus_text import sentence_split


def _words(text):
    return [w.lower() for w in re.findall(r"[^\W\d_]+", text)]


def _expected(sentences, senses):
    """Sentence -> (possible tags per word, best score), by trying all sequences; None where there are too many."""
    possible = defaultdict(set)
    for word, pos in senses:
        possible[word.lower()].add(pos)
    tags = {key: [sorted(possible.get(w, {None}), key=str) for w in _words(text)] for key, text in sentences.items()}
    tags = {key: options for key, options in tags.items() if options}
    seen = Counter()
    for options in tags.values():
        for before, after in zip([["START"]] + options, options):
            if len(before) == len(after) == 1:
                seen[before[0], after[0]] += 1
    total = Counter()
    for (before, _), n in seen.items():
        total[before] += n
    every = {t for options in tags.values() for o in options for t in o}

    def score(path):
        return sum(math.log((seen[b, t] + 1) / (total[b] + len(every))) for b, t in zip(("START", *path), path))

    return {key: (options, score, max(map(score, product(*options))) if math.prod(map(len, options)) <= 2_000 else None)
            for key, options in tags.items()}


def _check(got, want):
    assert {(r.doc_id, r.sent_id) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        options, score, best = want[r.doc_id, r.sent_id]
        assert len(r.tags) == len(options) and all(t in o for t, o in zip(r.tags, options))
        assert r.score == pytest.approx(score(r.tags))
        assert best is None or r.score == pytest.approx(best)


def test_small_corpus(spark, tmp_path):
    # Made-up messages: ambiguous and unlisted words, no word at all, no text, a repeated sentence.
    bodies = ["\nThe dog runs. Dogs run fast! 12 34.", "\nRun, dog. run run run xyz.", None, "", "\nThe dog runs."]
    senses = [("dog", "n"), ("Dog", "v"), ("runs", "v"), ("run", "n"), ("run", "v"), ("fast", "r"), ("fast", "a"), ("the", "d")]
    spark.createDataFrame([(i, "g/x/1", b) for i, b in enumerate(bodies)], "doc_id bigint, path string, body string").write.parquet(f"{tmp_path}/corpus.parquet")
    spark.createDataFrame(senses, "word string, pos string").write.parquet(f"{tmp_path}/senses.parquet")
    sentences = {(r.doc_id, r.sent_id): r.sentence for r in sentence_split(spark, str(tmp_path)).collect()}
    got = ct.pos_tagger_job(spark, str(tmp_path), f"{tmp_path}/out").collect()
    _check(got, _expected(sentences, senses))
    again = ct.pos_tagger_job(spark, str(tmp_path), model_dir=f"{tmp_path}/out/model").collect()
    assert sorted(again) == sorted(got)


def test_no_messages(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, path string, body string").write.parquet(f"{tmp_path}/corpus.parquet")
    spark.createDataFrame([], "word string, pos string").write.parquet(f"{tmp_path}/senses.parquet")
    assert ct.pos_tagger_job(spark, str(tmp_path)).count() == 0


def test_stored_corpus(spark, data_root):
    data_dir = f"{data_root}/odd"
    sentences = {(r.doc_id, r.sent_id): r.sentence for r in sentence_split(spark, data_dir).collect()}
    senses = [tuple(r) for r in spark.read.parquet(f"{data_dir}/senses.parquet").select("word", "pos").collect()]
    _check(ct.pos_tagger_job(spark, data_dir).collect(), _expected(sentences, senses))
