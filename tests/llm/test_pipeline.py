"""Stages of the corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from wordloom.llm import bpe, source_mixing

GOOD = "stone river garden window letter morning copper meadow".split()
PLAIN = "zxq vvk qqj xzz kjx wqv jjq xkw".split()


@pytest.fixture
def labelled(spark, tmp_path):
    """Stores (doc_id, quality, toxic) rows as the labels table; returns its folder."""

    def store(rows: list[tuple]) -> str:
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return store


def made_up(spark, kinds: list[list[str]]):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(words) for _ in range(40))) for i, words in enumerate(kinds)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("n_plain", [0, 1, 3])
def test_good_documents_stay_however_few_are_plain(spark, labelled, n_plain):
    docs = made_up(spark, [GOOD] * 300 + [PLAIN] * n_plain)
    # The last label is of a document that is not among the texts.
    folder = labelled([(i, int(i < 300), 0) for i in range(300 + n_plain)] + [(999, 0, 0)])
    assert corpus_pipeline.mix_sources(spark, docs, folder).count() == 300 + n_plain


def test_plain_documents_are_thinned_to_their_share(spark, labelled):
    docs = made_up(spark, [GOOD] * 300 + [PLAIN] * 300)
    kept = {r[0] for r in corpus_pipeline.mix_sources(spark, docs, labelled([(i, int(i < 300), 0) for i in range(600)])).collect()}
    assert kept >= set(range(300)) and 1 <= len(kept) - 300 <= 30


def test_no_text_is_mixed_as_toxic(spark, labelled, monkeypatch):
    """A removed domain has no share, even if a few of its texts were missed."""
    learned = []
    fit = source_mixing.fit
    monkeypatch.setattr(source_mixing, "fit", lambda *a: learned.append(a[-1]) or fit(*a))
    docs = made_up(spark, [GOOD] * 90 + [PLAIN] * 10)
    folder = labelled([(i, int(i < 90), int(i == 5)) for i in range(100)] + [(i, 0, 1) for i in range(100, 150)])
    corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert learned == [{"good": 89, "plain": 10}]


def test_tokens_come_with_the_text_they_give_back(spark):
    docs = made_up(spark, [GOOD] * 5 + [PLAIN] * 5)
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(map(tuple, docs.collect()))
    assert all(r["tokens"] for r in rows)


def test_stages_chain_from_documents_to_tokens(spark, tmp_path, monkeypatch):
    """Toxic, repeated and near-equal documents are made up; all others come out whole."""
    draw = random.Random(8)
    prose = lambda n: " ".join(draw.choice(GOOD) + draw.choice(GOOD) for _ in range(n))
    clean = [prose(80) for _ in range(60)] + [None, "", "\ufffd kept as it is"]
    toxic = [f"{prose(30)} blorkhead {prose(30)}" for _ in range(60)]
    passage = prose(60)
    near = clean[0].split()
    near[3] = "changed"
    texts = [*clean, *toxic, clean[1], " ".join(near), f"{prose(60)} {passage} \ufffd", f"{prose(60)} {passage} end"]
    rows = [(i, text, len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(clean_end <= i < toxic_end)) for clean_end, toxic_end in [(len(clean), len(clean) + len(toxic))] for i in range(toxic_end)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(bpe, "TOKENIZER_FILE", "byte_bpe_50k.json")
    out = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    first = len(clean) + len(toxic)
    assert set(out) == {*range(len(clean)), first + 2, first + 3}
    assert all(out[i] == (text or "") for i, text in enumerate(clean))
    assert out[first + 2] == texts[first + 2] and out[first + 3].split()[:59] == texts[first + 3].split()[:59] and len(out[first + 3].split()) < 65


def test_cut_repeats_needs_no_length(spark):
    docs = made_up(spark, [GOOD] * 3)
    again = docs.union(docs.selectExpr("doc_id + 10", "text"))
    assert corpus_pipeline.cut_repeats(spark, again, "").columns == ["doc_id", "text"]
