"""Text operators against brute force, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wordloom.llm import bpe, language_id, repeated_passages, source_mixing, suffix_tree_lm, text_dedup, toxicity
from wordloom.llm.textarrays import prefix_codes

SCHEMA = "doc_id long, text string, rank int, lang string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, nulls, blanks, a long one, and a repeated row."""
    draw = random.Random(5)
    words = ["ka", "lomi", "été", "stran", "vu", "Orb", "piel", "zus", "naï", "quort"]
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(words) for _ in range(n))
    base, passage = prose(120), prose(60)
    near = base.split()
    near[40] = "changed"
    rows = [base, base, " ".join(near), passage + " " + prose(50), prose(30) + "\n" + passage, None, "", "  \n", "one two", "ONE two", "a" * 400, prose(9000)]
    rows += [prose(draw.randint(1, 80)) for _ in range(20)]
    rows = [(i, text, 1, "xx") for i, text in enumerate(rows)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def distinct(texts) -> dict[int, str]:
    return {i: text or "" for i, text, *_ in texts}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(distinct(texts).items()):
        data = text.encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = [True] * 100
            seen.add(string)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = {r[0]: (*r[1:4], bytes(r["kept"])) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_each_string_of_a_long_text_is_sampled_once():
    data = np.random.default_rng(1).integers(97, 123, 5 << 19, dtype=np.uint8)
    _, firsts, lasts = repeated_passages.samples(data, np.array([0, len(data)]), prefix_codes(data))
    assert firsts[0] == 0 and lasts[-1] == len(data) - repeated_passages.LENGTH
    assert (firsts[1:] == lasts[:-1] + 1).all()


def test_near_equal_texts_match_brute_force(docs, texts):
    bags = {}
    for i, text in distinct(texts).items():
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        if words:
            bags[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))
    group = {i: i for i in distinct(texts)}
    for _ in group:
        for a in bags:
            for b in bags:
                common = (bags[a] & bags[b]).total()
                if common >= 0.8 * (bags[a].total() + bags[b].total() - common):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["group_id"], r["kept"]) for r in text_dedup.near_equal_texts(docs).collect()}
    assert found == {i: (g, g == i) for i, g in group.items()}
    assert group[1] == group[2] == 0


def test_tokens_match_the_library_and_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), bpe.load(path)
    draw = random.Random(3)
    odd = ["".join(draw.choice(" \n\t'sdtmrevl1²é!.a<|>日") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    odd += ["<|endoftext|>", "a<|endoftext|> b", "it's we'll 's ''s", " " * 300 + "x", *distinct(texts).values()]
    tokens, offsets = own.encode(pa.array(odd))
    decoded = own.decode(tokens, offsets)
    for k, text in enumerate(odd):
        assert tokens[offsets[k] : offsets[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
    assert decoded == odd


def test_token_digests(docs, texts):
    tokenizer = bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rows = bpe.token_digests(docs, tokenizer).collect()
    assert len(rows) == len(texts)
    encoded = bpe.encode(docs, tokenizer)
    both = lambda found: sorted((r["doc_id"], r["tokens"], r["text"]) for r in found.collect())
    assert both(bpe.decode(encoded, tokenizer)) == both(bpe.encode_and_decode(docs, tokenizer))
    for row in rows:
        assert row["decoded_sha256"] == hashlib.sha256(distinct(texts)[row["doc_id"]].encode()).hexdigest()


def test_base_scores_are_exact_and_the_tree_beats_them(spark, docs, texts):
    learned = docs.selectExpr("*", "doc_id % 3 != 0 as learns")
    counts, bags = Counter(), {}
    for i, text, *_ in texts:
        bags[i] = ["".join(c.lower() if c.isascii() else c for c in (text or "")).encode().split(), [None]]
        bags[i] = bags[i][0] + bags[i][1]
        if i % 3:
            counts.update(bags[i])
    total = counts.total()
    rows = suffix_tree_lm.score_texts(learned, "learns").collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = bags[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    held_out = [r for r in rows if r["doc_id"] % 3 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_tree_scores_match_a_tree_of_word_tuples(spark):
    """Made-up texts, some not learned from."""
    draw = random.Random(8)
    chain = {w: draw.sample(range(40), 3) for w in range(40)}

    def prose(n: int) -> list[str]:
        words = [draw.randrange(40)]
        while len(words) < n:
            words.append(draw.choice(chain[words[-1] % 40]) if draw.random() < 0.8 else draw.randrange(400))
        return [f"w{x}" for x in words]

    texts = {i: prose(draw.randint(1, 60)) for i in range(250)} | {250: [], 251: ["never", "met"]}
    learns = {i: i % 5 != 0 and i < 251 for i in texts}
    ends = {i: ["", *words, ""] for i, words in texts.items()}
    sequences = lambda i: ((t, n, tuple(ends[i][t - n : t + 1])) for t in range(1, len(ends[i])) for n in range(min(t, 3) + 1))
    counts = Counter(found for i in texts if learns[i] for *_, found in sequences(i))
    singles = [n for found, n in counts.items() if len(found) == 1]
    new = (singles.count(1) + 0.5) / (sum(singles) + singles.count(1) + 1)
    gains, chances = Counter(), {}
    for i in texts:
        for t, n, found in sequences(i):
            uses = counts[found[:-1]] if n else 0
            if n == 0:
                chances[i, t, 0] = (1 - new) * counts[found] / sum(singles) if counts[found] else new
            elif uses >= suffix_tree_lm.LEAST_COUNT:
                lower, weight = chances[i, t, n - 1], uses**suffix_tree_lm.SPREAD
                chances[i, t, n] = (counts[found] + weight * lower) / (uses + weight)
                if learns[i]:
                    gains[found[:-1]] += math.log((counts[found] - 1 + weight * lower) / (uses - 1 + weight) / lower)
    expected = Counter()
    for i in texts:
        best = {t: chances[i, t, n] for t, n, found in sequences(i) if n == 0 or (i, t, n) in chances and gains[found[:-1]] > suffix_tree_lm.DIVERGENCE}
        expected[i] = sum(map(math.log10, best.values()))
    assert sum(gain > suffix_tree_lm.DIVERGENCE for gain in gains.values()) > 20
    frame = spark.createDataFrame([(i, " ".join(words), learns[i]) for i, words in texts.items()], "doc_id long, text string, learns boolean")
    found = {r["doc_id"]: r["score"] for r in suffix_tree_lm.score_texts(frame.repartition(5), "learns").collect()}
    assert found == pytest.approx(dict(expected))


def test_contexts_of_rare_words_count(spark):
    """Made-up texts: a pair of rare words, seen eight times among 300 more frequent words, is learned."""
    draw = random.Random(2)
    common = lambda n: " ".join(f"w{draw.randrange(300)}s" for _ in range(n))
    rows = [(i, common(100) + (" velka1s orbis2s " if i < 8 else " ") + common(100), True) for i in range(200)]
    rows += [(900, "velka1s orbis2s", False), (901, "orbis2s velka1s", False)]
    scored = suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learns boolean"), "learns")
    found = {r["doc_id"]: r for r in scored.filter("doc_id >= 900").collect()}
    assert found[900]["base_score"] == pytest.approx(found[901]["base_score"])
    assert found[900]["score"] > found[901]["score"] + 2


def test_languages_and_odd_texts(spark, sf_dir):
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = language_id.document_languages(spark, sf_dir).join(stored.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    model = language_id.learn_languages(stored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "der Weg")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] != "und"
    assert language_id.learn_languages(stored.limit(0)) is None


def test_misspelled_insults_are_toxic():
    """Both classes are made up; the held-out spellings never occur among the examples."""
    draw = random.Random(1)
    plain = lambda: [draw.choice("stone river table garden window letter morning copper".split()) for _ in range(60)]
    insulted = lambda word: " ".join([*plain()[:30], word, *plain()[:30]])
    examples = [" ".join(plain()) for _ in range(150)] + [insulted(draw.choice(["blorkhead", "blorkheads", "blorkhed"])) for _ in range(150)]
    model = toxicity.learn(pa.array(examples), np.arange(300) >= 150)
    scores = toxicity.scores_of(
        pa.array([insulted("blorkheaad"), insulted("blorkheadz"), " ".join(plain()), None, ""]), model.margins(), float(model.bias[1] - model.bias[0])
    )
    assert (scores[:2] > 0.5).all() and (scores[2:] < 0.5).all()


def test_nothing_is_toxic_without_examples_of_both_classes(spark, docs):
    for labels in ([], [(0, 1), (3, 1)], [(0, 0), (3, 0)], [(5, 1), (0, 0)], [(0, None)]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score_toxicity(docs, model).filter("score >= 0.01").count() == 0
        assert toxicity.without_toxic(docs, model).count() == docs.count()


def test_windows_hold_all_words_of_a_text():
    words = [f"w{k}" for k in range(30)]
    windows, owners = toxicity.windows_of(pa.array(["  " + " ".join(words) + "\n", None, "", "last one"]))
    assert [w.split() for w in windows.to_pylist()] == [words[:12], words[12:24], words[24:], ["last", "one"]]
    assert owners.tolist() == [0, 0, 0, 3]


def test_invalid_utf8_counts_as_replaced(spark):
    """The bytes are made up for the test; no stored text has such."""
    rows = spark.createDataFrame([(1, bytearray(b"ab\xff cd")), (2, bytearray("ab\ufffd cd".encode()))], "doc_id long, text binary")
    rows = rows.withColumn("text", rows["text"].cast("string"))
    tokenizer = bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    first, second = bpe.token_digests(rows, tokenizer).orderBy("doc_id").collect()
    assert first[1:] == second[1:]
    learned = language_id.learn_languages(rows.selectExpr("doc_id", "text", "'xx' AS lang"))
    assert {r["lang_pred"] for r in language_id.identify(rows, learned).collect()} == {"xx"}
    labels = spark.createDataFrame([(1, "good"), (2, "plain")], "doc_id long, domain string")
    assert source_mixing.mix_documents(rows, labels).count() == 2


def test_rates_meet_the_targets(spark):
    rows = [(i, 100 + i % 7, [0.9, 0.1] if i % 3 else [0.2, 0.8]) for i in range(300)]
    shares = spark.createDataFrame([*rows, (900, 0, [0.5, 0.5])], "id long, n_tokens long, shares array<double>")
    rated = source_mixing.mixing_rates(shares, ["a", "b"], {"a": 1.0, "b": 1.0}, 20_000).collect()
    for k in (0, 1):
        assert sum(r["rate"] * r["n_tokens"] * r["shares"][k] for r in rated) == pytest.approx(10_000, rel=0.01)
    assert min(r["rate"] for r in rated) >= 0


@pytest.mark.parametrize("work", [repeated_passages.remove_repeats, text_dedup.near_equal_texts, suffix_tree_lm.score_texts])
def test_empty_tables(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
