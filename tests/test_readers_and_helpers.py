"""File readers and smaller operators, on made-up inputs."""

from __future__ import annotations

from wordloom.operators.terms import top_terms
from wordloom.plans import knowledge_graph as kg
from wordloom.plans import questions as qs
from wordloom.sources import files


def test_file_readers(spark, tmp_path):
    # Made-up files: two newsgroup folders, a labeled file and a word list.
    for group, text in (("sci.space", "Orbit talk\n\nbody"), ("rec.autos", "Cars")):
        (tmp_path / "news" / group).mkdir(parents=True)
        (tmp_path / "news" / group / "1").write_text(text)
    docs = files.read_files(spark, str(tmp_path / "news" / "*" / "*")).collect()
    assert sorted((r.label, r.text) for r in docs) == [("rec.autos", "Cars"), ("sci.space", "Orbit talk\n\nbody")]
    (tmp_path / "lab.txt").write_text("DESC:what is x: y\nHUM:who\n\n")
    lab = files.read_labeled(spark, str(tmp_path / "lab.txt")).orderBy("line_no").collect()
    assert [(r.label, r.body) for r in lab[:2]] == [("DESC", "what is x: y"), ("HUM", "who")]
    assert [(r.line_no, r.label, r.body) for r in lab[2:]] == [(2, "", None)]
    (tmp_path / "w.txt").write_text(" the, of\nand\nthe\n")
    words = {r.word: r.ord for r in files.read_wordlist(spark, str(tmp_path / "w.txt")).collect()}
    assert words == {"the": 1, "of": 2, "and": 3}


def test_kg_csv_tables(spark, tmp_path):
    # Made-up graph files.
    d = tmp_path / "kg"
    d.mkdir()
    (d / "classes").write_text("person\nanimal\n")
    (d / "object_properties").write_text("has_pet,person,animal,Func\npet_of,animal,person,InvOf:owner_of\n")
    (d / "data_properties").write_text("age,person,integer\n")
    (d / "individuals").write_text("person,Walt\n")
    (d / "facts").write_text("Walt,has_pet,Huey,Obj\nWalt,age,40,Data\n")
    axioms, types, facts = files.kg_tables_as_graph(files.read_kg_tables(spark, str(d)))
    kinds = {(r.kind, r.a, r.b) for r in axioms.collect()}
    assert ("functional", "has_pet", None) in kinds and ("inverse", "owner_of", "pet_of") in kinds
    assert ("domain", "owner_of", "person") in kinds and ("datatype", "age", "integer") in kinds
    assert types.count() == 1 and facts.count() == 2


def test_top_terms_reducers(spark):
    # Made-up weights: 'the' scores 0.4 in doc 0 and 0.2 in the later doc 1.
    w = spark.createDataFrame([(0, "the", 0.4), (1, "the", 0.2), (1, "dog", 0.3)], "doc_id long, term string, tfidf double")
    assert [(r.term, r.score) for r in top_terms(w, reduce="max").collect()] == [("the", 0.4), ("dog", 0.3)]
    assert [(r.term, r.score) for r in top_terms(w, 1, reduce="last").collect()] == [("dog", 0.3)]


def test_hierarchy_and_faq(spark, sf_dir):
    axioms = spark.read.parquet(f"{sf_dir}/kg_axioms.parquet")
    down = {(r["class"], r.relative) for r in kg.class_hierarchy(axioms, "down", direct=True).collect()}
    assert ("person", "animal_lover") in down
    # Made-up stored answers.
    faq = spark.createDataFrame([("Who has pet X", "Walt")], "question string, answer string")
    q = spark.createDataFrame([(1, "  who has  PET x? "), (2, "other")], "q_id long, question string")
    assert {r.q_id: r.answer for r in qs.answer_faq(q, faq).collect()} == {1: "Walt", 2: None}


def test_related_synsets_both_directions(spark, sf_dir):
    import pandas as pd

    from wordloom.plans.lexical import related_synsets

    senses = spark.read.parquet(f"{sf_dir}/senses.parquet")
    hyp = spark.read.parquet(f"{sf_dir}/hypernyms.parquet")
    words = senses.select("word").limit(50)
    up = {(r.synset_id, r.related) for r in related_synsets(words, senses, hyp, "up", 1).collect()}
    down = {(r.synset_id, r.related) for r in related_synsets(words, senses, hyp, "down", 1).collect()}
    links = pd.read_parquet(f"{sf_dir}/hypernyms.parquet")
    pairs = set(zip(links.child, links.parent))
    assert up and up <= pairs
    assert all((b, a) in pairs for a, b in down)
