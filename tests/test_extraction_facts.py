"""Triple-to-graph jobs and lexical jobs against SQL or plain-Python versions."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
import pytest

from tests.oracle import assert_same
from wordloom.plans import extraction_facts as ef
from wordloom.plans import lexical as lx

CASES = [
    ("typed_extractions", ef.typed_extractions, ef.TYPED_EXTRACTIONS_SQL),
    ("canonical_extractions", ef.canonical_extractions, ef.CANONICAL_EXTRACTIONS_SQL),
    ("object_facts", ef.object_facts, ef.OBJECT_FACTS_SQL),
    ("synonym_facts", ef.synonym_facts, ef.SYNONYM_FACTS_SQL),
    ("induced_individuals", ef.induced_individuals, ef.INDUCED_INDIVIDUALS_SQL),
    ("induced_properties", ef.induced_properties, ef.INDUCED_PROPERTIES_SQL),
    ("induced_classes", ef.induced_classes, ef.INDUCED_CLASSES_SQL),
    ("subject_predicate_profile", ef.subject_predicate_profile, ef.SUBJECT_PROFILE_SQL),
    ("frequent_subjects", ef.frequent_subjects, ef.FREQUENT_SUBJECTS_SQL),
    ("triple_search", ef.triple_search, ef.TRIPLE_SEARCH_SQL),
    ("synonyms", lx.synonyms, lx.SYNONYMS_SQL),
    ("word_pos_summary", lx.word_pos_summary, lx.WORD_POS_SUMMARY_SQL),
    ("concept_edges", lx.concept_edges, lx.CONCEPT_EDGES_SQL),
    ("concept_lookup_job", lx.concept_lookup_job, lx.CONCEPT_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _bfs_ancestors(hyp: pd.DataFrame) -> dict:
    parents = defaultdict(set)
    for c, p in zip(hyp.child, hyp.parent):
        parents[c].add(p)
    out = {}
    for start in list(parents):
        dist = {}
        queue = deque((p, 1) for p in parents[start])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            queue.extend((p, d + 1) for p in parents.get(node, ()))
        for node, d in dist.items():
            out[(start, node)] = d
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hypernym_ancestors(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = _bfs_ancestors(pd.read_parquet(f"{data_dir}/hypernyms.parquet"))
    got = {(r.synset, r.ancestor): r.hops for r in lx.hypernym_ancestors(spark, data_dir).collect()}
    assert got == expected


def test_word_distance(spark, sf_dir):
    import json

    anc = _bfs_ancestors(pd.read_parquet(f"{sf_dir}/hypernyms.parquet"))
    senses = pd.read_parquet(f"{sf_dir}/senses.parquet")
    syn = defaultdict(set)
    for w, s in zip(senses.word.str.lower(), senses.synset_id):
        syn[w].add(s)
    up = defaultdict(dict)
    for s in set(senses.synset_id):
        up[s][s] = 0
    for (s, a), d in anc.items():
        up[s][a] = min(d, up[s].get(a, d))
    pairs = set()
    for body in pd.read_parquet(f"{sf_dir}/concept_responses.parquet").body:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        for e in (doc or {}).get("edges") or []:
            if e.get("rel") == "/r/IsA":
                a, b = e["start"].rsplit("/", 1)[-1].lower(), e["end"].rsplit("/", 1)[-1].lower()
                if a != b:
                    pairs.add((a, b))
    expected = {}
    for a, b in pairs:
        best, parents = None, set()
        for sa in syn.get(a, ()):
            for sb in syn.get(b, ()):
                for c, da in up[sa].items():
                    if c in up[sb]:
                        h = da + up[sb][c]
                        if best is None or h < best:
                            best, parents = h, {c}
                        elif h == best:
                            parents.add(c)
        if best is not None:
            expected[(a, b)] = (best, sorted(parents))
    got = {(r.a, r.b): (r.hops, list(r.parents)) for r in lx.word_distance(spark, sf_dir).collect()}
    assert got == expected


def test_data_facts_first_rule_wins(spark):
    # Made-up triples for the renaming rules.
    rows = [("Ann Lee", "was born in or moved to", "Big Park"), ("Bo", "joined", "Club Z"), ("Cy", "sees", "Dee")]
    df = spark.createDataFrame(rows, "subject string, predicate string, object string")
    got = {tuple(r) for r in ef.data_facts_of(df).collect()}
    assert got == {("Ann", "bornIn", "Big", "Data"), ("Bo", "joined", "Club", "Data")}


def test_every_data_property_rule_fires(spark, sf_dir):
    found = {r[0] for r in ef.data_facts(spark, sf_dir).select("predicate").distinct().collect()}
    assert found == {name for _, name in ef.DATA_PROPERTY_RULES}


def test_large_triple_index_is_ranked_in_parts(spark, small_dir, monkeypatch):
    """The words of many triples are sorted in parts that fit into memory, with the same result."""
    triples = spark.read.parquet(f"{small_dir}/extractions.parquet")
    whole = ef.triple_index(triples, 3)
    monkeypatch.setattr(ef, "PART_TRIPLES", triples.count() // 20)
    parts = ef.triple_index(triples, 3)
    assert "REPARTITION_BY_NUM" in parts._jdf.queryExecution().toString()
    assert sorted(whole.collect()) == sorted(parts.collect())
