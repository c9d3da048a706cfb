"""Graph jobs against SQL where SQL states them, else against plain-Python closures."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_same
from wordloom.plans import knowledge_graph as kg

SQL_CASES = [
    ("class_ancestors", kg.class_ancestors, kg.CLASS_ANCESTORS_SQL),
    ("equivalent_classes", kg.equivalent_classes, kg.EQUIVALENT_CLASSES_SQL),
    ("functional_conflicts", kg.functional_conflicts, kg.FUNCTIONAL_CONFLICTS_SQL),
    ("ontology_build_job", kg.ontology_build_job, kg.ONTOLOGY_BUILD_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _load(data_dir):
    facts = pd.read_parquet(f"{data_dir}/kg_facts.parquet")
    axioms = pd.read_parquet(f"{data_dir}/kg_axioms.parquet")
    types = pd.read_parquet(f"{data_dir}/kg_types.parquet")
    return facts, axioms, types


def _pairs(axioms, kind):
    rows = axioms[axioms.kind == kind]
    return set(zip(rows.a, rows.b))


def python_closure(facts, axioms):
    known = set(zip(*[facts[facts.kind == "Obj"][c] for c in ("subject", "predicate", "object")]))
    sub, inv = _pairs(axioms, "subproperty"), _pairs(axioms, "inverse")
    trans = set(axioms[axioms.kind == "transitive"].a)
    while True:
        new = set()
        by_sp = defaultdict(set)
        for s, p, o in known:
            by_sp[(s, p)].add(o)
        for s, p, o in known:
            new |= {(s, b, o) for a, b in sub if a == p}
            new |= {(o, b, s) for a, b in inv if a == p}
            new |= {(o, a, s) for a, b in inv if b == p}
            if p in trans:
                new |= {(s, p, o2) for o2 in by_sp.get((o, p), ())}
        if new <= known:
            return known
        known |= new


def python_members(facts, axioms, types):
    closed = python_closure(facts, axioms)
    data = set(zip(*[facts[facts.kind == "Data"][c] for c in ("subject", "predicate", "object")]))
    dom, rng = _pairs(axioms, "domain"), _pairs(axioms, "range")
    m = set(zip(types.individual, types["class"]))
    for s, p, o in closed | data:
        m |= {(s, c) for a, c in dom if a == p}
    for s, p, o in closed:
        m |= {(o, c) for a, c in rng if a == p}
    edges = _pairs(axioms, "subclass") | _pairs(axioms, "equivalent") | {(b, a) for a, b in _pairs(axioms, "equivalent")}
    while True:
        new = {(i, b) for i, c in m for a, b in edges if a == c}
        if new <= m:
            return m, edges
        m |= new


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_facts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    facts, axioms, _ = _load(data_dir)
    expected = python_closure(facts, axioms)
    got = kg.inferred_facts(spark, data_dir).collect()
    assert {(r.subject, r.predicate, r.object) for r in got} == expected
    given = set(zip(*[facts[facts.kind == "Obj"][c] for c in ("subject", "predicate", "object")]))
    assert all(r.inferred == ((r.subject, r.predicate, r.object) not in given) for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_types_and_members(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    facts, axioms, types = _load(data_dir)
    expected, edges = python_members(facts, axioms, types)
    got = kg.inferred_types(spark, data_dir).collect()
    assert {(r.individual, r["class"]) for r in got} == expected
    reach = set(edges)
    while True:
        new = {(a, d) for a, b in reach for c, d in reach if b == c}
        if new <= reach:
            break
        reach |= new
    strict = {(a, b) for a, b in reach if (b, a) not in reach}
    members = kg.class_members(spark, data_dir).collect()
    for r in members:
        in_sub = any((r.individual, sub) in expected for sub, sup in strict if sup == r["class"])
        assert r.direct == (not in_sub)
    assert len(members) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_components(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    facts, _, _ = _load(data_dir)
    obj = facts[facts.kind == "Obj"]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, o in zip(obj.subject, obj.object):
        ra, rb = find(s), find(o)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.node: (r.component, r.size) for r in kg.entity_components(spark, data_dir).collect()}
    assert got == expected


def _power_iteration(edges):
    nodes = sorted({x for edge in edges for x in edge})
    ix = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[ix[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        nxt = np.zeros(n)
        for s, o in edges:
            nxt[ix[o]] += r[ix[s]] / out[ix[s]]
        r = 0.15 / n + 0.85 * (nxt + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_entity_rank_matches_power_iteration(spark, sf_dir):
    facts, _, _ = _load(sf_dir)
    obj = facts[facts.kind == "Obj"]
    got = {row.node: row.rank for row in kg.entity_rank(spark, sf_dir).collect()}
    assert got == pytest.approx(_power_iteration(set(zip(obj.subject, obj.object))), abs=1e-9)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_with_a_source_split_over_buckets(spark):
    edges = [("hub", f"n{i}") for i in range(500)] + [(f"n{i}", "hub") for i in range(0, 500, 3)] + [("n1", "n1"), ("n2", "n4")]
    rows = spark.createDataFrame(edges + edges[:9], "src string, dst string")
    got = {row.node: row.rank for row in kg.page_rank(rows, edges_per_piece=60).collect()}
    assert got == pytest.approx(_power_iteration(edges), abs=1e-12)
    assert kg.page_rank(rows.limit(0), rounds=2).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owl_round_trip(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    back = kg.ontology_owl_import(spark, data_dir, str(tmp_path / "owl"))
    assert_same(back, data_dir, kg.ONTOLOGY_BUILD_SQL)
    counts = {r.kind: r.rows for r in spark.read.format("xml").option("rowTag", "ClassAssertion").load(
        str(tmp_path / "owl" / "type")).groupBy().count().selectExpr("'type' AS kind", "count AS rows").collect()}
    assert counts["type"] == back.filter("kind = 'type'").count()
