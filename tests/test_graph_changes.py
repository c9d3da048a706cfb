"""Growth, merging, validation and defined classes of a graph, against SQL and brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from wordloom.plans import graph_changes as gc
from wordloom.plans.knowledge_graph import inferred_facts, inferred_types
from wordloom.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_validation_matches_sql(spark, data_root, folder, tmp_path):
    data_dir, out = f"{data_root}/{folder}", str(tmp_path / "v")
    failing = gc.graph_validation_job(spark, data_dir, out)
    assert_same(failing, data_dir, gc.GRAPH_VALIDATION_SQL)
    facts = read_table(spark, data_dir, "kg_facts").select("subject", "predicate", "object", "kind").distinct().count()
    broken = spark.read.parquet(f"{out}/counts").agg(F.sum("failing")).first()[0]
    assert spark.read.parquet(f"{out}/passing").count() + broken == facts


def merged_by_hand(facts: list[tuple], functional: set[str]) -> set[tuple]:
    name: dict[str, str] = {}

    def find(x):
        while x in name:
            x = name[x]
        return x

    changed = True
    while changed:
        changed, seen = False, {}
        for s, p, o, kind in facts:
            if kind == "Obj" and p in functional:
                a, b = find(o), find(seen.setdefault((find(s), p), o))
                if a != b:
                    name[max(a, b)], changed = min(a, b), True
    return {(find(s), p, find(o) if kind == "Obj" else o, kind) for s, p, o, kind in facts}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_individuals(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, facts = duck_rows(data_dir, "SELECT DISTINCT subject, predicate, object, kind FROM kg_facts")
    _, functional = duck_rows(data_dir, "SELECT DISTINCT a FROM kg_axioms WHERE kind = 'functional'")
    rows = list(map(tuple, gc.individual_merge_job(spark, data_dir).collect()))
    assert len(rows) == len(set(rows)) and set(rows) == merged_by_hand(facts, {r[0] for r in functional})


def test_merges_lead_to_further_merges(spark):
    # Made-up facts: b and c are one, so their fathers are too, and a literal spelled like one stays.
    rows = [("x", "mother", "c", "Obj"), ("x", "mother", "b", "Obj"), ("b", "father", "z", "Obj"), ("c", "father", "y", "Obj"),
            ("z", "likes", "c", "Obj"), ("z", "nickname", "c", "Data")]
    facts = spark.createDataFrame(rows, "subject string, predicate string, object string, kind string")
    functional = spark.createDataFrame([("mother",), ("father",), ("nickname",)], "predicate string")
    assert set(map(tuple, gc.same_individuals(facts, functional).collect())) == {("c", "b"), ("z", "y")}


def defined_by_hand(members: set[tuple], facts: set[tuple], rules: set[tuple], up: dict[str, set[str]]) -> set[tuple]:
    of_class = defaultdict(set)
    for rule in rules:
        of_class[rule[0]].add(rule)
    linked = defaultdict(lambda: defaultdict(set))
    for s, p, o in facts:
        linked[p][s].add(o)
    people = {i for i, _ in members} | {s for s, _, _ in facts}

    def met(i, rule) -> bool:
        _, _, kind, prop, filler = rule
        if kind == "class":
            return (i, filler) in members
        ends = linked[prop].get(i, ())
        if kind == "some":
            return any((o, filler) in members for o in ends)
        if kind == "value":
            return filler in ends
        return kind == "min" and filler.isdigit() and 0 < int(filler) <= len(ends)

    while True:
        new = {(i, c) for c, own in of_class.items() for i in people if all(met(i, r) for r in own)}
        new |= {(i, d) for i, c in new for d in up.get(c, ())}
        if new <= members:
            return {(c, i) for i, c in members if c in of_class}
        members = members | new


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_defined_classes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    members = {(r[0], r[1]) for r in inferred_types(spark, data_dir).collect()}
    facts = {tuple(r)[:3] for r in inferred_facts(spark, data_dir).collect()}
    _, rules = duck_rows(data_dir, "SELECT DISTINCT class, conjunct, kind, property, filler FROM class_definitions")
    up = defaultdict(set)
    for r in gc.class_reach(read_table(spark, data_dir, "kg_axioms")).collect():
        up[r["src"]].add(r["dst"])
    rows = gc.defined_class_members(spark, data_dir).collect()
    assert {(r[0], r[1]) for r in rows} == defined_by_hand(members, facts, set(rules), up) and len(rows) == len({r[:2] for r in rows})
    _, stated = duck_rows(data_dir, "SELECT DISTINCT class, individual FROM kg_types")
    assert {(r[0], r[1]) for r in rows if r["stated"]} == {(r[0], r[1]) for r in rows} & set(stated)


def test_conditions_that_are_never_met(spark):
    # Made-up definitions: an unknown kind and counts that are no positive whole numbers.
    rules = [("a", 1, "class", None, "person"), ("a", 2, "odd", "likes", "x"), ("b", 1, "min", "likes", "0"), ("c", 1, "min", "likes", "1.5"), ("d", 1, "min", "likes", "1")]
    definitions = spark.createDataFrame(rules, "class string, conjunct int, kind string, property string, filler string")
    facts = spark.createDataFrame([("p", "likes", "x")], "subject string, predicate string, object string")
    members = spark.createDataFrame([("p", "person")], "individual string, class string")
    reach = spark.createDataFrame([("d", "e")], "src string, dst string")
    assert {tuple(r) for r in gc.defined_members(members, facts, definitions, reach).collect()} == {("p", "person"), ("p", "d"), ("p", "e")}
