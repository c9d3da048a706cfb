"""Jobs that extend, correct and check a stored knowledge graph.

``graph_growth_job`` adds what extracted triples state, ``individual_merge_job``
gives individuals that must be the same one name, ``graph_validation_job`` tests
facts against the schema, and ``defined_class_members`` finds who meets the
conditions of a defined class.  The schema is small and joined by broadcast;
facts and memberships are joined by shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import first_word
from wordloom.operators.components import components
from wordloom.operators.lookup import small
from wordloom.plans.extraction_facts import typed_triples
from wordloom.plans.knowledge_graph import assertions, class_reach, fact_closure, memberships
from wordloom.session import cut_lineage, work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.store import append, merge_distinct, read_current, rows_not_in
from wordloom.sources.tables import read_table, read_tables

# ---------------------------------------------------------------- graph growth

# A predicate that contains one of these states a fact, not only a property.
FACT_MARKS = ("was", "at", "would")

GRAPH_GROWTH_SQL = """
WITH ty AS (SELECT phrase, min(ner) AS ner FROM gazetteer GROUP BY phrase),
t AS (
  SELECT DISTINCT split_part(subject, ' ', 1) AS s, replace(predicate, ' ', '_') AS p, split_part(object, ' ', 1) AS o,
         coalesce(s1.ner, s2.ner) AS st, coalesce(o1.ner, o2.ner) AS ot,
         contains(predicate, 'was') OR contains(predicate, 'at') OR contains(predicate, 'would') AS fact
  FROM extractions
  LEFT JOIN ty s1 ON s1.phrase = subject LEFT JOIN ty s2 ON s2.phrase = split_part(subject, ' ', -1)
  LEFT JOIN ty o1 ON o1.phrase = object LEFT JOIN ty o2 ON o2.phrase = split_part(object, ' ', -1)
), ends AS (SELECT s AS name, st AS type FROM t UNION SELECT o, ot FROM t),
both_ends AS (SELECT * FROM t WHERE st IS NOT NULL AND ot IS NOT NULL),
new AS (
  SELECT 'class' AS kind, type AS a, NULL AS p, NULL AS b FROM ends WHERE type IS NOT NULL
  UNION SELECT 'type', name, NULL, type FROM ends WHERE type IS NOT NULL
  UNION SELECT 'object_property', p, NULL, NULL FROM both_ends
  UNION SELECT 'functional', p, NULL, NULL FROM both_ends
  UNION SELECT 'domain', p, NULL, st FROM both_ends
  UNION SELECT 'range', p, NULL, ot FROM both_ends
  UNION SELECT 'Obj', s, p, o FROM both_ends WHERE fact
), stored AS (
  SELECT kind, a, NULL AS p, b FROM kg_axioms UNION SELECT 'type', individual, NULL, class FROM kg_types
  UNION SELECT kind, subject, predicate, object FROM kg_facts
)
SELECT *, false AS added FROM stored
UNION ALL SELECT *, true FROM (SELECT * FROM new EXCEPT SELECT * FROM stored)
"""


def stated_assertions(extractions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(kind, a, p, b): the distinct assertions that extracted triples state."""
    typed = typed_triples(extractions, gazetteer)
    fact = reduce(lambda x, y: x | y, (F.contains("predicate", F.lit(mark)) for mark in FACT_MARKS))
    both = F.col("subject_type").isNotNull() & F.col("object_type").isNotNull()
    name = F.translate("predicate", " ", "_")

    def row(kind: str, condition: Column, a: Column, b: Column | None = None, p: Column | None = None) -> Column:
        empty = F.lit(None).cast("string")
        parts = F.struct(F.lit(kind).alias("kind"), a.alias("a"), (empty if p is None else p).alias("p"), (empty if b is None else b).alias("b"))
        return F.when(condition, parts)

    rows = []
    for end in ("subject", "object"):
        kind = F.col(f"{end}_type")
        rows += [row("class", kind.isNotNull(), kind), row("type", kind.isNotNull(), first_word(end), kind)]
    rows += [row(kind, both, name) for kind in ("object_property", "functional")]
    rows += [row("domain", both, name, F.col("subject_type")), row("range", both, name, F.col("object_type"))]
    rows.append(row("Obj", both & fact, first_word("subject"), first_word("object"), name))
    return typed.select(F.explode(F.array_compact(F.array(*rows))).alias("row")).select("row.*").distinct()


def grow_graph(triples: DataFrame, gazetteer: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Add what the triples state to the graph stored at ``root``; returns what was stored and what is new.

    Only the new assertions are written, so a second run with the same triples
    writes nothing.
    """
    stored = read_current(triples.sparkSession, root)
    fresh = cut_lineage(rows_not_in(stated_assertions(triples, gazetteer), stored))
    append(fresh, root)
    return stored, fresh


def graph_growth_job(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """(kind, a, p, b, added): the graph with what extracted triples add to it.

    ``graph_dir`` holds a graph that earlier runs stored; without one, the graph
    starts as the given tables.
    """
    root = graph_dir or work_path(spark, "graph")
    if read_current(spark, root) is None:
        merge_distinct(assertions(*read_tables(spark, data_dir, "kg_axioms", "kg_types", "kg_facts")), root)
    stored, fresh = grow_graph(*read_tables(spark, data_dir, "extractions", "gazetteer"), root)
    return stored.withColumn("added", F.lit(False)).unionByName(fresh.withColumn("added", F.lit(True)))


# ------------------------------------------------------------ individual merges


def same_individuals(facts: DataFrame, functional: DataFrame) -> DataFrame:
    """(individual, name) for all individuals that functional properties show to be another, smaller one.

    ``functional`` lists the properties (predicate).  Each round applies the
    names found so far, and joins the objects that one subject then has by one
    property; it ends when every subject has a single object.
    """
    values = facts.filter(F.col("kind") == "Obj").join(small(functional), "predicate", "left_semi")
    values = cut_lineage(values.select("predicate", "subject", "object").distinct())
    links = None
    names = facts.sparkSession.createDataFrame([], "individual string, name string")
    while True:
        least = values.groupBy("predicate", "subject").agg(F.min("object").alias("least"), F.max("object").alias("most"))
        several = least.filter("least != most").select("predicate", "subject", "least")
        new = cut_lineage(values.join(several, ["predicate", "subject"]).filter("object != least").select("object", "least").distinct())
        if new.isEmpty():
            return names
        links = new if links is None else cut_lineage(links.union(new))
        found = components(links, "object", "least").filter("node != component")
        names = cut_lineage(found.select(F.col("node").alias("individual"), F.col("component").alias("name")))
        values = cut_lineage(renamed(renamed(values, "subject", names), "object", names).distinct())


def renamed(rows: DataFrame, column: str, names: DataFrame, only: Column | None = None) -> DataFrame:
    """``rows`` with the individuals of ``column`` under their new names, where ``only`` holds."""
    new = names.select(F.col("individual").alias("_old"), F.col("name").alias("_new"))
    same = F.col(column) == F.col("_old")
    joined = rows.join(new, same if only is None else same & only, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def individual_merge_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(subject, predicate, object, kind): all facts, with one name for each individual.

    Below ``out_dir``, ``names`` lists each renamed individual with its new
    name, ``types`` has the class assertions and ``facts`` the facts under the
    new names.
    """
    root = out_dir or work_path(spark, "merged-graph")
    facts, types, axioms = read_tables(spark, data_dir, "kg_facts", "kg_types", "kg_axioms")
    functional = axioms.filter(F.col("kind") == "functional").select(F.col("a").alias("predicate")).distinct()
    names = save_table(same_individuals(facts, functional), f"{root}/names")
    save_table(renamed(types.select("individual", "class"), "individual", names).distinct(), f"{root}/types")
    facts = renamed(facts.select("subject", "predicate", "object", "kind"), "subject", names)
    return save_table(renamed(facts, "object", names, F.col("kind") == "Obj").distinct(), f"{root}/facts")


# -------------------------------------------------------------- graph validation

GRAPH_VALIDATION_SQL = """
WITH RECURSIVE e AS (
  SELECT a AS s, b AS d FROM kg_axioms WHERE kind IN ('subclass', 'equivalent')
  UNION SELECT b, a FROM kg_axioms WHERE kind = 'equivalent'
), m(i, c) AS (SELECT individual, class FROM kg_types UNION SELECT m.i, e.d FROM m JOIN e ON m.c = e.s),
f AS (SELECT DISTINCT subject, predicate, object, kind FROM kg_facts),
t AS (
  SELECT DISTINCT f.*, x.kind AS reason, x.b AS expected, CASE x.kind WHEN 'domain' THEN subject ELSE object END AS i
  FROM f JOIN kg_axioms x ON x.a = f.predicate AND x.b IS NOT NULL AND (x.kind = 'domain' OR (x.kind = 'range' AND f.kind = 'Obj'))
)
SELECT subject, predicate, object, kind, reason, expected, i NOT IN (SELECT individual FROM kg_types) AS untyped
FROM t WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.i = t.i AND m.c = t.expected)
"""

_FACT = ["subject", "predicate", "object", "kind"]


def failing_facts(facts: DataFrame, types: DataFrame, axioms: DataFrame) -> DataFrame:
    """(subject, predicate, object, kind, reason, expected, untyped): facts whose ends lack a class of the schema."""
    types = types.select("individual", "class").distinct()
    reach = small(class_reach(axioms))
    up = types.join(reach, types["class"] == reach["src"]).select("individual", F.col("dst").alias("class"))
    members = types.union(up).distinct()
    rules = axioms.filter(F.col("kind").isin("domain", "range") & F.col("b").isNotNull())
    rules = small(rules.select(F.col("a").alias("predicate"), F.col("kind").alias("reason"), F.col("b").alias("expected")).distinct())
    tests = facts.select(*_FACT).distinct().join(rules, "predicate").filter((F.col("reason") == "domain") | (F.col("kind") == "Obj"))
    tests = tests.withColumn("individual", F.when(F.col("reason") == "domain", F.col("subject")).otherwise(F.col("object")))
    lacking = tests.join(members.withColumnRenamed("class", "expected"), ["individual", "expected"], "left_anti")
    typed = types.select("individual").distinct().withColumn("_typed", F.lit(True))
    flagged = lacking.join(typed, "individual", "left")
    return flagged.select(*_FACT, "reason", "expected", F.col("_typed").isNull().alias("untyped"))


def graph_validation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every broken domain and range rule of the graph's facts.

    Below ``out_dir``, ``failing`` and ``passing`` hold the facts, and ``counts``
    the number of failing facts of each predicate.
    """
    root = out_dir or work_path(spark, "validation")
    facts, types, axioms = read_tables(spark, data_dir, "kg_facts", "kg_types", "kg_axioms")
    failing = save_table(failing_facts(facts, types, axioms), f"{root}/failing")
    broken = failing.select(*_FACT).distinct()
    save_table(facts.select(*_FACT).distinct().join(broken, _FACT, "left_anti"), f"{root}/passing")
    save_table(broken.groupBy("predicate").agg(F.count(F.lit(1)).alias("failing")), f"{root}/counts")
    return failing


# --------------------------------------------------------------- defined classes


def defined_members(members: DataFrame, facts: DataFrame, definitions: DataFrame, reach: DataFrame) -> DataFrame:
    """(individual, class): ``members`` and all that the definitions add to them.

    ``facts`` are closed object facts, ``reach`` the class hierarchy.  What a
    membership cannot change is tested once.  The other conditions are tested
    against new memberships only, and those that hold are kept, until no
    individual meets all conditions of another class.
    """
    rule = F.xxhash64("class", "conjunct", "kind", F.coalesce("property", F.lit("")), "filler")
    rules = small(definitions.select("class", "kind", F.col("property").alias("predicate"), "filler", rule.alias("rule")).distinct())
    sizes = small(rules.groupBy("class").agg(F.count_distinct("rule").alias("rules")))
    reach = small(reach.select("src", "dst"))
    facts = facts.join(rules.select("predicate").distinct(), "predicate", "left_semi")
    facts = cut_lineage(facts.select("subject", "predicate", "object").distinct())

    of_kind = lambda kind: rules.filter(F.col("kind") == kind).drop("kind")
    least = F.expr("try_cast(filler AS int)")
    counts = facts.groupBy("subject", "predicate").agg(F.count(F.lit(1)).alias("n"))
    enough = counts.join(of_kind("min").withColumn("least", least), "predicate").filter("least > 0 AND n >= least")
    linked = facts.join(of_kind("value").withColumnRenamed("filler", "object"), ["predicate", "object"])
    met = cut_lineage(enough.select("class", "rule", "subject").union(linked.select("class", "rule", "subject")).distinct())

    known = new = cut_lineage(members.select("individual", "class").distinct())
    while not new.isEmpty():
        own = new.withColumnRenamed("class", "filler")
        in_class = own.join(of_kind("class"), "filler").select("class", "rule", F.col("individual").alias("subject"))
        ends = own.join(of_kind("some"), "filler").withColumnRenamed("individual", "object")
        some = ends.join(facts, ["predicate", "object"]).select("class", "rule", "subject")
        met = cut_lineage(met.union(in_class).union(some).distinct())
        full = met.groupBy("class", "subject").agg(F.count(F.lit(1)).alias("n")).join(sizes, "class").filter("n = rules")
        found = full.select(F.col("subject").alias("individual"), "class")
        up = found.join(reach, found["class"] == reach["src"]).select("individual", F.col("dst").alias("class"))
        new = cut_lineage(found.union(up).distinct().join(known, ["individual", "class"], "left_anti"))
        known = cut_lineage(known.union(new))
    return known


def defined_class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(class, individual, stated): members of the classes that are defined by conditions."""
    facts, types, axioms, definitions = read_tables(spark, data_dir, "kg_facts", "kg_types", "kg_axioms", "class_definitions")
    reach = cut_lineage(class_reach(axioms))
    closed = fact_closure(facts, axioms)
    members = defined_members(memberships(types, facts, axioms, reach), closed, definitions, reach)
    members = members.join(small(definitions.select("class").distinct()), "class", "left_semi")
    given = types.select("individual", "class").distinct().withColumn("_given", F.lit(True))
    return members.join(given, ["individual", "class"], "left").select("class", "individual", F.col("_given").isNotNull().alias("stated"))
