"""Knowledge-graph jobs: assembly, closures, inferred facts and types, graph scores.

The graph is four tables: ``kg_axioms`` (schema), ``kg_types`` (class
assertions) and ``kg_facts`` (object and data facts).  Inference follows the
OWL 2 RL rules for sub-properties, inverses, transitive properties, domains,
ranges, sub-classes and equivalent classes, computed as joins repeated until
nothing new follows.  The schema is a small fixed table and is broadcast;
facts and types are joined by shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.components import components
from wordloom.operators.fixpoint import fixpoint, reachability
from wordloom.operators.lookup import small
from wordloom.session import bucketed_table, cut_lineage, drop_table, work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.tables import read_table

# ------------------------------------------------------------ schema helpers


def _axioms(axioms: DataFrame, kind: str) -> DataFrame:
    return axioms.filter(F.col("kind") == kind).select("a", "b").distinct()


def class_edges(axioms: DataFrame) -> DataFrame:
    """(src, dst): subclass a -> b, and equivalent classes both ways."""
    sub = _axioms(axioms, "subclass")
    eq = _axioms(axioms, "equivalent")
    edges = sub.union(eq).union(eq.select("b", "a"))
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()


def class_reach(axioms: DataFrame) -> DataFrame:
    """(src, dst, hops) of the class hierarchy."""
    return reachability(class_edges(axioms))


# ------------------------------------------------------------ class_ancestors

CLASS_ANCESTORS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT a AS s, b AS d FROM kg_axioms WHERE kind = 'subclass'
  UNION SELECT a, b FROM kg_axioms WHERE kind = 'equivalent'
  UNION SELECT b, a FROM kg_axioms WHERE kind = 'equivalent'
), r(s, d) AS (
  SELECT s, d FROM e UNION SELECT r.s, e.d FROM r JOIN e ON r.d = e.s
)
SELECT r.s AS class, r.d AS ancestor,
  (EXISTS (SELECT 1 FROM e WHERE e.s = r.s AND e.d = r.d)
   AND NOT EXISTS (SELECT 1 FROM e r1 JOIN e r2 ON r1.d = r2.s
                   WHERE r1.s = r.s AND r2.d = r.d AND r1.d <> r.s AND r1.d <> r.d)) AS direct
FROM r
"""


def ancestors_with_direct(reach: DataFrame, edges: DataFrame) -> DataFrame:
    """(class, ancestor, direct) from reachability and the one-step edges.

    An ancestor is direct if one edge leads to it and no two edges do, over a third class.
    """
    pairs = reach.select(F.col("src").alias("class"), F.col("dst").alias("ancestor"))
    r1 = edges.select(F.col("src").alias("class"), F.col("dst").alias("mid"))
    r2 = edges.select(F.col("src").alias("mid"), F.col("dst").alias("ancestor"))
    through = (
        r1.join(r2, "mid")
        .filter((F.col("mid") != F.col("class")) & (F.col("mid") != F.col("ancestor")))
        .select("class", "ancestor")
        .distinct()
        .withColumn("_through", F.lit(True))
    )
    one = edges.select(F.col("src").alias("class"), F.col("dst").alias("ancestor")).withColumn("_edge", F.lit(True))
    flagged = pairs.join(one, ["class", "ancestor"], "left").join(through, ["class", "ancestor"], "left")
    direct = F.coalesce(F.col("_edge"), F.lit(False)) & ~F.coalesce(F.col("_through"), F.lit(False))
    return flagged.select("class", "ancestor", direct.alias("direct"))


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(class, ancestor, direct): superclasses of every class."""
    axioms = read_table(spark, data_dir, "kg_axioms")
    edges = cut_lineage(class_edges(axioms))
    return ancestors_with_direct(reachability(edges), edges)


def class_hierarchy(axioms: DataFrame, direction: str = "up", direct: bool = False) -> DataFrame:
    """(class, relative): superclasses ('up') or subclasses ('down'), all or only direct ones."""
    edges = cut_lineage(class_edges(axioms))
    rel = ancestors_with_direct(reachability(edges), edges)
    if direct:
        rel = rel.filter("direct")
    if direction == "down":
        return rel.select(F.col("ancestor").alias("class"), F.col("class").alias("relative"))
    if direction != "up":
        raise ValueError(f"unknown direction {direction!r}")
    return rel.select("class", F.col("ancestor").alias("relative"))


# --------------------------------------------------------- equivalent_classes

EQUIVALENT_CLASSES_SQL = CLASS_ANCESTORS_SQL.replace(
    """SELECT r.s AS class, r.d AS ancestor,
  (EXISTS (SELECT 1 FROM e WHERE e.s = r.s AND e.d = r.d)
   AND NOT EXISTS (SELECT 1 FROM e r1 JOIN e r2 ON r1.d = r2.s
                   WHERE r1.s = r.s AND r2.d = r.d AND r1.d <> r.s AND r1.d <> r.d)) AS direct
FROM r""",
    """SELECT x.s AS class, x.d AS other FROM r x JOIN r y ON x.s = y.d AND x.d = y.s WHERE x.s <> x.d""",
)


def equivalent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(class, other): distinct classes that reach each other."""
    reach = class_reach(read_table(spark, data_dir, "kg_axioms")).select("src", "dst")
    back = reach.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = reach.join(back, ["src", "dst"], "left_semi").filter(F.col("src") != F.col("dst"))
    return both.select(F.col("src").alias("class"), F.col("dst").alias("other"))


# ------------------------------------------------------------- inferred_facts

INFERRED_FACTS_SQL = """
WITH RECURSIVE sub AS (SELECT DISTINCT a, b FROM kg_axioms WHERE kind = 'subproperty'),
inv AS (SELECT DISTINCT a, b FROM kg_axioms WHERE kind = 'inverse'),
tr AS (SELECT DISTINCT a FROM kg_axioms WHERE kind = 'transitive'),
base AS (SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM kg_facts WHERE kind = 'Obj'),
f(s, p, o) USING KEY (s, p, o) AS (
  SELECT s, p, o FROM base
  UNION
  SELECT * FROM (
    SELECT f.s, sub.b, f.o FROM f JOIN sub ON f.p = sub.a
    UNION SELECT f.o, inv.b, f.s FROM f JOIN inv ON f.p = inv.a
    UNION SELECT f.o, inv.a, f.s FROM f JOIN inv ON f.p = inv.b
    UNION SELECT f.s, f.p, g.o FROM f JOIN tr ON f.p = tr.a JOIN recurring.f g ON g.p = f.p AND g.s = f.o
    UNION SELECT g.s, g.p, f.o FROM f JOIN tr ON f.p = tr.a JOIN recurring.f g ON g.p = f.p AND g.o = f.s
  )
)
SELECT s AS subject, p AS predicate, o AS object,
       NOT EXISTS (SELECT 1 FROM base WHERE base.s = f.s AND base.p = f.p AND base.o = f.o) AS inferred
FROM f
"""


def object_facts_of(facts: DataFrame) -> DataFrame:
    """Distinct (subject, predicate, object) of the kind 'Obj' rows."""
    return facts.filter(F.col("kind") == "Obj").select("subject", "predicate", "object").distinct()


def property_reach(axioms: DataFrame) -> DataFrame:
    """(a, b, turned): a fact with property ``a`` implies one with ``b``, its ends swapped if ``turned``.

    Follows sub-property and inverse axioms in any number of steps; every
    property with such an axiom implies itself.
    """
    sub, inv = _axioms(axioms, "subproperty"), _axioms(axioms, "inverse")
    links = sub.withColumn("turn", F.lit(False)).union(inv.withColumn("turn", F.lit(True))).union(inv.select("b", "a", F.lit(True)))
    # Each property is two nodes, one for each direction of a fact.
    node = lambda name, turned: F.concat(F.when(turned, "-").otherwise("+"), name)
    links = links.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("from"))
    edges = links.select(node("a", F.col("from")).alias("src"), node("b", F.col("from") != F.col("turn")).alias("dst"))
    reach = reachability(edges).filter(F.col("src").startswith("+")).select("src", "dst")
    own = edges.select("src").filter(F.col("src").startswith("+")).select("src", F.col("src").alias("dst"))
    name = lambda column: F.substring(column, F.lit(2), F.length(column))
    return cut_lineage(reach.union(own).distinct().select(name("src").alias("a"), name("dst").alias("b"), F.col("dst").startswith("-").alias("turned")))


def fact_closure(facts: DataFrame, axioms: DataFrame) -> DataFrame:
    """(subject, predicate, object) closed under sub-property, inverse and transitivity.

    Sub-properties and inverses are closed on the schema, so one join applies
    them.  Only facts of transitive properties take part in the rounds.
    """
    reach = small(property_reach(axioms))
    transitive = small(axioms.filter(F.col("kind") == "transitive").select(F.col("a").alias("predicate")).distinct())
    key = ["subject", "predicate", "object"]

    def implied(rows: DataFrame) -> DataFrame:
        subject, other = F.when(F.col("turned"), F.col("object")).otherwise(F.col("subject")), F.when(F.col("turned"), F.col("subject")).otherwise(F.col("object"))
        found = rows.join(reach, rows["predicate"] == reach["a"], "left")
        return found.select(F.coalesce(subject, "subject").alias("subject"), F.coalesce("b", "predicate").alias("predicate"), F.coalesce(other, "object").alias("object"))

    def step(delta: DataFrame, known: DataFrame) -> DataFrame:
        new = delta.select("predicate", F.col("subject").alias("a"), F.col("object").alias("b"))
        old = known.select("predicate", F.col("subject").alias("c"), F.col("object").alias("d"))
        after = new.join(old, (new["predicate"] == old["predicate"]) & (F.col("b") == F.col("c"))).select(F.col("a").alias("subject"), new["predicate"], F.col("d").alias("object"))
        before = new.join(old, (new["predicate"] == old["predicate"]) & (F.col("d") == F.col("a"))).select(F.col("c").alias("subject"), new["predicate"], F.col("b").alias("object"))
        return implied(after.union(before).distinct()).join(transitive, "predicate", "left_semi")

    given = cut_lineage(implied(object_facts_of(facts)).distinct())
    chained = fixpoint(given.join(transitive, "predicate", "left_semi"), step, key)
    return cut_lineage(given.union(implied(chained).select(*key)).distinct())


def inferred_facts_of(facts: DataFrame, axioms: DataFrame) -> DataFrame:
    given = object_facts_of(facts).withColumn("_given", F.lit(True))
    closed = fact_closure(facts, axioms)
    flagged = closed.join(given, ["subject", "predicate", "object"], "left")
    return flagged.select("subject", "predicate", "object", F.col("_given").isNull().alias("inferred"))


def inferred_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subject, predicate, object, inferred): the closure of the object facts."""
    return inferred_facts_of(read_table(spark, data_dir, "kg_facts"), read_table(spark, data_dir, "kg_axioms"))


# ------------------------------------------------------------- inferred_types

_TYPES_SQL_BODY = """
cls_e AS (
  SELECT DISTINCT a AS s, b AS d FROM kg_axioms WHERE kind = 'subclass'
  UNION SELECT a, b FROM kg_axioms WHERE kind = 'equivalent'
  UNION SELECT b, a FROM kg_axioms WHERE kind = 'equivalent'
), cr(s, d) AS (SELECT s, d FROM cls_e UNION SELECT cr.s, cls_e.d FROM cr JOIN cls_e ON cr.d = cls_e.s),
allf AS (SELECT subject AS s, predicate AS p, object AS o, 'Obj' AS kind FROM f
         UNION SELECT subject, predicate, object, 'Data' FROM kg_facts WHERE kind = 'Data'),
m0 AS (
  SELECT DISTINCT individual AS i, class AS c FROM kg_types
  UNION SELECT allf.s, ax.b FROM allf JOIN kg_axioms ax ON ax.kind = 'domain' AND ax.a = allf.p
  UNION SELECT allf.o, ax.b FROM allf JOIN kg_axioms ax ON ax.kind = 'range' AND ax.a = allf.p WHERE allf.kind = 'Obj'
), m AS (SELECT i, c FROM m0 UNION SELECT m0.i, cr.d FROM m0 JOIN cr ON m0.c = cr.s)
"""

INFERRED_TYPES_SQL = (
    INFERRED_FACTS_SQL.replace(
        """SELECT s AS subject, p AS predicate, o AS object,
       NOT EXISTS (SELECT 1 FROM base WHERE base.s = f.s AND base.p = f.p AND base.o = f.o) AS inferred
FROM f
""",
        "",
    ).rstrip()
    + ",\nff AS (SELECT s AS subject, p AS predicate, o AS object FROM f),"
    + _TYPES_SQL_BODY.replace("FROM f\n", "FROM ff\n")
    + """
SELECT i AS individual, c AS class,
       NOT EXISTS (SELECT 1 FROM kg_types t WHERE t.individual = m.i AND t.class = m.c) AS inferred
FROM m
"""
)


def memberships(types: DataFrame, facts: DataFrame, axioms: DataFrame, reach: DataFrame | None = None) -> DataFrame:
    """(individual, class): asserted, from domains and ranges, carried up the hierarchy."""
    closed = fact_closure(facts, axioms).withColumn("kind", F.lit("Obj"))
    data = facts.filter(F.col("kind") == "Data").select("subject", "predicate", "object", "kind")
    all_facts = closed.unionByName(data)
    domain = small(_axioms(axioms, "domain"))
    rng = small(_axioms(axioms, "range"))
    by_domain = all_facts.join(domain, all_facts["predicate"] == domain["a"]).select(
        F.col("subject").alias("individual"), F.col("b").alias("class"))
    by_range = all_facts.filter(F.col("kind") == "Obj").join(rng, all_facts["predicate"] == rng["a"]).select(
        F.col("object").alias("individual"), F.col("b").alias("class"))
    base = types.select("individual", "class").unionByName(by_domain).unionByName(by_range).distinct()
    r = small(reach if reach is not None else class_reach(axioms))
    up = base.join(r, base["class"] == r["src"]).select("individual", F.col("dst").alias("class"))
    return cut_lineage(base.unionByName(up).distinct())


def inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """(individual, class, inferred): all class memberships."""
    types = read_table(spark, data_dir, "kg_types")
    m = memberships(types, read_table(spark, data_dir, "kg_facts"), read_table(spark, data_dir, "kg_axioms"))
    given = types.select("individual", "class").distinct().withColumn("_given", F.lit(True))
    flagged = m.join(given, ["individual", "class"], "left")
    return flagged.select("individual", "class", F.col("_given").isNull().alias("inferred"))


# -------------------------------------------------------------- class_members

CLASS_MEMBERS_SQL = (
    INFERRED_TYPES_SQL.split("\nSELECT i AS individual")[0]
    + """,
strict AS (SELECT x.s AS sub, x.d AS sup FROM cr x WHERE NOT EXISTS (SELECT 1 FROM cr y WHERE y.s = x.d AND y.d = x.s))
SELECT m.c AS class, m.i AS individual,
       NOT EXISTS (SELECT 1 FROM m m2 JOIN strict ON m2.c = strict.sub WHERE strict.sup = m.c AND m2.i = m.i) AS direct
FROM m
"""
)


def class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(class, individual, direct): direct when in no strict subclass of the class."""
    axioms = read_table(spark, data_dir, "kg_axioms")
    reach = cut_lineage(class_reach(axioms))
    m = memberships(read_table(spark, data_dir, "kg_types"), read_table(spark, data_dir, "kg_facts"), axioms, reach)
    back = reach.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    strict = reach.select("src", "dst").join(back, ["src", "dst"], "left_anti")
    in_sub = m.join(small(strict), m["class"] == strict["src"]).select("individual", F.col("dst").alias("class"))
    in_sub = in_sub.distinct().withColumn("_sub", F.lit(True))
    flagged = m.join(in_sub, ["individual", "class"], "left")
    return flagged.select("class", "individual", F.col("_sub").isNull().alias("direct"))


# -------------------------------------------------------- functional_conflicts

FUNCTIONAL_CONFLICTS_SQL = """
WITH fp AS (SELECT DISTINCT a FROM kg_axioms WHERE kind = 'functional'),
v AS (SELECT DISTINCT predicate, subject, object FROM kg_facts WHERE predicate IN (SELECT a FROM fp)),
c AS (SELECT predicate, subject, min(object) AS canonical FROM v GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT v.predicate, v.subject, c.canonical, v.object AS b FROM v JOIN c USING (predicate, subject) WHERE v.object <> c.canonical
"""


def functional_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(predicate, subject, canonical, b): other values of a functional property."""
    facts = read_table(spark, data_dir, "kg_facts")
    functional = small(read_table(spark, data_dir, "kg_axioms").filter(F.col("kind") == "functional")
                       .select(F.col("a").alias("predicate")).distinct())
    values = facts.join(functional, "predicate", "left_semi").select("predicate", "subject", "object").distinct()
    canon = values.groupBy("predicate", "subject").agg(F.min("object").alias("canonical"), F.count(F.lit(1)).alias("k"))
    canon = canon.filter(F.col("k") >= 2).drop("k")
    joined = values.join(canon, ["predicate", "subject"]).filter(F.col("object") != F.col("canonical"))
    return joined.select("predicate", "subject", "canonical", F.col("object").alias("b"))


# ---------------------------------------------------------- ontology_build_job

ONTOLOGY_BUILD_SQL = """
SELECT DISTINCT kind, a, CAST(NULL AS VARCHAR) AS p, b FROM kg_axioms
UNION SELECT 'type', individual, NULL, class FROM kg_types
UNION SELECT kind, subject, predicate, object FROM kg_facts
"""


def assertions(axioms: DataFrame, types: DataFrame, facts: DataFrame) -> DataFrame:
    """(kind, a, p, b): the distinct assertions of the graph."""
    ax = axioms.select("kind", "a", F.lit(None).cast("string").alias("p"), "b")
    ty = types.select(F.lit("type").alias("kind"), F.col("individual").alias("a"),
                      F.lit(None).cast("string").alias("p"), F.col("class").alias("b"))
    fa = facts.select("kind", F.col("subject").alias("a"), F.col("predicate").alias("p"), F.col("object").alias("b"))
    return ax.unionByName(ty).unionByName(fa).distinct()


def ontology_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph as tables (axioms, types, facts) and return its assertions.

    Counts per kind are written beside the tables as ``counts``.
    """
    root = out_dir or work_path(spark, "ontology")
    graph = assertions(read_table(spark, data_dir, "kg_axioms"), read_table(spark, data_dir, "kg_types"),
                       read_table(spark, data_dir, "kg_facts"))
    stored = save_table(graph, f"{root}/assertions")
    kinds = F.col("kind")
    save_table(stored.filter(~kinds.isin("type", "Obj", "Data")).select("kind", "a", "b"), f"{root}/axioms")
    save_table(stored.filter(kinds == "type").select(F.col("a").alias("individual"), F.col("b").alias("class")),
               f"{root}/types")
    save_table(stored.filter(kinds.isin("Obj", "Data")).select(
        F.col("a").alias("subject"), F.col("p").alias("predicate"), F.col("b").alias("object"), "kind"),
        f"{root}/facts")
    save_table(stored.groupBy("kind").agg(F.count(F.lit(1)).alias("n")), f"{root}/counts")
    return stored


# ------------------------------------------------------------ entity_components

ENTITY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT subject AS x, object AS y FROM kg_facts WHERE kind = 'Obj'
  UNION SELECT object, subject FROM kg_facts WHERE kind = 'Obj'
), r(x, y) AS (SELECT x, x FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
c AS (SELECT x AS node, min(y) AS component FROM r GROUP BY x)
SELECT node, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM c
"""


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, component, size) over the object facts, direction ignored."""
    facts = read_table(spark, data_dir, "kg_facts").filter(F.col("kind") == "Obj")
    # An individual linked only to itself has no component among the linked ones.
    alone = facts.filter(F.col("subject") == F.col("object")).select(F.col("subject").alias("node"), F.col("subject").alias("component"))
    found = components(facts, "subject", "object").unionByName(alone)
    labels = cut_lineage(found.groupBy("node").agg(F.min("component").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


# ----------------------------------------------------------------- entity_rank

ROUNDS = 20
DAMPING = 0.85


# Edges of one source that a task joins at most, give or take chance; a source with more is split.
EDGES_PER_PIECE = 200_000


def page_rank(edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
              edges_per_piece: int = EDGES_PER_PIECE) -> DataFrame:
    """(node, rank) after ``rounds`` rounds; dangling mass is spread evenly.

    Edges, the largest input, are written once as a table bucketed by source,
    so no round shuffles them.  The edges of a source with very many are split
    over several buckets, each of which gets a copy of its rank.  A round moves
    the ranks to the edges, and the partially summed contributions together with
    the nodes to their new ranks, which are checkpointed.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = cut_lineage(edges.select("src", "dst").distinct())
    sources = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    pieces = F.ceil(F.col("deg") / edges_per_piece).cast("int")
    hubs = small(sources.select("src", pieces.alias("pieces")).filter("pieces > 1"))
    piece = F.coalesce(F.pmod(F.xxhash64("dst"), "pieces"), F.lit(0)).cast("int")
    e, e_table = bucketed_table(pairs.join(hubs, "src", "left").select("src", piece.alias("piece"), "dst"),
                                ["src", "piece"], parts, "rank_edges")
    nodes = sources.select(F.col("src").alias("node"), "deg").union(pairs.select("dst", F.lit(0).cast("long")))
    nodes = cut_lineage(nodes.groupBy("node").agg(F.max("deg").alias("deg")))
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n) if n else F.lit(0.0))
    for _ in range(rounds if n else 0):
        share = ranks.filter("deg > 0").select(F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("share"),
                                               F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
        moved = e.join(share, ["src", "piece"]).select(F.col("dst").alias("node"), F.lit(0).cast("long").alias("deg"), "share")
        got = moved.union(ranks.select("node", "deg", F.lit(0.0))).groupBy("node").agg(
            F.max("deg").alias("deg"), F.sum("share").alias("share"))
        dangling = ranks.filter("deg = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling"))
        rank = F.lit((1 - damping) / n) + damping * (F.col("share") + F.col("dangling") / n)
        ranks = cut_lineage(got.crossJoin(F.broadcast(dangling)).select("node", "deg", rank.alias("rank")))
    drop_table(spark, e_table)
    return ranks.select("node", "rank")


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, rank): PageRank over distinct object-fact pairs, 20 rounds, damping 0.85."""
    facts = read_table(spark, data_dir, "kg_facts").filter(F.col("kind") == "Obj")
    return page_rank(facts.select(F.col("subject").alias("src"), F.col("object").alias("dst")))


# ------------------------------------------------------------- OWL/XML documents


def ontology_owl_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        prefix: str | None = None) -> DataFrame:
    """Write the graph's assertions as OWL/XML under one ontology IRI; returns rows per element."""
    from wordloom.sources.owl import DEFAULT_PREFIX, write_owl

    root = out_dir or work_path(spark, "owl")
    graph = assertions(read_table(spark, data_dir, "kg_axioms"), read_table(spark, data_dir, "kg_types"),
                       read_table(spark, data_dir, "kg_facts"))
    return write_owl(graph, root, prefix or DEFAULT_PREFIX)


def ontology_owl_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph as OWL/XML, read the documents back, and return their (kind, a, p, b) rows."""
    from wordloom.sources.owl import read_owl

    root = out_dir or work_path(spark, "owl")
    ontology_owl_export(spark, data_dir, root)
    return read_owl(spark, root).distinct()
