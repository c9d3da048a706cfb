"""Lexical graph jobs: senses, synonyms, is-a ancestors, distances, concept replies.

Lexical databases are tables: ``senses`` (word, pos, synset_id, sense_rank,
gloss) and ``hypernyms`` (child, parent).  Saved replies of a concept
service are JSON text, parsed with Spark's JSON functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.operators.fixpoint import reachability
from wordloom.operators.terms import top_k
from wordloom.session import work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.tables import read_table

SYNONYM_LIMIT = 10

# Parts of speech in tie-break order for a word's best part of speech.
POS_ORDER = ["n", "v", "a", "r"]


def synonym_table(senses: DataFrame, k: int = SYNONYM_LIMIT) -> DataFrame:
    """(word, rank, synonym): the first ``k`` synonyms of every lower-cased word.

    A synonym's key is the smallest sense rank of the word among the synsets
    they share, then the synonym.  Within one synset every other word has the
    same key for a given word, so only the alphabetically first k + 1 words
    of each synset can be among its top k; pairs are drawn from those alone,
    which bounds the pairs per membership by k + 1 however large a synset is.
    """
    members = senses.select(F.lower("word").alias("word"), "synset_id", "sense_rank").groupBy("word", "synset_id").agg(
        F.min("sense_rank").alias("r"))
    first = top_k(members.select("synset_id", F.col("word").alias("synonym")), k + 1, [F.col("synonym")], ["synset_id"], "_p")
    pairs = members.join(first.select("synset_id", "synonym"), "synset_id").filter(F.col("word") != F.col("synonym"))
    keyed = pairs.groupBy("word", "synonym").agg(F.min("r").alias("r"))
    ranked = top_k(keyed, k, [F.col("r"), F.col("synonym")], ["word"])
    return ranked.select("word", F.col("rank").cast("int"), "synonym")


SYNONYMS_SQL = """
WITH sn AS (SELECT lower(word) AS word, synset_id, min(sense_rank) AS r FROM senses GROUP BY 1, 2),
pairs AS (SELECT a.word, b.word AS syn, min(a.r) AS k FROM sn a JOIN sn b ON a.synset_id = b.synset_id AND a.word <> b.word GROUP BY 1, 2)
SELECT word, CAST(rk AS INTEGER) AS rank, syn AS synonym FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY k, syn) AS rk FROM pairs) WHERE rk <= 10
"""


def synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten synonyms of every word of the sense table."""
    return synonym_table(read_table(spark, data_dir, "senses"))


WORD_POS_SUMMARY_SQL = """
WITH g AS (SELECT lower(word) AS word, pos, CAST(count(DISTINCT synset_id) AS BIGINT) AS n_senses,
             coalesce(list_sort(list(DISTINCT gloss) FILTER (WHERE gloss IS NOT NULL)), CAST([] AS VARCHAR[])) AS glosses
           FROM senses GROUP BY 1, 2)
SELECT word, pos, n_senses,
  row_number() OVER (PARTITION BY word ORDER BY n_senses DESC, CASE pos WHEN 'n' THEN 0 WHEN 'v' THEN 1 WHEN 'a' THEN 2 WHEN 'r' THEN 3 ELSE 4 END, pos) = 1 AS is_best,
  glosses
FROM g
"""


def word_pos_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, pos, n_senses, is_best, glosses) for every word of the sense table."""
    senses = read_table(spark, data_dir, "senses")
    g = senses.groupBy(F.lower("word").alias("word"), "pos").agg(
        F.countDistinct("synset_id").alias("n_senses"), F.sort_array(F.collect_set("gloss")).alias("glosses"))
    order = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in POS_ORDER]), F.col("pos")), F.lit(99))
    w = Window.partitionBy("word").orderBy(F.col("n_senses").desc(), order, F.col("pos"))
    return g.select("word", "pos", "n_senses", (F.row_number().over(w) == 1).alias("is_best"), "glosses")


def synset_ancestors(hypernyms: DataFrame) -> DataFrame:
    """(synset, ancestor, hops): the is-a closure with least hops."""
    reach = reachability(hypernyms, "child", "parent")
    return reach.select(F.col("src").alias("synset"), F.col("dst").alias("ancestor"), F.col("hops").cast("int"))


def hypernym_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ancestors of every synset with the least number of links."""
    return synset_ancestors(read_table(spark, data_dir, "hypernyms"))


# --------------------------------------------------------------- concept replies

EDGE_TYPE = "array<struct<start:string,rel:string,end:string,surfaceText:string,weight:double>>"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Adds ``valid`` (body parses as JSON) and ``edges`` (null unless valid)."""
    valid = F.try_parse_json("body").isNotNull()
    edges = F.from_json(F.col("body"), f"struct<edges:{EDGE_TYPE}>")["edges"]
    return replies.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn(
        "edges", F.when(F.col("valid"), edges))


def reply_edges(replies: DataFrame) -> DataFrame:
    """(resp_id, probe, idx, start, rel, end, surface_text, weight) of valid replies."""
    parsed = parse_replies(replies).filter("valid")
    rows = parsed.select("resp_id", "probe", F.posexplode("edges").alias("idx", "e"))
    return rows.select("resp_id", "probe", F.col("idx").cast("int"), F.col("e.start").alias("start"),
                       F.col("e.rel").alias("rel"), F.col("e.end").alias("end"),
                       F.col("e.surfaceText").alias("surface_text"), F.col("e.weight").alias("weight"))


def reply_report(replies: DataFrame) -> DataFrame:
    """One row: replies, null bodies and bodies that are not valid JSON."""
    parsed = parse_replies(replies)
    return parsed.agg(F.count(F.lit(1)).alias("replies"),
                      F.sum(F.col("body").isNull().cast("long")).alias("null_bodies"),
                      F.sum((F.col("body").isNotNull() & ~F.col("valid")).cast("long")).alias("invalid_bodies"))


CONCEPT_EDGES_SQL = """
WITH v AS (SELECT resp_id, probe, CAST(body AS JSON) -> 'edges' AS es FROM concept_responses WHERE body IS NOT NULL AND json_valid(body)),
x AS (SELECT resp_id, probe, i, es -> CAST(i AS INTEGER) AS e FROM v, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(es), 0) AS BIGINT))) AS i))
SELECT resp_id, probe, CAST(i AS INTEGER) AS idx, e ->> 'start' AS start, e ->> 'rel' AS rel, e ->> 'end' AS "end",
       e ->> 'surfaceText' AS surface_text, CAST(e ->> 'weight' AS DOUBLE) AS weight FROM x
"""


def concept_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges of every saved reply; the null and invalid counts go to ``report``."""
    replies = read_table(spark, data_dir, "concept_responses")
    root = out_dir or work_path(spark, "concept_edges")
    save_table(reply_report(replies), f"{root}/report")
    return save_table(reply_edges(replies), f"{root}/edges")


CONCEPT_LOOKUP_SQL = f"""
WITH ed AS ({CONCEPT_EDGES_SQL}),
b AS (SELECT probe, start, rel, "end", max(weight) AS weight FROM ed GROUP BY 1, 2, 3, 4),
s AS (SELECT b.probe, b.start, b.rel, b."end", min(ed.surface_text) AS surface_text, b.weight FROM b JOIN ed
        ON ed.probe = b.probe AND ed.start IS NOT DISTINCT FROM b.start AND ed.rel IS NOT DISTINCT FROM b.rel
        AND ed."end" IS NOT DISTINCT FROM b."end" AND ed.weight IS NOT DISTINCT FROM b.weight GROUP BY 1, 2, 3, 4, 6)
SELECT probe, CAST(rk AS INTEGER) AS rank, start, rel, "end", surface_text, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY probe ORDER BY weight DESC NULLS LAST, start, rel, "end") AS rk FROM s) WHERE rk <= 10
"""


def concept_lookup_job(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(probe, rank, start, rel, end, surface_text, weight): each probe's strongest distinct edges."""
    replies = read_table(spark, data_dir, "concept_responses")
    root = out_dir or work_path(spark, "concept_lookup")
    save_table(reply_report(replies), f"{root}/report")
    edges = reply_edges(replies)
    best = edges.groupBy("probe", "start", "rel", "end").agg(
        F.min_by("surface_text", F.struct(
            F.col("weight").isNull(), -F.col("weight"), F.col("surface_text").isNull(), F.col("surface_text"))).alias("surface_text"),
        F.max("weight").alias("weight"))
    order = [F.col("weight").desc_nulls_last(), F.col("start"), F.col("rel"), F.col("end")]
    ranked = top_k(best, k, order, ["probe"])
    out = ranked.select("probe", F.col("rank").cast("int"), "start", "rel", "end", "surface_text", "weight")
    return save_table(out, f"{root}/top_edges")


def _last_segment(concept):
    """The lower-cased part of a concept path after its last '/'."""
    return F.lower(F.substring_index(concept, "/", -1))


def word_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, hops, parents): is-a distance of word pairs linked as IsA in concept replies."""
    edges = reply_edges(read_table(spark, data_dir, "concept_responses")).filter(F.col("rel") == "/r/IsA")
    pairs = edges.select(_last_segment(F.col("start")).alias("a"), _last_segment(F.col("end")).alias("b")).filter(
        F.col("a") != F.col("b")).distinct()
    senses = read_table(spark, data_dir, "senses").select(F.lower("word").alias("w"), "synset_id").distinct()
    anc = synset_ancestors(read_table(spark, data_dir, "hypernyms"))
    selfs = senses.select(F.col("synset_id").alias("synset"), F.col("synset_id").alias("ancestor"), F.lit(0).alias("hops")).distinct()
    anc = anc.unionByName(selfs)
    side_a = pairs.join(senses, pairs["a"] == senses["w"]).select("a", "b", F.col("synset_id").alias("synset"))
    side_a = side_a.join(anc, "synset").select("a", "b", "ancestor", F.col("hops").alias("ha"))
    side_b = pairs.join(senses, pairs["b"] == senses["w"]).select("a", "b", F.col("synset_id").alias("synset"))
    side_b = side_b.join(anc, "synset").select("a", "b", "ancestor", F.col("hops").alias("hb"))
    both = side_a.groupBy("a", "b", "ancestor").agg(F.min("ha").alias("ha")).join(
        side_b.groupBy("a", "b", "ancestor").agg(F.min("hb").alias("hb")), ["a", "b", "ancestor"])
    total = both.select("a", "b", "ancestor", (F.col("ha") + F.col("hb")).alias("h"))
    best = total.groupBy("a", "b").agg(F.min("h").alias("hops"))
    winners = total.join(best, ["a", "b"]).filter(F.col("h") == F.col("hops"))
    return winners.groupBy("a", "b", "hops").agg(F.sort_array(F.collect_set("ancestor")).alias("parents")).select(
        "a", "b", F.col("hops").cast("int"), "parents")


def related_synsets(words: DataFrame, senses: DataFrame, hypernyms: DataFrame, direction: str = "up",
                    depth: int = 1) -> DataFrame:
    """(word, synset_id, related, hops): hypernyms ('up') or hyponyms ('down') within ``depth`` links."""
    if direction not in ("up", "down"):
        raise ValueError(f"unknown direction {direction!r}")
    anc = synset_ancestors(hypernyms).filter(F.col("hops") <= depth)
    if direction == "down":
        anc = anc.select(F.col("ancestor").alias("synset"), F.col("synset").alias("ancestor"), "hops")
    own = senses.select(F.lower("word").alias("word"), "synset_id").distinct()
    asked = words.select(F.lower("word").alias("word")).distinct().join(own, "word")
    return asked.join(anc, asked["synset_id"] == anc["synset"]).select(
        "word", "synset_id", F.col("ancestor").alias("related"), "hops")


RELATED_WORDS_SQL = """
WITH s AS (SELECT DISTINCT lower(word) AS word, pos, synset_id FROM senses WHERE word IS NOT NULL AND synset_id IS NOT NULL),
n AS (SELECT word, pos, count(DISTINCT synset_id) AS c FROM s WHERE pos IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY word
  ORDER BY c DESC, coalesce(list_position(['n', 'v', 'a', 'r'], pos), 5), pos) = 1),
own AS (SELECT s.word, s.synset_id FROM s JOIN b USING (word, pos)),
l AS (SELECT child AS f, parent AS t, 'hypernym' AS relation FROM hypernyms UNION SELECT parent, child, 'hyponym' FROM hypernyms)
SELECT DISTINCT own.word, relation, s.word AS related
FROM own JOIN l ON own.synset_id = l.f JOIN s ON s.synset_id = l.t WHERE own.word <> s.word
"""


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, relation, related): words one is-a link above (hypernym) or below (hyponym) each word.

    Only the word's senses of its commonest part of speech count.
    """
    senses = read_table(spark, data_dir, "senses").select(F.lower("word").alias("word"), "pos", "synset_id").dropna(
        subset=["word", "synset_id"]).distinct()
    place = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, POS_ORDER)), F.col("pos")), F.lit(0)), F.lit(len(POS_ORDER) + 1))
    best = senses.filter("pos IS NOT NULL").groupBy("word", "pos").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(
        F.min(F.struct(-F.col("n"), place, "pos")).alias("b")).select("word", "b.pos")
    own = senses.join(best, ["word", "pos"]).select("word", F.col("synset_id").alias("start"))
    links = read_table(spark, data_dir, "hypernyms").distinct()
    steps = links.select(F.col("child").alias("start"), F.lit("hypernym").alias("relation"), F.col("parent").alias("synset_id")).union(
        links.select("parent", F.lit("hyponym"), "child"))
    near = own.join(steps, "start").join(senses.select("synset_id", F.col("word").alias("related")).distinct(), "synset_id")
    return near.filter("word != related").select("word", "relation", "related").distinct()
