"""Named-entity jobs over gazetteer mentions in the corpus.

Mentions are found once per message by the dictionary scan of
``operators.gazetteer`` and then handled as ordinary rows: counted per
message, per type and phrase, chained within a message, paired for
co-occurrence, and ranked to answer typed questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import last_word
from wordloom.operators.gazetteer import match_phrases, phrase_types
from wordloom.operators.lookup import small
from wordloom.operators.terms import top_k
from wordloom.sources.tables import read_table

# Wh-word routing, in priority order: case-sensitive substring of the
# question as typed -> entity type.
WH_ROUTES = [
    ("who", "PERSON"),
    ("where", "LOCATION"),
    ("when", "DATE"),
    ("how much", "MONEY"),
    ("at what", "TIME"),
]


def corpus_mentions(corpus: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(doc_id, start, end, phrase): kept mentions of every message."""
    scanned = match_phrases(corpus.select("doc_id", "body"), "body", gazetteer, "mentions")
    return scanned.select("doc_id", F.inline("matches")).select("doc_id", "start", "end", "phrase")


def typed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, start, end, phrase, ner): a phrase with two types gives two rows."""
    corpus = read_table(spark, data_dir, "corpus")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    mentions = corpus_mentions(corpus, gazetteer)
    return mentions.join(small(phrase_types(gazetteer)), "phrase").select("doc_id", "start", "end", "phrase", "ner")


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, ner, phrase, n): kept mentions per message, type and phrase."""
    m = typed_mentions(spark, data_dir)
    return m.groupBy("doc_id", "ner", "phrase").agg(F.count(F.lit(1)).alias("n"))


def mention_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, ner, head, n, phrases): mentions of one type sharing a last word."""
    m = typed_mentions(spark, data_dir).withColumn("head", last_word("phrase"))
    return m.groupBy("doc_id", "ner", "head").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("phrase")).alias("phrases")
    )


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ner, phrase, docs, n): distinct mentioned entities per type."""
    m = typed_mentions(spark, data_dir)
    return m.groupBy("ner", "phrase").agg(F.countDistinct("doc_id").alias("docs"), F.count(F.lit(1)).alias("n"))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, docs): messages in which both phrases are mentioned, a < b.

    Messages are first reduced to their sorted phrase sets, and equal sets
    are counted together, so repeated messages add weight, not rows.  Pairs
    are drawn only within a set, whose size the fixed gazetteer bounds.
    """
    corpus = read_table(spark, data_dir, "corpus")
    mentions = corpus_mentions(corpus, read_table(spark, data_dir, "gazetteer"))
    sets = mentions.groupBy("doc_id").agg(F.array_sort(F.collect_set("phrase")).alias("ps"))
    weighted = sets.filter(F.size("ps") > 1).groupBy("ps").agg(F.count(F.lit(1)).alias("w"))
    pairs = F.flatten(
        F.transform(
            "ps",
            lambda a, i: F.transform(F.slice("ps", i + 2, F.size("ps")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    exploded = weighted.select(F.inline(pairs), "w")
    return exploded.groupBy("a", "b").agg(F.sum("w").alias("docs"))


ORGANIZATION_MENTIONS_SQL = """
WITH k AS (SELECT DISTINCT phrase FROM gazetteer WHERE ner = 'ORGANIZATION')
SELECT doc_id, phrase, CAST((length(body) - length(replace(body, phrase, ''))) / length(phrase) AS BIGINT) AS n
FROM corpus JOIN k ON contains(body, phrase)
WHERE body IS NOT NULL
"""


def organization_mentions_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, phrase, n): messages containing an organization name."""
    corpus = read_table(spark, data_dir, "corpus").select("doc_id", "body")
    orgs = read_table(spark, data_dir, "gazetteer").filter(F.col("ner") == "ORGANIZATION")
    found = match_phrases(corpus, "body", orgs, "contains")
    rows = found.select("doc_id", F.inline("matches"))
    return rows.select("doc_id", "phrase", F.col("n").cast("long").alias("n"))


def route_by_rules(text, rules: list[tuple[str, str]]):
    """The target of the first rule whose needle the text contains, else null."""
    expr = None
    for needle, target in rules:
        cond = text.contains(needle)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def entity_question_answering_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(q_id, route, rank, answer): the ``k`` most mentioned phrases of each routed type."""
    questions = read_table(spark, data_dir, "questions").select("q_id", "question")
    routed = questions.select("q_id", route_by_rules(F.col("question"), WH_ROUTES).alias("route"))
    routed = routed.filter(F.col("route").isNotNull())
    mentions = typed_mentions(spark, data_dir)
    counts = mentions.groupBy("ner", "phrase").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, k, [F.col("n").desc(), F.col("phrase").asc()], ["ner"])
    answers = best.select(F.col("ner").alias("route"), F.col("rank").cast("int"), F.col("phrase").alias("answer"))
    return routed.join(F.broadcast(answers), "route").select("q_id", "route", "rank", "answer")
