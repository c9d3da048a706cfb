"""From extracted triples to graph rows: types, canonical names, facts, schema.

Extraction tables are the largest inputs and one subject may hold a tenth of
all rows, so every job first aggregates to distinct triples (partial
aggregation collapses the hot subject per map task) and then meets the
fixed-size gazetteer through broadcast joins, which never shuffle the
triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import first_word, last_word, letter_terms
from wordloom.operators.gazetteer import first_type, match_phrases
from wordloom.operators.lookup import small
from wordloom.operators.rules import first_match
from wordloom.operators.terms import top_k
from wordloom.plans.lexical import synonym_table
from wordloom.sources.tables import read_table
from wordloom.sources.wordlists import stop_words_clean

# A phrase's type in SQL: whole phrase, else its last word, first type.
_TYPE_SQL = """
ty AS (SELECT phrase, min(ner) AS ner FROM gazetteer GROUP BY phrase)
"""


def _type_expr_sql(col: str, alias: str) -> str:
    return (f"coalesce((SELECT ner FROM ty WHERE ty.phrase = {col}),"
            f" (SELECT ner FROM ty WHERE ty.phrase = split_part({col}, ' ', -1))) AS {alias}")


def with_phrase_type(df: DataFrame, col: str, types: DataFrame, out_col: str) -> DataFrame:
    """Adds ``out_col``: the type of the whole phrase, else of its last word."""
    whole = types.select(F.col("phrase").alias("_pw"), F.col("ner").alias("_nw"))
    tail = types.select(F.col("phrase").alias("_pt"), F.col("ner").alias("_nt"))
    joined = df.join(whole, df[col] == whole["_pw"], "left").join(tail, last_word(df[col]) == tail["_pt"], "left")
    return joined.withColumn(out_col, F.coalesce("_nw", "_nt")).drop("_pw", "_nw", "_pt", "_nt")


def typed_triples(extractions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(subject, predicate, object, n, subject_type, object_type) of distinct triples."""
    triples = extractions.groupBy("subject", "predicate", "object").agg(F.count(F.lit(1)).alias("n"))
    types = small(first_type(gazetteer))
    typed = with_phrase_type(triples, "subject", types, "subject_type")
    return with_phrase_type(typed, "object", types, "object_type")


# ------------------------------------------------------------ typed_extractions

TYPED_EXTRACTIONS_SQL = f"""
WITH {_TYPE_SQL},
t AS (SELECT subject, predicate, object, CAST(count(*) AS BIGINT) AS n FROM extractions GROUP BY 1, 2, 3)
SELECT subject, predicate, object, {_type_expr_sql('subject', 'subject_type')},
       {_type_expr_sql('object', 'object_type')}, n FROM t
"""


def typed_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples with the entity types of both ends and their row count."""
    typed = typed_triples(read_table(spark, data_dir, "extractions"), read_table(spark, data_dir, "gazetteer"))
    return typed.select("subject", "predicate", "object", "subject_type", "object_type", "n")


# -------------------------------------------------------- canonical_extractions

CANONICAL_EXTRACTIONS_SQL = """
WITH g AS (SELECT DISTINCT phrase FROM gazetteer),
ph AS (SELECT subject AS x FROM extractions UNION SELECT object FROM extractions),
best AS (SELECT x, phrase AS canon FROM (
   SELECT x, phrase, row_number() OVER (PARTITION BY x ORDER BY length(phrase) DESC, phrase) AS r
   FROM ph JOIN g ON contains(x, phrase)) WHERE r = 1),
t AS (SELECT coalesce(bs.canon, e.subject) AS subject, e.predicate, coalesce(bo.canon, e.object) AS object
      FROM extractions e LEFT JOIN best bs ON bs.x = e.subject LEFT JOIN best bo ON bo.x = e.object)
SELECT subject, predicate, object, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY 1, 2, 3
"""


def canonical_names(phrases: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(phrase, canonical) for phrases containing a gazetteer phrase.

    The canonical name is the longest contained gazetteer phrase, ties by
    the alphabetically first.
    """
    found = match_phrases(phrases, "phrase", gazetteer, "contains", keep_text=True)
    ranked = F.sort_array(F.transform("matches", lambda m: F.struct((-F.length(m["phrase"])).alias("k"), m["phrase"].alias("p"))))
    best = found.filter(F.size("matches") > 0).select("phrase", F.get(ranked, 0)["p"].alias("canonical"))
    return best


def canonical_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples with ends renamed to the entity names they contain, with counts."""
    ext = read_table(spark, data_dir, "extractions")
    triples = ext.groupBy("subject", "predicate", "object").agg(F.count(F.lit(1)).alias("n"))
    ends = triples.select(F.col("subject").alias("phrase")).union(triples.select("object")).distinct()
    canon = canonical_names(ends, read_table(spark, data_dir, "gazetteer"))
    cs = canon.select(F.col("phrase").alias("_s"), F.col("canonical").alias("_cs"))
    co = canon.select(F.col("phrase").alias("_o"), F.col("canonical").alias("_co"))
    renamed = triples.join(cs, triples["subject"] == cs["_s"], "left").join(co, triples["object"] == co["_o"], "left")
    out = renamed.select(F.coalesce("_cs", "subject").alias("subject"), "predicate",
                         F.coalesce("_co", "object").alias("object"), "n")
    return out.groupBy("subject", "predicate", "object").agg(F.sum("n").alias("n"))


# ----------------------------------------------------------------- object_facts

OBJECT_FACTS_SQL = f"""
WITH {_TYPE_SQL},
t AS (SELECT DISTINCT subject, predicate, object FROM extractions),
y AS (SELECT subject, predicate, object, {_type_expr_sql('subject', 'st')}, {_type_expr_sql('object', 'ot')} FROM t)
SELECT DISTINCT split_part(subject, ' ', 1) AS subject, replace(predicate, ' ', '_') AS predicate,
       split_part(object, ' ', 1) AS object, 'Obj' AS kind
FROM y WHERE st IS NOT NULL AND ot IS NOT NULL
  AND (contains(predicate, 'was') OR contains(predicate, 'at') OR contains(predicate, 'would'))
"""

# Predicate words that mark a relation between two entities.
OBJECT_PREDICATE_WORDS = ("was", "at", "would")


def object_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-property facts from triples between typed entities."""
    typed = typed_triples(read_table(spark, data_dir, "extractions"), read_table(spark, data_dir, "gazetteer"))
    pred = F.col("predicate")
    keep = F.col("subject_type").isNotNull() & F.col("object_type").isNotNull()
    word_cond = None
    for w in OBJECT_PREDICATE_WORDS:
        word_cond = pred.contains(w) if word_cond is None else word_cond | pred.contains(w)
    facts = typed.filter(keep & word_cond).select(
        first_word("subject").alias("subject"), F.regexp_replace("predicate", " ", "_").alias("predicate"),
        first_word("object").alias("object"), F.lit("Obj").alias("kind"))
    return facts.distinct()


# ------------------------------------------------------------------- data_facts

# Phrases of stored predicates and the data property each becomes; the first phrase found wins.
DATA_PROPERTY_RULES = [
    ("part of", "partOf"), ("born in", "bornIn"), ("owned by", "ownedBy"), ("is in", "locatedIn"), ("plays at", "playsAt"),
    ("works for", "worksFor"), ("signed with", "signedWith"), ("moved to", "movedTo"), ("lost to", "lostTo"), ("beat", "beat"),
    ("joined", "joined"), ("coached", "coached"), ("founded", "founded"), ("visited", "visited"), ("likes", "likes"),
]


def data_facts_of(extractions: DataFrame, rules: list[tuple[str, str]] = DATA_PROPERTY_RULES) -> DataFrame:
    """(subject, predicate, object, kind): renamed data facts, both ends cut to a word."""
    triples = extractions.select("subject", "predicate", "object").distinct()
    renamed = triples.select(first_word("subject").alias("subject"), first_match(F.col("predicate"), rules).alias("predicate"),
                             first_word("object").alias("object"))
    return renamed.filter(F.col("predicate").isNotNull()).withColumn("kind", F.lit("Data")).distinct()


def data_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-property facts from triples whose predicate matches a renaming rule."""
    return data_facts_of(read_table(spark, data_dir, "extractions"))


# ---------------------------------------------------------------- synonym_facts

SYNONYM_FACTS_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS w FROM stop_list),
ws AS (SELECT DISTINCT lower(split_part(x, ' ', 1)) AS word FROM (SELECT subject AS x FROM extractions UNION ALL SELECT object FROM extractions)),
kept AS (SELECT word FROM ws WHERE word <> '' AND word NOT IN (SELECT w FROM s)),
sn AS (SELECT lower(word) AS word, synset_id, min(sense_rank) AS r FROM senses GROUP BY 1, 2),
pairs AS (SELECT a.word, b.word AS syn, min(a.r) AS k FROM sn a JOIN sn b ON a.synset_id = b.synset_id AND a.word <> b.word GROUP BY 1, 2),
top AS (SELECT word, syn FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY k, syn) AS rk FROM pairs) WHERE rk <= 10)
SELECT word AS subject, 'relatedTo' AS predicate, syn AS object, 'Data' AS kind FROM top WHERE word IN (SELECT word FROM kept)
"""


def synonym_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """relatedTo facts from the first word of each triple end to its synonyms."""
    ext = read_table(spark, data_dir, "extractions")
    ends = ext.select(F.col("subject").alias("x")).union(ext.select("object"))
    words = ends.select(F.lower(first_word("x")).alias("word")).filter(F.col("word") != "").distinct()
    stops = small(stop_words_clean(read_table(spark, data_dir, "stop_list")).select("word"))
    words = words.join(stops, "word", "left_anti")
    syn = synonym_table(read_table(spark, data_dir, "senses"))
    kept = syn.join(words, "word", "left_semi")
    return kept.select(F.col("word").alias("subject"), F.lit("relatedTo").alias("predicate"),
                       F.col("synonym").alias("object"), F.lit("Data").alias("kind"))


# ---------------------------------------------------------- induced_individuals

INDUCED_INDIVIDUALS_SQL = f"""
WITH {_TYPE_SQL},
ph AS (SELECT DISTINCT subject AS x FROM extractions UNION SELECT object FROM extractions),
y AS (SELECT x, {_type_expr_sql('x', 't')} FROM ph)
SELECT DISTINCT split_part(x, ' ', 1) AS individual, t AS class FROM y WHERE t IS NOT NULL
"""


def induced_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(individual, class): first words of typed triple ends with their types."""
    ext = read_table(spark, data_dir, "extractions")
    ends = ext.select(F.col("subject").alias("x")).union(ext.select("object")).distinct()
    typed = with_phrase_type(ends, "x", small(first_type(read_table(spark, data_dir, "gazetteer"))), "t")
    return typed.filter(F.col("t").isNotNull()).select(first_word("x").alias("individual"), F.col("t").alias("class")).distinct()


# ----------------------------------------------------------- induced_properties

INDUCED_PROPERTIES_SQL = f"""
WITH {_TYPE_SQL},
t AS (SELECT DISTINCT subject, predicate, object FROM extractions),
y AS (SELECT predicate, {_type_expr_sql('subject', 'st')}, {_type_expr_sql('object', 'ot')} FROM t)
SELECT DISTINCT replace(predicate, ' ', '_') AS property, st AS domain, ot AS range, 'Func' AS trait
FROM y WHERE st IS NOT NULL AND ot IS NOT NULL
"""


def induced_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """(property, domain, range, trait) of predicates between typed ends."""
    typed = typed_triples(read_table(spark, data_dir, "extractions"), read_table(spark, data_dir, "gazetteer"))
    both = typed.filter(F.col("subject_type").isNotNull() & F.col("object_type").isNotNull())
    return both.select(F.regexp_replace("predicate", " ", "_").alias("property"), F.col("subject_type").alias("domain"),
                       F.col("object_type").alias("range"), F.lit("Func").alias("trait")).distinct()


# -------------------------------------------------------------- induced_classes

INDUCED_CLASSES_SQL = f"""
WITH {_TYPE_SQL},
ph AS (SELECT DISTINCT subject AS x FROM extractions UNION SELECT object FROM extractions),
seen AS (SELECT DISTINCT t FROM (SELECT {_type_expr_sql('x', 't')} FROM ph) WHERE t IS NOT NULL),
dec AS (SELECT DISTINCT a FROM kg_axioms WHERE kind = 'class')
SELECT c AS class, c IN (SELECT a FROM dec) AS declared FROM (SELECT a AS c FROM dec UNION SELECT t FROM seen)
"""


def induced_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(class, declared): declared classes plus the entity types seen on triple ends."""
    ext = read_table(spark, data_dir, "extractions")
    ends = ext.select(F.col("subject").alias("x")).union(ext.select("object")).distinct()
    typed = with_phrase_type(ends, "x", small(first_type(read_table(spark, data_dir, "gazetteer"))), "t")
    seen = typed.filter(F.col("t").isNotNull()).select(F.col("t").alias("class")).distinct()
    declared = read_table(spark, data_dir, "kg_axioms").filter(F.col("kind") == "class").select(
        F.col("a").alias("class")).distinct().withColumn("declared", F.lit(True))
    return seen.join(declared, "class", "full").select("class", F.coalesce("declared", F.lit(False)).alias("declared"))


# ---------------------------------------------------- subject_predicate_profile

SUBJECT_PROFILE_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT predicate) AS BIGINT) AS predicates,
       CAST(count(DISTINCT doc_id) AS BIGINT) AS docs, avg(confidence) AS mean_confidence, min(extracted_at) AS first_at
FROM extractions GROUP BY subject
"""


def subject_predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: rows, distinct predicates, distinct documents, mean confidence, first time."""
    ext = read_table(spark, data_dir, "extractions")
    return ext.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("predicate").alias("predicates"),
        F.countDistinct("doc_id").alias("docs"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("extracted_at").alias("first_at"),
    )


# ------------------------------------------------------------- frequent_subjects

FREQUENT_SHARE = 0.005


def frequent_subjects(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """(subject, n): subjects holding at least ``share`` of all extraction rows.

    Counts are exact: one aggregation by subject whose map-side partial
    counts collapse a hot subject to one row per task, and a one-row total
    attached by a broadcast join.
    """
    ext = read_table(spark, data_dir, "extractions").select("subject")
    total = ext.agg(F.count(F.lit(1)).alias("t"))
    counted = ext.groupBy("subject").agg(F.count(F.lit(1)).alias("n"))
    kept = counted.crossJoin(F.broadcast(total)).filter(F.col("n") >= F.lit(share) * F.col("t"))
    return kept.select("subject", "n")


FREQUENT_SUBJECTS_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) AS n FROM extractions GROUP BY subject
HAVING count(*) >= 0.005 * (SELECT count(*) FROM extractions)
"""


# ---------------------------------------------------------------- triple_search

TRIPLE_SEARCH_SQL = r"""
WITH s AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS w FROM stop_list),
qw AS (SELECT DISTINCT q_id, unnest(regexp_extract_all(lower(question), '\p{L}+')) AS word FROM questions),
q AS (SELECT * FROM qw WHERE word NOT IN (SELECT w FROM s)),
t AS (SELECT subject, predicate, object, max(confidence) AS score FROM extractions GROUP BY 1, 2, 3),
tw AS (SELECT DISTINCT subject, predicate, object, score, unnest(regexp_extract_all(lower(subject), '\p{L}+')
          || regexp_extract_all(lower(predicate), '\p{L}+') || regexp_extract_all(lower(object), '\p{L}+')) AS word FROM t),
r AS (SELECT q.q_id, q.word, subject, predicate, object, score,
        row_number() OVER (PARTITION BY q.q_id, q.word ORDER BY score DESC NULLS LAST, subject, predicate, object) AS rank
      FROM q JOIN tw USING (word))
SELECT q_id, word, CAST(rank AS INTEGER) AS rank, subject, predicate, object, score FROM r WHERE rank <= 10
"""


# Most triples, about, that one task ranks for all their words; a triple is sorted once for each word.
PART_TRIPLES = 250_000


def triple_index(extractions: DataFrame, k: int = 10) -> DataFrame:
    """(word, rank, subject, predicate, object, score): the first ``k`` triples per word.

    Triples are made distinct first; then each letter-run word of the three
    phrases indexes its triple, and only the best ``k`` per word are kept
    (a window group limit), so a word found in most triples still yields
    ``k`` rows before it meets the questions.  Large tables are dealt into parts
    whose words can be sorted in memory.
    """
    triples = extractions.groupBy("subject", "predicate", "object").agg(F.max("confidence").alias("score"))
    parts = extractions.count() // PART_TRIPLES + 1
    if parts > extractions.sparkSession.sparkContext.defaultParallelism:
        triples = triples.repartition(parts, "subject", "predicate", "object")
    words = F.array_distinct(F.concat(letter_terms("subject"), letter_terms("predicate"), letter_terms("object")))
    indexed = triples.select("subject", "predicate", "object", "score", F.explode(words).alias("word"))
    order = [F.col("score").desc_nulls_last(), F.col("subject"), F.col("predicate"), F.col("object")]
    return top_k(indexed, k, order, ["word"])


def triple_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each question word, up to ``k`` distinct triples containing it."""
    questions = read_table(spark, data_dir, "questions").select("q_id", "question")
    qwords = questions.select("q_id", F.explode(F.array_distinct(letter_terms("question"))).alias("word"))
    stops = small(stop_words_clean(read_table(spark, data_dir, "stop_list")).select("word"))
    qwords = qwords.join(stops, "word", "left_anti")
    index = triple_index(read_table(spark, data_dir, "extractions"), k)
    hits = qwords.join(index, "word")
    return hits.select("q_id", "word", F.col("rank").cast("int"), "subject", "predicate", "object", "score")
