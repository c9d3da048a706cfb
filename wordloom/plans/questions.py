"""Question jobs: routing, repeats, classifiers, graph and corpus answers.

A whole table of questions is answered in one job: questions are routed by
keyword rules, linked to graph properties, and joined to precomputed answer
tables (entity rankings, significant terms, a per-word triple index), never
one query per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.functions.text import is_train_split, label_of_path, letter_terms, question_key, upper_letter_words
from wordloom.operators import naive_bayes as nb
from wordloom.operators.lookup import small
from wordloom.operators.rules import any_word
from wordloom.operators.terms import top_k
from wordloom.session import work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.tables import read_table

# Answer-type routing, in priority order: any of the words (upper-cased
# letter runs of the question) -> route; no match -> TRIPLES.
ROUTE_RULES = [
    (("WHO", "PERSON"), "PERSON"),
    (("WHERE", "LOCATION"), "LOCATION"),
    (("WHICH", "ORGANIZATION"), "ORGANIZATION"),
    (("SIGNIFICANT", "TOP"), "TOP_TERMS"),
]
DEFAULT_ROUTE = "TRIPLES"


def answer_faq(questions: DataFrame, faq: DataFrame) -> DataFrame:
    """(q_id, answer): stored answers whose question equals the asked one, ignoring case and spacing.

    ``faq`` holds (question, answer); questions without a stored answer get
    a null answer.  One equi-join on the normalized key.
    """
    stored = faq.select(question_key(F.col("question")).alias("_k"), "answer")
    asked = questions.select("q_id", question_key(F.col("question")).alias("_k"))
    return asked.join(stored, "_k", "left").select("q_id", "answer")


STORED_ANSWERS_SQL = """
SELECT q_id, min(answer_id) AS answer_id, answer
FROM questions q JOIN stored_answers s ON lower(q.question) = lower(s.question)
WHERE answer IS NOT NULL GROUP BY q_id, answer
"""


def stored_answers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(q_id, answer_id, answer): all different stored answers to each question.

    Also writes the lower-cased questions without an answer, and how often each
    was asked, to the folder ``unanswered``.  Questions are grouped by text
    before they meet the answers, so a popular one is looked up once.
    """
    root = out_dir or work_path(spark, "stored_answers")
    asked = read_table(spark, data_dir, "questions").filter("question IS NOT NULL").select("q_id", F.lower("question").alias("key"))
    answers = read_table(spark, data_dir, "stored_answers").filter("question IS NOT NULL AND answer IS NOT NULL")
    answers = answers.groupBy(F.lower("question").alias("key"), "answer").agg(F.min("answer_id").alias("answer_id"))
    texts = asked.groupBy("key").agg(F.count(F.lit(1)).alias("times"))
    save_table(texts.join(answers, "key", "left_anti").select(F.col("key").alias("question"), "times"), f"{root}/unanswered")
    return save_table(asked.join(answers, "key").select("q_id", "answer_id", "answer"), f"{root}/answers")


def route_expr(question):
    words = upper_letter_words(question)
    expr = None
    for needles, target in ROUTE_RULES:
        cond = any_word(words, needles)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.lit(DEFAULT_ROUTE))


def routed_questions(questions: DataFrame) -> DataFrame:
    """(q_id, route) for every non-null question."""
    return questions.filter(F.col("question").isNotNull()).select("q_id", route_expr(F.col("question")).alias("route"))


QUESTION_ROUTES_SQL = r"""
WITH w AS (SELECT q_id, regexp_extract_all(upper(question), '\p{L}+') AS ws FROM questions WHERE question IS NOT NULL)
SELECT q_id, CASE
  WHEN list_contains(ws, 'WHO') OR list_contains(ws, 'PERSON') THEN 'PERSON'
  WHEN list_contains(ws, 'WHERE') OR list_contains(ws, 'LOCATION') THEN 'LOCATION'
  WHEN list_contains(ws, 'WHICH') OR list_contains(ws, 'ORGANIZATION') THEN 'ORGANIZATION'
  WHEN list_contains(ws, 'SIGNIFICANT') OR list_contains(ws, 'TOP') THEN 'TOP_TERMS'
  ELSE 'TRIPLES' END AS route
FROM w
"""


def question_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(q_id, route): the answer type of every question."""
    return routed_questions(read_table(spark, data_dir, "questions"))


# ------------------------------------------------------------ repeated_questions

_KEY_SQL = r"regexp_replace(trim(regexp_replace(lower(question), '\s+', ' ', 'g')), '\?$', '')"

REPEATED_QUESTIONS_SQL = rf"""
WITH k AS (SELECT q_id, asked_at, {_KEY_SQL} AS question_key FROM questions)
SELECT question_key, CAST(count(*) AS BIGINT) AS n, arg_min(q_id, (asked_at, q_id)) AS first_q_id, list_sort(list(q_id)) AS q_ids
FROM k WHERE question_key IS NOT NULL AND question_key <> '' GROUP BY question_key HAVING count(*) >= 2
"""


def repeated_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question_key, n, first_q_id, q_ids) of questions asked two or more times."""
    q = read_table(spark, data_dir, "questions").select("q_id", "asked_at", question_key("question").alias("question_key"))
    q = q.filter(F.col("question_key").isNotNull() & (F.col("question_key") != ""))
    g = q.groupBy("question_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("q_id", F.struct("asked_at", "q_id")).alias("first_q_id"),
        F.sort_array(F.collect_list("q_id")).alias("q_ids"),
    )
    return g.filter(F.col("n") >= 2)


# ----------------------------------------------------------- Naive Bayes jobs

_NB_SQL = r"""
WITH d AS (SELECT {id} AS id, {label} AS label, regexp_extract_all(lower({text}), '\p{{L}}+') AS ts,
             CAST(('0x' || substr(md5('11:' || CAST({id} AS VARCHAR)), 1, 8)) AS BIGINT) < 0.6 * 4294967296 AS tr
           FROM {table} WHERE {where}),
tr AS (SELECT * FROM d WHERE tr), te AS (SELECT * FROM d WHERE NOT tr),
tt AS (SELECT label, unnest(ts) AS term FROM tr),
cnt AS (SELECT label, term, count(*) AS c FROM tt GROUP BY 1, 2),
tot AS (SELECT label, sum(c) AS total FROM cnt GROUP BY 1),
v AS (SELECT count(DISTINCT term) AS v FROM tt),
cls AS (SELECT label, ln(count(*) / (SELECT count(*) FROM tr)) AS lp FROM tr GROUP BY 1),
tet AS (SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(ts) AS term FROM te) GROUP BY 1, 2),
known AS (SELECT * FROM tet WHERE term IN (SELECT term FROM tt)),
sc AS (SELECT te.id, cls.label, cls.lp + coalesce((
         SELECT sum(k.tf * ln((coalesce(cnt.c, 0) + 1.0) / (coalesce(tot.total, 0) + v.v)))
         FROM known k LEFT JOIN cnt ON cnt.term = k.term AND cnt.label = cls.label WHERE k.id = te.id), 0) AS score
       FROM te, cls LEFT JOIN tot USING (label), v),
best AS (SELECT id, arg_max(label, score) AS p FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS r FROM sc) WHERE r = 1 GROUP BY id),
pred AS (SELECT te.id, te.label, best.p AS predicted FROM te JOIN best USING (id))
"""


def nb_sql(id_col: str, label: str, text: str, table: str, where: str, final: str) -> str:
    return _NB_SQL.format(id=id_col, label=label, text=text, table=table, where=where) + final


QUESTION_TYPE_NB_SQL = nb_sql("q_id", "qtype", "question", "questions", "qtype IS NOT NULL AND question IS NOT NULL",
                              "SELECT id AS q_id, label, predicted FROM pred")
QUESTION_TYPE_ACCURACY_SQL = nb_sql(
    "q_id", "qtype", "question", "questions", "qtype IS NOT NULL AND question IS NOT NULL",
    "SELECT CAST(count(*) AS BIGINT) AS n_test, CAST(coalesce(sum(CASE WHEN label = predicted THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_correct, "
    "CASE WHEN count(*) > 0 THEN sum(CASE WHEN label = predicted THEN 1 ELSE 0 END) / count(*) END AS accuracy FROM pred")
QUESTION_TYPE_CONFUSION_SQL = nb_sql(
    "q_id", "qtype", "question", "questions", "qtype IS NOT NULL AND question IS NOT NULL",
    "SELECT label, predicted, CAST(count(*) AS BIGINT) AS n FROM pred GROUP BY 1, 2")
QUESTION_TOPIC_NB_SQL = nb_sql("q_id", "topic", "question", "questions", "topic IS NOT NULL AND question IS NOT NULL",
                               "SELECT id AS q_id, label, predicted FROM pred")
NEWSGROUP_NB_SQL = nb_sql("doc_id", "lower(split_part(path, '/', -2))", "body", "corpus", "true",
                          "SELECT id AS doc_id, label, predicted FROM pred")


def _nb_split(docs: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    flagged = docs.withColumn("_train", is_train_split(id_col))
    return flagged.filter("_train").drop("_train"), flagged.filter(~F.col("_train")).drop("_train")


def nb_predictions(docs: DataFrame, id_col: str, model_dir: str | None = None) -> DataFrame:
    """(id, label, predicted) on the test rows of (id, label, terms)."""
    train, test = _nb_split(docs, id_col)
    model = nb.fit(train)
    if model_dir:
        model = model.save(model_dir)
    pred = nb.predict(model, test, id_col)
    return test.select(id_col, "label").join(pred, id_col).select(id_col, "label", "predicted")


def _question_docs(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    q = read_table(spark, data_dir, "questions").filter(F.col(label_col).isNotNull() & F.col("question").isNotNull())
    return q.select("q_id", F.col(label_col).alias("label"), letter_terms("question").alias("terms"))


def _nb_job(spark: SparkSession, docs: DataFrame, id_col: str, name: str, out_dir: str | None) -> DataFrame:
    root = out_dir or work_path(spark, name)
    pred = save_table(nb_predictions(docs, id_col, f"{root}/model"), f"{root}/predictions")
    save_table(nb.accuracy(pred), f"{root}/accuracy")
    save_table(nb.confusion(pred), f"{root}/confusion")
    return pred


def question_type_naive_bayes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted question types of held-out labeled questions; model and accuracy saved."""
    return _nb_job(spark, _question_docs(spark, data_dir, "qtype"), "q_id", "question_type_nb", out_dir)


def question_topic_naive_bayes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted topics of held-out labeled questions; model and accuracy saved."""
    return _nb_job(spark, _question_docs(spark, data_dir, "topic"), "q_id", "question_topic_nb", out_dir)


def newsgroup_naive_bayes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted newsgroups of held-out messages; model, accuracy and confusion saved."""
    corpus = read_table(spark, data_dir, "corpus")
    docs = corpus.select("doc_id", label_of_path("path").alias("label"),
                         F.coalesce(letter_terms("body"), F.array().cast("array<string>")).alias("terms"))
    return _nb_job(spark, docs, "doc_id", "newsgroup_nb", out_dir)


def question_type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_test, n_correct and accuracy of the question-type classifier."""
    return nb.accuracy(nb_predictions(_question_docs(spark, data_dir, "qtype"), "q_id"))


def question_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, predicted, n) of the question-type classifier on held-out questions."""
    return nb.confusion(nb_predictions(_question_docs(spark, data_dir, "qtype"), "q_id"))


# --------------------------------------------------------------- graph answers

def normalized_question(question):
    """Lower-cased, single-spaced, trimmed, without one trailing '?'."""
    return question_key(question)


def who_links(questions: DataFrame, axioms: DataFrame) -> DataFrame:
    """(q_id, predicate, value) of 'who/which <property> <value>' questions."""
    norm = questions.select("q_id", F.split(normalized_question(F.col("question")), " ").alias("w"))
    n = F.size("w")
    linked = norm.filter((n >= 3) & F.get(F.col("w"), 0).isin("who", "which"))
    middle = F.array_join(F.slice("w", 2, n - 2), " ")
    prop = F.regexp_replace(F.regexp_replace(middle, r"^is ", ""), " ", "_")
    links = linked.select("q_id", prop.alias("predicate"), F.element_at("w", -1).alias("value"))
    declared = small(axioms.filter(F.col("kind") == "object_property").select(F.col("a").alias("predicate")).distinct())
    return links.join(declared, "predicate", "left_semi")


def kg_who_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(q_id, subject, predicate): subjects the graph gives for linked questions."""
    from wordloom.plans.knowledge_graph import fact_closure

    axioms = read_table(spark, data_dir, "kg_axioms")
    links = who_links(read_table(spark, data_dir, "questions"), axioms)
    facts = fact_closure(read_table(spark, data_dir, "kg_facts"), axioms)
    keyed = facts.select("subject", "predicate", F.lower("object").alias("value"))
    hits = links.join(keyed, ["predicate", "value"])
    return hits.select("q_id", "subject", "predicate").distinct()


KG_WHO_SQL_TAIL = """,
nq AS (SELECT q_id, string_split(regexp_replace(trim(regexp_replace(lower(question), '\\s+', ' ', 'g')), '\\?$', ''), ' ') AS w FROM questions),
l AS (SELECT q_id, replace(regexp_replace(array_to_string(w[2:len(w) - 1], ' '), '^is ', ''), ' ', '_') AS p, w[len(w)] AS x
      FROM nq WHERE len(w) >= 3 AND w[1] IN ('who', 'which'))
SELECT DISTINCT l.q_id, f.s AS subject, f.p AS predicate FROM l JOIN f ON f.p = l.p AND lower(f.o) = l.x
WHERE l.p IN (SELECT a FROM kg_axioms WHERE kind = 'object_property')
"""


def _kg_who_sql() -> str:
    from wordloom.plans.knowledge_graph import INFERRED_FACTS_SQL

    return INFERRED_FACTS_SQL.split("\nSELECT s AS subject")[0].rstrip() + KG_WHO_SQL_TAIL


KG_WHO_ANSWERS_SQL = _kg_who_sql()


# ----------------------------------------------------------- question_kg_links

# Question words that never name a property or a value.
LINK_SKIP_WORDS = ("who", "whose", "which", "what", "where", "when", "is", "are", "was", "the", "a", "an", "of")


def declared_properties(axioms: DataFrame) -> DataFrame:
    """(property, kind): declared object ('Obj') and data ('Data') properties."""
    obj = axioms.filter(F.col("kind") == "object_property").select(F.col("a").alias("property"), F.lit("Obj").alias("kind"))
    data = axioms.filter(F.col("kind") == "data_property").select(F.col("a").alias("property"), F.lit("Data").alias("kind"))
    return obj.unionByName(data).distinct()


def kg_links(questions: DataFrame, facts: DataFrame, types: DataFrame, axioms: DataFrame) -> DataFrame:
    """(q_id, property, kind, value, individual) for questions that name a property.

    The property is the declared one named by the longest run of question
    words joined by '_' (the last word excluded), else the one
    whose '_'-separated name contains the last such word; ties go to the
    alphabetically first.  The value is the last word; ``individual`` is the
    graph name it matches case-insensitively, if any.
    """
    words = questions.filter(F.col("question").isNotNull()).select(
        "q_id", F.split(question_key(F.col("question")), " ").alias("w"))
    words = words.filter(F.size("w") >= 2)
    pos = words.select("q_id", "w", F.posexplode(F.slice("w", 1, F.size("w") - 1)).alias("i", "word"))
    props = small(declared_properties(axioms))
    # A run of words can only be a property's name if both begin alike.
    begin = F.substring_index("property", "_", 1)
    near = pos.join(props.withColumn("begin", begin), F.substring_index("word", "_", 1) == F.col("begin"))
    run = F.slice("w", F.col("i") + 1, F.size("w") - 1 - F.col("i"))
    named = F.filter(F.sequence(F.lit(1), F.size(run)), lambda n: F.array_join(F.slice(run, 1, n), "_") == F.col("property"))
    exact = near.select("q_id", "w", "property", "kind", F.get(named, 0).alias("n"), "i").filter("n IS NOT NULL")
    parts = props.select("property", "kind", F.explode(F.split("property", "_")).alias("word"))
    loose = pos.filter(~F.col("word").isin(*LINK_SKIP_WORDS)).join(parts, "word").select(
        "q_id", "w", "property", "kind", F.lit(0).alias("n"), "i")
    cands = exact.unionByName(loose)
    best = cands.groupBy("q_id").agg(F.min_by(F.struct("property", "kind", "w"),
                                              F.struct(-F.col("n"), -F.col("i"), F.col("property"))).alias("b"))
    linked = best.select("q_id", "b.property", "b.kind", F.element_at("b.w", -1).alias("value"))
    names = facts.select(F.col("subject").alias("name")).union(
        facts.filter(F.col("kind") == "Obj").select("object")).union(types.select("individual")).distinct()
    names = names.groupBy(F.lower("name").alias("value")).agg(F.min("name").alias("individual"))
    return linked.join(names, "value", "left").select("q_id", "property", "kind", "value", "individual")


def question_kg_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's linked graph property, value word and matching individual."""
    return kg_links(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "kg_facts"),
                    read_table(spark, data_dir, "kg_types"), read_table(spark, data_dir, "kg_axioms"))


def ontology_question_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(q_id, subject, answer): graph answers, the question's first word replaced by the subject.

    Object-property links are answered from the inferred fact closure; when
    an object-property link finds nothing, data facts with that value answer
    instead, if the question names their property.
    """
    from wordloom.plans.knowledge_graph import fact_closure

    questions = read_table(spark, data_dir, "questions")
    facts = read_table(spark, data_dir, "kg_facts")
    axioms = read_table(spark, data_dir, "kg_axioms")
    links = kg_links(questions, facts, read_table(spark, data_dir, "kg_types"), axioms)
    closed = fact_closure(facts, axioms).select("subject", F.col("predicate").alias("property"),
                                                F.lower("object").alias("value"))
    data = facts.filter(F.col("kind") == "Data").select("subject", F.col("predicate").alias("property"),
                                                         F.lower("object").alias("value"))
    by_obj = links.filter(F.col("kind") == "Obj").join(closed, ["property", "value"]).select("q_id", "subject")
    by_data = links.filter(F.col("kind") == "Data").join(data, ["property", "value"]).select("q_id", "subject")
    unanswered = links.filter(F.col("kind") == "Obj").join(by_obj, "q_id", "left_anti")
    words = questions.select("q_id", F.split(question_key(F.col("question")), " ").alias("w"))
    fallback = unanswered.select("q_id", "value").join(data, "value").join(words, "q_id").filter(
        F.array_contains("w", F.lower("property"))).select("q_id", "subject")
    answers = by_obj.unionByName(by_data).unionByName(fallback).distinct()
    out = answers.join(words, "q_id").select(
        "q_id", "subject", F.concat_ws(" ", F.col("subject"), F.array_join(F.slice("w", 2, F.size("w")), " ")).alias("answer"))
    return out


# ---------------------------------------------------- corpus question answering

ANSWERS = 5
ENTITY_ROUTES = ("PERSON", "LOCATION", "ORGANIZATION")


def corpus_question_answering_job(spark: SparkSession, data_dir: str, k: int = ANSWERS) -> DataFrame:
    """(q_id, route, rank, answer, source) for every question, from the corpus.

    PERSON, LOCATION and ORGANIZATION questions get the most mentioned
    entities of that type; TOP_TERMS questions the most significant content
    terms; TRIPLES questions, and entity questions whose type has no
    mention, the best triples containing their words.  All answers come
    from answer tables joined to the routed questions in one plan.
    """
    from wordloom.plans.entities import typed_mentions
    from wordloom.plans.extraction_facts import triple_index
    from wordloom.plans.corpus_text import content_terms
    from wordloom.operators.terms import corpus_size, doc_term_counts, max_tfidf_scores
    from wordloom.sources.wordlists import stop_words_clean

    questions = read_table(spark, data_dir, "questions").select("q_id", "question")
    routed = routed_questions(questions)
    mentions = typed_mentions(spark, data_dir)
    counts = mentions.groupBy("ner", "phrase").agg(F.count(F.lit(1)).alias("n"))
    ents = top_k(counts.filter(F.col("ner").isin(*ENTITY_ROUTES)), k, [F.col("n").desc(), F.col("phrase")], ["ner"])
    ents = ents.select(F.col("ner").alias("route"), F.col("rank").cast("int"), F.col("phrase").alias("answer"))
    by_entity = routed.join(F.broadcast(ents), "route").withColumn("source", F.lit("entities"))

    corpus = read_table(spark, data_dir, "corpus").select("doc_id", "body")
    docs = content_terms(corpus, read_table(spark, data_dir, "stop_list"))
    terms = top_k(max_tfidf_scores(doc_term_counts(docs), corpus_size(corpus)), k,
                  [F.col("score").desc(), F.col("term")])
    terms = terms.select(F.lit("TOP_TERMS").alias("route"), F.col("rank").cast("int"), F.col("term").alias("answer"))
    by_terms = routed.join(F.broadcast(terms), "route").withColumn("source", F.lit("terms"))

    answered = by_entity.select("q_id").union(by_terms.select("q_id")).distinct()
    rest = routed.join(answered, "q_id", "left_anti")
    qwords = rest.join(questions, "q_id").select("q_id", "route", F.explode(F.array_distinct(letter_terms("question"))).alias("word"))
    stops = small(stop_words_clean(read_table(spark, data_dir, "stop_list")).select("word"))
    qwords = qwords.join(stops, "word", "left_anti")
    index = triple_index(read_table(spark, data_dir, "extractions"), k)
    hits = qwords.join(index, "word").select(
        "q_id", "route", "score", F.concat_ws(" ", "subject", "predicate", "object").alias("answer"))
    hits = hits.groupBy("q_id", "route", "answer").agg(F.max("score").alias("score"))
    by_triples = top_k(hits, k, [F.col("score").desc_nulls_last(), F.col("answer")], ["q_id"]).select(
        "q_id", "route", F.col("rank").cast("int"), "answer", F.lit("triples").alias("source"))
    cols = ["q_id", "route", "rank", "answer", "source"]
    return by_entity.select(*cols).unionByName(by_terms.select(*cols)).unionByName(by_triples.select(*cols))
