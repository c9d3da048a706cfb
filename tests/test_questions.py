"""Question jobs against DuckDB versions of the same definitions."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from wordloom.plans import questions as qs

CASES = [
    ("question_routes", qs.question_routes, qs.QUESTION_ROUTES_SQL),
    ("repeated_questions", qs.repeated_questions, qs.REPEATED_QUESTIONS_SQL),
    ("question_type_naive_bayes_job", qs.question_type_naive_bayes_job, qs.QUESTION_TYPE_NB_SQL),
    ("question_type_accuracy", qs.question_type_accuracy, qs.QUESTION_TYPE_ACCURACY_SQL),
    ("question_type_confusion", qs.question_type_confusion, qs.QUESTION_TYPE_CONFUSION_SQL),
    ("question_topic_naive_bayes_job", qs.question_topic_naive_bayes_job, qs.QUESTION_TOPIC_NB_SQL),
    ("newsgroup_naive_bayes_job", qs.newsgroup_naive_bayes_job, qs.NEWSGROUP_NB_SQL),
    ("kg_who_answers", qs.kg_who_answers, qs.KG_WHO_ANSWERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_links_and_graph_answers(spark, sf_dir):
    from pyspark.sql import functions as F

    links = qs.question_kg_links(spark, sf_dir)
    assert links.count() > 0
    assert links.filter(F.col("kind").isNull()).count() == 0
    who = {(r.q_id, r.subject) for r in qs.kg_who_answers(spark, sf_dir).collect()}
    answers = qs.ontology_question_job(spark, sf_dir)
    got = {(r.q_id, r.subject) for r in answers.collect()}
    assert len(who & got) >= 0.9 * len(who)
    assert answers.filter(~F.col("answer").startswith(F.col("subject"))).count() == 0


def test_corpus_answers_cover_routes(spark, sf_dir):
    from pyspark.sql import functions as F

    out = qs.corpus_question_answering_job(spark, sf_dir)
    assert out.filter((F.col("rank") < 1) | (F.col("rank") > qs.ANSWERS)).count() == 0
    assert {r.source for r in out.select("source").distinct().collect()} <= {"entities", "terms", "triples"}
    assert out.select("q_id").distinct().count() > 0
