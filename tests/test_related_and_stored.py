"""Related words and stored answers against their SQL definitions."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from wordloom.plans import lexical as lx
from wordloom.plans import questions as qs
from wordloom.session import work_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_words(spark, data_root, folder):
    assert_same(lx.related_words(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", lx.RELATED_WORDS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_answers_and_the_questions_left(spark, data_root, folder):
    data_dir, root = f"{data_root}/{folder}", work_path(spark, "answers-test")
    found = qs.stored_answers_job(spark, data_dir, root)
    assert_same(found, data_dir, qs.STORED_ANSWERS_SQL)
    left = spark.read.parquet(f"{root}/unanswered").agg({"times": "sum"}).first()[0]
    asked = spark.read.parquet(f"{data_dir}/questions.parquet").filter("question IS NOT NULL")
    assert left == asked.join(found, "q_id", "left_anti").count()
