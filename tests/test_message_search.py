from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wordloom.plans import message_search as ms
from wordloom.session import work_path


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_search_matches_sql(spark, data_root, folder):
    assert_same(ms.message_search_job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ms.MESSAGE_SEARCH_SQL)


def test_blocks_with_low_bounds_are_skipped(spark):
    """Made-up messages: few hold the words often, so most blocks of the common word cannot reach the top."""
    rows = [(i, "stone " * (40 if i < 30 else 1) + ("river" if i % 3 else "")) for i in range(900)] + [(i, "nothing") for i in range(900, 2000)]
    corpus = spark.createDataFrame(rows, "doc_id long, body string")
    keys = spark.createDataFrame([("k", ["river", "stone"])], "key string, words array<string>")
    path = work_path(spark, "small-index")
    postings, bounds = ms.build_index(corpus, keys.select(F.explode("words").alias("term")), path, block_docs=20)
    found = ms.search(keys, postings, bounds, path).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [i for i in range(30) if i % 3][:10]
    bar = found[-1]["score"]
    assert spark.read.parquet(f"{path}/reach").filter(F.col("reach") >= bar).count() <= 2 < bounds.select("block").distinct().count() / 10


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_shares_of_blocks_give_the_same_messages(spark, data_root, folder, monkeypatch):
    for name, value in {"TASK_POSTINGS": 3_000, "TASK_WORDS": 200, "TASK_CELLS": 100}.items():
        monkeypatch.setattr(ms, name, value)
    assert_same(ms.message_search_job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ms.MESSAGE_SEARCH_SQL)


def test_a_common_word_stores_few_rows(spark):
    """Made-up messages and questions: everybody asks for a word that every second message holds."""
    corpus = spark.range(4_000).selectExpr("id AS doc_id", "if(id % 2 = 0, repeat('stone ', cast(1 + id % 7 AS int)), 'river') AS body")
    keys = spark.range(50).selectExpr("id AS key", "array('stone', concat('w', id)) AS words")
    path = work_path(spark, "common-word")
    postings, bounds = ms.build_index(corpus, keys.select(F.explode("words").alias("term")).distinct(), path)
    assert ms.search(keys, postings, bounds, path).count() == 500
    assert spark.read.parquet(f"{path}/reach").count() == 50
