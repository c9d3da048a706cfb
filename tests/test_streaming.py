"""Streaming jobs end equal to the batch computation, also across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, normalized
from wordloom.plans.lexical import reply_edges
from wordloom.sources.tables import read_table
from wordloom.streaming import jobs


def _same(a, b):
    assert normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_equal_batch(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    q = read_table(spark, d, "questions")
    _same(jobs.stream_route_counts_hourly(spark, d, str(tmp_path / "r")), jobs.route_counts_hourly(q))
    ext = read_table(spark, d, "extractions")
    _same(jobs.stream_extraction_dedup(spark, d, str(tmp_path / "x")), ext.select(*jobs.EXTRACTION_COLUMNS).distinct())
    _same(jobs.stream_subject_first_seen(spark, d, str(tmp_path / "s")), jobs.subject_first_seen(ext))
    corpus = spark.read.parquet(f"{d}/corpus.parquet")
    _same(jobs.stream_group_activity_daily(spark, d, str(tmp_path / "g")), jobs.group_activity_daily(corpus))
    replies = read_table(spark, d, "concept_responses")
    want = reply_edges(replies).select("resp_id", "idx", "start", "rel", "end", "weight")
    _same(jobs.stream_concept_edges_ingest(spark, d, str(tmp_path / "c")), want)
    bad = spark.read.parquet(str(tmp_path / "c" / "quarantine")).count()
    assert bad == replies.count() - replies.filter(F.try_parse_json("body").isNotNull()).count()


def test_restart_neither_loses_nor_repeats(spark, data_root, tmp_path):
    src = spark.read.parquet(f"{data_root}/sf0.01/extractions.parquet")
    parts = src.randomSplit([0.4, 0.3, 0.3], seed=3)
    flat = str(tmp_path / "flat")
    out = str(tmp_path / "out")
    # The stream reads one folder of files; files added later are picked up on restart.
    parts[0].write.parquet(f"{flat}/extractions.parquet", mode="append")
    assert jobs.stream_subject_first_seen(spark, flat, out).count() > 0
    parts[1].write.parquet(f"{flat}/extractions.parquet", mode="append")
    parts[2].write.parquet(f"{flat}/extractions.parquet", mode="append")
    again = jobs.stream_subject_first_seen(spark, flat, out)
    _same(again, jobs.subject_first_seen(spark.read.parquet(f"{flat}/extractions.parquet")))
    dedup = jobs.stream_extraction_dedup(spark, flat, str(tmp_path / "dd"))
    _same(dedup, spark.read.parquet(f"{flat}/extractions.parquet").select(*jobs.EXTRACTION_COLUMNS).distinct())


@pytest.mark.parametrize("job,table", [
    (jobs.stream_route_counts_hourly, "questions"),
    (jobs.stream_subject_first_seen, "extractions"),
    (jobs.stream_extraction_dedup, "extractions"),
    (jobs.stream_group_activity_daily, "corpus"),
    (jobs.stream_question_answering, "questions"),
], ids=lambda x: getattr(x, "__name__", x))
def test_batches_follow_bytes_not_files(spark, small_dir, tmp_path, job, table, monkeypatch):
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet").limit(60).repartition(6)
    rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    for name in ("stored_answers", "kg_facts", "kg_axioms"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")

    def batches(out: str) -> int:
        job(spark, str(tmp_path), str(tmp_path / out)).count()
        return len([f for f in (tmp_path / out / "checkpoint" / "commits").iterdir() if f.name.isdigit()])

    assert batches("one") == 1
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    assert batches("many") == 6


SQL_CASES = [
    ("stream_question_answering", jobs.stream_question_answering, jobs.STREAM_QUESTION_ANSWERING_SQL),
    ("stream_route_counts_hourly", jobs.stream_route_counts_hourly, jobs.STREAM_ROUTE_COUNTS_SQL),
    ("stream_extraction_dedup", jobs.stream_extraction_dedup, jobs.STREAM_EXTRACTION_DEDUP_SQL),
    ("stream_subject_first_seen", jobs.stream_subject_first_seen, jobs.STREAM_SUBJECT_FIRST_SEEN_SQL),
    ("stream_group_activity_daily", jobs.stream_group_activity_daily, jobs.STREAM_GROUP_ACTIVITY_SQL),
    ("stream_concept_edges_ingest", jobs.stream_concept_edges_ingest, jobs.STREAM_CONCEPT_EDGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
