"""Crashed commits, time zones, null values and class edges, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from wordloom.plans import knowledge_graph as kg
from wordloom.plans import lexical as lx
from wordloom.session import work_path
from wordloom.streaming.jobs import group_activity_daily, route_counts_hourly


@pytest.fixture
def other_settings(spark):
    changed = {"spark.sql.session.timeZone": "Asia/Kolkata", "spark.sql.ansi.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_days_and_hours_are_utc_and_null_bodies_have_no_words(spark, other_settings):
    micros = 1_772_323_200_000_000 + 84_600_000_000  # 2026-03-01 23:30 UTC
    corpus = spark.sql(f"SELECT timestamp_micros({micros}) AS added_at, 'news/a/1' AS path, CAST(NULL AS string) AS body")
    row = group_activity_daily(corpus).first()
    assert (row["day"], row["messages"], row["words"]) == (dt.date(2026, 3, 1), 1, 0)
    questions = spark.sql(f"SELECT timestamp_micros({micros}) AS asked_at, 'who is it' AS question")
    hour = route_counts_hourly(questions).selectExpr("unix_micros(window_start)").first()[0]
    assert hour == micros - 1_800_000_000


def test_direct_ancestors_skip_only_two_edge_detours(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("a", "x"), ("x", "y"), ("y", "z"), ("a", "z")]
    frame = spark.createDataFrame(edges, "src string, dst string")
    found = {(r[0], r[1]): r[2] for r in kg.ancestors_with_direct(kg.reachability(frame), frame).collect()}
    assert not found["a", "c"] and found["a", "b"] and found["a", "z"] and not found["a", "d"]


def test_an_edge_without_weight_gives_no_surface_text(spark):
    edge = '{{"@id": "{}", "start": "/c/en/a", "rel": "/r/IsA", "end": "/c/en/b", "surfaceText": "{}", "weight": {}}}'
    body = '{"@id": "/q", "edges": [' + ", ".join([edge.format("/e1", "a first", "null"), edge.format("/e2", "real", "2.0")]) + '], "view": {}}'
    folder = work_path(spark, "one-reply")
    replies = spark.createDataFrame([(1, "a", dt.datetime(2026, 3, 1), body)], "resp_id long, probe string, fetched_at timestamp, body string")
    replies.write.parquet(f"{folder}/concept_responses.parquet")
    assert [r["surface_text"] for r in lx.concept_lookup_job(spark, folder).collect()] == ["real"]
