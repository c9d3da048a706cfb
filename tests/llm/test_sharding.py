from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wordloom.llm.sharding import assign_shards, write_shards
from wordloom.session import work_path


def placed(rows, **options):
    return {r["doc_id"]: r["shard"] for r in assign_shards(rows, **options).collect()}


@pytest.mark.parametrize("rows", [0, 1, 5, 1003])
def test_shards_are_full_and_slots_gapless(spark, rows):
    found = assign_shards(spark.range(rows).select(F.col("id").alias("doc_id"), F.lit("x").alias("row"), F.lit(7).alias("slot"))).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in found) == list(range(rows))
    sizes = [len(slots[k]) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_null_and_repeated_ids_are_placed_each(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (4, None)] + [(5, "same")] * 20, "doc_id long, text string")
    counts = Counter(r["shard"] for r in assign_shards(rows).collect())
    assert sorted(counts.values()) == [2, 3, 3, 3, 3, 3, 3, 3]


def test_few_rows_move_to_a_new_shard(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = placed(rows, slack=0.25), placed(rows, shards=9, slack=0.25)
    assert max(Counter(before.values()).values()) <= 625 and max(Counter(after.values()).values()) <= 556
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 4000 * 0.25
    # A ring without bounds moves rows only to the new shard.
    before, after = placed(rows, slack=9), placed(rows, shards=9, slack=9)
    assert {after[k] for k in before if before[k] != after[k]} == {8}


def test_written_shards_keep_all_rows(spark):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    path = work_path(spark, "shards")
    write_shards(assign_shards(rows, shards=3), path)
    back = spark.read.parquet(path)
    assert sorted(r["text"] for r in back.collect()) == sorted(r["text"] for r in rows.collect())
    assert back.select("shard").distinct().count() == 3
