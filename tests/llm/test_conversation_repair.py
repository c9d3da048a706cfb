from __future__ import annotations

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from wordloom.llm.conversation_repair import best_repair, parse_conversations, repair_conversations, repair_summary, span_cells

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(kinds: str) -> tuple[int, str]:
    """Try all edits with up to two insertions in each gap."""
    found = []

    def go(at: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        if not all(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:])) or roles[:1] == "a":
            return
        if at == len(kinds) and (not roles or roles[-1] == "a"):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 5, audit + "I", inserted + 1)
        if at < len(kinds):
            kind = kinds[at]
            go(at + 1, roles, cost + 2, audit + "D", 0)
            if kind not in "bd":
                late = 5 if kind.isupper() else 0
                for role in "ua":
                    go(at + 1, roles + role, cost + 1 + late, audit + "R", 0)
                if kind.lower() in "sua":
                    go(at + 1, roles + kind.lower(), cost + late, audit + "K", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_cells_give_the_cheapest_edits():
    kinds = "suaxbdSUAX"
    every = [k for n in (1, 2) for k in itertools.product(kinds, repeat=n)]
    chosen = [random.Random(3).choices(kinds, [2, 6, 6, 1, 1, 1, 1, 2, 2, 1], k=n) for n in (3, 4) for _ in range(30)]
    for own in every + chosen:
        assert best_repair(span_cells("".join(own))) == cheapest("".join(own)), own


# Made-up chat turns for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
    (2, 0, "user", "What is it?"), (2, 0, "user", "What is it?"), (2, 5, "user", "A stone."), (2, 6, "assistant", " \t"),
    (3, None, None, None), (3, None, "user", ""),
    (4, 3, "assistant", "It ends without"), (4, 9, "tool", "Right."),
    (None, 1, "user", "Lost."),
]


def test_faults_edits_and_texts(spark):
    rows = spark.createDataFrame(TURNS, SCHEMA).withColumn("id", F.lit("clash")).withColumn("audit", F.lit(1))
    parsed = parse_conversations(rows)
    found = {r["conv_id"]: tuple(r)[1:] for r in parsed.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (4, 1, 1, 0, 2, 5, "KDRD")
    assert found[3] == (0, 2, 0, 0, 1, 4, "DD")
    assert found[4] == (5, 0, 0, 1, 1, 4, "DD")
    assert set(found) == {1, 2, 3, 4}
    turns = [tuple(r) for r in repair_conversations(rows, parsed).orderBy("conv_id", "place").collect()]
    assert turns == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
        (2, 0, "user", "What is it?"), (2, 1, "assistant", "A stone."),
    ]
    summary = {r["conv_id"]: r for r in repair_summary(rows, spark.createDataFrame([(2,), (7,)], "conv_id long")).collect()}
    assert summary[2]["repaired_sha256"] == hashlib.sha256(b"user:What is it?\nassistant:A stone.").hexdigest()
    assert summary[7]["audit"] == "" and summary[7]["cost"] == 0 and summary[7]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(rows.limit(0), parse_conversations(rows.limit(0))).count() == 0


def test_a_long_conversation_is_parsed_in_runs(spark):
    """Runs cut at any place give the same result as one parse."""
    random.seed(5)
    turns = [(9, k, random.choice(["user", "assistant", "tool"]), f"Turn {k}{random.choice('.,')}") for k in range(700)]
    kinds = "".join({"user": "u", "assistant": "a", "tool": "x"}[r[2]] if r[3][-1] == "." else {"user": "U", "assistant": "A", "tool": "X"}[r[2]] for r in turns)
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = spark.createDataFrame([*turns, (8, 1, "user", "Short."), (10, 1, "user", "Short.")], SCHEMA)
        parsed = parse_conversations(rows)
        row = parsed.filter("conv_id = 9").first()
        assert (row["cost"], row["audit"]) == best_repair(span_cells(kinds))
        roles = [r[2][0] for r in turns]
        assert row["illegal"] == sum(a + b not in ("ua", "au") for a, b in zip(roles, roles[1:]))
        repaired = [r["role"] for r in repair_conversations(rows, parsed).filter("conv_id = 9").orderBy("place").collect()]
        assert repaired == ["user", "assistant"] * (len(repaired) // 2)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
