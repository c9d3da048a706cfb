"""Cheapest repair of damaged conversations, by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns can be kept, given another role, deleted or
inserted, at a cost.  The repair grammar has a symbol ``(p, q)`` for each two
states of that pattern: the turns of a span, edited, lead from p to q.  Its rules
``(p, q) -> (p, r) (r, q)`` are in Chomsky normal form, and the cell of a span
holds the least (cost, edits) of each symbol.  Insertions are closed off in the
cells of single turns.  Cells are combined bottom-up, spans of one turn, two,
four and so on.  As a span has a cell for all pairs of states, every way to split
it gives the same cells, so one split each is enough, and the work grows with the
length of a conversation, not with its cube.

A long conversation is parsed in runs by several tasks, whose cells are then
combined.  Only roles, faults and text digests are parsed; the texts are moved
once, when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from wordloom.session import cut_lineage

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# States: nothing yet, after the system, a user and an assistant turn; and where each role's initial leads.
_STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ENDS = (0, 3)
_LEGAL = ("su", "ua", "au")
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_RUN_FIELDS = "run long, whole boolean, blank long, duplicate long, truncated long, illegal long, ends string"
_CELLS = "cells array<struct<begin:int,end:int,cost:long,audit:string>>"

Cells = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together: least cost, then least edits."""
    found: Cells = {}
    for (begin, middle), (cost, audit) in left.items():
        for (other, end), (more, rest) in right.items():
            if other != middle:
                continue
            old = found.get((begin, end))
            if old is None or cost + more < old[0] or (cost + more == old[0] and audit + rest < old[1]):
                found[begin, end] = cost + more, audit + rest
    return found


@lru_cache
def insertions() -> Cells:
    """The cheapest inserted turns that lead from one state to another."""
    single = {(p, q): (INSERT, "I") for (p, role), q in _STEPS.items() if role in _ROLES}
    closed = single | {(p, p): (0, "") for p in range(4)}
    while (longer := join_cells(closed, closed)) != closed:
        closed = longer
    return closed


@lru_cache
def turn_cells(kind: str) -> Cells:
    """The cells of one turn: ``b`` and ``d`` must go, a capital is a truncated turn of that role."""
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    more = TRUNCATED if kind.isupper() else 0
    for (p, role), q in _STEPS.items() if kind not in "bd" else ():
        if role == kind.lower():
            cells[p, q] = KEEP + more, "K"
        elif role in _ROLES:
            cells[p, q] = REROLE + more, "R"
    return join_cells(join_cells(insertions(), cells), insertions())


def span_cells(kinds: str) -> Cells:
    """The cells of a run of turns, spans of equal length at a time."""
    cells = [turn_cells(kind) for kind in kinds]
    while len(cells) > 1:
        pairs = [join_cells(*cells[k : k + 2]) for k in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0]


def best_repair(cells: Cells) -> tuple[int, str]:
    """(cost, edits) of the cheapest way from nothing to a sound conversation."""
    return min(cells[0, end] for end in _ENDS if (0, end) in cells)


# Most conversations are short and damaged alike, so their cells are kept.
_short_cells = lru_cache(100_000)(span_cells)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of a conversation's turns in a batch; the rows come sorted."""
    run = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conversation = np.asarray(batch.column(0).dictionary_encode().indices)
        copies = np.asarray(batch.column(4))
        roles = np.frombuffer("".join(batch.column(2).to_pylist()).encode(), np.uint8)
        kinds = np.frombuffer("".join(batch.column(3).to_pylist()).encode(), np.uint8)
        # Further copies of a turn at the same place are duplicates, unless it is blank.
        again = np.ones(copies.sum(), bool)
        again[np.cumsum(copies) - copies] = False
        kinds = np.repeat(kinds, copies)
        kinds = np.where(again & (kinds != ord("b")), ord("d"), kinds).astype(np.uint8).tobytes().decode()
        roles = np.repeat(roles, copies).tobytes().decode()
        cuts = np.flatnonzero(np.diff(conversation)) + 1
        at = np.concatenate([[0], np.cumsum(copies)])
        begins, stops = [0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]
        task, rows = batch.column(5)[0].as_py(), []
        for begin, stop in zip(begins, stops, strict=True):
            own, names = kinds[at[begin] : at[stop]], roles[at[begin] : at[stop]]
            cells = (_short_cells if len(own) <= 64 else span_cells)(own)
            opens, closes = begin > 0, stop < batch.num_rows
            if opens and closes:
                cells = {(0, 0): best_repair(cells)}
            faults = [own.count("b"), own.count("d"), sum(own.count(x) for x in "SUAX")]
            rows.append(((task << 33) + run, opens and closes, *faults, _illegal(names), names[0] + names[-1], _listed(cells)))
            run += 1
        columns = [batch.column(0).take(pa.array(begins)), *_columns(rows)]
        yield pa.RecordBatch.from_arrays(columns, ["id", *_NAMES])


_NAMES = ["run", "whole", "blank", "duplicate", "truncated", "illegal", "ends", "cells"]
_CELL_TYPE = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_TYPES = [pa.int64(), pa.bool_(), *[pa.int64()] * 4, pa.string(), _CELL_TYPE]


def _columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), _TYPES, strict=True)]


def _listed(cells: Cells) -> list[dict]:
    return [{"begin": p, "end": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cells.items()]


def _illegal(roles: str) -> int:
    return sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:], strict=False))


def _combined(rows: pa.Table) -> pa.Table:
    """The runs of one conversation as a single row."""
    runs = sorted(rows.drop_columns(["id"]).to_pylist(), key=lambda r: r["run"])
    spans = [{(c["begin"], c["end"]): (c["cost"], c["audit"]) for c in r["cells"]} for r in runs]
    while len(spans) > 1:
        pairs = [join_cells(*spans[k : k + 2]) for k in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[2 * len(pairs) :]
    sums = [sum(r[name] for r in runs) for name in _NAMES[2:6]]
    sums[3] += sum(a["ends"][1] + b["ends"][0] not in _LEGAL for a, b in zip(runs, runs[1:], strict=False))
    row = (runs[0]["run"], True, *sums, runs[0]["ends"][0] + runs[-1]["ends"][1], _listed({(0, 0): best_repair(spans[0])}))
    return pa.table([rows["id"].slice(0, 1), *_columns([row])], ["id", *_NAMES])


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, turn, role, text, digest); rows without an id are left out, a null role or text is one blank."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    turns = rows.filter(F.col(id_col).isNotNull())
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _order() -> list:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def parse_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation that has rows.

    The rows of a conversation stand in the order of their turns, null ones
    first; equal turns in that of role and text digest.  The first fault of a
    row counts: it is blank; it repeats role and text of an earlier one; or it
    does not end like a sentence.  ``gaps`` counts the missing turn numbers,
    ``illegal`` the neighbours whose roles do not follow each other.  ``audit``
    has the initial of each edit: Delete, Insert, Keep or Rerole.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col)
    initial = F.substring("role", 1, 1)
    who = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    end = F.substring(F.rtrim(F.col("text"), F.lit(_SPACE)), -1, 1)
    fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), F.upper(who)).otherwise(who)
    distinct = turns.select("id", "turn", "role", "digest", who.alias("who"), fault.alias("kind"))
    distinct = distinct.groupBy("id", "turn", "role", "digest", "who", "kind").agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    kind = F.when(earlier & (F.col("kind") != "b"), "d").otherwise(F.col("kind"))
    distinct = cut_lineage(distinct.withColumn("kind", kind))
    order = [F.col("id"), *_order()]
    ordered = distinct.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("id", "turn", "who", "kind", "copies", F.spark_partition_id().cast("long").alias("task"))
    id_type = distinct.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, {_RUN_FIELDS}, {_CELLS}"
    runs = cut_lineage(ordered.mapInArrow(_runs, schema))
    whole = runs.filter("whole").union(runs.filter("not whole").groupBy("id").applyInArrow(_combined, schema))
    span = F.max("turn").cast("decimal(38)") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = F.when(F.max("turn").isNull(), 0).otherwise(F.least(span, F.lit(2**63 - 1))).cast("long")
    gaps = distinct.groupBy("id").agg(gaps.alias("gaps"))
    best = F.col("cells")[0]
    parsed = whole.join(gaps, "id").select("id", "gaps", "blank", "duplicate", "truncated", "illegal", best["cost"].alias("cost"), best["audit"].alias("audit"))
    return cut_lineage(parsed).withColumnRenamed("id", id_col)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns, and number the turns that result."""
    conversation, audit, at, state, place, out = None, "", 0, 0, 0, []

    def add(role: str, text: str) -> None:
        nonlocal state, place
        out.append((conversation, place, role, text))
        state, place = _STEPS[state, role[0]], place + 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            add(_ROLES["a" if state == 2 else "u"], "")
            at += 1

    def flush(kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 4
        out.clear()
        types = [kind, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["id", "place", "role", "text"])

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for own, edits, role, text in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
            if edits is not None:
                insert()
                conversation, audit, at, state, place = own, edits, 0, 0, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                add(role if edit == "K" else _ROLES["a" if state == 2 else "u"], text)
        yield flush(kind)
    insert()
    if out:
        yield flush(kind)


def repair_conversations(
    rows: DataFrame, parsed: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(id, place, role, text) of the repaired conversations, ``place`` counting from 0.

    ``parsed`` is what ``parse_conversations`` found for the same rows.  Inserted
    turns have an empty text.  Conversations pass through the tasks as streams,
    so none has to fit into memory; other columns are left out.
    """
    nothing = F.lit(None)
    turns = _turns(rows, id_col, turn_col, role_col, text_col).select("id", nothing.cast("string").alias("audit"), "role", "text", "turn", "digest")
    edits = parsed.select(
        F.col(id_col).alias("id"), "audit", *(nothing.cast(t).alias(c) for c, t in (("role", "string"), ("text", "string"), ("turn", "long"), ("digest", "string")))
    )
    stream = edits.union(turns).repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), *_order())
    id_type = turns.schema["id"].dataType
    schema = StructType().add("id", id_type).add("place", "long").add("role", "string").add("text", "string")
    return stream.select("id", "audit", "role", "text").mapInArrow(_edited, schema).withColumnRenamed("id", id_col)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest, kind = None, None, pa.int64()
    for batch in batches:
        kind, found = batch.column(0).type, []
        for own, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own == conversation:
                digest.update(b"\n")
            else:
                if digest:
                    found.append((conversation, digest.hexdigest()))
                conversation, digest = own, hashlib.sha256()
            digest.update(line)
        ids, hashes = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], kind), pa.array([digest.hexdigest()])], ["id", "sha256"])


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, sha256) of the lines ``role:text`` of each repaired conversation, in lower-case hex."""
    line = F.concat("role", F.lit(":"), "text").cast("binary")
    ordered = turns.select(F.col(id_col).alias("id"), line.alias("line"), "place").repartition("id").sortWithinPartitions("id", "place")
    schema = StructType().add("id", turns.schema[id_col].dataType).add("sha256", "string")
    return ordered.select("id", "line").mapInArrow(_digests, schema).withColumnRenamed("id", id_col)


def repair_summary(rows: DataFrame, ids: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What was wrong in each conversation, its edits, and a digest of the repaired one.

    ``ids`` lists the conversations to report on; one without rows has no
    faults and no edits.
    """
    parsed = parse_conversations(rows, id_col)
    digests = conversation_digests(repair_conversations(rows, parsed, id_col), id_col)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = ids.select(id_col).distinct().join(parsed, id_col, "left").join(digests, id_col, "left")
    return found.select(
        id_col, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
