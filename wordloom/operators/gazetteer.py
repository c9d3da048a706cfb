"""Dictionary phrase matching over text columns.

A gazetteer is a table of phrases.  Its distinct phrases are shipped to every
task once as a broadcast value; each task builds an Aho-Corasick automaton and
scans every text of its partition in one pass.  A dictionary too large for one
broadcast is dealt into several, and the texts are scanned once for each.  Spark partitions and shuffles the work; the
per-text scan is the only Python, batched through Arrow by ``mapInPandas``.

Two modes:

- ``mentions``: occurrences not preceded or followed by a letter or digit,
  with overlaps resolved per text by taking mentions longest first, ties
  leftmost, and dropping each that overlaps one already taken.
- ``contains``: every distinct phrase that occurs as a substring, with its
  number of non-overlapping occurrences counted from the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import cut_lineage

# Phrases that are shipped to the tasks at once, about.
PHRASES_AT_ONCE = 5_000_000
# Texts whose matches a task holds as Python objects at once.
TEXTS_AT_ONCE = 256

MATCH_TYPE = "array<struct<start:int,end:int,phrase:string,n:int>>"


def _automaton(phrases: list[str]):
    import ahocorasick

    auto = ahocorasick.Automaton()
    for p in phrases:
        if p:
            auto.add_word(p, p)
    if len(auto) == 0:
        return None
    auto.make_automaton()
    return auto


def _is_word_char(ch: str) -> bool:
    return ch.isalnum()


def find_candidates(text: str, auto) -> list[tuple[int, int, str, int]]:
    """Every (start, end, phrase, 1) that no letter or digit touches, overlapping or not."""
    cands = []
    n = len(text)
    for end_idx, phrase in auto.iter(text):
        start = end_idx - len(phrase) + 1
        if start > 0 and _is_word_char(text[start - 1]):
            continue
        if end_idx + 1 < n and _is_word_char(text[end_idx + 1]):
            continue
        cands.append((start, end_idx + 1, phrase, 1))
    return cands


def without_overlaps(cands: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str, int]]:
    """The mentions kept by the greedy rule, in order of their start."""
    taken = bytearray(max((c[1] for c in cands), default=0))
    kept = []
    for cand in sorted(cands, key=lambda c: (-(c[1] - c[0]), c[0])):
        start, end = cand[:2]
        if any(taken[start:end]):
            continue
        taken[start:end] = b"\x01" * (end - start)
        kept.append(cand)
    kept.sort()
    return kept


def find_contained(text: str, auto) -> list[tuple[int, int, str, int]]:
    """Distinct phrases occurring in ``text``: (first start, end, phrase, count)."""
    first: dict[str, int] = {}
    for end_idx, phrase in auto.iter(text):
        if phrase not in first:
            first[phrase] = end_idx - len(phrase) + 1
    return [(s, s + len(p), p, text.count(p)) for p, s in first.items()]


def few_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of at most ``TEXTS_AT_ONCE``."""
    for pdf in batches:
        for start in range(0, len(pdf), TEXTS_AT_ONCE):
            yield pdf.iloc[start:start + TEXTS_AT_ONCE].copy()


def match_phrases(df: DataFrame, text_col: str, phrases: DataFrame, mode: str = "mentions",
                  out_col: str = "matches", phrase_col: str = "phrase", keep_text: bool = False) -> DataFrame:
    """``out_col`` (array of start, end, phrase, n) for every row of ``df``, beside its other columns.

    The text itself does not come back from the scan unless ``keep_text`` is set.
    ``phrases`` is a table of dictionary phrases of any size.
    Offsets count Unicode code points from 0; ``end`` is exclusive.
    """
    if mode not in ("mentions", "contains"):
        raise ValueError(f"unknown mode {mode!r}")
    distinct = phrases.select(F.col(phrase_col).alias("p")).filter(F.col("p").isNotNull()).distinct()
    scans = max(1, -(-distinct.count() // PHRASES_AT_ONCE))
    for scan in range(scans):
        words = sorted(r.p for r in distinct.filter(F.pmod(F.xxhash64("p"), F.lit(scans)) == scan).collect())
        last = scan == scans - 1
        df = _scan(df, text_col, words, mode, out_col, first=scan == 0, last=last, keep_text=keep_text or not last)
        if not last:
            # Stored between scans, so that no task holds two parts of the dictionary.
            df = cut_lineage(df)
    return df


def _scan(df: DataFrame, text_col: str, words: list[str], mode: str, out_col: str, first: bool, last: bool, keep_text: bool) -> DataFrame:
    """Add the matches of some phrases to those of earlier scans; the last scan settles overlaps and order."""
    shipped = df.sparkSession.sparkContext.broadcast(words)
    rest = df if first else df.drop(out_col)
    schema = (rest if keep_text else rest.drop(text_col)).schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema},{out_col}:{MATCH_TYPE}" if schema else f"{out_col}:{MATCH_TYPE}"
    find = find_candidates if mode == "mentions" else find_contained

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        auto = _automaton(shipped.value)
        for pdf in few_texts(batches):
            results = []
            earlier = [()] * len(pdf) if first else pdf.pop(out_col)
            for text, known in zip(pdf[text_col], earlier, strict=True):
                found = [(m["start"], m["end"], m["phrase"], m["n"]) for m in known]
                if text is not None and auto is not None:
                    found += find(text, auto)
                if last:
                    found = without_overlaps(found) if mode == "mentions" else sorted(found)
                results.append([{"start": s, "end": e, "phrase": p, "n": k} for s, e, p, k in found])
            pdf[out_col] = results
            yield pdf if keep_text else pdf.drop(columns=text_col)

    return df.mapInPandas(scan, out_schema)


def phrase_types(gazetteer: DataFrame) -> DataFrame:
    """(phrase, ner): distinct typed phrases of the gazetteer."""
    return gazetteer.select("phrase", "ner").filter(F.col("phrase").isNotNull()).distinct()


def first_type(gazetteer: DataFrame) -> DataFrame:
    """(phrase, ner): each phrase's alphabetically first type."""
    return gazetteer.groupBy("phrase").agg(F.min("ner").alias("ner"))
