"""Priority keyword rules as column expressions.

A rule set is a short ordered list of (needle, target) pairs; the first rule
whose needle matches wins.  It compiles to one CASE expression, which Spark
evaluates inside generated code with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(text: Column, rules: list[tuple[str, str]], test=None) -> Column:
    """The target of the first rule whose needle ``test(text, needle)`` accepts.

    ``test`` defaults to case-sensitive substring containment; rows that
    match no rule get null.
    """
    check = test or (lambda t, needle: t.contains(needle))
    expr = None
    for needle, target in rules:
        cond = check(text, needle)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr if expr is not None else F.lit(None).cast("string")


def any_word(words: Column, needles: tuple[str, ...]) -> Column:
    """True when the word array holds one of ``needles``."""
    return F.arrays_overlap(words, F.array(*[F.lit(n) for n in needles]))
