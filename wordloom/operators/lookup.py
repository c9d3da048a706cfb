"""Joins to small lookup tables with a checked size.

Lexicons, gazetteers, rule sets and class lists are fixed-size tables.  A
broadcast hash join to them needs no shuffle of the large side; the hint is
given only after counting the table against a limit, and a larger table is
left to the planner (a shuffle join, with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def fits(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its size is within ``limit`` rows."""
    return F.broadcast(df) if fits(df, limit) else df
