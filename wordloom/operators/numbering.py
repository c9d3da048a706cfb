"""Consecutive numbering of a large table in a total order.

A global ``row_number`` without partitions would pull every row into one
task.  Instead the rows are range-partitioned on the order, sorted within
each partition, numbered locally, and shifted by the row counts of the
partitions before them.  The only table that meets on one task is the
per-partition counts: one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], id_col: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 0, 1, 2, ... following ``order`` (which must be total)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Materialized once: the counts and the numbered rows read the same ids,
    # and the sort upstream is not run twice.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(id_col, F.col("_off") + F.col("_local")).drop(
        "_mid", "_pid", "_local", "_off"
    )
