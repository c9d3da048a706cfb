"""Writers: Parquet tables, text lines and sparse labeled features.

Jobs that end in a sink write their result once as Parquet and return a
DataFrame read back from it, so the returned rows are exactly what was
stored and a caller's action does not recompute the job.  Text outputs are
derived from that stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(df: DataFrame, line: Column, path: str, order: list[Column] | None = None) -> None:
    """Write one text line per row; with ``order`` the part files follow it.

    A global order is a range-partitioned sort, so part-00000 holds the first
    lines, part-00001 the next, and so on.
    """
    out = df.orderBy(*order) if order else df
    out.select(line.alias("value")).write.mode("errorifexists").text(path)


def libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """A libsvm line: label, then 1-based index:value pairs in ascending order."""
    pairs = F.transform(
        F.arrays_zip(indices.alias("i"), values.alias("v")),
        lambda x: F.concat((x["i"] + 1).cast("string"), F.lit(":"), x["v"].cast("string")),
    )
    return F.concat_ws(" ", label.cast("string"), F.array_join(pairs, " "))
