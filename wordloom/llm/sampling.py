"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def class_sample(rows: DataFrame, id_col: str, label_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each label, or all if it has fewer; the same ones at every call.

    Rows are chosen by a hash of their id.  Rows without a label are left out.
    """
    rows = rows.filter(F.col(label_col).isNotNull())
    sizes = rows.groupBy(label_col).count().collect()
    if not sizes:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r[0], min(_PARTS, _PARTS * limit // r[1]))))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col).cast("string")), F.lit(_PARTS))
    return rows.filter(place < share[F.col(label_col)])


def fold(id_col: str, folds: int):
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds
