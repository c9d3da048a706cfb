"""Word lists: stop words and property lists.

A stop list is stored one word per row with its line number.  Cleaning trims
white space and lower-cases; the first line number of each cleaned word is
kept.  Stop lists are small fixed tables; ``without_stop_words`` puts the words of
one into its filter, so filtering tokens needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many distinct stop words no filter lists them; jobs then remove
# stop words with a shuffle anti join instead.
STOP_LIST_LIMIT = 10_000

STOP_WORDS_CLEAN_SQL = """
SELECT word, CAST(min(ord) AS INTEGER) AS ord
FROM (SELECT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word, ord FROM stop_list)
WHERE word <> ''
GROUP BY word
"""


def clean_words(col):
    """Trim spaces, tabs, CR and LF from both ends, then lower-case."""
    return F.lower(F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))


def stop_words_clean(stop_list: DataFrame) -> DataFrame:
    """(word, ord): distinct cleaned words with their first line number."""
    cleaned = stop_list.select(clean_words(F.col("word")).alias("word"), F.col("ord"))
    return cleaned.filter(F.col("word") != "").groupBy("word").agg(F.min("ord").cast("int").alias("ord"))


def stop_list_fits(stop_list: DataFrame, limit: int = STOP_LIST_LIMIT) -> bool:
    """Whether the stop list is small enough to be listed in a filter."""
    return stop_words_clean(stop_list).limit(limit + 1).count() <= limit


def without_stop_words(docs: DataFrame, terms_col: str, stop_list: DataFrame,
                       out_col: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Drop stop words from an array column, keeping order and repeats.

    A stop list of bounded size is listed in the filter; a larger one
    is removed by an anti join on exploded terms, and the arrays are rebuilt
    per document (``id_col`` must then be unique).
    """
    out = out_col or terms_col
    if not stop_list_fits(stop_list):
        words = stop_words_clean(stop_list).select(F.col("word").alias("_t"))
        exploded = docs.select(id_col, F.posexplode(terms_col).alias("_p", "_t"))
        kept_rows = exploded.join(words, "_t", "left_anti")
        rebuilt = kept_rows.groupBy(id_col).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_p", "_t"))), lambda x: x["_t"]).alias("_kept")
        )
        joined = docs.join(rebuilt, id_col, "left")
        kept = F.when(F.col(terms_col).isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_kept"), F.array().cast("array<string>")))
        return joined.withColumn(out, kept).drop("_kept")
    stops = [r.word for r in stop_words_clean(stop_list).select("word").collect()]
    # A test against listed values is one hash lookup per word, however long the list.
    return docs.withColumn(out, F.filter(F.col(terms_col), lambda t: ~t.isin(stops)))
