"""Term counting and TF-IDF over documents held as term arrays.

Per-document counts are one hash aggregation on (document, term); corpus-wide
figures (document frequency, corpus counts) are a second one on the term.  Both
aggregate partially on the map side, so a term that occurs in most documents
reaches the shuffle as one row per map task and does not skew it.  (Counting
inside each row with sorted arrays and lambdas avoids the first shuffle but
measured about 20 times slower, as lambdas run outside code generation.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.session import cut_lineage


def doc_term_counts(docs: DataFrame, terms_col: str = "terms", id_col: str = "doc_id") -> DataFrame:
    """(id, term, tf) for every distinct term of every document, tf > 0.

    A document lives in one input partition, so the map-side partial
    aggregation already reduces it to distinct (document, term) rows; the
    shuffle carries those rows, never single token occurrences.
    """
    exploded = explode_terms(docs.select(F.col(id_col), F.col(terms_col)), terms_col, [id_col])
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def explode_terms(docs: DataFrame, terms_col: str, keep: list[str], out_col: str = "term") -> DataFrame:
    """One row per array element, for arrays computed by costly expressions.

    A plain ``explode`` makes the optimizer add a ``size(array) > 0`` filter
    below it, which evaluates the array expression (a regular expression over
    the whole text) a second time; ``explode_outer`` followed by a null filter
    keeps it to one evaluation.
    """
    rows = docs.select(*keep, F.explode_outer(terms_col).alias(out_col))
    return rows.filter(F.col(out_col).isNotNull())


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row, one column ``n_docs``: the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def idf_expr(df_col: Column, n_col: Column) -> Column:
    """ln((N + 1) / (df + 1)), natural log."""
    return F.log((n_col + 1).cast("double") / (df_col + 1).cast("double"))


def term_stats(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Per term: df, max tf, total count and idf.

    ``counts`` holds (doc, term, tf); ``n_docs`` is the one-row corpus size,
    attached by a one-row broadcast join.
    """
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.max("tf").alias("max_tf"),
        F.sum("tf").alias("n"),
    )
    return per_term.crossJoin(F.broadcast(n_docs)).select(
        "term",
        "df",
        "max_tf",
        "n",
        idf_expr(F.col("df"), F.col("n_docs")).alias("idf"),
    )


def max_tfidf_scores(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """(term, df, score): score is the largest tf * idf of the term.

    idf is constant per term and not negative, so the largest weight is the
    largest tf times idf; no join back to the documents is needed.
    """
    stats = term_stats(counts, n_docs)
    return stats.select("term", "df", (F.col("max_tf") * F.col("idf")).alias("score"))


def tfidf_weights(counts: DataFrame, n_docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Long-form (id, term, tf, idf, tfidf), not normalized.

    The document-frequency table has one row per term; it is joined back on
    the term by a shuffle join, where adaptive execution splits the
    partitions of very common terms.
    """
    # The counts feed both the statistics and the join; they are written once
    # (a reliable checkpoint) so the text is not tokenized twice.
    counts = cut_lineage(counts)
    stats = term_stats(counts, n_docs).select("term", "df", "idf")
    return counts.join(stats, "term").select(
        id_col, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_k(df: DataFrame, k: int, order: list[Column], partition: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per partition key (or overall) in a total order.

    Per group this plans as a window group limit, which keeps only ``k`` rows
    per key before and after the shuffle; without groups it plans as a
    take-ordered, which merges per-task top-k lists.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_terms(weights: DataFrame, k: int | None = None, reduce: str = "max", id_col: str = "doc_id") -> DataFrame:
    """(rank, term, score) from long-form weights (id, term, tfidf).

    ``reduce='max'`` scores a term by its largest weight; ``reduce='last'``
    by its weight in the document with the largest id (documents numbered
    in input order), the rule of a running map overwritten per document.
    Without ``k`` every term is ranked.
    """
    if reduce == "max":
        scores = weights.groupBy("term").agg(F.max("tfidf").alias("score"))
    elif reduce == "last":
        scores = weights.groupBy("term").agg(F.max_by("tfidf", id_col).alias("score"))
    else:
        raise ValueError(f"unknown reduce {reduce!r}")
    order = [F.col("score").desc(), F.col("term").asc()]
    if k is None:
        from wordloom.operators.numbering import number_rows

        return number_rows(scores, order, "rank").select((F.col("rank") + 1).cast("int").alias("rank"), "term", "score")
    return top_k(scores, k, order).select(F.col("rank").cast("int"), "term", "score")
