"""Ranked search of messages for a whole table of questions.

An inverted index holds, for every word that a question asks for, the messages
with it and their weights.  Common words are in most messages, so joining
questions with all of their postings would grow with questions times messages.
The index is therefore cut into blocks of messages, longest ones first, and the
highest weight of each word in each block is stored.  Their sum bounds what any
message of the block can score.  A question skips every block whose bound is
below the tenth best score it is sure to reach, so the top ten stay exact.

A task scores many questions with many messages at once, in arrays.  Only the best messages of each question leave the task,
never a row for each message that a question touches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.functions.text import letter_terms
from wordloom.operators.lookup import small
from wordloom.operators.numbering import number_rows
from wordloom.operators.terms import doc_term_counts, idf_expr
from wordloom.session import cut_lineage, work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.tables import read_table
from wordloom.sources.wordlists import stop_words_clean

TOP = 10
# Messages of one block of the index.
BLOCK_DOCS = 32_768
# Postings and question words that one task scores together, about.
TASK_POSTINGS, TASK_WORDS = 2_000_000, 1_000_000
# Cells (question, message) that a task holds at once, about.
TASK_CELLS = 2_000_000
# Scores are rounded to six decimals, so a bound may be that much too low.
_MARGIN = 2e-6

MESSAGE_SEARCH_SQL = r"""
WITH stops AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS word FROM stop_list),
qw AS (
  SELECT DISTINCT q_id, unnest(regexp_extract_all(lower(question), '\p{L}+')) AS term FROM questions
), q AS (SELECT * FROM qw WHERE term NOT IN (SELECT word FROM stops)),
d AS (SELECT doc_id, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS term FROM corpus),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d WHERE term IN (SELECT term FROM q) GROUP BY 1, 2),
idf AS (SELECT term, ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY 1),
s AS (SELECT q_id, doc_id, round(sum(tf * idf), 6) AS score FROM q JOIN tf USING (term) JOIN idf USING (term) GROUP BY 1, 2),
r AS (SELECT q_id, CAST(row_number() OVER (PARTITION BY q_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10
"""


def question_words(questions: DataFrame, stop_list: DataFrame) -> DataFrame:
    """(q_id, words): the distinct words of each question that has any, sorted, without stop words."""
    words = questions.select("q_id", F.explode(F.array_distinct(letter_terms("question"))).alias("term"))
    stops = small(stop_words_clean(stop_list).select(F.col("word").alias("term")))
    return words.join(stops, "term", "left_anti").groupBy("q_id").agg(F.array_sort(F.collect_list("term")).alias("words"))


def build_index(corpus: DataFrame, vocabulary: DataFrame, path: str, block_docs: int = BLOCK_DOCS) -> tuple[DataFrame, DataFrame]:
    """Write the index of the words in ``vocabulary`` (term) below ``path``.

    Returns the postings (term, block, doc_id, weight) and the highest weight of
    each word in each block (term, block, most).
    """
    counts = doc_term_counts(corpus.select("doc_id", letter_terms("body").alias("terms")))
    counts = save_table(counts.join(small(vocabulary), "term", "left_semi"), f"{path}/counts")
    n_docs = F.lit(corpus.count())
    idf = counts.groupBy("term").agg(idf_expr(F.count(F.lit(1)), n_docs).alias("idf"))
    weighted = counts.join(idf, "term").select("term", "doc_id", (F.col("tf") * F.col("idf")).alias("weight")).filter("weight > 0")
    # High weights stand together in the first blocks, and the other blocks get low bounds.
    totals = weighted.groupBy("doc_id").agg(F.sum("weight").alias("total"))
    blocks = number_rows(totals, [F.col("total").desc(), F.col("doc_id")], "place")
    blocks = blocks.select("doc_id", F.floor(F.col("place") / block_docs).cast("int").alias("block"))
    postings = save_table(weighted.join(blocks, "doc_id").select("term", "block", "doc_id", "weight"), f"{path}/postings")
    bounds = save_table(postings.groupBy("term", "block").agg(F.max("weight").alias("most")), f"{path}/bounds")
    return postings, bounds


def _best(scores: DataFrame, top: int) -> DataFrame:
    """The ``top`` highest scores (key, doc_id, score) of each key, with their rank."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= top)


def _score_together(top: int):
    def run(asked: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        """The ``top`` messages of each key that reach its bar, among the given postings."""
        found = [pd.DataFrame({"key": asked["key"][:0], "doc_id": postings["doc_id"][:0], "score": postings["weight"][:0]})]
        postings = postings.sort_values(["term_id", "weight"], ascending=[True, False])
        terms, first, count = np.unique(postings["term_id"].to_numpy(), return_index=True, return_counts=True)
        asked = asked[asked["term_id"].isin(terms)]
        if asked.empty:
            return found[0]
        docs, doc = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
        weight = postings["weight"].to_numpy()
        keys, row = np.unique(asked["key"].to_numpy(), return_inverse=True)
        order = np.argsort(row, kind="stable")
        row, term = row[order], np.searchsorted(terms, asked["term_id"].to_numpy()[order])
        # As many messages as are asked for reach the last of the best weights of any one word.
        last = np.where(count >= top, weight[np.minimum(first + top - 1, len(weight) - 1)], 0.0)
        bar = np.zeros(len(keys))
        np.maximum.at(bar, row, np.maximum(asked["bar"].to_numpy()[order], last[term]))
        step = max(1, TASK_CELLS // len(docs))
        for start in range(0, len(keys), step):
            some = slice(*np.searchsorted(row, [start, start + step]))
            n = count[term[some]]
            at = np.arange(n.sum()) + np.repeat(first[term[some]] - np.cumsum(n) + n, n)
            cells = np.repeat((row[some] - start) * len(docs), n) + doc[at]
            bars = bar[start:start + step, None] - _MARGIN
            scores = np.bincount(cells, weight[at], len(bars) * len(docs)).reshape(len(bars), -1)
            key, at = np.nonzero((scores >= bars) & (scores > 0))
            score = np.round(scores[key, at], 6)
            order = np.lexsort((at, -score, key))
            key, at, score = key[order], at[order], score[order]
            best = np.arange(len(key)) - np.searchsorted(key, key) < top
            found.append(pd.DataFrame({"key": keys[start + key[best]], "doc_id": docs[at[best]], "score": score[best]}))
        return pd.concat(found, ignore_index=True)

    return run


def _scores(words: DataFrame, blocks: DataFrame, postings: DataFrame, top: int) -> DataFrame:
    """(key, doc_id, score): in the given blocks (key, block, bar), all messages that may be among the ``top`` of a key."""
    term_id, key_type = F.xxhash64("term").alias("term_id"), words.schema["key"].dataType.simpleString()
    wanted = cut_lineage(words.join(blocks, "key").select("key", term_id, "block", "bar"))
    # Large blocks are cut by message, and their questions by key, so that a task's share is bounded.
    asked = wanted.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TASK_WORDS).cast("int").alias("pieces"))
    held = postings.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TASK_POSTINGS).cast("int").alias("parts"))
    cuts = F.broadcast(cut_lineage(asked.join(held, "block")))
    wanted = wanted.join(cuts, "block").select("key", "term_id", "bar", "block", F.pmod(F.xxhash64("key"), "pieces").cast("int").alias("piece"),
                                               F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    held = postings.join(cuts, "block").select(term_id, "doc_id", "weight", "block", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"),
                                               F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    share = ["block", "piece", "part"]
    found = wanted.groupBy(*share).cogroup(held.groupBy(*share)).applyInPandas(_score_together(top), f"key {key_type}, doc_id long, score double")
    return found.filter("score > 0")


def search(keys: DataFrame, postings: DataFrame, bounds: DataFrame, path: str, top: int = TOP) -> DataFrame:
    """(key, rank, doc_id, score): the best messages for each key of ``keys`` (key, words)."""
    words = save_table(keys.select("key", F.explode("words").alias("term")), f"{path}/words")
    reach = save_table(words.join(bounds, "term").groupBy("key", "block").agg(F.sum("most").alias("reach")), f"{path}/reach")
    # The most promising block of each key is scored first; its tenth best message sets the bar for the others.
    firsts = reach.groupBy("key").agg(F.min_by("block", F.struct(-F.col("reach"), "block")).alias("block"))
    begun = _best(_scores(words, firsts.withColumn("bar", F.lit(0.0)), postings, top), top)
    begun = save_table(begun, f"{path}/begun")
    bar = begun.filter(F.col("rank") == top).select("key", F.col("score").alias("bar"))
    others = reach.join(firsts, ["key", "block"], "left_anti").join(bar, "key", "left").fillna(0.0, ["bar"])
    hopeful = others.filter(F.col("reach") >= F.col("bar") - _MARGIN).select("key", "block", "bar")
    found = begun.drop("rank").unionByName(_scores(words, hopeful, postings, top))
    return _best(found, top).select("key", "rank", "doc_id", "score")


def message_search_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(q_id, rank, doc_id, score): the ten messages that match each question's words best.

    Questions with the same words are searched once.  The index is written
    below ``out_dir``, or below a new folder.
    """
    root = out_dir or work_path(spark, "search")
    questions = save_table(question_words(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "stop_list")), f"{root}/questions")
    keys = save_table(questions.select("words").distinct().withColumn("key", F.monotonically_increasing_id()), f"{root}/keys")
    vocabulary = questions.select(F.explode("words").alias("term")).distinct()
    postings, bounds = build_index(read_table(spark, data_dir, "corpus"), vocabulary, root)
    found = save_table(search(keys, postings, bounds, root), f"{root}/found")
    return questions.join(keys, "words").join(found, "key").select("q_id", "rank", "doc_id", "score")
