"""Corpus preparation jobs: words, lines, sentences, messages, cleaned text.

Every job reads the ``corpus`` table (and the stop list where named) and works
row by row with Spark's array and string functions, so none of them shuffles
except where a result is corpus-wide (term frequencies, summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import (
    is_train_split,
    label_of_path,
    letter_terms,
    whitespace_words,
)
from wordloom.operators.lookup import small
from wordloom.operators.numbering import number_rows
from wordloom.sources.tables import read_table
from wordloom.sources.wordlists import stop_words_clean, without_stop_words

# ---------------------------------------------------------------- word_tokens

WORD_TOKENS_SQL = r"""
WITH w AS (
  SELECT doc_id, list_filter(regexp_split_to_array(body, '[ \t\r\n]+'), lambda x: x <> '') AS ws
  FROM corpus WHERE body IS NOT NULL
)
SELECT doc_id, CAST(i AS INTEGER) AS idx, ws[i + 1] AS token
FROM w, LATERAL (SELECT unnest(range(len(ws))) AS i)
"""


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, idx, token): white-space words of every message, in order."""
    corpus = read_table(spark, data_dir, "corpus")
    return tokens_of(corpus)


def tokens_of(corpus: DataFrame) -> DataFrame:
    return corpus.select("doc_id", F.posexplode(whitespace_words("body")).alias("idx", "token"))


# ------------------------------------------------------------- message_lines

MESSAGE_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS ls
  FROM corpus WHERE body IS NOT NULL
)
SELECT doc_id, CAST(i AS INTEGER) AS line_no, ls[i + 1] AS line
FROM l, LATERAL (SELECT unnest(range(len(ls))) AS i)
"""


def lf_text(body):
    return F.regexp_replace(body, "\r\n", "\n")


def message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, line_no, line): every LF-separated line is a document."""
    corpus = read_table(spark, data_dir, "corpus")
    lines = F.split(lf_text(F.col("body")), "\n", -1)
    return corpus.select("doc_id", F.posexplode(lines).alias("line_no", "line"))


# ------------------------------------------------------------ parse_messages

PARSE_MESSAGES_SQL = r"""
WITH b AS (
  SELECT doc_id, lower(split_part(path, '/', -2)) AS label,
         replace(body, chr(13) || chr(10), chr(10)) AS t
  FROM corpus
), l AS (
  SELECT doc_id, label, t, string_split(t, chr(10)) AS ls FROM b
), p AS (
  SELECT doc_id, label, t, ls,
         list_position(list_transform(ls, lambda x: regexp_full_match(x, '[ \t]*')), true) AS blank
  FROM l
), h AS (
  SELECT doc_id, label, t, ls, blank,
         CASE WHEN blank > 0 THEN ls[1:blank - 1] END AS head,
         CASE WHEN blank > 0 THEN array_to_string(ls[blank + 1:], chr(10)) ELSE t END AS text
  FROM p
)
SELECT doc_id, label,
  trim(list_filter(list_transform(head, lambda x: CASE WHEN starts_with(x, 'Subject: ') THEN substr(x, 10) END), lambda y: y IS NOT NULL)[1], ' ' || chr(9)) AS subject,
  trim(list_filter(list_transform(head, lambda x: CASE WHEN starts_with(x, 'Organization: ') THEN substr(x, 15) END), lambda y: y IS NOT NULL)[1], ' ' || chr(9)) AS organization,
  text
FROM h
"""


def _blank_line_index(lines):
    """1-based index of the first blank line (empty or spaces and tabs), 0 if none."""
    return F.array_position(F.transform(lines, lambda x: x.rlike(r"^[ \t]*$")), True)


def split_header(corpus: DataFrame) -> DataFrame:
    """Adds ``_lines``, ``_blank`` (first blank line, 1-based, 0 if none) and ``text``."""
    t = lf_text(F.col("body"))
    with_lines = corpus.withColumn("_t", t).withColumn("_lines", F.split(F.col("_t"), "\n", -1))
    with_blank = with_lines.withColumn("_blank", _blank_line_index(F.col("_lines")))
    n = F.size("_lines")
    text = F.when(
        F.col("_blank") > 0,
        F.array_join(F.slice("_lines", F.col("_blank") + 1, F.greatest(n - F.col("_blank"), F.lit(0))), "\n"),
    ).otherwise(F.col("_t"))
    return with_blank.withColumn("text", text).drop("_t")


def _header_field(name: str):
    prefix = f"{name}: "
    head = F.slice("_lines", 1, F.greatest(F.col("_blank") - 1, F.lit(0)))
    values = F.filter(
        F.transform(head, lambda x: F.when(x.startswith(prefix), F.substring(x, len(prefix) + 1, 1 << 30))),
        lambda y: y.isNotNull(),
    )
    first = F.get(values, 0)
    return F.when(F.col("_blank") > 0, F.regexp_replace(first, r"^[ \t]+|[ \t]+$", ""))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, subject, organization, text) of every stored message."""
    corpus = read_table(spark, data_dir, "corpus")
    parsed = split_header(corpus)
    return parsed.select(
        "doc_id",
        label_of_path("path").alias("label"),
        _header_field("Subject").alias("subject"),
        _header_field("Organization").alias("organization"),
        "text",
    )


# ------------------------------------------------------------ sentence_split

SENTENCE_SPLIT_SQL = r"""
WITH b AS (
  SELECT doc_id, replace(body, chr(13) || chr(10), chr(10)) AS t FROM corpus WHERE body IS NOT NULL
), l AS (SELECT doc_id, t, string_split(t, chr(10)) AS ls FROM b
), p AS (
  SELECT doc_id, t, ls,
         list_position(list_transform(ls, lambda x: regexp_full_match(x, '[ \t]*')), true) AS blank
  FROM l
), x AS (
  SELECT doc_id, CASE WHEN blank > 0 THEN ls[blank + 1:] ELSE ls END AS body_lines FROM p
), m AS (
  SELECT doc_id,
    regexp_replace(
      array_to_string(list_transform(body_lines, lambda y: CASE WHEN regexp_full_match(y, '[ \t]*') THEN chr(1) ELSE y END), chr(10)),
      '([.?!]+)(\s|$)', '\1' || chr(1) || '\2', 'g') AS marked
  FROM x
), s AS (
  SELECT doc_id, list_filter(list_transform(string_split(marked, chr(1)),
           lambda z: regexp_replace(replace(z, chr(10), ' '), '^\s+|\s+$', '', 'g')), lambda z: z <> '') AS ss
  FROM m
)
SELECT doc_id, CAST(i AS INTEGER) AS sent_id, ss[i + 1] AS sentence
FROM s, LATERAL (SELECT unnest(range(len(ss))) AS i)
"""

_MARK = "\u0001"


def sentences_of(corpus: DataFrame) -> DataFrame:
    """(doc_id, sent_id, sentence) of the text after each message's header."""
    parsed = split_header(corpus.filter(F.col("body").isNotNull()))
    lines = F.when(
        F.col("_blank") > 0, F.slice("_lines", F.col("_blank") + 1, F.greatest(F.size("_lines") - F.col("_blank"), F.lit(0)))
    ).otherwise(F.col("_lines"))
    blank_marked = F.array_join(F.transform(lines, lambda y: F.when(y.rlike(r"^[ \t]*$"), F.lit(_MARK)).otherwise(y)), "\n")
    ends_marked = F.regexp_replace(blank_marked, r"([.?!]+)(\s|$)", "$1" + _MARK + "$2")
    pieces = F.transform(
        F.split(ends_marked, _MARK, -1),
        lambda z: F.regexp_replace(F.regexp_replace(z, "\n", " "), r"^\s+|\s+$", ""),
    )
    kept = F.filter(pieces, lambda z: z != "")
    return parsed.select("doc_id", F.posexplode(kept).alias("sent_id", "sentence"))


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences of every message body."""
    return sentences_of(read_table(spark, data_dir, "corpus"))


# ---------------------------------------------------------- stop_words_clean

def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned stop-word set with first positions."""
    return stop_words_clean(read_table(spark, data_dir, "stop_list"))


# ------------------------------------------------------------ normalized_text

_TERMS_SQL = r"regexp_extract_all(lower(body), '\p{L}+')"

NORMALIZED_TEXT_SQL = rf"""
WITH s AS (
  SELECT coalesce(list(DISTINCT w), []) AS l
  FROM (SELECT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS w FROM stop_list) WHERE w <> ''
)
SELECT doc_id, coalesce(array_to_string(list_filter({_TERMS_SQL}, lambda t: NOT list_contains(s.l, t)), ' '), '') AS text
FROM corpus, s
"""


def content_terms(corpus: DataFrame, stop_list: DataFrame, out_col: str = "terms") -> DataFrame:
    """Adds ``out_col``: lower-cased letter runs of the body without stop words."""
    with_terms = corpus.withColumn(out_col, letter_terms("body"))
    return without_stop_words(with_terms, out_col, stop_list)


def content_term_rows(docs: DataFrame, stop_list: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., term): one row per content-term occurrence, for counting jobs.

    Stop words are removed by a broadcast hash anti join (the stop list's
    size is checked), one hash lookup per occurrence, without regrouping.
    """
    from wordloom.operators.lookup import small
    from wordloom.operators.terms import explode_terms

    rows = explode_terms(docs.select(*keep, letter_terms("body").alias("_t")), "_t", keep)
    stops = small(stop_words_clean(stop_list).select(F.col("word").alias("term")))
    return rows.join(stops, "term", "left_anti")


def normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text): content terms of each message joined by single spaces."""
    corpus = read_table(spark, data_dir, "corpus").select("doc_id", "body")
    cleaned = content_terms(corpus, read_table(spark, data_dir, "stop_list"))
    return cleaned.select("doc_id", F.coalesce(F.array_join("terms", " "), F.lit("")).alias("text"))


# -------------------------------------------------------- content_term_counts

CONTENT_TERM_COUNTS_SQL = rf"""
WITH s AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS term FROM stop_list),
t AS (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM corpus)
SELECT term, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT doc_id) AS BIGINT) AS docs
FROM t WHERE term NOT IN (SELECT term FROM s)
GROUP BY term
"""


def content_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, n, docs) of content terms over the corpus."""
    from wordloom.operators.terms import doc_term_counts

    corpus = read_table(spark, data_dir, "corpus").select("doc_id", "body")
    rows = content_term_rows(corpus, read_table(spark, data_dir, "stop_list"), ["doc_id"])
    counts = rows.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    return counts.groupBy("term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("docs"))


# ------------------------------------------------------------ term_frequencies

TERM_FREQUENCIES_SQL = r"""
SELECT term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(list_filter(regexp_split_to_array(body, '[ \t\r\n]+'), lambda x: x <> '')) AS term FROM corpus)
GROUP BY term
"""


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, n): corpus frequency of every white-space word, case kept."""
    corpus = read_table(spark, data_dir, "corpus").select("body")
    from wordloom.operators.terms import explode_terms

    words = explode_terms(corpus.select(whitespace_words("body").alias("_w")), "_w", [], "term")
    return words.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------------- word_grouping_job

WORD_GROUPING_SQL = r"""
SELECT substring(term, 1, 1) AS key, term AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(list_filter(regexp_split_to_array(body, '[ \t\r\n]+'), lambda x: x <> '')) AS term FROM corpus)
GROUP BY term
"""


def word_groups(corpus: DataFrame) -> DataFrame:
    """(key, word, n): words keyed by their first character, with counts."""
    from wordloom.operators.terms import explode_terms

    words = explode_terms(corpus.select(whitespace_words("body").alias("_w")), "_w", [], "word")
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.substring("word", 1, 1).alias("key"), "word", "n")


# ------------------------------------------------------------- corpus_summary

CORPUS_SUMMARY_SQL = rf"""
WITH d AS (SELECT doc_id, {_TERMS_SQL} AS ts FROM corpus)
SELECT CAST(count(*) AS BIGINT) AS n_docs,
  CAST((SELECT count(DISTINCT t) FROM (SELECT unnest(ts) AS t FROM d)) AS BIGINT) AS n_terms,
  CAST(coalesce(sum(len(ts)), 0) AS BIGINT) AS n_tokens,
  CAST(count(*) FILTER (WHERE ts IS NULL OR len(ts) = 0) AS BIGINT) AS n_empty
FROM d
"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_docs, n_terms (distinct), n_tokens and n_empty."""
    corpus = read_table(spark, data_dir, "corpus").select("body")
    docs = corpus.withColumn("terms", letter_terms("body"))
    sizes = docs.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.array_size("terms")), F.lit(0)).cast("long").alias("n_tokens"),
        F.sum(F.when(F.coalesce(F.array_size("terms"), F.lit(0)) <= 0, 1).otherwise(0)).cast("long").alias("n_empty"),
    )
    distinct_terms = docs.select(F.explode("terms").alias("t")).distinct().agg(F.count(F.lit(1)).alias("n_terms"))
    return sizes.crossJoin(distinct_terms).select("n_docs", "n_terms", "n_tokens", "n_empty")


# ---------------------------------------------------------------- label_index

LABEL_INDEX_SQL = r"""
WITH l AS (SELECT doc_id, lower(split_part(path, '/', -2)) AS label FROM corpus),
c AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS DOUBLE) AS label_id FROM (SELECT DISTINCT label FROM l))
SELECT l.doc_id, l.label, c.label_id FROM l JOIN c USING (label)
"""


def label_table(corpus: DataFrame) -> DataFrame:
    """(label, label_id): distinct labels sorted ascending, numbered from 0.

    Numbered by range partitions and offsets, so even a very large label set
    never meets in one task.
    """
    labels = corpus.select(label_of_path("path").alias("label")).distinct()
    numbered = number_rows(labels, [F.col("label").asc_nulls_first()], "_no")
    return numbered.select("label", F.col("_no").cast("double").alias("label_id"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, label_id) for every message."""
    corpus = read_table(spark, data_dir, "corpus").select("doc_id", "path")
    labels = label_table(corpus)
    with_label = corpus.select("doc_id", label_of_path("path").alias("label"))
    return with_label.join(small(labels), "label").select("doc_id", "label", "label_id")


# ------------------------------------------------------------ train_test_split

TRAIN_TEST_SPLIT_SQL = r"""
SELECT doc_id, (CAST(('0x' || substr(md5('11:' || CAST(doc_id AS VARCHAR)), 1, 8)) AS BIGINT) < 0.6 * 4294967296) AS is_train
FROM corpus
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, is_train): the seeded 60/40 split of messages."""
    corpus = read_table(spark, data_dir, "corpus").select("doc_id")
    return corpus.select("doc_id", is_train_split("doc_id").alias("is_train"))


# ------------------------------------------------------------ topic vocabulary

TOPIC_VOCABULARY_SQL = rf"""
WITH s AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(13))) AS term FROM stop_list),
t AS (SELECT unnest({_TERMS_SQL}) AS term FROM corpus),
c AS (SELECT term, CAST(count(*) AS BIGINT) AS n FROM t WHERE term NOT IN (SELECT term FROM s) GROUP BY term),
r AS (SELECT term, n, row_number() OVER (ORDER BY n DESC, term) - 1 AS rk FROM c)
SELECT term, CAST(rk - 20 AS INTEGER) AS term_id, n FROM r WHERE rk >= 20
"""

DROP_TOP = 20


def topic_vocab(corpus: DataFrame, stop_list: DataFrame, drop_top: int = DROP_TOP) -> DataFrame:
    """(term, term_id, n): content terms by count, the top ``drop_top`` dropped."""
    rows = content_term_rows(corpus.select("doc_id", "body"), stop_list, [])
    counts = rows.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    numbered = number_rows(counts, [F.col("n").desc(), F.col("term").asc()], "rk")
    return numbered.filter(F.col("rk") >= drop_top).select(
        "term", (F.col("rk") - drop_top).cast("int").alias("term_id"), "n"
    )


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered topic-model vocabulary."""
    return topic_vocab(read_table(spark, data_dir, "corpus"), read_table(spark, data_dir, "stop_list"))
