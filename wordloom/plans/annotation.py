"""Annotation jobs: sentiment, relation triples and annotated documents.

Annotations come from tables, not per-row models: part-of-speech tags from
the lexicon, entity types from the gazetteer, polarity from a sentiment word
list and relations from a list of predicate phrases.  The labels are those
tables' and will differ from a trained tagger's; any table of the same shape
can be passed instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import label_of_path, letter_terms, letter_terms_cased, whitespace_words
from wordloom.operators.gazetteer import match_phrases
from wordloom.operators.lookup import small
from wordloom.plans.corpus_text import sentences_of
from wordloom.plans.entities import typed_mentions
from wordloom.plans.term_weights import pos_tagger
from wordloom.session import work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.store import append
from wordloom.sources.tables import read_table, read_tables

# Relation phrases: the predicates that the triple extractor looks for.
RELATIONS = [
    "is", "was", "are", "were", "has", "had", "would", "likes", "joined", "founded", "visited", "coached", "beat",
    "plays at", "works for", "is in", "was at", "lost to", "moved to", "signed with",
    "is part of", "was born in", "is owned by",
]

NEUTRAL = 2


def word_polarity(sentiment_words: DataFrame) -> DataFrame:
    """(word, polarity): the sum of the distinct polarities of each lower-cased word."""
    distinct = sentiment_words.select(F.lower("word").alias("word"), "polarity").filter("polarity IS NOT NULL").distinct()
    return distinct.groupBy("word").agg(F.sum("polarity").alias("polarity"))


def _class_of(polarity: Column) -> Column:
    """2 plus the polarities of all words, within 0 to 4."""
    return F.least(F.lit(4), F.greatest(F.lit(0), F.lit(NEUTRAL) + F.coalesce(polarity, F.lit(0)))).cast("int")


def sentiment_of(corpus: DataFrame, polarity: DataFrame) -> DataFrame:
    """(doc_id, sent_id, sentence, class): each message's longest sentence and its class.

    The longest sentence by characters (the first on ties) is the only one
    scored.  A message without a sentence is neutral.
    """
    sents = sentences_of(corpus)
    longest = sents.groupBy("doc_id").agg(F.max_by(F.struct("sent_id", "sentence"),
                                                   F.struct(F.length("sentence"), -F.col("sent_id"))).alias("s"))
    longest = longest.select("doc_id", "s.sent_id", "s.sentence")
    words = longest.select("doc_id", F.explode(letter_terms("sentence")).alias("word"))
    scores = words.join(small(polarity), "word").groupBy("doc_id").agg(F.sum("polarity").alias("p"))
    scored = corpus.select("doc_id").join(longest, "doc_id", "left").join(scores, "doc_id", "left")
    return scored.select("doc_id", "sent_id", "sentence", _class_of(F.col("p")).alias("class"))


SENTIMENT_LABELS = ["very negative", "negative", "neutral", "positive", "very positive"]


def doc_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, sent_id, class, label): sentiment class 0 to 4 of each message's longest sentence."""
    corpus, words = read_tables(spark, data_dir, "corpus", "sentiment_words")
    scored = sentiment_of(corpus, word_polarity(words))
    labels = F.array(*[F.lit(x) for x in SENTIMENT_LABELS])
    return scored.select("doc_id", "sent_id", "class", F.element_at(labels, F.col("class") + 1).alias("label"))


def entity_opinions(corpus: DataFrame, gazetteer: DataFrame, polarity: DataFrame) -> DataFrame:
    """(phrase, sentences, negative, positive, mean_class) for each gazetteer phrase that messages mention."""
    found = match_phrases(sentences_of(corpus), "sentence", gazetteer, keep_text=True).filter(F.size("matches") > 0)
    phrases = F.array_distinct(F.col("matches.phrase")).alias("phrases")
    # Rows of one sentence stand in one partition, so they are summed up before they are moved.
    words = found.select("doc_id", "sent_id", phrases, F.explode_outer(letter_terms("sentence")).alias("word"))
    scores = words.join(small(polarity), "word", "left").groupBy("doc_id", "sent_id", "phrases").agg(F.sum("polarity").alias("p"))
    rows = scores.select(F.explode("phrases").alias("phrase"), _class_of(F.col("p")).alias("class"))
    return rows.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("sentences"), F.count_if(F.col("class") < NEUTRAL).alias("negative"),
        F.count_if(F.col("class") > NEUTRAL).alias("positive"), F.avg("class").alias("mean_class"))


def entity_opinion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How favorable the sentences are that mention each named entity."""
    corpus, gazetteer, words = read_tables(spark, data_dir, "corpus", "gazetteer", "sentiment_words")
    return entity_opinions(corpus, gazetteer, word_polarity(words))


# ------------------------------------------------------------- triple extraction

_PUNCT_END = r"[,;:]$"
_STRIP = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _joined_words(words):
    """Words stripped of outer punctuation, empty ones dropped, joined by spaces."""
    stripped = F.transform(words, lambda x: F.regexp_replace(x, _STRIP, ""))
    return F.array_join(F.filter(stripped, lambda x: x != ""), " ")


def extract_triples(sentences: DataFrame, relations: list[str] = RELATIONS) -> DataFrame:
    """(doc_id, sent_id, subject, predicate, object, confidence) from sentences.

    A predicate is the longest relation phrase starting at a word; the
    subject is all words before it and the object all words after it, both
    up to a clause mark (comma, semicolon, colon) or the end of the
    sentence.  Confidence falls with the length of the two ends.
    """
    sizes = range(1, max(len(r.split(" ")) for r in relations) + 1)
    w = sentences.select("doc_id", "sent_id", whitespace_words("sentence").alias("w"))
    w = w.withColumn("c", F.transform("w", lambda x: F.lower(F.regexp_replace(x, _STRIP, ""))))
    w = w.withColumn("marks", F.transform("w", lambda x: x.rlike(_PUNCT_END)))

    def phrase(i):
        """The longest relation phrase that starts after ``i`` words, or null."""
        grams = [F.array_join(F.slice("c", i + 1, F.lit(n)), " ") for n in reversed(sizes)]
        return F.coalesce(*(F.when(g.isin(relations), g) for g in grams))

    def triple(hit):
        i, n = hit["i"], F.size(F.split(hit["predicate"], " "))
        # Words since the last clause mark before the predicate, and up to the next one from its last word on.
        back = F.array_position(F.reverse(F.slice("marks", F.lit(1), i)), True).cast("int")
        ahead = F.array_position(F.slice("marks", i + n, F.size("w")), True).cast("int")
        subj = F.when(back > 0, F.slice("w", i - back + 2, back - 1)).otherwise(F.slice("w", F.lit(1), i))
        obj = F.slice("w", i + n + 1, F.when(ahead > 0, ahead - 1).otherwise(F.size("w")))
        return F.struct(_joined_words(subj).alias("subject"), hit["predicate"].alias("predicate"), _joined_words(obj).alias("object"))

    starts = F.transform("c", lambda _, i: F.struct(i.alias("i"), phrase(i).alias("predicate")))
    w = w.withColumn("hits", F.filter(starts, lambda hit: (hit["i"] > 0) & hit["predicate"].isNotNull()))
    out = w.select("doc_id", "sent_id", F.inline(F.transform("hits", triple)))
    out = out.filter(F.col("subject") != "")
    ends = F.size(F.split("subject", " ")) + F.when(F.col("object") == "", 0).otherwise(F.size(F.split("object", " ")))
    return out.withColumn("confidence", F.round(1.0 / (1.0 + 0.1 * ends), 3))


def openie_extraction_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Extract triples from every corpus sentence and append them to an extraction table.

    ``store_dir`` holds the extraction table; a new one is made when none is
    given.  Stored rows are not written again.  Returns the table after the append.
    """
    root = store_dir or work_path(spark, "extractions")
    corpus = read_table(spark, data_dir, "corpus")
    new = extract_triples(sentences_of(corpus)).withColumn("extracted_at", F.current_timestamp())
    new = new.select("doc_id", F.col("sent_id").cast("int"), "subject", "predicate", "object", "confidence", "extracted_at")
    return append(new, root)


# --------------------------------------------------------------- annotation job


def annotation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write tagged tokens, entity mentions, mention chains and sentiment; return a per-message summary.

    The annotations are stored as long tables keyed by message, so no
    message is regrouped into one row: ``tokens`` (doc_id, idx, token, pos),
    ``mentions`` (doc_id, start, end, phrase, ner), ``chains`` and
    ``sentiment``.  The summary has one row per message.
    """
    root = out_dir or work_path(spark, "annotations")
    corpus = read_table(spark, data_dir, "corpus")
    toks = corpus.select("doc_id", F.posexplode(letter_terms_cased("body")).alias("idx", "token"))
    tags = small(pos_tagger(read_table(spark, data_dir, "lexicon")))
    tagged = toks.join(tags, F.lower(toks["token"]) == tags["form"], "left").select(
        "doc_id", "idx", "token", F.coalesce("pos", F.lit("NN")).alias("pos"))
    tokens = save_table(tagged, f"{root}/tokens")
    mentions = save_table(typed_mentions(spark, data_dir), f"{root}/mentions")
    chains = mentions.withColumn("head", F.substring_index("phrase", " ", -1)).groupBy("doc_id", "ner", "head").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("phrase")).alias("phrases"))
    chains = save_table(chains, f"{root}/chains")
    sentiment = save_table(sentiment_of(corpus, word_polarity(read_table(spark, data_dir, "sentiment_words"))), f"{root}/sentiment")
    per_doc = corpus.select("doc_id", label_of_path("path").alias("label"))
    n_tok = tokens.groupBy("doc_id").agg(F.count(F.lit(1)).alias("tokens"))
    n_men = mentions.groupBy("doc_id").agg(F.count(F.lit(1)).alias("mentions"))
    n_ch = chains.groupBy("doc_id").agg(F.count(F.lit(1)).alias("chains"))
    summary = per_doc.join(n_tok, "doc_id", "left").join(n_men, "doc_id", "left").join(n_ch, "doc_id", "left").join(
        sentiment.select("doc_id", F.col("class").alias("sentiment")), "doc_id", "left")
    summary = summary.fillna(0, subset=["tokens", "mentions", "chains"])
    return save_table(summary, f"{root}/summary")
