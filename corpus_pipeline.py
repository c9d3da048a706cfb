"""From raw documents to tokens for training, in stages.

Each stage takes what the one before kept and works on all of it.  ``run``
stores the result of every stage as Parquet in the session's shared folder and
reads it again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import bpe, repeated_passages, source_mixing, text_dedup, toxicity
from wordloom.session import release_finished, work_path
from wordloom.sources.tables import table_path

# Documents whose rate falls short of 1 by less are drawn for certain.
WHOLE = 0.005


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not call toxic.

    Null and empty texts stay, and so does everything if the labels lack either class.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts, that with the smallest id.

    Null texts and texts without words stay; rows that repeat an id stay or go together.
    """
    release_finished(spark)
    copies = text_dedup.near_equal_texts(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occurred before; a character cut in two goes too.

    Null and empty texts stay as they are; ids must not repeat.
    """
    release_finished(spark)
    cut = repeated_passages.remove_repeats(docs).filter("n_removed > 0").select("doc_id", "kept")
    # Replacement characters of the text itself are set aside, since cut characters turn into them.
    mark, aside = F.lit("\ufffd"), F.lit("\ufdd0")
    text = F.replace(F.make_valid_utf8(F.replace(F.col("kept").cast("string"), mark, aside)), mark, F.lit(""))
    joined = docs.join(cut.select("doc_id", F.replace(text, aside, mark).alias("_rest")), "doc_id", "left")
    changed = {"text": F.coalesce("_rest", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_rest").isNull(), F.col("n_chars")).otherwise(F.length("_rest").cast("long"))
    return joined.withColumns(changed).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their mixing rates, each once at most; the draw follows from the id.

    Good documents are all wanted.  Toxic ones were dropped before, so only
    the other domains are learned, each weighted by its documents still here.
    Null texts are mixed by the weights of the domains.
    """
    release_finished(spark)
    labels = source_mixing.quality_domains(spark.read.parquet(table_path(sf_dir, "labels"))).filter("domain != 'toxic'")
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    rates = source_mixing.mix_documents(docs, labels, whole="good").groupBy("doc_id").agg(F.max("rate").alias("_rate"))
    place = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    # The rates meet the targets but for small errors, which must not cost a document that is wanted whole.
    left_out = rates.filter((F.col("_rate") <= place) & (F.col("_rate") < 1 - WHOLE)).select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens, text) of each document, the text decoded from its tokens."""
    return bpe.encode_and_decode(docs, bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the tokens of those that stay, and the texts decoded from them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
