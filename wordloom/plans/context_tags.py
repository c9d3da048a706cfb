"""Parts of speech of words in their context.

Many words can be more than one part of speech.  Words that can be only one show
how tags follow each other; a sentence then gets the sequence of possible tags
that is likeliest by those transitions.  The model is one small table, a row for
each pair of tags seen in sequence, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import letter_terms_cased
from wordloom.operators.lookup import small
from wordloom.plans.corpus_text import sentences_of
from wordloom.session import work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.tables import read_table

# Stand-ins in sets of tags: what joins them, an unlisted word's own tag, and the start of a sentence.
_JOINT, _UNLISTED, _START = "\u0001", "\u0002", "\u0003"


def tag_choices(sentences: DataFrame, senses: DataFrame) -> DataFrame:
    """(doc_id, sent_id, choices): for each word of a sentence, in order, the set of its possible tags as one string."""
    tags = senses.groupBy(F.lower("word").alias("word")).agg(F.array_join(F.sort_array(F.collect_set("pos")), _JOINT).alias("tags"))
    words = sentences.select("doc_id", "sent_id", F.posexplode(letter_terms_cased("sentence")).alias("i", "cased"))
    words = words.select("doc_id", "sent_id", "i", F.lower("cased").alias("word")).join(small(tags), "word", "left")
    choice = F.struct("i", F.coalesce("tags", F.lit(_UNLISTED)).alias("tags"))
    return words.groupBy("doc_id", "sent_id").agg(F.sort_array(F.collect_list(choice))["tags"].alias("choices"))


def tag_transitions(choices: DataFrame) -> DataFrame:
    """(before, tag, n): how often a word with one possible tag directly follows another such word or a start.

    Every possible tag of the corpus also has a row with ``n`` of 0 or more after a start.
    """
    follows = F.arrays_zip(F.concat(F.array(F.lit(_START)), "choices").alias("before"), F.col("choices").alias("tag"))
    clear = F.filter(follows, lambda x: ~F.contains(x["before"], F.lit(_JOINT)) & ~F.contains(x["tag"], F.lit(_JOINT)))
    seen = choices.select(F.inline(clear)).groupBy("before", "tag").agg(F.count(F.lit(1)).alias("n"))
    sets = choices.select(F.explode("choices").alias("tags")).distinct()
    every = sets.select(F.lit(_START).alias("before"), F.explode(F.split("tags", _JOINT)).alias("tag"), F.lit(0).cast("long").alias("n"))
    return seen.union(every.distinct()).groupBy("before", "tag").agg(F.sum("n").alias("n"))


class TransitionModel:
    """Log probabilities of a tag after another, each pair counted once more than it was seen."""

    def __init__(self, rows: list[tuple[str, str, int]]):
        self.seen = {(before, tag): n for before, tag, n in rows}
        self.tags = len({tag for _, tag, _ in rows})
        self.totals: dict[str, int] = {}
        for before, _, n in rows:
            self.totals[before] = self.totals.get(before, 0) + n

    def log_p(self, before: str, tag: str) -> float:
        return math.log((self.seen.get((before, tag), 0) + 1) / (self.totals.get(before, 0) + self.tags))

    def best(self, choices: list[str]) -> tuple[list[str | None], float]:
        """The likeliest tags for the choices of a sentence and their log probability."""
        scores, steps = {_START: 0.0}, []
        for choice in choices:
            step = {tag: max((score + self.log_p(before, tag), before) for before, score in scores.items())
                    for tag in choice.split(_JOINT)}
            scores = {tag: score for tag, (score, _) in step.items()}
            steps.append(step)
        tag = max(scores, key=scores.get)
        score, path = scores[tag], []
        for step in reversed(steps):
            path.append(None if tag == _UNLISTED else tag)
            tag = step[tag][1]
        return path[::-1], score


def tag_sentences(choices: DataFrame, transitions: DataFrame) -> DataFrame:
    """(doc_id, sent_id, tags, score): the likeliest tags of each sentence; null for unlisted words."""
    model = TransitionModel([tuple(r) for r in transitions.select("before", "tag", "n").collect()])

    def tagged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [model.best(list(c)) for c in rows.pop("choices")]
            yield rows.assign(tags=[tags for tags, _ in found], score=[score for _, score in found])

    keys = choices.drop("choices").schema.simpleString()[len("struct<"):-1]
    return choices.mapInPandas(tagged, f"{keys},tags:array<string>,score:double")


def pos_tagger_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """(doc_id, sent_id, tags, score): every sentence with a word, tagged in context.

    The learned transitions are stored in the folder ``model``; a later run that
    names it as ``model_dir`` tags by them and learns nothing.
    """
    root = out_dir or work_path(spark, "context_tags")
    choices = tag_choices(sentences_of(read_table(spark, data_dir, "corpus")), read_table(spark, data_dir, "senses"))
    choices = save_table(choices, f"{root}/choices")
    model = spark.read.parquet(model_dir) if model_dir else save_table(tag_transitions(choices), f"{root}/model")
    return save_table(tag_sentences(choices, model), f"{root}/tagged")
