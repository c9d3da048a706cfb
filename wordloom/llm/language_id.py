"""Language of texts by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.ngram_bayes import NgramBayes, fit
from wordloom.llm.sampling import class_sample, fold
from wordloom.llm.textarrays import pieces
from wordloom.sources.tables import table_path

# Texts of each language that the model learns from, at most (in expectation).
TEXTS_PER_LANGUAGE = 5_000
FOLDS, HELD_OUT = 5, 0
UNDETERMINED = "und"


def learn_languages(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limit: int = TEXTS_PER_LANGUAGE
) -> NgramBayes | None:
    """Learn from about ``limit`` texts of each language; rows without text or language are no examples."""
    known = rows.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    priors = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    return fit(class_sample(known, id_col, lang_col, limit), text_col, lang_col, priors)


def identify(docs: DataFrame, model: NgramBayes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for each row.

    The score is the language's probability.  A text that is null or has no
    letter, and any text if there is no model, is undetermined, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, stop in pieces(batch.column(1)):
                part = batch.slice(start, stop - start)
                lettered = np.array([text is not None and any(map(str.isalpha, text)) for text in part.column(1).to_pylist()])
                if model is None:
                    langs, scores = [UNDETERMINED] * len(part), np.zeros(len(part))
                else:
                    probabilities = model.posteriors(part.column(1))
                    best = probabilities.argmax(axis=1)
                    langs = [model.labels[k] if ok else UNDETERMINED for k, ok in zip(best, lettered, strict=True)]
                    scores = np.where(lettered, probabilities.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    columns = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model that never saw one fold in five."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_languages(docs.filter(fold("doc_id", FOLDS) != HELD_OUT))
    held_out = (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out")
    return identify(docs, model).select("doc_id", held_out, "lang_pred", "score")
