"""Corpus preparation jobs against DuckDB versions of the same definitions."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from wordloom.plans import corpus_text as ct
from wordloom.sources.wordlists import STOP_WORDS_CLEAN_SQL

CASES = [
    ("word_tokens", ct.word_tokens, ct.WORD_TOKENS_SQL),
    ("message_lines", ct.message_lines, ct.MESSAGE_LINES_SQL),
    ("parse_messages", ct.parse_messages, ct.PARSE_MESSAGES_SQL),
    ("sentence_split", ct.sentence_split, ct.SENTENCE_SPLIT_SQL),
    ("stop_words_clean", ct.stop_words, STOP_WORDS_CLEAN_SQL),
    ("normalized_text", ct.normalized_text, ct.NORMALIZED_TEXT_SQL),
    ("content_term_counts", ct.content_term_counts, ct.CONTENT_TERM_COUNTS_SQL),
    ("term_frequencies", ct.term_frequencies, ct.TERM_FREQUENCIES_SQL),
    ("corpus_summary", ct.corpus_summary, ct.CORPUS_SUMMARY_SQL),
    ("label_index", ct.label_index, ct.LABEL_INDEX_SQL),
    ("train_test_split", ct.train_test_split, ct.TRAIN_TEST_SPLIT_SQL),
    ("topic_vocabulary", ct.topic_vocabulary, ct.TOPIC_VOCABULARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
