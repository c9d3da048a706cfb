"""Column expressions shared by the jobs."""

from wordloom.functions.text import (
    LETTER_RUN,
    WHITESPACE_RUN,
    first_word,
    is_train_split,
    label_of_path,
    last_word,
    letter_terms,
    letter_terms_cased,
    question_key,
    split_hash,
    upper_letter_words,
    whitespace_words,
)

__all__ = [
    "LETTER_RUN",
    "WHITESPACE_RUN",
    "first_word",
    "is_train_split",
    "label_of_path",
    "last_word",
    "letter_terms",
    "letter_terms_cased",
    "question_key",
    "split_hash",
    "upper_letter_words",
    "whitespace_words",
]
