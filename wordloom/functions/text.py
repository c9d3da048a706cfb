"""Text column expressions.

Every helper returns a ``Column`` built from Spark's own functions, so the work
stays in the JVM and inside whole-stage code generation where Spark allows it.
The patterns are Java regular expressions that RE2 (and so DuckDB) reads the
same way, which keeps the SQL test oracles word for word equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"
# Words are separated by runs of space, tab, CR and LF.
WHITESPACE_RUN = r"[ \t\r\n]+"

# Seeded split: md5 of '<seed>:<id>', first 8 hex digits as an unsigned integer.
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_terms(text: Column | str) -> Column:
    """Maximal letter runs of the lower-cased text; null text gives null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER_RUN), 0)


def letter_terms_cased(text: Column | str) -> Column:
    """Maximal letter runs of the text, case kept."""
    return F.regexp_extract_all(_col(text), F.lit(LETTER_RUN), 0)


def upper_letter_words(text: Column | str) -> Column:
    """Maximal letter runs of the upper-cased text."""
    return F.regexp_extract_all(F.upper(_col(text)), F.lit(LETTER_RUN), 0)


def whitespace_words(text: Column | str) -> Column:
    """The text split on runs of white space, empty pieces dropped."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda w: w != "")


def label_of_path(path: Column | str) -> Column:
    """Class label: the second-to-last '/'-separated segment, lower-cased."""
    return F.lower(F.try_element_at(F.split(_col(path), "/"), F.lit(-2)))


def first_word(phrase: Column | str) -> Column:
    """The part of a phrase before its first space."""
    return F.substring_index(_col(phrase), " ", 1)


def last_word(phrase: Column | str) -> Column:
    """The part of a phrase after its last space."""
    return F.substring_index(_col(phrase), " ", -1)


def split_hash(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_train_split(key: Column | str, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> Column:
    """True for training rows of the seeded split; independent of partitioning."""
    return split_hash(key, seed).cast("double") < F.lit(fraction * 4294967296.0)


def question_key(question: Column | str) -> Column:
    """Lower-case, collapse white space runs to one space, trim, drop one final '?'."""
    q = F.trim(F.regexp_replace(F.lower(_col(question)), r"\s+", " "))
    return F.regexp_replace(q, r"\?$", "")
