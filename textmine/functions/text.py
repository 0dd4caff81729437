"""Column expressions that turn raw text into terms and tokens.

Everything here is a built-in Spark expression, so it runs inside the JVM
and whole-stage code generation; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmine.functions.stopwords import (
    CONTRACTION_PIECES,
    ENGLISH_STOP_WORDS,
    PUNCTUATION_TOKENS,
)

# A term is a maximal run of two or more ASCII letters. The letters are
# extracted before lowercasing so that characters such as the Kelvin sign,
# which lowercase to ASCII, never become part of a term.
TERM_PATTERN = "[A-Za-z]{2,}"

# Word tokens of the punctuation-aware cleaner: a run of letters, marks and
# digits, extended by '-' or '.' plus another such run or by ',' or ':' plus
# digits; else an ellipsis; else one character that is neither a letter,
# mark, digit nor white space.
WORD_TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}]+(?:[-.][\p{L}\p{M}\p{N}]+|[,:]\p{N}+)*"
    r"|\.\.\."
    r"|[^\p{L}\p{M}\p{N}\p{Z}\s\x0B]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_terms(text) -> Column:
    """Array of lowercased ASCII-letter runs of length two or more, in order,
    stop words still included."""
    return F.transform(
        F.regexp_extract_all(_col(text), F.lit(TERM_PATTERN), 0), F.lower
    )


def is_stop_word(term, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """True when a lowercased term is a stop word (an ``InSet`` lookup)."""
    return F.lower(_col(term)).isin(list(stop_words))


def terms(text, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Array of the terms of a text: ASCII-letter runs of two or more,
    lowercased, in order, without stop words. Null text gives null."""
    words = list(stop_words)
    return F.filter(raw_terms(text), lambda w: ~w.isin(words))


def clean_text(text, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """The terms of a text joined by single spaces; ``""`` when none."""
    return F.concat_ws(" ", terms(text, stop_words))


def word_tokens(text) -> Column:
    """Word and punctuation tokens of a text, keeping digits and non-ASCII
    letters."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_TOKEN_PATTERN), 0)


PUNCT_STOP_TOKENS = tuple(ENGLISH_STOP_WORDS) + tuple(CONTRACTION_PIECES) + PUNCTUATION_TOKENS


def clean_text_punct(text, drop=PUNCT_STOP_TOKENS) -> Column:
    """Lowercased word tokens without stop words, contraction pieces and
    punctuation tokens, joined by single spaces."""
    dropped = list(drop)
    lowered = F.transform(word_tokens(text), F.lower)
    return F.concat_ws(" ", F.filter(lowered, lambda t: ~t.isin(dropped)))
