"""Column expressions: id parsing, term extraction, dates."""

from textmine.functions.ids import parse_id
from textmine.functions.stopwords import (
    CONTRACTION_PIECES,
    ENGLISH_STOP_WORDS,
    PUNCTUATION_TOKENS,
)
from textmine.functions.text import (
    clean_text,
    clean_text_punct,
    raw_terms,
    terms,
    word_tokens,
)
from textmine.functions.time import parse_day, utc_date, utc_month

__all__ = [
    "CONTRACTION_PIECES",
    "ENGLISH_STOP_WORDS",
    "PUNCTUATION_TOKENS",
    "clean_text",
    "clean_text_punct",
    "parse_day",
    "parse_id",
    "raw_terms",
    "terms",
    "utc_date",
    "utc_month",
    "word_tokens",
]
