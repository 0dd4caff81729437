"""Article cleaners.

The main cleaner keeps only ASCII letter runs of two or more, lowercased and
without stop words; the punctuation-aware cleaner keeps digits, non-ASCII
letters and symbols it does not list as punctuation. Both are projections:
no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmine.functions.ids import parse_id
from textmine.operators.articles import fill_missing
from textmine.functions.stopwords import ENGLISH_STOP_WORDS
from textmine.functions.text import PUNCT_STOP_TOKENS, clean_text, clean_text_punct, word_tokens


def clean_articles(articles: DataFrame, stop_words=ENGLISH_STOP_WORDS,
                   extra=()) -> DataFrame:
    """Main cleaner: rows with raw id, title and content present, id parsed
    (null when it does not parse), title and content reduced to their terms
    joined by single spaces. Repeated rows stay."""
    return (articles.na.drop(subset=["id", "title", "content"])
                    .select(parse_id("id").alias("id"),
                            clean_text("title", stop_words).alias("title"),
                            clean_text("content", stop_words).alias("content"), *extra))


def clean_articles_punct(articles: DataFrame, cols=("title", "content")) -> DataFrame:
    """Punctuation-aware cleaner: missing text becomes ``null`` first, then
    word tokens are lowercased and stop words, contraction pieces and
    punctuation tokens dropped. No row is dropped; the id stays raw."""
    filled = articles.select("id", *[F.coalesce(F.col(c), F.lit("null")).alias(c) for c in cols])
    return filled.select("id", *[clean_text_punct(c).alias(c) for c in cols])
