"""Jobs over a folder of corpus tables, each ``(spark, corpus_dir) -> DataFrame``.

Vocabulary files are read from the folder that environment variable
``TOKENIZER_DIR`` names, which must hold the same files on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from textmine.llm import (
    byte_bpe,
    context_mixing,
    language_id,
    near_duplicates,
    ngram_quality,
    permutation_index,
    repeated_strings,
    source_divergence,
    source_mixing,
    token_counts,
    url_reputation,
    vector_codes,
    vector_duplicates,
)
from textmine.sources.tables import read_table

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark, base_dir):
    """The main language of every document and its share of the words."""
    return language_id.predict_languages(read_table(spark, base_dir, "documents"))


def judge_urls(spark, base_dir):
    """Whether each page's URL is blocked, by rule or by host reputation."""
    return url_reputation.judge_urls(read_table(spark, base_dir, "pages"), BLOCKED, ALLOWED)


def mix_sources(spark, base_dir):
    """How much of each document a mix with weighted sources takes."""
    return source_mixing.mix_sources(read_table(spark, base_dir, "documents")).drop("copies")


def near_duplicate_documents(spark, base_dir):
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), percent=85)


def count_tokens(spark, base_dir):
    """Tokens of every document, and which exceed a context of 2,048."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"),
                                     vocabulary("word_bpe_49k.json"))


def score_texts(spark, base_dir):
    """Log probability of every document under a model of all others."""
    return context_mixing.score_texts(read_table(spark, base_dir, "documents"))


def judge_quality(spark, base_dir):
    """Perplexity of every document and whether it is kept as clean text."""
    return ngram_quality.judge_quality(read_table(spark, base_dir, "documents"),
                                       read_table(spark, base_dir, "labels"))


def nearest_vectors(spark, base_dir):
    """The ten nearest neighbours of every hundredth vector."""
    return permutation_index.nearest_vectors(read_table(spark, base_dir, "embeddings"))


def encode_documents(spark, base_dir):
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.encoding_digests(read_table(spark, base_dir, "documents"),
                                     vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicate_vectors(spark, base_dir):
    """Groups of vectors of one label that point almost the same way."""
    return vector_duplicates.vector_duplicates(read_table(spark, base_dir, "embeddings"))


def remove_repeated_strings(spark, base_dir):
    """What is left of every document without the passages of 50 bytes or more
    that an earlier document holds: sizes and a digest."""
    cut = repeated_strings.without_repeats(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark, base_dir):
    """Four-byte codes of all vectors and the error they make."""
    return vector_codes.code_report(read_table(spark, base_dir, "embeddings"))


def audit_sources(spark, base_dir):
    """How the vocabulary of every source differs from its language and from
    the other sources."""
    return source_divergence.divergence(read_table(spark, base_dir, "documents"))
