"""Prepare a corpus for training: clean, identify, deduplicate, mix, encode.

Each stage takes ``(spark, docs, corpus_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last one returns their token ids.
Stages are written to Parquet and read again in between, so a lost executor
costs part of one stage. Columns beside ``doc_id, text, lang, source`` travel
packed in one column, so that they may have any name. Null texts and texts
without a letter go in the first two stages; a null ``lang`` or ``source`` is a
value like any other, and empty tables stay empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from textmine.llm import byte_bpe, language_id, near_duplicates, ngram_quality, source_mixing
from textmine.llm.jobs import vocabulary
from textmine.operators.key_filter import rows_with_keys
from textmine.session import stored
from textmine.sources.tables import read_table


OWN = ["doc_id", "text", "lang", "source"]


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others as column ``row``."""
    others = [docs[c] for c in docs.columns if c not in OWN]
    return docs.select(*OWN, F.struct(*others or [F.lit(None).alias("none")]).alias("row"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that a table had before it was packed."""
    return df.select(*[F.col(c) if c in OWN else F.col("row").getField(c).alias(c) for c in columns])


def keep_clean_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose perplexity lies within the fence of their language."""
    clean = ngram_quality.clean_documents(packed(docs), read_table(spark, base_dir, "labels"))
    return unpacked(clean, docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a main language that makes up at least half of them."""
    tagged = language_id.identify(packed(docs), language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)
    return unpacked(tagged.where(known), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the smallest id. Rows are
    told apart by a stored key, as ids may repeat or be missing."""
    keyed = stored(packed(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed_documents")
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), percent=80)
    members = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id")
                     .join(keyed.select("row_key", "doc_id"), "row_key"), "group_members")
    first = (members.groupBy("component_id")
             .agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"),
                  F.count("*").alias("n")).where("n > 1"))
    copies = members.join(first, "component_id").where("row_key != first").select("row_key")
    kept = keyed.select("row_key").join(copies, "row_key", "left_anti")
    return unpacked(rows_with_keys(keyed, "row_key", kept), docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Rows that share an
    id, or have none, are taken as often as the most taken of them."""
    taken = (source_mixing.mix_sources(docs).where("copies > 0")
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")))
    taken = stored(taken, "taken_ids")
    most = taken.agg(F.max("copies")).first()[0] or 0
    times = [rows_with_keys(docs, "doc_id", taken.where(F.col("copies") >= n).select("id"))
             for n in range(1, most + 1)]
    return reduce(DataFrame.unionAll, times, docs.limit(0))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, ready to be packed into batches."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"),
                                    vocabulary("byte_bpe_50k.tiktoken"), remembered=50_000)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_clean_text),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), stage.__name__)
    return docs
