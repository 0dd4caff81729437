"""CSV sources and sinks for delivered article files.

Delivered files carry a header line. Fields are matched to columns by that
header, never by position: a file whose header differs from the expected
one is rejected as a whole.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for null in no text: with it, a quoted empty field is read as empty.
NO_TEXT = "\x00"
ARTICLE_COLUMNS = ("id", "title", "content", "publication", "author", "published", "url")


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def csv_scan(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """Read CSV files with headers as one all-text table.

    Without further options quoted line breaks split records, which keeps
    files splittable; pass ``multiLine=True, escape='"'`` for files whose
    quoted fields span lines.
    """
    return spark.read.options(**options).csv(path, header=True, sep=sep, inferSchema=False)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The header line of every file in ``folder``: ``(file, header)``.

    Read as text; only rows of each file's first block take part, and the
    first of them in read order is the header.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        F.regexp_replace("value", "^﻿|\r$", "").alias("line"))
    return (lines.where(F.col("start") == 0).groupBy("file")
                 .agg(F.min_by("line", "pos").alias("header")))


def header_check(spark: SparkSession, folder: str, columns, sep: str = ",") -> DataFrame:
    """Every file of ``folder`` with ``ok`` telling whether its header names
    exactly ``columns`` in that order (names may be quoted)."""
    names = F.split("header", re.escape(sep))
    unquoted = F.transform(names, lambda n: F.regexp_replace(F.trim(n), '^"|"$', ""))
    expected = F.array(*[F.lit(c) for c in columns])
    return file_headers(spark, folder).withColumn("ok", unquoted == expected)


def _read_checked(spark: SparkSession, folder: str, columns, checked: DataFrame,
                  **options) -> DataFrame:
    good = checked.where("ok").select("file")
    rows = (spark.read.schema(text_schema(columns))
                 .options(header=True, multiLine=True, escape='"', nullValue=NO_TEXT, **options).csv(folder)
                 .withColumn("source_file", F.col("_metadata.file_name")))
    return rows.join(good.withColumnRenamed("file", "source_file"), "source_file", "left_semi") \
        .select(*columns, "source_file")


def ingest_article_files(spark: SparkSession, folder: str,
                         columns=ARTICLE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Load a folder of delivered article CSV files as one all-text table.

    Returns ``(articles, rejected)``: every data line of every file whose
    header is exactly ``columns``, with ``source_file`` (the file's name),
    quoted commas, quotes and line breaks kept inside their fields; and the
    files rejected for another header, ``(file, header)``. Nothing is
    deduplicated.
    """
    checked = header_check(spark, folder, columns)
    rejected = checked.where(~F.col("ok")).select("file", "header")
    return _read_checked(spark, folder, columns, checked), rejected


def csv_scan_by_file(spark: SparkSession, folder: str, columns=("id", "title", "content"),
                     header_columns=None) -> DataFrame:
    """Read delivered files skipping blanks after delimiters, keeping each
    row's file name; fails when any file's header differs from
    ``header_columns`` (default ``columns``)."""
    header_columns = tuple(header_columns or columns)
    checked = header_check(spark, folder, header_columns)
    bad = checked.where(~F.col("ok")).select("file").limit(1).collect()
    if bad:
        raise ValueError(f"file {bad[0]['file']} has an unexpected header")
    rows = _read_checked(spark, folder, header_columns, checked, ignoreLeadingWhiteSpace=True)
    return rows.select(*columns, "source_file")


def csv_scan_inferred(spark: SparkSession, folder: str, columns=("id", "title", "content"),
                      **options) -> DataFrame:
    """Read CSV files with column types inferred from all values.

    A column becomes a 64-bit integer when every non-empty value is an
    optional sign and digits within range, and stays text otherwise. The
    decision is one distributed aggregate over the text columns, then a
    cast; quoted multi-line fields stay whole.
    """
    text = (spark.read.schema(text_schema(columns))
                 .options(header=True, multiLine=True, escape='"', **options).csv(folder))
    checks = [F.bool_and(F.col(c).isNull() | (F.col(c) == "") |
                         (F.col(c).rlike(r"^[+-]?[0-9]+$") & F.col(c).try_cast("bigint").isNotNull())
                         ).alias(c) for c in columns]
    integral = text.agg(*checks).collect()[0].asDict()
    return text.select(*[
        (F.when(F.col(c) != "", F.col(c)).try_cast("bigint") if integral[c] else F.col(c)).alias(c)
        for c in columns])


def tsv_export(df: DataFrame, out_dir: str, by: str = "source_file") -> None:
    """Write tab-separated files with a header and no row index, one
    subfolder per value of ``by``. Values are written as they are: the
    writer's default trimming of blanks is turned off."""
    (df.repartition(by).write.partitionBy(by)
       .options(sep="\t", header=True, escape='"', ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False).csv(out_dir))
