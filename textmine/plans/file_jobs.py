"""File-to-file jobs over folders of delivered article CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmine.functions.text import clean_text_punct
from textmine.plans.index_jobs import write_table
from textmine.sources import csv


def ingest_articles(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load every delivered file of ``folder`` into the articles table and
    report files with another header. Returns the written articles table and
    the written report."""
    articles, rejected = csv.ingest_article_files(spark, folder)
    return write_table(articles, "ingested_articles"), write_table(rejected, "rejected_files")


def clean_files_to_tsv(spark: SparkSession, in_dir: str, out_dir: str,
                       header_columns=csv.ARTICLE_COLUMNS) -> DataFrame:
    """Clean the content of each delivered file into tab-separated output.

    Blanks after delimiters are skipped, rows without content dropped, the
    content cleaned by the punctuation-aware cleaner (titles stay as they
    are), and one output subfolder written per input file into ``out_dir``,
    which must differ from ``in_dir``. Every file must carry exactly
    ``header_columns`` as its header. The input folder is only read.
    Returns the rows written, with their ``source_file``.
    """
    if in_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("the output folder must differ from the input folder")
    rows = csv.csv_scan_by_file(spark, in_dir, header_columns=header_columns)
    cleaned = (rows.where(rows.content.isNotNull())
                   .select("source_file", "id", "title", clean_text_punct("content").alias("content")))
    csv.tsv_export(cleaned, out_dir)
    return spark.read.options(sep="\t", header=True, escape='"', multiLine=True, nullValue=csv.NO_TEXT) \
        .csv(out_dir).select("source_file", "id", "title", "content")
