"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

NEWS_ARTICLES = "news_articles"
ARTICLE_REVISIONS = "article_revisions"
SEARCH_REQUESTS = "search_requests"
RELATED_REQUESTS = "related_requests"
PUBLICATIONS = "publications"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def news_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, NEWS_ARTICLES)


def article_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ARTICLE_REVISIONS)


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SEARCH_REQUESTS)


def related_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RELATED_REQUESTS)


def publications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PUBLICATIONS)
