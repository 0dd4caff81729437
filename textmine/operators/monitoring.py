"""Monitoring and reporting over delivered rows and publications.

Every report first aggregates rows on the raw outlet key (a map-side partial
aggregate, so the outlet holding a large share of rows is combined before
any shuffle) and only then matches the few keys to the publications table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmine.functions.ids import parse_id
from textmine.functions.publications import outlet_key, with_publication_id
from textmine.functions.stopwords import ENGLISH_STOP_WORDS
from textmine.functions.text import TERM_PATTERN
from textmine.functions.time import day_end_utc, parse_day, utc_date, utc_month, utc_timestamp
from textmine.operators.ranking import top_per_group

LATE_AFTER_DAYS = 3


def usable_flag() -> F.Column:
    return (parse_id("id").isNotNull() & F.col("title").isNotNull()
            & F.col("content").isNotNull())


def _keyed(news: DataFrame) -> DataFrame:
    return news.withColumn("pub_key", outlet_key("publication"))


def _with_pid(df: DataFrame, publications: DataFrame) -> DataFrame:
    keys = publications.select(outlet_key("name").alias("pub_key"), "publication_id")
    return df.join(keys, "pub_key", "left")


def daily_landing_counts(news: DataFrame, publications: DataFrame) -> DataFrame:
    """Rows landed per UTC day and publication: all rows, usable rows and
    distinct source files."""
    per_file = (_keyed(news)
                .groupBy(utc_date("landed_at").alias("day"), "pub_key", "source_file")
                .agg(F.count("*").alias("n_rows"), F.count_if(usable_flag()).alias("n_usable")))
    return (_with_pid(per_file, publications)
            .groupBy("day", "publication_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_usable").alias("n_usable"),
                 F.count_distinct("source_file").alias("n_files")))


def late_flag(published: str = "published", landed_at: str = "landed_at",
              days: int = LATE_AFTER_DAYS) -> F.Column:
    """True when a row lands ``days`` or more after the end of its
    publication day (UTC); null when it has no valid publication day."""
    end = day_end_utc(parse_day(published))
    return utc_timestamp(landed_at) >= end + F.expr(f"INTERVAL {days} DAYS")


def late_arrivals(news: DataFrame, publications: DataFrame) -> DataFrame:
    """Per publication: rows, rows with a valid publication day, and those
    landed three or more days after it."""
    per_key = (_keyed(news)
               .groupBy("pub_key")
               .agg(F.count("*").alias("n_rows"),
                    F.count_if(parse_day("published").isNotNull()).alias("n_dated"),
                    F.count_if(late_flag()).alias("n_late")))
    out = (_with_pid(per_key, publications).groupBy("publication_id")
           .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_dated").alias("n_dated"),
                F.sum("n_late").alias("n_late")))
    return out.withColumn(
        "late_share",
        F.when(F.col("n_dated") > 0, F.col("n_late") / F.col("n_dated")).cast("double"))


def _term_arrays(stop_words=ENGLISH_STOP_WORDS):
    """Lowercased letter runs of title then content, stop words removed."""
    words = list(stop_words)
    runs = F.regexp_extract_all(F.concat_ws(" ", "title", "content"), F.lit(TERM_PATTERN), 0)
    return F.filter(F.transform(runs, F.lower), lambda w: ~w.isin(words))


def publication_article_stats(news: DataFrame, publications: DataFrame) -> DataFrame:
    """Per publication: rows, usable rows, distinct articles, terms of usable
    rows and the average number of terms per usable row."""
    rows = (_keyed(news)
            .select("pub_key", usable_flag().alias("usable"), parse_id("id").alias("id"),
                    F.when(usable_flag(), F.size(_term_arrays())).alias("n_terms")))
    per_id = (rows.groupBy("pub_key", F.when(F.col("usable"), F.col("id")).alias("id"))
                  .agg(F.count("*").alias("n_rows"), F.count_if("usable").alias("n_usable"),
                       F.sum("n_terms").alias("n_terms")))
    out = (_with_pid(per_id, publications).groupBy("publication_id")
           .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_usable").alias("n_usable"),
                F.count_distinct("id").alias("n_articles"),
                F.coalesce(F.sum("n_terms"), F.lit(0)).cast("bigint").alias("n_terms")))
    return out.withColumn(
        "avg_terms",
        F.when(F.col("n_usable") > 0, F.col("n_terms") / F.col("n_usable")).cast("double"))


def _usable_terms(news: DataFrame, *keys) -> DataFrame:
    from textmine.operators.index import explode_terms

    usable = news.where(usable_flag())
    return explode_terms(usable, keep=keys)


def publication_word_counts(news: DataFrame, publications: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used terms of each publication, ties by term."""
    per_key = (_usable_terms(_keyed(news), "pub_key")
               .groupBy("pub_key", "term").agg(F.count("*").alias("total")))
    totals = (_with_pid(per_key, publications).groupBy("publication_id", "term")
              .agg(F.sum("total").alias("total")))
    return (top_per_group(totals, ["publication_id"], [F.desc("total"), F.asc("term")], n)
            .select("publication_id", "rank", "term", F.col("total").cast("bigint")))


def monthly_term_counts(news: DataFrame) -> DataFrame:
    """Per UTC landing month and term: occurrences and usable rows containing
    the term.

    Each row contributes its terms (for the total) and its distinct terms
    (for the row count) in one explode, so one aggregate computes both.
    """
    terms = _term_arrays()
    rows = news.where(usable_flag()).select(
        utc_month("landed_at").alias("month"),
        F.array(F.struct(terms.alias("t"), F.lit(False).alias("distinct")),
                F.struct(F.array_distinct(terms).alias("t"), F.lit(True).alias("distinct")))
        .alias("parts"))
    flat = rows.select("month", F.inline("parts")).select("month", "distinct",
                                                            F.explode("t").alias("term"))
    return (flat.groupBy("month", "term")
                .agg(F.count_if(~F.col("distinct")).alias("total"),
                     F.count_if("distinct").alias("n_rows")))


__all__ = [
    "daily_landing_counts",
    "late_arrivals",
    "late_flag",
    "monthly_term_counts",
    "publication_article_stats",
    "publication_word_counts",
    "with_publication_id",
]
