"""Cleaning, validation and monitoring jobs over delivered articles."""

from __future__ import annotations


from textmine.operators import articles as art
from textmine.operators import cleaning, duplicates, monitoring
from textmine.plans.index_jobs import write_table
from textmine.sources.tables import news_articles, publications


def _news(spark, base_dir):
    return news_articles(spark, base_dir)


def clean_articles(spark, base_dir):
    """The cleaned articles table, written and returned."""
    return write_table(cleaning.clean_articles(_news(spark, base_dir)), "clean_articles")


def clean_articles_punct(spark, base_dir):
    """Every delivered row cleaned by the punctuation-aware cleaner."""
    return cleaning.clean_articles_punct(_news(spark, base_dir))


def article_rejects(spark, base_dir):
    """Unusable delivered rows with the reason, written as a quarantine
    table."""
    return write_table(art.article_rejects(news_articles(spark, base_dir)), "article_rejects")


def dedupe_articles(spark, base_dir):
    """One current row per article id, written and returned."""
    return write_table(art.dedupe_articles(news_articles(spark, base_dir)), "articles_deduped")


def repeated_article_ids(spark, base_dir):
    """Ids delivered more than once, with their number of versions."""
    return art.repeated_article_ids(news_articles(spark, base_dir))


def duplicate_content_groups(spark, base_dir):
    """Articles with exactly the same cleaned content under different ids."""
    return duplicates.duplicate_content_groups(_news(spark, base_dir))


def daily_landing_counts(spark, base_dir):
    """Rows landed per day and publication."""
    return monitoring.daily_landing_counts(news_articles(spark, base_dir),
                                           publications(spark, base_dir))


def late_arrivals(spark, base_dir):
    """Late-landing share per publication."""
    return monitoring.late_arrivals(news_articles(spark, base_dir), publications(spark, base_dir))


def publication_article_stats(spark, base_dir):
    """Rows, articles and average length per publication."""
    return monitoring.publication_article_stats(_news(spark, base_dir),
                                                publications(spark, base_dir))


def publication_word_counts(spark, base_dir):
    """The ten most used terms of each publication."""
    return monitoring.publication_word_counts(_news(spark, base_dir),
                                              publications(spark, base_dir))


def monthly_term_counts(spark, base_dir):
    """Term usage per landing month."""
    return monitoring.monthly_term_counts(_news(spark, base_dir))


