"""Approximate corpus statistics computed in one pass with mergeable
sketches: each task builds a partial sketch, and only sketches move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmine.operators.index import article_lengths

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_terms(terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size from term occurrences (HyperLogLog++ with
    relative standard deviation ``rsd``). Occurrences are not grouped first,
    so the only exchange is the per-task sketch."""
    return terms.agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("n_terms"))


def heavy_terms(tf: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Terms whose share of all occurrences is at least ``min_share``:
    ``(term, total)``.

    Totals are summed by a partial-then-final aggregate (memory per task is
    bounded and spills), and the share threshold sits midway between the
    share that must be reported and the share that must not, so every
    reported total is exact.
    """
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"))
    all_terms = tf.agg(F.sum("tf")).scalar()
    return totals.where(F.col("total") >= F.lit(min_share) * all_terms) \
        .select("term", F.col("total").cast("bigint"))


def approx_length_quantiles(tf: DataFrame, catalog: DataFrame, quantiles=QUANTILES,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of article length in terms (wordless articles
    count as 0): ``(q, n_terms)``. ``percentile_approx`` returns lengths that
    occur, with rank error at most N / ``accuracy``."""
    lengths = article_lengths(tf, catalog)
    est = lengths.agg(F.percentile_approx("n_terms", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("n_terms"))))
               .select(F.col("q").cast("double"), F.col("n_terms").cast("bigint")))
