"""Alerts for searches that found nothing: the first article that uses the word.

Articles and requests arrive as two streams in one query, so either side may
come first. Two stored tables hold what the match needs: the first use of every
term, and the requests still waiting for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmine.functions.text import TERM_PATTERN
from textmine.operators.articles import usable_articles
from textmine.operators.index import explode_terms
from textmine.operators.key_filter import rows_with_keys
from textmine.plans import storage
from textmine.session import new_table_path, stored

FIRST_USES = "term string, landed_at timestamp, id long, title string"
WAITING = "request_id long, term string, requested_at timestamp"


def new_alert_state(spark: SparkSession) -> str:
    """An empty state for :func:`search_alerts`; returns its folder."""
    folder = new_table_path(spark, "search_alerts")
    storage.write_versioned(spark.createDataFrame([], FIRST_USES), "first_uses", folder)
    storage.write_versioned(spark.createDataFrame([], WAITING), "waiting", folder)
    spark.createDataFrame([], "landed_at timestamp, batch long").write.parquet(f"{folder}/marks/start")
    spark.createDataFrame([], "request_id long, id long, title string, landed_at timestamp") \
        .write.parquet(f"{folder}/alerts/start")
    return folder


def _stored(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    return storage.read_versioned(spark, f"{folder}/{name}", key)


def _written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All batches of a table that has a folder for each."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/{name}")


def first_uses(news: DataFrame, known: DataFrame) -> DataFrame:
    """``term, landed_at, id, title`` of the first row that uses each term, for
    terms that ``known`` lacks or has from a row that is no earlier.

    Ties go to the smaller id, then the greater title. Titles are looked up only
    for terms that turn out to be new, which are few once the corpus has grown.
    Texts are not shuffled, as very many may have landed at one moment.
    """
    usable = usable_articles(news, "landed_at")
    earliest = explode_terms(usable, keep=("landed_at",)).groupBy("term").agg(F.min("landed_at").alias("landed_at"))
    old = known.select("term", F.struct("landed_at", "id", "title").alias("old"))
    fresh = stored(earliest.join(old, "term", "left")
                   .where(F.col("old").isNull() | (F.col("landed_at") <= F.col("old.landed_at"))), "fresh_terms")
    rows = rows_with_keys(usable, "landed_at", fresh.select("landed_at"))
    found = explode_terms(rows.withColumn("head", F.col("title")), keep=("landed_at", "id", "head"))
    best = (found.join(fresh, ["term", "landed_at"])
            .select("term", "landed_at", "id", F.col("head").alias("title"))
            .unionByName(fresh.where("old is not null").select("term", "old.*")))
    # Both numbers are turned round, so that the greatest is the earliest row with the smallest id.
    order = F.struct(F.bitwise_not(F.unix_micros("landed_at")).alias("t"), F.bitwise_not("id").alias("i"), "title")
    return (best.groupBy("term").agg(F.max_by(F.struct("landed_at", "id", "title"), order).alias("first"))
            .select("term", "first.*"))


def _alerts(waiting: DataFrame, uses: DataFrame) -> DataFrame:
    return (waiting.join(uses, "term").where(F.col("landed_at") > F.col("requested_at"))
            .select("request_id", "id", "title", "landed_at"))


def _can_be_term(word: str) -> Column:
    return F.col(word).rlike(f"^(?:{TERM_PATTERN})$") & (F.lower(word) == F.col(word))


def search_alerts(articles: DataFrame, requests: DataFrame, state: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Alert every request whose word is first used after it was asked.

    ``articles`` must arrive in order of ``landed_at``, ``requests`` in any
    order. A first use is certain once a later row has landed, since rows of the
    same moment may follow in the next batch; its alerts are written then, to a
    folder of the batch. :func:`read_alerts` adds those of the newest moment.
    ``state`` comes from :func:`new_alert_state` and is kept across restarts.
    The waiting requests are updated last and once a batch: a batch that is
    repeated finds the same requests, or is skipped if it was complete.
    """
    spark = articles.sparkSession
    both = (articles.select(F.struct("id", "title", "content", "landed_at").alias("article"))
            .unionByName(requests.select(F.struct("request_id", F.col("word").alias("term"), "requested_at")
                                         .alias("request")), allowMissingColumns=True))

    def write(batch: DataFrame, batch_id: int) -> None:
        run = batch_id + 1
        if run in storage.published_runs(spark, f"{state}/waiting"):
            return
        news = batch.where("article is not null").select("article.*")
        new = first_uses(news, _stored(spark, state, "first_uses", "term")).persist()
        storage.apply_run(spark, f"{state}/first_uses", "term", new, new, run)
        storage.merge_runs(spark, f"{state}/first_uses", key="term")
        new.unpersist()
        news.agg(F.max("landed_at").alias("landed_at")).withColumn("batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{state}/marks/{batch_id}")

        newest = _written(spark, state, "marks").agg(F.max("landed_at")).first()[0]
        certain = _stored(spark, state, "first_uses", "term").where(F.col("landed_at") < F.lit(newest))
        asked = batch.where("request is not null").select("request.*").where(_can_be_term("term"))
        waiting = _stored(spark, state, "waiting", "request_id")
        _alerts(waiting.unionByName(asked), certain).write.mode("overwrite").parquet(f"{state}/alerts/{batch_id}")
        left = asked.join(certain, "term", "left_anti")
        settled = waiting.join(certain, "term", "left_semi")
        storage.apply_run(spark, f"{state}/waiting", "request_id",
                          left.select("request_id").unionByName(settled.select("request_id")), left, run)
        storage.merge_runs(spark, f"{state}/waiting", key="request_id")

    writer = both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, state: str) -> DataFrame:
    """``request_id, id, title, landed_at``: the alerts written so far and those
    of articles that landed at the newest moment."""
    written = _written(spark, state, "alerts").select("request_id", "id", "title", "landed_at")
    return written.unionByName(_alerts(_stored(spark, state, "waiting", "request_id"),
                                       _stored(spark, state, "first_uses", "term")))
