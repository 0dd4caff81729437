"""Structured Streaming jobs over landing articles, revisions and requests.

Every job reads a stream, writes through a sink that is exactly-once across
restarts (the file sink's own log, or ``foreachBatch`` writes keyed by the
batch id so a replayed batch rewrites the same files), and keeps its
progress in a checkpoint folder passed by the caller.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmine.functions.time import day_end_utc, parse_day, utc_timestamp
from textmine.operators import revisions as rev
from textmine.operators.cleaning import clean_articles
from textmine.operators.index import explode_terms
from textmine.operators.monitoring import LATE_AFTER_DAYS, usable_flag
from textmine.operators.ranking import top_per_group
from textmine.plans import storage


def read_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` as a stream; new files are new input.

    ``pattern`` (a glob such as ``news_*.parquet``) limits the stream to the
    matching files of the folder. Files are taken oldest first, so a feed
    that lands files in time order is read in that order.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern is None:
        return reader.parquet(folder)
    return reader.option("basePath", folder).parquet(os.path.join(folder, pattern))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def article_ingest(stream: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Clean landing articles into the cleaned-articles table.

    Rows missing an id, title or content are dropped; the file sink's
    metadata log commits each micro-batch once, so a restart neither loses
    nor repeats rows."""
    cleaned = clean_articles(stream, extra=("source_file", "line_no", "landed_at"))
    return _start(cleaned.writeStream.format("parquet").option("path", out_path)
                  .outputMode("append"), checkpoint, available_now)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path)


def term_counts(stream: DataFrame, out_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Running corpus-wide term totals.

    The totals live in the stream's state store; each micro-batch writes the
    terms it changed, with their new totals, into partition ``batch=<id>``,
    so replaying a batch overwrites the same partition."""
    occurrences = explode_terms(stream.where(usable_flag()), keep=())
    totals = occurrences.groupBy("term").agg(F.count("*").alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out_path))

    return _start(totals.writeStream.outputMode("update").foreachBatch(write),
                  checkpoint, available_now)


def read_term_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest total of every term across the written batches."""
    return (spark.read.parquet(out_path).groupBy("term")
                 .agg(F.max_by("total", "batch").alias("total")))


def keyword_answers(requests: DataFrame, answers: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Answer search requests as they arrive from stored per-term answers
    ``(term, rank, id, tf, title)``: a stream-static join into a file sink,
    so each request is answered once even across restarts."""
    joined = (requests.select("request_id", F.col("word").alias("term"))
                      .join(answers, "term")
                      .select("request_id", "rank", "tf", "id", "title"))
    return _start(joined.writeStream.format("parquet").option("path", out_path)
                  .outputMode("append"), checkpoint, available_now)


def apply_revisions(revisions: DataFrame, state_path: str, quarantine_path: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge the revision feed into the stored article state as it arrives.

    Each micro-batch quarantines its invalid revisions (partition
    ``batch=<id>``) and merges the valid ones by event key, which is
    idempotent and independent of arrival order, so a late, older revision
    never overrides a newer event. The batch number is the run number of the
    stored state, so a replayed batch changes nothing. After a number of
    batches the state is written anew as a whole."""
    spark = revisions.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        (rev.quarantined_revisions(batch).withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(quarantine_path))
        changed, touched = rev.merge_events(storage.read_versioned(spark, state_path), batch)
        storage.apply_run(spark, state_path, "id", touched, changed, run=batch_id + 1)
        storage.merge_runs(spark, state_path)

    return _start(revisions.writeStream.foreachBatch(write), checkpoint, available_now)


def trending_rows(stream: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Counted rows of the trending report: usable rows with a valid
    publication day that landed less than ``late_days`` after its end."""
    day = parse_day("published")
    deadline = day_end_utc(day) + F.expr(f"INTERVAL {late_days} DAYS")
    return (stream.where(usable_flag())
                  .withColumn("day", day)
                  .where(F.col("day").isNotNull() & (utc_timestamp("landed_at") < deadline)))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into partition ``batch=<id>``; a replay
    of the batch overwrites exactly that partition."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def trending_terms(stream: DataFrame, state_path: str, out_path: str, checkpoint: str,
                   n: int = 10, late_days: int = LATE_AFTER_DAYS,
                   available_now: bool = True) -> StreamingQuery:
    """Top ``n`` terms per publication day from landing articles.

    Each micro-batch writes its per-(day, term) counts to
    ``<state_path>/counts`` and its latest landing time to
    ``<state_path>/marks``, both in partition ``batch=<id>``. A day is final
    once a row has landed ``late_days`` after its end: anything for that day
    arriving later is late by definition. Final days not yet emitted get
    their top ``n`` written to partition ``day=<day>`` of the output. Every
    write is keyed by batch or day, so a replayed batch is harmless.
    """
    spark = stream.sparkSession
    counts_path, marks_path = f"{state_path}/counts", f"{state_path}/marks"

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = trending_rows(batch, late_days)
        parts = (explode_terms(counted, keep=("day",)).groupBy("day", "term")
                 .agg(F.count("*").alias("total")))
        _write_batch(parts, counts_path, batch_id)
        _write_batch(batch.agg(F.max(utc_timestamp("landed_at")).alias("landed")),
                     marks_path, batch_id)
        counts = _read_if_written(spark, counts_path)
        if counts is None:
            return
        horizon = spark.read.parquet(marks_path).agg(F.max("landed")).scalar()
        closing = (counts.select("day").distinct()
                         .where(day_end_utc("day") + F.expr(f"INTERVAL {late_days} DAYS")
                                <= horizon))
        emitted = _read_if_written(spark, out_path)
        if emitted is not None:
            closing = closing.join(emitted.select("day").distinct(), "day", "left_anti")
        top = top_n_per_day(counts.join(closing, "day", "left_semi"), n)
        (top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day").parquet(out_path))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def top_n_per_day(partials: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` terms per day from per-batch partial counts."""
    totals = (partials.where(F.col("day").isNotNull()).groupBy("day", "term")
                      .agg(F.sum("total").alias("total")))
    return (top_per_group(totals, ["day"], [F.desc("total"), F.asc("term")], n)
            .select("day", "rank", "term", F.col("total").cast("bigint")))


def read_trending(spark: SparkSession, state_path: str, out_path: str, n: int = 10) -> DataFrame:
    """The trending report: emitted days as written, plus days still open
    computed from the counts seen so far."""
    counts = _read_if_written(spark, f"{state_path}/counts")
    emitted = _read_if_written(spark, out_path)
    if counts is None:
        return emitted.select("day", "rank", "term", "total") if emitted is not None else None
    if emitted is None:
        return top_n_per_day(counts, n)
    emitted = emitted.select("day", "rank", "term", "total")
    open_days = top_n_per_day(counts, n).join(emitted.select("day").distinct(), "day",
                                              "left_anti")
    return emitted.unionByName(open_days)
