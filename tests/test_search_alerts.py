"""Search alerts on worked rows: any cut of both streams, stops and restarts."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from textmine.plans import storage
from textmine.streaming import alerts
from textmine.streaming.jobs import read_stream

ARTICLE = "id string, title string, content string, landed_at timestamp"
REQUEST = "request_id long, word string, requested_at timestamp"


def at(minute):
    return datetime.datetime(2016, 1, 1, 0, minute)


# Two rows of minute 3 bring the word "comet"; the smaller id comes second.
ARTICLES = [("1", "Old", "amber", at(1)), ("9", "Late", "comet", at(3)), ("5", "Early", "Comet dune", at(3)),
            ("x", "Bad id", "ember", at(4)), ("4", None, "ember", at(4)), ("2", "Again", "comet", at(5)),
            ("7", "A", "fjord", at(6)), ("7", "B", "fjord", at(6))]
REQUESTS = [(1, "comet", at(2)), (2, "comet", at(3)), (3, "amber", at(2)), (4, "Comet", at(0)), (5, "ember", at(0)),
            (6, None, at(0)), (7, "fjord", at(5)), (8, "dune", at(1)), (9, "the", at(0)), (10, "comet", at(0))]
WANT = {(1, 5, "Early", at(3)), (10, 5, "Early", at(3)), (8, 5, "Early", at(3)), (7, 7, "B", at(6))}


def land(spark, folder, schema, rows):
    if rows:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def follow(spark, tmp_path, state):
    streams = [read_stream(spark, str(tmp_path / name), schema) for name, schema in
               (("articles", ARTICLE), ("requests", REQUEST))]
    alerts.search_alerts(*streams, state, str(tmp_path / "checkpoint")).awaitTermination()


@pytest.mark.parametrize("cuts", [[(8, 10)], [(2, 0), (2, 10), (8, 10)], [(0, 10), (2, 10), (7, 10), (8, 10)],
                                  [(8, 0), (8, 4), (8, 10)]])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, cuts):
    for name in ("articles", "requests"):
        (tmp_path / name).mkdir()
    state, seen = alerts.new_alert_state(spark), (0, 0)
    for cut in cuts:
        land(spark, tmp_path / "articles", ARTICLE, ARTICLES[seen[0]:cut[0]])
        land(spark, tmp_path / "requests", REQUEST, REQUESTS[seen[1]:cut[1]])
        follow(spark, tmp_path, state)
        seen = cut
    got = [tuple(r) for r in alerts.read_alerts(spark, state).collect()]
    assert len(got) == len(WANT) and set(got) == WANT


@pytest.mark.parametrize("table", ["first_uses", "waiting"])
def test_a_batch_that_stops_half_way_is_repeated(spark, tmp_path, monkeypatch, table):
    state = alerts.new_alert_state(spark)
    land(spark, tmp_path / "articles", ARTICLE, ARTICLES[:2])
    land(spark, tmp_path / "requests", REQUEST, REQUESTS)
    follow(spark, tmp_path, state)
    land(spark, tmp_path / "articles", ARTICLE, ARTICLES[2:])
    whole = storage.apply_run

    def stops(spark, path, *rest):
        if path.endswith(table):
            raise RuntimeError("stopped")
        whole(spark, path, *rest)

    monkeypatch.setattr(storage, "apply_run", stops)
    with pytest.raises(StreamingQueryException):
        follow(spark, tmp_path, state)
    monkeypatch.setattr(storage, "apply_run", whole)
    follow(spark, tmp_path, state)
    got = [tuple(r) for r in alerts.read_alerts(spark, state).collect()]
    assert len(got) == len(WANT) and set(got) == WANT


def test_texts_of_one_moment_are_not_brought_together(spark, tmp_path, capsys):
    land(spark, tmp_path / "articles", ARTICLE, ARTICLES)
    known = spark.createDataFrame([("amber", at(0), 3, "Older")], alerts.FIRST_USES)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        uses = alerts.first_uses(spark.read.parquet(str(tmp_path / "articles")), known)
        capsys.readouterr()
        uses.explain()
        assert "hashpartitioning(landed_at#" not in capsys.readouterr().out
        got = {r.term: (r.id, r.title) for r in uses.collect()}
        assert got["comet"] == (5, "Early") and got["fjord"] == (7, "B") and "amber" not in got
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
