"""The stored search index over several updates. Articles and revisions are
made up for the tests."""

from datetime import datetime, timedelta

import pytest

from textmine.operators import index as ix
from textmine.plans import search_index, storage

START = datetime(2020, 1, 1)
NEWS = "id string, title string, content string, landed_at timestamp"
REVISIONS = ("revision_id long, article_id long, op string, title string, content string, "
             "changed_at timestamp, received_at timestamp")


def day(n):
    return START + timedelta(days=n)


@pytest.fixture(scope="module")
def news(spark):
    return spark.createDataFrame([(str(i), f"Title{'abc'[i % 3]} {i}", "river bank " * i + "stone", day(0))
                                  for i in range(1, 9)], NEWS)


@pytest.fixture(scope="module")
def revisions(spark):
    rows = [(1, 8, "delete", None, None, day(1), day(1)), (2, 7, "upsert", "New seven", "stone", day(2), day(2)),
            (3, 20, " UPSERT", "Twenty", "river river river", day(3), day(3)),
            (4, 7, "upsert", "Late seven", "river " * 40, day(1), day(4)),  # older than revision 2
            (5, 8, "upsert", "Eight again", "river " * 9, day(5), day(5)), (6, 6, "delete", None, None, day(6), day(6)),
            (7, 5, "upsert", None, "no title", day(7), day(7)), (8, 20, "delete", None, None, day(8), day(8)),
            (9, 4, "upsert", "Four", "stone stone", day(9), day(9))]
    return spark.createDataFrame(rows + rows[:2], REVISIONS)


def answers(spark, index):
    asked = spark.createDataFrame([(1, "river"), (2, "stone"), (3, "River"), (4, None), (5, "river")],
                                  "request_id long, word string")
    return sorted(map(tuple, search_index.answer_searches(spark, index, asked).collect()))


def test_answers_follow_the_revisions(spark, news, revisions):
    index = search_index.create(news)
    assert [r[2:4] for r in answers(spark, index) if r[0] == 1] == [(8, 8), (7, 7), (6, 6), (5, 5), (4, 4)]
    search_index.update(spark, index, revisions)
    river = [(1, 9, 8, "Eight again"), (2, 5, 5, "Titlec 5"), (3, 3, 3, "Titlea 3"), (4, 2, 2, "Titlec 2"),
             (5, 1, 1, "Titleb 1")]
    stone = [(1, 2, 4, "Four"), (2, 1, 1, "Titleb 1"), (3, 1, 2, "Titlec 2"), (4, 1, 3, "Titlea 3"),
             (5, 1, 5, "Titlec 5")]
    assert answers(spark, index) == [(q, *r) for q, rows in ((1, river), (2, stone), (5, river)) for r in rows]


def test_cuts_and_repeats_do_not_matter(spark, news, revisions):
    once, often = search_index.create(news), search_index.create(news)
    search_index.update(spark, once, revisions)
    for cut in (1, 2, 2, 5, 9):
        search_index.update(spark, often, revisions.where(revisions["received_at"] <= day(cut)), merge_after=2)
    for read in (search_index.term_counts, search_index.titles, search_index.postings):
        assert sorted(map(tuple, read(spark, often).collect())) == sorted(map(tuple, read(spark, once).collect()))
    assert answers(spark, often) == answers(spark, once)


def test_a_stopped_update_is_caught_up(spark, news, revisions, monkeypatch):
    whole, stopped = search_index.create(news), search_index.create(news)
    search_index.update(spark, whole, revisions)
    with monkeypatch.context() as patch:
        patch.setattr(search_index, "catch_up", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            search_index.update(spark, stopped, revisions)
    search_index.update(spark, stopped, revisions)
    assert answers(spark, stopped) == answers(spark, whole)


def test_many_runs_are_merged(spark):
    def table(values):
        return spark.createDataFrame(values, "id long, term string")

    path = storage.write_versioned(table([(1, "a"), (2, "b")]), "merged")
    for n in range(1, 7):
        storage.apply_run(spark, path, "id", table([(1, "")]), table([(1, f"a{n}")]), run=n)
        storage.merge_runs(spark, path, after=2)
    assert storage.stored_rows(spark, path).select("run").distinct().count() <= 3
    storage.apply_run(spark, path, "id", table([(1, "")]), table([(1, "old")]), run=3)  # repeated
    assert sorted(map(tuple, storage.read_versioned(spark, path).collect())) == [(1, "a6"), (2, "b")]


def test_posting_blocks_flatten_to_the_counts(spark, monkeypatch):
    monkeypatch.setattr(ix, "BLOCK_POSTINGS", 8)
    tf = spark.createDataFrame([(i, "word", i % 7 + 1) for i in range(50)] + [(3, "rare", 2)],
                               "id long, term string, tf long")
    blocks = ix.posting_blocks(tf).orderBy("term", "block").collect()
    assert all(len(b.postings) <= 8 and b.most == b.postings[0].tf for b in blocks)
    found = [(b.term, p.id, p.tf) for b in blocks for p in b.postings]
    assert found == sorted([(t, i, n) for i, t, n in tf.collect()], key=lambda r: (r[0], -r[2], r[1]))
