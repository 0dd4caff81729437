"""Operators on small hand-built articles with hand-derived answers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textmine.functions.text import clean_text, clean_text_punct
from textmine.operators import index as ix
from textmine.operators import search
from textmine.operators.articles import article_count
from textmine.operators.cleaning import (clean_articles, clean_articles_punct)
from textmine.plans.file_jobs import clean_files_to_tsv
from textmine.sources.csv import csv_scan, csv_scan_inferred

CORE = [
    ("1", "Spark Engines", "Spark runs fast; spark scales. Data, data & DATA!"),
    ("2", "Data Lakes", "A lake holds data. Spark reads the lake."),
    ("3", "Cooking Pasta", "Boil the water, add 2 cups of pasta."),
    ("4", "U.S. Data", "We didn't see the café's data in 2016."),
    ("5", "Fast Engines", "Engines move data fast."),
    ("6", "Water", "Water data fills the lake."),
    ("7", "Spark", "Spark data"),
]

# Made-up dirty rows: a repeated id, titles that clean to nothing, nulls,
# an id that does not parse and a wordless article.
DIRTY = [
    ("14", "Beta one", "beta"),
    ("10", "The", "alpha beta"),
    ("11", "Of A", "alpha gamma"),
    ("12", None, "alpha"),
    ("13", "Alpha", None),
    ("abc", "Alpha", "alpha alpha"),
    ("15", "!!!", "123"),
    ("14", "Beta two", "alpha beta"),
]

SCHEMA = "id string, title string, content string"


@pytest.fixture(scope="module")
def core(spark):
    return ix.build_index(spark.createDataFrame(CORE, SCHEMA))


@pytest.fixture(scope="module")
def dirty(spark):
    return ix.build_index(spark.createDataFrame(DIRTY, SCHEMA))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def ranked(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_core_vectors(core):
    tf, catalog = core
    vectors = {r["id"]: [(t["term"], t["tf"]) for t in r["terms"]]
               for r in ix.article_vectors(tf, catalog).collect()}
    assert vectors[1] == [("data", 3), ("spark", 3), ("engines", 1), ("fast", 1), ("runs", 1),
                          ("scales", 1)]
    assert vectors[4] == [("data", 2), ("caf", 1), ("didn", 1), ("see", 1)]


def test_core_search(core):
    tf, catalog = core
    assert ranked(search.term_postings(tf, "data"), "id", "tf") == \
        [(1, 3), (2, 2), (4, 2), (5, 1), (6, 1), (7, 1)]
    assert ranked(search.keyword_search(tf, catalog, "data"), "tf", "id", "title") == \
        [(3, 1, "Spark Engines"), (2, 2, "Data Lakes"), (2, 4, "U.S. Data"),
         (1, 5, "Fast Engines"), (1, 6, "Water")]
    assert search.keyword_search(tf, catalog, "Data").count() == 0
    assert search.keyword_search(tf, catalog, "the").count() == 0


def test_core_word_count(core):
    tf, _ = core
    top = ix.corpus_word_count(tf).orderBy(F.desc("total"), "term").limit(3)
    assert rows(top, "term", "total") == [("data", 10), ("spark", 6), ("engines", 3)]


def test_two_cleaners(spark):
    texts = ["The price rose 3.5% in 2016, to $1,200.", "“Well-known” café — plan B...",
             "We didn’t tag #data", "We'll go, don't stop", "The a I"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows(df.select(clean_text("t").alias("a"), clean_text_punct("t").alias("b")), "a", "b")
    assert got == [("price rose", "price rose 3.5 2016 1,200"),
                   ("well known caf plan", "well-known café plan b"),
                   ("didn tag data", "tag # data"),
                   ("ll go stop", "go stop"),
                   ("", "")]


def test_clean_articles_keeps_null_ids_and_drops_missing_text(spark):
    df = spark.createDataFrame(DIRTY, SCHEMA)
    got = sorted(rows(clean_articles(df), "id", "title", "content"), key=repr)
    assert (None, "alpha", "alpha alpha") in got
    assert len(got) == 6


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame(CORE, SCHEMA)
    once = clean_articles(df)
    twice = clean_articles(once.select(F.col("id").cast("string").alias("id"), "title", "content"))
    assert sorted(rows(once, "id", "title", "content")) == sorted(rows(twice, "id", "title", "content"))


def test_index_laws(core):
    tf, catalog = core
    flat = ix.inverted_index(tf).select("term", F.explode("postings").alias("p")) \
        .select("p.id", "term", "p.tf")
    vec = ix.article_vectors(tf, catalog).select("id", F.explode("terms").alias("t")) \
        .select("id", "t.term", "t.tf")
    base = sorted(rows(tf, "id", "term", "tf"))
    assert sorted(rows(flat, "id", "term", "tf")) == base == sorted(rows(vec, "id", "term", "tf"))


CSV_TEXT = (
    'id,title,content\n'
    '1,Plain,one line\n'
    '2,"Comma, title","she said ""yes"", then left"\n'
    '3,Broken,"first line\nsecond, third, fourth"\n'
    '4,,no title\n'
    '5, Padded, leading blanks\n'
)


def test_csv_quoting(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write(CSV_TEXT)
    assert csv_scan(spark, folder).count() == 6
    whole = csv_scan(spark, folder, multiLine=True, escape='"')
    assert whole.count() == 5
    by_id = {r["id"]: r for r in whole.collect()}
    assert by_id["2"]["content"] == 'she said "yes", then left'
    assert by_id["4"]["title"] is None
    inferred = csv_scan_inferred(spark, folder)
    assert dict(inferred.dtypes)["id"] == "bigint"


def test_folder_to_tsv(spark):
    folder = tempfile.mkdtemp(prefix="tsv-in-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,title,extra,content\n1, The Title!,x, The cats sat.\n2,No body,x,\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write('id,title,extra,content\n3,Other,y,"Dogs, 2 of them"\n')
    before = sorted(os.listdir(folder))
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-out-"), "out")
    got = clean_files_to_tsv(spark, folder, out, header_columns=("id", "title", "extra", "content"))
    assert sorted(rows(got, "source_file", "id", "title", "content")) == \
        [("a.csv", "1", "The Title!", "cats sat"), ("b.csv", "3", "Other", "dogs 2")]
    assert sorted(os.listdir(folder)) == before
    assert sorted(d for d in os.listdir(out) if d.startswith("source_file=")) == \
        ["source_file=a.csv", "source_file=b.csv"]


def test_file_with_other_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="tsv-bad-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("title,id,extra,content\nx,1,y,z\n")
    with pytest.raises(ValueError):
        clean_files_to_tsv(spark, folder, os.path.join(folder + "-out", "o"),
                           header_columns=("id", "title", "extra", "content"))
