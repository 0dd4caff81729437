"""Stages of the corpus pipeline on rows with repeated and missing ids.

All texts here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, copies string"


def made_up(seed):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=60))


def test_one_document_of_a_group_stays(spark):
    rows = [(i, made_up(i % 5), "en", "a", "clash") for i in range(12)] + [(None, made_up(99), None, None, None),
                                                                        (20, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, None, 20}


def test_a_unique_text_stays_beside_a_copy_with_its_id(spark):
    rows = [(9, made_up(1), "en", "a", "x"), (7, made_up(2), "en", "a", "unique"), (3, made_up(1), "en", "a", "first"),
            (7, made_up(1), "en", "a", "x"), (None, made_up(1), "en", "a", "x")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.copies for r in kept.collect()) == ["first", "unique"]


def test_repeated_ids_are_not_multiplied_by_mixing(spark):
    rows = [(7, made_up(1), "en", "a", "clash")] * 4 + [(None, made_up(2), "en", "b", "clash")] * 2
    docs = spark.createDataFrame(rows, DOCS)
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    found = [r.doc_id for r in mixed.collect()]
    assert 0 < found.count(7) <= 3 * 4 and 0 < found.count(None) <= 3 * 2


# Names that the operators behind the stages use for columns of their own.
CLASHING = ["loss", "n_bytes", "kept", "score", "lang_pred", "row_key", "row", "component_id", "copies", "size",
            "taken", "target", "n_tokens", "token_ids", "middle", "room"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    rows = [(i, made_up(i), "en", f"s{i % 2}") for i in range(40)]
    rows += [(None, made_up(50), None, None), (41, None, "en", "s0"), (42, "", None, "s1"), (43, "12 --", "en", None)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    return str(folder), spark.createDataFrame([(*r, *[f"{r[0]}-{c}" for c in CLASHING]) for r in rows], schema)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_stages_keep_the_columns_of_their_input(spark, corpus, stage):
    folder, docs = corpus
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    assert len(rows) > 20
    assert all(r[c] == f"{r.doc_id}-{c}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_encoding_takes_any_columns_and_an_empty_table(spark, corpus):
    folder, docs = corpus
    encoded = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert len(encoded) == docs.count() and encoded[41].n_tokens == 0 and encoded[3].n_tokens > 60
    assert corpus_pipeline.encode(spark, docs.limit(0), folder).collect() == []
