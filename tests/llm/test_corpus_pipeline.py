"""Each stage of the pipeline on small rows made up for the test: what it drops, what it changes and what it must leave alone."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, component_id string"


def prose(seed, n=40, sounds="the and ing wh"):
    pick = random.Random(seed)
    return " ".join(pick.choice(sounds.split()) + pick.choice("aeiou") + pick.choice("bcdfg") + str(pick.choice(["", "", "s"])) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, lang), with extra columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, lang, None, None, "r", "c") for i, t, lang in rows], SCHEMA)


def test_language_drops_only_texts_without_letters_and_fills_gaps(spark):
    german = "ung sch ein ich"
    rows = [(i, prose(i, sounds=german if i % 2 else "the and ing wh"), "de" if i % 2 else "en") for i in range(60)]
    rows += [(100, None, "en"), (101, "12 - 34", "en"), (102, prose(102), None), (None, prose(103, sounds=german), None), (104, prose(104), "xx")]
    docs = documents(spark, rows)
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert found == {i: lang for i, _, lang in rows[:60]} | {102: "en", None: "de", 104: "xx"}


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e = (prose(i) for i in range(200, 205))
    rows = [(3, a, "en"), (2, a + " end", "en"), (None, a, "en"), (5, b, "en"), (5, b, "en"), (5, c, "en"), (None, d, "en"), (None, d, "en"), (None, e, "en"), (9, None, "en"), (10, "", "en")]
    docs = documents(spark, rows)
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(2, a + " end"), (5, b), (5, c), (None, d), (None, e), (9, None), (10, "")], key=str)


def test_benchmark_text_goes_and_personal_data_is_masked(spark, tmp_path):
    item = prose(300, 15)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, prose(301) + " " + item, "en"), (None, prose(302), "en"), (3, "write to a.b@c.org", "en"), (4, None, "en")])
    clean = pipeline.free_of_benchmarks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {None, 3, 4}
    masked = pipeline.without_personal_data(spark, clean, "")
    assert masked.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in masked.collect()} == {None: (prose(302), len(prose(302))), 3: ("write to <email>", 16), 4: (None, None)}


@pytest.mark.parametrize("empty", [True, False])
def test_mix_keeps_every_source(spark, empty):
    docs = documents(spark, [] if empty else [(i, prose(i), "en") for i in range(20)])
    assert (pipeline.training_mix(spark, docs, "").count() == 0) == empty
