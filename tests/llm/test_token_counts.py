"""Counts after edits equal those of encoding the new text anew."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.token_counts import index_tokens, recount_tokens

TEXTS = [None, "", "word " * 700, "a  b\n\n c " * 300, "x" * 3000, "é漢 it's 12,5 " * 200]


@pytest.mark.parametrize("at", [0, 249, 250, 251, 1000, 10**6])
def test_recount_equals_full_encoding(spark, at):
    edits = F.array(*(F.struct(F.lit(a).cast("bigint").alias("start"), F.lit(b).cast("bigint").alias("end"), F.lit(new).alias("replacement")) for a, b, new in ((at, at + 3, " n't  "), (at + 300, at + 900, None))))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string").withColumn("edits", edits)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in recount_tokens(index_tokens(docs)).collect():
        old = TEXTS[row.doc_id] or ""
        assert row.text == old[:at] + " n't  " + old[at + 3 : at + 300] + old[at + 900 :]
        assert row.token_tree[1] == len(tokenizer.encode(row.text, add_special_tokens=False).ids)


def edits_of(*edits):
    return "array(" + ", ".join(f"named_struct('start', {a}, 'end', {b}, 'replacement', {new})" for a, b, new in edits) + ")"


def test_long_insertions_are_cut_up_again(spark):
    """After a long text was put in, a small edit inside it encodes a few hundred characters, not all of them."""
    docs = spark.createDataFrame([(1, "some words here " * 100)], "doc_id bigint, text string")
    longer = recount_tokens(index_tokens(docs.selectExpr("*", edits_of(("700L", "700L", "repeat('more and more ', 3000)")) + " as edits")))
    again = recount_tokens(longer.selectExpr("*", edits_of(("20000L", "20003L", "'x'")) + " as edits")).first()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert again.token_tree[1] == len(tokenizer.encode(again.text, add_special_tokens=False).ids)
    assert len(again.text) == 1600 + 42000 - 2 and again.chars_encoded < 1000


def test_edits_with_nulls_and_columns_with_the_names_of_new_ones(spark):
    docs = spark.createDataFrame([(None, "abc def"), (2, None)], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "'mine' as segments", "1 as token_tree", "2 as chars_encoded", "3 as `a.b`")
    edits = edits_of(("cast(null as bigint)", "cast(null as bigint)", "'new '"), ("4L", "7L", "cast(null as string)"))
    found = recount_tokens(index_tokens(docs).selectExpr("*", edits + " as edits"))
    assert sorted(found.columns) == ["a.b", "chars_encoded", "doc_id", "segments", "text", "token_tree"]
    assert {(r.doc_id, r.text) for r in found.collect()} == {(None, "new abc "), (2, "new ")}
    assert recount_tokens(index_tokens(docs.limit(0)).selectExpr("*", edits + " as edits")).count() == 0
