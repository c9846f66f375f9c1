"""From raw documents to a training mix, in five stages.

Each stage works on all that the one before kept, written as a table in the shared work folder and read again, so a lost executor repeats at
most one stage.  Rows pass through whole: extra columns of the documents survive until the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.llm.benchmark_overlap import find_benchmark_text
from orderflow.llm.language_id import UNKNOWN, identify_languages, train
from orderflow.llm.personal_data import mask_personal_data, train_span_classifier
from orderflow.llm.shingle_join import near_duplicate_groups
from orderflow.llm.source_mixing import mix_sources
from orderflow.session import stored_copy


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``row``, which holds all columns whatever their names, and ``text``."""
    return docs.select(F.struct("*").alias("row"), "text")


def _with(docs: DataFrame, new: dict[str, Column]) -> list[Column]:
    """The columns of ``docs`` out of ``row``, with ``new`` values for those it names."""
    return [new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that can be told, and notes it where ``lang`` was null.  Those without text or letters go."""
    found = identify_languages(_whole_rows(docs), train(docs), ["row"]).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*_with(docs, {"lang": F.coalesce("row.lang", "lang_pred")}))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by id and text, so different texts under one id, or without an id, are documents of their own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    first = near_duplicate_groups(docs.select(key.alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    kept = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(first, "key", "left_semi")
    return kept.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("copy = 1").select("row.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    found = find_benchmark_text(_whole_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["row"])
    return found.where("n_hit = 0").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, such as ``<email>``, and counts the characters again."""
    found = mask_personal_data(_whole_rows(docs), train_span_classifier(docs))
    return found.select(*_with(docs, {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that all sources weigh as evenly as reading none more than four times allows."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("personal_data", without_personal_data),
    ("mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir), name)
    return docs
