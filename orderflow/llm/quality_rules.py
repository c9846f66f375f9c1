"""Quality rules for documents: a table of thresholds on text statistics, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW = 5
#: Shorter texts may hold no stop word by chance, so they have no stop-word ratio.
_ENOUGH_WORDS = 50
#: Languages whose running text is known to hold some of the stop words.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
#: The most frequent function words of these languages.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he his are this at from "
    "le la les de des du et un une est que dans pour sur pas qui au par plus se "
    "der die das und den von zu mit sich auf ist im dem nicht ein eine als auch es an "
    "el los las y en una por con no para su al lo como más o pero"
)


class Rule(NamedTuple):
    """A document fails when ``metric`` lies under ``least`` or over ``most`` (None: no limit)."""

    metric: str
    least: float | None = None
    most: float | None = None


#: A document that breaks one of these is never kept.
BASE_RULES = (Rule("n_words", least=10), Rule("repeat_word_ratio", most=0.2))
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_word_ratio", most=0.1),
    Rule("dup_line_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
)


def text_statistics(documents: DataFrame, keep: list[str], text: str = "text", lang: str = "lang") -> DataFrame:
    """``keep`` columns of ``documents`` and the statistics that rules can name.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in five-word windows that occur twice or more), and ratios of these.  A null or empty
    text has zeros, and ratios of 0.  ``stop_word_ratio`` is null for texts too short to judge, and where
    the column ``lang`` is absent, null or names a language whose stop words aren't known.
    """
    judged = F.col(f"`{lang}`").isin(*STOP_WORD_LANGUAGES) if lang in documents.columns else F.lit(False)
    kept = [F.col(f"`{c}`") for c in keep]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(_WORD))
    word = lambda i: F.get(F.col("_words"), i)
    parts = documents.select(
        *kept, F.regexp_extract_all(body, F.lit(_WORD), F.lit(0)).alias("_words"), lines.alias("_lines"),
        judged.alias("_judged"), F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )
    counted = parts.select(
        *kept, "_judged", "n_symbols", F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"), F.size("_words").cast("bigint").alias("n_words"), F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS.split()))).alias("_n_stop"),
        F.when(F.size("_words") > _WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - _WINDOW), lambda i: F.xxhash64(*(word(i + k) for k in range(_WINDOW)))
        )).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    # Windows sorted by hash: those with an equal neighbour occur more than once.
    ordered = counted.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    beside = lambda k: F.get(F.col("_sorted"), k)["h"]
    repeated = ordered.withColumn("_repeated", F.sort_array(F.transform(
        F.filter("_sorted", lambda s, k: F.coalesce(beside(k - 1) == s["h"], F.lit(False)) | F.coalesce(beside(k + 1) == s["h"], F.lit(False))),
        lambda s: s["i"],
    )))
    covered = F.aggregate(
        F.transform("_repeated", lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(F.col("_repeated"), k + 1) - p, F.lit(_WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n,
    )
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"), ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbol_word_ratio"), ratio("n_dup_lines", "_n_lines").alias("dup_line_ratio"),
        F.when(F.col("_judged") & (F.col("n_words") >= _ENOUGH_WORDS), F.col("_n_stop") / F.col("n_words")).alias("stop_word_ratio"),
    )


def breaks(rules: Sequence[Rule]) -> Column:
    """True where at least one rule of the table is broken; a null statistic breaks none."""
    limits = [F.col(r.metric) < r.least for r in rules if r.least is not None] + [F.col(r.metric) > r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a | F.coalesce(b, F.lit(False)), limits, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = text_statistics(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    failed = breaks(BASE_RULES)
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~breaks(RULES)).alias("kept"), "mean_word_chars", "symbol_word_ratio", "dup_line_ratio", "stop_word_ratio",
    )
