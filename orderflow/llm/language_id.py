"""Language identification in two steps: first the language family, then the language within it, by linear support vector machines.

Closely related languages share most letter sequences, so one classifier over all languages spends its weights on telling families apart.
Here each machine separates just two families, or two languages of one family, and the machines of a level vote.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import add_text_columns

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNKNOWN = "und"
DIMENSIONS = 1024
#: Texts to learn each language from, on average: the bound on what training reads, whatever the table's size.
SAMPLE_PER_LANGUAGE = 1000

_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)])
_SLOTS = np.random.default_rng(7).integers(0, DIMENSIONS, size=(3, 256), dtype=np.uint16)[:, _FOLD]


class LanguageModel(NamedTuple):
    """Languages by family, and a separating plane (weights, bias) for each pair: positive for the first of the pair."""

    families: dict[str, list[str]]
    planes: dict[tuple[str, str], tuple[np.ndarray, float]]


def letter_features(text: bytes | None) -> np.ndarray | None:
    """Square roots of hashed counts of three-byte sequences, as a unit vector; None for a text without a letter."""
    if not text or not _LETTER.search(text[:4096].decode("utf-8", "ignore")) and not _LETTER.search(text.decode("utf-8", "ignore")):
        return None
    data = np.frombuffer(b" %b " % text, dtype=np.uint8)
    slots = _SLOTS[0][data[:-2]] ^ _SLOTS[1][data[1:-1]] ^ _SLOTS[2][data[2:]]
    counts = np.sqrt(np.bincount(slots, minlength=DIMENSIONS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def train(labelled: DataFrame, families: Mapping[str, Sequence[str]] = FAMILIES, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the machines on ``text`` and ``lang`` of a sample: about ``sample_per_language`` texts each, picked by a hash of the text.

    Rows with a null language or a text without letters teach nothing.
    """
    usable = labelled.where("lang is not null and text is not null").select("text", "lang")
    rows = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, sample_per_language / n)))) if rows else F.lit(None)
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) if rows else usable.limit(0)
    family_of = {lang: family for family, langs in families.items() for lang in langs}
    features = add_text_columns(picked, "features array<float>", lambda texts: [(None if (x := letter_features(t)) is None else x.tolist(),) for t in texts], ["lang"])
    sample = features.where("features is not null").select("lang", array_to_vector("features").alias("features")).persist()
    members: dict[str, list[str]] = {}
    for row in sample.select("lang").distinct().orderBy("lang").collect():
        members.setdefault(family_of.get(row[0], row[0]), []).append(row[0])
    planes = {}
    for a, b in combinations(sorted(members), 2):
        planes[a, b] = _separate(sample, F.col("lang").isin(members[a]), F.col("lang").isin(members[b]))
    for langs in members.values():
        for a, b in combinations(langs, 2):
            planes[a, b] = _separate(sample, F.col("lang") == a, F.col("lang") == b)
    sample.unpersist()
    return LanguageModel(members, planes)


def _separate(sample: DataFrame, first: Column, second: Column) -> tuple[np.ndarray, float]:
    two = sample.where(first | second).select("features", first.cast("double").alias("label"))
    fitted = LinearSVC(maxIter=15, regParam=1e-4, standardization=False).fit(two)
    return fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept)


def _vote(names: Sequence[str], x: np.ndarray, model: LanguageModel) -> tuple[str, float]:
    """The name that wins most pairs (ties: the larger sum of margins), and its least margin."""
    if len(names) == 1:
        return names[0], np.inf
    margins: dict[str, list[float]] = {n: [] for n in names}
    for a, b in combinations(names, 2):
        weights, bias = model.planes[a, b]
        margin = float(weights @ x) + bias
        margins[a].append(margin)
        margins[b].append(-margin)
    best = max(names, key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
    return best, min(margins[best])


def predict(texts: list[bytes | None], model: LanguageModel) -> list[tuple[str, float]]:
    """(language, score from 0 to 1) of each text."""
    out = []
    for text in texts:
        x = letter_features(text)
        if x is None or not model.families:
            out.append((UNKNOWN, 0.0))
            continue
        family, sure = _vote(sorted(model.families), x, model)
        lang, also = _vote(model.families[family], x, model)
        out.append((lang, float(1 / (1 + np.exp(-2 * np.clip(min(sure, also), -20, 20))))))
    return out


def identify_languages(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; ``und`` and 0 where the text is null or has no letter.  Only the text is looked at."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(documents, "lang_pred string, score double", lambda texts: predict(texts, shared.value), keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(documents, train(documents.where(~held_out())), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
