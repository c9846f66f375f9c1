"""Drawing documents that look like a target text: importance weights from hashed words, then a draw without replacement.

A word's bucket gains weight by how much more often the target has it than the corpus.  A document's score is its weight plus noise that
depends on its id alone, so taking the highest scores draws documents in proportion to their weights.

The scores are ranked by regular sampling: each sorted run of rows gives elements at regular distances, these divide the order into segments
of about equal size, and the rows exchanged by segment are ranked there.  The counts of the segments before make the ranks exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import add_text_columns, text_groups
from orderflow.llm.benchmark_overlap import normal_words
from orderflow.session import stored_copy

BUCKETS = 10_000
#: Rows in a segment, about; one task ranks a segment.
SEGMENT_ROWS = 1_000_000
_SAMPLES_A_SEGMENT = 64
_PIECE_BYTES = 1 << 20
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def word_buckets(text: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of the text's words in order, in pieces of bounded size."""
    start, text = 0, text or b""
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE_BYTES)  # never cut a word
        end = gap.start() if gap else len(text)
        words = normal_words(text[start:end])
        yield np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
        start = end


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``bucket`` and ``n``: how many words of column ``text`` fall into each bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for group in text_groups(batch.column(0).to_pylist()):
                for text in group:
                    for buckets in word_buckets(text):
                        found += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used])], names=["bucket", "n"])

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame) -> list[int]:
    """For each bucket, 1000 times the log of its smoothed frequency in ``target`` over that in ``documents``, rounded down."""
    spark = documents.sparkSession
    counts = spark.range(BUCKETS).withColumnRenamed("id", "bucket")
    for name, texts in (("s", documents), ("t", target)):
        counts = counts.join(bucket_counts(texts).withColumnRenamed("n", name), "bucket", "left").fillna(0, [name])
    rows = counts.orderBy("bucket").collect()  # as many rows as buckets
    totals = spark.createDataFrame([(sum(r.s for r in rows), sum(r.t for r in rows))], "ss bigint, tt bigint")
    d = lambda name, more: F.col(name).cast("double") + more
    gain = F.floor(1000 * F.log(d("t", 1) * d("ss", BUCKETS) / (d("s", 1) * d("tt", BUCKETS))))
    table = spark.createDataFrame([tuple(r) for r in rows], "bucket bigint, s bigint, t bigint").join(F.broadcast(totals))
    return [r[0] for r in table.orderBy("bucket").select(gain).collect()]


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, from a hash of the seed and the id; a null id counts as an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _with_segments(rows: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """``rows`` with ``segment``: how many of the splitters (score and key, in order) stand before the row or are equal to it."""
    scores, keys = (np.array([s[i] for s in splitters], np.int64) for i in (0, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.concatenate([scores, batch.column("score").to_numpy()])
            key = np.concatenate([keys, batch.column("_key").to_numpy()])
            order = np.lexsort((key, -score))  # stable, so a splitter stands before the rows equal to it
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order < len(scores))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[len(scores) :])], names=[*batch.schema.names, "segment"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(assign, schema + ", segment bigint")


def with_ranks(scored: DataFrame, drawn: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``scored`` (a stored table with ``doc_id``, ``score`` and ``eligible``) with ``rank``: 1, 2, 3... for the ``drawn`` highest scores
    among eligible rows, ties to the smaller id (null first), and null for all others."""
    keyed = scored.withColumn("_key", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))))
    order = [F.desc("score"), F.asc("_key")]
    runs = keyed.where("eligible").select("score", "_key").sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    step = max(1, segment_rows // _SAMPLES_A_SEGMENT)
    # Runs start at different distances, so that together they sample the order evenly.
    samples = runs.where(F.pmod(F.col("_at") + F.xxhash64(F.shiftright("_at", 33)), F.lit(step)) == 0)
    numbered = samples.withColumn("_n", F.row_number().over(Window.orderBy(*order)))
    splitters = numbered.where(f"_n % {_SAMPLES_A_SEGMENT} = 0").orderBy("_n").select("score", "_key").collect()
    parts = _with_segments(keyed, [tuple(s) for s in splitters])
    sizes = {r.segment: r["count"] for r in parts.where("eligible").groupBy("segment").count().collect()}
    before, total = [], 0
    for segment in range(len(splitters) + 1):
        before.append((segment, total))
        total += sizes.get(segment, 0)
    starts = scored.sparkSession.createDataFrame(before, "segment bigint, _before bigint")
    last = max((s for s, start in before if start < drawn), default=-1)
    reached = F.col("eligible") & (F.col("segment") <= last)  # rows beyond the draw stay where they are
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("_before")
    ranked = parts.where(reached).join(F.broadcast(starts), "segment").withColumn("rank", place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = parts.where(~reached).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*scored.columns, "rank").unionByName(rest.select(*scored.columns, "rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features`` (words), ``weight``, ``score`` and ``rank`` of every document.

    Drawn, and so ranked, are ``percent`` of the documents that have ``least_words`` words, rounded down.  A null or empty text has no words
    and weight 0.  Rows with the same id get the same noise.  An empty target or corpus is as good as one without words.
    """
    gains = np.array(bucket_gains(documents, target), np.int64)

    def score(texts: list[bytes | None]) -> list[tuple]:
        return [tuple(map(sum, zip((0, 0), *((len(b), int(gains[b].sum())) for b in word_buckets(text))))) for text in texts]

    weighed = add_text_columns(documents, "n_features bigint, weight bigint", score, ["doc_id"])
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("eligible", F.col("n_features") >= least_words)
    scored = stored_copy(scored, "importance_scores")
    return with_ranks(scored, percent * scored.where("eligible").count() // 100).drop("eligible")


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
