"""Drawing documents by importance against a plain version in one process; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from orderflow.llm.importance_sampling import resample, with_ranks


def plain(documents, target, percent, least):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    buckets = lambda t: [crc32(w.encode()) % 10_000 for w in split(t)]
    corpus, aim = (Counter(b for t in texts for b in buckets(t)) for texts in ([d[1] for d in documents], target))
    s, t = sum(corpus.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log(float(aim[b] + 1) * float(s + 10_000) / (float(corpus[b] + 1) * float(t + 10_000))))
    rows = {}
    for i, text in documents:
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        rows[i] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[: percent * len(long) // 100]):
        rows[i][3] = rank + 1
    return {i: tuple(r) for i, r in rows.items()}


def test_draw_equals_the_plain_version(spark):
    pick = random.Random(3)
    vocabulary = ["Alpha", "beta", "gam-ma", "naïve", "ÉTÉ", "漢字", "x1", "0", "delta_eps"] + [f"w{i}" for i in range(200)]
    texts = [None, "", " .,\n", "ß" * 5_000, "word " * 300_000] + [" ".join(pick.choices(vocabulary, k=pick.randrange(40))) for _ in range(400)]
    documents = list(enumerate(texts + texts[5:50]))
    target = ["alpha beta w3 w4 w5", None, "Naïve 漢字 x1 x1"]
    table = spark.createDataFrame([(i, t, "clash", 1.5) for i, t in documents], "doc_id bigint, text string, rank string, score double").repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=10).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(documents, target, 30, 10)
    assert len(found) == len(documents)
    assert resample(table.limit(0), table.limit(0)).count() == 0


def test_ranks_over_many_segments_and_ties(spark, tmp_path):
    rows = [(i if i else None, (i * 7919) % 50, i % 3 > 0) for i in range(20_000)]
    spark.createDataFrame(rows, "doc_id bigint, score bigint, eligible boolean").repartition(7).write.parquet(str(tmp_path / "scored"))
    scored = spark.read.parquet(str(tmp_path / "scored"))
    found = {r.doc_id: r["rank"] for r in with_ranks(scored, 5_000, segment_rows=640).collect() if r["rank"]}
    order = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0] or -1))[:5_000]
    assert found == {r[0]: i + 1 for i, r in enumerate(order)}
