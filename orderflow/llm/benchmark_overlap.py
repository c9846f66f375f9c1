"""Finding passages of evaluation benchmarks in documents, in one pass over each text.

All windows of consecutive benchmark words form one Aho-Corasick automaton.  It runs over the normalised text (lower case, no punctuation),
with each word written as a code of three characters, and every find is mapped back to the offsets of its words in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import add_text_columns

#: Words are runs of digits, letters and any characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: The benchmark's words must fit in every task's memory; beyond this many bytes of text the scan refuses to start.
MOST_BENCHMARK_BYTES = 32 << 20


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def word_codes(texts: Iterable[bytes | None]) -> dict[bytes, str]:
    """A code of three characters for every word: the digits of its number, the first from an alphabet of its own, so finds start at words.

    Codes keep the automaton small, and its nodes narrow however many words there are.
    """
    numbers: dict[bytes, int] = {}
    for text in texts:
        for word in normal_words(text):
            numbers.setdefault(word, len(numbers))
    base = 1 + int(len(numbers) ** (1 / 3))
    return {word: chr(0x100 + n // base**2) + chr(0x2000 + n // base % base) + chr(0x2000 + n % base) for word, n in numbers.items()}


@lru_cache(maxsize=2)
def _automaton(items: Broadcast, words: int) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """Codes of the benchmark's words, and an automaton of each run of ``words`` words of an item, or of a shorter item whole.

    A find gives the window's length and the ids of the items that hold it.
    """
    codes = word_codes(text for _, text in items.value)
    automaton = ahocorasick.Automaton()
    for item, text in items.value:
        tokens = [codes[w] for w in normal_words(text)]
        found = min(words, len(tokens)), () if item is None else (item,)  # one object for all windows that no other item holds
        for i in range(max(1, len(tokens) - words + 1) if tokens else 0):
            window = "".join(tokens[i : i + words])
            size, holders = automaton.get(window, found)
            automaton.add_word(window, found if holders in ((), found[1]) else (size, tuple({*holders, *found[1]})))
    automaton.make_automaton()
    return codes, automaton


def _find(texts: list[bytes | None], benchmark: Broadcast, size: int) -> list[tuple]:
    codes, automaton = _automaton(benchmark, size)
    rows = []
    for text in texts:
        words = normal_words(text)
        runs, items = [], set()
        for end, (length, holders) in automaton.iter("".join([codes.get(w, "   ") for w in words])) if codes else ():
            items.update(holders)
            runs.append((end // 3 + 1 - length, end // 3 + 1))
        merged: list[list[int]] = []
        for first, last in sorted(runs):
            if merged and first <= merged[-1][1]:
                merged[-1][1] = max(last, merged[-1][1])
            else:
                merged.append([first, last])
        spans = []
        if merged:
            places = [m.span() for m in _WORD.finditer(text)]
            spans = [{"start": len(text[:a].decode()), "end": len(text[:b].decode())} for a, b in ((places[f][0], places[z - 1][1]) for f, z in merged)]
        rows.append((len(words), sum(z - f for f, z in merged), sorted(items), spans))
    return rows


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, words: int = 10, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (ids of the items found, sorted as strings)
    and ``spans`` (offsets in code points, end exclusive).

    A null or empty text has no words; benchmark items without words are never found, and one without an id
    counts in ``n_hit`` and ``spans`` only.
    """
    held = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = held.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; scan it in parts of at most {MOST_BENCHMARK_BYTES}")
    items = documents.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in held.collect()])
    return add_text_columns(
        documents, "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>",
        lambda texts: _find(texts, items, words), keep,
    )


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages of ten words, and of which items."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_text(documents, benchmark, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
