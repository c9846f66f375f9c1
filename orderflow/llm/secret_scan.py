"""Finding credentials in documents with many patterns at the cost of few: a trigram index picks the texts worth a regex.

Each pattern's parse tree yields the literal strings that any match must hold, and these a Boolean query of trigrams.  Every batch of
documents gets an inverted index (trigram to texts); posting lists are joined and intersected as the query says, and only the texts left are
searched.  A pattern without mandatory trigrams, such as a long run of hexadecimal digits, is searched in every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from re import _constants as ops
from re import _parser as regex_tree
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import add_text_columns


class SecretRule(NamedTuple):
    """A kind of secret: its pattern, and the least length of group ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Published formats of access tokens and keys.
TOKEN_RULES = (
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    SecretRule("payment_key", r"[sr]k_live_[A-Za-z0-9]+", 0, 24),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 40),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What a text must hold for ``pattern`` to match: all clauses, each by one of its sets of trigrams (lower case).

    An empty list means that no trigram is mandatory.
    """
    clauses: list[set[str]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s.encode()) >= 3 for s in strings):
            clauses.append(strings)
        return {""}

    def walk(items, strings: set[str]) -> set[str]:
        """``strings``: all texts that may stand just before the items since the last gap; returns those just before what follows."""
        for op, value in items:
            if op is ops.LITERAL:
                ends = {chr(value).lower()}
            elif op is ops.SUBPATTERN:
                strings = walk(value[3], strings)
                continue
            elif op is ops.BRANCH:
                ends = {s for branch in value[1] if (found := fixed(branch)) is not None for s in found} if all(fixed(b) is not None for b in value[1]) else None
            else:
                ends = fixed([(op, value)])
            if ends is None or len(strings) * len(ends) > _MOST_STRINGS:
                strings = close(strings)
            else:
                strings = {a + b for a in strings for b in ends}
        return strings

    def fixed(items) -> set[str] | None:
        """All texts that the items match, if few."""
        texts = {""}
        for op, value in items:
            if op is ops.LITERAL:
                ends = {chr(value).lower()}
            elif op is ops.SUBPATTERN:
                ends = fixed(value[3])
            elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
                ends = {chr(c).lower() for _, c in value}
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
                ends = None if (once := fixed(value[2])) is None else once | {""}
            elif op is ops.BRANCH:
                parts = [fixed(b) for b in value[1]]
                ends = None if None in parts else set().union(*parts)
            else:
                ends = None
            if ends is None or len(texts) * len(ends) > _MOST_STRINGS:
                return None
            texts = {a + b for a in texts for b in ends}
        return texts

    close(walk(regex_tree.parse(pattern), {""}))
    return [[frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.encode() for s in sorted(strings))] for strings in clauses]


class _TrigramIndex:
    """Posting lists, for a batch of texts, of the trigrams that the rules ask for."""

    def __init__(self, trigrams: Sequence[bytes]):
        self.number = {t: i + 1 for i, t in enumerate(trigrams)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for trigram, i in self.number.items():
            self.table[int.from_bytes(trigram)] = i

    def postings(self, texts: list[bytes]) -> dict[bytes, np.ndarray]:
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n\n\n", dtype=np.uint8)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        found = []
        for at in range(0, len(data) - 2, 1 << 20):
            piece = data[at : at + (1 << 20) + 2].astype(np.uint32)
            kind = self.table[piece[:-2] << 16 | piece[1:-1] << 8 | piece[2:]]
            where = np.flatnonzero(kind)
            found.append(np.unique(kind[where].astype(np.int64) * len(starts) + np.searchsorted(starts, where + at, side="right") - 1))
        kind, text = np.divmod(np.unique(np.concatenate(found)), len(starts))
        return {t: text[np.searchsorted(kind, i) : np.searchsorted(kind, i + 1)] for t, i in self.number.items()}


@lru_cache(maxsize=4)
def _compiled(rules: tuple[SecretRule, ...]):
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = sorted({t for query in queries for clause in query for trigrams in clause for t in trigrams})
    return [re.compile(r.pattern, re.ASCII) for r in rules], queries, _TrigramIndex(wanted)


def find_secrets(texts: list[bytes | None], rules: tuple[SecretRule, ...]) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of every secret in each text, by start, then in the order of the rules."""
    patterns, queries, index = _compiled(rules)
    texts = [t or b"" for t in texts]
    postings = index.postings(texts)
    decoded = [t.decode("utf-8", "replace") for t in texts]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
        candidates = np.arange(len(texts))
        for clause in query:
            any_of = [np.array(sorted(set.intersection(*(set(postings[t].tolist()) for t in trigrams))), dtype=np.int64) for trigrams in clause]
            candidates = np.intersect1d(candidates, np.concatenate(any_of))
        for i in candidates.tolist():
            found[i] += [(m.start(), order, m.end()) for m in pattern.finditer(decoded[i]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [[(start, end, rules[order].kind) for start, order, end in sorted(spans)] for spans in found]


def scan_secrets(documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + TOKEN_RULES, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``secrets``: array of (start, end, kind), offsets in code points, end exclusive.

    Matches of one kind don't overlap; different kinds may.  A null or empty text has none.
    """
    rules = tuple(rules)
    return add_text_columns(
        documents, "secrets array<struct<start:bigint,end:bigint,kind:string>>",
        lambda texts: [([{"start": a, "end": b, "kind": k} for a, b, k in spans],) for spans in find_secrets(texts, rules)], keep,
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the basic kinds, and all spans as ``kind:start:end``."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
    base = [r.kind for r in BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kinds: lambda s: s["kind"].isin(kinds)
    return found.select(
        "doc_id",
        *(F.size(F.filter("secrets", of_kind([k]))).cast("bigint").alias(f"n_{k}") for k in base),
        F.sha2(joined(F.filter("secrets", of_kind(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
