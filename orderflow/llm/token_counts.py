"""Token counts that follow edits: after a change, only the text around it is encoded again.

A document is cut into segments at places where no token can cross: before a single space between two other characters.  The segments' counts
are the leaves of a tree of sums.  An edit re-encodes the segments it touches, with the neighbour whose border it comes close to, and
updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: How byte-pair vocabularies of this family split text into words first.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 250
_BORDER = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.value.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def segment_lengths(text: str, least: int = SEGMENT_CHARS) -> list[int]:
    """Characters of each segment: cut at the first border after every ``least`` characters."""
    cuts = [0]
    while cuts[-1] + least < len(text) and (border := _BORDER.search(text, cuts[-1] + least)):
        cuts.append(border.start())
    return [b - a for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def sum_tree(leaves: list[int]) -> list[int]:
    """The tree as a list: the total at 1, the children of i at 2i and 2i + 1, and the leaves in the last half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for i in range(width - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def apply_edit(text: str, lengths: list[int], tree: list[int], start: int, end: int, new: str, count) -> tuple[str, int]:
    """Replace text[start:end] by ``new``, changing ``lengths`` and ``tree`` in place; returns the text and the characters encoded again."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    ends = list(accumulate(lengths))
    touches = [i for i, (size, stop) in enumerate(zip(lengths, ends, strict=True)) if stop - size <= end + 1 and stop >= start - 1]
    first, last = touches[0], touches[-1]
    begin = ends[first] - lengths[first]
    region = text[begin:start] + new + text[end : ends[last]]
    sizes = segment_lengths(region)
    cuts = [0, *accumulate(sizes)]
    values = [count(region[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    width, free = len(tree) // 2, last - first + 1 - len(sizes)
    if free < 0:  # much new text needs more leaves than there were: the sums are made anew, from counts that are known
        leaves = tree[width : width + len(lengths)]
        lengths[first : last + 1], leaves[first : last + 1] = sizes, values
        tree[:] = sum_tree(leaves)
    else:
        for i, size, value in zip(range(first, last + 1), sizes + [0] * free, values + [0] * free, strict=True):
            lengths[i] = size
            at, change = width + i, value - tree[width + i]
            while at:
                tree[at] += change
                at //= 2
    return text[:start] + new + text[end:], len(region)


def _vocabulary(documents: DataFrame, ranks_file: str | None) -> Broadcast:
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def index_tokens(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``documents`` with ``segments`` (characters of each) and ``token_tree``, whose second entry is the document's count.

    ``ranks_file``, read where the job is started, holds the vocabulary's byte pairs by rank; by default one of those in the folder that
    TOKENIZER_DIR names.  A null text counts as empty, with no tokens.  Columns of ``documents`` with the names of the new ones are replaced.
    """
    ranks = _vocabulary(documents, ranks_file)

    @pandas_udf("segments array<int>, token_tree array<bigint>")
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        for texts in batches:
            rows = []
            for text in texts:
                lengths = segment_lengths(text)
                cuts = [0, *accumulate(lengths)]
                rows.append((lengths, sum_tree([len(encode(text[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])))
            yield pd.DataFrame(rows, columns=["segments", "token_tree"])

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("segments", "token_tree")]
    return documents.select(*rest, index(F.coalesce("text", F.lit(""))).alias("_index")).select(*rest, "_index.*")


def recount_tokens(indexed: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """An ``index_tokens`` table after the edits in its column ``edits``: array of (start, end, replacement), in characters of the old text.

    Updates ``text``, ``segments`` and ``token_tree``, and adds ``chars_encoded``.  Edits must not overlap; those beyond the text's end apply
    at its end.  Null edits change nothing, a null replacement deletes, a null start is the text's start and a null end the edit's start.
    """
    ranks = _vocabulary(indexed, ranks_file)

    @pandas_udf("text string, segments array<int>, token_tree array<bigint>, chars_encoded bigint")
    def recount(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for text, segments, tree, edits in zip(*batch, strict=True):
                segments, tree, encoded = list(map(int, segments)), list(map(int, tree)), 0
                for edit in sorted(edits, key=lambda e: -e["start"]):  # from the end, so that earlier offsets stay right
                    text, size = apply_edit(text, segments, tree, edit["start"], edit["end"], edit["replacement"], lambda t: len(encode(t)))
                    encoded += size
                rows.append((text, segments, tree, encoded))
            yield pd.DataFrame(rows, columns=["text", "segments", "token_tree", "chars_encoded"])

    def filled(edit: Column) -> Column:
        start = F.coalesce(edit["start"], F.lit(0))
        return F.struct(start.alias("start"), F.coalesce(edit["end"], start).alias("end"), F.coalesce(edit["replacement"], F.lit("")).alias("replacement"))

    edits = F.coalesce("edits", F.array().cast(indexed.schema["edits"].dataType))
    edits = F.transform(F.filter(edits, lambda e: e.isNotNull()), filled)
    new = recount(F.coalesce("text", F.lit("")), "segments", "token_tree", edits)
    rest = [F.col(f"`{c}`") for c in indexed.columns if c not in ("text", "segments", "token_tree", "edits", "chars_encoded")]
    return indexed.select(*rest, new.alias("_new")).select(*rest, "_new.*")
