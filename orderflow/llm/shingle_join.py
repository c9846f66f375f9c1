"""Joining documents whose sets of word shingles overlap, by vertical partitioning.

Shingles are ordered globally, and the order is cut into fragments.  Each fragment is a task of its own that sees the slice of every set:

1. Every fragment counts how many of a set's shingles other sets hold too.  Summed over fragments, this rules out all sets that can't reach
   the threshold with any other, which in most collections are nearly all.
2. Of the rest, two sets are compared only if they share one of their rarest shingles.  Overlaps are counted by fragment and summed by pair.
   In groups of many similar sets, each is first compared with one hub; only sets that no link has joined to their hub's component are then
   compared with the others.  So groups of copies never expand into all pairs, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import add_text_columns, text_groups
from orderflow.llm.components import connected_components
from orderflow.llm.word_hashing import mix, shingle_sets
from orderflow.session import stored_copy

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
#: Shingles in a fragment, about: what a task sorts at once.
FRAGMENT_SHINGLES = 2_000_000
_PIECES = 8


def _set_id(shingles: np.ndarray) -> int:
    """Equal for equal sets.  Of six billion distinct sets, about one pair is expected to clash."""
    return int(mix(np.add.reduce(mix(shingles), dtype=np.uint64).reshape(1) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_summary(documents: DataFrame, words: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_shingles``, the size of the shingle set, and ``set_id``; 0 and null for texts without words."""
    summary = lambda texts: [(len(s), _set_id(s) if len(s) else None) for s in shingle_sets(texts, words)]
    return add_text_columns(documents, "n_shingles bigint, set_id bigint", summary, keep)


# A block holds slices of many sets: their number, then for each its id, whole size and count of values, then all values.


def _pack(ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray, *values: np.ndarray) -> bytes:
    return b"".join([np.uint64(len(ids)).tobytes(), ids.astype(np.int64).tobytes(), *(x.astype(np.uint32).tobytes() for x in (sizes, counts, *values))])


def _unpack(blocks: list[bytes], n_values: int = 1) -> list[np.ndarray]:
    """ids, sizes, counts and value arrays of all blocks, one after another."""
    parts = []
    for block in blocks:
        n = int(np.frombuffer(block, np.uint64, 1)[0])
        rest = np.frombuffer(block, np.uint32, offset=8 + 8 * n)
        parts.append([np.frombuffer(block, np.int64, n, 8), rest[:n], rest[n : 2 * n], *np.split(rest[2 * n :], n_values)])
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def _slices(documents: DataFrame, words: int, bits: int) -> DataFrame:
    """``fragment`` and ``block``: the sets of all documents, cut at the fragments' borders.  A task passes on equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for texts in text_groups(batch.column(0).to_pylist()):
                new = {i: s for s in shingle_sets(texts, words) if len(s) and (i := _set_id(s)) not in seen}
                if not new:
                    continue
                seen.update(new)
                ids, sizes = np.fromiter(new, np.int64, len(new)), np.fromiter(map(len, new.values()), np.int64, len(new))
                shingles, owner = np.concatenate(list(new.values())), np.repeat(np.arange(len(new)), sizes)
                fragment = (shingles >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
                order = np.argsort(fragment, kind="stable")
                value, owner = ((shingles << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)[order], owner[order]
                cuts = np.searchsorted(fragment[order], np.arange((1 << bits) + 1))
                blocks = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    held = np.bincount(owner[a:b], minlength=len(ids))
                    there = np.flatnonzero(held)
                    blocks.append(_pack(ids[there], sizes[there], held[there], value[a:b]))
                yield pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int32()), pa.array(blocks, pa.binary())], names=["fragment", "block"])

    return documents.select(F.col("text").cast("binary")).mapInArrow(run, "fragment int, block binary")


def _shared_by_bucket(slices: DataFrame, buckets: int) -> DataFrame:
    """Of each fragment, the shingles that two or more sets hold, with the number of these sets; dealt out by a hash of the set."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        fragment = key[0].as_py()
        ids, sizes, counts, values = _unpack(table.column("block").to_pylist())
        owner = np.repeat(np.arange(len(ids)), counts)
        _, first, same = np.unique(ids, return_index=True, return_inverse=True)
        once = (first[same] == np.arange(len(ids)))[owner]  # other tasks may have sent equal sets
        owner, values = owner[once], values[once]
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        edge = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        holders = np.empty(len(values), np.uint32)
        holders[order] = np.repeat(np.diff(edge), np.diff(edge))
        shared = holders > 1
        owner, values, holders = owner[shared], values[shared], holders[shared]
        bucket = ids[owner] % buckets
        order = np.argsort(bucket, kind="stable")
        owner, values, holders = owner[order], values[order], holders[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                held = np.bincount(owner[a:b] - owner[a:b].min())
                there = np.flatnonzero(held)
                whose = there + owner[a:b].min()
                rows.append((k, fragment, _pack(ids[whose], sizes[whose], held[there], values[a:b], holders[a:b])))
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary()))], names=["bucket", "fragment", "block"])

    return slices.groupBy("fragment").applyInArrow(run, "bucket int, fragment int, block binary")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that hold enough shared shingles to reach the threshold: ``set_id``, ``n`` (whole size), ``shingles`` (shared, rarest first)."""

    def run(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_pylist()
        ids, sizes, counts, values, holders = _unpack(blocks, 2)
        in_block = [int(np.frombuffer(b, np.uint64, 1)[0]) for b in blocks]
        fragment = np.repeat(np.repeat(np.array(table.column("fragment").to_pylist(), np.int64), in_block), counts)
        names, first, same = np.unique(ids, return_index=True, return_inverse=True)
        held, size = np.bincount(same, weights=counts).astype(np.int64), sizes[first].astype(np.int64)
        enough = 100 * held >= percent * size
        owner = np.repeat(same, counts)
        kept = enough[owner]
        shingles, owner, holders = (fragment[kept] << 32) | values[kept], owner[kept], holders[kept]
        order = np.lexsort((shingles, holders, owner))
        offsets = np.concatenate(([0], np.cumsum(held[enough])))
        lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(shingles[order], pa.int64())).cast(pa.list_(pa.int64()))
        return pa.table([pa.array(names[enough]), pa.array(size[enough]), lists], names=["set_id", "n", "shingles"])

    return shared.groupBy("bucket").applyInArrow(run, "set_id bigint, n bigint, shingles array<bigint>")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) with their sizes and ``both``, the size of the intersection: counted in each fragment and summed."""
    cut = sets.select("set_id", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(_PIECES - 1)), lambda k: F.filter("shingles", lambda s: F.pmod(s, F.lit(_PIECES)) == k)
    )).alias("piece", "part")).where(F.size("part") > 0)
    side = lambda x: cut.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), "piece", F.col("part").alias(f"part_{x}"))
    partial = pairs.join(side("a"), "a").join(side("b"), ["b", "piece"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("both"))
    return partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))


def _reaches(percent: int, n: Column, both: Column) -> Column:
    """Whether sets with ``n`` shingles, both sizes added, are linked if they share ``both``."""
    return 100 * both >= percent * (n - both)


def similar_sets(documents: DataFrame, total_shingles: int, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``node`` (a set_id) and ``component`` for the sets that are linked with another one."""
    bits = max(4, int(total_shingles / FRAGMENT_SHINGLES).bit_length())
    sets = stored_copy(_candidates(_shared_by_bucket(_slices(documents, words, bits), 1 << bits), percent), "candidates")
    linked = _reaches(percent, F.col("n_a") + F.col("n_b"), F.col("both"))
    held = F.size("shingles")
    rare = held - F.ceil(F.col("n") * percent / 100).cast("int") + 1  # two sets that reach the threshold share one of these
    postings = sets.select("set_id", "n", held.alias("held"), F.posexplode(F.slice("shingles", F.lit(1), rare)).alias("place", "shingle"))
    # The hub of a shingle is the set with the fewest shingles of its own.
    hubs = postings.groupBy("shingle").agg(
        F.min(F.struct((1 - F.col("held") / F.col("n")).alias("own"), "set_id", "n", "held")).alias("hub"), F.count(F.lit(1)).alias("sets")
    ).where("sets > 1").select("shingle", F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.held").alias("hub_held"))
    spokes = stored_copy(postings.join(hubs, "shingle").where("set_id <> hub"), "spokes")
    near = spokes.where(_reaches(percent, F.col("n") + F.col("hub_n"), F.least("held", "hub_held")))
    compared = stored_copy(_overlaps(near.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), sets), "overlaps")
    first = compared.where(linked).select("a", "b")
    joined = connected_components(first)
    label = lambda rows, of, name: rows.join(joined.toDF(of, name), of, "left").withColumn(name, F.coalesce(name, of))
    # What two sets share lies in their hub or outside it, and each part is at most what the smaller side has there.  Taking this shingle as
    # the rarest that they share (a pair is found at that one, if not here), it also lies in what is left of both.  Few pairs pass.
    known = spokes.join(compared.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), "both"), ["set_id", "hub"], "left").select(
        "shingle", "set_id", "hub", "n", (F.col("held") - F.col("place")).alias("left"), F.coalesce("both", "held").alias("inside"), F.coalesce(F.col("held") - F.col("both"), "held").alias("outside")
    )
    labelled = label(label(known, "set_id", "component"), "hub", "hub_component")
    most = F.least(F.least("x.inside", "y.inside") + F.least("x.outside", "y.outside"), "x.left", "y.left")
    others = labelled.where("component <> hub_component").alias("x").join(
        labelled.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & _reaches(percent, F.col("x.n") + F.col("y.n"), most),
    )
    rest = others.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    return connected_components(first.union(_overlaps(rest, sets).where(linked).select("a", "b")))


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``words``-word shingles share at least ``percent`` per cent of their union; a component is named
    by its smallest doc_id.  Documents with the same set are linked.  Those without words are linked with nothing.
    """
    summary = stored_copy(shingle_summary(documents, words, ["doc_id"]), "sets")
    classes = summary.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"))
    total = classes.agg(F.sum("n")).first()[0] or 0
    named = classes.join(similar_sets(documents, total, words, percent), F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(smallest, "component").select(F.col("set_id"), "component_id")
    return summary.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
