"""A manifest of digests that proves single rows of a dataset: one hash tree for each source, and one over their roots.

Nodes are addressed by content: a record holds a digest and those of its children.  Records lie together in blocks of eight levels, the
subtree above 3**8 leaves, so a tree of any size takes a few passes.  A request for a leaf descends from the root by the digits of its rank in
base 3 and collects the children that it leaves aside; the segments of its path, block by block, reversed, are the proof.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.ordering import with_places
from orderflow.session import stored_copy

FAN = 3
BLOCK_LEVELS = 8
BLOCK = FAN**BLOCK_LEVELS
_STEPS = "array<struct<before:string,after:string>>"
_BLOCKS = "tree string, place bigint, n bigint, digest string, levels int, records array<struct<digest:string,children:array<string>>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values in turn: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _reduce_block(nodes: pa.Table) -> pa.Table:
    """One row for a block: its top digest and the records below it.  ``n`` counts the tree's nodes on the level that the block starts from."""
    nodes = nodes.sort_by("place")
    n, place = nodes["n"][0].as_py(), nodes["place"][0].as_py() // BLOCK
    levels = next(level for level in range(BLOCK_LEVELS + 1) if level == BLOCK_LEVELS or FAN**level >= n)
    digests, records = nodes["digest"].to_pylist(), {}
    for _ in range(levels):
        runs = [digests[i : i + FAN] for i in range(0, len(digests), FAN)]
        digests = [_hash(run) for run in runs]
        records.update(zip(digests, runs))
    row = {
        "tree": nodes["tree"][0].as_py(), "place": place, "n": -(-n // BLOCK), "digest": digests[0], "levels": levels,
        "records": [{"digest": d, "children": c} for d, c in records.items()],
    }
    kinds = [("tree", pa.string()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string()), ("levels", pa.int32()),
             ("records", pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])))]
    return pa.Table.from_pylist([row], schema=pa.schema(kinds))


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of records from the leaves up, for all trees at once; the last frame holds one row, the root, for each tree.

    ``leaves`` has ``tree``, ``place``, ``n`` (leaves of the tree) and ``digest``.
    """
    tiers, nodes = [], leaves
    while not tiers or (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        by_block = nodes.select("tree", "place", "n", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK))
        tiers.append(stored_copy(by_block.applyInArrow(_reduce_block, _BLOCKS), "digest_records"))
        nodes = tiers[-1]
    return tiers


def _descend(requests: pa.Table, block: pa.Table) -> pa.Table:
    """``requests`` with the digest that each arrives at, and its ``path``, from there up to the root."""
    top = block.to_pylist()[0]
    children = {r["digest"]: r["children"] for r in top["records"]}
    digests, paths = [], []
    for place in requests["place"].to_pylist():
        digest, steps = top["digest"], []
        for level in reversed(range(top["levels"])):
            digit, run = place // FAN**level % FAN, children[digest]
            steps.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
            digest = run[digit]
        digests.append(digest)
        paths.append(steps[::-1] + top["path"])
    steps_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return requests.append_column("digest", pa.array(digests, pa.string())).append_column("path", pa.array(paths, steps_type))


def prove(tiers: list[DataFrame], requests: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """``requests`` (``tree``, ``place`` and any other columns) with ``digest`` and ``path`` (the siblings before and after it, level by level).

    ``above`` continues the paths beyond the roots: one ``path`` for each ``tree``.
    """
    if above is None:
        above = tiers[-1].select("tree", F.array().cast(_STEPS).alias("path"))
    paths = above.withColumn("place", F.lit(0).cast("bigint"))
    for i, blocks in reversed(list(enumerate(tiers))):
        wanted = requests if i == 0 else tiers[i - 1].select("tree", "place")
        known = blocks.select("tree", "place", "digest", "levels", "records").join(paths.select("tree", "place", "path"), ["tree", "place"])
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema) + f", digest string, path {_STEPS}"
        paths = (
            wanted.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .cogroup(known.groupBy("tree", F.col("place").alias("block"))).applyInArrow(_descend, schema)
        )
    return paths


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def prove_rows(documents: DataFrame, received: str = "text") -> DataFrame:
    """Every document's place in the manifest, and whether the text in column ``received`` is still the one that the manifest was made from.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``path`` (siblings from the leaf up), ``folded_root`` (what the
    received row leads to) and ``verified``.  Leaves ascend by ``doc_id``, sources by their bytes; nulls come first and count as values of
    their own.  Repeated rows are leaves of their own.  Other columns are not read.  An empty table gives no rows.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    same = F.col(received).eqNullSafe(F.col("text"))
    leaf = documents.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", row_digest(*fields).alias("leaf"),
        F.when(~same, row_digest(*fields[:-1], F.col(received))).alias("changed"),
    )
    leaves = with_places(stored_copy(leaf, "leaf_digests"), "tree", ["doc_id", "leaf"])
    tiers = build_trees(leaves.withColumnRenamed("leaf", "digest"))
    sources = with_places(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("digest").alias("subroot")), "tree", ["source"])
    top = build_trees(sources.withColumnRenamed("subroot", "digest"))
    above = prove(top, sources.select("tree", "place", "source", "subroot")).join(top[-1].select("tree", F.col("digest").alias("root")), "tree")
    above = stored_copy(above.select(F.col("source").alias("tree"), "subroot", "root", "path"), "source_paths")
    proofs = prove(tiers, leaves.select("tree", "place", "doc_id", "changed"), above.select("tree", "path"))
    out = proofs.join(above.drop("path"), "tree").withColumn("folded_root", folded(F.coalesce("changed", "digest"), F.col("path")))
    return out.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
