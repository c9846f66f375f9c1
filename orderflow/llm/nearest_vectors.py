"""Nearest neighbours among vectors, by several shifted Hilbert curves.

Vectors are projected to a few axes, and each curve, over axes turned and shifted in its own way, puts near vectors mostly near each other in
one order.  Spark sorts the rows by ranges of the curve's keys, and a query is compared with the windows of rows around its place.  The finds
of all curves are merged and ranked by true distance.

Where vectors differ in many dimensions alike, no order keeps neighbours together.  So a check follows: groups of neighbouring rows keep their
bounds on the axes, and a query also visits those groups whose bounds don't rule out a nearer vector.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.session import stored_copy

CURVES = 3
#: A curve runs over this many axes, each cut into 2**CELL_BITS cells.
CURVE_AXES = 8
CELL_BITS = 7
#: Axes that bounds are kept on; curves turn within them.
AXES = 16
#: Vectors that the axes are fitted to.  All vectors are indexed.
SAMPLE = 10_000
#: A query is compared with its own window of this many rows and the two beside it.
WINDOW = 1024
#: A group with bounds has this many rows, or more where that would make over MOST_GROUPS of them.
GROUP_ROWS = 1 << 15
MOST_GROUPS = 1 << 16
#: Queries that one task compares with a group.
QUERY_BLOCK = 1 << 15
_PAIRS = "query string, vec_id bigint, score double"
_PAIR_TYPES = pa.schema([("query", pa.string()), ("vec_id", pa.int64()), ("score", pa.float64())])


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of the rows of ``cells``, which holds integers of ``bits`` bits, one column for each axis."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):  # each level of cubes: mirror the first axis, or swap it with another
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = -((x[i] >> bit) & 1)
            swapped = (x[0] ^ x[i]) & low & ~upper
            x[i] ^= swapped
            x[0] ^= swapped | (low & upper)
    x = np.bitwise_xor.accumulate(x)
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= -((x[-1] >> bit) & 1) & ((1 << bit) - 1)
    keys = np.zeros_like(turn)
    for bit in reversed(range(bits)):
        for axis in x:
            keys = keys << 1 | ((axis ^ turn) >> bit) & 1
    return keys


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and without components that are null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(queries: pa.Table, limits: np.ndarray, rows: pa.Table, k: int) -> pa.Table:
    """For each of ``queries`` its ``k`` nearest of ``rows``, ties to the smaller id, none of them farther than its limit."""
    if not len(queries) or not len(rows):
        return _PAIR_TYPES.empty_table()
    points, asked, ids = _matrix(rows["vector"]), _matrix(queries["vector"]), rows["vec_id"].to_numpy()
    sizes, k, found = (points**2).sum(1), min(k, len(rows)), []
    step = max(1, (1 << 22) // len(points))
    for first in range(0, len(asked), step):
        part = asked[first : first + step]
        own = (part**2).sum(1)
        square = own[:, None] + sizes - 2 * part @ points.T
        rounding = 1e-12 * (own + sizes.max())
        bound = np.minimum(np.partition(square, k - 1, axis=1)[:, k - 1], limits[first : first + step] ** 2) + rounding
        i, j = np.nonzero(square <= bound[:, None])
        exact = [np.sqrt(((part[i[a : a + 65536]] - points[j[a : a + 65536]]) ** 2).sum(1)) for a in range(0, len(i), 65536)]
        score = np.concatenate(exact) if exact else np.zeros(0)
        order = np.lexsort((ids[j], score, i))
        i, j, score = i[order], j[order], score[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append(pa.table([queries["query"].take(pa.array(first + i[kept])), ids[j[kept]], score[kept]], schema=_PAIR_TYPES))
    return pa.concat_tables(found)


def _in_windows(k: int):
    """Compares the queries among sorted rows with the rows around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = None, 0  # queries before row ``at`` are done

        def windows(end: int) -> Iterator[pa.RecordBatch]:
            nonlocal held, at
            while at < end:
                asked, around = held.slice(at, WINDOW), held.slice(max(0, at - WINDOW), min(at, WINDOW) + 2 * WINDOW)
                asked, around = asked.filter(pc.is_valid(asked["query"])), around.filter(pc.is_valid(around["vec_id"]))
                yield from _nearest(asked, np.full(len(asked), np.inf), around, k).to_batches()
                at += WINDOW
            held, at = held.slice(max(0, at - WINDOW)), min(at, WINDOW)

        for batch in batches:
            held = pa.concat_tables(([held] if held is not None else []) + [pa.Table.from_batches([batch])])
            yield from windows(len(held) - 2 * WINDOW)
        if held is not None:
            yield from windows(len(held))

    return run


def _on_curves(rows: DataFrame, sample: np.ndarray) -> DataFrame:
    """``rows`` with ``axes``, their projection, and ``keys``, their places on the curves; both are fitted to ``sample``."""
    centre = sample.mean(0)
    axes = np.linalg.eigh(np.cov((sample - centre).T, ddof=0).reshape(len(centre), -1))[1][:, ::-1][:, :AXES]
    pick, curves = np.random.default_rng(0), []
    for _ in range(CURVES):
        turned = np.linalg.qr(pick.standard_normal((axes.shape[1], axes.shape[1])))[0][:, :CURVE_AXES]
        places = (sample - centre) @ axes @ turned
        low, width = places.min(0), np.maximum(np.ptp(places, axis=0), 1e-30)
        curves.append((turned, low, width, pick.random(len(low))))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = (_matrix(batch.column("vector")) - centre) @ axes
            cells = [((projected @ turned - low) / width + shift) / 2 * 2**CELL_BITS for turned, low, width, shift in curves]
            keys = np.stack([hilbert_keys(np.clip(c, 0, 2**CELL_BITS - 1), CELL_BITS) for c in cells], 1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), a.shape[1]) for a in (projected, keys)]
            lists = [a.cast(pa.list_(a.type.value_type)) for a in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "axes", "keys"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(project, f"{kinds}, axes array<double>, keys array<bigint>")


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest finds of each query; an id found several times counts once."""
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    once = pairs.groupBy("query", "vec_id").agg(F.min("score").alias("score"))
    return once.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k).drop("_n")


def _farther_groups(index: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Nearer vectors than those in ``near`` from all groups of rows that can hold any."""
    rows = index.where("vec_id is not null")
    group_rows = max(GROUP_ROWS, 1 << (rows.count() // MOST_GROUPS).bit_length())
    rows = rows.withColumn("group", F.floor(F.col("_at") / group_rows))
    n_axes = len(index.select("axes").first()[0])
    bounds = rows.groupBy("group").agg(*(f(F.col("axes")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(n_axes))).collect()
    table = np.array([tuple(b)[1:] for b in bounds], np.float64).reshape(len(bounds), 2, n_axes)
    shared = index.sparkSession.sparkContext.broadcast((np.array([b[0] for b in bounds], np.int64), table[:, 0], table[:, 1]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, low, high = shared.value
        for batch in batches:
            limits = batch.column("bound").to_numpy()
            visits = []
            for place, limit in zip(_matrix(batch.column("axes")), limits):
                outside = np.maximum(0, np.maximum(low - place, place - high))
                visits.append(groups[np.sqrt((outside**2).sum(1)) <= limit * (1 + 1e-9) + 1e-9 * np.abs(place).max()])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("query", "vector", "bound")] + [pa.array(visits, pa.list_(pa.int64()))],
                                             names=["query", "vector", "bound", "groups"])

    limits = near.groupBy("query").agg(F.when(F.count(F.lit(1)) >= k, F.max("score")).alias("bound"))
    asked = index.where("query is not null").select("query", "vector", "axes").join(limits, "query", "left").fillna(float("inf"), ["bound"])
    vector = index.schema["vector"].dataType.simpleString()
    visits = stored_copy(asked.mapInArrow(choose, f"query string, vector {vector}, bound double, groups array<bigint>"), "group_visits")
    visits = visits.withColumn("group", F.explode("groups")).drop("groups")
    blocks = visits.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("_blocks"))
    visits = visits.join(blocks, "group").select("group", F.pmod(F.hash("query"), "_blocks").alias("block"), "query", "vector", "bound")
    visited = rows.join(blocks, "group").select("group", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"), "vec_id", "vector")
    compare = lambda queries, held: _nearest(queries, queries["bound"].to_numpy(), held, k)
    return visits.groupBy("group", "block").cogroup(visited.groupBy("group", "block")).applyInArrow(compare, _PAIRS)


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each row of ``vectors`` (``vec_id``, ``embedding``) that meets the condition ``asked``,
    the ``k`` nearest other rows by Euclidean distance, nearest first and ties to the smaller id.

    Null ids and vectors that are not ``usable`` take no part, nor do vectors whose length isn't the most frequent one.  Where several rows
    have one id, the nearest of them counts.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")
    )
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == size["size"])
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()], np.float64)
    # Equal vectors have equal neighbours: each is asked once, and of its copies only the first k + 1 can be among anyone's nearest.
    name = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "vector")))
    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), name.alias("query"), "vector")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = rows.withColumn("_copy", F.dense_rank().over(copies)).where(F.col("_copy") <= k + 1)
    both = kept.select("vec_id", F.lit(None).cast("string").alias("query"), "vector").unionByName(
        queries.groupBy("query").agg(F.first("vector").alias("vector")).withColumn("vec_id", F.lit(None).cast("bigint")))
    order = [F.col("keys")[0], F.col("vec_id")]
    index = _on_curves(both, sample).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    index = stored_copy(index, "vectors_by_curve")
    others = index.select("query", "vec_id", "vector", F.posexplode(F.slice("keys", 2, CURVES)).alias("curve", "key"))
    others = others.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    found = [r.select("query", "vec_id", "vector").mapInArrow(_in_windows(k + 1), _PAIRS) for r in (index, others)]
    near = stored_copy(_best(found[0].unionByName(found[1]), k + 1), "near_vectors")
    best = _best(near.unionByName(_farther_groups(index, near, k + 1)), k + 1)
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    answers = queries.select("query_id", "query").join(best, "query").where("vec_id != query_id")
    answers = answers.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(ranks))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
