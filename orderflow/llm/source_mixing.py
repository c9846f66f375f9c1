"""Mixing sources to target weights: how often each document is drawn, and in what order, for a training run of a given length.

A source's weight is its share of all tokens to the power of an exponent, normalised.  Exponent 1 keeps the shares and 0 makes all sources
equal; the one in between that meets a target is found by repeated section.  A source whose budget exceeds its tokens is read several times.
Each pass is a permutation of the source's blocks and of the documents in each, and the last pass stops at the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Documents in a block, about: a block is sorted in one task, and so is the list of a source's blocks.
BLOCK_DOCUMENTS = 20_000
_SECTIONS = 32


def token_estimate(text: str = "text") -> Column:
    """Tokens by length: one for each four characters begun; 0 for a null or empty text."""
    return F.ceil(F.coalesce(F.length(f"`{text}`"), F.lit(0)) / 4).cast("bigint")


def mixing_exponent(sources: DataFrame, budget: float, entropy: float | None = None, repetition: float | None = None) -> float:
    """The exponent, from 0 to 1, for ``sources`` (one row each, column ``tokens``).

    With ``entropy`` (in nats): the largest exponent whose weights have at least that entropy.  With ``repetition``: the least exponent that
    reads no source more often than that, on average, for ``budget`` tokens in all.  Given both, the repetition limit prevails.  Where no
    exponent meets a target, the nearest end is taken.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return 1.0
    share = F.log(F.col("tokens") / total)

    def section(meets, low: float, high: float) -> tuple[float, float]:
        """``meets`` is false up to some exponent and true beyond; narrows (low, high) about it, many exponents in one pass."""
        for _ in range(4):
            grid = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
            row = sources.where("tokens > 0").agg(*(
                F.struct(F.sum(F.exp(share * a)), F.sum(F.exp(share * a) * share * a), F.max(share * (a - 1))).alias(f"g{i}") for i, a in enumerate(grid)
            )).first()
            first = next((i for i, g in enumerate(row) if meets(*g)), None)
            if first in (0, None):
                return (low, low) if first == 0 else (high, high)
            low, high = grid[first - 1], grid[first]
        return low, high

    exponent = 1.0
    if entropy is not None:  # entropy falls as the exponent grows
        exponent = section(lambda z, zs, _: math.log(z) - zs / z < entropy, 0.0, 1.0)[0]
    if repetition is not None:  # the most repeated source, the smallest, is repeated less as the exponent grows
        exponent = max(exponent if entropy is not None else 0.0, section(lambda z, _, top: budget / total * math.exp(top) / z <= repetition, 0.0, 1.0)[1])
    return exponent


def mix_sources(documents: DataFrame, budget: int | None = None, entropy: float | None = None, repetition: float | None = 4.0, seed: int = 0) -> DataFrame:
    """One row for each time that a document is drawn: ``doc_id``, ``source``, ``tokens``, ``epoch`` and ``position``.

    ``position``, from 0 to 1, is the place within the source's budget; reading all rows by it keeps the weights at every point.  ``budget``
    is in tokens (default: as many as there are).  A document is drawn when the budget isn't used up before it, so a source may exceed its
    budget by a part of one document.  Documents without text are never drawn; a null source is a source of its own.
    """
    draws = documents.select("doc_id", "source", token_estimate().alias("tokens")).where("tokens > 0")
    sized = draws.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    total = sized.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    exponent = mixing_exponent(sized, budget, entropy, repetition)
    power = lambda: F.exp(F.log(F.col("tokens") / F.lit(max(total, 1))) * exponent)
    norm = sized.agg(F.sum(power())).first()[0] or 1.0
    budgets = sized.select(
        F.col("source").alias("_source"), F.col("tokens").alias("_in_source"), (power() / norm * budget).alias("_budget"),
        F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("_blocks"),
    )
    # A hot source's rows are spread by block, not by source.
    passes = (
        draws.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_blocks")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_budget") / F.col("_in_source")).cast("int") - 1))))
    )
    in_source = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = passes.groupBy("source", "epoch", "block").agg(F.sum("tokens").alias("_block_tokens")).select(
        F.col("source").alias("_source"), F.col("epoch").alias("_epoch"), F.col("block").alias("_block"),
        F.coalesce(F.sum("_block_tokens").over(in_source), F.lit(0)).alias("_before_block"),
    )
    in_block = Window.partitionBy("source", "epoch", "block").orderBy(F.xxhash64("doc_id", "epoch", F.lit(seed)), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        passes.withColumn("_before", F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("epoch") == F.col("_epoch")) & (F.col("block") == F.col("_block")))
        .withColumn("position", (F.col("epoch") * F.col("_in_source") + F.col("_before_block") + F.col("_before")) / F.col("_budget"))
        .where("position < 1").select("doc_id", "source", "tokens", "epoch", "position")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents as long as the corpus, as even over sources as reading none more than four times allows."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
