"""Turning logged conversations into training texts, without those that a longer log contains.

Chat services log a conversation again after every turn, so most logs are prefixes of a later one.  Each log gets a rolling hash of its turns.
A log whose last hash occurs inside a longer log, or equals that of a log with a smaller id, is dropped by an anti-join before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turns summed up before the running hash, and turns in a rendered part: what one task holds of a conversation at once.
CHUNK_TURNS = 256


def render_turn(role: Column, text: Column) -> Column:
    """A turn in the common chat markup.  Markers that were typed into the role or text get a space, so they can't start or end a turn."""
    plain = lambda said: F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def _turns(conversations: DataFrame) -> DataFrame:
    """One row for each conversation and turn number.  Rows logged twice count once; other rows of one number stand in order of role and text."""
    row = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(2**62)).alias("turn"), row.alias("said")
    ).dropDuplicates(["conv_id", "turn", "said"])


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no prefix of another; of equal ones, the smallest id."""
    word = lambda seed: F.bit_xor(F.xxhash64("turn", "said", F.lit(seed)))
    hashed = _turns(conversations).groupBy("conv_id", "turn").agg(word(1).alias("a"), word(2).alias("b"))
    # The running hash in two levels, so that a very long conversation is spread over tasks: chunks first, then turns within each.
    chunked = hashed.withColumn("chunk", F.floor(F.col("turn") / CHUNK_TURNS))
    totals = chunked.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (
        chunked.select("conv_id", "chunk", "turn", *(F.bit_xor(c).over(so_far).alias(c) for c in "ab"))
        .join(before, ["conv_id", "chunk"]).select("conv_id", "turn", *(F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"))
    )
    whole = hashed.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("turn").alias("last"))
    distinct = whole.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.join(whole.select("conv_id", "last"), "conv_id").where("turn < last").select("a", "b").distinct()
    return distinct.join(inner, ["a", "b"], "left_anti").select("conv_id")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rendered text of the maximal conversations: ``conv_id``, ``part``, ``n_turns``, ``text``.

    Conversations end at their last logged turn.  One with turn numbers beyond the first CHUNK_TURNS has a row for each CHUNK_TURNS numbers;
    its texts joined in order of ``part`` are the whole.  A null role reads as ``user``, a null text as empty, and a null turn number comes
    last.  Rows without a conversation id are left out.
    """
    kept = _turns(conversations).join(maximal_conversations(conversations), "conv_id", "left_semi")
    said = F.sort_array(F.collect_list(F.struct("turn", "said")))
    return kept.groupBy("conv_id", F.floor(F.col("turn") / CHUNK_TURNS).alias("part")).agg(F.count(F.lit(1)).alias("n_turns"), said.alias("turns")).select(
        "conv_id", "part", "n_turns",
        F.array_join(F.transform("turns", lambda t: render_turn(t["said"]["role"], t["said"]["text"])), "").alias("text"),
    )


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one contains, rendered for training."""
    return format_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
