"""Logged chats without their earlier snapshots, rendered as training text.

A service that logs a chat after each reply writes the same turns again and
again: each log is a prefix of the next. A hash of all turns up to each one
identifies prefixes, so a conversation that begins a longer one disappears in
an anti-join of hashes; of equal conversations the smallest id stays.

Hashes combine by exclusive or, so they add up from blocks of turns, and no
task needs all turns of a conversation. For the same reason a very long chat
is rendered in parts of ``PART_TURNS`` turn numbers.

A turn logged twice in a conversation counts once. Turns without a number come
first; null roles and texts render as empty. Rows without a ``conv_id`` belong
to no conversation and are left out. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selleratlas.llm.storage import stored

PART_TURNS = 256
TURN = "<|im_start|>%s\n%s<|im_end|>\n"


def _hashed(turns: DataFrame) -> DataFrame:
    """128 bits for each turn's number, role and text."""
    fields = ["turn", "role", "text"]
    return turns.select("conv_id", "part", "turn", F.xxhash64(*fields).alias("h1"), F.xxhash64(F.lit("second"), *fields).alias("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no other repeats or continues. Takes distinct turns with their ``part``."""
    # Several rows may share a turn number; a prefix ends after all of them.
    steps = stored(_hashed(turns).groupBy("conv_id", "part", "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")), "turn-hashes")
    parts = steps.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"), F.max("turn").alias("turn"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", *(F.coalesce(F.bit_xor(f"p{i}").over(earlier), F.lit(0)).alias(f"b{i}") for i in (1, 2)))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    rolling = steps.select("conv_id", "part", "turn", *(F.bit_xor(f"h{i}").over(so_far).alias(f"r{i}") for i in (1, 2))).join(before, ["conv_id", "part"])
    prefixes = rolling.select("conv_id", "turn", *(F.col(f"r{i}").bitwiseXOR(F.col(f"b{i}")).alias(f"h{i}") for i in (1, 2)))

    key = ["turn", "h1", "h2"]
    whole = parts.groupBy("conv_id").agg(F.max("turn").alias("turn"), F.bit_xor("p1").alias("h1"), F.bit_xor("p2").alias("h2"))
    begun = prefixes.join(whole.select("conv_id", F.col("turn").alias("last")), "conv_id").where("turn < last").select(key).distinct()
    return whole.groupBy(key).agg(F.min("conv_id").alias("conv_id")).join(begun, key, "left_anti").select("conv_id")


def format_chats(conversations: DataFrame, template: str = TURN) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` of the maximal conversations in ``conversations``.

    Takes ``conv_id``, ``turn``, ``role``, ``text``; ``template`` has places for role and text.
    """
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).distinct()
    turns = turns.withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS))
    kept = turns.join(stored(maximal_conversations(turns), "maximal-conversations"), "conv_id", "left_semi")
    line = F.format_string(template, "role", "text")
    lines = F.sort_array(F.collect_list(F.struct("turn", "role", line.alias("line"))))
    rendered = kept.groupBy("conv_id", "part").agg(lines.alias("lines"))
    return rendered.select("conv_id", "part", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
