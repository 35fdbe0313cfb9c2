"""Rendering logged conversations as training texts.

Chat services often log a conversation anew after every turn, so the log holds
each conversation together with all its beginnings. Running hashes of the
turns show which conversations another one continues; only the longest are
rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.sources.tables import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of conversations that are not the
    beginning of a longer one, with their ``place`` from 1. Of equal
    conversations the one with the smallest id stays.

    Repeated rows count once; turns of the same number stand in the order of
    role and text. Null roles and texts are equal to each other. Rows without
    a conv_id belong to no conversation.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("place", F.row_number().over(order))
    # A null and an empty text differ in the hash of their being null.
    part = F.xxhash64("place", "role", F.col("role").isNull(), "text", F.col("text").isNull())
    hashed = stored(numbered.withColumn("so_far", F.bit_xor(part).over(order.rowsBetween(Window.unboundedPreceding, 0))), "turns")
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("place", "so_far")).alias("last")).select("conv_id", "last.*")
    whole = whole.groupBy("place", "so_far").agg(F.min("conv_id").alias("conv_id"))
    ends = hashed.groupBy("conv_id").agg(F.max("place").alias("last"))
    begins = hashed.join(ends, "conv_id").where("place < last").select("place", "so_far").distinct()
    kept = whole.join(begins, ["place", "so_far"], "left_anti").select("conv_id")
    return hashed.join(kept, "conv_id", "left_semi").drop("so_far")


def _safe(text: Column) -> Column:
    """A turn cannot open or close turns: its markers get a space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", r"< |$1|>")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per longest conversation: ``conv_id``, ``n_turns`` and ``text``,
    each turn as a marked block with its role (``user`` if null)."""
    line = F.concat(F.lit(OPEN), F.coalesce(_safe(F.col("role")), F.lit("user")), F.lit("\n"), _safe(F.col("text")), F.lit(CLOSE))
    blocks = F.array_sort(F.collect_list(F.struct("place", line.alias("line"))))
    return longest_conversations(turns).groupBy("conv_id").agg(blocks.alias("blocks")).select(
        "conv_id", F.size("blocks").alias("n_turns"), F.array_join("blocks.line", "\n").alias("text")
    )
