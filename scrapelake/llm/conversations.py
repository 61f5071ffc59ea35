"""Collapsing logged conversation snapshots and rendering what is left for training.

Chat systems often log a conversation again after every turn, so the log holds
all its beginnings too.  Each turn gets a hash of everything up to it.  A
conversation whose last hash is also that of an earlier turn elsewhere is such
a beginning and goes; of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.workspace import materialize

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add to each turn its ``place`` in the conversation and two hashes of all turns up to it.

    Each hash is the exclusive-or of one per turn that covers place, role and
    text, so it grows with the conversation at no cost.  Turns with the same
    number are ordered by role and text; equal rows count once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.distinct().withColumn("place", F.row_number().over(order))

    def upto(seed: int) -> Column:
        # Nulls are told apart from empty texts.
        one = F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("")), F.isnull("role"), F.coalesce("text", F.lit("")), F.isnull("text"))
        return F.bit_xor(one).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    return placed.withColumns({"hash_a": upto(1), "hash_b": upto(2), "last": F.lead("place").over(order).isNull()})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns, with ``place``, of conversations that neither begin a longer one nor repeat another.

    ``turns`` has ``conv_id, turn, role, text``.  Turns without a conversation
    id are left out.
    """
    hashed = prefix_hashes(turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL"))
    hashed = materialize(turns.sparkSession, hashed, "turn-hashes")
    key = ["place", "hash_a", "hash_b"]
    whole = hashed.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(hashed.where("NOT last").select(*key).distinct(), key, "left_anti")
    return hashed.join(kept.select("conv_id"), "conv_id", "left_semi").select("conv_id", "place", "turn", "role", "text")


def render_turns(turns: DataFrame) -> DataFrame:
    """Add ``rendered``, each turn in chat markup; a conversation is its turns' in order of ``place``.

    Marks that stand in a text are broken up, so no text can end its turn.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    rendered = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text, F.lit(TURN_END))
    return turns.withColumn("rendered", rendered)


def render_conversations(turns: DataFrame, turns_per_row: int = 1000) -> DataFrame:
    """``conv_id, part, n_turns, text``: conversations in chat markup, very long ones in several parts."""
    part = F.floor((F.col("place") - 1) / turns_per_row).alias("part")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "rendered"))), lambda t: t["rendered"]), "")
    return render_turns(turns).groupBy("conv_id", part).agg(F.count("*").alias("n_turns"), joined.alias("text"))
