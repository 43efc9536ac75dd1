"""Collapsing logged snapshots of growing conversations, and rendering what remains.

A chat service often logs a conversation again after every turn. Rolling hashes name each prefix of
each conversation; one whose whole is a prefix of a longer conversation is only an earlier snapshot,
and an anti-join leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.session import cut_lineage


def prefix_hashes(turns: Column) -> Column:
    """For each prefix of an array of turns, its length and two hashes of its roles and texts."""

    def longer(known: Column, turn: Column) -> Column:
        last = F.try_element_at(known, F.lit(-1))
        role, text = turn["role"], turn["text"]
        # Nulls are skipped by the hash function, so their places are hashed, too.
        content = [role.isNull(), role, text.isNull(), text]
        a = F.xxhash64(F.lit(1), F.coalesce(last["a"], F.lit(0)), *content)
        b = F.xxhash64(F.lit(2), F.coalesce(last["b"], F.lit(0)), *content)
        return F.concat(known, F.array(F.struct((F.size(known) + 1).alias("n"), a.alias("a"), b.alias("b"))))

    return F.aggregate(turns, F.array().cast("array<struct<n:int,a:bigint,b:bigint>>"), longer)


def rendered(turns: Column) -> Column:
    """Turns between start and end marks; a missing role is a user's, a missing text is empty."""
    one = lambda t: F.concat(  # the marks of the ChatML layout
        F.lit("<|im_start|>"), F.coalesce(t["role"], F.lit("user")), F.lit("\n"), F.coalesce(t["text"], F.lit("")), F.lit("<|im_end|>\n")
    )
    return F.array_join(F.transform(turns, one), "")


def maximal_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The id, ``n_turns`` and rendered ``text`` of each conversation that no longer one begins with.

    Turns are ordered by number, those without a number first; repeated rows count once. Of equal
    conversations the one with the smallest id stays. Rows without a conversation id are left out.
    A conversation is held in one row, as its rendered text is.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    whole = cut_lineage(whole.withColumn("prefixes", prefix_hashes(F.col("turns"))))
    last = F.element_at("prefixes", -1)
    kept = whole.select("id", last.alias("whole")).groupBy("whole").agg(F.min("id").alias("id"))
    begun = whole.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    kept = cut_lineage(kept.join(begun, "whole", "left_anti").select("id"))
    return whole.join(kept, "id", "left_semi").select(
        F.col("id").alias(id_col), F.size("turns").alias("n_turns"), rendered(F.col("turns")).alias("text")
    )
