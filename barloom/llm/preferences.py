"""Training examples from pairs of a chosen and a rejected conversation.

The turns that both begin with are rendered once, as the prompt. What follows is rendered
for each side as a completion with a loss mask: a model learns from the assistant's words
and its end marks, not from markup or other roles' turns.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a turn's role, between role and text, and after the text.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def rendered(turns: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The turns (role, text) as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(marks[0]), t["role"], F.lit(marks[1]), t["text"], F.lit(marks[2]))), "")


def loss_mask(turns: Column, learned: str, marks: tuple[str, str, str] = MARKS) -> Column:
    """For each turn, how many characters are masked, and how many after them are learned."""
    def lengths(t: Column) -> Column:
        head = F.char_length(t["role"]) + len(marks[0]) + len(marks[1])
        body = F.char_length(t["text"]) + len(marks[2])
        own = t["role"] == learned
        return F.struct((head + F.when(own, 0).otherwise(body)).alias("masked"),
                        F.when(own, body).otherwise(0).alias("learned"))
    return F.transform(turns, lengths)


def format_pairs(turns: DataFrame, learned: str = "assistant",
                 marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One example per pair: pair_id, prompt_turns, prompt, chosen, chosen_mask, rejected and
    rejected_mask.

    ``turns`` has pair_id, chosen (true for the preferred side), turn, role and text. Turns
    are in order of turn, then role and text; null roles and texts are empty, and a null turn
    comes first. Repeated rows are repeated turns. Equal sides have empty completions, and a
    side without turns an empty one. Rows without pair_id or chosen belong to no side of a
    pair and are left out."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.where(F.col("pair_id").isNotNull()).groupBy("pair_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("chosen") == chosen, turn))).alias(name)
        for name, chosen in (("chosen", True), ("rejected", False))])
    sides = sides.where((F.size("chosen") > 0) | (F.size("rejected") > 0))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    # the place of the first difference; without one both sides are the prompt
    common = F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1
    sides = sides.withColumn("prompt_turns", common)
    n = F.col("prompt_turns")

    def rest(side: str) -> Column:
        return F.slice(side, n + 1, F.greatest(F.size(side) - n, F.lit(0)))

    return sides.select(
        "pair_id", "prompt_turns", rendered(F.slice("chosen", F.lit(1), n), marks).alias("prompt"),
        *[made for side in ("chosen", "rejected")
          for made in (rendered(rest(side), marks).alias(side),
                       loss_mask(rest(side), learned, marks).alias(f"{side}_mask"))])
