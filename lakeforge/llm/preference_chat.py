"""Formatting pairs of chosen and rejected conversations for preference training.

The turns that both conversations begin with are the prompt and are rendered
once; what follows in each is its completion.  Masks mark, character by range,
what the loss counts: the assistant's own words and the end of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_MIDDLE, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def conversation_turns(messages: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's messages in order, from rows (conv_id, turn, role, text).

    A null role or text counts as empty; repeated rows count once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    return messages.where("conv_id is not null").groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def rendered(turns: Column) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit(TURN_MIDDLE), t["text"], F.lit(TURN_END))))


def loss_ranges(turns: Column) -> Column:
    """Character ranges (start, end) of the rendered turns that the assistant has to produce."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + len(TURN_START) + F.length(t["role"]) + len(TURN_MIDDLE)
        end = start + F.length(t["text"]) + len(TURN_END)
        own = F.when(t["role"] == "assistant", F.array_append(acc["ranges"], F.struct(start.alias("start"), end.alias("end")))).otherwise(acc["ranges"])
        return F.struct(end.alias("at"), own.alias("ranges"))

    return F.aggregate(turns, first, step)["ranges"]


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Render pairs (pair_id, chosen, rejected), each a list of (role, text) turns.

    Returns pair_id, prompt_turns, prompt, the two completions and their loss
    ranges.  A null conversation counts as empty.  Equal conversations have an
    empty completion on both sides; conversations that differ from the first
    turn have an empty prompt.  Repeated pairs are rendered as often as they
    occur, and other columns are ignored.
    """
    nothing = F.array().cast("array<struct<role:string,text:string>>")
    both = pairs.select("pair_id", F.coalesce("chosen", nothing).alias("_chosen"), F.coalesce("rejected", nothing).alias("_rejected"))
    differ = F.array_position(F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b)), False)
    cut = both.withColumn("prompt_turns", F.when(differ > 0, differ - 1).otherwise(F.size("_chosen")).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return cut.select(
        "pair_id",
        "prompt_turns",
        rendered(F.slice("_chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        rendered(rest("_chosen")).alias("chosen"),
        loss_ranges(rest("_chosen")).alias("chosen_loss"),
        rendered(rest("_rejected")).alias("rejected"),
        loss_ranges(rest("_rejected")).alias("rejected_loss"),
    )
