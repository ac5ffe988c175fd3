"""Training examples from pairs of conversations of which one is preferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def render(turn: Column) -> Column:
    """A turn between its markers; markers within the text are broken up so that they can't end it."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def loss_spans(turns: Column, trained_role: str) -> Column:
    """Where the trained role's texts and end markers lie in the rendered turns (start, end)."""
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(render(turn))
        own = F.struct((state["at"] + F.length(turn["role"]) + 5).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == trained_role, F.concat(state["spans"], F.array(own)))
                        .otherwise(state["spans"]).alias("spans")).cast(kind)

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind), step)["spans"]


def preference_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each pair of conversations as one prompt and two completions.

    Needs ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``; other columns and
    sides are ignored. Returns a row for each pair: pair_id, prompt_turns, prompt, chosen,
    chosen_loss, rejected, rejected_loss and differs. The prompt holds the turns that both sides
    begin with, but never the last turn of a side, so that each has a completion. The loss columns
    list the spans (start, end) of a completion that count in training: the trained role's texts
    with their end markers.

    A null role counts as 'user', a null text as empty, null turns come first. Repeated rows count
    once; different rows with one turn number follow each other by role and text. A pair that lacks
    a side has an empty completion there and no prompt; equal sides have ``differs`` false. An empty
    table gives an empty result. A pair is one row of the result, so its turns meet in one task.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, turn)))).cast(TURNS).alias(name)
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int") - 1
    shared = F.greatest(F.least(first_other, F.size("chosen") - 1, F.size("rejected") - 1), F.lit(0))
    pairs = pairs.select("pair_id", "chosen", "rejected", shared.alias("prompt_turns"),
                         ((first_other < F.size("chosen")) | (first_other < F.size("rejected"))).alias("differs"))
    text = lambda turns: F.array_join(F.transform(turns, render), "")
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return pairs.select(
        "pair_id", "prompt_turns", text(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        text(rest("chosen")).alias("chosen"), loss_spans(rest("chosen"), trained_role).alias("chosen_loss"),
        text(rest("rejected")).alias("rejected"), loss_spans(rest("rejected"), trained_role).alias("rejected_loss"), "differs")
