"""Preference pairs as a shared prompt and two masked completions.

A chosen and a rejected conversation usually begin alike. The longest run of turns that both begin
with is rendered once, as the prompt; the turns after it are each side's completion. Loss masks are
character ranges of a completion that a model is trained on: the texts of assistant turns with
their end marks.

Where the sides part is found from turn numbers alone. Texts are then shuffled once, equal turns as
one copy, and a very long conversation goes on in further rows instead of filling one task.

Defined results for odd rows: a null text is rendered as empty and a null role as ``unknown``; a
turn without number comes first; turns that repeat a number are ordered by role and text; a side
without turns has an empty completion, as have two equal sides.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|{}|>\n", "\n<|end|>\n"
TRAINED = "assistant"


def _rendered(turns: Column) -> Column:
    head, tail = START.split("{}")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(head), t["role"], F.lit(tail), t["text"], F.lit(END))), "")


def _masks(turns: Column) -> Column:
    """(from, to) character ranges of the trained turns within the rendered completion."""
    marks = len(START) - 2
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("r"))

    def step(s: Column, t: Column) -> Column:
        begin = s["at"] + marks + F.length(t["role"])
        end = begin + F.length(t["text"]) + len(END)
        span = F.array(F.struct(begin.alias("from"), end.alias("to")))
        return F.struct(end.alias("at"),
                        F.when(t["role"] == TRAINED, F.concat(s["r"], span)).otherwise(s["r"])
                        .alias("r"))

    return F.aggregate(turns, empty, step, lambda s: s["r"])


def _filled(side: str) -> Column:
    turn = F.struct(F.coalesce(F.col(side)["role"], F.lit("unknown")).alias("role"),
                    F.coalesce(F.col(side)["text"], F.lit("")).alias("text"))
    return F.when(F.col(side).isNotNull(), turn).alias(side)


def format_preferences(turns: DataFrame, turns_per_row: int = 256) -> DataFrame:
    """Prompt and completions of each conversation in ``turns``.

    ``turns`` has conv_id, turn, and ``chosen`` and ``rejected``, each a struct of role and text
    that is null where that side lacks the turn. Columns: conv_id, part, n_prompt_turns, prompt,
    chosen, rejected, chosen_masks, rejected_masks. ``part`` is 0 unless turn numbers reach
    ``turns_per_row``; a longer conversation's texts are those of its parts in order.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    sides = turns.select("conv_id", number.alias("turn"), _filled("chosen"), _filled("rejected"))
    part = F.greatest(F.floor(F.col("turn") / turns_per_row), F.lit(0)).alias("part")
    same = F.col("chosen").eqNullSafe(F.col("rejected"))

    parting = (sides.groupBy("conv_id", part).agg(F.min(F.when(~same, F.col("turn"))).alias("at"))
               .withColumn("at", F.min("at").over(Window.partitionBy("conv_id"))))
    texts = sides.select("conv_id", part, F.struct(
        "turn", "chosen", F.when(~same, F.col("rejected")).alias("rejected"), same.alias("same"))
        .alias("t"))
    grouped = (texts.unionByName(parting, allowMissingColumns=True).groupBy("conv_id", "part")
               .agg(F.max("at").alias("at"), F.array_sort(F.collect_list("t")).alias("t")))

    shared = F.filter("t", lambda t: F.col("at").isNull() | (t["turn"] < F.col("at")))
    after = F.filter("t", lambda t: t["turn"] >= F.col("at"))
    present = lambda side: F.filter(side, lambda t: t.isNotNull())
    staged = grouped.select(
        "conv_id", "part", F.size(shared).alias("n_prompt_turns"),
        present(F.transform(shared, lambda t: t["chosen"])).alias("p"),
        present(F.transform(after, lambda t: t["chosen"])).alias("c"),
        present(F.transform(after, lambda t: F.when(t["same"], t["chosen"])
                            .otherwise(t["rejected"]))).alias("r"))
    return staged.select(
        "conv_id", "part", "n_prompt_turns", _rendered(F.col("p")).alias("prompt"),
        _rendered(F.col("c")).alias("chosen"), _rendered(F.col("r")).alias("rejected"),
        _masks(F.col("c")).alias("chosen_masks"), _masks(F.col("r")).alias("rejected_masks"))
