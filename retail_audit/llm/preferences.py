"""Preference pairs as training examples: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(END))), "")


def _trained(turns: Column) -> Column:
    """array<struct(start, end)>: where a completion's assistant texts stand, each with its end mark, in code points."""
    none = F.array().cast("array<struct<start:int,end:int,trained:boolean>>")

    def add(done: Column, turn: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(_header(turn["role"]))
        end = start + F.length(turn["text"]) + len(END)
        return F.array_append(done, F.struct(start.alias("start"), end.alias("end"), (turn["role"] == "assistant").alias("trained")))

    spans = F.filter(F.aggregate(turns, none, add), lambda s: s["trained"])
    return F.transform(spans, lambda s: F.struct(s["start"], s["end"]))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    turns: pair_id, chosen (whether a turn is of the chosen conversation or of
    the rejected one), turn, role and text.  The turns that both conversations
    begin with become the prompt, once; what follows becomes a completion each,
    with the spans to train on (the assistant's texts).  Returns pair_id,
    n_shared, prompt, chosen, chosen_spans, rejected and rejected_spans.

    Null texts are empty, null roles are `user`, and repeated turns are taken
    once.  Marks in a text cannot begin a turn: "<|" gets a blank.  If one
    conversation begins with the whole other one, or is missing, its completion
    is empty.  Turns without pair_id belong to no pair.
    """
    text = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), text.alias("text"))

    def side(chosen: bool) -> Column:
        own = F.array_sort(F.collect_set(F.when(F.coalesce("chosen", F.lit(False)) == chosen, turn)))
        return F.transform(own, lambda t: F.struct(t["role"], t["text"]))

    pairs = turns.filter("pair_id is not null").groupBy("pair_id").agg(side(True).alias("good"), side(False).alias("bad"))
    differs = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("good")).cast("int")
    split = pairs.withColumn("n_shared", shared).select(
        "pair_id",
        "n_shared",
        F.slice("good", F.lit(1), "n_shared").alias("both"),
        *[F.slice(c, F.col("n_shared") + 1, F.size(c)).alias(c) for c in ("good", "bad")],
    )
    return split.select(
        "pair_id",
        "n_shared",
        _rendered(F.col("both")).alias("prompt"),
        _rendered(F.col("good")).alias("chosen"),
        _trained(F.col("good")).alias("chosen_spans"),
        _rendered(F.col("bad")).alias("rejected"),
        _trained(F.col("bad")).alias("rejected_spans"),
    )
