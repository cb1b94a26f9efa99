"""Format pairs of conversations for preference training.

The turns that the chosen and the rejected conversation have in common at their
start are rendered once, as the prompt.  What follows in either one becomes its
completion, in segments that say what the model is to learn: its own turns, but
not the markers of the template or what others said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNER = "assistant"
START, END = "<|{role}|>\n", "<|end|>\n"


def gather_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation with its ``turns``, an array of (turn, role, text) in order.

    Rows without a conversation are left out; repeated turns count once.
    """
    return turns.where(F.col(conversation).isNotNull()).groupBy(conversation).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))


def _start(turn: Column) -> Column:
    before, after = START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda x: F.concat(_start(x), F.coalesce(x["text"], F.lit("")), F.lit(END))), "")


def segments(turns: Column) -> Column:
    """Turns as an array of (text, learnt)."""
    return F.flatten(F.transform(turns, lambda x: F.array(
        F.struct(_start(x).alias("text"), F.lit(False).alias("learnt")),
        F.struct(F.concat(F.coalesce(x["text"], F.lit("")), F.lit(END)).alias("text"),
                 F.coalesce(x["role"] == LEARNER, F.lit(False)).alias("learnt")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt`` and, in place of both turn arrays, their completions.

    Turns are equal if role and text are; null equals null.  Pairs with a null
    conversation, or two equal ones, hold no preference and are left out.  If one
    conversation goes on where the other ends, the shorter has no segments.
    """
    same = lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & (a.isNull() == b.isNull())
    differ = F.array_position(F.zip_with(chosen, rejected, lambda a, b: ~same(a, b)), True)
    rest = lambda turns: F.slice(turns, F.col("__differ").cast("int"), F.greatest(F.size(turns), F.lit(1)))
    return (pairs.where(F.col(chosen).isNotNull() & F.col(rejected).isNotNull()).withColumn("__differ", differ).where("__differ > 0")
            .withColumn("prompt", render(F.slice(chosen, 1, F.col("__differ").cast("int") - 1)))
            .withColumn(chosen, segments(rest(F.col(chosen)))).withColumn(rejected, segments(rest(F.col(rejected)))).drop("__differ"))
