"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes its own example: all turns before it as context,
and only that reply under the loss mask. The template marks turns with control
strings; the same strings inside a text are escaped, so an example can always
be read back and no text can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of the control strings of common chat templates, which
#: tokenizers read as marks wherever they stand: <|, <<SYS>>, <s>, [INST] and their ends.
CONTROL_TAILS = r"\||</?SYS>>|/?s>|/?INST\]"


def escape(text: Column) -> Column:
    """Double each backslash and put one behind the first character of a control string."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"([<\\[])(?={CONTROL_TAILS})", "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _turn(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(BODY), escape(turn["text"]), F.lit(CLOSE))


def training_examples(turns: DataFrame) -> DataFrame:
    """Prefix-target examples of (conv_id, turn, role, text) rows.

    One row per assistant turn with the columns conv_id, example (counted from
    1), text, loss_start and loss_length (the only characters that are trained,
    counted from 0) and complete. A conversation that doesn't end with an
    assistant has one more row, whose mask is empty; so the one row with
    complete = true always holds the whole conversation. Turns are ordered by
    turn, then role and text, nulls first; a null role or text counts as empty,
    and repeated rows are repeated turns.
    """
    empty = F.lit("")
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    talks = talks.select("conv_id", F.col("turns.role").alias("roles"),
                         F.transform("turns", _turn).alias("formatted"),
                         F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("sizes"))
    ends = F.filter(F.sequence(F.lit(1), F.size("roles")),
                    lambda i: (F.get("roles", i - 1) == "assistant") | (i == F.size("roles")))
    rows = talks.select("*", F.posexplode(ends).alias("at", "end"))
    trained = F.get("roles", F.col("end") - 1) == "assistant"
    text = F.array_join(F.slice("formatted", F.lit(1), F.col("end")), "")
    size = F.when(trained, F.get("sizes", F.col("end") - 1)).otherwise(0)
    rows = rows.select("conv_id", (F.col("at") + 1).alias("example"), text.alias("text"),
                       size.alias("loss_length"), (F.col("end") == F.size("roles")).alias("complete"))
    return rows.select("conv_id", "example", "text",
                       (F.length("text") - len(CLOSE) - F.col("loss_length")).alias("loss_start"),
                       "loss_length", "complete")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    marked = F.filter(F.split(text, r"<\|turn\|>"), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        unescape(F.substring_index(part, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, BODY, -1), CLOSE, 1)).alias("text")))


def trained_text(examples: DataFrame) -> Column:
    """The plain text under an example's loss mask."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_length"]))


def summarise(examples: DataFrame) -> DataFrame:
    """Per conversation what its examples hold, read back from the formatted text.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (all trained text in order, nothing
    between), formatted_chars and examples.
    """
    whole = F.when(F.col("complete"), read_turns(F.col("text")))
    spelt = F.array_join(F.transform(whole, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = examples.select(
        "conv_id", F.size(whole).alias("n"), F.sha2(spelt, 256).alias("sha"), F.length("text").alias("chars"),
        F.struct("example", trained_text(examples).alias("text")).alias("loss"), "loss_length", "complete")
    talks = rows.groupBy("conv_id").agg(
        F.max(F.when(F.col("complete"), F.col("n"))).cast("long").alias("n_turns"),
        F.max("sha").alias("turns_sha256"),
        F.array_join(F.array_sort(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.sum(F.when(F.col("loss_length") > 0, 1).otherwise(0)).alias("examples"))
    return talks.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "examples")
