"""Conversations as training text, with the parts that training scores.

A block is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``, a
line break. Neighbouring turns of one role share a block, separated by
``<|im_sep|>``. Control strings inside roles and texts get one more backslash
(``<|`` becomes ``<\\|``), which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table

START, SEP, END, BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|n|>"


def escaped(text: Column) -> Column:
    """The text without control strings; :func:`unescaped` restores it."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, scored_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns are sorted by ``turn``
    (nulls first), ties by role and text, so repeated rows give repeated turns.
    Null roles and texts are empty; turns without ``conv_id`` form one
    conversation. Other columns are ignored.

    Returns ``conv_id, formatted`` and ``scored``, the spans
    ``(start, size)`` in code points of ``formatted`` that hold a text of
    ``scored_role`` (and nothing else).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Where the role changes a block starts; it takes all turns up to the next change.
    heads = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i - 1)["role"] != F.get("turns", i)["role"]))
    size = lambda head, k: F.coalesce(F.get("heads", k + 1), F.size("turns")) - head
    blocks = F.transform("heads", lambda head, k: F.struct(
        F.get("turns", head)["role"].alias("role"),
        F.transform(F.slice("turns", head + 1, size(head, k)), lambda t: escaped(t["text"])).alias("texts")))
    opening = lambda b: F.concat(F.lit(START), F.replace(escaped(b["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    # Alternating pieces: what precedes a text, and the text.
    pieces = F.flatten(F.transform("blocks", lambda b, k: F.transform(b["texts"], lambda t, i: F.struct(
        F.when(i > 0, F.lit(SEP)).when(k > 0, F.concat(F.lit(END + "\n"), opening(b))).otherwise(opening(b)).alias("mark"),
        t.alias("text"), (b["role"] == scored_role).alias("scored")))))
    spans_type = "array<struct<start:int,size:int>>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["mark"])
        span = F.array(F.struct(start.alias("start"), F.length(piece["text"]).alias("size")))
        return F.struct((start + F.length(piece["text"])).alias("at"), F.when(
            piece["scored"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    scored = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), F.array().cast(spans_type).alias("spans")),
                         add, lambda s: s["spans"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    return (
        sorted_turns.withColumn("heads", heads).withColumn("blocks", blocks).withColumn("pieces", pieces)
        .select("conv_id", F.concat(text, F.lit(END + "\n")).alias("formatted"), scored.alias("scored"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted text, with their own wording."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring_index(F.substring(block, F.length(role) + 2, F.length(block)), END, 1)
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda t: F.struct(
            unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(t).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when read back."""
    scored = F.array_join(F.transform("scored", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["size"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", scored)
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
    )
