"""Chat formatting: conversations as training text with a loss mask.

Grammar of a formatted conversation::

    conversation = turn*
    turn         = "[INST]" role "[/INST]" text "</s>"

A control string inside a role or text would end a turn early. So every
conversation is first rendered as it is, parsed again and compared with its
source; where they differ, the content is escaped by one backslash after the
first character of each control string (``<\\/s>``). Strings that already look
escaped gain one more backslash, so unescaping restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.text import let

OPEN, SAYS, END = "[INST]", "[/INST]", "</s>"
CONTROL = r"([<\[])(\\*)(/s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(SAYS), t["text"], F.lit(END))), "")


def raw_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each without its end mark."""
    pieces = F.split(formatted, END)
    return let(pieces, lambda p: F.slice(p, F.lit(1), F.size(p) - 1))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation as (role, text), unescaped."""
    def turn(piece: Column) -> Column:
        says = F.locate(SAYS, piece)
        return F.struct(unescape(F.substr(piece, F.lit(len(OPEN) + 1), says - len(OPEN) - 1)).alias("role"),
                        unescape(F.substr(piece, says + len(SAYS))).alias("text"))
    return F.transform(raw_turns(formatted), turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return let(raw_turns(formatted), lambda pieces: F.array_join(F.transform(
        loss, lambda m: unescape(F.substr(F.get(pieces, m["turn"]), m["start"] + 1, m["length"]))), ""))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``turns``, ``formatted``, ``loss``, ``escaped``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    follow ``turn`` (null first), ties by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty. ``loss`` masks what the
    assistant says, as (turn index, start, length) in characters within the
    turns of ``formatted``; ``escaped`` tells whether escaping was needed.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = F.transform(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))),
                        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    escaped_turns = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    return (
        rows.groupBy("conv_id").agg(turns.alias("turns"))
        .withColumn("plain", rendered(F.col("turns")))
        .withColumn("escaped", parsed(F.col("plain")) != F.col("turns"))
        .withColumn("written", F.when(F.col("escaped"), escaped_turns).otherwise(F.col("turns")))
        .select("conv_id", "turns", "escaped",
                F.when(F.col("escaped"), rendered(F.col("written"))).otherwise(F.col("plain")).alias("formatted"),
                F.filter(F.transform("written", lambda t, i: F.when(t["role"] == "assistant", F.struct(
                    i.alias("turn"), (F.length(t["role"]) + len(OPEN) + len(SAYS)).alias("start"),
                    F.length(t["text"]).alias("length")))), lambda m: m.isNotNull()).alias("loss")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, read from its formatted text and mask alone."""
    return (
        formatted
        .withColumn("read", parsed(F.col("formatted")))
        .withColumn("learned", loss_text(F.col("formatted"), F.col("loss")))
        .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                       256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"),
                (F.col("read") == F.col("turns")).alias("identical")))
