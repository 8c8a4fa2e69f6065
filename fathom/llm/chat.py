"""Format conversations as single texts for training, with the parts to learn marked.

Everything is relational: the turns of a conversation are collected as structs and sorted,
neighbours of one role are merged into one message, and the pieces are joined. The template is

    <|im_start|>ROLE<|im_role|>TEXT<|im_end|>

with <|im_next|> between the texts of merged turns, so each turn can be read back. Control
strings inside roles and texts, of this and other common templates, get a backslash after their
first character, and ``unescape`` takes it out again.

Null roles and texts count as empty. Turns of one number are ordered by role, then text; turns
without a number come first. Repeated rows are turns of their own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_role|>", "<|im_next|>", "<|im_end|>"
#: "<|" opens every control string of the template; the others belong to other templates.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_FIRST = "([<\\[])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row for each conversation: its ``formatted`` text and the ``pieces`` it is made of.

    ``turns`` has the columns conv_id, turn, role and text. The pieces, joined, give the
    formatted text; ``learn`` marks those under the loss mask, which are the texts of
    ``learn_role`` alone.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        after = F.get("turns", i + 1)["role"]
        opening = F.when(before == t.role, F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), escape(t.role), F.lit(ROLE_END))
        )
        closing = F.when(after == t.role, F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(opening.alias("piece"), F.lit(False).alias("learn")),
            F.struct(escape(t.text).alias("piece"), (t.role == learn_role).alias("learn")),
            F.struct(closing.alias("piece"), F.lit(False).alias("learn")),
        )

    made = sorted_turns.select(
        "conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces")
    )
    return made.select(
        "conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "pieces"
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text) structs."""
    messages = F.split(formatted, re.escape(END))
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        head = F.split(message, re.escape(ROLE_END))
        role = unescape(F.substring(head[0], F.lit(len(START) + 1), F.length(head[0])))
        return F.transform(
            F.split(head[1], re.escape(NEXT)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back: digests of turns and learned text."""
    made = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("pieces", lambda p: p.learn), lambda p: unescape(p.piece)), ""
        ).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
