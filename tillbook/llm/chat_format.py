"""Conversations as marked-up training text, checked by reading every one back.

A turn is written as::

    <|im_start|>role
    text<|im_end|>

Each conversation is first rendered as it is. A deterministic parser then reads the result
back. Where the turns it recovers differ from the source, the conversation holds strings
that look like markup, and is rendered again with these escaped. Escaping puts a backslash
into ``<|``, ``<\\|``, ``<\\\\|`` and so on, and reading removes one, so any text survives. In roles,
line feeds are written as ``%0A``. All steps are native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _render(turns: Column) -> Column:
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), ""
    )


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation. A part that breaks the
    grammar gives a null turn."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substring(part, F.length(role) + 2, F.length(part))
        text = F.substring_index(rest, END, 1)
        whole = F.concat(role, F.lit("\n"), text, F.lit(END + "\n")) == part
        return F.when(whole, F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")))

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``):

    - ``formatted``: the whole conversation;
    - ``mask``: for each turn in order the characters outside and then inside the loss
      (``skip``, ``take``); only assistant texts are inside;
    - ``escaped``: whether markup within texts or roles had to be escaped.

    Turns are ordered by ``turn`` (null first); equal ones by role, then text, and repeated
    rows stay. Null roles and texts are empty. Other columns are ignored.
    """
    empty = F.lit("")
    turns = rows.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            )
        ).alias("turns")
    )
    plain = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    escaped = F.transform(
        "turns", lambda t: F.struct(_escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text"))
    )
    first = turns.select("conv_id", "turns", plain.alias("plain"), _render(F.col("turns")).alias("raw"))
    compared = first.select("*", (~parse(F.col("raw")).eqNullSafe(F.col("plain"))).alias("escaped"))
    written = compared.select(
        "conv_id", "escaped", F.when(F.col("escaped"), escaped).otherwise(F.col("plain")).alias("written")
    )

    def run(t: Column) -> Column:
        frame = F.length(t["role"]) + len(START) + 1
        loss = t["role"] == LOSS_ROLE
        return F.struct(
            F.when(loss, frame).otherwise(frame + F.length(t["text"])).alias("skip"),
            F.when(loss, F.length(t["text"])).otherwise(0).alias("take"),
        )

    return written.select(
        "conv_id", _render(F.col("written")).alias("formatted"), F.transform("written", run).alias("mask"), "escaped"
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns``, and ``loss_texts``, the texts
    under the loss mask in order, unescaped."""
    closing = len(END) + 1
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    texts = F.aggregate(
        "mask",
        start,
        lambda seen, r: F.struct(
            (seen["at"] + r["skip"] + r["take"] + closing).alias("at"),
            F.when(
                r["take"] > 0,
                F.array_append(seen["texts"], F.substring(F.col("formatted"), seen["at"] + r["skip"] + 1, r["take"])),
            )
            .otherwise(seen["texts"])
            .alias("texts"),
        ),
        lambda seen: F.transform(seen["texts"], unescape),
    )
    return formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), texts.alias("loss_texts"))
