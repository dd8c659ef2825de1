"""Render conversations as training text and read them back.

A turn is ``### role: text``, a line end and ``</turn>`` on a line of its own.  A text that the parser
would not give back as it was is escaped: each control string in it gets one more backslash in front,
and the parser takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTROL = r"(\\*(?:### |</turn>))"
_TURN = r"(?s)### ([^:]*): (.*?)\n</turn>\n"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """The text as it was before it was escaped."""
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def parse_turns(formatted: Column) -> Column:
    """The turns in a rendered text, as an array of ``(role, text)``."""
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)), F.url_decode).alias("role"),
        F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2)), unescape).alias("text"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(": "), text, F.lit("\n</turn>\n"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are joined in ascending order of ``turn``; rows with an equal number follow by role and text,
    and repeated rows stay.  Null roles and texts are empty; null conv_ids form one conversation.
    ``loss_spans`` lists the start and length, in characters of ``formatted``, of each text of
    ``trained_role``, in order.  Each turn is rendered, parsed again and compared with its source; it is
    escaped only if they differ.  Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = parse_turns(_render(F.col("role"), F.col("text")))
    survives = (F.size(plain) == 1) & plain[0]["role"].eqNullSafe(F.col("role")) & plain[0]["text"].eqNullSafe(F.col("text"))
    rows = (rows.withColumn("body", F.when(survives, F.col("text")).otherwise(_escape(F.col("text"))))
                .withColumn("rendered", _render(F.col("role"), F.col("body"))))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    head = F.length(F.url_encode("role")) + 6
    rows = rows.select("conv_id", F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)).alias("at"), "rendered",
                       (F.col("role") == trained_role).alias("trained"), head.alias("head"), F.length("body").alias("size"))
    parts = F.sort_array(F.collect_list(F.struct("at", "rendered", "trained", "head", "size")))
    return rows.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["rendered"]), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["trained"]),
                    lambda p: F.struct((p["at"] + p["head"]).alias("start"), p["size"].alias("length"))).alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its rendered text: turns, a digest of them and of the trained texts."""
    read = format_conversations(turns).select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"]))), "").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
