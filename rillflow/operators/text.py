"""Tokens and word counts over text lines.

Lines split at each single space U+0020; empty tokens between adjacent spaces are kept and trailing
empty tokens dropped, so an empty line gives one empty token and a line of spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import split_drop_trailing

# Lines per chunk when numbering a word's occurrences in line order.
_LINES_PER_CHUNK = 50_000


def tokens(df: DataFrame, text_col: str = "value", keep: list[str] | None = None,
           token_col: str = "token") -> DataFrame:
    """One row per token with its 0-based position ``pos``; ``keep`` columns are carried along."""
    keep = keep or []
    return df.select(*keep, F.posexplode(split_drop_trailing(text_col, " ")).alias("pos", token_col))


def word_counts(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every distinct token (exact, case-sensitive) over all lines."""
    return tokens(df, text_col, token_col="word").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(df: DataFrame, line_col: str = "line_id", text_col: str = "value",
                        lines_per_chunk: int = _LINES_PER_CHUNK) -> DataFrame:
    """At every token occurrence, that word's count so far in (line, position) order.

    A frequent word (even the empty token) is numbered in pieces of ``lines_per_chunk`` lines, each
    offset by the word's totals in earlier pieces, so no single task numbers all of its occurrences.
    """
    toks = (tokens(df, text_col, keep=[line_col], token_col="word")
            .withColumn("_chunk", F.floor(F.col(line_col) / F.lit(lines_per_chunk))))
    chunk_counts = toks.groupBy("word", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("word").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy("word", "_chunk").orderBy(line_col, "pos")
    return (toks.join(offsets, ["word", "_chunk"])
                .select(line_col, "pos", "word",
                        (F.col("_off") + F.row_number().over(within)).cast("bigint").alias("cnt")))
