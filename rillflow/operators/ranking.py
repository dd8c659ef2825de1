"""Top-N rankings per group and overall.

Ties are broken by the listed order columns, so results are deterministic.  Per-group top-N uses
``row_number() <= n``, which Spark plans as a window group limit: each task keeps only the top rows
of each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group under ``order``; ``rank_col`` numbers them from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows overall, numbered from 1.

    ``orderBy().limit(n)`` becomes a take-ordered operator: every task keeps its own top ``n`` and
    only those reach the final merge, so no task ever sorts the whole input.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_table_aggregate(df: DataFrame, group_col: str, entity: str, score: str, n: int,
                          rank_col: str = "rank") -> DataFrame:
    """A table aggregate: up to ``n`` (group, entity, score, rank) rows per group.

    Entities are ranked by score descending, then entity ascending.
    """
    ranked = top_n_per_group(df, [group_col], [F.col(score).desc(), F.col(entity).asc()], n, rank_col)
    return ranked.select(group_col, entity, score, rank_col)
