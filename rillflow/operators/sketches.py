"""Approximate aggregates for groups too large to count exactly.

* distinct counts per group use Spark's HyperLogLog++ (``approx_count_distinct``), a partial
  aggregate whose per-task state is a fixed-size register array;
* frequent items per group use mergeable Misra-Gries summaries: every task keeps at most ``k``
  counters per group, summaries of different tasks are merged per group, and every estimate is
  at most ``N / (k + 1)`` below the true count, where ``N`` is the group's row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.session import ship_package


def approx_distinct(df: DataFrame, group_cols: list[str], value: str, rsd: float = 0.01,
                    out: str = "uv_est") -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group, as a double."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def _reduce_summary(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction of exact or merged counters to at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    kth = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - kth
    return reduced[reduced > 0]


def frequent_items(df: DataFrame, group_col: str, item: str, k: int = 100,
                   count_col: str = "cnt_est") -> DataFrame:
    """Mergeable Misra-Gries summaries: up to ``k`` (group, item, estimated count) rows per group.

    Each partition summarises its rows per group, keeping at most ``k`` counters; the summaries are
    then merged per group with the same reduction.  Estimates never exceed the true count and fall
    short of it by at most ``N / (k + 1)``.  Items are compared exactly; null items are skipped.
    """
    ship_package(df.sparkSession)
    group_type = df.schema[group_col].dataType
    schema = T.StructType([T.StructField("g", group_type), T.StructField("item", T.StringType()),
                           T.StructField("c", T.LongType())])

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        for pdf in batches:
            pdf = pdf.dropna(subset=["item"])
            for g, counts in pdf.groupby("g")["item"].value_counts().groupby(level=0):
                counts = counts.droplevel(0)
                prev = summaries.get(g)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                summaries[g] = _reduce_summary(merged, k)
        for g, counts in summaries.items():
            yield pd.DataFrame({"g": g, "item": counts.index.astype(object), "c": counts.values.astype("int64")})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # partial summaries arrive sorted by group; each group's counters are merged and reduced
        current, parts = None, []

        def flush():
            merged = _reduce_summary(pd.concat(parts).groupby("item")["c"].sum(), k)
            return pd.DataFrame({"g": current, "item": merged.index.astype(object),
                                 "c": merged.values.astype("int64")})

        for pdf in batches:
            for g, part in pdf.groupby("g", sort=False):
                if parts and g != current:
                    yield flush()
                    parts = []
                current = g
                parts.append(part)
        if parts:
            yield flush()

    partial = (df.select(F.col(group_col).alias("g"), F.col(item).alias("item"))
                 .mapInPandas(local, schema))
    merged = partial.repartition("g").sortWithinPartitions("g").mapInPandas(merge, schema)
    return merged.select(F.col("g").alias(group_col), F.col("item").alias(item), F.col("c").alias(count_col))
