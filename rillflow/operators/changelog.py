"""Changelogs of updating results: the difference between two snapshots as change rows.

``op`` is '+I' for a new key, '-D' for a key that disappeared, and '-U' then '+U' (old row, new row)
for a key whose values changed; unchanged keys give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Change rows turning snapshot ``before`` into ``after``; keys are compared null-safely."""
    b = before.select(*keys, *[F.col(v).alias(f"_b_{v}") for v in values]).withColumn("_b", F.lit(True))
    a = after.select(*keys, *[F.col(v).alias(f"_a_{v}") for v in values]).withColumn("_a", F.lit(True))
    cond = None
    for k in keys:
        term = b[k].eqNullSafe(a[k])
        cond = term if cond is None else (cond & term)
    joined = b.join(a, cond, "full_outer").select(
        *[F.coalesce(b[k], a[k]).alias(k) for k in keys],
        *[F.col(f"_b_{v}") for v in values], *[F.col(f"_a_{v}") for v in values], "_b", "_a")
    same = None
    for v in values:
        term = F.col(f"_b_{v}").eqNullSafe(F.col(f"_a_{v}"))
        same = term if same is None else (same & term)
    kinds = (F.when(F.col("_b").isNull(), F.array(F.lit("+I")))
              .when(F.col("_a").isNull(), F.array(F.lit("-D")))
              .when(~same, F.array(F.lit("-U"), F.lit("+U")))
              .otherwise(F.array().cast("array<string>")))
    exploded = joined.withColumn("op", F.explode(kinds))
    old = F.col("op").isin("-D", "-U")
    return exploded.select("op", *keys, *[F.when(old, F.col(f"_b_{v}")).otherwise(F.col(f"_a_{v}")).alias(v)
                                          for v in values])
