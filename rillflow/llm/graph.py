"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import checkpoint_root


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a link, where component is the smallest node reachable.

    Links are replaced again and again by links to smaller nodes (large star and small star steps)
    until every node points straight at its component; a chain of n links takes about log(n) rounds.
    Nothing is gathered outside Spark, and each round is checkpointed, so lost executors cost one
    round at most.  Null ends and self-links are ignored; no links give no rows.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest("u", "v"), F.least("u", "v")
    current = (links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
                    .select(high.alias("u"), low.alias("v")).distinct().checkpoint())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(current.select("v", "v").distinct()))
        state = seen
        both = current.union(current.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest))
        current = small.distinct().checkpoint()
