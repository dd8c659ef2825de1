"""Exact percentiles of large groups, without sorting a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div_by

RANGE = 1024     # width of the value ranges that are counted first


def exact_percentiles(df: DataFrame, group: list[str], value: str, percents: dict[str, int], width: int = RANGE) -> DataFrame:
    """Per group the number of rows ``cnt`` and, under each name in ``percents``, that percentile of an integer column.

    The p-th percentile is the smallest value such that at least p percent of the group's values are no
    larger.  Values are counted by ranges of ``width`` first.  The running total over a group's ranges
    tells which range holds a percentile, and only values in such ranges are then counted one by one, so
    no task ever gets the rows of a group.  Null values are left out; columns of ``group`` aren't null.
    """
    ranged = df.where(F.col(value).isNotNull()).withColumn("_range", floor_div_by(value, width))
    so_far = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (ranged.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
                    .withColumn("_upto", F.sum("_n").over(so_far))
                    .withColumn("cnt", F.sum("_n").over(Window.partitionBy(*group))))
    before = F.col("_upto") - F.col("_n")

    def inside(percent: int):
        return (before * 100 < F.col("cnt") * percent) & (F.col("_upto") * 100 >= F.col("cnt") * percent)

    wanted = ranges.where(reduce(lambda a, b: a | b, map(inside, percents.values()))).select(
        *group, "_range", "cnt", before.alias("_before"))
    by_value = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    values = (ranged.join(wanted, [*group, "_range"]).groupBy(*group, "_range", "cnt", "_before", value)
                    .agg(F.count("*").alias("_n")).withColumn("_upto", F.col("_before") + F.sum("_n").over(by_value)))
    return values.groupBy(*group, "cnt").agg(*(
        F.min(F.when(F.col("_upto") * 100 >= F.col("cnt") * percent, F.col(value))).alias(name) for name, percent in percents.items()))
