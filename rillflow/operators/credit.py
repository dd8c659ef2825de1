"""Credits outcomes, such as orders, to what their users did shortly before.

Pairing every outcome with every action before it would multiply the rows of a busy user.  Instead each action
counts for the stretch of time that reaches to the user's next action of its kind, or to the end of its effect,
so stretches never overlap.  The outcomes in a stretch are the difference of two running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div_by, floor_start


def _stretches(actions: DataFrame, keys: list[str], effect_ms: int) -> DataFrame:
    """Add ``until``, the time of the next action with equal ``keys`` or the end of this one's effect.

    Actions (``keys``, chunk, action, ts), distinct in keys and ts, are cut into chunks as wide as the effect; each
    chunk also sees the first action of the chunk after it.  A task so orders no more rows than a chunk has milliseconds.
    """
    following = actions.groupBy(*keys, (F.col("chunk") - 1).alias("chunk")).agg(F.min("ts").alias("ts"))
    both = actions.withColumn("own", F.lit(True)).unionByName(following, allowMissingColumns=True)
    later = F.lead("ts").over(Window.partitionBy(*keys, "chunk").orderBy("ts"))
    return both.withColumn("until", F.least(later, F.col("ts") + effect_ms)).where("own")


def credited_outcomes(actions: DataFrame, outcomes: DataFrame, effect_ms: int, period_ms: int) -> DataFrame:
    """``(period, action, outcomes, last_outcomes)`` per period of the outcomes' times and action that led to any.

    An action (user, action, ts, tie) leads to the outcomes (user, ts) of its user at its own time and less than
    ``effect_ms`` later; ``period_ms`` must be a multiple of that.  ``outcomes`` counts each once per action, however
    often that was repeated, and ``last_outcomes`` those with no later action, by (ts, tie), before them.
    """
    if period_ms % effect_ms:
        raise ValueError("period_ms must be a multiple of effect_ms")
    chunk = floor_div_by("ts", effect_ms)
    near = outcomes.select("user", F.explode(F.array(chunk - 1, chunk)).alias("chunk")).distinct()
    useful = actions.withColumn("chunk", chunk).join(near, ["user", "chunk"], "left_semi")
    each = useful.groupBy("user", "chunk", "action", "ts").agg(F.max("tie").alias("tie"))
    last = each.groupBy("user", "chunk", "ts").agg(F.max_by("action", "tie").alias("action"))
    stretches = _stretches(each.drop("tie"), ["user", "action"], effect_ms).withColumn("last", F.lit(False)).unionByName(
        _stretches(last, ["user"], effect_ms).withColumn("last", F.lit(True)))

    # Outcomes are counted from the start of each chunk.  The count is taken off where a stretch starts and added where
    # it ends; one that runs on into the next chunk ends in both.
    def bound(at, chunk, sign):
        return F.struct(at.alias("ts"), chunk.alias("chunk"), F.lit(sign).alias("sign"))

    here, end = F.col("chunk"), (F.col("chunk") + 1) * effect_ms
    within = F.array(bound(F.col("ts"), here, -1), bound(F.least("until", end), here, 1))
    bounds = F.when(F.col("until") > end, F.concat(within, F.array(bound(F.col("until"), here + 1, 1)))).otherwise(within)
    points = stretches.select("user", "action", "last", F.explode(bounds).alias("at")).select("user", "action", "last", "at.*")
    found = outcomes.groupBy("user", "ts").agg(F.count(F.lit(1)).alias("found")).withColumn("chunk", chunk)
    so_far = F.sum("found").over(Window.partitionBy("user", "chunk").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1))
    counted = points.unionByName(found, allowMissingColumns=True).withColumn("change", F.coalesce(so_far, F.lit(0)) * F.col("sign"))
    return counted.where(F.col("sign").isNotNull()).groupBy(floor_start(here * effect_ms, period_ms).alias("period"), "action").agg(
        F.sum(F.when(~F.col("last"), F.col("change")).otherwise(0)).alias("outcomes"),
        F.sum(F.when(F.col("last"), F.col("change")).otherwise(0)).alias("last_outcomes")).where("outcomes > 0")
