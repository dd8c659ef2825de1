"""Running totals of a key sort their rows once."""

from __future__ import annotations

from rillflow.operators.keyed import every_nth_mean


def test_a_task_sorts_its_rows_once(spark):
    rows = spark.createDataFrame([("ann", 60_000 * n // 3, n) for n in range(10)], "user string, ts_ms long, seq long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        means = every_nth_mean(rows, "user", "ts_ms", "seq", 5)
        plan = means._jdf.queryExecution().executedPlan().toString()
        assert plan.count(" Sort [") == 3  # the rows once, the totals of their chunks twice
        assert sorted(map(tuple, means.collect())) == [("ann", 5, 40_000), ("ann", 10, 90_000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
