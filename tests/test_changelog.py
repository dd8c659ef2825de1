"""The changelog job and the snapshot diff, against brute-force recomputation."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillflow.operators.changelog import snapshot_changes
from rillflow.plans import changes
from rillflow.sources.tables import read_table
from tests.helpers import tables_dir


def test_running_top_snapshots_match_recomputation(spark):
    hits = read_table(spark, tables_dir("sf0.01"), "page_hits")
    got = sorted(tuple(r) for r in changes.running_top_snapshots(hits).collect())
    pdf = hits.where(F.col("user").isNotNull()).select("user", "url", F.unix_millis("ingest_ts").alias("a")).toPandas()
    pdf["period"] = pdf["a"] - pdf["a"] % 3_600_000
    want = []
    for period in sorted(pdf["period"].unique()):
        counts = pdf[pdf["period"] <= period].groupby("user")["url"].count().reset_index()
        top = counts.sort_values(["url", "user"], ascending=[False, True]).head(2)
        want += [(int(period), u, int(c), i + 1) for i, (u, c) in enumerate(zip(top["user"], top["url"]))]
    assert got == sorted(want)


def test_changes_replay_into_the_last_snapshot(spark):
    hits = read_table(spark, tables_dir("sf0.01"), "page_hits")
    log = changes.changelog(spark, tables_dir("sf0.01")).orderBy("period_start", "row_num", F.col("op").desc())
    state = {}
    for row in log.collect():
        if row["op"] in ("+I", "+U"):
            state[row["row_num"]] = (row["uid"], row["cnt"])
        elif row["op"] == "-U":
            assert state[row["row_num"]] == (row["uid"], row["cnt"])
    final = changes.running_top_snapshots(hits).orderBy(F.col("as_of").desc()).limit(2).collect()
    assert state == {r["row_num"]: (r["uid"], r["cnt"]) for r in final}


def test_snapshot_changes_kinds(spark):
    before = spark.createDataFrame([(1, "a", 5), (2, "b", 3), (3, "c", 1)], "row_num int, uid string, cnt long")
    after = spark.createDataFrame([(1, "a", 6), (2, "b", 3), (4, "d", 2)], "row_num int, uid string, cnt long")
    got = sorted(tuple(r) for r in snapshot_changes(before, after, ["row_num"], ["uid", "cnt"]).collect())
    assert got == [("+I", 4, "d", 2), ("+U", 1, "a", 6), ("-D", 3, "c", 1), ("-U", 1, "a", 5)]
