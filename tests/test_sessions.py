"""Sessions of a key across time chunks."""

from __future__ import annotations

import random

from rillflow.operators.windows import with_session_start


def test_sessions_cross_chunks(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randrange(-20_000, 20_000), n, "x") for n in range(300)]
    expected, last = {}, {}
    for user, ts, n, _ in sorted(rows, key=lambda row: row[:3]):
        previous, start = last.get(user, (None, None))
        start = ts if previous is None or ts - previous > 200 else start
        expected[n], last[user] = start, (ts, start)
    table = spark.createDataFrame([*rows, (None, 5, 300, "x")], "user string, ts_ms long, seq long, page string")
    for chunk_ms in (100, 1_000, 60_000):  # shorter and longer than a session
        tagged = with_session_start(table, "user", "ts_ms", "seq", 200, chunk_ms=chunk_ms)
        assert {r["seq"]: r["session_start"] for r in tagged.collect()} == expected


def test_rows_are_shuffled_once(spark):
    table = spark.createDataFrame([("a", 1, 1, "x")], "user string, ts_ms long, seq long, page string")
    plan = with_session_start(table, "user", "ts_ms", "seq", 200)._jdf.queryExecution().executedPlan().toString()
    exchanges = plan.count("Exchange hashpartitioning")
    assert exchanges <= 4, "the rows, their times, a row per chunk and the chunks that go on"
