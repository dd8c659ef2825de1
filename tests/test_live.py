"""Live jobs over several batches: restarts, replays, shared arrival times and a watch by the real clock."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from rillflow import session
from rillflow.plans import live
from rillflow.sources.tables import SCHEMAS, table_bytes
from rillflow.streaming import activity, boards, repair, silence, sinks
from rillflow.streaming.sinks import append_stream
from tests.tables import clicks, write_tables

START = 1_770_000_000_000


def _append(spark, folder: str, rows: list[tuple], schema) -> None:
    """One more file for a stream over ``folder``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _forget_last_commit(checkpoint: str) -> None:
    """As if the process had died after its last batch: the next run replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def _window_counts(hits: list[dict]) -> dict:
    """(live, missed) per url and window, straight from the definition."""
    found = {}
    for hit in hits:
        earlier = [h["ts_ms"] for h in hits if h["ingest_ts"] < hit["ingest_ts"]]
        for step in range(5 if hit["url"] is not None else 0):
            start = hit["ts_ms"] // 2000 * 2000 - 2000 * step
            missed = bool(earlier) and start + 70_000 <= max(earlier) - 5000
            found.setdefault((hit["url"], start), [0, 0])[missed] += 1
    return {key: tuple(counts) for key, counts in found.items()}


def test_late_clicks_are_repaired_over_restarts(spark, tmp_path):
    rng = random.Random(3)
    # made-up clicks; several share an arrival second, also across files, and many come minutes late
    hits = clicks(*[(None, rng.choice(["./a", "./b", "", None]), START + 1000 * n - rng.choice([0, 0, 3_000, 66_000, 74_000, 400_000]),
                     START + 4000 * (n // 4)) for n in range(240)])
    src, checkpoint = str(tmp_path / "src"), str(tmp_path / "checkpoint")
    counts = repair.WindowCounts(str(tmp_path / "views"))
    fields = SCHEMAS["page_hits"].fieldNames()
    for done, upto in ((0, 90), (90, 91), (91, 240)):
        _append(spark, src, [tuple(h[f] for f in fields) for h in hits[done:upto]], SCHEMAS["page_hits"])
        if done:
            _forget_last_commit(checkpoint)
        counts.run(spark.readStream.schema(SCHEMAS["page_hits"]).parquet(src), checkpoint)
        expected = _window_counts(hits[:upto])
        found = {(r["url"], r["window_start"]): (r["live_cnt"], r["missed_cnt"]) for r in counts.repaired_counts(spark).collect()}
        assert found == expected
        live = {(r["url"], r["window_start"]): r["views"] for r in counts.live_counts(spark).collect()}
        assert live == {key: n for key, (n, _) in expected.items() if n}
    late = counts.late_clicks(spark).agg(F.sum("missed"), F.count_distinct("seq"), F.count("*")).first()
    assert late[0] == sum(missed for _, missed in expected.values()) > 0 and late[1] == late[2]


def test_windows_are_counted_in_order_across_spans(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    # made-up clicks around the borders of the ten-minute spans that tasks take; some miss all windows, some come twice
    hits = clicks(*[(None, rng.choice(["./a", "./b", "", None]), START + rng.randrange(-2, 3) * 600_000 + rng.randrange(-12_000, 12_000),
                     START + 1000 * (n // 3)) for n in range(400)])
    hits += hits[::9]
    counts = repair.WindowCounts(str(tmp_path / "views"))
    counts.add_batch(spark.createDataFrame([tuple(h.values()) for h in hits], SCHEMAS["page_hits"]), 0)
    expected, repaired = _window_counts(hits), counts.repaired_counts(spark)
    assert Counter(map(tuple, repaired.collect())) == Counter(
        (url, start, start + 10_000, live, missed, live + missed) for (url, start), (live, missed) in expected.items())
    found = counts.live_counts(spark)
    assert {(r["url"], r["window_start"]): r["views"] for r in found.collect()} == {key: n for key, (n, _) in expected.items() if n}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan      # no task holds a table of all its windows
    usual = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(repair, "_TASK_PANES", 1)
    panes = spark.read.parquet(str(tmp_path / "views" / "live")).count()
    assert found.rdd.getNumPartitions() == usual < panes == counts.live_counts(spark).rdd.getNumPartitions()


def test_windows_are_not_shuffled(spark, tmp_path):
    counts = repair.WindowCounts(str(tmp_path / "views"))
    hits = clicks((None, "./a", START + 599_000), (None, "./a", START + 601_000))
    fields = SCHEMAS["page_hits"].fieldNames()
    counts.add_batch(spark.createDataFrame([tuple(h[f] for f in fields) for h in hits], SCHEMAS["page_hits"]), 0)
    repaired = counts.repaired_counts(spark)
    above, _, below = repaired._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    assert "Exchange" not in above and "Exchange" in below
    assert {(r["url"], r["window_start"]): (r["live_cnt"], r["missed_cnt"]) for r in repaired.collect()} == _window_counts(hits)


def test_counts_of_no_clicks(spark, tmp_path):
    counts = repair.WindowCounts(str(tmp_path / "views"))
    counts.add_batch(spark.createDataFrame([], SCHEMAS["page_hits"]), 0)
    assert counts.repaired_counts(spark).collect() == []


def test_silence_is_noticed_by_the_clock(spark, tmp_path):
    src, table, checkpoint = (str(tmp_path / name) for name in ("src", "alerts", "checkpoint"))
    schema = "feed string, arrival long"

    def wait_for(expected: list[tuple]) -> None:
        deadline = time.time() + 60
        while (found := sorted(map(tuple, silence.read_alerts(spark, table).collect()))) != expected:
            assert time.time() < deadline, found
            time.sleep(0.5)

    now = int(time.time() * 1000)
    _append(spark, src, [("a", now - 9_000), ("a", now - 9_000), ("a", now - 4_000), ("a", now), ("b", now - 6_001), ("b", now - 1_000)],
            schema)
    alerts = silence.silence_stream(spark.readStream.schema(schema).parquet(src))
    query = silence.watch(alerts, table, checkpoint)
    first = ("b", now - 6_001, now - 1_001, now - 1_000)
    wait_for([("a", now, now + 5_000, None), first, ("b", now - 1_000, now + 4_000, None)])  # no further row came
    assert time.time() * 1000 >= now + 5_000
    query.stop()
    # after a restart, one feed has resumed; the other never stopped, its row only took long to get here
    _append(spark, src, [("a", now + 5_001), ("b", now + 4_000)], schema)
    query = silence.watch(alerts, table, checkpoint)
    wait_for([("a", now, now + 5_000, now + 5_001), ("a", now + 5_001, now + 10_001, None), first, ("b", now + 4_000, now + 9_000, None)])
    query.stop()


def test_activity_reports_survive_restarts(spark, tmp_path):
    rng = random.Random(5)
    schema = "user string, ts_ms long, feed int, id long, kind int"
    # made-up events of three users in order of arrival, up to a minute late, every seventh delivered twice
    events = [(rng.choice("uuuvw"), START + 2_500 * n - rng.randrange(60_000), rng.randrange(3), n, rng.randrange(4)) for n in range(150)]
    src, table, checkpoint = (str(tmp_path / name) for name in ("src", "reports", "checkpoint"))
    os.makedirs(src)
    reports = activity.activity_stream(spark.readStream.schema(schema).parquet(src), "2 minutes")
    for part in (events[:60], events[50:100:7] + events[60:110], events[110:], [("end", START + 10**9, 0, -1, 3)],
                 [("end", START + 10**9 + 1, 0, -2, 3)]):
        _append(spark, src, part, schema)
        if os.path.exists(checkpoint):
            _forget_last_commit(checkpoint)
        assert append_stream(reports, table, checkpoint) == 0
    expected = Counter()
    for user in "uvw":
        mine = sorted({(ts_ms, feed, n, kind) for name, ts_ms, feed, n, kind in events if name == user})
        fire = None
        for ts_ms, *_ in mine:
            if fire is None or ts_ms > fire:
                fire = ts_ms + 10_000
                kinds = Counter(kind for at, _, _, kind in mine if at <= fire)
                expected[(user, fire, kinds[0], kinds[1], kinds[2])] += 1
    found = spark.read.schema(activity.ACTIVITY_SCHEMA).parquet(table).where("user != 'end'").collect()
    assert Counter(map(tuple, found)) == expected
    batch = activity.all_activity(spark.createDataFrame(events + events[::7], schema)).collect()
    assert Counter(map(tuple, batch)) == expected


def test_activity_of_large_inputs_is_kept_in_more_partitions(spark, tmp_path, monkeypatch):
    # made-up events; one click has no user, one click and one order are delivered twice
    hits = clicks(("ann", "./a", START), (None, "./a", START), ("bob", None, START + 4_000), ("ann", "./b", START + 10_001))
    attempts = [{"attempt_id": n, "user_id": "ann", "status": status, "ts_ms": START + 9_000} for n, status in enumerate(["fail", "success"])]
    orders = [{"event_id": 1, "user_id": "bob", "event_type": "create", "ts_ms": START + 14_000}] * 2
    folder = write_tables(spark, str(tmp_path / "tables"), page_hits=[*hits, hits[0]], login_attempts=attempts, order_events=orders)
    size = sum(table_bytes(spark, folder, name) for name in ("page_hits", "login_attempts", "order_events"))
    wanted = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(session, "checkpoint_root", lambda _: str(tmp_path))
    monkeypatch.setattr(sinks, "STATE_PARTITION_BYTES", -(-size // wanted))
    found = live.customer_activity_stream(spark, folder).collect()
    assert sorted(map(tuple, found)) == [("ann", START + 10_000, 1, 1, 0), ("ann", START + 20_001, 2, 1, 0),
                                         ("bob", START + 14_000, 1, 0, 1)]
    (state,) = tmp_path.glob("rillflow-runs/customer_activity_stream/*/checkpoint/state/0")
    assert sum(partition.name.isdigit() for partition in state.iterdir()) == wanted


def _page_boards(hits: list[dict]) -> dict:
    """(path, views, place on the board before) per window and place, straight from the definition."""
    views = Counter((hit["ts_ms"] // 5000 * 5000 - step, hit["url"].split("?")[0]) for hit in hits if hit["url"] is not None
                    for step in (0, 5000))
    ranked = {start: sorted((-n, path) for (at, path), n in views.items() if at == start)[:2] for start, _ in views}
    places = {(start, path): place for start, board in ranked.items() for place, (_, path) in enumerate(board, 1)}
    return {(start, place): (path, -n, places.get((start - 5000, path)))
            for start, board in ranked.items() for place, (n, path) in enumerate(board, 1)}


def test_page_boards_are_published_once_over_and_corrected(spark, tmp_path):
    rng = random.Random(11)
    # made-up clicks, every fourth up to a minute late
    hits = clicks(*[("u", rng.choice(["./a", "./a?x", "./b", "./c", "", None]), START + 700 * n - (n % 4 == 0) * rng.randrange(60_000))
                    for n in range(300)])
    src, checkpoint = str(tmp_path / "src"), str(tmp_path / "checkpoint")
    pages = boards.PageBoards(str(tmp_path / "pages"))
    fields = SCHEMAS["page_hits"].fieldNames()
    for done, upto in ((0, 100), (100, 101), (101, 220), (220, 300)):
        _append(spark, src, [tuple(h[f] for f in fields) for h in hits[done:upto]], SCHEMAS["page_hits"])
        if done:
            _forget_last_commit(checkpoint)
        pages.run(spark.readStream.schema(SCHEMAS["page_hits"]).parquet(src), checkpoint)
        expected = _page_boards(hits[:upto])
        newest = max(h["ts_ms"] for h in hits[:upto] if h["url"] is not None)

        def found(rows):
            return {(r["window_start"], r["rank"]): (r["path"], r["cnt"], r["prev_rank"]) for r in rows.collect()}

        assert found(pages.final(spark)) == expected
        assert found(pages.published(spark)) == {key: row for key, row in expected.items() if key[0] + 10_000 <= newest}


def test_page_boards_of_no_clicks(spark, tmp_path):
    pages = boards.PageBoards(str(tmp_path / "pages"))
    pages.add_batch(spark.createDataFrame([], boards.STANDING_SCHEMA), 0)
    assert pages.final(spark).collect() == pages.published(spark).collect() == []
