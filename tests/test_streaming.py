"""Streams: restarts from checkpoints, replayed batches and agreement with the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rillflow.plans import patterns
from rillflow.sources.tables import SCHEMAS, read_table
from rillflow.streaming import jobs, logins, markers, orders
from rillflow.streaming.sinks import read_batches
from tests.helpers import tables_dir


def _split_into_files(df, folder: str, order_col: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in arrival order; returns the file folders in order."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _stream(spark, folder: str, name: str):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
                 .option("recursiveFileLookup", "true").parquet(folder))


def test_line_ingest_survives_restart_and_replay(spark, tmp_path):
    lines = read_table(spark, tables_dir("sf0.01"), "log_lines")
    src = str(tmp_path / "src")
    _split_into_files(lines, src, "line_id", 3)
    clicks, quarantine, ckpt = (str(tmp_path / x) for x in ("clicks", "quarantine", "ckpt"))
    jobs.ingest_line_stream(_stream(spark, src, "log_lines"), clicks, quarantine, ckpt)
    # forget that the last batch was committed: the restarted query replays it
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.ingest_line_stream(_stream(spark, src, "log_lines"), clicks, quarantine, ckpt)
    ok = read_batches(spark, clicks, jobs.CLICKS_SCHEMA)
    bad = read_batches(spark, quarantine, jobs.QUARANTINE_SCHEMA)
    ids = [r["line_id"] for r in ok.select("line_id").union(bad.select("line_id")).collect()]
    assert sorted(ids) == sorted(r["line_id"] for r in lines.select("line_id").collect())


def test_upsert_counts_across_batches(spark, tmp_path):
    hits = read_table(spark, tables_dir("sf0.01"), "page_hits")
    src = str(tmp_path / "src")
    _split_into_files(hits, src, "seq", 3)
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    jobs.upsert_user_counts(_stream(spark, src, "page_hits"), table, ckpt)
    got = {r["uid"]: r["cnt"] for r in jobs.read_upsert_table(spark, table).collect()}
    want = {r["user"]: r["cnt"] for r in hits.where(F.col("user").isNotNull())
            .groupBy("user").agg(F.count("url").alias("cnt")).collect()}
    assert got == want


@pytest.mark.parametrize("parts", [1, 4])
def test_order_stream_equals_batch(spark, tmp_path, parts):
    folder = tables_dir("sf0.01")
    events = read_table(spark, folder, "order_events")
    src, control = str(tmp_path / "src"), str(tmp_path / "control")
    _split_into_files(events, src, "event_id", parts)
    stream = _stream(spark, src, "order_events").unionByName(
        markers.control_stream(spark, control, SCHEMAS["order_events"]))
    paid, timeouts = str(tmp_path / "paid"), str(tmp_path / "timeouts")
    outcomes = orders.order_outcomes(stream, "10 minutes")
    markers.run_to_end_of_input(
        lambda: orders.write_order_outcomes(outcomes, paid, timeouts, str(tmp_path / "ckpt")),
        spark, control, SCHEMAS["order_events"], "order_id", "ts_ms")
    got_paid = sorted((r["order_id"], r["create_ts"], r["pay_ts"])
                      for r in read_batches(spark, paid, orders.OUTPUT_SCHEMA).collect())
    want_paid = sorted((r["order_id"], r["create_ts"], r["pay_ts"])
                       for r in patterns.order_pay_match(spark, folder).collect())
    assert got_paid == want_paid
    got_out = sorted((r["order_id"], r["create_ts"]) for r in read_batches(spark, timeouts, orders.OUTPUT_SCHEMA).collect())
    want_out = sorted((r["order_id"], r["create_ts"]) for r in patterns.order_pay_timeouts(spark, folder).collect())
    assert got_out == want_out


def test_login_alert_stream_equals_batch_over_several_batches(spark, tmp_path):
    folder = tables_dir("sf0.01")
    attempts = read_table(spark, folder, "login_attempts")
    src, control = str(tmp_path / "src"), str(tmp_path / "control")
    with_us = attempts.withColumn("_arr", F.unix_micros("received_ts"))
    for i, path in enumerate(_split_into_files(with_us, str(tmp_path / "tmp"), "_arr", 3)):
        spark.read.parquet(path).drop("_arr").coalesce(1).write.parquet(os.path.join(src, f"part-{i}"))
    stream = _stream(spark, src, "login_attempts").unionByName(
        markers.control_stream(spark, control, SCHEMAS["login_attempts"]))
    alerts = str(tmp_path / "alerts")
    markers.run_to_end_of_input(
        lambda: logins.login_alerts(stream, alerts, str(tmp_path / "state"), str(tmp_path / "ckpt")),
        spark, control, SCHEMAS["login_attempts"], "user_id", "ts_ms")
    got = sorted(tuple(r) for r in read_batches(spark, alerts, logins.ALERT_SCHEMA).collect())
    want = sorted(tuple(r) for r in patterns.login_fail_within(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("slide_ms", [None, 2_000])
def test_windowed_counts_stream_equal_batch(spark, tmp_path, slide_ms):
    from rillflow.operators import windows as W

    folder = tables_dir("sf0.01")
    hits = read_table(spark, folder, "page_hits").where(F.col("user").isNotNull())
    src = str(tmp_path / "src")
    _split_into_files(hits, src, "seq", 2)
    stream = (_stream(spark, src, "page_hits").where(F.col("user").isNotNull())
              .withColumn("event_time", F.timestamp_millis("ts_ms"))
              .withWatermark("event_time", "1000 days"))
    counts = W.windowed_count(stream, ["user"], "ts_ms", 10_000, slide_ms)
    query = (counts.writeStream.outputMode("complete").format("memory")
                   .queryName(f"windowed_counts_{slide_ms or 0}").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(tuple(r) for r in spark.table(f"windowed_counts_{slide_ms or 0}")
                 .select("user", "window_start", "window_end", "cnt").collect())
    want = sorted(tuple(r) for r in W.windowed_count(hits, ["user"], "ts_ms", 10_000, slide_ms)
                  .select("user", "window_start", "window_end", "cnt").collect())
    assert got == want


def test_union_of_click_streams_keeps_every_row(spark, tmp_path):
    from rillflow.plans.joins import union_streams

    folder = tables_dir("sf0.01")
    hits_src, lines_src = str(tmp_path / "hits"), str(tmp_path / "lines")
    _split_into_files(read_table(spark, folder, "page_hits"), hits_src, "seq", 2)
    _split_into_files(read_table(spark, folder, "log_lines"), lines_src, "line_id", 2)
    merged = jobs.union_click_streams(_stream(spark, hits_src, "page_hits"), _stream(spark, lines_src, "log_lines"))
    out = str(tmp_path / "out")
    jobs.copy_stream(merged.drop("event_time"), out, str(tmp_path / "ckpt"))
    def key(t):
        return tuple((v is None, "" if v is None else str(v)) for v in t)

    got = sorted((tuple(r) for r in spark.read.parquet(out).select("user", "url", "ts_ms", "origin").collect()), key=key)
    want = sorted((tuple(r) for r in union_streams(spark, folder).collect()), key=key)
    assert got == want


def test_ordered_scan_stream_equals_batch_with_disorder(spark, tmp_path):
    from rillflow.plans import state
    from rillflow.streaming import keyed as scans

    folder = tables_dir("sf0.01")
    hits = read_table(spark, folder, "page_hits").where(F.col("user").isNotNull())
    src, control = str(tmp_path / "src"), str(tmp_path / "control")
    # arrival order (ingest_ts) differs from event time: rows reach the stream out of order
    with_arrival = hits.withColumn("_arr", F.unix_micros("ingest_ts"))
    for i, path in enumerate(_split_into_files(with_arrival, str(tmp_path / "tmp"), "_arr", 3)):
        spark.read.parquet(path).drop("_arr").coalesce(1).write.parquet(os.path.join(src, f"part-{i}"))
    stream = _stream(spark, src, "page_hits").unionByName(markers.control_stream(spark, control, SCHEMAS["page_hits"]))
    output = "user string, seq long, ts_ms long, cnt long"
    from pyspark.sql.types import _parse_datatype_string
    results = scans.ordered_scan(stream.where(F.col("user").isNotNull() | (F.col("user") == markers.MARKER_KEY)),
                                 scans.RunningCountStep("user", "ts_ms", "seq"), "user", "ts_ms", "seq",
                                 ["user", "seq", "ts_ms"], _parse_datatype_string(output), max_delay="7 hours")
    out = str(tmp_path / "out")
    markers.run_to_end_of_input(lambda: scans.write_scan_results(results, out, str(tmp_path / "ckpt")),
                                spark, control, SCHEMAS["page_hits"], "user", "ts_ms")
    got = sorted(tuple(r) for r in spark.read.parquet(out).where(F.col("user") != markers.MARKER_KEY).collect())
    want = sorted(tuple(r) for r in state.running_count(spark, folder).collect())
    assert got == want


def test_running_reduce_and_inactivity_runs_on_a_stream(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from rillflow.plans import state
    from rillflow.streaming import keyed as scans

    folder = tables_dir("sf0.01")
    src, control = str(tmp_path / "src"), str(tmp_path / "control")
    _split_into_files(read_table(spark, folder, "page_hits"), src, "seq", 2)
    stream = (_stream(spark, src, "page_hits").unionByName(markers.control_stream(spark, control, SCHEMAS["page_hits"]))
              .where(F.col("user").isNotNull()))
    reduce_out = _parse_datatype_string("user string, seq long, ts_ms long, first_url string, latest_ts long")
    runs_out = _parse_datatype_string("user string, seq long, ts_ms long, cnt long")
    reduced = scans.ordered_scan(stream, scans.RunningReduceStep("user", "ts_ms", "seq", "url"), "user", "ts_ms",
                                 "seq", ["user", "seq", "ts_ms", "url"], reduce_out, max_delay="7 hours")
    runs = scans.ordered_scan(stream, scans.InactivityRunStep("user", "ts_ms", "seq", 10_000), "user", "ts_ms",
                              "seq", ["user", "seq", "ts_ms"], runs_out, max_delay="7 hours")
    r_out, t_out = str(tmp_path / "reduce"), str(tmp_path / "runs")

    def run_both():
        scans.write_scan_results(reduced, r_out, str(tmp_path / "ck1"))
        scans.write_scan_results(runs, t_out, str(tmp_path / "ck2"))

    markers.run_to_end_of_input(run_both, spark, control, SCHEMAS["page_hits"], "user", "ts_ms")

    def key(t):
        return tuple((v is None, "" if v is None else str(v)) for v in t)

    not_marker = F.col("user") != markers.MARKER_KEY
    got = sorted((tuple(r) for r in spark.read.parquet(r_out).where(not_marker).collect()), key=key)
    want = sorted((tuple(r) for r in state.running_reduce(spark, folder).collect()), key=key)
    assert got == want
    got = sorted(tuple(r) for r in spark.read.parquet(t_out).where(not_marker).collect())
    want = sorted(tuple(r) for r in state.ttl_count(spark, folder).collect())
    assert got == want


def test_every_nth_mean_and_count_windows_on_a_stream(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from rillflow.plans import state, windows
    from rillflow.streaming import keyed as scans

    folder = tables_dir("sf0.01")
    src, control = str(tmp_path / "src"), str(tmp_path / "control")
    _split_into_files(read_table(spark, folder, "page_hits"), src, "seq", 2)
    stream = (_stream(spark, src, "page_hits").unionByName(markers.control_stream(spark, control, SCHEMAS["page_hits"]))
              .where(F.col("user").isNotNull()))
    means = scans.ordered_scan(stream, scans.EveryNthMeanStep("user", "ts_ms", 5), "user", "ts_ms", "seq",
                               ["user", "seq", "ts_ms"], _parse_datatype_string("user string, k long, avg_ts long"),
                               max_delay="7 hours")
    counts = scans.ordered_scan(stream, scans.CountWindowStep("user", "ts_ms", 10, 2), "user", "ts_ms", "seq",
                                ["user", "seq", "ts_ms"],
                                _parse_datatype_string("user string, n long, cnt long, first_ts long, last_ts long"),
                                max_delay="7 hours")
    m_out, c_out = str(tmp_path / "means"), str(tmp_path / "counts")

    def run_both():
        scans.write_scan_results(means, m_out, str(tmp_path / "ck1"))
        scans.write_scan_results(counts, c_out, str(tmp_path / "ck2"))

    markers.run_to_end_of_input(run_both, spark, control, SCHEMAS["page_hits"], "user", "ts_ms")
    not_marker = F.col("user") != markers.MARKER_KEY
    got = sorted(tuple(r) for r in spark.read.parquet(m_out).where(not_marker).collect())
    assert got == sorted(tuple(r) for r in state.every_nth_average(spark, folder).collect())
    got = sorted(tuple(r) for r in spark.read.parquet(c_out).where(not_marker).collect())
    assert got == sorted(tuple(r) for r in windows.count_windows(spark, folder).collect())


def test_adjacent_failures_on_a_stream(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from rillflow.plans import patterns as P
    from rillflow.streaming import keyed as scans

    folder = tables_dir("sf0.01")
    src, control = str(tmp_path / "src"), str(tmp_path / "control")
    _split_into_files(read_table(spark, folder, "login_attempts"), src, "attempt_id", 2)
    stream = (_stream(spark, src, "login_attempts")
              .unionByName(markers.control_stream(spark, control, SCHEMAS["login_attempts"]))
              .withColumn("fail", F.coalesce(F.col("status") == "fail", F.lit(False))))
    matches = scans.ordered_scan(stream, scans.AdjacentHitsStep("user_id", "ts_ms", "fail", 3), "user_id", "ts_ms",
                                 "attempt_id", ["user_id", "attempt_id", "ts_ms", "fail"],
                                 _parse_datatype_string("user_id string, first_ts long, last_ts long"),
                                 max_delay="1 minute")
    out = str(tmp_path / "out")
    markers.run_to_end_of_input(lambda: scans.write_scan_results(matches, out, str(tmp_path / "ck")),
                                spark, control, SCHEMAS["login_attempts"], "user_id", "ts_ms")
    got = sorted(tuple(r) for r in spark.read.parquet(out).where(F.col("user_id") != markers.MARKER_KEY).collect())
    want = sorted((r["user_id"], r["first_ts"], r["third_ts"]) for r in P.login_fail_strict(spark, folder).collect())
    assert got == want
