"""Jobs that write or stream, with different kinds of shared folder; rules that change while a stream runs."""

from __future__ import annotations

import pytest

from rillflow import session
from rillflow.functions import registered
from rillflow.plans import outputs, state, streams
from rillflow.streaming import keyed
from rillflow.streaming.sinks import read_batches
from tests.tables import clicks, ts, write_tables


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_jobs_of_each_kind_run_under_any_root(spark, tmp_path, monkeypatch, scheme):
    root = scheme + str(tmp_path / "shared")
    monkeypatch.setattr(session, "checkpoint_root", lambda _: root)
    folder = write_tables(spark, str(tmp_path / "tables"),
                          page_hits=clicks(*[(f"u{i % 3}", "./home", 1_000 * (i + 1)) for i in range(30)]))
    assert outputs.balanced_write(spark, folder).count() == 30
    assert state.periodic_page_views(spark, folder).count() > 0
    assert streams.running_count_stream(spark, folder).count() == 30
    assert streams.buffered_sink(spark, folder).count() == 30


def test_a_rule_added_between_batches_matches_later_pairs_only(spark, tmp_path):
    pairs, rules = str(tmp_path / "pairs"), str(tmp_path / "rules")

    def add(path, schema, *rows):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(path)

    pair = "user string, prev_action string, cur_action string, prev_ts long, cur_ts long"
    rule = "rule_id long, action1 string, action2 string, valid_from timestamp"

    def run():
        keyed.write_rule_matches(spark.readStream.schema(pair).parquet(pairs), lambda: spark.read.parquet(rules),
                                 str(tmp_path / "out"), str(tmp_path / "checkpoint"))

    add(rules, rule, (1, "login", "pay", ts(0)))
    add(pairs, pair, ("a", "cart", "buy", 5_000, 6_000), ("b", "login", "pay", 5_000, 6_000))
    run()
    add(rules, rule, (2, "cart", "buy", ts(4_000)))
    add(pairs, pair, ("c", "cart", "buy", 7_000, 8_000))
    run()
    schema = spark.createDataFrame([], "user string, rule_id long, prev_ts long, cur_ts long").schema
    assert {(r.user, r.rule_id) for r in read_batches(spark, str(tmp_path / "out"), schema).collect()} == {("b", 1), ("c", 2)}


def test_weighted_average_is_callable_from_sql(spark):
    registered.register_weighted_avg(spark)
    assert spark.sql("SELECT weighted_avg(v, w) AS a FROM VALUES (1L, 1L), (4L, 2L) AS t(v, w)").first().a == 3
