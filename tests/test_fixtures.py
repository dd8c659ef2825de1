"""Jobs on small hand-made tables: classic example inputs and the boundary cases of each operator.

The clicks, logins, orders and payments are well-known example inputs whose results can be checked by hand; none is real.
"""

from __future__ import annotations

import pytest

from rillflow.plans import clicks as CK
from rillflow.plans import joins, lateness, patterns, rankings, state, windows
from tests.tables import clicks, ts, write_tables

# A small click file: (user, url, ts_ms); row 6 arrives out of order.
CLICK_FILE = [("Mary", "./home", 1000), ("Bob", "./cart", 2000), ("Alice", "./prod?=1", 3000),
              ("Mary", "./prod?=2", 4000), ("Alice", "./prod?=1", 5000), ("Bob", "./prod?=3", 3000),
              ("Bob", "./prod?=3", 6000)]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_group_count_and_global_top(spark, folder):
    write_tables(spark, folder, page_hits=clicks(*CLICK_FILE))
    assert rows(CK.group_count(spark, folder), "uid", "cnt") == [("Alice", 2), ("Bob", 3), ("Mary", 2)]
    top = rows(rankings.global_top_users(spark, folder), "row_num", "uid", "cnt")
    assert top == [(1, "Bob", 3), (2, "Alice", 2)]


def test_string_hash_values(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("", "./a", 1), ("\U0001F600", "./a", 2),
                                                 ("polygenelubricants", "./a", 3), (None, "./a", 4),
                                                 ("Mary", "./a", 5), ("Bob", "./a", 6), ("Alice", "./a", 7)))
    got = dict(rows(CK.udf_string_hash(spark, folder), "user", "hash"))
    assert got == {"": 0, "\U0001F600": 1772899, "polygenelubricants": -2147483648, None: None,
                   "Mary": 2390779, "Bob": 66965, "Alice": 63350368}


def test_split_url_pieces(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("u", "./prod?=1", 1), ("u", "?", 2), ("u", "./fav?", 3),
                                                 ("u", "", 4), ("u", "a??b", 5)))
    got = rows(CK.udtf_split_url(spark, folder), "seq", "word", "len")
    assert got == [(0, "./prod", 6), (0, "=1", 2), (2, "./fav", 5), (3, "", 0),
                   (4, "", 0), (4, "a", 1), (4, "b", 1)]


def test_weighted_average_is_a_true_weighted_mean(spark):
    from pyspark.sql import functions as F
    from rillflow.functions.registered import register_weighted_avg, weighted_avg
    df = spark.createDataFrame([("a", 10, 1), ("a", 20, 3), ("b", 5, 0)], "k string, v long, w long")
    got = dict(rows(df.groupBy("k").agg(weighted_avg("v", "w").alias("x")), "k", "x"))
    assert got == {"a": 17, "b": None}
    register_weighted_avg(spark)
    df.createOrReplaceTempView("weights_for_test")
    sql = dict(rows(spark.sql("SELECT k, weighted_avg(v, w) AS x FROM weights_for_test GROUP BY k"), "k", "x"))
    assert sql == got
    assert F is not None


def _logins(*events):
    out = []
    for i, (user, status, t) in enumerate(events):
        out.append({"attempt_id": i, "user_id": user, "ip": "192.0.2.1", "status": status, "ts_ms": t,
                    "received_ts": ts(t)})
    return out


def test_three_failures(spark, folder):
    write_tables(spark, folder, login_attempts=_logins(
        ("user_1", "fail", 2000), ("user_1", "fail", 3000), ("user_2", "fail", 4000), ("user_1", "fail", 5000),
        ("user_2", "success", 6000), ("user_2", "fail", 7000), ("user_2", "fail", 8000)))
    assert rows(patterns.login_fail_strict(spark, folder), "user_id", "first_ts", "second_ts", "third_ts") == [
        ("user_1", 2000, 3000, 5000)]
    assert [tuple(r["fail_ts"]) for r in patterns.login_fail_repeat(spark, folder).collect()] == [(2000, 3000, 5000)]


def test_five_failures_give_three_matches(spark, folder):
    write_tables(spark, folder, login_attempts=_logins(*[("u", "fail", 1000 * i) for i in range(1, 6)]))
    assert len(patterns.login_fail_strict(spark, folder).collect()) == 3
    assert len(patterns.login_fail_repeat(spark, folder).collect()) == 3


@pytest.mark.parametrize("last,expected", [(11000, 0), (10999, 1)])
def test_failures_within_bound(spark, folder, last, expected):
    write_tables(spark, folder, login_attempts=_logins(("u", "fail", 1000), ("u", "fail", 2000), ("u", "fail", last)))
    assert len(patterns.login_fail_within(spark, folder).collect()) == expected


def test_state_machine_alerts(spark, folder):
    transitions = [("start", "fail", "one"), ("start", "success", "done"), ("one", "fail", "two"),
                   ("one", "success", "done"), ("two", "fail", "alert"), ("two", "success", "done"),
                   ("alert", "fail", "alert"), ("alert", "success", "done"), ("done", "fail", "one"),
                   ("done", "success", "done")]
    write_tables(spark, folder,
                 login_attempts=_logins(("user_1", "fail", 2000), ("user_1", "fail", 3000), ("user_1", "fail", 5000),
                                        ("user_2", "fail", 4000), ("user_2", "success", 6000),
                                        ("user_2", "fail", 7000), ("user_2", "fail", 8000),
                                        ("user_1", "fail", 9000), ("user_1", "FAIL", 9500), ("user_1", "fail", 9900)),
                 fsm_transitions=[dict(zip(["from_state", "input", "to_state"], t)) for t in transitions])
    got = rows(patterns.login_state_machine(spark, folder), "user_id", "ts_ms")
    assert got == [("user_1", 5000), ("user_1", 9000)]


def _orders(*events):
    return [{"event_id": i, "user_id": u, "order_id": o, "event_type": k, "ts_ms": t}
            for i, (u, o, k, t) in enumerate(events)]


def test_order_payments(spark, folder):
    write_tables(spark, folder, order_events=_orders(
        ("user_1", "order_1", "create", 1000), ("user_1", "order_1", "modify", 10000),
        ("user_1", "order_1", "pay", 60000), ("user_2", "order_2", "create", 2000),
        ("user_2", "order_3", "create", 600000), ("user_2", "order_3", "pay", 1200000),
        ("user_3", "order_4", "create", 1000), ("user_3", "order_4", "pay", 901000)))
    assert rows(patterns.order_pay_match(spark, folder), "order_id", "create_ts", "pay_ts") == [
        ("order_1", 1000, 60000), ("order_3", 600000, 1200000)]
    assert rows(patterns.order_pay_timeouts(spark, folder), "order_id", "deadline_ts") == [
        ("order_2", 902000), ("order_4", 901000)]


def _payments(app, provider):
    return ([{"order_id": o, "status": "success", "ts_ms": t} for o, t in app],
            [{"order_id": o, "status": "success", "platform": p, "ts_ms": t} for o, p, t in provider])


def test_payment_joins(spark, folder):
    app, provider = _payments([("order-1", 1000), ("order-2", 2000), ("order-3", 3000), ("order-4", 4000),
                               ("order-5", 4000), ("order-6", 4999)],
                              [("order-1", "wechat", 2000), ("order-2", "alipay", 3000), ("order-3", "wechat", 4000),
                               ("order-4", "alipay", 20000), ("order-6", "alipay", 5000)])
    write_tables(spark, folder, app_payments=app, provider_payments=provider)
    assert rows(joins.payment_window_join(spark, folder), "order_id") == [("order-1",), ("order-2",), ("order-3",)]
    got = rows(joins.payment_reconcile_batch(spark, folder), "order_id", "outcome")
    assert got == [("order-1", "completed"), ("order-2", "completed"), ("order-3", "completed"),
                   ("order-4", "app failed"), ("order-4", "third failed"), ("order-5", "third failed"),
                   ("order-6", "completed")]


def test_interval_join_bounds(spark, folder):
    write_tables(spark, folder,
                 order_events=_orders(("Bob", "o1", "create", 10000)),
                 page_hits=clicks(("Bob", "./a", 4999), ("Bob", "./b", 5000), ("Bob", "./c", 20000),
                                  ("Bob", "./d", 20001), ("Ann", "./e", 10000)))
    got = rows(joins.order_view_interval_join(spark, folder), "order_id", "view_ts")
    assert got == [("o1", 5000), ("o1", 20000)]


def test_cogroup_lists_either_side(spark, folder):
    write_tables(spark, folder,
                 order_events=_orders(("Bob", "order-1", "create", 1000), ("Bob", "order-3", "create", 3000),
                                      ("Cary", "order-5", "create", 4000)),
                 page_hits=clicks(("Bob", "./cart", 2000), ("Bob", "./prod?id=2", 2500), ("Bob", "./home", 30000)))
    got = rows(joins.order_view_cogroup(spark, folder), "user", "window_start", "n_orders", "n_views")
    assert got == [("Bob", 0, 2, 2), ("Bob", 30000, 0, 1), ("Cary", 0, 1, 0)]


def test_rule_match_uses_adjacent_relevant_actions(spark, folder):
    from tests.tables import ts as stamp
    write_tables(spark, folder,
                 page_hits=clicks(("u1", "./login", 1000), ("u1", "./home", 2000), ("u1", "./pay", 3000),
                                  ("u2", "./login", 1000), ("u2", "./buy", 2000), ("u2", "./pay", 3000)),
                 action_rules=[{"rule_id": 1, "action1": "login", "action2": "pay", "valid_from": stamp(0)}])
    assert rows(joins.broadcast_rule_match(spark, folder), "user", "rule_id", "prev_ts", "cur_ts") == [
        ("u1", 1, 1000, 3000)]


def test_sessions_merge_at_exactly_one_gap(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("u", "./a", 1000), ("u", "./b", 2000), ("u", "./c", 3001)))
    assert rows(windows.session_windows(spark, folder), "session_start", "session_end", "cnt") == [
        (1000, 3000, 2), (3001, 4001, 1)]
    assert rows(windows.session_summary(spark, folder), "session_start", "first_url", "last_url", "n_urls") == [
        (1000, "./a", "./b", 2), (3001, "./c", "./c", 1)]


def test_count_windows(spark, folder):
    write_tables(spark, folder, page_hits=clicks(*[("u", "./a", 1000 * i) for i in range(1, 14)]))
    assert [r[1] for r in rows(windows.count_windows(spark, folder), "n", "cnt")] == [2, 4, 6, 8, 10, 10]


def test_every_fifth_average(spark, folder):
    write_tables(spark, folder, page_hits=clicks(*[("u", "./a", 1000 * i) for i in range(1, 11)]))
    assert rows(state.every_nth_average(spark, folder), "k", "avg_ts") == [(5, 3000), (10, 5500)]


def test_periodic_reports(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("u", "./a", 1000), ("u", "./a", 11000), ("u", "./a", 12000),
                                                 ("u", "./a", 40000)))
    assert rows(state.periodic_page_views(spark, folder), "fire_ts", "cnt") == [(11000, 2), (22000, 3), (50000, 4)]


def test_ttl_resets_after_inactivity(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("u", "./a", 1000), ("u", "./a", 2000), ("u", "./a", 12000)))
    assert rows(state.ttl_count(spark, folder), "ts_ms", "cnt") == [(1000, 1), (2000, 2), (12000, 1)]


def test_timers_collapse_per_user_and_time(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("Mary", "./home", 1000), ("Mary", "./home", 2000),
                                                 ("Mary", "./home", 6000), ("Mary", "./home", 6001),
                                                 ("Mary", "./home", 6001)))
    got = rows(state.event_time_timers(spark, folder), "kind", "at")
    assert [at for kind, at in got if kind == "timer"] == [6000, 7000, 11000, 11001]
    assert len([1 for kind, _ in got if kind == "event"]) == 5


def test_late_rows_on_time_late_and_diverted(spark, folder):
    # arrivals in this order: 100000, then 50000 (late but accepted), then 1000 (too late everywhere)
    write_tables(spark, folder, page_hits=clicks(("u", "./a", 100000, 1), ("u", "./a", 50000, 2),
                                                 ("u", "./a", 1000, 3)))
    late = rows(lateness.late_events(spark, folder), "ts_ms", "watermark_ms")
    assert late == [(1000, 95000)]
    counts = lateness.allowed_lateness(spark, folder).collect()
    assert sum(r["late_cnt"] for r in counts) == 5 and sum(r["cnt"] for r in counts) == 10


def test_hourly_top_users(spark, folder):
    write_tables(spark, folder, page_hits=clicks(
        ("Alice", "./home", 1000), ("Bob", "./cart", 1000), ("Alice", "./prod?id=1", 1500000),
        ("Alice", "./prod?id=3", 3300000), ("Bob", "./prod?id=5", 3660000), ("Cary", "./home", 5400000),
        ("Cary", "./prod?id=7", 7140000)))
    got = rows(rankings.hourly_top_users_sql(spark, folder), "window_start", "rank", "uid", "cnt")
    assert got == [(0, 1, "Alice", 3), (0, 2, "Bob", 1), (3600000, 1, "Cary", 2), (3600000, 2, "Bob", 1)]
    agg = rows(rankings.table_aggregate_top2(spark, folder), "window_end", "rank", "uid", "cnt")
    assert agg == [(3600000, 1, "Alice", 3), (3600000, 2, "Bob", 1), (7200000, 1, "Cary", 2), (7200000, 2, "Bob", 1)]


def test_sliding_windows_cover_each_row_five_times(spark, folder):
    write_tables(spark, folder, page_hits=clicks(("u", "./a", 9999), ("v", "./a", 10000)))
    got = rows(windows.sliding_page_views(spark, folder), "window_start", "cnt")
    assert got == [(0, 1), (2000, 2), (4000, 2), (6000, 2), (8000, 2), (10000, 1)]


def test_state_machine_matches_brute_force_across_chunks(spark, folder):
    import random

    rng = random.Random(7)
    transitions = [("start", "fail", "one"), ("start", "success", "done"), ("one", "fail", "two"),
                   ("one", "success", "done"), ("two", "fail", "alert"), ("two", "success", "done"),
                   ("alert", "fail", "alert"), ("alert", "success", "done"), ("done", "fail", "one"),
                   ("done", "success", "done")]
    table = {(a, b): c for a, b, c in transitions}
    events = []
    for user in ("hot", "cold"):
        t = 1_000
        for _ in range(3000 if user == "hot" else 200):
            t += rng.choice([5, 400, 2_000, 70_000])
            events.append((user, rng.choice(["fail", "fail", "fail", "success", "FAIL", None]), t))
    write_tables(spark, folder, login_attempts=_logins(*events),
                 fsm_transitions=[dict(zip(["from_state", "input", "to_state"], t)) for t in transitions])
    expected = []
    for user in ("hot", "cold"):
        state = "start"
        for i, (u, status, t) in enumerate(events):
            if u != user:
                continue
            state = table.get((state, status), "start")
            if state == "alert":
                expected.append((user, i, t))
    got = rows(patterns.login_state_machine(spark, folder), "user_id", "attempt_id", "ts_ms")
    assert got == sorted(expected)


def test_state_machine_of_many_states_across_chunks(spark, folder):
    """A made-up machine that accepts at every hundredth failure of an account."""
    names = ["start", *(f"failed_{i}" for i in range(1, 100)), "alert"]
    transitions = [*zip(names, ["fail"] * 100, names[1:]), ("alert", "fail", "failed_1")]
    write_tables(spark, folder, login_attempts=_logins(*(("user_1", "fail", 7_000 * i) for i in range(1, 351))),
                 fsm_transitions=[dict(zip(["from_state", "input", "to_state"], t)) for t in transitions])
    got = rows(patterns.login_state_machine(spark, folder), "user_id", "ts_ms")
    assert got == [("user_1", 7_000 * i) for i in (100, 200, 300)]


def test_select_forms_agree(spark):
    from tests.helpers import tables_dir as data

    hits = CK.read_table(spark, data("odd"), "page_hits")
    expr_form = CK.select_user_expr(hits, "guest")
    sql_form = CK.select_user_sql(spark, hits, "guest")
    assert expr_form.schema == sql_form.schema
    assert expr_form.exceptAll(sql_form).count() == 0 and sql_form.exceptAll(expr_form).count() == 0
    assert expr_form.count() > 0
