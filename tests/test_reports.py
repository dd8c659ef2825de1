"""Percentiles and funnels on small hand-made rows, against plain Python."""

from __future__ import annotations

import random

from rillflow.operators.credit import credited_outcomes
from rillflow.operators.funnels import funnel_counts
from rillflow.operators.percentiles import exact_percentiles


def test_percentiles_equal_a_sort(spark):
    rng = random.Random(1)
    groups = {"few": [5], "equal": [7] * 30, "wide": [rng.randint(-10**6, 10**6) for _ in range(501)],
              "ties": [rng.randint(-3, 3) for _ in range(200)]}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    percents = {"low": 1, "half": 50, "most": 95, "all": 100}
    for width in (1, 10, 1024):
        found = exact_percentiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", percents, width).collect()
        assert {r["g"]: tuple(r)[1:] for r in found} == {
            g: (len(v), *(sorted(v)[-(-p * len(v) // 100) - 1] for p in percents.values())) for g, v in groups.items()}


def test_funnel_takes_the_earliest_way(spark):
    events = {"a": [("u", 1, 5), ("u", 1, 5), ("v", 1, 1), ("w", 2, 9)], "b": [("u", 1, 3), ("u", 1, 6), ("v", 1, 1), ("x", 1, 4)],
              "c": [("u", 1, 5), ("v", 1, 2), ("v", 1, 0)]}
    stages = {name: spark.createDataFrame(rows, "key string, day int, ts long") for name, rows in events.items()}
    assert sorted(map(tuple, funnel_counts(stages, "key", "day", "ts").collect())) == [(1, 2, 2, 1), (2, 1, 0, 0)]


def test_orders_are_credited_to_actions_before_them(spark):
    rng = random.Random(2)
    actions = [(rng.choice("uuv"), rng.choice("abc"), rng.randrange(-90, 200), n) for n in range(150)]
    actions += actions[::5]
    outcomes = [(rng.choice("uuvw"), rng.randrange(-80, 230)) for _ in range(60)]
    for effect, period in ((1, 1), (10, 10), (10, 40), (25, 1000)):
        expected = {}
        for user, at in outcomes:
            before = sorted((ts, tie, action) for name, action, ts, tie in actions if name == user and at - effect < ts <= at)
            for action in {a for _, _, a in before}:
                counts = expected.setdefault((at // period * period, action), [0, 0])
                counts[0] += 1
                counts[1] += before[-1][2] == action
        found = credited_outcomes(spark.createDataFrame(actions, "user string, action string, ts long, tie long"),
                                  spark.createDataFrame(outcomes, "user string, ts long"), effect, period).collect()
        assert {(r["period"], r["action"]): [r["outcomes"], r["last_outcomes"]] for r in found} == expected
