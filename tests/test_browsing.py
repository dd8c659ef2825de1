"""Orders meet the clicks around them in bundles, which a stream's state can hold cheaply."""

from __future__ import annotations

import random

from rillflow.streaming.browsing import bundled_clicks, orders_with_pages


def test_orders_meet_bundles_of_clicks(spark):
    rng = random.Random(7)
    hits = [(rng.choice(["ann", "bob", None]), n, f"./{n % 5}", rng.randrange(-70_000, 130_000)) for n in range(200)]
    orders = [(n, f"o{n}", rng.choice(["ann", "bob", "eve"]), rng.randrange(-70_000, 130_000)) for n in range(40)]
    clicks = spark.createDataFrame([*hits, *hits[:20]], "user string, seq long, url string, ts_ms long").coalesce(1)
    placed = spark.createDataFrame([*orders, *orders[:5]], "event_id long, order_id string, user_id string, ts_ms long")
    expected = {}
    for event_id, _, user, at in orders:
        near = sorted((ts, seq, url) for u, seq, url, ts in hits if u == user and at - 5_000 <= ts <= at + 10_000)
        expected[event_id] = [url for ts, _, url in near if ts <= at], [url for ts, _, url in near if ts > at]
    found = orders_with_pages(placed, clicks).collect()
    assert {r["event_id"]: (r["pages_before"], r["pages_after"]) for r in found} == expected and len(found) == len(orders)
    bundles = bundled_clicks(clicks).collect()
    assert len(bundles) == len({(user, ts // 60_000) for user, _, _, ts in hits if user})
    assert sum(len(r["ts"]) for r in bundles) == sum(user is not None for user, *_ in [*hits, *hits[:20]])
