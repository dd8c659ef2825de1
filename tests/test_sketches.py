"""Approximate jobs checked against exact counts computed by DuckDB."""

from __future__ import annotations

from rillflow.plans import rankings
from tests.helpers import duckdb_rows, tables_dir


def test_approx_unique_users_error(spark):
    folder = tables_dir("sf0.01")
    est = {r["window_start"]: r["uv_est"] for r in rankings.approx_unique_users(spark, folder).collect()}
    _, exact_rows = duckdb_rows(folder, """
        SELECT ts_ms - ts_ms % 3600000 AS w, count(DISTINCT "user") FROM page_hits
        WHERE "user" IS NOT NULL GROUP BY 1""")
    exact = dict(exact_rows)
    assert set(est) == set(exact)
    errors = [abs(est[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_pages_bounds(spark):
    folder = tables_dir("sf0.01")
    got = rankings.approx_top_pages(spark, folder).collect()
    _, counts = duckdb_rows(folder, """
        SELECT ts_ms - ts_ms % 3600000 AS w, split_part(url, '?', 1) AS path, count(*) FROM page_hits
        WHERE url IS NOT NULL GROUP BY 1, 2""")
    true = {(w, p): c for w, p, c in counts}
    totals: dict[int, int] = {}
    for (w, _), c in true.items():
        totals[w] = totals.get(w, 0) + c
    by_window: dict[int, dict[str, int]] = {}
    for r in got:
        by_window.setdefault(r["window_start"], {})[r["path"]] = r["cnt_est"]
    for w, n in totals.items():
        returned = by_window.get(w, {})
        assert len(returned) <= 10
        for path, est in returned.items():
            assert abs(est - true[(w, path)]) <= n / 100
        heavy = [p for (ww, p), c in true.items() if ww == w and c > n / 10]
        assert all(p in returned for p in heavy)
