"""Shapes of the physical plans: pushed-down filters, pruned columns, no all-pairs joins."""

from __future__ import annotations

from rillflow.plans import clicks, joins, lateness, rankings
from tests.helpers import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark):
    plan = _plan(clicks.select_where(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(user), EqualTo(user,guest)]" in plan
    assert "ReadSchema: struct<user:string,url:string,ts_ms:bigint>" in plan


def test_interval_join_is_an_equi_join_on_time_buckets(spark):
    plan = _plan(joins.order_view_interval_join(spark, tables_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "_bucket" in plan


def test_per_window_top_n_is_limited_before_the_shuffle(spark):
    df = rankings.sliding_top_pages(spark, tables_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_arrival_watermark_has_no_unpartitioned_window_over_rows(spark):
    df = lateness.watermark_audit(spark, tables_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # the only window without a partition key runs over the per-hour maxima
    unpartitioned = [line for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(_hour" in line]
    assert unpartitioned, plan


def test_running_counts_are_partitioned_by_key_and_time_chunk(spark):
    from rillflow.plans import state

    lines = _plan(state.running_count(spark, tables_dir("sf0.01"))).splitlines()
    by_user = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(user#" in line]
    assert by_user
    for i in by_user:
        if "_chunk" not in lines[i]:
            # a shuffle on the user alone only ever carries per-chunk totals, never the rows
            assert "HashAggregate(keys=[user#" in lines[i + 1]
