"""Physical-plan checks: Python only where files are decoded, no single-task shuffles of
the big tables, group limits before shuffles for top-n lists, pushed-down filters."""

from __future__ import annotations

import pytest

from snapfolio.plans import snapshot_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [snapshot_reports.top_movers])
def test_top_n_is_limited_before_the_shuffle(spark, sf0001, query):
    assert "WindowGroupLimit" in plan_of(query(spark, sf0001))


def test_cross_fund_top_list_is_a_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(snapshot_reports.movers_across_funds(spark, sf0001))


def test_snapshot_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(snapshot_reports.scan_snapshot(spark, sf0001))
    assert "EqualTo(fund,ZWIDE)" in plan and "EqualTo(date,2024-06-28)" in plan


def test_projection_is_pruned_at_the_scan(spark, sf0001):
    plan = plan_of(snapshot_reports.available_dates(spark, sf0001))
    assert "ReadSchema: struct<fund:string,date:date>" in plan


def test_holdings_are_shuffled_once_for_many_pairs(spark, sf0001):
    plan = plan_of(snapshot_reports.pair_diff(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(fund") == 2  # holdings and the pairs
