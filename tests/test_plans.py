"""Plan checks: filters and column pruning reach the scan, and no Python runs per row."""

from __future__ import annotations

import re

import pytest

from weekscope.operators import marts, profiling
from weekscope.operators import sessions as se
from weekscope.plans.context import WeeklyContext
from weekscope.sources.readers import scan_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed_to_the_scan(spark, sf_dir):
    plan = _plan(profiling.daily_revenue(scan_events(spark, sf_dir, "20250901", "20250930")))
    pushed = plan[plan.index("PushedFilters:"):]
    assert "GreaterThanOrEqual(event_date,20250901)" in pushed and "LessThanOrEqual(event_date," in pushed


def test_only_used_nested_fields_are_read(spark, sf_dir):
    plan = _plan(profiling.daily_revenue(scan_events(spark, sf_dir)))
    schema = re.search(r"ReadSchema: (struct<.*)", plan).group(1)
    assert "event_params" not in schema and "items" not in schema and "transaction_id" not in schema
    assert "purchase_revenue" in schema


@pytest.mark.parametrize("build", [
    lambda ev: se.sessions(ev),
    lambda ev: marts.weekly_dimensions(se.sessions(ev)),
    lambda ev: marts.product_daily(ev),
])
def test_no_python_and_no_cartesian_products(spark, sf_dir, build):
    plan = _plan(build(scan_events(spark, sf_dir)))
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_distinct_counts_do_not_expand_rows(spark, sf_dir):
    plan = _plan(marts.weekly_dimensions(se.sessions(scan_events(spark, sf_dir))))
    assert "Expand" not in plan


def test_weekly_report_record_has_no_python(spark, sf_dir):
    ctx = WeeklyContext(spark, sf_dir, persist=False)
    plan = _plan(ctx.payloads)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
