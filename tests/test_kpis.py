"""Weekly KPI operators against independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from weekscope.operators import kpis
from weekscope.plans.context import WeeklyContext


@pytest.fixture(scope="module")
def ctx(spark, sf_dir):
    return WeeklyContext(spark, sf_dir)


def test_kpi_rates(ctx, duck):
    assert_same_rows(ctx.rated, kpis.KPI_RATES_SQL, duck)


def test_complete_weeks(ctx, duck):
    assert_same_rows(ctx.weeks, kpis.COMPLETE_WEEKS_SQL, duck)
    assert ctx.weeks.count() > 2


def test_kpi_comparison(ctx, duck):
    assert ctx.kpi_comparison.count() == 10 * (ctx.weeks.count() - 1)
    assert_same_rows(ctx.kpi_comparison, kpis.KPI_COMPARISON_SQL, duck)


def test_funnel_leak(ctx, duck):
    assert_same_rows(ctx.funnel_leak, kpis.FUNNEL_LEAK_SQL, duck)


def test_top_segments(ctx, duck):
    assert_same_rows(ctx.top_segments, kpis.TOP_SEGMENTS_SQL, duck)


def test_calendar_events(ctx, duck):
    assert_same_rows(ctx.calendar_events, kpis.CALENDAR_EVENTS_SQL, duck)


def test_quality_notes(ctx, duck):
    assert_same_rows(ctx.quality_notes, kpis.QUALITY_NOTES_SQL, duck)


def test_metric_snapshots_and_trend(ctx, duck):
    from weekscope.operators import history
    assert_same_rows(ctx.snapshots, history.METRIC_SNAPSHOTS_SQL, duck)
    assert_same_rows(history.metric_trend(ctx.snapshots, "revenue"), history.METRIC_TREND_REVENUE_SQL, duck)
    assert history.metric_trend(ctx.snapshots, "no_such_metric").count() == 0


def test_nearest_week_matches_sql(ctx, duck):
    from weekscope.operators import history
    got = history.nearest_week(ctx.requests, ctx.weeks).select("request_id", "week_text", "week_start")
    assert_same_rows(got, history.NEAREST_WEEK_SQL, duck)
