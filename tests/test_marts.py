"""Marts and visit operators against independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from weekscope.operators import events as ev
from weekscope.operators import marts
from weekscope.operators import sessions as se
from weekscope.sources.readers import scan_events

CASES = [
    ("extract_params", ev.extract_params, ev.EXTRACT_PARAMS_SQL),
    ("flatten_events", ev.flatten_events, ev.FLATTEN_EVENTS_SQL),
    ("fct_transactions", ev.fct_transactions, ev.FCT_TRANSACTIONS_SQL),
    ("sessions", se.sessions, se.SESSIONS_SQL),
    ("session_attribution", se.session_attribution, se.SESSION_ATTRIBUTION_SQL),
    ("landing_pages", se.landing_pages, se.LANDING_PAGES_SQL),
    ("session_funnel", se.session_funnel, se.SESSION_FUNNEL_SQL),
    ("product_daily", marts.product_daily, marts.PRODUCT_DAILY_SQL),
]


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_event_operators_match_sql(spark, duck, sf_dir, name, op, sql):
    assert_same_rows(op(scan_events(spark, sf_dir)), sql, duck)


SESSION_CASES = [
    ("dim_users", marts.dim_users, marts.DIM_USERS_SQL),
    ("daily_metrics", marts.daily_metrics, marts.DAILY_METRICS_SQL),
    ("weekly_dimensions", marts.weekly_dimensions, marts.WEEKLY_DIMENSIONS_SQL),
]


@pytest.mark.parametrize("name,op,sql", SESSION_CASES, ids=[c[0] for c in SESSION_CASES])
def test_session_marts_match_sql(spark, duck, sf_dir, name, op, sql):
    visits = se.sessions(scan_events(spark, sf_dir))
    assert_same_rows(op(visits), sql, duck)


def test_weekly_products_and_completeness(spark, duck, sf_dir):
    events = scan_events(spark, sf_dir)
    daily = marts.product_daily(events)
    assert_same_rows(marts.weekly_products(daily), marts.WEEKLY_PRODUCTS_SQL, duck)
    assert_same_rows(marts.field_completeness(se.sessions(events), daily), marts.FIELD_COMPLETENESS_SQL, duck)


def test_each_dimension_adds_up_to_total(spark, sf_dir):
    from pyspark.sql import functions as F
    weekly = marts.weekly_dimensions(se.sessions(scan_events(spark, sf_dir)))
    sums = weekly.groupBy("week_start", "dimension").agg(F.sum("sessions").alias("s"), F.sum("transactions").alias("t"))
    per_week = sums.groupBy("week_start").agg(F.countDistinct("s").alias("ns"), F.countDistinct("t").alias("nt"))
    assert per_week.filter((F.col("ns") != 1) | (F.col("nt") != 1)).count() == 0
