"""Profiling operators against independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from weekscope.operators import profiling as pr
from weekscope.sources.readers import scan_events

CASES = [
    ("profile_overview", pr.profile_overview, pr.PROFILE_OVERVIEW_SQL),
    ("event_inventory", pr.event_inventory, pr.EVENT_INVENTORY_SQL),
    ("param_inventory", pr.param_inventory, pr.PARAM_INVENTORY_SQL),
    ("daily_revenue", pr.daily_revenue, pr.DAILY_REVENUE_SQL),
    ("first_touch_mix", pr.first_touch_mix, pr.FIRST_TOUCH_MIX_SQL),
    ("device_country_mix", pr.device_country_mix, pr.DEVICE_COUNTRY_MIX_SQL),
    ("drop_placeholders", pr.drop_placeholders, pr.DROP_PLACEHOLDERS_SQL),
]


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_profiling_matches_sql(spark, duck, sf_dir, name, op, sql):
    assert_same_rows(op(scan_events(spark, sf_dir)), sql, duck)


def test_data_dictionary_covers_every_event_name_and_key(spark, sf_dir):
    events = scan_events(spark, sf_dir)
    doc = pr.data_dictionary(events)
    names = {r.event_name for r in events.select("event_name").distinct().collect()}
    documented = {r.item for r in doc.filter("section = 'event_names'").collect()}
    assert names == documented
    assert doc.filter("section = 'parameters'").count() == pr.param_inventory(events).count()
