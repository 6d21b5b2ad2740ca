"""History store, week look-ups and file round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from weekscope.operators import history

D = dt.date


def _rows(spark, rows):
    return spark.createDataFrame(rows, "run_id string, week_start date, signal_rank int, metric string")


def test_nearest_week_forms(spark):
    weeks = spark.createDataFrame([(D(2025, 9, 1), 1, None), (D(2025, 9, 8), 2, D(2025, 9, 1)),
                                   (D(2025, 9, 15), 3, D(2025, 9, 8)), (D(2025, 9, 29), 4, D(2025, 9, 15))],
                                  "week_start date, week_idx int, prev_week date")
    texts = ["2025-09-15", "2025-09-20T10:00:00", "2025-09-01", "2025-10-30", " 2025-09-20", "Sep 15, 2025",
             "15/09/2025", "", None, "2025-09-08", "2025-09-22", "2025-02-30", "last week"]
    reqs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, week_text string")
    got = {r.request_id: r.week_start for r in history.nearest_week(reqs, weeks).collect()}
    last = D(2025, 9, 29)
    want = [D(2025, 9, 15), D(2025, 9, 15), D(2025, 9, 8), last, last, last, last, last, last, D(2025, 9, 8),
            D(2025, 9, 15), last, last]
    assert [got[i] for i in range(len(texts))] == want


def test_search_signals_filters_and_limit(spark):
    rows = [(D(2025, 9, 8), i, "critical" if i % 2 else "watch", "down" if i % 3 else "up", "total" if i < 4 else "channel",
             "x", "revenue", 1.234, 2.345, -10.123, False) for i in range(1, 20)]
    ranked = spark.createDataFrame(rows, "week_start date, signal_rank int, severity string, direction string, dimension string, "
                                         "dimension_value string, metric string, current_value double, previous_value double, "
                                         "change_pct double, check_tracking boolean")
    assert history.search_signals(ranked).count() == 12
    crit = history.search_signals(ranked, severity="critical", direction="sideways").collect()
    assert all(r.severity == "critical" for r in crit) and len(crit) == 10
    both = history.search_signals(ranked, dimension=["total"], direction="up").collect()
    assert [r.signal_rank for r in both] == [3]
    assert both[0].change_pct == -10.12


def test_dates_beyond_all_weeks_find_one(spark):
    weeks = spark.createDataFrame([(D(2025, 9, 1), 1, None), (D(2025, 9, 8), 2, D(2025, 9, 1)), (D(2025, 9, 15), 3, D(2025, 9, 8))],
                                  "week_start date, week_idx int, prev_week date")
    requests = spark.createDataFrame([(1, "9999-12-31"), (2, "0000-01-01"), (3, "0001-01-01")], "request_id long, week_text string")
    got = {r.request_id: r.week_start for r in history.nearest_week(requests, weeks).collect()}
    assert got[1] == D(2025, 9, 15) and got[2] == got[3] == D(2025, 9, 8)
