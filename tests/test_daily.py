"""Model tables kept day by day against those built from the whole export."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weekscope.plans import daily
from weekscope.plans.context import WeeklyContext
from weekscope.plans.marts import build_table
from weekscope.sources.readers import scan_events


def _rows(df):
    return Counter(df.select(*sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def export(spark, sf_dir, tmp_path_factory):
    """A folder that gets the export's last days one file at a time."""
    folder = str(tmp_path_factory.mktemp("export"))
    return folder, lambda start, end: scan_events(spark, sf_dir, start, end).coalesce(1).write.mode("append").parquet(os.path.join(folder, "ga_events.parquet"))


def test_days_added_one_by_one_equal_a_full_build(spark, export):
    folder, arrive = export
    store = os.path.join(folder, "store")
    arrive("20251110", "20251119")
    assert daily.update_marts_by_day(spark, folder, path=store).count() > 0
    known = {s.name for s in daily.DailyMarts(spark, folder, store).store.states()}
    arrive("20251120", "20251120")
    changed = {(r.table_name, str(r.date)): (r.rows_before, r.rows_after) for r in daily.update_marts_by_day(spark, folder, path=store).collect()}
    held = daily.DailyMarts(spark, folder, store)
    assert {s.name for s in held.store.states()} == known | {"20251120"}
    assert changed["product_daily", "2025-11-20"][0] == 0 < changed["product_daily", "2025-11-20"][1]
    assert {date for table, date in changed if table == "weekly_dimensions"} == {"2025-11-17"}
    assert all(date >= "2025-11-19" for table, date in changed if table in ("fct_transactions", "product_daily"))
    before, after = held.up_to("20251119"), held.up_to("20251120")
    kept = [key for key in before.parts if before.parts[key] == after.parts.get(key)]
    assert len(kept) > 20  # most dates stay in the files that they were in
    ctx = WeeklyContext(spark, folder, reuse_marts=False)
    for table in daily.MODEL_TABLES:
        assert _rows(held.table(after, table)) == _rows(build_table(ctx, table)), table
    again = {(r.table_name, str(r.date)): (r.rows_before, r.rows_after) for r in daily.update_marts_by_day(spark, folder, path=store).collect()}
    assert again == changed


def test_late_files_and_changed_files_count(spark, export):
    folder, arrive = export
    store = os.path.join(folder, "late")
    daily.update_marts_by_day(spark, folder, path=store)
    late = scan_events(spark, folder).where("event_date = '20251118'").limit(40).withColumn("user_pseudo_id", F.lit("1.5"))
    late.coalesce(1).write.mode("append").parquet(os.path.join(folder, "ga_events.parquet"))
    daily.update_marts_by_day(spark, folder, path=store)
    held = daily.DailyMarts(spark, folder, store)
    ctx = WeeklyContext(spark, folder, reuse_marts=False)
    assert _rows(held.table(held.up_to("20251120"), "weekly_dimensions")) == _rows(ctx.weekly)
