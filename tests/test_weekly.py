"""Weekly jobs: backfill against single-week runs, stored marts, approximate counts and the report record."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from weekscope.operators import marts as mart_ops
from weekscope.operators import products
from weekscope.plans import marts, weekly
from weekscope.plans.context import WeeklyContext


@pytest.fixture(scope="module")
def ctx(spark, sf_dir):
    return WeeklyContext(spark, sf_dir)


def test_refresh_marts_reuses_stored_copies(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="marts-")
    _, first = marts.refresh_marts(spark, sf_dir, out_dir=out)
    assert all(r.rebuilt for r in first.collect())
    tables, second = marts.refresh_marts(spark, sf_dir, out_dir=out)
    assert not any(r.rebuilt for r in second.collect())
    assert dict(tables["weekly_dimensions"].dtypes)["week_start"] == "date"
    _, third = marts.refresh_marts(spark, sf_dir, refresh=True, out_dir=out)
    assert all(r.rebuilt for r in third.collect())
    assert sorted((r.mart, r.row_count) for r in first.collect()) == sorted((r.mart, r.row_count) for r in third.collect())


def test_approx_weekly_users_within_error(ctx):
    approx = mart_ops.approx_weekly_users(ctx.sessions)
    exact = ctx.weekly.select("week_start", "dimension", "dimension_value", F.col("users").alias("u"),
                              F.col("new_users").alias("nu"), F.col("sessions").alias("s"))
    both = approx.join(exact, ["week_start", "dimension", "dimension_value"], "full").toPandas()
    assert both["users"].notna().all() and both["u"].notna().all()
    assert (both["sessions"] == both["s"]).all()
    for est, true in (("users", "u"), ("new_users", "nu")):
        rel = (both[est] - both[true]).abs() / both[true].clip(lower=1)
        assert (rel <= 0.05).mean() >= 0.95
        assert (both.loc[both[true] == 0, est] == 0).all()


def test_approx_view_threshold_rank_error(ctx):
    named = products.named_products(ctx.weekly_products, ctx.weeks)
    approx = products.view_threshold(named, exact=False).toPandas().set_index("week_start")
    views = named.toPandas()
    for week, g in views.groupby("week_start"):
        est = approx.loc[week, "p90_views"]
        n = len(g)
        below, upto = (g.views_cur < est).sum(), (g.views_cur <= est).sum()
        target = 0.9 * (n - 1)
        assert below - 0.01 * n <= target <= upto + 0.01 * n
        assert approx.loc[week, "names"] == n


def test_report_record_agrees_with_sections(ctx):
    rec = ctx.payloads.select("week_start", F.col("kpis")["revenue"]["current"].alias("rev"),
                              F.size("data_quality.fields").alias("nf"), F.col("run.week_end").alias("end"))
    kpi = ctx.kpi_comparison.filter("kpi = 'revenue'").select("week_start", F.col("current").alias("k"))
    joined = rec.join(kpi, "week_start", "full").collect()
    assert joined and all(r.rev == r.k and r.nf == 9 for r in joined)
    assert all(r.end == (r.week_start.toordinal() + 6 and (r.week_start.fromordinal(r.week_start.toordinal() + 6)).isoformat()) for r in joined)


def test_payload_round_trip(spark, sf_dir):
    docs = weekly.run_payload_json_roundtrip(spark, sf_dir)
    direct = WeeklyContext(spark, sf_dir).payloads.drop("payload_json")
    assert docs.count() == direct.count()
    sections = [c for c in direct.columns if c != "week_start"]

    def as_text(df):
        return sorted((r.week_start, r.doc) for r in df.select("week_start", F.to_json(F.struct(*sections)).alias("doc")).collect())

    assert as_text(docs) == as_text(direct)


def test_mart_cache_follows_the_export(spark, sf_dir):
    data = tempfile.mkdtemp(prefix="export-")
    events = spark.read.parquet(os.path.join(sf_dir, "ga_events.parquet"))
    first, second = events.filter("event_date < '20251001'"), events.filter("event_date >= '20251001'")
    first.write.parquet(os.path.join(data, "ga_events.parquet", "part=1"))
    before = WeeklyContext(spark, data).sessions.count()
    again = WeeklyContext(spark, data).sessions.count()
    assert before == again
    # A new export file arrives: the cached visits must not be reused.
    second.write.parquet(os.path.join(data, "ga_events.parquet", "part=2"))
    after = WeeklyContext(spark, data).sessions
    from weekscope.operators import sessions as se
    from weekscope.sources.readers import scan_events
    assert after.count() == se.sessions(scan_events(spark, data)).count() > before
