"""Streaming jobs: arriving files in several micro-batches, a restart, and equality with the batch result."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from weekscope.operators import carts, marts
from weekscope.operators import events as ev
from weekscope.operators import profiling as pr
from weekscope.operators import sessions as se
from weekscope.sources.readers import scan_events
from weekscope.sources.schemas import GA_EVENTS
from weekscope.streaming import jobs


def _arrive(spark, sf_dir, folder, parts):
    """Writes the export as ``parts`` files in stored order, as if they arrived one after another."""
    events = scan_events(spark, sf_dir).withColumn("_n", F.monotonically_increasing_id())
    ordered = events.withColumn("_part", F.ntile(parts).over(Window.orderBy("_n")))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_n", "_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))
    return [os.path.join(folder, f"part-{p:03d}") for p in range(1, parts + 1)]


def _stage(src_parts, landing, upto):
    """Makes the first ``upto`` arrived files visible in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for part in src_parts[:upto]:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(part) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(part, name), target)


def test_streams_survive_restart_and_match_batch(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    parts = _arrive(spark, sf_dir, os.path.join(root, "src"), 4)
    landing = os.path.join(root, "landing")
    out = {name: (os.path.join(root, name, "t"), os.path.join(root, name, "ck"))
           for name in ("ingest", "tx", "daily", "products", "visits")}

    def run_all():
        return {
            "ingest": jobs.ingest_events(spark, landing, *out["ingest"], files_per_batch=1),
            "tx": jobs.append_transactions(spark, landing, *out["tx"], files_per_batch=1),
            "daily": jobs.daily_revenue(spark, landing, *out["daily"], files_per_batch=1),
            "products": jobs.product_daily(spark, landing, *out["products"], files_per_batch=1),
            "visits": jobs.visits(spark, landing, *out["visits"], files_per_batch=1),
        }

    _stage(parts, landing, 2)
    run_all()
    _stage(parts, landing, 4)
    run_all()
    result = run_all()

    batch = scan_events(spark, sf_dir)
    assert result["ingest"].count() == batch.count()
    assert result["ingest"].exceptAll(batch).count() == 0 and batch.exceptAll(result["ingest"]).count() == 0
    tx = ev.fct_transactions(batch)
    assert result["tx"].exceptAll(tx).count() == 0 and tx.exceptAll(result["tx"]).count() == 0
    daily = pr.daily_revenue(batch)
    assert sorted(result["daily"].collect()) == sorted(daily.collect())
    prod = marts.product_daily(batch)
    assert result["products"].exceptAll(prod).count() == 0 and prod.exceptAll(result["products"]).count() == 0
    visits = se.sessions(batch)
    assert result["visits"].exceptAll(visits).count() == 0 and visits.exceptAll(result["visits"]).count() == 0


def test_a_large_file_of_one_day_is_landed_by_several_tasks(spark, sf_dir, tmp_path):
    events = scan_events(spark, sf_dir).withColumn("event_date", F.lit("20250901"))
    events.coalesce(1).write.parquet(str(tmp_path / "arrived"))
    landed = jobs.ingest_events(spark, str(tmp_path / "arrived"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert len(landed.inputFiles()) > 1
    assert landed.exceptAll(events).count() == 0 and landed.count() == events.count()


def test_rows_of_any_age_are_counted(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="late-")
    landing, table, checkpoint = (os.path.join(root, x) for x in ("landing", "table", "checkpoint"))
    day = scan_events(spark, sf_dir).where("event_name = 'purchase'").limit(40).withColumn("_n", F.monotonically_increasing_id())
    shifted = lambda days: day.where(f"_n % 3 = {days % 3}").drop("_n").withColumn("event_timestamp", F.col("event_timestamp") + days * 86_400_000_000)
    for days in (400, 2, -30):  # a clock set ahead, then rows on time, then very late ones
        shifted(days).coalesce(1).write.mode("append").parquet(landing)
        result = jobs.daily_revenue(spark, landing, table, checkpoint)
    assert sorted(result.collect()) == sorted(pr.daily_revenue(spark.read.parquet(landing)).collect())


def test_abandoned_carts_match_sql_however_events_arrive(spark, duck, sf_dir, tmp_path):
    parts = _arrive(spark, sf_dir, str(tmp_path / "src"), 3)
    landing, store = str(tmp_path / "landing"), (str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for arrived in (parts[2:], parts):  # the last events come first, so carts and orders of earlier days are late
        _stage(arrived, landing, 3)
        found = jobs.abandoned_carts(spark, landing, *store, files_per_batch=1)
    assert found.count() > 0
    assert_same_rows(found, carts.ABANDONED_CARTS_SQL, duck)


def test_orders_and_late_additions_change_carts(spark, tmp_path):
    hour = carts.HOUR

    def event(user, name, hours, item=None, visit=1, micros=0):
        session = {"key": "ga_session_id", "value": {"int_value": visit}}
        return {"event_date": "20250901", "event_name": name, "event_timestamp": 10**6 * hour + hours * hour + micros, "user_pseudo_id": user,
                "event_params": [session] if visit else [], "items": [{"item_id": item}]}

    folder = str(tmp_path / "events")

    def run(*events):
        spark.createDataFrame(list(events), GA_EVENTS).coalesce(1).write.mode("append").parquet(folder)
        return {r.session_key: r.item_ids for r in jobs.abandoned_carts(spark, folder, str(tmp_path / "table"), str(tmp_path / "checkpoint")).collect()}

    first = [event("left", "add_to_cart", 0, "b"), event("left", "add_to_cart", 0, "b"), event("left", "add_to_cart", 1, "a"), event("left", "add_to_cart", 1),
             event("ordered", "add_to_cart", 0, "a"), event("ordered", "purchase", 24, visit=None), event("too late", "add_to_cart", 0), event("too late", "purchase", 24, micros=1),
             event("before", "add_to_cart", 3, "a"), event("before", "purchase", 3, micros=-1), event(None, "add_to_cart", 0, "a"), event("no visit", "add_to_cart", 0, "a", visit=None)]
    assert run(*first) == {"too late-1": []}
    assert run(event("any", "page_view", 25)) == {"too late-1": [], "left-1": ["a", "b"]}
    assert run(event("any", "page_view", 27), event("left", "purchase", 2), event("too late", "add_to_cart", 0, "z")) == {"too late-1": ["z"], "before-1": ["a"]}


def test_a_folder_without_files_gives_empty_tables(spark, tmp_path):
    folder = tmp_path / "events"
    folder.mkdir()
    for job in (jobs.daily_revenue, jobs.product_daily, jobs.visits, jobs.abandoned_carts):
        assert job(spark, str(folder), str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}-checkpoint")).count() == 0
