"""Weekly intelligence jobs: KPIs, signals, customers, products, report records and history.

Every job computes all reported weeks in one plan; a single-week run is the same plan with a final
filter on the week, so a backfill and a Monday run always agree.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.operators import (
    attribution, baskets, briefs, customers, drivers, fact_sheet, history, products, reconciliation, retention, signals, summaries, timelines,
)
from weekscope.plans.context import WeeklyContext
from weekscope.sources import history as store
from weekscope.sources.sinks import read_csv, read_week_documents, write_csv, write_week_documents
from weekscope.storage import dataset_store


def _ctx(spark: SparkSession, data_dir: str) -> WeeklyContext:
    return WeeklyContext(spark, data_dir)


def run_kpi_rates(spark, data_dir):
    return _ctx(spark, data_dir).rated.select(
        "week_start", "dimension", "dimension_value", "sessions", "revenue", "conversion_rate", "engagement_rate",
        "view_to_cart_rate", "cart_to_checkout_rate", "checkout_to_purchase_rate", "aov", "revenue_per_session", "new_user_share")


def run_complete_weeks(spark, data_dir):
    return _ctx(spark, data_dir).weeks.select("week_start", F.col("week_idx").cast("int").alias("week_idx"), "prev_week")


def run_kpi_comparison(spark, data_dir):
    return _ctx(spark, data_dir).kpi_comparison


def run_weekly_kpi_report(spark, data_dir):
    """Flagship slice: raw events -> visits (materialized once) -> weekly marts -> compared KPIs."""
    return _ctx(spark, data_dir).kpi_comparison


def run_funnel_leak(spark, data_dir):
    return _ctx(spark, data_dir).funnel_leak


def run_top_segments(spark, data_dir):
    return _ctx(spark, data_dir).top_segments


def run_calendar_events(spark, data_dir):
    return _ctx(spark, data_dir).calendar_events


def run_quality_notes(spark, data_dir):
    return _ctx(spark, data_dir).quality_notes


def run_eligible_segments(spark, data_dir):
    return _ctx(spark, data_dir).eligible.select(
        "week_start", "dimension", "dimension_value", "metric", "current_value", "previous_value", "segment_share_pct")


def run_gap_vs_total(spark, data_dir):
    return _ctx(spark, data_dir).gapped.select(
        "week_start", "dimension", "dimension_value", "metric", "change_pct", "total_change_pct", "gap_vs_total_pts")


def run_baseline_zscores(spark, data_dir):
    return _ctx(spark, data_dir).zscores


SIGNAL_COLUMNS = ["week_start", "dimension", "dimension_value", "metric", "severity", "rule", "direction",
                  "current_value", "previous_value", "change_pct", "z_score", "segment_revenue_delta",
                  "segment_share_pct", "check_tracking"]


def run_signal_severity(spark, data_dir):
    return _ctx(spark, data_dir).severities.select(*SIGNAL_COLUMNS)


def run_tracking_flags(spark, data_dir):
    return signals.tracking_flags(_ctx(spark, data_dir).severities)


def run_traffic_revenue_divergence(spark, data_dir):
    return _ctx(spark, data_dir).divergence.select(*SIGNAL_COLUMNS, "sessions_change_pct")


def signal_history_path(spark, data_dir, table: str) -> str:
    return os.path.join(dataset_store(spark, data_dir), "history", table)


def run_rank_signals(spark, data_dir):
    """Ranked signals of every reported week; the stored signal history is replaced for those weeks."""
    ctx = _ctx(spark, data_dir)
    stored = store.store_run(spark, signal_history_path(spark, data_dir, "signals"), history.signal_rows(ctx.ranked),
                             ctx.weeks.filter(F.col("week_idx") > 1).select("week_start"))
    return stored.select(*SIGNAL_COLUMNS, F.col("signal_rank").cast("int").alias("signal_rank"))


def run_top_signals(spark, data_dir):
    return _ctx(spark, data_dir).top_signals.select(
        "week_start", "bucket", F.col("position").cast("int").alias("position"), "dimension", "dimension_value",
        "metric", "severity", "change_pct", "z_score")


def run_signal_counts(spark, data_dir):
    return _ctx(spark, data_dir).signal_counts


def run_weekly_headline(spark, data_dir):
    return _ctx(spark, data_dir).headlines


def run_purchaser_mix(spark, data_dir):
    return _ctx(spark, data_dir).purchaser_mix


def run_cohort_retention(spark, data_dir):
    return retention.cohort_retention(_ctx(spark, data_dir).sessions)


def run_channel_attribution(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    return attribution.channel_attribution(ctx.events, ctx.sessions)


def run_revenue_reconciliation(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    return reconciliation.revenue_reconciliation(ctx.events, ctx.weekly, ctx.product_daily)


def explain_revenue_change(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    return drivers.revenue_drivers(ctx.sessions, ctx.weeks)


def bought_together(spark, data_dir):
    return baskets.bought_together(_ctx(spark, data_dir).events)


def inactivity_visits(spark, data_dir, gap_minutes: int = 30):
    return timelines.inactivity_visits(_ctx(spark, data_dir).events, gap_minutes)


def overlapping_visits(spark, data_dir):
    return timelines.overlapping_visits(_ctx(spark, data_dir).events)


def audience_overlap(spark, data_dir, first: str | None = None, last: str | None = None):
    """Visitors that channels share between two dates; the daily summaries are stored and serve every range."""
    return summaries.audience_overlap(_ctx(spark, data_dir).channel_visitors, first, last)


def order_value_percentiles(spark, data_dir, sets=None):
    """Typical and high order values; the weekly summaries are stored and serve every set of weeks.

    ``sets`` has a row (``week_start``, ``week``) for each week of a set; by default each reported week is taken
    together with the three before it.
    """
    ctx = _ctx(spark, data_dir)
    return summaries.order_value_percentiles(ctx.weekly_order_values, sets or summaries.last_weeks(ctx.weeks))


def run_rfm_features(spark, data_dir):
    return _ctx(spark, data_dir).rfm_features.select(
        "as_of", "user_pseudo_id", F.col("recency_days").cast("int").alias("recency_days"), "orders", "spend", "threshold", "high")


def run_rfm_segments(spark, data_dir):
    return _ctx(spark, data_dir).rfm_segments.select(
        "week_start", "segment", "customers", "revenue_to_date", "avg_spend", "avg_recency_days", "avg_orders", "threshold")


def run_rfm_movement(spark, data_dir):
    return _ctx(spark, data_dir).rfm_movement


def run_approx_rfm_threshold(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    return customers.rfm_threshold(ctx.transactions, ctx.weeks, ctx.rules, exact=False)


def run_product_movers(spark, data_dir):
    return _ctx(spark, data_dir).product_movers


def run_low_conversion_products(spark, data_dir):
    return _ctx(spark, data_dir).low_conversion


def run_category_revenue(spark, data_dir):
    return _ctx(spark, data_dir).categories


def run_approx_product_view_p90(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    named = products.named_products(ctx.weekly_products, ctx.weeks)
    return products.view_threshold(named, ctx.rules, exact=False).select(
        "week_start", F.col("names").cast("long").alias("names"), "p90_views")


def run_weekly_payload(spark, data_dir):
    return _ctx(spark, data_dir).payloads


def run_metric_snapshots(spark, data_dir):
    """Metric snapshots of every week, complete or not; the snapshot history is replaced for those weeks."""
    ctx = _ctx(spark, data_dir)
    return store.store_run(spark, signal_history_path(spark, data_dir, "metric_snapshots"), ctx.snapshots, ctx.weekly)


def run_metric_trend(spark, data_dir, metric: str = "revenue"):
    return history.metric_trend(_ctx(spark, data_dir).snapshots, metric)


def run_search_signals(spark, data_dir, week=None, severity=None, dimension=None, direction=None):
    return history.search_signals(_ctx(spark, data_dir).ranked, week, severity, dimension, direction)


def run_nearest_week(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    return history.nearest_week(ctx.requests, ctx.weeks).select("request_id", "week_text", "week_start")


def run_report_rows(spark, data_dir):
    """Printable report rows per week; caveats come from the primary model's chosen brief."""
    ctx = _ctx(spark, data_dir)
    primary = briefs.best_model(ctx.resolved).select("model")
    chosen = ctx.resolved.join(F.broadcast(primary), "model").join(
        F.broadcast(ctx.fallbacks.select("week_start", F.col("brief").alias("fb"))), "week_start", "left")
    # Of several runs of the model, the one with the greatest run id speaks for the week.
    caveats = chosen.select("week_start", "run_id", F.coalesce(
        F.col("validated_brief.data_caveats"), F.col("fb.data_caveats")).alias("data_caveats")).groupBy("week_start").agg(
        F.max_by("data_caveats", F.when(F.col("data_caveats").isNotNull(), F.col("run_id"))).alias("data_caveats"))
    return fact_sheet.fact_sheet(ctx.kpi_comparison, caveats, ctx.quality_notes)


SECTION_OF = {"channel": "channels", "device": "devices", "country": "countries", "campaign": "campaigns"}


def run_week_sections(spark, data_dir):
    """Serves the requested section of the matched week for every look-up request, as JSON.

    Each week's answers are made once and looked up; only requests for signals filter a list of their own.
    """
    ctx = _ctx(spark, data_dir)
    matched = history.nearest_week(ctx.requests, ctx.weeks)
    dim = F.coalesce(*[F.when(F.col("dimension") == F.lit(k), F.lit(k)) for k in SECTION_OF], F.lit("channel"))

    def keep(sig):
        by_severity = F.col("severity").isNull() | (sig["severity"] == F.col("severity"))
        by_dimension = F.col("dimension").isNull() | (sig["dimension"] == F.col("dimension"))
        return by_severity & by_dimension

    def none_of(arr):
        return F.filter(arr, lambda x: F.lit(False))

    risks, opps = F.col("_signals.risks"), F.col("_signals.opportunities")
    found = F.concat(
        F.when(F.coalesce(F.col("direction"), F.lit("down")) != "up", risks).otherwise(none_of(risks)),
        F.when(F.coalesce(F.col("direction"), F.lit("up")) != "down", opps).otherwise(none_of(opps)))
    trend = ctx.run_rows().select(F.lit(1).alias("_one"), F.struct("week_start", "revenue", "revenue_change_pct", "n_critical", "n_warning", "headline").alias("r")).groupBy("_one").agg(
        F.to_json(F.sort_array(F.collect_list("r"))).alias("_trend"))
    answers = {
        "kpis": F.to_json(F.struct("calendar_events", "kpis", "funnel")),
        "customers": F.to_json("customers"), "products": F.to_json("products"), "trend": F.col("_trend"), "brief": F.col("_brief"),
    } | {f"segments {k}": F.to_json(v) for k, v in SECTION_OF.items()}
    weekly = (
        ctx.payloads.withColumn("_one", F.lit(1)).join(F.broadcast(trend), "_one", "left")
        .join(served_briefs(ctx).select("week_start", F.to_json(F.struct("status", "brief")).alias("_brief")), "week_start", "left")
        .select("week_start", F.col("anomalies").alias("_signals"), F.create_map(*[c for k, v in answers.items() for c in (F.lit(k), v)]).alias("_answers"))
    )
    section = F.col("section")
    segment = F.when(section == "segments", dim)
    answer = F.when(section == "anomalies", F.to_json(F.filter(found, keep))).otherwise(
        F.try_element_at("_answers", F.concat_ws(" ", section, segment)))
    # One row of answers for each reported week: broadcast.
    return matched.join(F.broadcast(weekly), "week_start", "left").select(
        "request_id", "week_start", "section", segment.alias("dimension"), answer.alias("answer_json"))


def served_briefs(ctx: WeeklyContext) -> DataFrame:
    """Each week's ``brief`` and ``status``: the best model's, if its run with the greatest id passed all checks, else the rule-based one."""
    best = briefs.best_model(ctx.resolved).select("model")
    latest = ctx.resolved.join(F.broadcast(best), "model").groupBy("week_start").agg(F.max_by("validated_brief", "run_id").alias("validated"))
    passed = F.col("validated").isNotNull()
    return ctx.fallbacks.join(latest, "week_start", "left").select(
        "week_start", F.when(passed, F.lit("validated")).otherwise(F.lit("fallback")).alias("status"),
        F.when(passed, F.col("validated").cast(briefs.BRIEF_TYPE)).otherwise(F.col("brief")).alias("brief"))


def weekly_replay(spark: SparkSession, data_dir: str, mode: str = "replay", week: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Backfills all reported weeks (``replay``), the last (``latest``) or one (``week``).

    Writes one report document per week run, applies the run, signal and snapshot rows to the history
    (a replay starts from an empty history) and writes the summary as one CSV with a header.
    """
    ctx = _ctx(spark, data_dir)
    root = out_dir or dataset_store(spark, data_dir)
    weeks_run = ctx.weeks.filter(F.col("week_idx") > 1).select("week_start")
    if mode == "latest":
        weeks_run = weeks_run.join(weeks_run.agg(F.max("week_start").alias("week_start")), "week_start", "left_semi")
    elif mode == "week":
        weeks_run = weeks_run.filter(F.col("week_start") == F.lit(week).cast("date"))

    def only_run(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(weeks_run), "week_start", "left_semi").select(*df.columns)

    write_week_documents(only_run(ctx.payloads).select("week_start", "payload_json"), os.path.join(root, "payloads"))
    record_history(ctx, weeks_run, mode, os.path.join(root, "history"))

    kpi = ctx.kpi_comparison.groupBy("week_start").agg(
        *[F.max(F.when(F.col("kpi") == k, F.col(c))).alias(a) for k, c, a in (
            ("revenue", "current", "revenue"), ("revenue", "change_pct", "revenue_change_pct"),
            ("sessions", "current", "sessions"), ("conversion_rate", "current", "conversion_rate"))])
    counts = ctx.signal_counts.groupBy("week_start").agg(
        *[F.sum(F.when((F.col("bucket") == "risks") & (F.col("severity") == s), F.col("n")).otherwise(0)).cast("long").alias(s)
          for s in ("critical", "warning", "watch")],
        F.sum(F.when(F.col("bucket") == "opportunities", F.col("n")).otherwise(0)).cast("long").alias("upside_signals"))
    summary = (
        weeks_run.join(kpi, "week_start", "left").join(counts, "week_start", "left")
        .join(ctx.calendar_events.select("week_start", F.array_join("this_week", ", ").alias("events")), "week_start", "left")
        .join(ctx.headlines, "week_start", "left")
        .select("week_start", "revenue", "revenue_change_pct", "sessions", "conversion_rate",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("critical", "warning", "watch", "upside_signals")],
                F.coalesce("events", F.lit("")).alias("events"), "headline")
    )
    path = os.path.join(root, "replay_summary")
    write_csv(summary, path)
    return read_csv(spark, path, summary.schema)


def run_weekly_replay(spark, data_dir):
    return weekly_replay(spark, data_dir, "replay")


def record_history(ctx: WeeklyContext, weeks_run: DataFrame, mode: str, root: str) -> DataFrame:
    """Replaces the run, signal and snapshot rows of the weeks run; a replay starts from empty tables.

    Returns the new version of the run table.
    """
    spark = ctx.spark

    def only_run(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(weeks_run), "week_start", "left_semi").select(*df.columns)

    runs = store.apply_run(spark, os.path.join(root, "runs"), only_run(ctx.run_rows(mode)), weeks_run, mode)
    store.apply_run(spark, os.path.join(root, "signals"), only_run(history.signal_rows(ctx.ranked)), weeks_run, mode)
    store.apply_run(spark, os.path.join(root, "metric_snapshots"), only_run(ctx.snapshots), weeks_run, mode)
    return runs


def run_run_log(spark, data_dir, mode: str = "replay"):
    """Run rows of every reported week after recording the run, signal and snapshot history."""
    ctx = _ctx(spark, data_dir)
    weeks_run = ctx.weeks.filter(F.col("week_idx") > 1).select("week_start")
    root = os.path.join(dataset_store(spark, data_dir), "history")
    return record_history(ctx, weeks_run, mode, root)


def run_upsert_history(spark, data_dir):
    """Re-applies the latest week's signals onto a replayed signal history; other weeks stay as stored."""
    ctx = _ctx(spark, data_dir)
    path = signal_history_path(spark, data_dir, "signals_upsert")
    rows = ctx.ranked.select(F.concat(F.lit("week_"), F.date_format("week_start", "yyyy-MM-dd")).alias("run_id"),
                             "week_start", F.col("signal_rank").cast("int").alias("signal_rank"), "metric")
    all_weeks = ctx.weeks.filter(F.col("week_idx") > 1).select("week_start")
    store.apply_run(spark, path, rows, all_weeks, mode="replay")
    latest = all_weeks.agg(F.max("week_start").alias("week_start"))
    rerun = rows.join(F.broadcast(latest), "week_start", "left_semi").select(*rows.columns)
    return store.apply_run(spark, path, rerun, latest, mode="week")


def run_payload_json_roundtrip(spark, data_dir, which="all"):
    ctx = _ctx(spark, data_dir)
    path = os.path.join(dataset_store(spark, data_dir), "payload_documents")
    docs = ctx.payloads.drop("payload_json")
    write_week_documents(docs, path)
    return read_week_documents(spark, path, docs.schema, which)


def run_summary_csv_roundtrip(spark, data_dir):
    return weekly_replay(spark, data_dir, "replay").select("week_start", "revenue", "headline", "events")
