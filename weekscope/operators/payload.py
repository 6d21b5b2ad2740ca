"""The weekly report record: one nested row per reported week.

Each section is aggregated per week from a small per-week table (bounded lists: top 8 risks, top
segments, seven customer segments and so on) and joined on ``week_start``. Numbers are rounded for
reading; ``payload_json`` is the compact JSON document of the record (NULL fields omitted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.config import FUNNEL_LABELS, FUNNEL_STEPS, KPI_FIELDS, SEGMENT_TABLES
from weekscope.operators.kpis import reported_weeks
from weekscope.operators.signals import metric_label

DATA_SOURCE = "Analytics event export"
NOTE = "Weekly figures computed from the event export; every number below is data, not model output."


def _sorted_list(df: DataFrame, order: list[str], fields: list[Column], name: str) -> DataFrame:
    """Per week: the rows as an array of structs in ``order``."""
    entry = F.struct(F.struct(*[F.col(o) for o in order]).alias("_k"), F.struct(*fields).alias("_v"))
    return df.groupBy("week_start").agg(F.sort_array(F.collect_list(entry)).alias("_e")).select(
        "week_start", F.transform("_e", lambda e: e["_v"]).alias(name))


def _cmp() -> Column:
    return F.struct(F.col("current"), F.col("previous"), F.col("change_pct"), F.col("change_points"))


def _cmp_map(df: DataFrame, name_col: str, order: list[str], out: str, labels: dict | None = None) -> DataFrame:
    idx = F.coalesce(*[F.when(F.col(name_col) == F.lit(n), F.lit(i)) for i, n in enumerate(order)])
    key = F.col(name_col)
    if labels:
        key = F.coalesce(*[F.when(F.col(name_col) == F.lit(k), F.lit(v)) for k, v in labels.items()])
    entry = F.struct(idx.alias("i"), key.alias("k"), _cmp().alias("v"))
    return df.groupBy("week_start").agg(F.sort_array(F.collect_list(entry)).alias("_e")).select(
        "week_start", F.map_from_entries(F.transform("_e", lambda e: F.struct(e["k"], e["v"]))).alias(out))


def _signal_record() -> list[Column]:
    return [
        F.col("severity"), F.col("rule"), F.col("dimension"), F.col("dimension_value"), F.col("metric"),
        metric_label(F.col("metric")).alias("metric_label"),
        F.round("current_value", 2).alias("current_value"), F.round("previous_value", 2).alias("previous_value"),
        F.round("change_pct", 1).alias("change_pct"),
        F.round(F.col("current_value") - F.col("previous_value"), 2).alias("change_abs"),
        F.round("z_score", 2).alias("z_score"), F.col("segment_revenue_delta"),
        F.round("sessions_change_pct", 1).alias("sessions_change_pct"),
        F.round("total_change_pct", 1).alias("total_change_pct"),
        F.round("gap_vs_total_pts", 1).alias("gap_vs_total_pts"),
        F.col("segment_share_pct"),
        F.when(F.col("check_tracking"), F.lit(True)).alias("check_tracking"),
    ]


def weekly_payload(weeks: DataFrame, kpi_cmp: DataFrame, funnel_cmp: DataFrame, leak: DataFrame,
                   top: DataFrame, counts: DataFrame, segments: DataFrame, purchasers: DataFrame,
                   rfm: DataFrame, movers: DataFrame, low_conversion: DataFrame, categories: DataFrame,
                   completeness: DataFrame, notes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Assembles one nested record per reported week from the per-week section tables."""
    rep = reported_weeks(weeks)
    run = rep.select("week_start", F.struct(
        F.date_format("week_start", "yyyy-MM-dd").alias("week_start"),
        F.date_format(F.date_add("week_start", 6), "yyyy-MM-dd").alias("week_end"),
        F.date_format("prev_week", "yyyy-MM-dd").alias("previous_week_start"),
        F.lit(DATA_SOURCE).alias("data_source"), F.lit(NOTE).alias("note")).alias("run"))
    cal = calendar.select("week_start", F.struct("this_week", "previous_week").alias("calendar_events"))
    kpis = _cmp_map(kpi_cmp, "kpi", KPI_FIELDS, "kpis")
    steps = [s for s, _ in FUNNEL_STEPS]
    funnel_steps = _cmp_map(funnel_cmp, "step", steps, "steps", FUNNEL_LABELS)
    funnel = funnel_steps.join(leak.select("week_start", F.when(F.col("leak_step").isNotNull(), F.struct(
        F.col("leak_step").alias("step"), F.col("leak_change_pct").alias("change_pct"))).alias("biggest_leak")), "week_start", "left").select(
        "week_start", F.struct("steps", "biggest_leak").alias("funnel"))

    risks = _sorted_list(top.filter(F.col("bucket") == "risks"), ["position"], _signal_record(), "risks")
    opps = _sorted_list(top.filter(F.col("bucket") == "opportunities"), ["position"], _signal_record(), "opportunities")
    count_maps = counts.groupBy("week_start").agg(
        *[F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col("bucket") == b, F.struct("severity", "n"))))).alias(b)
          for b in ("risks", "opportunities")])
    empty_counts = F.create_map().cast("map<string,bigint>")
    anomalies = (
        rep.select("week_start")
        .join(count_maps.withColumnRenamed("risks", "c_risks").withColumnRenamed("opportunities", "c_opps"), "week_start", "left")
        .join(risks, "week_start", "left").join(opps, "week_start", "left")
        .select("week_start", F.struct(
            F.struct(F.coalesce("c_risks", empty_counts).alias("risks"), F.coalesce("c_opps", empty_counts).alias("opportunities")).alias("counts"),
            F.coalesce("risks", F.array()).alias("risks"),
            F.coalesce("opportunities", F.array()).alias("opportunities")).alias("anomalies"))
    )

    seg_fields = [F.col("dimension_value").alias("name"), "revenue", "sessions", "transactions", "conversion_rate",
                  "revenue_change_pct", "sessions_change_pct", "transactions_change_pct", "conversion_rate_change_pct"]
    # All four segment lists in one aggregation: one shuffle instead of four.
    seg_entry = F.struct(F.col("rank").alias("_k"), F.struct(*[F.col(c) if isinstance(c, str) else c for c in seg_fields]).alias("_v"))
    seg_lists = segments.groupBy("week_start").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("dimension") == dim, seg_entry))).alias(section)
        for dim, section, _, _ in SEGMENT_TABLES
    ]).select("week_start", *[F.transform(section, lambda e: e["_v"]).alias(section) for _, section, _, _ in SEGMENT_TABLES])
    seg_tables = [seg_lists]

    p_idx = ["purchasers", "orders", "revenue", "new_purchasers", "returning_purchasers", "revenue_from_new",
             "revenue_from_returning", "returning_revenue_share_pct"]
    purchaser_map = _cmp_map(purchasers, "measure", p_idx, "this_week")
    rfm_rows = _sorted_list(rfm, ["segment_order"], [
        "segment", "description", "customers", "customers_previous_week", "customers_change",
        "revenue_to_date", "avg_spend", "avg_recency_days"], "rfm_segments")
    threshold = rfm.groupBy("week_start").agg(F.round(F.max("threshold"), 2).alias("rfm_high_value_threshold"))
    customers = (
        rep.select("week_start").join(purchaser_map, "week_start", "left").join(threshold, "week_start", "left")
        .join(rfm_rows, "week_start", "left")
        .select("week_start", F.struct("this_week", "rfm_high_value_threshold",
                                       F.coalesce("rfm_segments", F.array()).alias("rfm_segments")).alias("customers"))
    )

    mover_fields = ["item_name", "item_revenue_cur", "item_revenue_prev", "revenue_delta", "views_cur", "units_cur"]
    mover_entry = F.struct(F.col("rank").alias("_k"), F.struct(*mover_fields).alias("_v"))
    mover_lists = movers.groupBy("week_start").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("kind") == kind, mover_entry))).alias(name)
        for kind, name in (("gainers", "top_gainers"), ("decliners", "top_decliners"))
    ]).select("week_start", *[F.transform(n, lambda e: e["_v"]).alias(n) for n in ("top_gainers", "top_decliners")])
    low = _sorted_list(low_conversion, ["rank"], ["item_name", "views_cur", "adds_to_cart_cur", "purchase_lines_cur",
                                                  F.round("view_to_purchase_pct", 2).alias("view_to_purchase_pct"), "check_tracking"],
                       "high_interest_low_conversion")
    cats = _sorted_list(categories, ["rank"], ["item_category", "revenue_cur", "revenue_prev"], "categories")
    products = rep.select("week_start")
    for part in (mover_lists, low, cats):
        products = products.join(part, "week_start", "left")
    products = products.select("week_start", F.struct(
        *[F.coalesce(c, F.array()).alias(c) for c in ("top_gainers", "top_decliners", "high_interest_low_conversion", "categories")]).alias("products"))

    dq_fields = completeness.agg(F.sort_array(F.collect_list(F.struct(
        F.struct((-F.coalesce(F.col("unusable_pct"), F.lit(-1.0))).alias("p"), F.col("table_name"), F.col("field")).alias("_k"),
        F.struct("table_name", "field", "rows_checked", "unusable_rows", "unusable_pct").alias("_v")))).alias("_e")).select(
        F.transform("_e", lambda e: e["_v"]).alias("fields"))
    dq_notes = notes.agg(F.sort_array(F.collect_list(F.struct("note_order", "note"))).alias("_n")).select(
        F.transform("_n", lambda e: e["note"]).alias("notes"))
    # The whole-window quality table is one row; it is attached to every week by a constant key.
    quality = (rep.select("week_start", F.lit(1).alias("_one"))
               .join(F.broadcast(dq_fields.withColumn("_one", F.lit(1))), "_one", "left")
               .join(F.broadcast(dq_notes.withColumn("_one", F.lit(1))), "_one", "left")).select(
        "week_start", F.struct(F.coalesce("fields", F.array()).alias("fields"),
                               F.coalesce("notes", F.array().cast("array<string>")).alias("notes")).alias("data_quality"))

    # Every section has one row per reported week holding bounded lists (top-n signals, segments,
    # products, seven customer segments), so each is broadcast into the weekly record.
    out = run
    for part in [cal, kpis, funnel, anomalies, *seg_tables, customers, products, quality]:
        out = out.join(F.broadcast(part), "week_start", "left")
    sections = ["run", "calendar_events", "kpis", "funnel", "anomalies", "channels", "devices", "countries", "campaigns",
                "customers", "products", "data_quality"]
    out = out.select("week_start", *[F.col(s) for s in sections])
    for _, section, _, _ in SEGMENT_TABLES:
        out = out.withColumn(section, F.coalesce(F.col(section), F.array()))
    return out.withColumn("payload_json", F.to_json(F.struct(*sections)))
