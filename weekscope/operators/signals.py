"""Week-over-week anomaly signals for every reported week in one plan.

Segments are (dimension, dimension_value) rows of the rated weekly mart. Each reported week is paired
with its previous complete week, gated on volume and share, compared with the whole shop's change,
scored against a trailing baseline of complete weeks and classified into severities. Windows are
partitioned by segment and metric and ordered by the complete-week index, so each window partition
holds at most one row per week.

``detect_signals`` serves one shop, whose week tables are small enough for every task. ``detect_signals_by`` serves many
shops, whose week tables grow with them: it brings the rows of a shop together once and gets all else by windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.config import (
    DEFAULT_RULES, DIVERGENCE_METRIC, HEADLINE_LABELS, METRIC_LABELS, METRIC_ORDER, SEVERITY_ORDER, Rules,
)
from weekscope.functions.numeric import pct_change, signed_1dp
from weekscope.functions.placeholders import usable_signals
from weekscope.operators.kpis import kpi_rates, reported_weeks, total_rows, with_previous

SEGMENT = ["dimension", "dimension_value"]
SIGNAL_KEYS = ["week_start", "dimension", "dimension_value", "metric"]


def _lookup(mapping: dict, c: Column) -> Column:
    """Literal lookup of a small fixed mapping as a CASE expression."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr


def metric_label(c: Column) -> Column:
    return _lookup(METRIC_LABELS, c)


def severity_rank(c: Column) -> Column:
    return _lookup({s: i for i, s in enumerate(SEVERITY_ORDER)}, c)


def metric_rank(c: Column) -> Column:
    return _lookup({m: i for i, m in enumerate(METRIC_ORDER)}, c)


def segment_pairs(rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Usable segments with a row in a reported week and in its previous complete week.

    Adds the whole shop's revenue and sessions of both weeks and the segment's shares.
    """
    usable = rated.filter(usable_signals(F.col("dimension_value")))
    paired = with_previous(usable, usable, weeks, SEGMENT)
    totals = total_rows(rated).select("week_start", F.col("revenue").alias("tot_revenue"), F.col("sessions").alias("tot_sessions"))
    prev_totals = totals.select(
        F.col("week_start").alias("prev_week"), F.col("tot_revenue").alias("prev_tot_revenue"), F.col("tot_sessions").alias("prev_tot_sessions"))
    return with_shares(paired.join(F.broadcast(totals), "week_start").join(F.broadcast(prev_totals), "prev_week"))


def with_shares(paired: DataFrame) -> DataFrame:
    """Adds a segment's revenue and session shares: the larger of the two weeks, 100 for the whole shop."""

    def share(measure: str) -> Column:
        cur = F.col(measure) / F.greatest(F.col(f"tot_{measure}"), F.lit(1))
        prev = F.col(f"prev_{measure}") / F.greatest(F.col(f"prev_tot_{measure}"), F.lit(1))
        return F.when(F.col("dimension") == "total", F.lit(100.0)).otherwise(F.greatest(cur, prev) * 100.0)

    return paired.withColumn("revenue_share", share("revenue")).withColumn("sessions_share", share("sessions"))


def _metric_entries(rules: Rules, details: tuple[str, ...] = ()) -> Column:
    """One struct per alert metric with its values, gate check and share, and those of its ``details`` (``<detail>_<metric>``)."""
    return F.array(*[
        F.struct(
            F.lit(m.name).alias("metric"),
            F.col(m.name).cast("double").alias("current_value"),
            F.col(f"prev_{m.name}").cast("double").alias("previous_value"),
            (F.least(F.col(m.gate), F.col(f"prev_{m.gate}")) >= m.min_gate).alias("gate_ok"),
            F.col(f"{m.share_basis}_share").alias("share"),
            F.lit(m.kind).alias("kind"),
            *(F.col(f"{d}_{m.name}").alias(d) for d in details),
        )
        for m in rules.metrics
    ])


def eligible_segments(rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Segment-metric pairs of each reported week that pass the usability, volume and share gates."""
    return eligible_metrics(segment_pairs(rated, weeks, rules), rules)


def eligible_metrics(pairs: DataFrame, rules: Rules = DEFAULT_RULES, kept: tuple[str, ...] = (), details: tuple[str, ...] = ()) -> DataFrame:
    """The metrics of paired segments that pass the volume and share gates; ``kept`` names further columns of the segments to keep."""
    long = pairs.select(
        *kept, "week_start", "prev_week", *SEGMENT,
        (F.col("revenue") - F.col("prev_revenue")).alias("revenue_delta"),
        F.inline(_metric_entries(rules, details)),
    )
    return long.filter(F.col("gate_ok") & (F.col("share") >= rules.min_segment_share)).select(
        *kept, "week_start", "prev_week", *SEGMENT, "metric", "kind", "current_value", "previous_value",
        F.round("share", 1).alias("segment_share_pct"), "revenue_delta", *details,
    )


def total_changes(rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The whole shop's unrounded change per reported week and alert metric."""
    names = [m.name for m in rules.metrics]
    totals = total_rows(rated).select("week_start", *names)
    paired = with_previous(totals, totals, weeks, [])
    entries = F.array(*[
        F.struct(F.lit(n).alias("metric"), pct_change(F.col(n).cast("double"), F.col(f"prev_{n}").cast("double")).alias("total_change_pct"))
        for n in names
    ])
    return paired.select("week_start", F.inline(entries))


def gap_vs_total(eligible: DataFrame, rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible pairs whose change differs from the whole shop's by enough points (or the shop itself)."""
    return notable_gaps(eligible.join(F.broadcast(total_changes(rated, weeks, rules)), ["week_start", "metric"], "left"), rules)


def notable_gaps(eligible: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible pairs that differ enough from the shop's ``total_change_pct``."""
    changed = eligible.withColumn("change_pct", pct_change(F.col("current_value"), F.col("previous_value"))).filter(
        F.col("change_pct").isNotNull())
    is_total = F.col("dimension") == "total"
    gap = F.when(~is_total, F.col("change_pct") - F.col("total_change_pct"))
    return changed.withColumn("gap_vs_total_pts", gap).filter(
        is_total | F.col("gap_vs_total_pts").isNull() | (F.abs("gap_vs_total_pts") >= rules.min_gap_vs_total))


def _baseline(value: str, w, rules: Rules) -> dict[str, Column]:
    """Mean of the preceding complete weeks and the scores of this and the previous week's value against their baselines.

    Frames of ``w`` are ranges over the complete-week index, so a segment missing from a week simply has fewer
    baseline points. ``z_prev`` scores the previous week's value against weeks -4 to -2.
    """
    n = rules.baseline_weeks
    base, prev_base, prev_row = w.rangeBetween(-n, -1), w.rangeBetween(-n, -2), w.rangeBetween(-1, -1)

    def zscore(x: Column, frame) -> Column:
        mean, sd, cnt = F.avg(value).over(frame), F.stddev_samp(value).over(frame), F.count(value).over(frame)
        return F.when((cnt >= rules.min_baseline_points) & (sd > 0), (x - mean) / sd)

    return {"baseline_mean": F.avg(value).over(base), "z": zscore(F.col(value), base), "z_prev": zscore(F.max(value).over(prev_row), prev_base)}


def baseline_zscores(rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each reported week's value against the preceding complete weeks of the same segment and metric."""
    names = [m.name for m in rules.metrics]
    usable = rated.filter(usable_signals(F.col("dimension_value"))).join(F.broadcast(weeks.select("week_start", "week_idx")), "week_start")
    entries = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    long = usable.select("week_start", "week_idx", *SEGMENT, F.inline(entries))
    w = Window.partitionBy(*SEGMENT, "metric").orderBy("week_idx")
    scored = long.select(
        "week_start", "week_idx", *SEGMENT, "metric", *(c.alias(name) for name, c in _baseline("value", w, rules).items()),
        F.count(F.lit(1)).over(w.rangeBetween(-1, -1)).alias("has_prev"))
    return scored.filter((F.col("week_idx") > 1) & (F.col("has_prev") > 0)).select(
        "week_start", *SEGMENT, "metric", "baseline_mean", "z", "z_prev")


def classify(change: Column, z: Column, z_prev: Column) -> tuple[Column, Column]:
    """Severity and rule of a change, first match wins; NULL when the change is no signal."""
    m = F.abs(change)
    reverting = F.coalesce((F.abs(z_prev) >= 2) & (F.signum(z_prev) != F.signum(change)), F.lit(False)) | F.coalesce(
        z.isNotNull() & (F.signum(z) != F.signum(change)), F.lit(False))
    confirmed_2 = z.isNull() | (F.abs(z) >= 2)
    confirmed_15 = z.isNull() | (F.abs(z) >= 1.5)
    severity = F.when(reverting, F.when(m >= 10, F.lit("watch"))).otherwise(
        F.when((m >= 25) & confirmed_2, F.lit("critical")).when((m >= 15) & confirmed_15, F.lit("warning")).when(m >= 10, F.lit("watch")))
    rule = F.when(reverting, F.when(m >= 10, F.lit("reverting_to_baseline"))).otherwise(
        F.when((m >= 25) & confirmed_2, F.lit("large_change")).when((m >= 15) & confirmed_15, F.lit("notable_change")).when(m >= 10, F.lit("moderate_change")))
    return severity, rule


def tracking_flag(dimension: Column, metric: Column, kind: Column, change: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A whole-shop rate or money metric (other than revenue) moving by half or more."""
    return (dimension == "total") & kind.isin("rate", "money") & (metric != "revenue") & (F.abs(change) >= rules.tracking_suspect_pct)


SIGNAL_COLUMNS = [
    "week_start", "dimension", "dimension_value", "metric", "severity", "rule", "direction", "current_value",
    "previous_value", "change_pct", "z_score", "segment_revenue_delta", "segment_share_pct", "check_tracking",
]
DETAIL_COLUMNS = ["baseline_mean", "total_change_pct", "gap_vs_total_pts", "sessions_change_pct"]


def signal_severity(gapped: DataFrame, zscores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Critical, warning or watch signals with rule and direction; changes that are no signal drop out."""
    return classified(gapped.join(zscores, SIGNAL_KEYS, "left"), rules)


def classified(scored: DataFrame, rules: Rules = DEFAULT_RULES, kept: tuple[str, ...] = ()) -> DataFrame:
    """The signals among changes that carry their baseline scores."""
    severity, rule = classify(F.col("change_pct"), F.col("z"), F.col("z_prev"))
    return scored.select(
        *kept, *SIGNAL_KEYS,
        severity.alias("severity"), rule.alias("rule"),
        F.when(F.col("change_pct") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        "current_value", "previous_value", "change_pct",
        F.col("z").alias("z_score"),
        F.round("revenue_delta", 2).alias("segment_revenue_delta"),
        "segment_share_pct",
        tracking_flag(F.col("dimension"), F.col("metric"), F.col("kind"), F.col("change_pct"), rules).alias("check_tracking"),
        "baseline_mean", "total_change_pct", "gap_vs_total_pts",
        F.lit(None).cast("double").alias("sessions_change_pct"),
    ).filter(F.col("severity").isNotNull())


def tracking_flags(signals: DataFrame) -> DataFrame:
    return signals.select(*SIGNAL_KEYS, "check_tracking")


def traffic_revenue_divergence(rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Segments whose sessions grew by a fifth or more while revenue did not follow."""
    return diverging(segment_pairs(rated, weeks, rules), rules)


def diverging(pairs: DataFrame, rules: Rules = DEFAULT_RULES, kept: tuple[str, ...] = ()) -> DataFrame:
    """The paired segments whose revenue did not follow their sessions."""
    s_chg = pct_change(F.col("sessions").cast("double"), F.col("prev_sessions").cast("double"))
    r_chg = pct_change(F.col("revenue"), F.col("prev_revenue"))
    hits = pairs.filter(
        (F.least("sessions", "prev_sessions") >= rules.divergence_min_sessions) & (F.col("prev_revenue") > 0)
        & (F.col("sessions_share") >= rules.min_segment_share) & (s_chg >= rules.divergence_sessions_up)
        & (r_chg <= rules.divergence_revenue_max))
    return hits.select(
        *kept, "week_start", *SEGMENT, F.lit(DIVERGENCE_METRIC).alias("metric"),
        F.when(r_chg <= rules.divergence_warning, F.lit("warning")).otherwise(F.lit("watch")).alias("severity"),
        F.lit("divergence").alias("rule"), F.lit("down").alias("direction"),
        F.col("revenue").cast("double").alias("current_value"), F.col("prev_revenue").cast("double").alias("previous_value"),
        r_chg.alias("change_pct"), F.lit(None).cast("double").alias("z_score"),
        F.round(F.col("revenue") - F.col("prev_revenue"), 2).alias("segment_revenue_delta"),
        F.round("sessions_share", 1).alias("segment_share_pct"),
        F.lit(False).alias("check_tracking"),
        F.lit(None).cast("double").alias("baseline_mean"), F.lit(None).cast("double").alias("total_change_pct"),
        F.lit(None).cast("double").alias("gap_vs_total_pts"), s_chg.alias("sessions_change_pct"),
    )


def _signal_order() -> list[Column]:
    return [
        severity_rank(F.col("severity")),
        F.when(F.col("dimension") == "total", F.lit(0)).otherwise(F.lit(1)),
        F.desc_nulls_last(F.abs("segment_revenue_delta")),
        F.desc_nulls_last(F.abs("change_pct")),
        F.asc("dimension"), F.asc("dimension_value"),
        metric_rank(F.col("metric")),
    ]


def rank_signals(signals: DataFrame, divergence: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Orders each week's signals and keeps two per segment and six for the whole shop."""
    both = signals.unionByName(divergence).repartition(*by, "week_start")  # both windows rank within a week
    in_segment = Window.partitionBy(*by, "week_start", *SEGMENT).orderBy(*_signal_order())
    cap = F.when(F.col("dimension") == "total", F.lit(rules.max_signals_total)).otherwise(F.lit(rules.max_signals_per_segment))
    kept = both.withColumn("n_in_segment", F.row_number().over(in_segment)).filter(F.col("n_in_segment") <= cap)
    in_week = Window.partitionBy(*by, "week_start").orderBy(*_signal_order())
    return kept.withColumn("signal_rank", F.row_number().over(in_week)).drop("n_in_segment")


def bucket_of(direction: Column) -> Column:
    return F.when(direction == "down", F.lit("risks")).otherwise(F.lit("opportunities"))


def top_signals(ranked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First eight risks and five opportunities of each week, rounded for reporting."""
    w = Window.partitionBy("week_start", "direction").orderBy("signal_rank")
    limit = F.when(F.col("direction") == "down", F.lit(rules.top_risks)).otherwise(F.lit(rules.top_opportunities))
    return (
        ranked.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= limit)
        .withColumn("bucket", bucket_of(F.col("direction")))
        .withColumn("change_pct", F.round("change_pct", 1))
        .withColumn("z_score", F.round("z_score", 2))
    )


def signal_counts(ranked: DataFrame) -> DataFrame:
    """Kept signals per week, bucket and severity."""
    return ranked.groupBy("week_start", bucket_of(F.col("direction")).alias("bucket"), "severity").agg(
        F.count(F.lit(1)).alias("n"))


def weekly_headline(top: DataFrame, kpi_cmp: DataFrame, weeks: DataFrame) -> DataFrame:
    """One headline per reported week: the more severe first signal, else a stable-week line."""
    firsts = top.filter(F.col("position") == 1).withColumn(
        "pick", F.struct(severity_rank(F.col("severity")).alias("s"),
                         F.when(F.col("bucket") == "risks", F.lit(0)).otherwise(F.lit(1)).alias("b")))
    fields = [c for c in firsts.columns if c != "week_start"]
    chosen = firsts.groupBy("week_start").agg(F.min_by(F.struct(*fields), F.col("pick")).alias("top")).select("week_start", "top.*")
    label = F.when(F.col("bucket") == "risks", _lookup(HEADLINE_LABELS["risks"], F.col("severity"))).otherwise(
        _lookup(HEADLINE_LABELS["opportunities"], F.col("severity")))
    where = F.when(F.col("dimension") == "total", F.lit("")).otherwise(F.concat(F.lit(" ["), F.col("dimension"), F.lit(": "), F.col("dimension_value"), F.lit("]")))
    note = F.concat(
        F.when(F.col("rule") == "reverting_to_baseline", F.lit(" (returning to normal after an unusual week)")).otherwise(F.lit("")),
        F.when(F.coalesce(F.col("check_tracking"), F.lit(False)), F.lit(" - check tracking before acting")).otherwise(F.lit("")),
    )
    signal_line = chosen.select(
        "week_start",
        F.concat(label, F.lit(": "), metric_label(F.col("metric")), F.lit(" "), signed_1dp(F.col("change_pct")),
                 F.lit("% vs previous week"), where, note).alias("signal_headline"))
    revenue = kpi_cmp.filter(F.col("kpi") == "revenue").select("week_start", F.col("change_pct").alias("revenue_change_pct"))
    stable = F.concat(F.lit("Stable week: revenue "), F.coalesce(signed_1dp(F.col("revenue_change_pct")), F.lit("n/a")), F.lit("% vs previous week"))
    return (
        reported_weeks(weeks).select("week_start")
        .join(signal_line, "week_start", "left").join(revenue, "week_start", "left")
        .select("week_start", F.coalesce("signal_headline", stable).alias("headline"))
    )


def detect_signals(rated: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ranked signals of every reported week: eligibility, gap, z-scores, severity and ranking."""
    gapped = gap_vs_total(eligible_segments(rated, weeks, rules), rated, weeks, rules)
    scored = signal_severity(gapped, baseline_zscores(rated, weeks, rules), rules)
    return rank_signals(scored, traffic_revenue_divergence(rated, weeks, rules), rules)


def scored_pairs(weekly: DataFrame, by: tuple[str, ...], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``segment_pairs`` of many shops, with each metric's baseline scores and its change in the whole shop.

    ``weekly`` has one row for each shop, week and segment. Its rows are dealt out by shop, once; every window is within a
    shop, so none moves them again.
    """
    names = [m.name for m in rules.metrics]
    known = weekly.filter(usable_signals(F.col("dimension_value"))).dropna(subset=[*by, "week_start", "dimension"])
    rated = kpi_rates(known.repartition(*by))
    week, weeks = Window.partitionBy(*by, "week_start"), Window.partitionBy(*by).orderBy("week_start")
    of_total = lambda c: F.max(F.when(F.col("dimension") == "total", F.col(c))).over(week)
    complete = rated.select("*", of_total("days_in_data").alias("_days"), *(of_total(n).alias(f"tot_{n}") for n in names)).filter("_days >= 7")
    numbered = complete.withColumn("week_idx", F.dense_rank().over(weeks))
    segment = Window.partitionBy(*by, *SEGMENT).orderBy("week_idx")
    before = [c for c in numbered.columns if c not in (*by, *SEGMENT, "week_start", "_days", "days_in_data")]
    paired = numbered.select(
        "*", F.lag("week_start").over(segment).alias("prev_week"), *(F.lag(c).over(segment).alias(f"prev_{c}") for c in before),
        *(c.alias(f"{detail}_{n}") for n in names for detail, c in _baseline(n, segment, rules).items()),
    ).filter("prev_week_idx = week_idx - 1")
    changes = {f"total_change_pct_{n}": pct_change(F.col(f"tot_{n}").cast("double"), F.col(f"prev_tot_{n}").cast("double")) for n in names}
    return with_shares(paired.withColumns(changes))


def detect_signals_by(weekly: DataFrame, by: tuple[str, ...], rules: Rules = DEFAULT_RULES, measures: tuple[str, ...] = ()) -> DataFrame:
    """What ``detect_signals`` finds in each shop alone; ``by`` names the columns that tell shops apart.

    Signals also hold the ``measures`` of their segment in that week.
    """
    pairs, kept = scored_pairs(weekly, by, rules), (*by, *measures)
    eligible = eligible_metrics(pairs, rules, kept, ("total_change_pct", "baseline_mean", "z", "z_prev"))
    return rank_signals(classified(notable_gaps(eligible, rules), rules, kept), diverging(pairs, rules, kept), rules, by)
