"""Views over the run history: metric snapshots, trends, signal search, week look-ups and run rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekscope.config import DEFAULT_RULES, SNAPSHOT_METRICS, Rules
from weekscope.operators.kpis import COMPLETE_WEEKS_SQL, KPI_RATES_SQL, reported_weeks
from weekscope.operators.signals import metric_label


def metric_snapshots(rated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Thirteen metrics per week and segment in long form, for segments with enough sessions."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in SNAPSHOT_METRICS])
    return (
        rated.filter(F.col("sessions") >= rules.snapshot_min_sessions)
        .select("week_start", "dimension", "dimension_value", F.inline(entries))
        .filter(F.col("value").isNotNull())
    )


def metric_trend(snapshots: DataFrame, metric: str) -> DataFrame:
    """One whole-shop metric across weeks; an unknown metric gives no rows."""
    return (
        snapshots.filter((F.col("dimension") == "total") & (F.col("metric") == F.lit(metric)))
        .select("week_start", "metric", "value")
        .orderBy("week_start")
    )


def _as_list(value) -> list | None:
    if value is None:
        return None
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def search_signals(ranked: DataFrame, week=None, severity=None, dimension=None, direction=None,
                   limit: int = 12) -> DataFrame:
    """Stored signals matching the optional filters, in week and rank order, at most ``limit`` rows.

    Each filter is one value or a list; a direction other than up or down is ignored.
    """
    out = ranked
    for col, value in (("week_start", week), ("severity", severity), ("dimension", dimension)):
        values = _as_list(value)
        if values:
            out = out.filter(F.col(col).isin(values) if col != "week_start" else F.col(col).isin([F.lit(v).cast("date") for v in values]))
    directions = [d for d in (_as_list(direction) or []) if d in ("up", "down")]
    if directions:
        out = out.filter(F.col("direction").isin(directions))
    return (
        out.orderBy("week_start", "signal_rank").limit(limit)
        .select("week_start", "signal_rank", "severity", "direction", "dimension", "dimension_value", "metric",
                F.round("current_value", 2).alias("current_value"), F.round("previous_value", 2).alias("previous_value"),
                F.round("change_pct", 2).alias("change_pct"), "check_tracking")
    )


def week_intervals(weeks: DataFrame) -> DataFrame:
    """Reported weeks as date intervals: the first has no ``lower`` end and the last no ``upper`` end."""
    order = Window.orderBy("week_start")
    rep = reported_weeks(weeks).select("week_start")
    return rep.select(
        "week_start",
        F.when(F.lag("week_start").over(order).isNotNull(), F.col("week_start")).alias("lower"),
        F.lead("week_start").over(order).alias("upper"),
    )


def nearest_week(requests: DataFrame, weeks: DataFrame) -> DataFrame:
    """Maps each request's typed week to a reported week (as-of lookup).

    The first ten characters are read as ``yyyy-MM-dd``: the latest reported week on or before that
    date, the first week for earlier dates, and the last week when the text does not parse. The
    interval table has one row per reported week and is broadcast for the range join.
    """
    parsed = F.try_to_date(F.substring(F.col("week_text"), 1, 10), "yyyy-MM-dd")
    keyed = requests.withColumn("_key", parsed)
    iv = F.broadcast(week_intervals(weeks))
    key, lower, upper = F.col("_key"), F.col("lower"), F.col("upper")
    inside = (lower.isNull() | (key >= lower)) & (upper.isNull() | (key < upper))
    cond = F.when(key.isNull(), upper.isNull()).otherwise(inside)
    return keyed.join(iv, cond, "left").drop("_key", "lower", "upper")


def run_rows(kpi_cmp: DataFrame, counts: DataFrame, headlines: DataFrame, weeks: DataFrame, mode: str) -> DataFrame:
    """One run row per reported week: revenue, its change, risk counts and headline."""
    rev = kpi_cmp.filter(F.col("kpi") == "revenue").select(
        "week_start", F.col("current").alias("revenue"), F.col("change_pct").alias("revenue_change_pct"))
    risks = counts.filter(F.col("bucket") == "risks").groupBy("week_start").agg(
        *[F.sum(F.when(F.col("severity") == s, F.col("n")).otherwise(F.lit(0))).cast("long").alias(f"n_{s}")
          for s in ("critical", "warning", "watch")])
    return (
        reported_weeks(weeks).select("week_start")
        .join(rev, "week_start", "left").join(risks, "week_start", "left").join(headlines, "week_start", "left")
        .select(
            F.concat(F.lit("week_"), F.date_format("week_start", "yyyy-MM-dd")).alias("run_id"),
            "week_start", F.date_add("week_start", 6).alias("week_end"), F.lit(mode).alias("mode"),
            "revenue", "revenue_change_pct",
            *[F.coalesce(F.col(f"n_{s}"), F.lit(0)).cast("long").alias(f"n_{s}") for s in ("critical", "warning", "watch")],
            "headline",
        )
    )


def signal_rows(ranked: DataFrame) -> DataFrame:
    """Signal history rows keyed by run."""
    return ranked.select(
        F.concat(F.lit("week_"), F.date_format("week_start", "yyyy-MM-dd")).alias("run_id"), "*",
        metric_label(F.col("metric")).alias("metric_label"))


# Reference SQL (DuckDB) of the history views, used by the tests; reads the ga_events and
# lookup_requests views.
METRIC_SNAPSHOTS_SQL = f"""
SELECT week_start, dimension, dimension_value, metric, value FROM (
  SELECT week_start, dimension, dimension_value,
    {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in SNAPSHOT_METRICS)}
  FROM ({KPI_RATES_SQL}) WHERE sessions >= 100
) UNPIVOT (value FOR metric IN ({", ".join(SNAPSHOT_METRICS)}))
WHERE value IS NOT NULL
"""

METRIC_TREND_REVENUE_SQL = f"""
SELECT week_start, metric, value FROM ({METRIC_SNAPSHOTS_SQL}) WHERE dimension = 'total' AND metric = 'revenue'
"""

NEAREST_WEEK_SQL = f"""
WITH w AS (SELECT week_start FROM ({COMPLETE_WEEKS_SQL}) WHERE week_idx > 1),
r AS (SELECT request_id, week_text, try_strptime(substr(week_text, 1, 10), '%Y-%m-%d')::DATE AS d FROM lookup_requests
      WHERE week_text IS NULL OR length(week_text) < 10 OR regexp_full_match(substr(week_text, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
      UNION ALL
      SELECT request_id, week_text, NULL FROM lookup_requests
      WHERE NOT (week_text IS NULL OR length(week_text) < 10 OR regexp_full_match(substr(week_text, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')))
SELECT request_id, week_text,
  CASE WHEN d IS NULL THEN (SELECT max(week_start) FROM w)
       ELSE coalesce((SELECT max(week_start) FROM w WHERE week_start <= d), (SELECT min(week_start) FROM w)) END AS week_start
FROM r
"""
