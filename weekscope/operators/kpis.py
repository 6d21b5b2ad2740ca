"""Weekly KPIs: ratios, the calendar of complete weeks and week-over-week comparisons.

"Previous" always means the previous *complete* week, which may lie more than seven days back, so
comparisons join on the complete-week index rather than on ``week_start - 7``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekscope.config import DEFAULT_RULES, FUNNEL_LABELS, FUNNEL_STEPS, KPI_FIELDS, RATE_DEFS, SEGMENT_TABLES, Rules
from weekscope.functions.numeric import pct_change, ratio
from weekscope.operators.marts import FIELD_COMPLETENESS_SQL, WEEKLY_DIMENSIONS_SQL


def kpi_rates(weekly: DataFrame) -> DataFrame:
    """Adds the eight ratio KPIs to every weekly row; NULL unless the denominator is positive."""
    return weekly.withColumns({
        name: ratio(F.col(num), F.col(den), mult) for name, (num, den, mult) in RATE_DEFS.items()
    })


def one_per_week(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Marks a table of one row per calendar week for broadcast. With ``by`` it grows with the shops, so it is left as it is."""
    return df if by else F.broadcast(df)


def complete_weeks(weekly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weeks whose whole-shop row covers seven days, numbered from 1 with their predecessor.

    ``by`` names the columns that tell several shops apart; each has its own weeks. There is one row per calendar week
    and shop, so each window sees at most a few hundred rows.
    """
    order = Window.partitionBy(*by).orderBy("week_start")
    return (
        weekly.filter((F.col("dimension") == "total") & (F.col("days_in_data") >= 7))
        .select(*by, "week_start")
        .withColumn("week_idx", F.row_number().over(order))
        .withColumn("prev_week", F.lag("week_start").over(order))
    )


def reported_weeks(weeks: DataFrame) -> DataFrame:
    """Complete weeks that have a predecessor: the weeks that get a report."""
    return weeks.filter(F.col("week_idx") > 1)


def total_rows(rated: DataFrame) -> DataFrame:
    return rated.filter(F.col("dimension") == "total")


def with_previous(current: DataFrame, previous: DataFrame, weeks: DataFrame, keys: list[str],
                  how: str = "inner", by: tuple[str, ...] = ()) -> DataFrame:
    """Pairs each reported week's rows with the same keys' rows of its previous complete week.

    ``current`` and ``previous`` carry ``week_start`` and ``keys``; the previous side's other columns
    get a ``prev_`` prefix. ``weeks`` is the (small) table of reported weeks. ``by`` tells several shops apart.
    """
    keys = [*by, *keys]
    cur = current.join(one_per_week(reported_weeks(weeks), by), [*by, "week_start"])
    prev_cols = [c for c in previous.columns if c not in keys and c != "week_start"]
    prev = previous.select(
        F.col("week_start").alias("prev_week"), *keys, *[F.col(c).alias(f"prev_{c}") for c in prev_cols]
    )
    return cur.join(prev, ["prev_week", *keys], how)


def compare_long(paired: DataFrame, id_cols: list[str], measures: list[str], name_col: str) -> DataFrame:
    """Long-form comparison: current, previous (2 dp), change_pct (1 dp) and change_points for rates."""
    entries = F.array(*[
        F.struct(F.lit(m).alias(name_col), F.col(m).cast("double").alias("cur"), F.col(f"prev_{m}").cast("double").alias("prev"))
        for m in measures
    ])
    long = paired.select(*id_cols, F.inline(entries))
    is_rate = F.col(name_col).contains("rate") | F.col(name_col).contains("share")
    return long.select(
        *id_cols, name_col,
        F.round("cur", 2).alias("current"),
        F.round("prev", 2).alias("previous"),
        F.round(pct_change(F.col("cur"), F.col("prev")), 1).alias("change_pct"),
        F.when(is_rate & F.col("cur").isNotNull() & F.col("prev").isNotNull(), F.round(F.col("cur") - F.col("prev"), 2)).alias("change_points"),
    )


def kpi_comparison(rated: DataFrame, weeks: DataFrame) -> DataFrame:
    """Ten whole-shop KPIs of every reported week against its previous complete week."""
    totals = total_rows(rated).select("week_start", *KPI_FIELDS)
    paired = with_previous(totals, totals, weeks, [])
    return compare_long(paired, ["week_start"], KPI_FIELDS, "kpi")


def funnel_comparison(rated: DataFrame, weeks: DataFrame) -> DataFrame:
    """Long-form comparison of the three funnel step rates of the whole shop."""
    steps = [s for s, _ in FUNNEL_STEPS]
    totals = total_rows(rated).select("week_start", *steps)
    return compare_long(with_previous(totals, totals, weeks, []), ["week_start"], steps, "step")


def funnel_leak(rated: DataFrame, weeks: DataFrame) -> DataFrame:
    """Step rate changes per reported week and the label of the step with the biggest (rounded) drop."""
    long = funnel_comparison(rated, weeks)
    order = {s: i for i, (s, _) in enumerate(FUNNEL_STEPS)}
    step_idx = F.coalesce(*[F.when(F.col("step") == s, F.lit(i)) for s, i in order.items()])
    label = F.coalesce(*[F.when(F.col("step") == s, F.lit(text)) for s, text in FUNNEL_LABELS.items()])
    leak = F.min(F.when(F.col("change_pct").isNotNull(), F.struct(F.col("change_pct").alias("c"), step_idx.alias("i"), label.alias("s"))))
    pivoted = long.groupBy("week_start").agg(
        *[F.max(F.when(F.col("step") == s, F.col("change_pct"))).alias(f"{short}_change_pct") for s, short in FUNNEL_STEPS],
        leak.alias("leak"),
    )
    negative = F.col("leak.c") < 0
    return pivoted.select(
        "week_start", *[f"{short}_change_pct" for _, short in FUNNEL_STEPS],
        F.when(negative, F.col("leak.s")).alias("leak_step"),
        F.when(negative, F.col("leak.c")).alias("leak_change_pct"),
    )


SEGMENT_MEASURES = ["revenue", "sessions", "transactions", "conversion_rate"]


def top_segments(rated: DataFrame, weeks: DataFrame, tables=tuple(SEGMENT_TABLES)) -> DataFrame:
    """Leading channels, devices, countries and campaigns of each reported week with their changes."""
    ranked = None
    for dim, _, n, sort_by in tables:
        rows = rated.filter(F.col("dimension") == dim).select("week_start", "dimension", "dimension_value", *SEGMENT_MEASURES)
        order = Window.partitionBy("week_start", "dimension").orderBy(F.desc_nulls_last(sort_by), F.asc("dimension_value"))
        top = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
        ranked = top if ranked is None else ranked.unionByName(top)
    prev = rated.filter(F.col("dimension").isin([t[0] for t in tables])).select(
        "week_start", "dimension", "dimension_value", *SEGMENT_MEASURES)
    paired = with_previous(ranked, prev, weeks, ["dimension", "dimension_value"], how="left")
    return paired.select(
        "week_start", "dimension", F.col("rank").cast("int").alias("rank"), "dimension_value",
        F.round("revenue", 2).alias("revenue"), "sessions", "transactions",
        F.round("conversion_rate", 2).alias("conversion_rate"),
        *[F.round(pct_change(F.col(m).cast("double"), F.col(f"prev_{m}").cast("double")), 1).alias(f"{m}_change_pct")
          for m in SEGMENT_MEASURES],
    )


def calendar_events(weeks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar entries (``yyyy-MM-dd: name``) in each reported week and in its previous week."""
    per_week = (
        calendar.select(F.trunc("day", "week").alias("week_start"), "day", "event_name")
        .groupBy("week_start")
        .agg(F.sort_array(F.collect_list(F.struct("day", "event_name"))).alias("entries"))
        .select("week_start", F.transform("entries", lambda e: F.concat(F.date_format(e["day"], "yyyy-MM-dd"), F.lit(": "), e["event_name"])).alias("entries"))
    )
    empty = F.array().cast("array<string>")
    cur = reported_weeks(weeks).join(per_week, "week_start", "left")
    prev = per_week.select(F.col("week_start").alias("prev_week"), F.col("entries").alias("prev_entries"))
    return cur.join(prev, "prev_week", "left").select(
        "week_start",
        F.coalesce("entries", empty).alias("this_week"),
        F.coalesce("prev_entries", empty).alias("previous_week"),
    )


def quality_notes(completeness: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Caution notes from the completeness table, in its worst-first order."""
    order = Window.orderBy(F.desc_nulls_last("unusable_pct"), "table_name", "field")
    pct = F.col("unusable_pct")
    coverage = F.format_string("Session-level source is available for %.1f%% of sessions; the rest use the user's first-touch source.", F.lit(100.0) - pct)
    caution = F.format_string("Treat %s breakdowns with caution: %.1f%% of %s rows are unknown or obfuscated.", F.col("field"), pct, F.col("table_name"))
    note = (
        F.when(F.col("field") == "session_level_source", F.when(pct.isNotNull(), coverage))
        .when(pct >= rules.quality_caution_pct, caution)
    )
    return (
        completeness.select("table_name", "field", "unusable_pct", note.alias("note"))
        .withColumn("note_order", F.row_number().over(order))
        .filter(F.col("note").isNotNull())
        .select(F.row_number().over(Window.orderBy("note_order")).alias("note_order"), "table_name", "field", "note")
    )


# Reference SQL (DuckDB) of the weekly KPI operators, used by the tests; reads the ga_events and
# calendar_days views.
def _rate_sql(num: str, den: str, mult: float) -> str:
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / {den} * {mult} END"


KPI_RATES_SQL = f"""
SELECT *, {", ".join(f"{_rate_sql(n, d, m)} AS {name}" for name, (n, d, m) in RATE_DEFS.items())}
FROM ({WEEKLY_DIMENSIONS_SQL})
"""

KPI_RATES_REPORT_SQL = f"""
SELECT week_start, dimension, dimension_value, sessions, revenue, {", ".join(RATE_DEFS)}
FROM ({KPI_RATES_SQL})
"""

COMPLETE_WEEKS_SQL = f"""
SELECT week_start, CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS week_idx,
  lag(week_start) OVER (ORDER BY week_start) AS prev_week
FROM ({WEEKLY_DIMENSIONS_SQL}) WHERE dimension = 'total' AND days_in_data >= 7
"""


def _compare_sql(pairs: str, names: list[str], name_col: str) -> str:
    parts = []
    for n in names:
        rate = "rate" in n or "share" in n
        points = f"CASE WHEN c.{n} IS NOT NULL AND p.{n} IS NOT NULL THEN round(c.{n} - p.{n}, 2) END" if rate else "NULL"
        parts.append(f"""SELECT c.week_start, '{n}' AS {name_col}, round(c.{n}, 2) AS current, round(p.{n}, 2) AS previous,
  CASE WHEN p.{n} <> 0 THEN round((c.{n} - p.{n}) / p.{n} * 100, 1) END AS change_pct, CAST({points} AS DOUBLE) AS change_points
  FROM {pairs}""")
    return "\n UNION ALL ".join(parts)


_TOTAL_PAIRS_SQL = f"""(SELECT * FROM ({KPI_RATES_SQL}) WHERE dimension = 'total') c
  JOIN ({COMPLETE_WEEKS_SQL}) w ON w.week_start = c.week_start AND w.week_idx > 1
  JOIN (SELECT * FROM ({KPI_RATES_SQL}) WHERE dimension = 'total') p ON p.week_start = w.prev_week"""

KPI_COMPARISON_SQL = _compare_sql(_TOTAL_PAIRS_SQL, KPI_FIELDS, "kpi")

FUNNEL_LEAK_SQL = f"""
WITH f AS ({_compare_sql(_TOTAL_PAIRS_SQL, [s for s, _ in FUNNEL_STEPS], "step")}),
o AS (SELECT *, CASE step WHEN 'view_to_cart_rate' THEN 0 WHEN 'cart_to_checkout_rate' THEN 1 ELSE 2 END AS i FROM f),
leak AS (SELECT week_start, arg_min(CASE i WHEN 0 THEN 'Product view -> add to cart' WHEN 1 THEN 'Add to cart -> checkout'
    ELSE 'Checkout -> purchase' END, (change_pct, i)) AS s, min(change_pct) AS c FROM o WHERE change_pct IS NOT NULL GROUP BY 1)
SELECT o.week_start,
  max(change_pct) FILTER (WHERE step = 'view_to_cart_rate') AS view_to_cart_change_pct,
  max(change_pct) FILTER (WHERE step = 'cart_to_checkout_rate') AS cart_to_checkout_change_pct,
  max(change_pct) FILTER (WHERE step = 'checkout_to_purchase_rate') AS checkout_to_purchase_change_pct,
  CASE WHEN any_value(leak.c) < 0 THEN any_value(leak.s) END AS leak_step,
  CASE WHEN any_value(leak.c) < 0 THEN any_value(leak.c) END AS leak_change_pct
FROM o LEFT JOIN leak USING (week_start) GROUP BY o.week_start
"""

TOP_SEGMENTS_SQL = f"""
WITH r AS ({KPI_RATES_SQL}), w AS ({COMPLETE_WEEKS_SQL}),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.week_start, r.dimension ORDER BY
    CASE WHEN r.dimension IN ('channel', 'device') THEN r.revenue ELSE r.sessions END DESC NULLS LAST, r.dimension_value) AS rank
  FROM r WHERE r.dimension IN ('channel', 'device', 'country', 'campaign')
)
SELECT c.week_start, c.dimension, CAST(c.rank AS INTEGER) AS rank, c.dimension_value, round(c.revenue, 2) AS revenue,
  c.sessions, c.transactions, round(c.conversion_rate, 2) AS conversion_rate,
  CASE WHEN p.revenue <> 0 THEN round((c.revenue - p.revenue) / p.revenue * 100, 1) END AS revenue_change_pct,
  CASE WHEN p.sessions <> 0 THEN round((c.sessions - p.sessions) / p.sessions * 100, 1) END AS sessions_change_pct,
  CASE WHEN p.transactions <> 0 THEN round((c.transactions - p.transactions) / p.transactions * 100, 1) END AS transactions_change_pct,
  CASE WHEN p.conversion_rate <> 0 THEN round((c.conversion_rate - p.conversion_rate) / p.conversion_rate * 100, 1) END AS conversion_rate_change_pct
FROM ranked c JOIN w ON w.week_start = c.week_start AND w.week_idx > 1
LEFT JOIN r p ON p.week_start = w.prev_week AND p.dimension = c.dimension AND p.dimension_value = c.dimension_value
WHERE c.rank <= CASE c.dimension WHEN 'channel' THEN 8 WHEN 'device' THEN 5 WHEN 'country' THEN 8 ELSE 6 END
"""

CALENDAR_EVENTS_SQL = f"""
WITH w AS ({COMPLETE_WEEKS_SQL}),
e AS (SELECT day, strftime(day, '%Y-%m-%d') || ': ' || event_name AS entry, event_name FROM calendar_days)
SELECT w.week_start,
  coalesce((SELECT list(entry ORDER BY day, event_name) FROM e WHERE e.day BETWEEN w.week_start AND w.week_start + 6), []) AS this_week,
  coalesce((SELECT list(entry ORDER BY day, event_name) FROM e WHERE e.day BETWEEN w.prev_week AND w.prev_week + 6), []) AS previous_week
FROM w WHERE w.week_idx > 1
"""

QUALITY_NOTES_SQL = f"""
WITH c AS ({FIELD_COMPLETENESS_SQL}),
n AS (
  SELECT table_name, field, unusable_pct,
    CASE WHEN field = 'session_level_source' AND unusable_pct IS NOT NULL
           THEN 'Session-level source is available for ' || printf('%.1f', 100 - unusable_pct) || '% of sessions; the rest use the user''s first-touch source.'
         WHEN field <> 'session_level_source' AND unusable_pct >= 20
           THEN 'Treat ' || field || ' breakdowns with caution: ' || printf('%.1f', unusable_pct) || '% of ' || table_name || ' rows are unknown or obfuscated.'
    END AS note
  FROM c
)
SELECT CAST(row_number() OVER (ORDER BY unusable_pct DESC NULLS LAST, table_name, field) AS INTEGER) AS note_order, table_name, field, note
FROM n WHERE note IS NOT NULL
"""
