"""Visits as stretches of time: by inactivity alone, and where two visits of one visitor overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.params import param
from weekscope.operators.events import EVENT_PARAMS_SQL
from weekscope.operators.sessions import VISIT_KEYS, visit_events

SECOND = 1_000_000
HOUR = 3_600 * SECOND


def inactivity_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per stretch of a visitor's events with less than the gap between one event and the next.

    Events without a session id count too, so every order belongs to a visit. Time is cut into slots as long as the gap;
    events of one slot always lie in one visit. So only a row for each slot, not each event, is put in order, and even a
    visitor with a large share of all events has no more of them than the export has half-hours.
    """
    gap = gap_minutes * 60 * SECOND
    purchase, revenue = F.col("event_name") == "purchase", F.coalesce("ecommerce.purchase_revenue", F.lit(0.0)).cast(MONEY_SUM_TYPE)
    rows = events.select(
        "user_pseudo_id", F.col("event_timestamp").alias("ts"), F.floor(F.col("event_timestamp") / gap).alias("slot"),
        param("ga_session_id", "int_value").alias("session_id"), purchase.cast("int").alias("orders"), F.when(purchase, revenue).otherwise(F.lit(0)).alias("revenue"))
    parts = rows.groupBy("user_pseudo_id", "slot", "session_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    slots = parts.groupBy("user_pseudo_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_pseudo_id").orderBy("slot")
    begins = F.when(F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True)), F.col("first"))
    slots = slots.withColumn("begins", begins).select(
        F.col("user_pseudo_id").alias("_visitor"), F.col("slot").alias("_slot"), F.last("begins", ignorenulls=True).over(order).alias("visit"))
    placed = parts.join(slots, F.col("user_pseudo_id").eqNullSafe(F.col("_visitor")) & (F.col("slot") == F.col("_slot")))

    without_id = F.col("session_id").isNull()
    by_id = placed.groupBy("user_pseudo_id", "visit", "session_id").agg(
        F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("events", "orders", "revenue")))
    money = lambda total: F.coalesce(F.round(total, 2), F.lit(0)).cast("double")
    return by_id.groupBy("user_pseudo_id", "visit").agg(
        F.max("last").alias("last"), F.sum("events").cast("long").alias("events"), F.count("session_id").alias("session_ids"),
        F.sum("orders").cast("long").alias("orders"), money(F.sum("revenue")).alias("revenue"),
        F.coalesce(F.sum(F.when(without_id, F.col("orders"))), F.lit(0)).cast("long").alias("orders_without_id"),
        money(F.sum(F.when(without_id, F.col("revenue")))).alias("revenue_without_id"),
    ).select("user_pseudo_id", F.timestamp_micros("visit").alias("visit_start_ts"), F.timestamp_micros("last").alias("visit_end_ts"),
             "events", "session_ids", "orders", "revenue", "orders_without_id", "revenue_without_id")


def overlapping_visits(events: DataFrame) -> DataFrame:
    """Pairs of visits of one visitor that share an instant, with when the overlap begins and how long it lasts.

    The later visit is looked up in the hour in which it begins, among the visits that run in that hour. So each pair
    meets once, and a visitor's visits are spread over as many tasks as they have hours.
    """
    visits = visit_events(events).where("user_pseudo_id is not null").groupBy(*VISIT_KEYS).agg(F.min("event_timestamp").alias("begin"), F.max("event_timestamp").alias("end"))
    hour = lambda time: F.floor(F.col(time) / HOUR)
    first = visits.select("user_pseudo_id", F.col("session_key").alias("first_session_key"), F.col("begin").alias("first_begin"), F.col("end").alias("first_end"),
                          F.explode(F.sequence(hour("begin"), hour("end"))).alias("hour"))
    second = visits.select("user_pseudo_id", F.col("session_key").alias("second_session_key"), "begin", "end", hour("begin").alias("hour"))
    later = F.struct("first_begin", "first_session_key") < F.struct("begin", "second_session_key")
    pairs = first.join(second, ["user_pseudo_id", "hour"]).where(later & (F.col("first_end") >= F.col("begin")))
    return pairs.select("user_pseudo_id", "first_session_key", "second_session_key", F.timestamp_micros("begin").alias("overlap_start_ts"),
                        ((F.least("first_end", "end") - F.col("begin")) / SECOND).alias("overlap_seconds"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
INACTIVITY_VISITS_SQL = f"""
WITH e AS (
  SELECT user_pseudo_id, event_timestamp AS ts, p_ga_session_id AS id, event_name = 'purchase' AS bought,
    CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(38, 9)) AS revenue,
    CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) < 1800000000 THEN 0 ELSE 1 END AS begins
  FROM ({EVENT_PARAMS_SQL})
),
n AS (SELECT *, sum(begins) OVER (PARTITION BY user_pseudo_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_pseudo_id, make_timestamp(min(ts)) AS visit_start_ts, make_timestamp(max(ts)) AS visit_end_ts, count(*) AS events,
  count(DISTINCT id) AS session_ids, count(*) FILTER (WHERE bought) AS orders, CAST(round(coalesce(sum(revenue) FILTER (WHERE bought), 0), 2) AS DOUBLE) AS revenue,
  count(*) FILTER (WHERE bought AND id IS NULL) AS orders_without_id,
  CAST(round(coalesce(sum(revenue) FILTER (WHERE bought AND id IS NULL), 0), 2) AS DOUBLE) AS revenue_without_id
FROM n GROUP BY user_pseudo_id, visit
"""

OVERLAPPING_VISITS_SQL = f"""
WITH v AS (
  SELECT user_pseudo_id, user_pseudo_id || '-' || CAST(p_ga_session_id AS VARCHAR) AS key, min(event_timestamp) AS a, max(event_timestamp) AS b
  FROM ({EVENT_PARAMS_SQL}) WHERE p_ga_session_id IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT x.user_pseudo_id, x.key AS first_session_key, y.key AS second_session_key, make_timestamp(y.a) AS overlap_start_ts,
  (least(x.b, y.b) - y.a) / 1000000.0 AS overlap_seconds
FROM v x JOIN v y ON x.user_pseudo_id = y.user_pseudo_id AND (x.a < y.a OR x.a = y.a AND x.key < y.key) AND x.b >= y.a
"""
