"""Carts that visitors left without an order, from aggregates that merge however late their rows arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.functions.params import param
from weekscope.operators.events import EVENT_PARAMS_SQL, session_key

HOUR = 3_600_000_000
# Orders are kept as the first and last of a visitor in each period, so many orders make no long list.
PERIOD_HOURS = 6
KEYS = ["user_pseudo_id", "session_key", "period"]


def _period(micros: Column) -> Column:
    length = F.lit(PERIOD_HOURS * HOUR)
    return ((micros - F.pmod(micros, length)) / length).cast("long")


def cart_partials(events: DataFrame) -> DataFrame:
    """One row per visit with cart additions, one per visitor and period with orders, and one for all other events."""
    rows = events.select("event_name", "event_timestamp", "user_pseudo_id", F.col("items")["item_id"].alias("added"), session_key("user_pseudo_id", param("ga_session_id", "int_value")).alias("visit"))
    adds, buys = (F.col("event_name") == "add_to_cart") & F.col("visit").isNotNull(), F.col("event_name") == "purchase"
    keyed = rows.select(
        F.when(adds | buys, F.col("user_pseudo_id")).alias("user_pseudo_id"), F.when(adds, F.col("visit")).alias("session_key"),
        F.when(buys, _period(F.col("event_timestamp"))).alias("period"), F.col("event_timestamp").alias("first_ts"), F.col("event_timestamp").alias("last_ts"),
        F.when(adds, F.col("added")).alias("item_ids"))
    return merge_cart_partials(keyed)


def merge_cart_partials(parts: DataFrame) -> DataFrame:
    """Rows that repeat, and parts merged before, change nothing."""
    items = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    return parts.groupBy(*KEYS).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), items.alias("item_ids"))


def abandoned_carts(parts: DataFrame, wait_hours: int = 24) -> DataFrame:
    """Carts whose visitor ordered nothing from the first addition until ``wait_hours`` after the last one.

    A cart is listed once the events reach that end. Visits without a visitor id are left out.
    """
    if wait_hours < PERIOD_HOURS:
        raise ValueError(f"Carts wait for at least {PERIOD_HOURS} hours, not {wait_hours}")
    reached = parts.agg(F.max("last_ts").alias("reached"))  # one row
    carts = parts.where("session_key is not null").drop("period").withColumn("until", F.col("last_ts") + wait_hours * HOUR)
    due = carts.join(F.broadcast(reached), F.col("until") <= F.col("reached"))
    orders = parts.where("period is not null").select("user_pseudo_id", "period", F.col("first_ts").alias("first_order"), F.col("last_ts").alias("last_order"))
    # A wait is longer than a period, so a cart's time holds the end of its first period and the start of its last.
    periods = due.select("user_pseudo_id", "session_key", "first_ts", "until", F.explode(F.sequence(_period(F.col("first_ts")), _period(F.col("until")))).alias("period"))
    ordered = periods.join(orders, ["user_pseudo_id", "period"]).where("last_order >= first_ts and first_order <= until")
    return due.join(ordered, ["user_pseudo_id", "session_key"], "left_anti").select(
        "session_key", "user_pseudo_id", F.timestamp_micros("first_ts").alias("first_added_ts"), F.timestamp_micros("last_ts").alias("last_added_ts"),
        F.sort_array(F.array_compact("item_ids")).alias("item_ids"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
ABANDONED_CARTS_SQL = f"""
WITH carts AS (
  SELECT user_pseudo_id || '-' || CAST(p_ga_session_id AS VARCHAR) AS session_key, user_pseudo_id, min(event_timestamp) AS a, max(event_timestamp) AS b,
    list_sort(list_distinct(flatten(list(coalesce(list_transform(items, lambda i: i.item_id), []))))) AS item_ids
  FROM ({EVENT_PARAMS_SQL}) WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND p_ga_session_id IS NOT NULL GROUP BY 1, 2
)
SELECT session_key, user_pseudo_id, make_timestamp(a) AS first_added_ts, make_timestamp(b) AS last_added_ts, item_ids FROM carts
WHERE b + 24 * {HOUR} <= (SELECT max(event_timestamp) FROM ga_events) AND NOT EXISTS (
  SELECT 1 FROM ga_events p WHERE p.event_name = 'purchase' AND p.user_pseudo_id = carts.user_pseudo_id AND p.event_timestamp BETWEEN a AND b + 24 * {HOUR})
"""
