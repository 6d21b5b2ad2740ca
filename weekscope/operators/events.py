"""Event-level projections: parameter extraction, flattening and the order fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.functions.params import param, session_param_columns


def event_date(col: str = "event_date"):
    """The export's ``yyyyMMdd`` local date as a date (invalid text gives NULL)."""
    return F.try_to_date(F.col(col), "yyyyMMdd")


def extract_params(events: DataFrame) -> DataFrame:
    """One row per event with the typed session, traffic, page and engagement parameters."""
    return events.select(
        "event_timestamp", "event_name", "user_pseudo_id",
        *session_param_columns(),
    ).select(
        "event_timestamp", "event_name", "user_pseudo_id", "ga_session_id", "ga_session_number",
        "source", "medium", "campaign", "page_location", "engagement_time_msec", "session_engaged",
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """One row per event with its date parsed and the nested first-touch, device, geo and revenue lifted."""
    return events.select(
        event_date().alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "event_name",
        "user_pseudo_id",
        F.col("traffic_source.source").alias("ft_source"),
        F.col("traffic_source.medium").alias("ft_medium"),
        F.col("traffic_source.name").alias("ft_campaign"),
        F.col("device.category").alias("device"),
        F.col("geo.country").alias("country"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
    )


def session_key(user: str = "user_pseudo_id", session_id: str | Column = "ga_session_id"):
    """``user-session`` key; NULL when either part is NULL."""
    return F.concat(F.col(user), F.lit("-"), (F.col(session_id) if isinstance(session_id, str) else session_id).cast("string"))


def fct_transactions(events: DataFrame) -> DataFrame:
    """One row per purchase event, repeats included: the order fact table."""
    purchases = events.filter(F.col("event_name") == "purchase")
    return purchases.select(
        event_date().alias("transaction_date"),
        F.timestamp_micros("event_timestamp").alias("transaction_ts"),
        "user_pseudo_id",
        F.concat(F.col("user_pseudo_id"), F.lit("-"), param("ga_session_id", "int_value").cast("string")).alias("session_key"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0)).alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("items"),
        F.col("device.category").alias("device"),
        F.col("geo.country").alias("country"),
    )


# Reference SQL (DuckDB, over a view named ga_events) used by the tests to check these operators.
EVENT_PARAMS_SQL = """
SELECT *,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS p_ga_session_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS p_ga_session_number,
  list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS p_source,
  list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS p_medium,
  list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS p_campaign,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS p_page_location,
  list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS p_engagement_time_msec,
  coalesce(list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value,
           CAST(list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value AS VARCHAR)) AS p_session_engaged,
  try_strptime(event_date, '%Y%m%d')::DATE AS p_event_date
FROM ga_events
"""

EXTRACT_PARAMS_SQL = f"""
SELECT event_timestamp, event_name, user_pseudo_id, p_ga_session_id AS ga_session_id,
  p_ga_session_number AS ga_session_number, p_source AS source, p_medium AS medium, p_campaign AS campaign,
  p_page_location AS page_location, p_engagement_time_msec AS engagement_time_msec, p_session_engaged AS session_engaged
FROM ({EVENT_PARAMS_SQL})
"""

FLATTEN_EVENTS_SQL = """
SELECT try_strptime(event_date, '%Y%m%d')::DATE AS event_date, make_timestamp(event_timestamp) AS event_ts,
  event_name, user_pseudo_id, traffic_source.source AS ft_source, traffic_source.medium AS ft_medium,
  traffic_source.name AS ft_campaign, device.category AS device, geo.country AS country,
  ecommerce.purchase_revenue AS purchase_revenue
FROM ga_events
"""

FCT_TRANSACTIONS_SQL = f"""
SELECT p_event_date AS transaction_date, make_timestamp(event_timestamp) AS transaction_ts, user_pseudo_id,
  user_pseudo_id || '-' || CAST(p_ga_session_id AS VARCHAR) AS session_key,
  ecommerce.transaction_id AS transaction_id, coalesce(ecommerce.purchase_revenue, 0.0) AS revenue,
  ecommerce.total_item_quantity AS items, device.category AS device, geo.country AS country
FROM ({EVENT_PARAMS_SQL})
WHERE event_name = 'purchase'
"""
