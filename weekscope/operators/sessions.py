"""Visits: events rolled up by visitor and ``ga_session_id``.

A visit is identified by its session id parameter, not by an inactivity gap; events without the id are
dropped. All aggregates are algebraic (min, max, sum, count, min over a struct), so Spark aggregates
partially before the shuffle on the visit key and a very active visitor never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.params import session_param_columns
from weekscope.operators.events import EVENT_PARAMS_SQL, event_date

VISIT_KEYS = ["session_key", "user_pseudo_id"]


def visit_events(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Events that carry a session id, with the typed columns the visit aggregates read.

    ``carry`` names extra input columns to keep (an event-time column for streaming, for example).
    """
    return (
        events.select(
            "user_pseudo_id", "event_name", "event_timestamp", *carry,
            event_date().alias("event_date"),
            F.col("traffic_source.source").alias("ft_source"),
            F.col("traffic_source.medium").alias("ft_medium"),
            F.col("traffic_source.name").alias("ft_campaign"),
            F.col("device.category").alias("device"),
            F.col("geo.country").alias("country"),
            F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
            *session_param_columns(),
        )
        .filter(F.col("ga_session_id").isNotNull())
        .withColumn("session_key", F.concat(F.col("user_pseudo_id"), F.lit("-"), F.col("ga_session_id").cast("string")))
    )


def earliest_pair(value: Column, ts: str = "event_timestamp") -> Column:
    """The (time, value) pair of the earliest row where the value is non-null, ties smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(F.col(ts).alias("t"), value.alias("v"))))


def earliest(value: Column, ts: str = "event_timestamp") -> Column:
    """Value of the earliest row where it is non-null; equal times take the smallest value."""
    return earliest_pair(value, ts)["v"]


def _named(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


FLAGS = [("viewed_item", "view_item"), ("added_to_cart", "add_to_cart"), ("began_checkout", "begin_checkout"),
         ("purchased", "purchase")]
PAIRS = ["source", "ft_source", "medium", "ft_medium", "campaign", "ft_campaign", "device", "country", "landing_page"]


def visit_partials() -> list[Column]:
    """Mergeable per-visit aggregates: each can be combined again with min, max or sum.

    Partial rows of one visit (from different batches or event-time windows) merge with
    :func:`merge_visit_partials`; :func:`finish_visits` turns them into the visit columns.
    """
    purchase = _named("purchase")
    pairs = {c: earliest_pair(F.col(c)) for c in PAIRS if c != "landing_page"}
    pairs["landing_page"] = earliest_pair(F.when(_named("page_view"), F.col("page_location")))
    return [
        F.min("event_date").alias("p_date"),
        F.min("event_timestamp").alias("p_start"),
        F.min("ga_session_number").alias("p_number"),
        *[agg.alias(f"p_{c}") for c, agg in pairs.items()],
        F.count(F.lit(1)).alias("p_events"),
        F.count_if(_named("page_view")).alias("p_pageviews"),
        *[F.bool_or(_named(e)).alias(f"p_{flag}") for flag, e in FLAGS],
        F.count_if(purchase).alias("p_transactions"),
        F.sum(F.when(purchase, F.coalesce(F.col("purchase_revenue"), F.lit(0.0))).otherwise(F.lit(0.0)).cast(MONEY_SUM_TYPE)).alias("p_revenue"),
        F.max(F.when(F.col("session_engaged") == "1", F.lit(1)).otherwise(F.lit(0))).alias("p_engaged"),
        F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))).alias("p_msec"),
    ]


def merge_visit_partials(partials: DataFrame, keys: list[str] = VISIT_KEYS) -> DataFrame:
    """Combines several partial rows of the same visit into one."""
    return partials.groupBy(*keys).agg(
        F.min("p_date").alias("p_date"), F.min("p_start").alias("p_start"), F.min("p_number").alias("p_number"),
        *[F.min(f"p_{c}").alias(f"p_{c}") for c in PAIRS],
        F.sum("p_events").alias("p_events"), F.sum("p_pageviews").alias("p_pageviews"),
        *[F.bool_or(f"p_{flag}").alias(f"p_{flag}") for flag, _ in FLAGS],
        F.sum("p_transactions").alias("p_transactions"), F.sum("p_revenue").alias("p_revenue"),
        F.max("p_engaged").alias("p_engaged"), F.sum("p_msec").alias("p_msec"),
    )


def finish_visits(partials: DataFrame) -> DataFrame:
    """The visit columns from (merged) partial aggregates."""
    def attributed(c: str) -> Column:
        return F.coalesce(F.col(f"p_{c}")["v"], F.col(f"p_ft_{c}")["v"]).alias(c)

    return partials.select(
        *VISIT_KEYS,
        F.col("p_date").alias("session_date"),
        F.timestamp_micros("p_start").alias("session_start_ts"),
        F.col("p_number").alias("session_number"),
        attributed("source"), attributed("medium"), attributed("campaign"),
        F.when(F.col("p_source").isNotNull(), F.lit("session")).otherwise(F.lit("first_touch")).alias("source_scope"),
        F.col("p_device")["v"].alias("device"),
        F.col("p_country")["v"].alias("country"),
        F.col("p_landing_page")["v"].alias("landing_page"),
        F.col("p_events").cast("long").alias("events"),
        F.col("p_pageviews").cast("long").alias("pageviews"),
        *[F.col(f"p_{flag}").alias(flag) for flag, _ in FLAGS],
        F.col("p_transactions").cast("long").alias("transactions"),
        F.col("p_revenue").cast("double").alias("revenue"),
        F.col("p_engaged").cast("int").alias("engaged"),
        (F.col("p_msec") / 1000.0).alias("engagement_seconds"),
    )


SESSION_COLUMNS = [
    "session_key", "user_pseudo_id", "session_date", "session_start_ts", "session_number", "source", "medium",
    "campaign", "source_scope", "device", "country", "landing_page", "events", "pageviews", "viewed_item",
    "added_to_cart", "began_checkout", "purchased", "transactions", "revenue", "engaged", "engagement_seconds",
]


def sessions(events: DataFrame) -> DataFrame:
    """One row per visit: date, start, number, attribution, device, country, landing page and funnel."""
    return finish_visits(visit_events(events).groupBy(*VISIT_KEYS).agg(*visit_partials()))


def session_attribution(events: DataFrame) -> DataFrame:
    """Per visit: earliest session-level source, medium and campaign, each on its own, else first touch."""
    return sessions(events).select(*VISIT_KEYS, "source", "medium", "campaign", "source_scope")


def landing_pages(events: DataFrame) -> DataFrame:
    """Per visit: page location of the earliest page view that has one."""
    return sessions(events).select(*VISIT_KEYS, "landing_page")


def session_funnel(events: DataFrame) -> DataFrame:
    """Per visit: unordered funnel flags, purchases, revenue, engagement flag and engaged seconds."""
    return sessions(events).select(*VISIT_KEYS, "viewed_item", "added_to_cart", "began_checkout", "purchased",
                                   "transactions", "revenue", "engaged", "engagement_seconds")


def _earliest_sql(value: str, ts: str = "event_timestamp") -> str:
    return f"struct_extract(min({{'t': {ts}, 'v': {value}}}) FILTER (WHERE {value} IS NOT NULL), 'v')"


# Reference SQL (DuckDB) of the visit table, used by the tests; reads the ga_events view.
SESSIONS_SQL = f"""
SELECT user_pseudo_id || '-' || CAST(p_ga_session_id AS VARCHAR) AS session_key, user_pseudo_id,
  min(p_event_date) AS session_date,
  make_timestamp(min(event_timestamp)) AS session_start_ts,
  min(p_ga_session_number) AS session_number,
  coalesce({_earliest_sql('p_source')}, {_earliest_sql('traffic_source.source')}) AS source,
  coalesce({_earliest_sql('p_medium')}, {_earliest_sql('traffic_source.medium')}) AS medium,
  coalesce({_earliest_sql('p_campaign')}, {_earliest_sql('traffic_source.name')}) AS campaign,
  CASE WHEN count(p_source) > 0 THEN 'session' ELSE 'first_touch' END AS source_scope,
  {_earliest_sql('device.category')} AS device,
  {_earliest_sql('geo.country')} AS country,
  {_earliest_sql("CASE WHEN event_name = 'page_view' THEN p_page_location END")} AS landing_page,
  count(*) AS events,
  count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
  bool_or(event_name = 'view_item') AS viewed_item,
  bool_or(event_name = 'add_to_cart') AS added_to_cart,
  bool_or(event_name = 'begin_checkout') AS began_checkout,
  bool_or(event_name = 'purchase') AS purchased,
  count(*) FILTER (WHERE event_name = 'purchase') AS transactions,
  CAST(sum(CASE WHEN event_name = 'purchase' THEN CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(38, 9)) ELSE 0 END) AS DOUBLE) AS revenue,
  max(CASE WHEN p_session_engaged = '1' THEN 1 ELSE 0 END) AS engaged,
  sum(coalesce(p_engagement_time_msec, 0)) / 1000.0 AS engagement_seconds
FROM ({EVENT_PARAMS_SQL})
WHERE p_ga_session_id IS NOT NULL
GROUP BY 1, 2
"""

SESSION_ATTRIBUTION_SQL = f"SELECT session_key, user_pseudo_id, source, medium, campaign, source_scope FROM ({SESSIONS_SQL})"
LANDING_PAGES_SQL = f"SELECT session_key, user_pseudo_id, landing_page FROM ({SESSIONS_SQL})"
SESSION_FUNNEL_SQL = f"""SELECT session_key, user_pseudo_id, viewed_item, added_to_cart, began_checkout, purchased,
  transactions, revenue, engaged, engagement_seconds FROM ({SESSIONS_SQL})"""
