"""Marts built from visits and item lines: users, daily and weekly measures, products, completeness.

Distinct visitor counts are exact. Instead of letting Spark expand every distinct aggregate, each mart
first aggregates to one row per visitor and key, then counts those rows; both steps aggregate
partially before their shuffle, so a group as large as the whole shop (the ``total`` row) or a single
very active visitor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.placeholders import unusable_completeness
from weekscope.operators.events import event_date
from weekscope.operators.sessions import SESSIONS_SQL, earliest

DAILY_KEYS = ["session_date", "source", "medium", "campaign", "device", "country"]
WEEKLY_KEYS = ["week_start", "dimension", "dimension_value"]
FUNNEL_COUNTS = [
    ("viewed_item", "sessions_with_product_view"),
    ("added_to_cart", "sessions_with_add_to_cart"),
    ("began_checkout", "sessions_with_checkout"),
    ("purchased", "converting_sessions"),
]
MEASURE_COLUMNS = [
    "users", "new_users", "sessions", "engaged_sessions", "sessions_with_product_view",
    "sessions_with_add_to_cart", "sessions_with_checkout", "converting_sessions", "transactions", "revenue",
]


def _per_visitor_aggs(extra: list[Column] | None = None) -> list[Column]:
    """Stage one: sums over one visitor's sessions within a group."""
    aggs = [
        F.count(F.lit(1)).alias("n_sessions"),
        F.max(F.when(F.col("session_number") == 1, F.lit(1)).otherwise(F.lit(0))).alias("is_new"),
        F.sum("engaged").alias("n_engaged"),
        *[F.count_if(F.col(flag)).alias(f"n_{flag}") for flag, _ in FUNNEL_COUNTS],
        F.sum("transactions").alias("n_transactions"),
        F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue_dec"),
    ]
    return aggs + (extra or [])


def _measure_aggs() -> list[Column]:
    """Stage two: the ten base measures from per-visitor rows. Visits without a visitor id count, but not as a user."""
    return [
        F.count("user_pseudo_id").alias("users"),
        F.count_if(F.col("user_pseudo_id").isNotNull() & (F.col("is_new") == 1)).alias("new_users"),
        F.sum("n_sessions").cast("long").alias("sessions"),
        F.sum("n_engaged").cast("long").alias("engaged_sessions"),
        *[F.sum(f"n_{flag}").cast("long").alias(name) for flag, name in FUNNEL_COUNTS],
        F.sum("n_transactions").cast("long").alias("transactions"),
        F.round(F.sum("revenue_dec"), 2).cast("double").alias("revenue"),
    ]


def daily_metrics(sessions: DataFrame) -> DataFrame:
    """The ten base measures per session date, source, medium, campaign, device and country."""
    per_visitor = sessions.groupBy(*DAILY_KEYS, "user_pseudo_id").agg(*_per_visitor_aggs())
    return (
        per_visitor.groupBy(*DAILY_KEYS).agg(*_measure_aggs())
        .withColumnRenamed("session_date", "date")
        .select("date", *DAILY_KEYS[1:], *MEASURE_COLUMNS)
    )


def dimension_members(sessions: DataFrame) -> Column:
    """The five (dimension, value) memberships of a visit: total, channel, device, country, campaign."""
    def member(dim: str, value: Column) -> Column:
        return F.struct(F.lit(dim).alias("dimension"), value.alias("dimension_value"))

    not_set = F.lit("(not set)")
    channel = F.concat(F.coalesce(F.col("source"), F.lit("(none)")), F.lit(" / "), F.coalesce(F.col("medium"), F.lit("(none)")))
    return F.array(
        member("total", F.lit("All traffic")),
        member("channel", channel),
        member("device", F.coalesce(F.col("device"), not_set)),
        member("country", F.coalesce(F.col("country"), not_set)),
        member("campaign", F.coalesce(F.col("campaign"), not_set)),
    )


def weekly_dimensions(sessions: DataFrame) -> DataFrame:
    """Base measures per Monday week for the whole shop and each channel, device, country and campaign.

    Each visit counts once per dimension. Days with data are tracked as a seven-bit mask, so the
    distinct day count is an algebraic aggregate too.
    """
    week = F.trunc(F.col("session_date"), "week")
    members = (
        sessions.select(
            week.alias("week_start"),
            F.expr("shiftleft(1, datediff(session_date, trunc(session_date, 'week')))").alias("day_bit"),
            "user_pseudo_id", "session_number", "engaged", "viewed_item", "added_to_cart", "began_checkout",
            "purchased", "transactions", "revenue",
            F.inline(dimension_members(sessions)),
        )
    )
    per_visitor = members.groupBy(*WEEKLY_KEYS, "user_pseudo_id").agg(
        *_per_visitor_aggs([F.bit_or("day_bit").alias("days_mask")])
    )
    return (
        per_visitor.groupBy(*WEEKLY_KEYS)
        .agg(F.bit_count(F.bit_or("days_mask")).cast("long").alias("days_in_data"), *_measure_aggs())
        .select(*WEEKLY_KEYS, "days_in_data", *MEASURE_COLUMNS)
    )


def dim_users(sessions: DataFrame) -> DataFrame:
    """One row per visitor with lifetime totals, first attribution and purchase dates."""
    def first_by_start(c: str) -> Column:
        return earliest(F.col(c), ts="session_start_ts").alias(c if c == "country" else f"first_{c}")

    bought = F.col("transactions") > 0
    return sessions.groupBy("user_pseudo_id").agg(
        F.min("session_date").alias("first_seen"),
        F.max("session_date").alias("last_seen"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("transactions").cast("long").alias("purchases"),
        F.round(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)), 2).cast("double").alias("revenue"),
        F.min(F.when(bought, F.col("session_date"))).alias("first_purchase_date"),
        F.max(F.when(bought, F.col("session_date"))).alias("last_purchase_date"),
        first_by_start("source"),
        first_by_start("medium"),
        first_by_start("device"),
        first_by_start("country"),
        (F.min("session_number") == 1).alias("new_in_window"),
    )


PRODUCT_EVENTS = ["view_item", "add_to_cart", "purchase"]
PRODUCT_KEYS = ["item_id", "item_name", "item_category"]
PRODUCT_MEASURES = ["views", "adds_to_cart", "purchase_lines", "units", "item_revenue"]


def product_lines(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Item lines of view, cart and purchase events; events without items contribute nothing."""
    return (
        events.filter(F.col("event_name").isin(PRODUCT_EVENTS))
        .select(event_date().alias("date"), "event_name", *carry, F.inline("items"))
    )


def product_partials() -> list[Column]:
    """Additive per-product-day aggregates; revenue stays an exact decimal until the end."""
    purchase = F.col("event_name") == "purchase"
    line_revenue = F.coalesce(F.col("item_revenue"), F.col("price") * F.col("quantity"), F.lit(0.0))
    return [
        F.count_if(F.col("event_name") == "view_item").alias("views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("adds_to_cart"),
        F.count_if(purchase).alias("purchase_lines"),
        F.sum(F.when(purchase, F.coalesce(F.col("quantity"), F.lit(0))).otherwise(F.lit(0))).cast("long").alias("units"),
        F.sum(F.when(purchase, line_revenue).otherwise(F.lit(0.0)).cast(MONEY_SUM_TYPE)).alias("revenue_dec"),
    ]


def finish_products(partials: DataFrame) -> DataFrame:
    return partials.select(
        "date", *PRODUCT_KEYS, "views", "adds_to_cart", "purchase_lines", "units",
        F.round("revenue_dec", 2).cast("double").alias("item_revenue"))


def product_daily(events: DataFrame) -> DataFrame:
    """Product funnel per day and product: views, cart adds, purchase lines, units and item revenue."""
    return finish_products(product_lines(events).groupBy("date", *PRODUCT_KEYS).agg(*product_partials()))


def weekly_products(product_daily_df: DataFrame) -> DataFrame:
    """Product measures per Monday week, name and category; products sharing both merge."""
    return product_daily_df.groupBy(
        F.trunc("date", "week").alias("week_start"), "item_name", "item_category"
    ).agg(
        *[F.sum(c).cast("long").alias(c) for c in PRODUCT_MEASURES[:4]],
        F.round(F.sum(F.col("item_revenue").cast(MONEY_SUM_TYPE)), 2).cast("double").alias("item_revenue"),
    )


SESSION_QUALITY_FIELDS = ["source", "medium", "campaign", "country", "device", "landing_page"]
PRODUCT_QUALITY_FIELDS = ["item_name", "item_category"]


def _completeness(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(bad).alias(name) for name, bad in checks.items()],
    )
    stacked = counts.unpivot("rows_checked", list(checks), "field", "unusable_rows")
    return stacked.select(F.lit(table).alias("table_name"), "field", "rows_checked",
                          F.col("unusable_rows").cast("long").alias("unusable_rows"))


def field_completeness(sessions: DataFrame, product_daily_df: DataFrame) -> DataFrame:
    """Share of unusable values for seven session fields and two product fields, worst first."""
    session_checks = {f: unusable_completeness(F.col(f)) for f in SESSION_QUALITY_FIELDS}
    session_checks["session_level_source"] = F.coalesce(F.col("source_scope") != "session", F.lit(True))
    product_checks = {f: unusable_completeness(F.col(f)) for f in PRODUCT_QUALITY_FIELDS}
    both = _completeness(sessions, "sessions", session_checks).unionByName(
        _completeness(product_daily_df, "products", product_checks))
    pct = F.round(F.try_divide(F.col("unusable_rows") * 100.0, F.col("rows_checked").cast("double")), 1)
    return both.withColumn("unusable_pct", pct).orderBy(F.desc_nulls_last("unusable_pct"), "table_name", "field")


def approx_weekly_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Weekly dimension rows with HyperLogLog estimates of visitors and new visitors.

    Cheaper than the exact mart when only visitor counts are needed: one aggregation, no per-visitor
    stage. ``rsd`` is the relative standard deviation of the estimates; sessions stay exact.
    """
    week = F.trunc(F.col("session_date"), "week")
    members = sessions.select(week.alias("week_start"), "user_pseudo_id", "session_number",
                              F.inline(dimension_members(sessions)))
    return members.groupBy(*WEEKLY_KEYS).agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users"),
        F.approx_count_distinct(F.when(F.col("session_number") == 1, F.col("user_pseudo_id")), rsd).alias("new_users"),
        F.count(F.lit(1)).alias("sessions"),
    )


# Reference SQL (DuckDB) of the marts, used by the tests; reads the ga_events view.
DIM_USERS_SQL = f"""
SELECT user_pseudo_id, min(session_date) AS first_seen, max(session_date) AS last_seen, count(*) AS sessions,
  sum(transactions) AS purchases, round(CAST(sum(CAST(revenue AS DECIMAL(38, 9))) AS DOUBLE), 2) AS revenue,
  min(session_date) FILTER (WHERE transactions > 0) AS first_purchase_date,
  max(session_date) FILTER (WHERE transactions > 0) AS last_purchase_date,
  struct_extract(min({{'t': session_start_ts, 'v': source}}) FILTER (WHERE source IS NOT NULL), 'v') AS first_source,
  struct_extract(min({{'t': session_start_ts, 'v': medium}}) FILTER (WHERE medium IS NOT NULL), 'v') AS first_medium,
  struct_extract(min({{'t': session_start_ts, 'v': device}}) FILTER (WHERE device IS NOT NULL), 'v') AS first_device,
  struct_extract(min({{'t': session_start_ts, 'v': country}}) FILTER (WHERE country IS NOT NULL), 'v') AS country,
  min(session_number) = 1 AS new_in_window
FROM ({SESSIONS_SQL})
GROUP BY user_pseudo_id
"""

_MEASURES_SQL = """
  count(DISTINCT user_pseudo_id) AS users,
  count(DISTINCT CASE WHEN session_number = 1 THEN user_pseudo_id END) AS new_users,
  count(*) AS sessions, sum(engaged) AS engaged_sessions,
  count(*) FILTER (WHERE viewed_item) AS sessions_with_product_view,
  count(*) FILTER (WHERE added_to_cart) AS sessions_with_add_to_cart,
  count(*) FILTER (WHERE began_checkout) AS sessions_with_checkout,
  count(*) FILTER (WHERE purchased) AS converting_sessions,
  sum(transactions) AS transactions,
  round(CAST(sum(CAST(revenue AS DECIMAL(38, 9))) AS DOUBLE), 2) AS revenue
"""

DAILY_METRICS_SQL = f"""
SELECT session_date AS date, source, medium, campaign, device, country, {_MEASURES_SQL}
FROM ({SESSIONS_SQL})
GROUP BY ALL
"""

WEEKLY_DIMENSIONS_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
members AS (
  SELECT date_trunc('week', session_date)::DATE AS week_start, 'total' AS dimension, 'All traffic' AS dimension_value, * FROM s
  UNION ALL SELECT date_trunc('week', session_date)::DATE, 'channel', coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)'), * FROM s
  UNION ALL SELECT date_trunc('week', session_date)::DATE, 'device', coalesce(device, '(not set)'), * FROM s
  UNION ALL SELECT date_trunc('week', session_date)::DATE, 'country', coalesce(country, '(not set)'), * FROM s
  UNION ALL SELECT date_trunc('week', session_date)::DATE, 'campaign', coalesce(campaign, '(not set)'), * FROM s
)
SELECT week_start, dimension, dimension_value, count(DISTINCT session_date) AS days_in_data, {_MEASURES_SQL}
FROM members
GROUP BY week_start, dimension, dimension_value
"""

PRODUCT_DAILY_SQL = """
WITH lines AS (
  SELECT try_strptime(event_date, '%Y%m%d')::DATE AS date, event_name, unnest(items) AS it
  FROM ga_events WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
)
SELECT date, it.item_id AS item_id, it.item_name AS item_name, it.item_category AS item_category,
  count(*) FILTER (WHERE event_name = 'view_item') AS views,
  count(*) FILTER (WHERE event_name = 'add_to_cart') AS adds_to_cart,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchase_lines,
  coalesce(sum(coalesce(it.quantity, 0)) FILTER (WHERE event_name = 'purchase'), 0) AS units,
  round(CAST(coalesce(sum(CAST(coalesce(it.item_revenue, it.price * it.quantity, 0) AS DECIMAL(38, 9)))
    FILTER (WHERE event_name = 'purchase'), 0) AS DOUBLE), 2) AS item_revenue
FROM lines
GROUP BY ALL
"""

WEEKLY_PRODUCTS_SQL = f"""
SELECT date_trunc('week', date)::DATE AS week_start, item_name, item_category, sum(views) AS views,
  sum(adds_to_cart) AS adds_to_cart, sum(purchase_lines) AS purchase_lines, sum(units) AS units,
  round(CAST(sum(CAST(item_revenue AS DECIMAL(38, 9))) AS DOUBLE), 2) AS item_revenue
FROM ({PRODUCT_DAILY_SQL})
GROUP BY ALL
"""


def _unusable_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') IN ('', '<Other>', '(not set)', '(data deleted)'))"


FIELD_COMPLETENESS_SQL = f"""
WITH s AS ({SESSIONS_SQL}), p AS ({PRODUCT_DAILY_SQL}),
counts AS (
""" + "\n  UNION ALL ".join(
    [f"SELECT 'sessions' AS table_name, '{f}' AS field, count(*) AS rows_checked, count(*) FILTER (WHERE {_unusable_sql(f)}) AS unusable_rows FROM s"
     for f in ["source", "medium", "campaign", "country", "device", "landing_page"]]
    + ["SELECT 'sessions', 'session_level_source', count(*), count(*) FILTER (WHERE source_scope IS DISTINCT FROM 'session') FROM s"]
    + [f"SELECT 'products', '{f}', count(*), count(*) FILTER (WHERE {_unusable_sql(f)}) FROM p" for f in ["item_name", "item_category"]]
) + """
)
SELECT table_name, field, rows_checked, unusable_rows,
  CASE WHEN rows_checked > 0 THEN round(100.0 * unusable_rows / rows_checked, 1) END AS unusable_pct
FROM counts
"""
