"""Order revenue credited to marketing channels by first touch, last visit and evenly over all visits.

An order is never paired with each of its visits. Visits are counted per visitor, channel and day, days are summed up
in order, and only an order's own day is looked at visit by visit; so a visitor with very many visits is split over
channels and days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.operators.events import event_date
from weekscope.operators.sessions import SESSIONS_SQL

UNATTRIBUTED = "(unattributed)"
ORDER = ["user_pseudo_id", "ts", "week_start"]


def channel(source: Column, medium: Column) -> Column:
    return F.concat(F.coalesce(source, F.lit("(none)")), F.lit(" / "), F.coalesce(medium, F.lit("(none)")))


def visits_before(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Per order and channel with a visit at or before it: the number of such ``visits`` and the ``latest`` one.

    ``orders`` has one row per ``ORDER`` key; ``visits`` has ``user_pseudo_id, channel, ts, session_key``.
    """
    channels = visits.select("user_pseudo_id", "channel").distinct()
    no_visit = F.lit(None).cast("struct<ts:timestamp,session_key:string>")
    timeline = visits.join(orders.select("user_pseudo_id").distinct(), "user_pseudo_id", "left_semi").select(
        "user_pseudo_id", "channel", "ts", F.lit(None).cast("date").alias("week_start"), F.struct("ts", "session_key").alias("visit"),
    ).unionByName(orders.join(channels, "user_pseudo_id").select("user_pseudo_id", "channel", "ts", "week_start", no_visit.alias("visit")))
    timeline = timeline.withColumn("day", F.to_date("ts"))

    keys = ["user_pseudo_id", "channel"]
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy(*keys, "day").agg(F.count("visit").alias("n"), F.max("visit").alias("latest")).select(
        *keys, "day", F.sum("n").over(earlier).alias("n_earlier"), F.max("latest").over(earlier).alias("latest_earlier"))
    # Visits come before an order of the same moment.
    so_far = Window.partitionBy(*keys, "day").orderBy("ts", F.col("visit").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.select(*keys, "day", "ts", "week_start", "visit", F.count("visit").over(so_far).alias("n_day"),
                              F.max("visit").over(so_far).alias("latest_day")).filter(F.col("visit").isNull())
    return counted.join(days, [*keys, "day"]).select(
        *ORDER, "channel", (F.col("n_day") + F.coalesce("n_earlier", F.lit(0))).alias("visits"),
        F.coalesce("latest_day", "latest_earlier").alias("latest"),
    ).filter("visits > 0")


def channel_attribution(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per week and channel: order revenue by first touch, by last visit and in equal parts to all visits before it.

    Orders without a visit before them go to ``(unattributed)``, but for first touch, which the order itself names.
    """
    purchases = events.filter(F.col("event_name") == "purchase").select(
        "user_pseudo_id", F.timestamp_micros("event_timestamp").alias("ts"), F.trunc(event_date(), "week").alias("week_start"),
        channel(F.col("traffic_source.source"), F.col("traffic_source.medium")).alias("channel"),
        F.coalesce("ecommerce.purchase_revenue", F.lit(0.0)).cast(MONEY_SUM_TYPE).alias("revenue"))
    # Orders of one visitor at the same moment have the same visits.
    orders = purchases.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    visits = sessions.filter(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.col("session_start_ts").alias("ts"), "session_key", channel(F.col("source"), F.col("medium")).alias("channel"))
    before = visits_before(orders.filter(F.col("user_pseudo_id").isNotNull()), visits)
    credits = before.groupBy(*ORDER).agg(
        F.sum("visits").alias("all_visits"), F.max_by("channel", "latest").alias("last_channel"),
        F.collect_list(F.struct("channel", "visits")).alias("channels"))
    credited = orders.join(credits, ORDER, "left")

    def rule(df: DataFrame, name: str, by_channel: Column, revenue: Column, n: Column) -> DataFrame:
        return df.select("week_start", by_channel.alias("channel"), F.lit(name).alias("rule"), revenue.cast(MONEY_SUM_TYPE).alias("revenue"), n.alias("n"))

    unseen = F.array(F.struct(F.lit(UNATTRIBUTED).alias("channel"), F.lit(1).cast("long").alias("visits")))
    shares = credited.select("week_start", "revenue", F.coalesce("all_visits", F.lit(1)).alias("all_visits"), F.inline(F.coalesce("channels", unseen)))
    no_orders = F.lit(0).cast("long")
    parts = rule(purchases, "first", F.col("channel"), F.col("revenue"), no_orders).unionByName(
        rule(credited, "last", F.coalesce("last_channel", F.lit(UNATTRIBUTED)), F.col("revenue"), F.col("orders"))).unionByName(
        rule(shares, "linear", F.col("channel"), F.col("revenue").cast("double") * F.col("visits") / F.col("all_visits"), no_orders))

    def revenue(name: str) -> Column:
        return F.round(F.sum(F.when(F.col("rule") == name, F.col("revenue")).otherwise(F.lit(0))), 2).cast("double")

    return parts.groupBy("week_start", "channel").agg(
        revenue("first").alias("first_touch_revenue"), revenue("last").alias("last_visit_revenue"),
        revenue("linear").alias("linear_revenue"), F.sum("n").alias("last_visit_orders"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
CHANNEL_ATTRIBUTION_SQL = f"""
WITH o AS (
  SELECT row_number() OVER () AS id, user_pseudo_id, make_timestamp(event_timestamp) AS ts,
    date_trunc('week', try_strptime(event_date, '%Y%m%d'))::DATE AS week_start, coalesce(ecommerce.purchase_revenue, 0) AS revenue,
    coalesce(traffic_source.source, '(none)') || ' / ' || coalesce(traffic_source.medium, '(none)') AS first_channel
  FROM ga_events WHERE event_name = 'purchase'
),
v AS (SELECT *, coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)') AS channel FROM ({SESSIONS_SQL})),
p AS (
  SELECT o.*, coalesce(v.channel, '(unattributed)') AS channel, count(*) OVER (PARTITION BY id) AS n,
    row_number() OVER (PARTITION BY id ORDER BY v.session_start_ts DESC, v.session_key DESC) AS back
  FROM o LEFT JOIN v ON v.user_pseudo_id = o.user_pseudo_id AND v.session_start_ts <= o.ts
),
parts AS (
  SELECT week_start, first_channel AS channel, revenue AS f, 0 AS l, 0 AS e, 0 AS n FROM o
  UNION ALL SELECT week_start, channel, 0, CASE WHEN back = 1 THEN revenue ELSE 0 END, CAST(revenue / n AS DECIMAL(38, 9)), CASE WHEN back = 1 THEN 1 ELSE 0 END FROM p
)
SELECT week_start, channel, round(sum(f), 2) AS first_touch_revenue, round(sum(l), 2) AS last_visit_revenue,
  round(sum(e), 2) AS linear_revenue, sum(n) AS last_visit_orders
FROM parts GROUP BY ALL
"""
