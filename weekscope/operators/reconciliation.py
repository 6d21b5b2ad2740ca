"""Why the revenue of orders, visits and items differs, and how much of it repeated purchases make up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.params import param
from weekscope.operators.events import EVENT_PARAMS_SQL, event_date
from weekscope.operators.marts import PRODUCT_DAILY_SQL, WEEKLY_DIMENSIONS_SQL

PARTS = ["order", "session", "item", "unassigned", "copied", "reloaded"]


def _amounts(df: DataFrame, part: str, revenue: str | Column) -> DataFrame:
    revenue = F.col(revenue) if isinstance(revenue, str) else revenue
    return df.select("week_start", F.lit(part).alias("part"), revenue.cast(MONEY_SUM_TYPE).alias("revenue"))


def reloaded_orders(orders: DataFrame) -> DataFrame:
    """Revenue of repeated order ids but for the first order of each, as one positive and one negative row per id and week.

    The first order is taken off the id's total instead of ranking its orders, so an id with very many rows is summed
    up before it is shuffled.
    """
    no_id = F.regexp_replace("transaction_id", r"^\s+|\s+$", "").isin("", "(not set)")
    named = orders.filter(~no_id)
    first = F.min(F.struct("ts", (-F.col("revenue")).alias("minus"), "date")).alias("first")
    kept = named.groupBy("transaction_id").agg(first).select(
        F.trunc("first.date", "week").alias("week_start"), F.col("first.minus").alias("revenue"))
    return named.select("week_start", "revenue").unionByName(kept)


def revenue_reconciliation(events: DataFrame, weekly: DataFrame, product_daily: DataFrame) -> DataFrame:
    """Per week with an event: revenue by order, visit and item, and the parts that explain the differences.

    ``unassigned`` orders belong to no visit, ``shifted`` revenue to visits that began in another week, ``copied`` to
    rows stored twice and ``reloaded`` to order ids seen again later.
    """
    purchases = events.filter(F.col("event_name") == "purchase")
    distinct = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("rows"))
    orders = distinct.select(
        event_date().alias("date"), F.trunc(event_date(), "week").alias("week_start"), F.col("event_timestamp").alias("ts"),
        F.col("ecommerce.transaction_id").alias("transaction_id"), param("ga_session_id", "int_value").isNull().alias("unassigned"),
        F.coalesce("ecommerce.purchase_revenue", F.lit(0.0)).cast(MONEY_SUM_TYPE).alias("revenue"), "rows")
    all_rows = F.col("revenue") * F.col("rows")
    parts = [
        _amounts(orders, "order", all_rows), _amounts(orders.filter("unassigned"), "unassigned", all_rows),
        _amounts(orders, "copied", all_rows - F.col("revenue")), _amounts(reloaded_orders(orders), "reloaded", "revenue"),
        _amounts(weekly.filter(F.col("dimension") == "total"), "session", "revenue"),
        _amounts(product_daily.withColumn("week_start", F.trunc("date", "week")), "item", "item_revenue"),
        _amounts(events.select(F.trunc(event_date(), "week").alias("week_start")).distinct(), "week", F.lit(0)),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    sums = every.filter(F.col("week_start").isNotNull()).groupBy("week_start").agg(
        *[F.sum(F.when(F.col("part") == p, F.col("revenue")).otherwise(F.lit(0))).alias(p) for p in PARTS])
    money = lambda c: F.round(c, 2).cast("double")
    order, unassigned, copied, reloaded = (F.col(c) for c in ("order", "unassigned", "copied", "reloaded"))
    return sums.select(
        "week_start", *[money(F.col(p)).alias(f"{p}_revenue") for p in PARTS[:4]],
        money(F.col("session") - (order - unassigned)).alias("shifted_revenue"),
        money(copied).alias("copied_revenue"), money(reloaded).alias("reloaded_revenue"),
        money(order - copied - reloaded).alias("net_revenue"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
REVENUE_RECONCILIATION_SQL = f"""
WITH e AS (SELECT * FROM ({EVENT_PARAMS_SQL})),
o AS (
  SELECT *, date_trunc('week', p_event_date)::DATE AS week_start, coalesce(ecommerce.purchase_revenue, 0) AS revenue,
    trim(ecommerce.transaction_id) AS tid
  FROM e WHERE event_name = 'purchase'
),
d AS (SELECT DISTINCT * FROM o),
again AS (
  SELECT week_start, revenue FROM d WHERE tid NOT IN ('', '(not set)')
  QUALIFY row_number() OVER (PARTITION BY ecommerce.transaction_id ORDER BY event_timestamp, revenue DESC, p_event_date) > 1
),
w AS (SELECT DISTINCT date_trunc('week', p_event_date)::DATE AS week_start FROM e),
s AS (
  SELECT w.week_start,
    coalesce((SELECT sum(revenue) FROM o WHERE o.week_start = w.week_start), 0) AS orders,
    coalesce((SELECT sum(revenue) FROM ({WEEKLY_DIMENSIONS_SQL}) m WHERE m.week_start = w.week_start AND dimension = 'total'), 0) AS visits,
    coalesce((SELECT sum(item_revenue) FROM ({PRODUCT_DAILY_SQL}) p WHERE date_trunc('week', p.date) = w.week_start), 0) AS items,
    coalesce((SELECT sum(revenue) FROM o WHERE o.week_start = w.week_start AND p_ga_session_id IS NULL), 0) AS unassigned,
    coalesce((SELECT sum(revenue) FROM d WHERE d.week_start = w.week_start), 0) AS uncopied,
    coalesce((SELECT sum(revenue) FROM again a WHERE a.week_start = w.week_start), 0) AS reloaded
  FROM w
)
SELECT week_start, round(orders, 2) AS order_revenue, round(visits, 2) AS session_revenue, round(items, 2) AS item_revenue,
  round(unassigned, 2) AS unassigned_revenue, round(visits - (orders - unassigned), 2) AS shifted_revenue,
  round(orders - uncopied, 2) AS copied_revenue, round(reloaded, 2) AS reloaded_revenue, round(uncopied - reloaded, 2) AS net_revenue
FROM s
"""
