"""Customer intelligence: weekly purchaser mix and rule-based RFM segments for every week at once.

Orders are the order fact rows. RFM features are built from one row per buyer and week with orders;
each such row is carried forward to the as-of Sundays until the buyer's next active week, so the work
is proportional to the output (buyers x as-of dates) and never rescans history per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.config import DEFAULT_RULES, RFM_SEGMENTS, Rules
from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.quantiles import approx_quantile, exact_quantile
from weekscope.operators.events import FCT_TRANSACTIONS_SQL
from weekscope.operators.kpis import COMPLETE_WEEKS_SQL, compare_long, reported_weeks, with_previous

PURCHASER_MEASURES = [
    "purchasers", "orders", "revenue", "new_purchasers", "returning_purchasers", "revenue_from_new",
    "revenue_from_returning", "returning_revenue_share_pct",
]


def weekly_purchasers(tx: DataFrame, weeks: DataFrame) -> DataFrame:
    """Purchaser measures of every complete week; a week without orders has zeros."""
    per_buyer = tx.groupBy(F.trunc("transaction_date", "week").alias("week_start"), "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue"),
    )
    # A buyer is new in the first week with an order. Orders without a visitor id have no buyer, new or returning.
    first_week = F.min("week_start").over(Window.partitionBy("user_pseudo_id"))
    per_buyer = per_buyer.withColumn("is_new", F.when(F.col("user_pseudo_id").isNotNull(), first_week == F.col("week_start")))
    new = F.col("is_new")
    per_week = per_buyer.groupBy("week_start").agg(
        F.count("user_pseudo_id").alias("purchasers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count_if(new).alias("new_purchasers"),
        F.count_if(~new).alias("returning_purchasers"),
        F.coalesce(F.sum(F.when(new, F.col("revenue"))), F.lit(0)).alias("revenue_from_new"),
        F.coalesce(F.sum(F.when(~new, F.col("revenue"))), F.lit(0)).alias("revenue_from_returning"),
    )
    out = weeks.select("week_start").join(per_week, "week_start", "left")
    money = ["revenue", "revenue_from_new", "revenue_from_returning"]
    out = out.select(
        "week_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["purchasers", "orders", "new_purchasers", "returning_purchasers"]],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in money],
    )
    share = F.when(F.col("revenue") != 0, F.col("revenue_from_returning") / F.col("revenue") * 100.0)
    return out.withColumn("returning_revenue_share_pct", share)


def purchaser_mix(tx: DataFrame, weeks: DataFrame) -> DataFrame:
    """New and returning purchasers, orders and revenue of each reported week against the previous."""
    weekly = weekly_purchasers(tx, weeks)
    paired = with_previous(weekly, weekly, weeks, [])
    return compare_long(paired, ["week_start"], PURCHASER_MEASURES, "measure")


def as_of_dates(weeks: DataFrame) -> DataFrame:
    """The Sunday closing each complete week."""
    return weeks.select("week_start", "week_idx", F.date_add("week_start", 6).alias("as_of"))


def buyer_snapshots(tx: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per as-of Sunday and buyer with an order on or before it: recency, order count and spend.

    Orders without a visitor id belong to no buyer and are left out.
    """
    week = F.trunc("transaction_date", "week")
    per_week = tx.where("user_pseudo_id is not null").groupBy("user_pseudo_id", week.alias("order_week")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("spend"),
        F.max("transaction_date").alias("last_date"),
    )
    w = Window.partitionBy("user_pseudo_id").orderBy("order_week")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = per_week.select(
        "user_pseudo_id", "last_date",
        F.sum("orders").over(running).alias("orders"),
        F.sum("spend").over(running).alias("spend"),
        F.date_add("order_week", 6).alias("from_as_of"),
        F.date_add(F.lead("order_week").over(w), 6).alias("until_as_of"),
    )
    # Each buyer-week row covers the Sundays from its own week up to (not including) the next active
    # week's Sunday; the complete-week calendar is tiny, so it is broadcast for this range join.
    dates = F.broadcast(as_of_dates(weeks).select("as_of"))
    cond = (F.col("as_of") >= F.col("from_as_of")) & (F.col("until_as_of").isNull() | (F.col("as_of") < F.col("until_as_of")))
    return carried.join(dates, cond).select(
        "as_of", "user_pseudo_id",
        F.datediff("as_of", "last_date").alias("recency_days"),
        F.col("orders").cast("long").alias("orders"),
        F.col("spend").cast("double").alias("spend"),
    )


def rfm_features(tx: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES, exact: bool = True,
                 snaps: DataFrame | None = None) -> DataFrame:
    """Per buyer and complete-week Sunday: recency, orders, spend and the high-value threshold.

    ``snaps`` may be a materialized :func:`buyer_snapshots`; the exact quantile reads it several times.
    """
    snaps = buyer_snapshots(tx, weeks) if snaps is None else snaps
    quantile = exact_quantile if exact else approx_quantile
    thresholds = quantile(snaps, ["as_of"], "spend", rules.rfm_high_value_quantile, out="threshold", count_col="buyers")
    # One threshold per as-of date: broadcast, so that no week's buyers are shuffled into one task.
    return snaps.join(F.broadcast(thresholds.select("as_of", "threshold")), "as_of").withColumn(
        "high", F.col("spend") >= F.col("threshold"))


def rfm_threshold(tx: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES, exact: bool = False) -> DataFrame:
    """The high-value spend threshold and buyer count of every complete-week Sunday."""
    quantile = exact_quantile if exact else approx_quantile
    return quantile(buyer_snapshots(tx, weeks), ["as_of"], "spend", rules.rfm_high_value_quantile,
                    out="threshold", count_col="buyers").select("as_of", "buyers", "threshold")


def rfm_segment(orders: Column, recency: Column, high: Column) -> Column:
    """First-match customer segment."""
    names = [s for s, _ in RFM_SEGMENTS]
    return (
        F.when((orders >= 2) & (recency <= 30) & high, F.lit(names[0]))
        .when((orders >= 2) & (recency <= 60), F.lit(names[1]))
        .when(high & (recency > 45), F.lit(names[2]))
        .when((orders == 1) & (recency <= 30) & high, F.lit(names[3]))
        .when((orders == 1) & (recency <= 30), F.lit(names[4]))
        .when(recency > 60, F.lit(names[5]))
        .otherwise(F.lit(names[6]))
    )


def segment_sizes(features: DataFrame) -> DataFrame:
    """Seven rows per as-of date with buyers: size, revenue to date and means; empty segments are zeros."""
    seg = features.withColumn("segment", rfm_segment(F.col("orders"), F.col("recency_days"), F.col("high")))
    agg = seg.groupBy("as_of", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("spend").cast(MONEY_SUM_TYPE)).alias("revenue_dec"),
        # Exact decimal mean, so that a tie such as 160.065 rounds the same way on every run.
        (F.sum(F.col("spend").cast(MONEY_SUM_TYPE)) / F.count(F.lit(1))).alias("avg_spend"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("orders").alias("avg_orders"),
    )
    dates = features.groupBy("as_of").agg(F.max("threshold").alias("threshold"))
    order = F.array(*[F.struct(F.lit(i).alias("segment_order"), F.lit(s).alias("segment"), F.lit(d).alias("description"))
                      for i, (s, d) in enumerate(RFM_SEGMENTS)])
    grid = dates.select("as_of", "threshold", F.inline(order))
    return grid.join(agg, ["as_of", "segment"], "left").select(
        "as_of", "segment_order", "segment", "description",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.round("revenue_dec", 2).cast("double"), F.lit(0.0)).alias("revenue_to_date"),
        F.coalesce(F.round("avg_spend", 2).cast("double"), F.lit(0.0)).alias("avg_spend"),
        F.coalesce(F.round("avg_recency_days", 1), F.lit(0.0)).alias("avg_recency_days"),
        F.coalesce(F.col("avg_orders"), F.lit(0.0)).alias("avg_orders"),
        "threshold",
    )


def rfm_segments(features: DataFrame, weeks: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Customer segments at each reported week's Sunday (``sizes``: precomputed :func:`segment_sizes`)."""
    sizes = segment_sizes(features) if sizes is None else sizes
    reported = reported_weeks(weeks).select("week_start", F.date_add("week_start", 6).alias("as_of"))
    return sizes.join(F.broadcast(reported), "as_of").select(
        "week_start", "segment", "customers", "revenue_to_date", "avg_spend", "avg_recency_days", "avg_orders",
        "threshold", "segment_order", "description")


def rfm_movement(features: DataFrame, weeks: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Segment sizes against the previous complete week's Sunday, each with its own threshold."""
    sizes = segment_sizes(features) if sizes is None else sizes
    current = rfm_segments(features, weeks, sizes).select("week_start", "segment", "customers")
    by_week = sizes.select(F.date_sub("as_of", 6).alias("week_start"), "segment", "customers")
    paired = with_previous(current, by_week, weeks, ["segment"], how="left")
    prev = F.coalesce(F.col("prev_customers"), F.lit(0)).cast("long")
    return paired.select("week_start", "segment", "customers", prev.alias("customers_previous_week"),
                         (F.col("customers") - prev).alias("customers_change"))


# Reference SQL (DuckDB) of the customer operators, used by the tests; reads the ga_events view.
_TX_SQL = f"SELECT transaction_date, user_pseudo_id, revenue FROM ({FCT_TRANSACTIONS_SQL})"
_WEEKS_SQL = f"SELECT * FROM ({COMPLETE_WEEKS_SQL})"

PURCHASER_MIX_SQL = f"""
WITH tx AS ({_TX_SQL}), w AS ({_WEEKS_SQL}),
first AS (SELECT user_pseudo_id, min(transaction_date) AS first_date FROM tx GROUP BY 1),
wk AS (
  SELECT w.week_start,
    count(DISTINCT tx.user_pseudo_id) AS purchasers, count(tx.transaction_date) AS orders,
    coalesce(sum(CAST(tx.revenue AS DECIMAL(38, 9))), 0) AS revenue,
    count(DISTINCT CASE WHEN f.first_date >= w.week_start THEN tx.user_pseudo_id END) AS new_purchasers,
    count(DISTINCT CASE WHEN f.first_date < w.week_start THEN tx.user_pseudo_id END) AS returning_purchasers,
    coalesce(sum(CAST(tx.revenue AS DECIMAL(38, 9))) FILTER (WHERE f.first_date >= w.week_start), 0) AS revenue_from_new,
    coalesce(sum(CAST(tx.revenue AS DECIMAL(38, 9))) FILTER (WHERE f.first_date < w.week_start), 0) AS revenue_from_returning
  FROM w LEFT JOIN tx ON tx.transaction_date BETWEEN w.week_start AND w.week_start + 6
  LEFT JOIN first f ON f.user_pseudo_id = tx.user_pseudo_id
  GROUP BY w.week_start
),
m AS (
  SELECT week_start, purchasers, orders, CAST(revenue AS DOUBLE) AS revenue, new_purchasers, returning_purchasers,
    CAST(revenue_from_new AS DOUBLE) AS revenue_from_new, CAST(revenue_from_returning AS DOUBLE) AS revenue_from_returning,
    CASE WHEN revenue <> 0 THEN CAST(revenue_from_returning AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS returning_revenue_share_pct
  FROM wk
),
long AS (
  SELECT c.week_start, u.measure, u.cur, u.prev FROM m c
  JOIN w ON w.week_start = c.week_start AND w.week_idx > 1
  JOIN m p ON p.week_start = w.prev_week,
  LATERAL (VALUES
    ('purchasers', CAST(c.purchasers AS DOUBLE), CAST(p.purchasers AS DOUBLE)),
    ('orders', CAST(c.orders AS DOUBLE), CAST(p.orders AS DOUBLE)),
    ('revenue', c.revenue, p.revenue),
    ('new_purchasers', CAST(c.new_purchasers AS DOUBLE), CAST(p.new_purchasers AS DOUBLE)),
    ('returning_purchasers', CAST(c.returning_purchasers AS DOUBLE), CAST(p.returning_purchasers AS DOUBLE)),
    ('revenue_from_new', c.revenue_from_new, p.revenue_from_new),
    ('revenue_from_returning', c.revenue_from_returning, p.revenue_from_returning),
    ('returning_revenue_share_pct', c.returning_revenue_share_pct, p.returning_revenue_share_pct)) u(measure, cur, prev)
)
SELECT week_start, measure, round(cur, 2) AS current, round(prev, 2) AS previous,
  CASE WHEN prev <> 0 THEN round((cur - prev) / prev * 100, 1) END AS change_pct,
  CASE WHEN measure = 'returning_revenue_share_pct' AND cur IS NOT NULL AND prev IS NOT NULL THEN round(cur - prev, 2) END AS change_points
FROM long
"""

RFM_FEATURES_SQL = f"""
WITH tx AS ({_TX_SQL}), w AS ({_WEEKS_SQL}),
b AS (
  SELECT w.week_start + 6 AS as_of, tx.user_pseudo_id,
    CAST(date_diff('day', max(tx.transaction_date), w.week_start + 6) AS INTEGER) AS recency_days,
    count(*) AS orders, CAST(sum(CAST(tx.revenue AS DECIMAL(38, 9))) AS DOUBLE) AS spend
  FROM w JOIN tx ON tx.transaction_date <= w.week_start + 6 AND tx.user_pseudo_id IS NOT NULL
  GROUP BY 1, 2
),
t AS (SELECT as_of, quantile_cont(spend, 0.75) AS threshold FROM b GROUP BY 1)
SELECT b.*, t.threshold, b.spend >= t.threshold AS high FROM b JOIN t USING (as_of)
"""

RFM_SEGMENTS_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}), w AS ({_WEEKS_SQL}),
s AS (
  SELECT *, CASE
    WHEN orders >= 2 AND recency_days <= 30 AND high THEN 'champions'
    WHEN orders >= 2 AND recency_days <= 60 THEN 'loyal'
    WHEN high AND recency_days > 45 THEN 'at_risk_high_value'
    WHEN orders = 1 AND recency_days <= 30 AND high THEN 'new_high_value'
    WHEN orders = 1 AND recency_days <= 30 THEN 'new'
    WHEN recency_days > 60 THEN 'dormant'
    ELSE 'one_time_lapsing' END AS segment
  FROM f
),
names AS (SELECT * FROM (VALUES ('champions'), ('loyal'), ('at_risk_high_value'), ('new_high_value'), ('new'), ('dormant'), ('one_time_lapsing')) v(segment)),
dates AS (SELECT DISTINCT as_of, threshold FROM f)
SELECT d.as_of - 6 AS week_start, n.segment, count(s.user_pseudo_id) AS customers,
  coalesce(round(CAST(sum(CAST(s.spend AS DECIMAL(38, 9))) AS DOUBLE), 2), 0) AS revenue_to_date,
  coalesce(round(CASE WHEN count(s.user_pseudo_id) > 0 THEN CAST(sum(CAST(s.spend AS DECIMAL(38, 9))) AS DOUBLE) / count(s.user_pseudo_id) END, 2), 0) AS avg_spend, coalesce(round(avg(s.recency_days), 1), 0) AS avg_recency_days,
  coalesce(avg(s.orders), 0) AS avg_orders, d.threshold
FROM dates d JOIN w ON w.week_start = d.as_of - 6 AND w.week_idx > 1
CROSS JOIN names n
LEFT JOIN s ON s.as_of = d.as_of AND s.segment = n.segment
GROUP BY d.as_of, n.segment, d.threshold
"""

RFM_MOVEMENT_SQL = f"""
WITH f AS ({RFM_FEATURES_SQL}), w AS ({_WEEKS_SQL}),
s AS (
  SELECT as_of, CASE
    WHEN orders >= 2 AND recency_days <= 30 AND high THEN 'champions'
    WHEN orders >= 2 AND recency_days <= 60 THEN 'loyal'
    WHEN high AND recency_days > 45 THEN 'at_risk_high_value'
    WHEN orders = 1 AND recency_days <= 30 AND high THEN 'new_high_value'
    WHEN orders = 1 AND recency_days <= 30 THEN 'new'
    WHEN recency_days > 60 THEN 'dormant'
    ELSE 'one_time_lapsing' END AS segment
  FROM f
),
sizes AS (SELECT as_of, segment, count(*) AS c FROM s GROUP BY ALL),
cur AS (SELECT week_start, segment, customers FROM ({RFM_SEGMENTS_SQL}))
SELECT cur.week_start, cur.segment, cur.customers, coalesce(p.c, 0) AS customers_previous_week,
  cur.customers - coalesce(p.c, 0) AS customers_change
FROM cur JOIN w ON w.week_start = cur.week_start
LEFT JOIN sizes p ON p.as_of = w.prev_week + 6 AND p.segment = cur.segment
"""
