"""Product intelligence per reported week: movers, much-viewed low converters and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekscope.config import DEFAULT_RULES, Rules
from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.placeholders import usable_products
from weekscope.functions.quantiles import approx_quantile, exact_quantile
from weekscope.operators.kpis import COMPLETE_WEEKS_SQL, reported_weeks
from weekscope.operators.marts import WEEKLY_PRODUCTS_SQL

NAME_MEASURES = ["views", "adds_to_cart", "purchase_lines", "units", "item_revenue"]


def _sum_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in NAME_MEASURES[:4]],
        F.sum(F.col("item_revenue").cast(MONEY_SUM_TYPE)).cast("double").alias("item_revenue"),
    )


def week_vs_previous(per_week: DataFrame, weeks: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Full outer join of each reported week's rows with its previous complete week's, zero-filled."""
    reported = F.broadcast(reported_weeks(weeks).select("week_start", "prev_week"))
    cur = per_week.join(reported.select("week_start"), "week_start").select(
        "week_start", key, *[F.col(m).alias(f"{m}_cur") for m in measures])
    prev = per_week.withColumnRenamed("week_start", "prev_week").join(reported, "prev_week").select(
        "week_start", key, *[F.col(m).alias(f"{m}_prev") for m in measures])
    joined = cur.join(prev, ["week_start", key], "full")
    return joined.select(
        "week_start", key,
        *[F.coalesce(F.col(f"{m}{s}"), F.lit(0)).alias(f"{m}{s}") for m in measures for s in ("_cur", "_prev")],
    )


def named_products(weekly_products: DataFrame, weeks: DataFrame) -> DataFrame:
    """Usable product names summed across categories, this week against the previous, zero-filled."""
    usable = weekly_products.filter(usable_products(F.col("item_name")))
    per_name = _sum_measures(usable, ["week_start", "item_name"])
    return week_vs_previous(per_name, weeks, "item_name", NAME_MEASURES)


def product_movers(weekly_products: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES,
                   named: DataFrame | None = None) -> DataFrame:
    """Top gaining and declining products by revenue among those with material revenue."""
    named = named_products(weekly_products, weeks) if named is None else named
    m = named.withColumn(
        "revenue_delta", F.round(F.col("item_revenue_cur") - F.col("item_revenue_prev"), 2))
    material = m.filter((F.col("item_revenue_cur") >= rules.movers_min_revenue) | (F.col("item_revenue_prev") >= rules.movers_min_revenue))
    kind = F.when(F.col("revenue_delta") > 0, F.lit("gainers")).when(F.col("revenue_delta") < 0, F.lit("decliners"))
    ranked = material.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    order = Window.partitionBy("week_start", "kind").orderBy(F.desc(F.abs("revenue_delta")), "item_name")
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= rules.movers_n).select(
        "week_start", "kind", F.col("rank").cast("int").alias("rank"), "item_name",
        F.round("item_revenue_cur", 2).alias("item_revenue_cur"), F.round("item_revenue_prev", 2).alias("item_revenue_prev"),
        "revenue_delta", F.col("views_cur").cast("long").alias("views_cur"), F.col("units_cur").cast("long").alias("units_cur"))


def view_threshold(named: DataFrame, rules: Rules = DEFAULT_RULES, exact: bool = True) -> DataFrame:
    """Per reported week: the number of joined names and the views quantile over them (zeros included)."""
    quantile = exact_quantile if exact else approx_quantile
    return quantile(named, ["week_start"], "views_cur", rules.low_conversion_quantile, out="p90_views", count_col="names")


def low_conversion_products(weekly_products: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES,
                            named: DataFrame | None = None) -> DataFrame:
    """Much-viewed products with the lowest view-to-purchase share, with a tracking flag."""
    named = named_products(weekly_products, weeks) if named is None else named
    threshold = view_threshold(named, rules).select(
        "week_start", F.greatest(F.lit(rules.low_conversion_min_views), F.col("p90_views")).alias("min_views"))
    cand = named.join(F.broadcast(threshold), "week_start").filter(F.col("views_cur") >= F.col("min_views"))
    cand = cand.withColumn("view_to_purchase_pct", F.col("purchase_lines_cur") / F.col("views_cur") * 100.0)
    order = Window.partitionBy("week_start").orderBy("view_to_purchase_pct", "item_name")
    return cand.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= rules.low_conversion_n).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "item_name",
        F.col("views_cur").cast("long").alias("views_cur"), F.col("adds_to_cart_cur").cast("long").alias("adds_to_cart_cur"),
        F.col("purchase_lines_cur").cast("long").alias("purchase_lines_cur"), "view_to_purchase_pct",
        ((F.col("adds_to_cart_cur") >= rules.tracking_min_carts) & (F.col("purchase_lines_cur") == 0)).alias("check_tracking"))


def category_revenue(weekly_products: DataFrame, weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top categories by this week's revenue with last week's revenue."""
    usable = weekly_products.filter(usable_products(F.col("item_name"))).withColumn(
        "item_category", F.coalesce(F.col("item_category"), F.lit("(not set)")))
    per_cat = usable.groupBy("week_start", "item_category").agg(
        F.sum(F.col("item_revenue").cast(MONEY_SUM_TYPE)).cast("double").alias("revenue"))
    joined = week_vs_previous(per_cat, weeks, "item_category", ["revenue"])
    order = Window.partitionBy("week_start").orderBy(F.desc("revenue_cur"), "item_category")
    return joined.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= rules.categories_n).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "item_category",
        F.round("revenue_cur", 2).alias("revenue_cur"), F.round("revenue_prev", 2).alias("revenue_prev"))


# Reference SQL (DuckDB) of the product operators, used by the tests; reads the ga_events view.
_NAMED_SQL = f"""
WITH wp AS (SELECT * FROM ({WEEKLY_PRODUCTS_SQL}) WHERE item_name IS NOT NULL AND item_name NOT IN ('', '(not set)', '<Other>', '(data deleted)')),
w AS ({COMPLETE_WEEKS_SQL}),
per AS (SELECT week_start, item_name, sum(views) AS views, sum(adds_to_cart) AS adds_to_cart, sum(purchase_lines) AS purchase_lines,
          sum(units) AS units, CAST(sum(CAST(item_revenue AS DECIMAL(38, 9))) AS DOUBLE) AS item_revenue FROM wp GROUP BY 1, 2),
cur AS (SELECT per.* FROM per JOIN w ON w.week_start = per.week_start AND w.week_idx > 1),
prev AS (SELECT w.week_start, per.item_name, per.views, per.adds_to_cart, per.purchase_lines, per.units, per.item_revenue
         FROM per JOIN w ON per.week_start = w.prev_week AND w.week_idx > 1)
SELECT coalesce(cur.week_start, prev.week_start) AS week_start, coalesce(cur.item_name, prev.item_name) AS item_name,
  coalesce(cur.views, 0) AS views_cur, coalesce(cur.adds_to_cart, 0) AS adds_to_cart_cur,
  coalesce(cur.purchase_lines, 0) AS purchase_lines_cur, coalesce(cur.units, 0) AS units_cur,
  coalesce(cur.item_revenue, 0) AS item_revenue_cur, coalesce(prev.item_revenue, 0) AS item_revenue_prev
FROM cur FULL JOIN prev ON cur.week_start = prev.week_start AND cur.item_name = prev.item_name
"""

PRODUCT_MOVERS_SQL = f"""
WITH m AS (SELECT *, round(item_revenue_cur - item_revenue_prev, 2) AS revenue_delta FROM ({_NAMED_SQL})
           WHERE item_revenue_cur >= 200 OR item_revenue_prev >= 200),
k AS (SELECT *, CASE WHEN revenue_delta > 0 THEN 'gainers' WHEN revenue_delta < 0 THEN 'decliners' END AS kind FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start, kind ORDER BY abs(revenue_delta) DESC, item_name) AS rank FROM k WHERE kind IS NOT NULL)
SELECT week_start, kind, CAST(rank AS INTEGER) AS rank, item_name, round(item_revenue_cur, 2) AS item_revenue_cur,
  round(item_revenue_prev, 2) AS item_revenue_prev, revenue_delta, views_cur, units_cur
FROM r WHERE rank <= 5
"""

LOW_CONVERSION_PRODUCTS_SQL = f"""
WITH n AS ({_NAMED_SQL}),
t AS (SELECT week_start, greatest(200, quantile_cont(views_cur, 0.9)) AS min_views FROM n GROUP BY 1),
c AS (SELECT n.*, CAST(purchase_lines_cur AS DOUBLE) / views_cur * 100 AS view_to_purchase_pct FROM n JOIN t USING (week_start) WHERE views_cur >= min_views),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY view_to_purchase_pct, item_name) AS rank FROM c)
SELECT week_start, CAST(rank AS INTEGER) AS rank, item_name, views_cur, adds_to_cart_cur, purchase_lines_cur, view_to_purchase_pct,
  adds_to_cart_cur >= 50 AND purchase_lines_cur = 0 AS check_tracking
FROM r WHERE rank <= 5
"""

CATEGORY_REVENUE_SQL = f"""
WITH wp AS (SELECT week_start, coalesce(item_category, '(not set)') AS item_category, item_revenue FROM ({WEEKLY_PRODUCTS_SQL})
            WHERE item_name IS NOT NULL AND item_name NOT IN ('', '(not set)', '<Other>', '(data deleted)')),
w AS ({COMPLETE_WEEKS_SQL}),
per AS (SELECT week_start, item_category, CAST(sum(CAST(item_revenue AS DECIMAL(38, 9))) AS DOUBLE) AS revenue FROM wp GROUP BY 1, 2),
cur AS (SELECT per.* FROM per JOIN w ON w.week_start = per.week_start AND w.week_idx > 1),
prev AS (SELECT w.week_start, per.item_category, per.revenue FROM per JOIN w ON per.week_start = w.prev_week AND w.week_idx > 1),
j AS (SELECT coalesce(cur.week_start, prev.week_start) AS week_start, coalesce(cur.item_category, prev.item_category) AS item_category,
        coalesce(cur.revenue, 0) AS revenue_cur, coalesce(prev.revenue, 0) AS revenue_prev
      FROM cur FULL JOIN prev ON cur.week_start = prev.week_start AND cur.item_category = prev.item_category),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY revenue_cur DESC, item_category) AS rank FROM j)
SELECT week_start, CAST(rank AS INTEGER) AS rank, item_category, round(revenue_cur, 2) AS revenue_cur, round(revenue_prev, 2) AS revenue_prev
FROM r WHERE rank <= 8
"""
