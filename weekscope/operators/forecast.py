"""A shop's revenue in the coming week, expected from its own past and from what has worked for all shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.operators.kpis import complete_weeks
from weekscope.operators.shop_history import SHOP, SHOP_WEEK, is_shop_total

SPANS = (4, 8, 13)  # weeks to look back
LEAST_WEEKS = 4


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def revenue_forecast(weekly: DataFrame) -> DataFrame:
    """Forecasts of every complete week with four before it, and of the week after a shop's last one.

    A forecast is the median of the shop's last 4, 8 or 13 complete weeks. Each calendar week takes the span whose
    forecasts have missed by the least in all earlier weeks, over all shops; so no forecast knows its own week or later
    ones. ``weekly`` has the rows of ``latest_reports``. Weeks without a revenue are skipped; a shop without any gets 0.
    """
    totals = weekly.where(is_shop_total()).select(*SHOP_WEEK, F.col("revenue").cast("double").alias("actual"))
    known = totals.join(complete_weeks(weekly, SHOP).select(*SHOP_WEEK, "week_idx"), SHOP_WEEK)
    coming = known.groupBy(*SHOP).agg(F.date_add(F.max("week_start"), 7).alias("week_start"), (F.max("week_idx") + 1).alias("week_idx"))
    order = Window.partitionBy(*SHOP).orderBy("week_start")
    spans = F.array(*(F.struct(F.lit(n).alias("span"), F.coalesce(_median(F.collect_list("actual").over(order.rowsBetween(-n, -1))), F.lit(0.0)).alias("forecast")) for n in SPANS))
    rows = known.unionByName(coming, allowMissingColumns=True).select(*SHOP_WEEK, "week_idx", "actual", F.lag("actual").over(order).alias("previous"), spans.alias("spans"))
    tried = rows.where(F.col("week_idx") > LEAST_WEEKS).select(*SHOP_WEEK, "actual", "previous", F.inline("spans"))
    # From here one row per calendar week and span.
    missed = tried.groupBy("week_start", "span").agg(F.sum(F.abs(F.col("actual") - F.col("forecast")).cast(MONEY_SUM_TYPE)).alias("missed"))
    before = Window.partitionBy("span").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = missed.select("week_start", "span", F.coalesce(F.sum("missed").over(before), F.lit(0)).alias("missed"))
    best = so_far.groupBy("week_start").agg(F.min(F.struct("missed", "span"))["span"].alias("span"))
    return tried.join(F.broadcast(best), ["week_start", "span"]).select(*SHOP_WEEK, "actual", "previous", "forecast")
