"""Exact grouped quantiles that never hold a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one hash map. Here an approximate
quantile first brackets the wanted order statistics; only the distinct values inside the bracket (a
tiny share of each group) are ranked exactly, by their counts. A group whose bracket misses the wanted
ranks falls back to ranking all of its distinct values, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10000


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, out: str = "quantile",
                   count_col: str = "n") -> DataFrame:
    """Per group of ``keys``: the ``q`` quantile of ``value`` with linear interpolation, and the count.

    Matches the common definition: with ``n`` values sorted ascending and ``h = q * (n - 1)``, the
    result is ``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])``. NULL values are ignored.
    """
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    spread = 2.0 / _ACCURACY
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx("_v", [max(0.0, q - spread), min(1.0, q + spread)], _ACCURACY).alias("_br"),
    ).select(
        *keys, count_col,
        F.col("_br")[0].alias("_lo_v"), F.col("_br")[1].alias("_hi_v"),
        (F.lit(q) * (F.col(count_col) - 1)).alias("_h"),
    ).withColumn("_r_lo", F.floor("_h")).withColumn("_r_hi", F.ceil("_h"))
    # One stats row per group (a week or an as-of date here): broadcast, so that no shuffle puts a
    # whole group of values into one task.
    bounded = vals.join(F.broadcast(stats), keys)
    check = bounded.groupBy(*keys).agg(
        F.count_if(F.col("_v") < F.col("_lo_v")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi_v")).alias("_upto"),
        F.max("_r_lo").alias("_lo_rank"),
        F.max("_r_hi").alias("_hi_rank"),
    ).select(*keys, "_below", ((F.col("_below") <= F.col("_lo_rank")) & (F.col("_upto") > F.col("_hi_rank"))).alias("_ok"))
    inside = bounded.join(F.broadcast(check), keys).filter(
        ~F.col("_ok") | ((F.col("_v") >= F.col("_lo_v")) & (F.col("_v") <= F.col("_hi_v"))))
    offset = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    # Tied rows are counted before the shuffle, so only distinct values are put in order.
    counted = inside.groupBy(*keys, "_v", "_r_lo", "_r_hi", offset.alias("_offset")).agg(F.count(F.lit(1)).alias("_ties"))
    so_far = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_upto", F.sum("_ties").over(so_far) + F.col("_offset"))
    picks = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_upto") > F.col("_r_lo"), F.col("_v"))).alias("_x_lo"),
        F.min(F.when(F.col("_upto") > F.col("_r_hi"), F.col("_v"))).alias("_x_hi"),
    )
    return stats.join(picks, keys).select(
        *keys, count_col,
        (F.col("_x_lo") + (F.col("_h") - F.col("_r_lo")) * (F.col("_x_hi") - F.col("_x_lo"))).alias(out),
    )


def approx_quantile(df: DataFrame, keys: list[str], value: str, q: float, out: str = "quantile",
                    count_col: str = "n", accuracy: int = _ACCURACY) -> DataFrame:
    """Per group: an approximate ``q`` quantile (rank error about ``1/accuracy`` of the count)."""
    return df.groupBy(*keys).agg(
        F.count(F.col(value)).alias(count_col),
        F.percentile_approx(F.col(value).cast("double"), q, accuracy).alias(out),
    )
