"""Small summaries of each day or week that can be merged to answer questions about any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekscope.operators.marts import dimension_members

# 2 ** 14 entries keep estimates of visitor sets within about one percent.
SET_SIZE_BITS = 14
# Keeps ranks within about half a percent.
QUANTILE_ENTRIES = 800
PERCENTILES = (25, 50, 75, 90, 99)


def channel_visitors(sessions: DataFrame) -> DataFrame:
    """A sketch of the visitors of each day and channel."""
    channel = F.map_from_entries(dimension_members(sessions))["channel"]
    return sessions.where("user_pseudo_id is not null").groupBy("session_date", channel.alias("channel")).agg(F.theta_sketch_agg("user_pseudo_id", SET_SIZE_BITS).alias("visitors"))


def audience_overlap(daily: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """How many visitors each two channels share in a range of dates, estimated from the days' sketches.

    There is a row for every two channels, also if they share nobody.
    """
    for bound, inside in ((first, F.col("session_date") >= F.lit(first).cast("date")), (last, F.col("session_date") <= F.lit(last).cast("date"))):
        daily = daily.where(inside) if bound else daily
    merged = daily.groupBy("channel").agg(F.theta_union_agg("visitors", SET_SIZE_BITS).alias("visitors"))
    side = lambda name: merged.select(F.col("channel").alias(f"channel_{name}"), F.col("visitors").alias(name))
    size = F.theta_sketch_estimate
    return side("a").join(side("b"), F.col("channel_a") < F.col("channel_b")).select(
        "channel_a", "channel_b", size(F.theta_union("a", "b", SET_SIZE_BITS)).alias("visitors_either"), size(F.theta_intersection("a", "b")).alias("visitors_both"),
        size(F.theta_difference("a", "b")).alias("visitors_only_a"), size(F.theta_difference("b", "a")).alias("visitors_only_b"))


def weekly_order_values(transactions: DataFrame) -> DataFrame:
    """A sketch of the order values of each week, and how many orders there were."""
    return transactions.where("revenue > 0").groupBy(F.trunc("transaction_date", "week").alias("week")).agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double("revenue", QUANTILE_ENTRIES).alias("order_values"))


def order_value_percentiles(weekly: DataFrame, sets: DataFrame) -> DataFrame:
    """Estimated percentiles of order values for sets of weeks (``week_start`` names a set, ``week`` is one of its weeks)."""
    merged = sets.join(weekly, "week", "left").groupBy("week_start").agg(
        F.count("*").cast("int").alias("weeks"), F.sum("orders").alias("orders"), F.kll_merge_agg_double("order_values", QUANTILE_ENTRIES).alias("v"))
    value = lambda percent: F.kll_sketch_get_quantile_double("v", F.lit(percent / 100)).alias(f"p{percent}")
    return merged.where("orders > 0").select("week_start", "weeks", "orders", *map(value, PERCENTILES))


def last_weeks(weeks: DataFrame, count: int = 4) -> DataFrame:
    """For each reported week the set of that week and up to ``count - 1`` complete weeks before it."""
    numbered = weeks.select(F.col("week_start").alias("week"), F.explode(F.sequence("week_idx", F.col("week_idx") + count - 1)).alias("week_idx"))
    return weeks.where("week_idx > 1").select("week_start", "week_idx").join(numbered, "week_idx").select("week_start", "week")
