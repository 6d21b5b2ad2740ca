"""Which combinations of channel, device and country lie behind a week's change in revenue."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.operators.kpis import COMPLETE_WEEKS_SQL, reported_weeks
from weekscope.operators.marts import dimension_members
from weekscope.operators.sessions import SESSIONS_SQL
from weekscope.storage import materialize

DRIVERS = ["channel", "device", "country"]


def revenue_drivers(sessions: DataFrame, weeks: DataFrame, least_share: float = 5.0) -> DataFrame:
    """Combinations with at least ``least_share`` percent of a reported week's or its previous week's revenue.

    NULL in ``channel``, ``device`` or ``country`` leaves it open. A combination can't have more revenue than any of
    its values alone, so values that are too small by themselves are taken out before the combinations are formed. What
    is left has a few values each, however many countries and campaigns the shop knows.
    """
    values = F.map_from_entries(dimension_members(sessions))
    money = F.sum(F.col("revenue").cast(MONEY_SUM_TYPE))
    cells = sessions.groupBy(F.trunc("session_date", "week").alias("week"), *(values[d].alias(d) for d in DRIVERS)).agg(
        money.alias("revenue"), F.sum(F.greatest(F.col("revenue"), F.lit(0.0)).cast(MONEY_SUM_TYPE)).alias("income"), F.count("*").alias("sessions"))

    # Every week is compared with the one before and with the one after: two rows for each reported week.
    reported = reported_weeks(weeks)
    sides = reported.select("week_start", F.col("week_start").alias("week"), F.lit(True).alias("now")).union(reported.select("week_start", "prev_week", F.lit(False)))
    of_week = lambda column, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0))
    measures = [of_week(column, now).alias(f"{column}_{side}") for column in ("revenue", "income", "sessions") for side, now in (("current", True), ("previous", False))]
    cells = materialize(cells.join(F.broadcast(sides), "week").groupBy("week_start", *DRIVERS).agg(*measures))

    sums = lambda *columns: [F.sum(f"{c}_{side}").alias(f"{c}_{side}") for c in columns for side in ("current", "previous")]
    whole = cells.groupBy("week_start").agg(*(F.round(F.sum(f"revenue_{side}"), 2).alias(f"whole_{side}") for side in ("current", "previous")))
    share = lambda column: F.greatest(*(F.round(f"{column}_{side}", 2).cast("double") / F.greatest(F.col(f"whole_{side}").cast("double"), F.lit(1.0)) for side in ("current", "previous"))) * 100
    for driver in DRIVERS:
        large = cells.groupBy("week_start", driver).agg(*sums("income")).join(F.broadcast(whole), "week_start").where(share("income") >= least_share)
        # A week has at most 40 values with a twentieth of its own or the earlier week's revenue.
        large = F.broadcast(large.select("week_start", F.col(driver).alias("value")))
        cells = cells.withColumnRenamed(driver, "_any").withColumn("value", F.col("_any")).join(large.withColumn(driver, F.col("value")), ["week_start", "value"], "left").drop("_any", "value")

    sets = [["week_start", *fixed] for size in (1, 2, 3) for fixed in combinations(DRIVERS, size)]
    combined = cells.groupingSets(sets, "week_start", *DRIVERS).agg(*sums("revenue", "sessions"), *(F.grouping(d).alias(f"open_{d}") for d in DRIVERS))
    for driver in DRIVERS:  # NULL without being left open: one of the values taken out
        combined = combined.where((F.col(f"open_{driver}") == 1) | F.col(driver).isNotNull())
    combined = combined.join(F.broadcast(whole), "week_start").where(share("revenue") >= least_share)
    current, previous = (F.round(f"revenue_{side}", 2) for side in ("current", "previous"))
    change = (F.col("whole_current") - F.col("whole_previous")).cast("double")
    return combined.select(
        "week_start", *DRIVERS, current.cast("double").alias("revenue_current"), previous.cast("double").alias("revenue_previous"),
        (current - previous).cast("double").alias("revenue_delta"), (F.try_divide((current - previous).cast("double"), change) * 100).alias("share_of_change_pct"),
        F.col("sessions_current").cast("long").alias("sessions_current"), F.col("sessions_previous").cast("long").alias("sessions_previous"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
REVENUE_DRIVERS_SQL = f"""
WITH v AS (
  SELECT CAST(date_trunc('week', session_date) AS DATE) AS week, coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)') AS channel,
    coalesce(device, '(not set)') AS device, coalesce(country, '(not set)') AS country, CAST(revenue AS DECIMAL(38, 9)) AS revenue
  FROM ({SESSIONS_SQL})
),
s AS (
  SELECT w.week_start, v.*, v.week = w.week_start AS now
  FROM ({COMPLETE_WEEKS_SQL}) w JOIN v ON v.week = w.week_start OR v.week = w.prev_week WHERE w.week_idx > 1
),
c AS (
  SELECT week_start, channel, device, country, grouping(channel, device, country) AS open,
    round(coalesce(sum(revenue) FILTER (WHERE now), 0), 2) AS a, round(coalesce(sum(revenue) FILTER (WHERE NOT now), 0), 2) AS b,
    count(*) FILTER (WHERE now) AS sessions_current, count(*) FILTER (WHERE NOT now) AS sessions_previous
  FROM s GROUP BY GROUPING SETS ((week_start), (week_start, channel), (week_start, device), (week_start, country), (week_start, channel, device),
    (week_start, channel, country), (week_start, device, country), (week_start, channel, device, country))
),
t AS (SELECT week_start, CAST(a AS DOUBLE) AS ta, CAST(b AS DOUBLE) AS tb, CAST(a - b AS DOUBLE) AS change FROM c WHERE open = 7)
SELECT week_start, channel, device, country, CAST(a AS DOUBLE) AS revenue_current, CAST(b AS DOUBLE) AS revenue_previous,
  CAST(a - b AS DOUBLE) AS revenue_delta, CASE WHEN change <> 0 THEN CAST(a - b AS DOUBLE) / change * 100 END AS share_of_change_pct,
  sessions_current, sessions_previous
FROM c JOIN t USING (week_start)
WHERE open < 7 AND greatest(CAST(a AS DOUBLE) / greatest(ta, 1), CAST(b AS DOUBLE) / greatest(tb, 1)) * 100 >= 5
"""
