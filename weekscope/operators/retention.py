"""Cohorts: what the new visitors of each week do in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.operators.marts import DIM_USERS_SQL
from weekscope.operators.sessions import SESSIONS_SQL


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Per cohort (new visitors by the week of their first visit) and week since then: visitors, buyers and revenue.

    Visits are summed per visitor and week first, and both this and the visitors' first weeks group by visitor, so a
    very active visitor brings few rows to the join.
    """
    known = sessions.filter(F.col("user_pseudo_id").isNotNull())
    cohorts = known.groupBy("user_pseudo_id").agg(
        F.trunc(F.min("session_date"), "week").alias("cohort_week"), F.min("session_number").alias("first_number"),
    ).filter("first_number = 1").drop("first_number")
    weeks = known.groupBy("user_pseudo_id", F.trunc("session_date", "week").alias("week_start")).agg(
        F.max(F.col("transactions") > 0).alias("bought"), F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("spent"))
    week_no = F.floor(F.date_diff("week_start", "cohort_week") / 7).cast("int")
    found = weeks.join(cohorts, "user_pseudo_id").groupBy("cohort_week", week_no.alias("week_no")).agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("bought").alias("buyers"),
        F.round(F.sum("spent"), 2).cast("double").alias("revenue"))
    # Every visitor of a cohort has a visit in the cohort's own week. One row for each week: broadcast.
    sizes = found.filter("week_no = 0").select("cohort_week", F.col("visitors").alias("cohort_size"))
    return found.join(F.broadcast(sizes), "cohort_week").select(
        "cohort_week", "week_no", "cohort_size", "visitors", "buyers", "revenue",
        F.round(F.col("visitors") / F.col("cohort_size") * 100, 1).alias("retention_pct"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
COHORT_RETENTION_SQL = f"""
WITH u AS (
  SELECT user_pseudo_id, date_trunc('week', first_seen)::DATE AS cohort_week FROM ({DIM_USERS_SQL})
  WHERE new_in_window AND user_pseudo_id IS NOT NULL
),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY 1)
SELECT cohort_week, CAST((date_trunc('week', session_date)::DATE - cohort_week) // 7 AS INTEGER) AS week_no, cohort_size,
  count(DISTINCT user_pseudo_id) AS visitors,
  count(DISTINCT CASE WHEN transactions > 0 THEN user_pseudo_id END) AS buyers,
  round(CAST(sum(CAST(revenue AS DECIMAL(38, 9))) AS DOUBLE), 2) AS revenue,
  round(count(DISTINCT user_pseudo_id) / any_value(cohort_size) * 100, 1) AS retention_pct
FROM ({SESSIONS_SQL}) JOIN u USING (user_pseudo_id) JOIN size USING (cohort_week)
GROUP BY ALL
"""
