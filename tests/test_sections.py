"""Which brief a week's look-up serves."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from weekscope.operators.briefs import BRIEF_TYPE
from weekscope.plans.weekly import served_briefs


def test_the_best_models_latest_run_is_served_if_it_passed(spark):
    weeks = [dt.date(2025, 9, day) for day in (1, 8, 15)]

    def brief(column: str):
        return F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("headline"), *[
            F.lit(None).alias(c) for c in ("executive_summary", "what_changed", "likely_drivers", "risks", "actions", "data_caveats")]).cast(BRIEF_TYPE))

    # Made-up headlines: model "a" is validated more often than "b"; its run 2 failed in the second week.
    rows = [("1", "a", weeks[0], "early"), ("2", "a", weeks[0], "late"), ("1", "a", weeks[1], "outdated"), ("2", "a", weeks[1], None),
            ("1", "b", weeks[1], "other model"), ("1", "b", weeks[2], None)]
    resolved = spark.createDataFrame(rows, "run_id string, model string, week_start date, headline string").select(
        "run_id", "model", "week_start", F.when(F.col("headline").isNotNull(), "validated").otherwise("fallback").alias("status"),
        F.lit(0).alias("invented_numbers_first_try"), brief("headline").alias("validated_brief"))
    fallbacks = spark.createDataFrame([(w, "by rules") for w in weeks], "week_start date, headline string").select("week_start", brief("headline").alias("brief"))
    served = served_briefs(SimpleNamespace(resolved=resolved, fallbacks=fallbacks)).select("week_start", "status", "brief.headline").collect()
    assert sorted(map(tuple, served)) == [(weeks[0], "validated", "late"), (weeks[1], "fallback", "by rules"), (weeks[2], "fallback", "by rules")]
