"""Jobs that audit stored text-model replies against the weekly report records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weekscope.operators import briefs, grounding, replies
from weekscope.plans.context import WeeklyContext
from weekscope.sources import history as store
from weekscope.sources.readers import read_table
from weekscope.storage import dataset_store


def run_parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.parse_replies(read_table(spark, data_dir, "brief_replies")).select("reply_id", "ok", "error", "brief_json")


def run_normalise_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = replies.parse_replies(read_table(spark, data_dir, "brief_replies"))
    return replies.normalise_briefs(parsed).select("reply_id", "run_id", "model", "week_start", "attempt", "brief", "brief_norm_json")


def run_check_brief_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = replies.parse_replies(read_table(spark, data_dir, "brief_replies"))
    checked = replies.check_brief_contract(replies.normalise_briefs(parsed))
    return checked.select("reply_id", "valid", "n_violations")


def run_extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of every stored reply row (copies included, as stored)."""
    return grounding.extract_numbers(read_table(spark, data_dir, "brief_replies")).select(
        "reply_id", "pos", "text", "value", "decimals", "suffix")


def run_allowed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeeklyContext(spark, data_dir).allowed


def run_ground_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = WeeklyContext(spark, data_dir)
    uniq = replies.unique_replies(ctx.replies)
    numbers = grounding.extract_numbers(uniq, keys=("reply_id", "week_start"))
    return grounding.ground_numbers(uniq, numbers, ctx.allowed).drop("contexts")


def run_fallback_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeeklyContext(spark, data_dir).fallbacks


RESOLVED_COLUMNS = ["run_id", "model", "week_start", "status", "validated_attempt", "attempts", "latency_s",
                    "prompt_tokens", "completion_tokens"]


def run_resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved attempts; the stored audit history is replaced for each run and model."""
    resolved = WeeklyContext(spark, data_dir).resolved.select(*RESOLVED_COLUMNS)
    path = os.path.join(dataset_store(spark, data_dir), "history", "audit")
    return store.store_run(spark, path, resolved, resolved.select("run_id", "model"), keys=("run_id", "model"))


def run_brief_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Briefs that a model should write again, each with the correction to send."""
    ctx = WeeklyContext(spark, data_dir)
    return briefs.brief_retries(ctx.assessed, ctx.weeks)


def run_score_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeeklyContext(spark, data_dir).scores


def run_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return briefs.model_scorecard(WeeklyContext(spark, data_dir).scores)


def run_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return briefs.best_model(WeeklyContext(spark, data_dir).resolved)


def trace_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brief field of every number in the stored replies, and whether the week's data supports it."""
    ctx = WeeklyContext(spark, data_dir)
    return grounding.trace_numbers(replies.parse_replies(ctx.replies).where("ok"), ctx.allowed)
