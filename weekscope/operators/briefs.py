"""Audit of stored weekly briefs: rule-based fallback, attempt resolution, scores and model ranking.

No model is called. Stored replies are parsed, repaired, checked against the brief contract and
grounded against the week's report record; the first good attempt of each run, model and week wins,
else the rule-based brief built from the record stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.config import ACTION_PLACEHOLDERS, METRICS_BY_OWNER
from weekscope.operators.grounding import extract_numbers, ground_numbers
from weekscope.operators.kpis import reported_weeks
from weekscope.operators.replies import brief_violations, parse_replies, unique_replies, with_briefs

GROUP = ["run_id", "model", "week_start"]
MAX_ATTEMPTS = 3
PARSE_ERRORS = {
    "empty": "the reply was empty", "out_of_tokens": "the reply ran out of tokens before it held any text",
    "no_json": "the reply held no JSON object", "bad_json": "the reply's JSON can't be read",
}
BRIEF_TYPE = (
    "struct<headline:string,executive_summary:array<string>,"
    "what_changed:array<struct<title:string,detail:string,severity:string>>,likely_drivers:array<string>,"
    "risks:array<string>,actions:array<struct<action:string,why:string,owner:string,priority:string,evidence:string>>,"
    "data_caveats:array<string>>"
)


def num_text(c: Column) -> Column:
    """A report number as text: whole numbers without decimals, others with up to two."""
    r = F.round(c, 2)
    frac = F.regexp_replace(F.regexp_replace(F.format_string("%.2f", r), "0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit("n/a")).otherwise(frac)


def _segment(signal: Column) -> Column:
    return F.when(signal["dimension"] == "total", F.lit("all traffic")).otherwise(F.concat_ws(": ", signal["dimension"], signal["dimension_value"]))


def _moved(signal: Column) -> Column:
    """What a signal saw, as "now 120 after 80, +50.0% on the week"."""
    return F.concat(F.lit("now "), num_text(signal["current_value"]), F.lit(" after "), num_text(signal["previous_value"]),
                    F.lit(", "), num_text(signal["change_pct"]), F.lit("% on the week"))


def _owner(signal: Column) -> Column:
    """Who looks into a signal: whoever can change the metric, or the tracking team if the data may be wrong."""
    metric = signal["metric"]
    owner = F.lit("Performance marketing")
    for team, metrics in METRICS_BY_OWNER.items():
        owner = F.when(metric.isin(metrics), F.lit(team)).otherwise(owner)
    return F.when(F.coalesce(signal["check_tracking"], F.lit(False)), F.lit("Analytics & tracking")).otherwise(owner)


def fallback_briefs(payloads: DataFrame) -> DataFrame:
    """A brief per reported week made by rules from the week's report record alone.

    It leads with the strongest signal, gives the two main figures, lists up to four signals and asks one team to
    look into each of the first three risks. A week without signals says so.
    """
    signals = F.concat(
        F.transform("anomalies.risks", lambda s: F.struct(s.alias("signal"), s["severity"].alias("severity"))),
        F.transform("anomalies.opportunities", lambda s: F.struct(s.alias("signal"), F.lit("positive").alias("severity"))),
    )
    week = payloads.select("week_start", "kpis", signals.alias("signals"), F.col("anomalies.risks").alias("found"), F.col("data_quality.notes").alias("notes"))
    lead = F.get("signals", 0)["signal"]

    def figure(kpi: str, name: str, unit: str = "") -> Column:
        value = F.col("kpis")[kpi]
        return F.concat(F.lit(f"{name}: "), num_text(value["current"]), F.lit(f"{unit}, before that "), num_text(value["previous"]), F.lit(f"{unit}."))

    def task(signal: Column) -> Column:
        return F.struct(
            F.concat(F.lit("Find the cause of the change in "), signal["metric_label"], F.lit(" for "), _segment(signal)).alias("action"),
            F.concat(F.lit("It is the kind of change marked "), signal["severity"]).alias("why"),
            _owner(signal).alias("owner"),
            F.when(signal["severity"] == "critical", F.lit("high")).otherwise(F.lit("medium")).alias("priority"),
            _moved(signal).alias("evidence"),
        )

    calm_change = F.struct(F.lit("Nothing stood out").alias("title"), F.lit("All segments stayed near their usual level").alias("detail"), F.lit("watch").alias("severity"))
    calm_task = F.struct(F.lit("Keep the present plan").alias("action"), F.lit("No segment needs a decision").alias("why"),
                         F.lit("Performance marketing").alias("owner"), F.lit("low").alias("priority"), figure("revenue", "Revenue").alias("evidence"))
    changes = F.transform(F.slice("signals", 1, 4), lambda s: F.struct(
        F.concat_ws(", ", s["signal"]["metric_label"], _segment(s["signal"])).alias("title"), _moved(s["signal"]).alias("detail"), s["severity"].alias("severity")))
    none = F.array().cast("array<string>")
    brief = F.struct(
        F.coalesce(F.concat(lead["metric_label"], F.lit(", "), _segment(lead), F.lit(": "), _moved(lead)), F.lit("A week without unusual changes")).alias("headline"),
        F.array(figure("revenue", "Revenue"), figure("conversion_rate", "Visits that ended in an order", "%")).alias("executive_summary"),
        F.when(F.size("signals") > 0, changes).otherwise(F.array(calm_change)).alias("what_changed"),
        none.alias("likely_drivers"), none.alias("risks"),
        F.when(F.size("found") > 0, F.transform(F.slice("found", 1, 3), task)).otherwise(F.array(calm_task)).alias("actions"),
        F.slice("notes", 1, 4).alias("data_caveats"),
    ).cast(BRIEF_TYPE)
    return week.select("week_start", brief.alias("brief")).withColumn("brief_json", F.to_json("brief"))


def assess_replies(replies: DataFrame, allowed: DataFrame) -> DataFrame:
    """One row per distinct reply: parse result, contract check, number check and whether it is good."""
    uniq = unique_replies(replies)
    checked = with_briefs(parse_replies(uniq)).withColumn("violations", F.when(F.col("ok"), brief_violations(F.col("brief"), F.col("kinds"))))
    numbers = extract_numbers(uniq, keys=("reply_id", "week_start"))
    grounded = ground_numbers(uniq, numbers, allowed)
    valid = F.col("ok") & (F.size("violations") == 0)
    return (
        checked.drop("brief_text", "kinds", "brief_norm_json")
        .withColumn("valid", valid)
        .join(grounded, "reply_id", "left")
        .withColumn("good", F.col("valid") & F.coalesce(F.col("passed"), F.lit(False)))
    )


def resolve_attempts(assessed: DataFrame) -> DataFrame:
    """Per run, model and week: the first good attempt, else the fallback, with summed cost."""
    w = Window.partitionBy(*GROUP)
    chosen = assessed.withColumn("validated_attempt", F.min(F.when(F.col("good"), F.col("attempt"))).over(w))
    used = chosen.filter(F.col("validated_attempt").isNull() | (F.col("attempt") <= F.col("validated_attempt")))
    return used.groupBy(*GROUP).agg(
        F.when(F.max("validated_attempt").isNotNull(), F.lit("validated")).otherwise(F.lit("fallback")).alias("status"),
        F.max("validated_attempt").cast("int").alias("validated_attempt"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.sum("latency_s").alias("latency_s"),
        F.sum("prompt_tokens").cast("long").alias("prompt_tokens"),
        F.sum("completion_tokens").cast("long").alias("completion_tokens"),
        F.count_if(~(F.col("ok") & F.coalesce(F.col("valid"), F.lit(False)))).cast("int").alias("format_failures"),
        F.max(F.when(F.col("attempt") == 1, F.struct("good", F.when(F.col("ok"), F.size("invalid")).alias("invalid")))).alias("first"),
        F.max_by(F.when(F.col("good"), F.col("brief")), F.when(F.col("good"), F.col("attempt"))).alias("validated_brief"),
    ).select(*GROUP, "status", "validated_attempt", "attempts", "latency_s", "prompt_tokens", "completion_tokens",
             "format_failures", F.coalesce(F.col("first.good"), F.lit(False)).alias("first_try_pass"),
             F.col("first.invalid").cast("int").alias("invented_numbers_first_try"), "validated_brief")


def brief_retries(assessed: DataFrame, weeks: DataFrame) -> DataFrame:
    """Unusable briefs of reported weeks with an attempt left, and the correction to send to the model.

    The last attempt counts. Its ``problem`` is the ``format``, or else the ``numbers`` that the week's record doesn't
    back: these are listed with the text around each.
    """
    fields = ["attempt", "reply_id", "error", "valid", "violations", "invalid", "contexts"]
    last = assessed.groupBy(*GROUP).agg(
        F.bool_or("good").alias("usable"), F.max_by(F.struct(*fields), F.struct("attempt", "reply_id")).alias("last"))
    # One row for each reported week: broadcast.
    open_briefs = last.filter(~F.col("usable") & (F.col("last.attempt") < MAX_ATTEMPTS)).join(
        F.broadcast(reported_weeks(weeks).select("week_start")), "week_start", "left_semi").select(*GROUP, "last.*")
    numbers = F.col("valid")
    none = F.array().cast("array<string>")
    error = F.coalesce(*[F.when(F.col("error") == k, F.lit(f"{k}: {text}")) for k, text in PARSE_ERRORS.items()])
    quoted = F.zip_with("invalid", "contexts", lambda n, c: F.concat(F.lit('"'), n, F.lit('" in "'), c, F.lit('"')))
    wrong = F.when(numbers, F.concat(F.lit("The week's data don't hold these numbers: "), F.array_join(quoted, "; "))).otherwise(
        F.concat(F.lit("The brief can't be used: "), F.coalesce(error, F.array_join("violations", "; "))))
    return open_briefs.select(
        *GROUP, "reply_id", (F.col("attempt") + 1).cast("int").alias("next_attempt"),
        F.when(numbers, F.lit("numbers")).otherwise(F.lit("format")).alias("problem"),
        F.when(numbers, F.col("invalid")).otherwise(none).alias("invented"),
        F.when(numbers, F.col("contexts")).otherwise(none).alias("contexts"),
        F.concat(wrong, F.lit(". Please send the complete JSON object again.")).alias("message"))


def score_briefs(resolved: DataFrame, payloads: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Scores each chosen brief: trust (first-try pass, invented numbers), format, tracking, placeholders, calendar."""
    # Fallbacks and report context are one row per week (bounded by the calendar): broadcast.
    chosen = resolved.join(F.broadcast(fallbacks.select("week_start", F.col("brief").alias("fallback_brief"))), "week_start", "left").withColumn(
        "brief", F.coalesce(F.col("validated_brief").cast(BRIEF_TYPE), F.col("fallback_brief")))
    flagged = (
        F.exists(F.col("anomalies.risks"), lambda a: F.coalesce(a["check_tracking"], F.lit(False)))
        | F.exists(F.col("anomalies.opportunities"), lambda a: F.coalesce(a["check_tracking"], F.lit(False)))
        | F.exists(F.col("products.high_interest_low_conversion"), lambda a: F.coalesce(a["check_tracking"], F.lit(False)))
    )
    ctx = payloads.select("week_start", flagged.alias("tracking_flagged"), F.col("calendar_events.this_week").alias("events"))
    joined = chosen.join(F.broadcast(ctx), "week_start", "left")
    text = F.lower(F.to_json("brief"))
    respected = F.exists(F.col("brief.actions"), lambda a: a["owner"] == "Analytics & tracking") | F.exists(
        F.coalesce(F.col("brief.data_caveats"), F.array().cast("array<string>")), lambda c: F.contains(F.lower(c), F.lit("track")))
    actions_text = F.lower(F.to_json(F.col("brief.actions")))
    on_placeholder = F.lit(False)
    for p in ACTION_PLACEHOLDERS:
        on_placeholder = on_placeholder | F.contains(actions_text, F.lit(p))
    first_words = F.transform(F.coalesce("events", F.array().cast("array<string>")), lambda e: F.get(F.split(F.lower(F.element_at(F.split(e, ": ", 2), -1)), r"\s+"), 0))
    calendar_used = F.when(F.size("events") > 0, F.exists(first_words, lambda w: F.contains(text, w)))
    return joined.select(
        *GROUP, "status", "attempts", "first_try_pass", "invented_numbers_first_try", "format_failures",
        F.when(F.coalesce("tracking_flagged", F.lit(False)), respected).alias("tracking_flag_respected"),
        on_placeholder.alias("action_on_placeholder"), calendar_used.alias("calendar_used"),
        "latency_s", "prompt_tokens", "completion_tokens",
    )


def model_scorecard(scores: DataFrame) -> DataFrame:
    """How each model did over all weeks that it was asked for.

    Three questions in turn: could its briefs be used, could they be trusted, and what did they take? Shares are in
    percent of the weeks that the question applies to; a share or mean over no weeks is NULL.
    """
    share = lambda met: F.round(100 * F.avg(met.cast("int")), 1)
    mean = lambda column: F.round(F.avg(column), 1)
    usable = {
        "briefs_used_pct": share(F.col("status") == "validated"),
        "used_at_once_pct": share(F.col("first_try_pass")),
        "weeks_on_fallback": F.count_if(F.col("status") == "fallback"),
        "unreadable_replies": F.sum("format_failures").cast("long"),
    }
    trusted = {
        "invented_numbers": mean("invented_numbers_first_try"),
        "tracking_doubts_kept_pct": share(F.col("tracking_flag_respected")),
        "events_mentioned_pct": share(F.col("calendar_used")),
        "weeks_acting_on_placeholders": F.count_if("action_on_placeholder"),
    }
    taken = {"seconds": mean("latency_s"), "tokens": mean(F.col("prompt_tokens") + F.col("completion_tokens"))}
    return scores.groupBy("model").agg(F.count("*").alias("weeks"), *(c.alias(name) for name, c in (usable | trusted | taken).items()))


def best_model(resolved: DataFrame) -> DataFrame:
    """The primary model: highest validated share, then fewest invented numbers at first try, then name."""
    per_model = resolved.groupBy("model").agg(
        (F.avg((F.col("status") == "validated").cast("double")) * 100.0).alias("validated_pct"),
        F.avg("invented_numbers_first_try").alias("invented_first_try_avg"),
    )
    return per_model.orderBy(F.desc("validated_pct"), F.asc_nulls_last("invented_first_try_avg"), F.asc("model")).limit(1)
