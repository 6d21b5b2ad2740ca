"""The fact sheet, brief scores and model scorecard on small made-up rows."""

from __future__ import annotations

import datetime as dt

from weekscope.operators import briefs, fact_sheet

WEEK = dt.date(2025, 3, 3)


def test_fact_sheet_lines(spark):
    kpis = spark.createDataFrame(
        [(WEEK, "conversion_rate", 1.234, 1.2, 2.8), (WEEK, "revenue", 12345.6, 20000.0, -38.3), (WEEK, "users", 10.0, 10.0, 0.0), (WEEK, "aov", None, 9.5, None), (WEEK, "new_user_share", 5.0, 4.0, 25.0)],
        "week_start date, kpi string, current double, previous double, change_pct double")
    caveats = spark.createDataFrame([(WEEK, ["Few orders", "One day is missing"])], "week_start date, data_caveats array<string>")
    notes = spark.createDataFrame([(2, "Campaign is often unknown"), (1, "Few orders")], "note_order int, note string")
    lines = sorted(fact_sheet.fact_sheet(kpis, caveats, notes, most_remarks=3).drop("week_start").collect(), key=lambda r: r[:2])
    assert [tuple(r) for r in lines] == [
        ("figures", 1, "Sales", "$12,346", "$20,000", "down 38.3 %"), ("figures", 3, "Value of an order", "-", "$9.50", None),
        ("figures", 4, "Visitors", "10", "10", "unchanged"), ("figures", 7, "Visits with an order", "1.23 %", "1.20 %", "up 2.8 %"),
        ("remarks", 1, "Few orders", None, None, None), ("remarks", 2, "One day is missing", None, None, None),
        ("remarks", 3, "Campaign is often unknown", None, None, None)]
    assert fact_sheet.fact_sheet(kpis, caveats.limit(0), notes.limit(0)).filter("section = 'remarks'").count() == 0


def test_scorecard_leaves_out_weeks_a_question_does_not_apply_to(spark):
    columns = ("run_id string, model string, week_start date, status string, attempts int, first_try_pass boolean, invented_numbers_first_try long, format_failures long, "
               "tracking_flag_respected boolean, action_on_placeholder boolean, calendar_used boolean, latency_s double, prompt_tokens long, completion_tokens long")
    rows = [("r", "m", WEEK, "validated", 1, True, 0, 0, True, False, None, 10.0, 100, 50), ("r", "m", WEEK, "validated", 2, False, 3, 0, None, True, None, 20.0, 100, None),
            ("r", "m", WEEK, "fallback", 3, False, None, 3, False, False, None, None, 300, 150)]
    card = briefs.model_scorecard(spark.createDataFrame(rows, columns)).first().asDict()
    assert card == {"model": "m", "weeks": 3, "briefs_used_pct": 66.7, "used_at_once_pct": 33.3, "weeks_on_fallback": 1, "unreadable_replies": 3, "invented_numbers": 1.5,
                    "tracking_doubts_kept_pct": 50.0, "events_mentioned_pct": None, "weeks_acting_on_placeholders": 1, "seconds": 15.0, "tokens": 300.0}
