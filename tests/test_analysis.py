"""Revenue drivers, inactivity visits, overlaps, baskets and merged summaries against SQL and exact values."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from weekscope.operators.baskets import BOUGHT_TOGETHER_SQL
from weekscope.operators.drivers import REVENUE_DRIVERS_SQL
from weekscope.operators.events import FCT_TRANSACTIONS_SQL
from weekscope.operators.sessions import SESSIONS_SQL
from weekscope.operators.timelines import INACTIVITY_VISITS_SQL, OVERLAPPING_VISITS_SQL
from weekscope.plans import weekly


@pytest.mark.parametrize("job, sql", [
    (weekly.explain_revenue_change, REVENUE_DRIVERS_SQL), (weekly.inactivity_visits, INACTIVITY_VISITS_SQL),
    (weekly.overlapping_visits, OVERLAPPING_VISITS_SQL), (weekly.bought_together, BOUGHT_TOGETHER_SQL),
])
def test_job_equals_sql(spark, sf_dir, duck, job, sql):
    found = job(spark, sf_dir)
    assert found.count() > 0
    assert_same_rows(found, sql, duck)


def test_audience_estimates_are_close(spark, sf_dir, duck):
    people = {}
    for channel, visitor in duck.sql(f"""SELECT DISTINCT coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)'), user_pseudo_id
                                         FROM ({SESSIONS_SQL}) WHERE user_pseudo_id IS NOT NULL AND session_date BETWEEN '2025-09-10' AND '2025-11-10'""").fetchall():
        people.setdefault(channel, set()).add(visitor)
    rows = weekly.audience_overlap(spark, sf_dir, "2025-09-10", "2025-11-10").collect()
    assert len(rows) == len(people) * (len(people) - 1) // 2
    for row in rows:
        a, b = people[row.channel_a], people[row.channel_b]
        for estimate, exact in zip(row[2:], (a | b, a & b, a - b, b - a)):
            assert abs(estimate - len(exact)) <= 0.05 * len(a | b)


def test_order_percentiles_are_within_one_percent_of_the_ranks(spark, sf_dir, duck):
    values = {}
    for week, revenue in duck.sql(f"SELECT CAST(date_trunc('week', transaction_date) AS DATE), revenue FROM ({FCT_TRANSACTIONS_SQL}) WHERE revenue > 0").fetchall():
        values.setdefault(week, []).append(revenue)
    weeks = sorted(r.week_start for r in weekly.run_complete_weeks(spark, sf_dir).collect())
    rows = {r.week_start: r for r in weekly.order_value_percentiles(spark, sf_dir).collect()}
    for i, week in enumerate(weeks[1:], 1):
        held = sorted(v for w in weeks[max(0, i - 3) : i + 1] for v in values.get(w, []))
        row = rows.pop(week)
        assert (row.weeks, row.orders) == (min(i + 1, 4), len(held))
        for percent in (25, 50, 75, 90, 99):
            rank, value = percent / 100 * len(held), row[f"p{percent}"]
            slack = max(1, 0.01 * len(held))
            assert sum(v < value for v in held) - slack <= rank <= sum(v <= value for v in held) + slack and value in held
    assert not rows
