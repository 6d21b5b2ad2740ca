"""Cohorts, channel credit and revenue differences against DuckDB SQL that pairs and ranks rows plainly."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from weekscope.operators import attribution, reconciliation, retention
from weekscope.plans import weekly

CASES = [
    (weekly.run_cohort_retention, retention.COHORT_RETENTION_SQL),
    (weekly.run_channel_attribution, attribution.CHANNEL_ATTRIBUTION_SQL),
    (weekly.run_revenue_reconciliation, reconciliation.REVENUE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=["cohorts", "channels", "differences"])
def test_matches_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, duck, tol=1e-7)
