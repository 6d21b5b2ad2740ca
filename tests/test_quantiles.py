"""Exact grouped quantiles against numpy on skewed, tied and tiny groups."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from weekscope.functions.quantiles import approx_quantile, exact_quantile


def _numpy(rows, q):
    out = {}
    for g in sorted({g for g, _ in rows}):
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            out[g] = (len(vals), float(np.quantile(np.array(vals, dtype=float), q)))
    return out


@pytest.mark.parametrize("q", [0.0, 0.25, 0.75, 0.9, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    rng = np.random.default_rng(7)
    # One hot group holding most rows, heavy ties, a single-row group and NULL values.
    rows = [("hot", float(x)) for x in rng.integers(0, 500, 20000)]
    rows += [("ties", 5.0)] * 50 + [("ties", 7.0)] * 3
    rows += [("one", 3.25), ("nulls", None), ("nulls", 1.0), ("nulls", 2.0)]
    rows += [("money", round(float(x), 2)) for x in rng.gamma(2.0, 40.0, 3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.quantile) for r in exact_quantile(df, ["g"], "v", q).collect()}
    want = _numpy(rows, q)
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert abs(got[g][1] - want[g][1]) < 1e-9, g


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)), min_size=1, max_size=60),
       st.sampled_from([0.1, 0.5, 0.75, 0.9]))
def test_exact_quantile_property(spark, rows, q):
    data = [(g, float(v)) for g, v in rows]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: (r.n, r.quantile) for r in exact_quantile(df, ["g"], "v", q).collect()}
    want = _numpy(data, q)
    assert {g: (n, round(x, 9)) for g, (n, x) in got.items()} == {g: (n, round(x, 9)) for g, (n, x) in want.items()}


def test_approx_quantile_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(100, 30, 50000)
    df = spark.createDataFrame([("w", float(x)) for x in vals], "g string, v double")
    est = approx_quantile(df, ["g"], "v", 0.75).first()["quantile"]
    rank = (vals < est).sum()
    assert abs(rank - 0.75 * (len(vals) - 1)) <= 0.01 * len(vals)
