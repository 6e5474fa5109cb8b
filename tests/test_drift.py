"""Feature drift: zero against itself, and equal to a NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from betsentry import jobs
from betsentry.operators import features


def test_no_drift_against_itself(spark, sf0001):
    f = features.customer_features_as_of(jobs.typed(spark, sf0001), "2024-12-31")
    rows = features.feature_drift(f, f).collect()
    assert len(rows) == len(features.MODEL_FEATURES)
    assert all(abs(r.psi) < 1e-12 for r in rows)


def test_drift_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(0, 1, 2000)
    b = rng.normal(0.5, 1, 1500)
    base = spark.createDataFrame([(f"a{i}", float(v)) for i, v in enumerate(a)], "customer_id string, x double")
    cur = spark.createDataFrame([(f"b{i}", float(v)) for i, v in enumerate(b)], "customer_id string, x double")
    row = features.feature_drift(base, cur, ["x"]).first()
    bounds = sorted(set(r for r in base.selectExpr("percentile_approx(x, array(0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9), 10000) AS q").first().q))
    def shares(v):
        bins = np.array([sum(x > t for t in bounds) for x in v])
        return np.array([max((bins == k).mean(), 1e-6) for k in range(len(bounds) + 1)])
    p, q = shares(a), shares(b)
    want = float(np.sum((q - p) * np.log(q / p)))
    assert row.psi == pytest.approx(want, rel=1e-9)
    assert row.baseline_mean == pytest.approx(a.mean()) and row.current_mean == pytest.approx(b.mean())
    assert row.baseline_rows == 2000 and row.current_rows == 1500
    assert not math.isnan(row.psi)
