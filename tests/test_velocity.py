"""Deposit bursts: the windowed job against a day-by-day scan in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from betsentry import jobs


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_velocity_matches_brute_force(spark, folder_fixture, request):
    data = request.getfixturevalue(folder_fixture)
    t = jobs.typed(spark, data)
    deps = t.where(
        (F.col("event_type") == "deposit") & F.col("customer_id").isNotNull() & F.col("date").isNotNull()
    ).select("customer_id", "date", F.col("deposit_amount").cast("double").alias("a")).collect()
    by_day: dict = defaultdict(lambda: [0, 0.0])
    for r in deps:
        by_day[(r.customer_id, r.date)][0] += 1
        by_day[(r.customer_id, r.date)][1] += r.a or 0.0
    best: dict = {}
    for (c, day) in by_day:
        n = a = 0
        for k in range(7):
            v = by_day.get((c, day - dt.timedelta(days=k)))
            if v:
                n += v[0]
                a += v[1]
        cur = best.get(c, (0, 0.0))
        best[c] = (max(cur[0], n), max(cur[1], a))
    got = {r.customer_id: (r.max_deposits_in_span, r.max_deposited_in_span)
           for r in jobs.rolling_deposit_velocity(spark, data).collect()}
    assert got.keys() == best.keys()
    for c, (n, a) in best.items():
        assert got[c][0] == n
        assert got[c][1] == pytest.approx(a, abs=1e-6)
