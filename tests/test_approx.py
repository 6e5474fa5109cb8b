"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from betsentry import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_customers_within_five_percent(spark, folder):
    data = os.path.join(data_root(), folder)
    t = jobs.typed(spark, data)
    exact = {
        r.date: r.n
        for r in t.where(F.col("event_type").isin("bet", "deposit", "withdrawal")
                         & F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {r.date: r.active_customers for r in jobs.daily_active_customers_approx(spark, data).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_monthly_bettors_within_five_percent(spark, sf001):
    t = jobs.typed(spark, sf001)
    bets = t.where((F.col("event_type") == "bet") & F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    exact = {
        (r.y, r.m): r.n
        for r in bets.groupBy(F.year("date").alias("y"), F.month("date").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {(r.year, r.month): r.bettors for r in jobs.monthly_distinct_bettors_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wager_percentiles_rank_within_one_percent(spark, folder):
    data = os.path.join(data_root(), folder)
    t = jobs.typed(spark, data)
    stakes: dict = {}
    for r in t.where((F.col("event_type") == "bet") & F.col("wager_amount").isNotNull()).select(
        "game_type", F.col("wager_amount").cast("double").alias("w")
    ).collect():
        stakes.setdefault(r.game_type, []).append(r.w)
    got = jobs.wager_percentiles_by_game_approx(spark, data).collect()
    assert {r.game_type for r in got} == set(stakes)
    for r in got:
        values = sorted(stakes[r.game_type])
        n = len(values)
        assert r.bets == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            # Ranks (1-based) held by the returned value; any of them may count.
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= max(1, 0.01 * n)
