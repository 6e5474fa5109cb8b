"""Retraining, early-warning backtests and explained scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from betsentry import jobs
from betsentry.operators.features import MODEL_FEATURES, features_at
from betsentry.plans import model_upkeep


def test_snapshot_knows_nothing_later(spark, sf0001):
    day, horizon = dt.date(2024, 6, 30), 90
    events = jobs.typed(spark, sf0001)
    got = model_upkeep.unflagged_customers(events, day, horizon).collect()
    flags = events.where("event_type = 'flagged_high_risk' AND date IS NOT NULL").select("customer_id", "date").collect()
    past = {r.customer_id for r in flags if r.date <= day}
    soon = {r.customer_id for r in flags if day < r.date <= day + dt.timedelta(days=horizon)}
    known = {r.customer_id for r in jobs.customer_features_as_of(spark, sf0001, str(day)).collect()}
    assert {r.customer_id: r.label for r in got} == {c: int(c in soon) for c in known - past}
    earlier = model_upkeep.unflagged_customers(events.where(F.col("date") <= F.lit(day)), day, horizon).drop("label").collect()
    assert sorted(earlier) == sorted(r[:-1] for r in got)


def test_backtest_sums_up_the_activity_once_for_all_days(spark, sf0001, monkeypatch):
    asked = []
    monkeypatch.setattr(model_upkeep, "features_at", lambda events, days: asked.append(days) or features_at(events, days))
    assert len(jobs.backtest_early_warning(spark, sf0001).collect()) == 3
    # The cut-off days, and the days 90 days before them.
    assert [len(days) for days in asked] == [6]


def test_effects_explain_the_score(spark, sf0001):
    features = jobs.corrected_features(spark, sf0001)
    # Labels made up for the test: many deposits mean risk, nothing else does.
    cut = features.approxQuantile("total_deposit_amt", [0.7], 0.0)[0]
    training = features.select("customer_id", *MODEL_FEATURES, (F.col("total_deposit_amt") > cut).cast("int").alias("label")).checkpoint()
    lookup = jobs.risk_model.default_lookup("unused")
    model = jobs.SavedModel(model_upkeep.fit_untuned(training, training), lookup)
    flagged = model.score_rows(training).where("prediction = 1")
    got = model_upkeep.explain_scores(flagged, training, model).collect()
    assert len(got) == 10 * flagged.count() > 0
    typical = training.where("label = 0").agg(F.avg("total_deposit_amt")).first()[0]
    for r in got:
        assert r.score > 0.5 and r.effect == r.score - r.typical_score
        if r.feature == "total_deposit_amt":
            assert r["rank"] == 1 and r.effect > 0 and r.typical_value == pytest.approx(typical)
        elif r["value"] == r.typical_value:
            assert r.effect == pytest.approx(0)
