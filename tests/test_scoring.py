"""The whole way from the event log to scores: training, batch and request scoring, and the nightly run."""

from __future__ import annotations

import os

import pytest

from betsentry import jobs
from betsentry.plans import risk_model


def test_requests_get_the_scores_of_the_batch(spark, sf0001):
    batch = {r.customer_id: r for r in jobs.batch_scores(spark, sf0001).collect()}
    answers = jobs.score_requested_customers(spark, sf0001).collect()
    assert len(answers) == jobs.score_requests_table(spark, sf0001).count()
    known = [r for r in answers if r.customer_id in batch]
    assert known and all((r.score, r.prediction) == (batch[r.customer_id].score, batch[r.customer_id].prediction) for r in known)
    assert all(r.score is None and r.prediction is None for r in answers if r.customer_id not in batch)
    flagged = {r.customer_id for r in jobs.predicted_high_risk(spark, sf0001).collect()}
    assert flagged == {c for c, r in batch.items() if r.score > 0.5}
