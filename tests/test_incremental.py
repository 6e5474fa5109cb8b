"""Incremental merges equal a full recompute over the combined log."""

from __future__ import annotations

from betsentry import jobs
from betsentry.plans import incremental


def test_upsert_reads_only_the_days_of_the_batch(spark, sf0001):
    log = jobs.typed(spark, sf0001)
    dated = incremental.touched_groups(log.where("date = '2024-03-05'"))
    near = incremental.events_near(log, dated)
    assert "EqualTo(date,2024-03-05)" in near._jdf.queryExecution().executedPlan().toString()
    assert near.count() == log.where("date = '2024-03-05'").count() > 0
    undated = dated.unionByName(dated.selectExpr("customer_id", "CAST(NULL AS DATE) AS date", "null_key_kind"))
    assert incremental.events_near(log, undated).count() == log.where("date = '2024-03-05' OR date IS NULL").count()
    assert incremental.events_near(log, dated.where("false")).isEmpty()
