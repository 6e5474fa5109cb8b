"""Erasing customers leaves the log and every table made from it without them, and all else as it was."""

from __future__ import annotations

import os
import uuid

import pytest

from betsentry import jobs
from betsentry.plans import erasure
from betsentry.session import read_table


def test_the_log_is_not_shuffled_to_erase_few_customers(spark, sf0001, monkeypatch):
    plans, write = {}, erasure.replace_table
    monkeypatch.setattr(erasure, "replace_table", lambda rows, name, *rest: plans.update({name: rows._jdf.queryExecution().toString()}) or write(rows, name, *rest))
    # Long lists of requests look too large to be sent to every executor.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        log, accounts = jobs.events(spark, sf0001), read_table(spark, sf0001, "accounts")
        erasure.erase_customers(log, accounts, accounts.limit(5), f"erased_{uuid.uuid4().hex}")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["event_log"] and "SortMergeJoin" not in plans["event_log"]
