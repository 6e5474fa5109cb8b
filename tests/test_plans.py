"""Physical plans: one shuffle for daily activity, pruned scans, no Python UDFs."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from betsentry import jobs
from betsentry.model.lookup import lookup_from_table
from betsentry.operators import balances, behaviour, daily, features, quality
from betsentry.plans import risk_model
from betsentry.sources.event_log import EVENT_SCHEMA, typed_events


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    """Shuffles a plan runs (a reused exchange is read again, not re-run)."""
    return sum(
        1 for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "ENSURE_REQUIREMENTS" in line and "ReusedExchange" not in line
    )


def test_daily_activity_is_one_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(daily.gold_daily_activity(jobs.typed(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One shuffle of the events; the spreading of huge flag fan-outs reuses it.
    assert shuffles(plan) == 1


def test_feature_table_shuffles_events_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(features.customer_features(jobs.typed(spark, sf001), corrected=True))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Events by (customer, day); daily groups by customer; register rows by customer.
    assert shuffles(plan) <= 3


@pytest.mark.parametrize(
    "name",
    ["gold_daily_activity", "customer_features", "customer_activity", "monthly_avg_bets",
     "landed_file_audit", "wager_percentiles_by_game_approx", "average_precision"],
)
def test_no_python_udf_in_plans(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_lookups_read_the_feature_table_without_a_shuffle(spark, sf0001):
    table = jobs.customer_features_corrected(spark, sf0001, database="plan_check")
    lookup = risk_model.default_lookup("plan_check")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        training = plan_text(risk_model.training_set(table, lookup))
        requests = plan_text(lookup_from_table(jobs.score_requests_table(spark, sf0001), lookup))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in training and shuffles(training) == 0
    # Only the requests are dealt by customer.
    assert "SortMergeJoin" in requests and shuffles(requests) == 1


def test_features_before_the_first_flag_sum_up_the_log_once(spark, sf0001):
    # The activity comes from written daily rows; only the registrations are read from the log again.
    plan = plan_text(jobs.point_in_time_training_set(spark, sf0001))
    assert plan.count("FileScan") == 1


@pytest.fixture
def one_bet(spark):
    """A log of a single made-up bet; plans are then laid out without adaptive execution."""
    row = ("c1", "18-24", "F", "2024-03-05", 1, "bet", "slots", 5.0, "win", 2.0, 10.0, 12.0, None, None, "a.csv")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark.createDataFrame([row], StructType([*EVENT_SCHEMA, StructField("src_file", StringType())]))
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def before_the_shuffle(plan: str) -> str:
    """The part of a plan that runs below its last exchange in the text, where the log is read."""
    return plan[plan.rindex("Exchange hashpartitioning"):]


def test_whole_rows_are_not_grouped_before_they_are_dealt_out(one_bet):
    for found in (quality.event_log_duplicates(one_bet), quality.dedupe_event_log(one_bet)):
        plan = plan_text(found)
        assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in before_the_shuffle(plan)


def test_balances_are_reconciled_with_one_shuffle_of_the_events(one_bet):
    # The second one deals out the days of each customer.
    plan = plan_text(balances.reconcile_account_balances(one_bet))
    assert plan.count("Exchange hashpartitioning") == 2 and "Aggregate" not in before_the_shuffle(plan)


def test_chased_losses_are_found_with_one_shuffle(one_bet):
    assert plan_text(behaviour.loss_chasing_deposits(one_bet)).count("Exchange hashpartitioning") == 1


def test_stake_shifts_sort_the_days_twice(one_bet):
    # Once by stake and once by date.
    plan = plan_text(behaviour.stake_change_points(typed_events(one_bet)))
    assert sum(line.lstrip(" +-:*()0123456789").startswith("Sort [") for line in plan.splitlines()) == 2


def test_activity_is_dealt_out_before_features_sum_it_up(one_bet):
    lines = plan_text(features.customer_features(typed_events(one_bet), corrected=True)).splitlines()
    dealt = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(customer_id" in line and ", date" in line]
    assert len(dealt) == 1 and "Aggregate" not in lines[dealt[0] + 1]
