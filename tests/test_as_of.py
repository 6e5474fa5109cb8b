"""Cut-off features: nothing after the cut-off counts, and a late cut-off changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from betsentry import jobs
from betsentry.operators import features
from tests.compare import assert_same_rows

AS_OF_COLUMNS = [
    "customer_id", "active_betting_days", "total_num_of_bets", "avg_daily_bets", "avg_daily_wager",
    "total_deposit_amt", "total_withdrawal_amt", "deposit_freq", "withdrawal_freq", "win_rate",
    "active_betting_days_freq", "sports_pct_of_bets", "sports_pct_of_wagers", "registration_date",
    "last_active_date", "is_high_risk",
]


def test_late_cut_off_equals_corrected_features_over_dated_rows(spark, sf0001):
    t = jobs.typed(spark, sf0001)
    late = jobs.customer_features_as_of(spark, sf0001, as_of="2099-12-31").collect()
    dated = t.where(F.col("date").isNotNull())
    want = features.customer_features(dated, corrected=True).select(*AS_OF_COLUMNS).collect()
    assert_same_rows(late, want)


def test_cut_off_ignores_later_rows(spark, sf0001):
    got = {r.customer_id: r for r in jobs.customer_features_as_of(spark, sf0001, as_of="2023-12-31").collect()}
    assert got
    assert all(r.last_active_date is None or r.last_active_date.year <= 2023 for r in got.values())
    assert all(r.registration_date is None or r.registration_date.year <= 2023 for r in got.values())


def test_several_days_at_once_equal_each_day_alone(spark, sf0001):
    days = ["2023-03-31", "2024-01-31", "2024-12-31"]
    log = jobs.typed(spark, sf0001)
    together = features.features_at(log, days)
    for day in days:
        alone = features.customer_features_as_of(log, day)
        assert_same_rows(together.where(together["as_of"] == day).drop("as_of").select(*alone.columns).collect(), alone.collect())


def test_score_history_follows_the_features(spark, sf0001):
    rows = jobs.risk_score_history(spark, sf0001, months=5).orderBy("customer_id", "month_end").collect()
    assert {str(r.month_end) for r in rows} == {"2023-01-31", "2023-02-28", "2023-03-31", "2023-04-30", "2023-05-31"}
    for before, now in zip(rows, rows[1:]):
        if before.customer_id == now.customer_id:
            assert now.previous_score == before.score and now.change == now.score - before.score
            assert (now.month_end - before.month_end).days <= 31
        else:
            assert str(before.month_end) == "2023-05-31" and now.previous_score is None and now.change is None


def test_point_in_time_rows_match_a_per_customer_cut_off(spark, sf0001):
    pit = [r for r in jobs.point_in_time_training_set(spark, sf0001).collect() if r.cut_date is not None]
    assert pit
    checked = 0
    for r in pit:
        as_of = {x.customer_id: x for x in jobs.customer_features_as_of(spark, sf0001, as_of=str(r.cut_date)).collect()}
        if r.customer_id not in as_of:
            continue  # registered after the cut: no as-of row to compare with
        other = as_of[r.customer_id]
        for c in features.MODEL_FEATURES:
            if c in other.asDict():
                assert r[c] == other[c], (r.customer_id, c)
        checked += 1
        if checked == 3:
            break
    assert checked > 0
