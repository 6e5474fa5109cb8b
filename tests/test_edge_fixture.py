"""A hand-built event log exercising the table formulas' corner cases.

Customers (all made up for the test): A plays sports and casino with money
moves and one flag; B plays casino only on one day; C registers with no
gender and does nothing but log in; D is flagged twice on one day and again
on a flag-only day; E never registers and has a NULL transaction id and
stake; F only deposits.
"""

from __future__ import annotations

import datetime as dt

import pytest

from betsentry.operators import daily, features
from betsentry.sources.event_log import EVENT_COLUMNS, EVENT_SCHEMA, typed_events

ROWS = """\
A,25-34,F,2024-01-01,1,register,,,,,,,,
A,,,2024-01-02,1,deposit,,,,,0,100,,100
A,,,2024-01-02,2,bet,sports betting,10,win,15,100,115,,
A,,,2024-01-02,3,bet,slots,20,loss,-20,115,95,,
A,,,2024-01-04,1,bet,sports betting,30,win,30,95,125,,
A,,,2024-01-06,1,withdrawal,,,,,125,75,50,
A,,,2024-01-06,,flagged_high_risk,,,,,,,,
B,35-44,M,2024-01-01,1,register,,,,,,,,
B,,,2024-02-01,1,bet,slots,5,win,5,50,55,,
B,,,2024-02-01,2,bet,slots,15,win,15,55,70,,
C,18-24,,2024-01-03,1,register,,,,,,,,
C,,,2024-01-04,1,login,,,,,,,,
D,45+,M,2024-01-05,1,register,,,,,,,,
D,,,2024-01-10,1,bet,blackjack,40,loss,-40,40,0,,
D,,,2024-01-10,,flagged_high_risk,,,,,,,,
D,,,2024-01-10,,flagged_high_risk,,,,,,,,
D,,,2024-01-12,,flagged_high_risk,,,,,,,,
E,,,2025-01-05,,bet,sports betting,8,loss,-8,8,0,,
E,,,2025-01-05,2,bet,sports betting,,loss,,0,0,,
F,25-34,M,2024-02-01,1,register,,,,,,,,
F,,,2024-02-02,1,deposit,,,,,0,25.5,,25.5
F,,,2024-02-03,1,deposit,,,,,25.5,30,,4.5
"""


def _value(field, text: str):
    if text == "":
        return None
    t = field.dataType.simpleString()
    if t == "int":
        return int(text)
    if t == "float":
        return float(text)
    return text


@pytest.fixture(scope="module")
def typed(spark):
    rows = []
    for line in ROWS.splitlines():
        parts = line.split(",")
        rows.append(tuple(_value(f, p) for f, p in zip(EVENT_SCHEMA.fields, parts)))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    return typed_events(df.select(*EVENT_COLUMNS))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_gold_daily_activity(typed):
    got = sorted(tuple(r) for r in daily.gold_daily_activity(typed).collect())
    want = sorted([
        ("A", d("2024-01-02"), 2, 30.0, 10.0, 20.0, 15.0, -5.0, 1, 100.0, 0, 0.0, 0),
        ("A", d("2024-01-04"), 1, 30.0, 30.0, 30.0, 30.0, 30.0, 0, 0.0, 0, 0.0, 0),
        ("A", d("2024-01-06"), 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0.0, 1, 50.0, 1),
        ("B", d("2024-02-01"), 2, 20.0, 5.0, 15.0, 10.0, 20.0, 0, 0.0, 0, 0.0, 0),
        ("D", d("2024-01-10"), 1, 40.0, 40.0, 40.0, 40.0, -40.0, 0, 0.0, 0, 0.0, 1),
        ("D", d("2024-01-10"), 1, 40.0, 40.0, 40.0, 40.0, -40.0, 0, 0.0, 0, 0.0, 1),
        ("D", d("2024-01-12"), 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0.0, 0, 0.0, 1),
        ("E", d("2025-01-05"), 1, 8.0, 8.0, 8.0, 8.0, -8.0, 0, 0.0, 0, 0.0, 0),
        ("F", d("2024-02-02"), 0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, 25.5, 0, 0.0, 0),
        ("F", d("2024-02-03"), 0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, 4.5, 0, 0.0, 0),
    ])
    assert got == want


def test_corrected_gold_has_one_row_per_day(typed):
    rows = daily.gold_daily_activity(typed, corrected=True).collect()
    keys = [(r.customer_id, r.date) for r in rows]
    assert len(keys) == len(set(keys)) == 9


EXPECTED = {
    # column: (A, B, C, D, F)
    "gender": ("F", "M", None, "M", "M"),
    "age_band": ("25-34", "35-44", "18-24", "45+", "25-34"),
    "active_betting_days": (3, 1, 0, 3, 2),
    "total_num_of_bets": (3, 2, 0, 2, 0),
    "avg_daily_bets": (1, 2, 0, 0.67, 0),
    "total_wagered_amt": (60, 20, 0, 80, 0),
    "avg_daily_wager": (20, 20, 0, 26.67, 0),
    "total_win_loss_amount": (25, 20, 0, -80, 0),
    "total_num_of_wins": (1, 1, 0, 0, 0),
    "total_num_of_deposits": (1, 0, 0, 0, 2),
    "active_deposit_days": (1, 0, 0, 0, 2),
    "total_deposit_amt": (100, 0, 0, 0, 30),
    "total_num_of_withdrawals": (1, 0, 0, 0, 0),
    "active_withdrawal_days": (1, 0, 0, 0, 0),
    "total_withdrawal_amt": (50, 0, 0, 0, 0),
    "registration_date": (d("2024-01-02"), d("2024-02-01"), None, d("2024-01-10"), d("2024-02-02")),
    "last_active_date": (d("2024-01-06"), d("2024-02-01"), None, d("2024-01-12"), d("2024-02-03")),
    "is_high_risk": (1, 0, 0, 3, 0),
    "win_rate": (0.33, 0.5, 0, 0, 0),
    "deposit_freq": (0.33, 0, 0, 0, 1),
    "withdrawal_freq": (0.33, 0, 0, 0, 0),
    "lifetime_days": (4, 0, 0, 2, 1),
    "active_betting_days_freq": (0.75, 0, 0, 1.5, 2),
    "sports_num_bets": (2, 0, 0, 0, 0),
    "sports_total_wagered": (40, 0, 0, 0, 0),
    "sports_total_win_loss_amt": (45, 0, 0, 0, 0),
    "sports_wins": (2, 0, 0, 0, 0),
    "sports_win_rate": (1, 0, 0, 0, 0),
    "sports_pct_of_bets": (0.67, 0, 0, 0, 0),
    "sports_pct_of_wagers": (0.67, 0, 0, 0, 0),
    "casino_num_of_bets": (1, 0, 0, 0, 0),
    "casino_total_wagered": (20, 0, 0, 0, 0),
    "casino_pct_of_bets": (0.33, 0, 0, 0, 0),
    "casino_pct_of_wagers": (0.33, 0, 0, 0, 0),
}


def test_customer_features(typed):
    rows = {r.customer_id: r for r in features.customer_features(typed).collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "F"]
    for col, values in EXPECTED.items():
        for cust, want in zip("ABCDF", values):
            assert rows[cust][col] == want, (cust, col)


def test_corrected_features_fix_the_known_faults(typed):
    rows = {r.customer_id: r for r in features.customer_features(typed, corrected=True).collect()}
    a, b, d_ = rows["A"], rows["B"], rows["D"]
    assert a.registration_date == d("2024-01-01")  # the register event's own day
    assert a.win_rate == 0.67  # two winning bets of three
    assert a.lifetime_days == 5 and b.lifetime_days == 1  # both ends counted
    assert b.casino_num_of_bets == 2 and b.casino_pct_of_bets == 1.0  # casino-only customer
    assert d_.is_high_risk == 2  # one marker per flagged day
    assert rows["C"].lifetime_days == 0


def test_ratio_rounding_is_half_up_on_exact_values(spark):
    from pyspark.sql import functions as F

    from betsentry.functions.columns import ratio2

    df = spark.createDataFrame([(57, 200), (201, 200), (1, 0)], "a int, b int")
    got = [r.q for r in df.select(ratio2(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [0.29, 1.01, None]


def test_fan_out_spreads_huge_groups(spark):
    rows = spark.createDataFrame([("x", None, 0), ("y", None, 3), ("z", None, 25)],
                                 "customer_id string, date date, flags int")
    out = daily.fan_out(rows, chunk=4).groupBy("customer_id").count().collect()
    assert {r.customer_id: r["count"] for r in out} == {"x": 1, "y": 3, "z": 25}
