"""The nearest-value search against all pairs, on small made-up values."""

from __future__ import annotations

import random

import pytest

from betsentry.operators.matched_controls import nearest_values


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_nearest_values_match_all_pairs(spark, ranges):
    draw = random.Random(ranges)
    # Group c has only questions, group d only one known value far from all questions; 5 and 9 tie around 7.
    known = [(draw.choice("ab"), draw.randrange(400), f"k{draw.randrange(50)}") for _ in range(60)]
    known += [("d", 10_000, "far"), ("e", 5, "y"), ("e", 9, "x"), ("e", 5, "z"), (None, 1, "n"), ("a", None, "n")]
    asked = [(draw.choice("abcd"), draw.randrange(-50, 500)) for _ in range(120)] + [("e", 7), ("e", 7), (None, 1), ("a", None)]
    rows = spark.createDataFrame(known, "g string, value long, name string").selectExpr("g", "value", "struct(name) AS row")
    got = nearest_values(spark.createDataFrame(asked, "g string, value long"), rows, "g", ranges).collect()
    expected = {}
    for g, value in set(asked):
        if g is not None and value is not None:
            near = min(((abs(v - value), name) for h, v, name in known if h == g and v is not None), default=(0, None))
            expected[g, value] = near[1]
    assert {(r.g, r.value): r.row and r.row.name for r in got} == expected
    assert len(got) == len(expected)


def test_nearest_values_of_nothing(spark):
    rows = spark.createDataFrame([], "g string, value long, name string").selectExpr("g", "value", "struct(name) AS row")
    assert nearest_values(rows.select("g", "value"), rows, "g").count() == 0
