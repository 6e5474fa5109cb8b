"""Classifier pieces: average precision, splits, early stopping, search draws, save and load."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from betsentry import jobs
from betsentry.model.lookup import FeatureLookup, lookup_features
from betsentry.model.split import with_split
from betsentry.model import training
from betsentry.model.training import BoostParams, boost, grow_tree
from betsentry.operators.features import MODEL_FEATURES
from betsentry.plans import risk_model


def brute_force_ap(labels, scores):
    """Average precision over distinct thresholds, ties sharing one threshold."""
    pos = sum(labels)
    if pos == 0:
        return None
    total, seen_pos, seen = 0.0, 0, 0
    for s in sorted(set(scores), reverse=True):
        group = [lab for lab, sc in zip(labels, scores) if sc == s]
        seen_pos += sum(group)
        seen += len(group)
        total += sum(group) / pos * (seen_pos / seen)
    return total


def test_split_is_a_function_of_the_key(spark):
    keys = [(f"cust-{i:012x}",) for i in range(500)]
    a = with_split(spark.createDataFrame(keys, "customer_id string"), validation=True)
    b = with_split(spark.createDataFrame(list(reversed(keys)), "customer_id string").repartition(7), validation=True)
    ra = {r.customer_id: (r.bucket, r.split) for r in a.collect()}
    rb = {r.customer_id: (r.bucket, r.split) for r in b.collect()}
    assert ra == rb
    import hashlib

    for k, (bucket, split) in ra.items():
        want = int(hashlib.md5(f"55:{k}".encode()).hexdigest()[:8], 16) % 100
        assert bucket == want
        assert split == ("test" if want < 33 else "validation" if want < 50 else "train")


def made_up_customers(rows: int, seed: int = 1):
    """Features and labels made up for the test: the first two features decide, with noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, 4)).round(2)
    return x, ((x[:, 0] > 0.3) & (x[:, 1] > -0.5) ^ (rng.random(rows) < 0.1)).astype(float)


def test_boosting_stops_when_patience_runs_out():
    (x, y), (check_x, check_y) = made_up_customers(300), made_up_customers(200, 2)
    long, all_losses = boost(x, y, check_x, check_y, BoostParams(4, 0.5, 80), patience=1000)
    trees, losses = boost(x, y, check_x, check_y, BoostParams(4, 0.5, 80), patience=7)
    best = losses.index(min(losses))
    assert len(losses) == best + 8 < 80 and losses == all_losses[: len(losses)]
    assert len(trees.leaves) == best + 1
    assert (trees.leaves == long.leaves[: best + 1]).all()
    chance = trees.margins(check_x)
    assert losses[best] == pytest.approx(np.log1p(np.exp(np.where(check_y == 1, -chance, chance))).mean())


def test_first_split_is_the_best_of_all():
    x, y = made_up_customers(400)
    for fewest in (1, 60):
        trees, _ = boost(x, y, x, y, BoostParams(1, 1.0, 1, min_child_weight=fewest))
        p = y.mean()
        gradient, curvature = y - p, p * (1 - p)

        def gain(side):
            parts = [(gradient[s].sum() ** 2 / (curvature * s.sum())) for s in (side, ~side)]
            return sum(parts) if fewest <= side.sum() <= len(y) - fewest else -1

        edges = [np.unique(np.quantile(c, np.arange(1, 64) / 64, method="inverted_cdf")) for c in x.T]
        best = max(gain(x[:, f] >= edge) for f in range(4) for edge in edges[f])
        assert gain(x[:, trees.split_features[0, 0]] >= trees.split_values[0, 0]) == pytest.approx(best)


def test_nothing_splits_below_the_least_gain():
    x, y = made_up_customers(200)
    binned = np.column_stack([np.argsort(np.argsort(c)) * 64 // len(c) for c in x.T])
    _, bins, leaf = grow_tree(binned, y - 0.5, np.full(200, 0.25), BoostParams(3, gamma=10_000))
    assert (bins == 64).all() and (leaf == 0).all()


@pytest.fixture(scope="module")
def small_training(spark, sf0001):
    return jobs.training_set(spark, sf0001).cache()


def test_training_set_shape(small_training):
    assert small_training.columns == ["customer_id", *MODEL_FEATURES, "is_high_risk", "label"]
    rows = small_training.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(r.label == int(r.is_high_risk > 0) for r in rows)


def test_lookup_keeps_unmatched_keys(spark):
    feats = spark.createDataFrame([("a", 1.0)], "customer_id string, x double")
    spine = spark.createDataFrame([("a",), ("A",), (None,)], "customer_id string")
    rows = lookup_features(spine, feats, FeatureLookup("t", ("x",))).collect()
    got = sorted((r.customer_id or "", r.x) for r in rows)
    assert got == [("", None), ("A", None), ("a", 1.0)]


def test_stand_in_average_precision_matches_brute_force(spark, small_training):
    got = risk_model.stand_in_average_precision(small_training, test_only=False).first()
    rows = small_training.select("label", "total_deposit_amt").collect()
    want = brute_force_ap([r.label for r in rows], [r.total_deposit_amt for r in rows])
    assert got.rows == len(rows)
    assert got.average_precision == pytest.approx(want)


def test_point_in_time_features_ignore_activity_from_the_flag_on(spark, sf0001):
    pit = {r.customer_id: r for r in jobs.point_in_time_training_set(spark, sf0001).collect()}
    flagged = [r for r in pit.values() if r.cut_date is not None]
    assert flagged, "the small data has flagged customers"
    assert all(r.label == 1 for r in flagged)
    t = jobs.typed(spark, sf0001)
    late = t.where(F.col("date").isNotNull())
    for r in flagged[:3]:
        before = late.where((F.col("customer_id") == r.customer_id) & (F.col("date") <= F.lit(r.cut_date)))
        if before.where(F.col("kind") == "deposit").count() == 0:
            assert r.total_deposit_amt == 0.0


def test_scores_by_band_counts_every_customer(spark):
    # Made-up scores and registrations for the test.
    scores = spark.createDataFrame(
        [("a", 0.9, 1), ("b", 0.2, 0), ("c", 0.7, 1), ("d", 0.1, 0)],
        "customer_id string, score double, prediction int",
    )
    regs = spark.createDataFrame(
        [("a", "18-24", "M"), ("b", "18-24", "M"), ("c", "25-34", "F")],
        "customer_id string, age_band string, gender string",
    )
    rows = {(r.age_band, r.gender): r for r in risk_model.scores_by_band(scores, regs).collect()}
    assert rows[("18-24", "M")].customers == 2 and rows[("18-24", "M")].share_predicted == 0.5
    assert rows[("25-34", "F")].predicted_high_risk == 1
    assert rows[(None, None)].customers == 1
    assert sum(r.customers for r in rows.values()) == 4


def test_trees_do_not_depend_on_the_order_of_rows():
    rng = np.random.default_rng(3)
    column = rng.integers(0, 40, 3000)
    binned = np.column_stack([column, 40 - column, column])
    gradient, curvature = rng.normal(size=3000), rng.uniform(0.01, 0.25, 3000)
    trees = set()
    for _ in range(10):
        order = rng.permutation(3000)
        features, bins, _ = grow_tree(binned[order], gradient[order], curvature[order], BoostParams(5))
        trees.add((tuple(features), tuple(bins)))
    assert len(trees) == 1


def test_summing_two_features_at_once_grows_the_same_trees(monkeypatch):
    rng = np.random.default_rng(4)
    binned, gradient, curvature = rng.integers(0, 64, (3000, 3)).astype(np.uint8), rng.normal(size=3000), rng.uniform(0.01, 0.25, 3000)
    trees = []
    for rows in (0, 3000):
        monkeypatch.setattr(training, "PAIRED_ROWS", rows)
        trees.append(grow_tree(binned, gradient, curvature, BoostParams(6, gamma=2, min_child_weight=5)))
    assert all(np.array_equal(one, other) for one, other in zip(*trees))


@pytest.mark.parametrize("job", [jobs.holdout_evaluation, jobs.save_and_reload_model])
def test_features_are_computed_once_per_job(spark, sf0001, monkeypatch, job):
    written, write, train = [], jobs.replace_keyed_table, jobs.risk_model.train_classifier
    monkeypatch.setattr(jobs, "replace_keyed_table", lambda *args: written.append(args[1]) or write(*args))
    monkeypatch.setattr(jobs.risk_model, "train_classifier", lambda *args: train(*args, trials=1))
    assert job(spark, sf0001).count() > 0
    assert written == ["customer_features_corrected"]
