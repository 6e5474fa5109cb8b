"""Keeping the classifier useful: retraining, early-warning backtests and explained scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betsentry.model.lookup import FeatureLookup
from betsentry.model.metrics import average_precision
from betsentry.model.registry import register_version
from betsentry.model.split import with_split
from betsentry.model.store import SavedModel
from betsentry.model.training import FittedBooster, fit_with_early_stopping
from betsentry.operators.features import MODEL_FEATURES, customer_features_as_of, features_at
from betsentry.plans.risk_model import UNTUNED, materialised, three_way, training_set
from betsentry.sources.event_log import FLAG


def fit_untuned(train: DataFrame, validation: DataFrame) -> FittedBooster:
    """Boosted trees with the untuned settings. Where there are not two kinds of labels to learn from, all scores are the same."""
    return fit_with_early_stopping(train, validation, MODEL_FEATURES, UNTUNED)


def retrain_and_promote(spark: SparkSession, events: DataFrame, as_of: str, lookup: FeatureLookup, root: str) -> int:
    """Fit on what was known on the day ``as_of`` and put the model into production; returns its version.

    ``events`` is the typed event log, ``root`` the folder of the model versions.
    """
    parts = three_way(materialised(training_set(customer_features_as_of(events, as_of), lookup)))
    model = SavedModel(fit_untuned(parts.train, parts.validation), lookup)
    quality = average_precision(model.booster.score(parts.test, MODEL_FEATURES)).select(
        F.lit(as_of).cast("date").alias("as_of"),
        F.lit(parts.train.count()).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        "average_precision",
    )
    return register_version(spark, root, model, quality)


def unflagged_customers(events: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Features on ``day`` of customers not flagged until then, and whether they are within ``horizon`` days."""
    return unflagged_on_days(events, [day], horizon).drop("as_of")


def unflagged_on_days(events: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """The :func:`unflagged_customers` of each of ``days`` (as_of), from one pass over the activity."""
    ends = F.array(*map(F.lit, days))
    soon = F.filter(ends, lambda day: (F.col("date") > day) & (F.col("date") <= F.date_add(day, horizon)))
    flagged = events.where(F.col("event_type") == FLAG).select("customer_id", F.explode(soon).alias("as_of")).distinct()
    return (
        features_at(events, days)
        .where("is_high_risk = 0")
        .join(flagged.withColumn("label", F.lit(1)), ["as_of", "customer_id"], "left")
        .select("as_of", "customer_id", *MODEL_FEATURES, F.coalesce("label", F.lit(0)).alias("label"))
    )


def backtest_early_warning(events: DataFrame, cuts: list[dt.date], horizon: int = 90) -> DataFrame:
    """How well a model of the past would have warned of the flags that came next; one row per cut.

    The model learns from the customers of ``horizon`` days before the cut, whose
    flags until the cut are known by then, and scores those of the cut. Without
    both kinds of labels to learn from there is no average precision.
    """
    spark = events.sparkSession
    totals = (F.count("*").alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).alias("positives"))
    out = []
    before = {cut: cut - dt.timedelta(days=horizon) for cut in cuts}
    known = materialised(unflagged_on_days(events, sorted({*before, *before.values()}), horizon)) if cuts else None
    for cut in cuts:
        past, present = (known.where(F.col("as_of") == F.lit(day)).drop("as_of") for day in (before[cut], cut))
        learnt, scored = past.agg(*totals).first(), present.agg(*totals).first()
        precision = None
        if 0 < learnt["positives"] < learnt["rows"]:
            split = with_split(past, validation=True)
            fitted = fit_untuned(split.where("split != 'validation'"), split.where("split = 'validation'"))
            precision = average_precision(fitted.score(present, MODEL_FEATURES)).first()["average_precision"]
        rate = scored["positives"] / scored["rows"] if scored["rows"] else None
        out.append((cut, learnt["rows"], learnt["positives"], scored["rows"], scored["positives"], rate, precision))
    schema = "cut date, train_rows bigint, train_positives bigint, rows bigint, positives bigint, positive_rate double, average_precision double"
    return spark.createDataFrame(out, schema)


def risk_score_history(events: DataFrame, model: SavedModel, month_ends: list[dt.date]) -> DataFrame:
    """Each customer's score at every month end, from what was known then, and its change since the month end before.

    One and the same model scores all months, so changes come from the customers alone.
    """
    names = model.lookup.feature_names
    scored = model.score_rows(features_at(events, month_ends).select(F.col("as_of").alias("month_end"), "customer_id", *names))
    earlier = F.lag("score").over(Window.partitionBy("customer_id").orderBy("month_end"))
    return scored.select("month_end", "customer_id", *names, "score", earlier.alias("previous_score")).withColumn(
        "change", F.col("score") - F.col("previous_score")
    )


def explain_scores(flagged: DataFrame, training: DataFrame, model: SavedModel) -> DataFrame:
    """How much each feature raises or lowers the score of flagged customers.

    ``flagged`` has customer_id, the model's features and ``score``. Each customer is
    scored again once per feature, with only that feature set to the mean of the
    customers labelled 0 in ``training``; the effect is what the score loses by it.
    """
    names = model.lookup.feature_names
    typical = training.where("label = 0").agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in names)).first()
    each = flagged.select("customer_id", F.col("score").alias("own_score"), *names, F.posexplode(F.array(*map(F.lit, names))).alias("place", "feature"))
    here = lambda c: F.col("feature") == c
    changed = each.select(
        "customer_id",
        "place",
        "feature",
        "own_score",
        F.coalesce(*(F.when(here(c), F.col(c).cast("double")) for c in names)).alias("value"),
        F.coalesce(*(F.when(here(c), F.lit(typical[c])) for c in names)).alias("typical_value"),
        *(F.when(here(c), F.lit(typical[c])).otherwise(F.col(c).cast("double")).alias(c) for c in names),
    )
    effect = F.col("own_score") - F.col("typical_score")
    return (
        model.score_rows(changed, "typical_score")
        .withColumn("effect", effect)
        .withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("effect"), "place")))
        .select("customer_id", "feature", "value", "typical_value", F.col("own_score").alias("score"), "typical_score", "effect", "rank")
    )
