"""Training, tuning, saving and applying the high-risk classifier.

The feature table is the corrected customer feature table, stored as a keyed
catalog table. Training rows are looked up from it by key; customers are
split by a hash of their key; the search fits boosted trees on the train
split, picks settings by validation average precision, and reports the
chosen model on the test split. The chosen model is saved with its feature
lookup, so scoring needs only customer keys.

A finished search is stored under the shared state folder, addressed by a
fingerprint of its training rows and search settings, so later scoring jobs
reuse it instead of searching again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from betsentry.model.lookup import FeatureLookup, lookup_features
from betsentry.model.metrics import average_precision, average_precision_value
from betsentry.model.split import with_split
from betsentry.model.store import SavedModel, load_model, save_model
from betsentry.model.training import (
    PATIENCE,
    BoostParams,
    fit_with_early_stopping,
)
from betsentry.model.tuning import PARALLELISM, SEARCH_SEED, TRIALS, run_search
from betsentry.operators.features import MODEL_FEATURES
from betsentry.session import ensure_checkpoint_dir, state_root

# Part of a stored search's address; changes whenever what a search computes changes.
SEARCH_FORMAT = 2
UNTUNED = BoostParams(max_depth=5, learning_rate=0.1, n_estimators=50)
CURVE_ROUNDS = 200
FEATURE_TABLE = "customer_features_corrected"


def default_lookup(database: str, table: str = FEATURE_TABLE) -> FeatureLookup:
    return FeatureLookup(f"{database}.{table}", tuple(MODEL_FEATURES), ("customer_id",))


def training_set(features: DataFrame, lookup: FeatureLookup) -> DataFrame:
    """Spine (key, summed flag count) with the looked-up features and a 0/1 label."""
    spine = features.select("customer_id", "is_high_risk")
    rows = lookup_features(spine, features, lookup)
    return rows.select(
        "customer_id",
        *lookup.feature_names,
        "is_high_risk",
        (F.col("is_high_risk") > 0).cast("int").alias("label"),
    )


def split_table(training: DataFrame, validation: bool) -> DataFrame:
    return with_split(training, validation=validation).select("customer_id", "bucket", "split", "label")


@dataclass
class Splits:
    train: DataFrame
    validation: DataFrame
    test: DataFrame


def three_way(training: DataFrame) -> Splits:
    s = with_split(training, validation=True)

    def part(name: str) -> DataFrame:
        return s.where(F.col("split") == name).drop("bucket", "split")

    return Splits(part("train"), part("validation"), part("test"))


def materialised(training: DataFrame) -> DataFrame:
    """The training rows written once to the checkpoint folder.

    Fitting and scoring both read them; without this each would recompute the
    features from the event log.
    """
    ensure_checkpoint_dir(training.sparkSession)
    return training.checkpoint()


def holdout_scores(training: DataFrame, params: BoostParams = UNTUNED) -> DataFrame:
    """Fit on train, stop on validation, score the test customers."""
    sp = three_way(materialised(training))
    fitted = fit_with_early_stopping(sp.train, sp.validation, MODEL_FEATURES, params)
    return fitted.score(sp.test, MODEL_FEATURES).select("customer_id", "label", "score")


def early_stopping_curve(training: DataFrame, params: BoostParams = UNTUNED, rounds: int = CURVE_ROUNDS) -> DataFrame:
    """Validation loss per round up to where patience ends training, and the best round."""
    sp = three_way(materialised(training))
    fitted = fit_with_early_stopping(sp.train, sp.validation, MODEL_FEATURES, params.with_rounds(rounds))
    losses = fitted.losses
    best = fitted.rounds
    last = min(len(losses), best + PATIENCE)
    spark = training.sparkSession
    rows = [(r, float(losses[r - 1]), r == best) for r in range(1, last + 1)]
    return spark.createDataFrame(rows, "round int, validation_loss double, best boolean")


def _fingerprint(training: DataFrame, trials: int, seed: int) -> str:
    h = training.agg(
        F.sum(F.xxhash64(*training.columns) % F.lit(1_000_000_007)).alias("h"), F.count(F.lit(1)).alias("n")
    ).first()
    return f"v{SEARCH_FORMAT}-t{trials}-s{seed}-n{h['n']}-h{h['h']}"


@dataclass
class TrainedClassifier:
    trials: DataFrame
    best: DataFrame
    model: SavedModel
    model_path: str


def train_classifier(
    spark: SparkSession,
    features: DataFrame,
    lookup: FeatureLookup,
    trials: int = TRIALS,
    parallelism: int = PARALLELISM,
    seed: int = SEARCH_SEED,
    store: str | None = None,
) -> TrainedClassifier:
    """Build the training set, split, search, and save the best model with its lookup.

    ``store`` is the folder for the finished search; by default a folder
    under the shared state root named by the training rows' fingerprint.
    """
    training = materialised(training_set(features, lookup))
    if store is None:
        store = f"{state_root(spark)}/betsentry/models/{_fingerprint(training, trials, seed)}"
    try:
        best = spark.read.parquet(f"{store}/best")
        path = best.first()["model_path"]
        return TrainedClassifier(spark.read.parquet(f"{store}/trials"), best.drop("model_path"),
                                 load_model(spark, path), path)
    except AnalysisException:
        pass
    sp = three_way(training)
    result = run_search(spark, sp.train, sp.validation, lookup, f"{store}/search", trials, parallelism, seed)
    test_ap = average_precision_value(result.best.booster.score(sp.test, MODEL_FEATURES), "label", "score")
    result.trials.coalesce(1).write.mode("overwrite").parquet(f"{store}/trials")
    best = (
        result.trials.where(F.col("trial_id") == result.best_trial_id)
        .drop("reg_alpha", "reg_lambda")
        .withColumn("test_avg_precision", F.lit(test_ap).cast("double"))
        .withColumn("model_path", F.lit(result.best_path))
    )
    # The best-trial row is written last: its presence marks a finished search.
    best.coalesce(1).write.mode("overwrite").parquet(f"{store}/best")
    best = spark.read.parquet(f"{store}/best")
    return TrainedClassifier(spark.read.parquet(f"{store}/trials"), best.drop("model_path"), result.best,
                             result.best_path)


def saved_model(spark: SparkSession, features: DataFrame, lookup: FeatureLookup, store: str | None = None) -> SavedModel:
    """The stored model for these training rows, loaded as scoring does.

    A finished search's best model is taken; without one, the model with the
    untuned settings is, which is fit and saved the first time. Scoring so never waits for a search.
    ``store`` is as in :func:`train_classifier`.
    """
    training = materialised(training_set(features, lookup))
    if store is None:
        store = f"{state_root(spark)}/betsentry/models/{_fingerprint(training, TRIALS, SEARCH_SEED)}"
    try:
        return load_model(spark, spark.read.parquet(f"{store}/best").first()["model_path"])
    except AnalysisException:
        pass
    untuned = f"{store}/untuned"
    try:
        return load_model(spark, untuned)
    except AnalysisException:
        sp = three_way(training)
        fitted = fit_with_early_stopping(sp.train, sp.validation, MODEL_FEATURES, UNTUNED)
        return load_model(spark, save_model(spark, SavedModel(fitted, lookup), untuned))


def holdout_evaluation(training: DataFrame, model: SavedModel) -> DataFrame:
    """Test rows, positives, positive rate, and the model's average precision on them."""
    test = three_way(training).test
    scored = model.booster.score(test, MODEL_FEATURES)
    ap = average_precision(scored, "label", "score")
    return ap.select(
        F.col("rows").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("positive_rate"),
        "average_precision",
    )


def batch_scores(keys: DataFrame, model: SavedModel) -> DataFrame:
    """Score keys with the model's own lookup: keys, the features, score, prediction."""
    scored = model.score_keys(keys.select("customer_id"))
    return scored.select("customer_id", *model.lookup.feature_names, "score", "prediction")


def predicted_high_risk(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("prediction") == 1)


def score_request_features(requests: DataFrame, features: DataFrame, lookup: FeatureLookup) -> DataFrame:
    spine = requests.select("request_id", "customer_id")
    return lookup_features(spine, features, lookup).select("request_id", "customer_id", *lookup.feature_names)


def score_requests(requests: DataFrame, model: SavedModel) -> DataFrame:
    """Each request answered with its customer's score and prediction (NULL when unknown)."""
    spine = requests.select("request_id", "customer_id", "requested_at")
    scored = model.score_keys(spine)
    return scored.select("request_id", "customer_id", "requested_at", "score", "prediction")



def save_and_reload(spark: SparkSession, model: SavedModel, keys: DataFrame, path: str) -> DataFrame:
    """Save the model with its lookup, load it fresh, and score keys with both."""
    save_model(spark, model, path)
    fresh = load_model(spark, path)
    before = model.score_keys(keys.select("customer_id"), "score_before").select("customer_id", "score_before")
    after = fresh.score_keys(keys.select("customer_id"), "score_after").select("customer_id", "score_after")
    return before.join(after, "customer_id")


def stand_in_average_precision(training: DataFrame, test_only: bool) -> DataFrame:
    """Average precision of total deposits as a fixed score against the label."""
    rows = with_split(training) if test_only else training
    if test_only:
        rows = rows.where(F.col("split") == "test")
    return average_precision(rows.withColumn("score", F.col("total_deposit_amt")), "label", "score")


def scores_by_band(scores: DataFrame, registrations: DataFrame) -> DataFrame:
    """Share of scored customers predicted high risk per age band and gender.

    ``scores`` holds ``customer_id``, ``score`` and ``prediction``;
    ``registrations`` one row per customer with ``age_band`` and ``gender``.
    Customers without a registration fall in the NULL band.
    """
    rows = scores.join(registrations.select("customer_id", "age_band", "gender"), "customer_id", "left")
    return (
        rows.groupBy("age_band", "gender")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("prediction") == 1, 1)).alias("predicted_high_risk"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn(
            "share_predicted",
            F.try_divide(F.col("predicted_high_risk").cast("double"), F.col("customers").cast("double")),
        )
        .orderBy(F.col("age_band").asc_nulls_last(), F.col("gender").asc_nulls_last())
    )
