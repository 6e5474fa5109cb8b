"""Runnable jobs: each takes a session and the folder holding the tables.

A data folder holds one Parquet file per table (``bet_events.parquet``,
``landed_lines.parquet``, ``score_requests.parquet``). Every function here
reads what it needs from that folder and returns a DataFrame; jobs that
maintain tables write them under the session's shared state folder and return
the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betsentry.model import registry
from betsentry.model.store import SavedModel
from betsentry.operators import balances, behaviour, daily, features, matched_controls, quality, reports, routing
from betsentry.plans import incremental, ingest, model_upkeep, refresh, risk_model, workflow
from betsentry.plans.tables import DEFAULT_DATABASE, replace_keyed_table, replace_table
from betsentry.session import ensure_checkpoint_dir, fresh_dir, read_table
from betsentry.sources import landed
from betsentry.sources.event_log import EVENT_COLUMNS, typed_events


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log of a data folder."""
    return read_table(spark, data_dir, "bet_events")


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed view of a data folder's event log."""
    return typed_events(events(spark, data_dir))


# Routing -------------------------------------------------------------------

def silver_bets(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the typed table ``silver_bets`` and returns it as stored."""
    return replace_table(routing.silver_bets(typed(spark, data_dir)), "silver_bets", database)


def silver_deposits(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the typed table ``silver_deposits`` and returns it as stored."""
    return replace_table(routing.silver_deposits(typed(spark, data_dir)), "silver_deposits", database)


def silver_withdrawals(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the typed table ``silver_withdrawals`` and returns it as stored."""
    return replace_table(routing.silver_withdrawals(typed(spark, data_dir)), "silver_withdrawals", database)


def silver_flagged_high_risk(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the typed table ``silver_flagged_high_risk`` and returns it as stored."""
    return replace_table(routing.silver_flagged_high_risk(typed(spark, data_dir)), "silver_flagged_high_risk", database)


def silver_registrations(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the typed table ``silver_registrations`` and returns it as stored."""
    return replace_table(routing.silver_registrations(typed(spark, data_dir)), "silver_registrations", database)


def unrouted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.unrouted_events(events(spark, data_dir))


# Daily activity --------------------------------------------------------------

def daily_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_bets(typed(spark, data_dir))


def daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_deposits(typed(spark, data_dir))


def daily_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_withdrawals(typed(spark, data_dir))


def daily_flag_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_flag_markers(typed(spark, data_dir))


def gold_daily_activity(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the project's daily activity table and returns it as stored."""
    return replace_table(daily.gold_daily_activity(typed(spark, data_dir), deal=True), "gold_daily_activity", database)


def gold_daily_activity_corrected(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Writes the one-row-per-customer-day activity table and returns it as stored."""
    df = daily.gold_daily_activity(typed(spark, data_dir), corrected=True, deal=True)
    return replace_table(df, "gold_daily_activity_corrected", database)


# Reports ----------------------------------------------------------------------

def high_risk_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk_day_count(typed(spark, data_dir))


def high_risk_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk_customer_count(typed(spark, data_dir))


def flagged_customer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_customer_days(typed(spark, data_dir))


def monthly_avg_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_avg_bets(typed(spark, data_dir))


def monthly_avg_bets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_avg_bets_by_year(typed(spark, data_dir))


def daily_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_customers_approx(typed(spark, data_dir))


def monthly_distinct_bettors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_distinct_bettors_approx(typed(spark, data_dir))


def wager_percentiles_by_game_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wager_percentiles_by_game_approx(typed(spark, data_dir))


def customer_money_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_money_totals(typed(spark, data_dir))


# Customer features ----------------------------------------------------------------

def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_activity(typed(spark, data_dir))


def customer_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_game_totals(typed(spark, data_dir))


def customer_sports_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_sports_profile(typed(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_features(typed(spark, data_dir))


def customer_features_corrected(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Writes the corrected feature table keyed by ``customer_id``; returns it as stored."""
    df = features.customer_features(typed(spark, data_dir), corrected=True)
    return replace_keyed_table(
        df, "customer_features_corrected", ["customer_id"], features.DESCRIPTION, database
    )


def corrected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected feature rows without writing a table."""
    return features.customer_features(typed(spark, data_dir), corrected=True)


def customer_features_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    cols = [
        "customer_id", "active_betting_days", "total_num_of_bets", "avg_daily_bets",
        "avg_daily_wager", "total_deposit_amt", "total_withdrawal_amt", "deposit_freq",
        "withdrawal_freq", "win_rate", "active_betting_days_freq", "sports_pct_of_bets",
        "sports_pct_of_wagers", "registration_date", "last_active_date", "is_high_risk",
    ]
    return features.customer_features_as_of(typed(spark, data_dir), as_of).select(*cols)


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_key_violations(customer_features(spark, data_dir))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_value_counts(customer_features(spark, data_dir))


# Data quality -------------------------------------------------------------------

def event_log_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_log_duplicates(events(spark, data_dir))


def unregistered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unregistered_customers(typed(spark, data_dir))


def repeated_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_registrations(typed(spark, data_dir))


def unparsable_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsable_event_dates(events(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals_by_day(typed(spark, data_dir))


def reconcile_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between recorded balances and the events between them, per customer and day."""
    return balances.reconcile_account_balances(events(spark, data_dir))


def dedupe_event_log(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the event log with exact repeats kept once; returns it as stored."""
    return replace_table(quality.dedupe_event_log(events(spark, data_dir)), "event_log_deduped", database)


# Classifier ------------------------------------------------------------------------

def feature_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The keyed corrected feature table the classifier reads, refreshed from the log."""
    return customer_features_corrected(spark, data_dir, database)


def training_set(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Labelled rows: features looked up by key from the feature table, which is written first."""
    return risk_model.training_set(feature_table(spark, data_dir, database), risk_model.default_lookup(database))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model.split_table(training_set(spark, data_dir), validation=False)


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model.split_table(training_set(spark, data_dir), validation=True)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model.stand_in_average_precision(training_set(spark, data_dir), test_only=True)


def average_precision_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model.stand_in_average_precision(training_set(spark, data_dir), test_only=False)


def model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model.holdout_scores(training_set(spark, data_dir))


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_model.early_stopping_curve(training_set(spark, data_dir))


def trained_classifier(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE
) -> risk_model.TrainedClassifier:
    """The tuned classifier for a data folder, searched once and then reused."""
    features_df = feature_table(spark, data_dir, database)
    return risk_model.train_classifier(spark, features_df, risk_model.default_lookup(database))


def saved_model(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> SavedModel:
    """The model that scoring uses: the best of a finished search, else one with untuned settings."""
    features_df = feature_table(spark, data_dir, database)
    return risk_model.saved_model(spark, features_df, risk_model.default_lookup(database))


def tuning_trials(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Runs (or reuses) the search and writes its trials table."""
    trained = trained_classifier(spark, data_dir, database)
    return replace_table(trained.trials, "tuning_trials", database)


def best_trial(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The winning trial with its test average precision, written as a table."""
    trained = trained_classifier(spark, data_dir, database)
    return replace_table(trained.best, "best_trial", database)


def train_high_risk_classifier(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The training job: features, training set, split, search, saved model."""
    trained = trained_classifier(spark, data_dir, database)
    return trained.best.withColumn("model_path", F.lit(trained.model_path))


def holdout_evaluation(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Test-split average precision of the chosen model, stored beside the model."""
    trained = trained_classifier(spark, data_dir, database)
    lookup = risk_model.default_lookup(database)
    report = risk_model.holdout_evaluation(risk_model.training_set(lookup.table(spark), lookup), trained.model)
    report.coalesce(1).write.mode("overwrite").parquet(f"{trained.model_path}/holdout_evaluation")
    return spark.read.parquet(f"{trained.model_path}/holdout_evaluation")


def save_and_reload_model(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    trained = trained_classifier(spark, data_dir, database)
    keys = risk_model.default_lookup(database).table(spark).select("customer_id")
    return risk_model.save_and_reload(spark, trained.model, keys, fresh_dir(spark, "saved-models"))


def batch_scores(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Scores every feature-table customer with the saved model, from keys alone."""
    model = saved_model(spark, data_dir, database)
    keys = spark.table(model.lookup.table_name).select("customer_id")
    return risk_model.batch_scores(keys, model)


def predicted_high_risk(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return risk_model.predicted_high_risk(batch_scores(spark, data_dir, database))


def score_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def score_request_features(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    features_df = corrected_features(spark, data_dir)
    return risk_model.score_request_features(
        score_requests_table(spark, data_dir), features_df, risk_model.default_lookup(database)
    )


def score_requested_customers(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    model = saved_model(spark, data_dir, database)
    return risk_model.score_requests(score_requests_table(spark, data_dir), model)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose features stop the day before a customer's first dated flag."""
    rows = features.point_in_time_features(typed(spark, data_dir))
    return rows.select("customer_id", "cut_date", *[F.col(c).cast("double").alias(c) for c in features.MODEL_FEATURES], "label")


# Landed files --------------------------------------------------------------------

def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def ingest_landed_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingests the landing area into an event log (fresh root unless given); returns its rows."""
    paths = ingest.IngestPaths(root or fresh_dir(spark, "ingest"))
    ingest.ingest_batch(spark, landed_lines(spark, data_dir), paths)
    rows = ingest.event_log(spark, paths)
    return rows.select(*EVENT_COLUMNS, "src_file", "line_no", "landed_at")


def quarantine_landed_lines(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the rejected lines of first deliveries, with reasons, as a table."""
    classified = landed.classify_lines(landed.first_deliveries(landed_lines(spark, data_dir)))
    return replace_table(landed.rejected_lines(classified), "quarantined_lines", database)


def scan_landed_csv_permissive(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes every non-blank landed line, read schema-on-read, as the bronze table."""
    return replace_table(landed.permissive_rows(landed_lines(spark, data_dir)), "bronze_landed", database)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.delivery_audit(landed_lines(spark, data_dir))


# Table jobs ------------------------------------------------------------------------

def refresh_event_tables(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Full recompute of bronze, the five typed tables and the daily table."""
    return refresh.refresh_event_tables(spark, events(spark, data_dir), database)


def build_customer_feature_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The feature job: one row per account, its key validated, replaces ``customer_features``.

    Raises :class:`betsentry.plans.tables.KeyViolation`, writing nothing, when
    a customer id is NULL or repeated among the accounts.
    """
    return keyed_feature_table(typed(spark, data_dir), read_table(spark, data_dir, "accounts"), database)


def keyed_feature_table(log: DataFrame, customers: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replaces the feature table with one row per row of ``customers`` (customer_id, gender, age_band), which decide its key."""
    rows = features.customer_features(log, accounts=customers)
    return replace_keyed_table(rows, "customer_features", ["customer_id"], features.DESCRIPTION, database, keys=customers.select("customer_id"))


def _log_with_landed(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """(typed log including newly ingested landed rows, typed new rows)."""
    paths = ingest.IngestPaths(f"{root}/ingest")
    ingest.ingest_batch(spark, landed_lines(spark, data_dir), paths)
    cols = [*EVENT_COLUMNS, "src_file", "landed_at"]
    new = ingest.event_log(spark, paths).select(*cols)
    log = events(spark, data_dir).select(*cols).unionByName(new)
    return typed_events(log), typed_events(new)


def upsert_daily_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds the daily table from the log, ingests the landing area, and merges it in."""
    root = root or fresh_dir(spark, "daily-upsert")
    table = f"{root}/daily_activity"
    incremental.write_daily_table(typed(spark, data_dir), table)
    log, new = _log_with_landed(spark, data_dir, root)
    incremental.upsert_daily(spark, table, log, new)
    return incremental.read_daily_table(spark, table)


UPSERT_FEATURE_COLUMNS = [
    "customer_id", "gender", "age_band", "total_num_of_bets", "total_wagered_amt", "total_deposit_amt",
    "total_withdrawal_amt", "registration_date", "last_active_date", "is_high_risk", "avg_daily_bets",
    "avg_daily_wager", "deposit_freq", "withdrawal_freq", "win_rate", "active_betting_days_freq",
    "sports_pct_of_bets", "sports_pct_of_wagers",
]


def upsert_customer_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds the feature table, ingests the landing area, and upserts touched customers."""
    root = root or fresh_dir(spark, "feature-upsert")
    first = f"{root}/features/v0"
    features.customer_features(typed(spark, data_dir), corrected=True).write.mode("overwrite").parquet(first)
    log, new = _log_with_landed(spark, data_dir, root)
    merged = incremental.upsert_features(spark, spark.read.parquet(first), log, new)
    merged.write.mode("overwrite").parquet(f"{root}/features/v1")
    return spark.read.parquet(f"{root}/features/v1").select(*UPSERT_FEATURE_COLUMNS)


def nightly_risk_workflow(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """Ingestion, tables, features, training and scoring as one restartable run.

    ``run_root`` is the run's folder; runs with one exclude each other. Without
    it, this is a single run in a new folder, apart from the schedule.
    """
    folder = run_root or fresh_dir(spark, "nightly")
    inputs = events(spark, data_dir), landed_lines(spark, data_dir), score_requests_table(spark, data_dir)
    return workflow.nightly_risk_workflow(spark, *inputs, folder, schedule=None if run_root else folder)


def rolling_deposit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the busiest seven-day span of deposits (count and sum)."""
    return features.rolling_deposit_velocity(typed(spark, data_dir))


def customer_feature_drift(
    spark: SparkSession, data_dir: str, baseline: str = "2024-06-30", current: str = "2024-12-31"
) -> DataFrame:
    """How far each model feature's distribution moved between two cut-off dates."""
    ensure_checkpoint_dir(spark)
    both = features.features_at(typed(spark, data_dir), [baseline, current])
    rows = both.select("as_of", "customer_id", *features.MODEL_FEATURES).checkpoint()
    on = lambda day: rows.where(F.col("as_of") == F.lit(day).cast("date"))
    return features.feature_drift(on(baseline), on(current))


def scored_customers_by_band(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Share of customers the saved model flags, per age band and gender."""
    scores = batch_scores(spark, data_dir, database)
    return risk_model.scores_by_band(scores, features.first_registrations(typed(spark, data_dir)))


def player_protection_report(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes the yearly and monthly figures by age band and gender; returns them as stored."""
    t = typed(spark, data_dir)
    report = reports.player_protection_report(t, features.first_registrations(t))
    return replace_table(report, "player_protection_report", database)


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, days: tuple[str, ...] = ("2024-06-30", "2024-12-31"), root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Retrains on the data known on each of ``days``; returns all model versions with their stage.

    ``root`` is the folder of the versions; by default a new one, without earlier versions.
    """
    root = root or fresh_dir(spark, "model-versions")
    for day in days:
        model_upkeep.retrain_and_promote(spark, typed(spark, data_dir), day, risk_model.default_lookup(database), root)
    return registry.versions(spark, root).select(
        "version", "as_of", "stage", "train_rows", "test_rows", "test_positives", "average_precision"
    )


def backtest_early_warning(
    spark: SparkSession, data_dir: str, cuts: tuple[str, ...] = ("2024-03-31", "2024-06-30", "2024-09-30"), horizon: int = 90
) -> DataFrame:
    """Whether a model of the past would have warned of the next ``horizon`` days' flags, per cut-off day."""
    return model_upkeep.backtest_early_warning(typed(spark, data_dir), [dt.date.fromisoformat(cut) for cut in cuts], horizon)


def explain_high_risk_scores(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """For every customer that the saved model flags, the effect of each feature on the score."""
    model = saved_model(spark, data_dir, database)
    table = spark.table(model.lookup.table_name)
    flagged = risk_model.predicted_high_risk(risk_model.batch_scores(table, model))
    return model_upkeep.explain_scores(flagged, risk_model.training_set(table, model.lookup), model)


def risk_score_history(
    spark: SparkSession, data_dir: str, first: str = "2023-01-31", months: int = 24, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Writes every customer's score at the last day of each month from ``first`` on; returns the table as stored."""
    model = saved_model(spark, data_dir, database)
    start = dt.date.fromisoformat(first).replace(day=1)
    starts = [(start.year + (start.month - 1 + k) // 12, (start.month - 1 + k) % 12 + 1) for k in range(1, months + 1)]
    month_ends = [dt.date(year, month, 1) - dt.timedelta(days=1) for year, month in starts]
    return replace_table(model_upkeep.risk_score_history(typed(spark, data_dir), model, month_ends), "risk_score_history", database)


# Changes in play --------------------------------------------------------------------

def time_to_first_flag(spark: SparkSession, data_dir: str, until: str = "2024-12-31") -> DataFrame:
    """How long after registration customers are first flagged, per age band."""
    return behaviour.time_to_first_flag(typed(spark, data_dir), until)


def stake_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each customer's daily stakes shifted most."""
    return behaviour.stake_change_points(typed(spark, data_dir))


def self_exclusion_breaches(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Periods of self-exclusion in which bets or deposits were still accepted."""
    return behaviour.self_exclusion_breaches(typed(spark, data_dir), days)


def loss_chasing_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits after losing bets that were followed by higher stakes."""
    return behaviour.loss_chasing_deposits(events(spark, data_dir))


def effect_of_flagging(spark: SparkSession, data_dir: str, first: str = "2023-04-01", last: str = "2024-09-01") -> DataFrame:
    """Whether customers stake less after their first flag than similar customers who were never flagged."""
    return matched_controls.effect_of_flagging(typed(spark, data_dir), first, last)
