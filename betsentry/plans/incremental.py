"""Incremental maintenance of the daily activity and feature tables.

New events touch a few customer-days and customers. Rather than rebuilding
everything, only what they touch is recomputed from the event log, which by
then already holds the new rows:

* Daily activity is stored partitioned by day. The groups that the new rows
  touch (customer, day, and the kind when a key is NULL) are recomputed; the
  other rows of the touched days are carried over unchanged; only the touched
  day partitions are overwritten.
* The feature table is recomputed for the customers the new rows touch and
  merged with the untouched customers' rows into a new version of the table.

Both merges are idempotent: recomputing from the log twice gives the same
rows. The merged rows are checkpointed to the shared checkpoint folder before
the overwrite, so the write never reads the files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betsentry.operators.daily import DAILY_COLUMNS, daily_partials, finish_daily, touched_days
from betsentry.operators.features import customer_features
from betsentry.sources.event_log import ACTIVITY_KINDS, KINDS, REGISTER
from betsentry.session import ensure_checkpoint_dir

GROUP_KEYS = ["customer_id", "date", "null_key_kind"]


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def daily_rows(typed: DataFrame) -> DataFrame:
    """Corrected daily rows with their group key, ready to store."""
    return finish_daily(daily_partials(typed), corrected=True, keep_group_key=True)


def write_daily_table(typed: DataFrame, path: str) -> None:
    """Write the corrected daily table of ``typed`` to ``path``, partitioned by day."""
    daily_rows(typed).write.mode("overwrite").partitionBy("date").parquet(path)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def touched_groups(new_typed: DataFrame) -> DataFrame:
    """Daily groups that new rows fall in."""
    acts = new_typed.where(F.col("event_type").isin(*ACTIVITY_KINDS))
    nk = F.when(F.col("customer_id").isNull() | F.col("date").isNull(), F.col("kind"))
    return acts.select("customer_id", "date", nk.alias("null_key_kind")).distinct()


def events_near(log_typed: DataFrame, groups: DataFrame) -> DataFrame:
    """The log's rows on the days of ``groups``, and those without a valid day if a group has none.

    Days are compared as the text that the log holds, so the scan skips files
    and row groups without them. They are as few as the days of one batch.
    """
    days = [r["date"] for r in groups.select("date").distinct().collect()]
    dated = F.col("date_text").isin([day.isoformat() for day in days if day is not None])
    return log_typed.where(dated | F.col("date").isNull() if None in days else dated)


def upsert_daily(spark: SparkSession, path: str, log_typed: DataFrame, new_typed: DataFrame) -> None:
    """Recompute the groups ``new_typed`` touches from ``log_typed`` and merge them in.

    ``log_typed`` is the whole typed event log, new rows included.
    """
    ensure_checkpoint_dir(spark)
    groups = touched_groups(new_typed).checkpoint()
    nk = F.when(F.col("customer_id").isNull() | F.col("date").isNull(), F.col("kind"))
    log = events_near(log_typed, groups).withColumn("null_key_kind", nk)
    affected_log = log.join(groups, _null_safe(log, groups, GROUP_KEYS), "left_semi").drop("null_key_kind")
    recomputed = daily_rows(affected_log)
    current = spark.read.parquet(path)
    same_days = current.where(touched_days(groups))
    untouched = same_days.join(groups, _null_safe(same_days, groups, GROUP_KEYS), "left_anti")
    merged = untouched.unionByName(recomputed).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def touched_customers(new_typed: DataFrame) -> DataFrame:
    return new_typed.where(F.col("customer_id").isNotNull() & F.col("event_type").isin(*KINDS)).select(
        "customer_id"
    ).distinct()


def upsert_features(spark: SparkSession, current: DataFrame, log_typed: DataFrame, new_typed: DataFrame) -> DataFrame:
    """The corrected feature table with the touched customers recomputed.

    Customers first registering among the new rows are inserted; untouched
    customers keep their rows exactly. Returns the merged rows, checkpointed.
    """
    ensure_checkpoint_dir(spark)
    who = touched_customers(new_typed).checkpoint()
    their_log = log_typed.join(who, "customer_id", "left_semi")
    recomputed = customer_features(their_log, corrected=True)
    untouched = current.join(who, "customer_id", "left_anti")
    return untouched.unionByName(recomputed.select(*current.columns)).checkpoint()


def registered_customers(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("event_type") == REGISTER) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
