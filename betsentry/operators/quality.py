"""Data-quality checks on the raw event log.

The feed is dirty: exact repeated rows, customers who never registered or
registered twice, dates in other layouts, rows landing days late. Each check
is one aggregate over the log, so each costs a single shuffle. Checks that
compare whole rows deal them out before grouping: nearly all rows differ, so
grouping them earlier would only fill memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from betsentry.functions.columns import count_when, iso_day
from betsentry.session import dealt
from betsentry.sources.event_log import ACTIVITY_KINDS, KINDS, REGISTER

LATE_AFTER_HOURS = 48


def _repeats_together(events: DataFrame) -> DataFrame:
    """The rows dealt out so that equal ones meet in one task; they come from one file, so they are few.

    Fractions are left out of the dealing: 0.0 and -0.0 are equal, but not dealt alike.
    """
    return dealt(events, *[f.name for f in events.schema if not isinstance(f.dataType, FractionalType)])


def event_log_duplicates(events: DataFrame) -> DataFrame:
    """Rows occurring two or more times, identical in every column, with copies."""
    cols = events.columns
    return _repeats_together(events).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def dedupe_event_log(events: DataFrame) -> DataFrame:
    """The log with exact repeated rows kept once; values are unchanged."""
    return _repeats_together(events).dropDuplicates()


def unregistered_customers(typed: DataFrame) -> DataFrame:
    """Customers with bet, money or flag rows but no register row."""
    active = F.col("event_type").isin(*ACTIVITY_KINDS)
    return (
        typed.where(F.col("customer_id").isNotNull() & F.col("event_type").isin(*KINDS))
        .groupBy("customer_id")
        .agg(
            count_when(active).alias("events"),
            count_when(F.col("event_type") == REGISTER).alias("_regs"),
            F.min(F.when(active, F.col("date"))).alias("first_date"),
            F.max(F.when(active, F.col("date"))).alias("last_date"),
        )
        .where((F.col("events") > 0) & (F.col("_regs") == 0))
        .drop("_regs")
    )


def repeated_registrations(typed: DataFrame) -> DataFrame:
    """Customers with two or more register rows, which break the feature key."""
    return (
        typed.where((F.col("event_type") == REGISTER) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct("age_band").alias("age_bands"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("registrations") >= 2)
    )


def unparsable_event_dates(events: DataFrame) -> DataFrame:
    """Date texts that are not valid ISO days, with how many rows hold each."""
    return (
        events.where(F.col("date").isNotNull() & iso_day(F.col("date")).isNull())
        .groupBy(F.col("date").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hours_after_day_end(day: Column, landed_at: Column) -> Column:
    """Hours from the end of ``day`` (next midnight, UTC) to ``landed_at``.

    Computed on epoch microseconds, so the session time zone does not matter.
    """
    end_us = (F.unix_date(day).cast("bigint") + 1) * F.lit(86_400_000_000)
    return (F.unix_micros(landed_at) - end_us) / F.lit(3_600_000_000.0)


def is_late(day: Column, landed_at: Column, hours: int = LATE_AFTER_HOURS) -> Column:
    """True when a row landed more than ``hours`` after its day ended, or has no valid day."""
    return F.coalesce(hours_after_day_end(day, landed_at) > hours, F.lit(True))


def late_arrivals_by_day(typed: DataFrame) -> DataFrame:
    """Per event day: rows, rows landing more than 48 hours after the day, largest delay."""
    delay = hours_after_day_end(F.col("date"), F.col("landed_at"))
    return (
        typed.where(F.col("date").isNotNull())
        .select("date", delay.alias("delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_when(F.col("delay") > LATE_AFTER_HOURS).alias("late_rows"),
            F.max("delay").cast("double").alias("max_delay_hours"),
        )
    )
