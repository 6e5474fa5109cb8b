"""The raw event log: its declared schema, readers, and the typed view of it.

The log is a sparse union of event kinds told apart by ``event_type``. Every
job reads it through :func:`typed_events`, which parses the day once, rounds
every amount to exact cents once, and tags each row with its kind, so that
later operators never re-parse text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from betsentry.functions.columns import cents, iso_day
from betsentry.session import dealt

# The fourteen positional fields of an event file, in file order.
EVENT_FIELDS = [
    ("customer_id", StringType()),
    ("age_band", StringType()),
    ("gender", StringType()),
    ("date", StringType()),
    ("date_transaction_id", IntegerType()),
    ("event_type", StringType()),
    ("game_type", StringType()),
    ("wager_amount", FloatType()),
    ("win_loss", StringType()),
    ("win_loss_amount", FloatType()),
    ("initial_balance", FloatType()),
    ("ending_balance", FloatType()),
    ("withdrawal_amount", FloatType()),
    ("deposit_amount", FloatType()),
]
EVENT_SCHEMA = StructType([StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
AMOUNT_COLUMNS = [n for n, t in EVENT_FIELDS if isinstance(t, FloatType)]
# Columns describing the landed file a row came from.
FILE_COLUMNS = ["src_file", "landed_at"]

# Event kinds routed to typed tables; matching is exact (case and spaces count).
BET = "bet"
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"
REGISTER = "register"
FLAG = "flagged_high_risk"
KINDS = (BET, DEPOSIT, WITHDRAWAL, REGISTER, FLAG)
ACTIVITY_KINDS = (BET, DEPOSIT, WITHDRAWAL, FLAG)
SPORTS = "sports betting"
WIN = "win"


def read_event_csv(
    spark: SparkSession, path: str, header: bool = False, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Scan event CSV files with the declared schema.

    With the defaults this reads files exactly as the ingestion has always
    done: no header handling (a header line becomes a row) and bad or missing
    fields become NULL.
    """
    return (
        spark.read.schema(EVENT_SCHEMA)
        .option("header", header)
        .option("mode", mode)
        .csv(path)
    )


def kind_of(event_type: Column) -> Column:
    """The routed kind of an event, or NULL for any other or NULL event type."""
    return F.when(event_type.isin(*KINDS), event_type)


def typed_events(events: DataFrame) -> DataFrame:
    """Typed view of the log: ``day`` as DATE, amounts as exact cents, ``kind``.

    Text columns are kept as given. ``day`` is NULL unless ``date`` is a valid
    ISO day. Columns missing from ``events`` (for example the file columns of
    a bare 14-field scan) are simply not carried.
    """
    cols = [F.col(c) for c in events.columns if c not in AMOUNT_COLUMNS and c != "date"]
    amounts = [cents(F.col(c)).alias(c) for c in AMOUNT_COLUMNS if c in events.columns]
    return events.select(
        *cols,
        F.col("date").alias("date_text"),
        iso_day(F.col("date")).alias("date"),
        *amounts,
        kind_of(F.col("event_type")).alias("kind"),
    )


def once_per_day(events: DataFrame) -> DataFrame:
    """Typed events with a customer and a valid day, rows of the raw log repeated in full only once.

    The rows are dealt out by customer and day before they are compared, so
    that comparing them and grouping them by customer and day take one shuffle.
    """
    day = iso_day(F.col("date"))
    dated = events.where(F.col("customer_id").isNotNull() & day.isNotNull()).withColumn("day", day)
    once = dealt(dated, "customer_id", "day").dropDuplicates()
    return typed_events(once).drop("date").withColumnRenamed("day", "date")
