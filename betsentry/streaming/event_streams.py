"""Structured Streaming jobs over the event log and the landing area.

Every job reads a folder of arriving Parquet files as a stream and keeps its
progress (and any aggregation state) in a checkpoint folder, so it can be
stopped and restarted at any point without losing or repeating rows. Sinks
are written per micro-batch with the batch id as a partition, overwriting
only that partition: a batch replayed after a failure replaces its own
output instead of adding to it.

* :func:`route_silver_stream` fans each micro-batch out to the five typed tables.
* :func:`daily_activity_stream` aggregates each batch by customer and day and
  merges the result into a day-partitioned table, which is the only state.
* :func:`daily_activity_with_lateness_stream` does the same for rows that
  arrive on time and diverts late rows to their own table.
* :func:`first_flag_alert_stream` alerts once per customer.
* :func:`landed_files_stream` ingests landed files exactly once.
* :func:`score_request_stream` answers score requests with a saved model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from betsentry.operators import routing
from betsentry.functions.columns import iso_day
from betsentry.operators.daily import daily_partials, finish_daily, merge_partials, touched_days
from betsentry.operators.quality import LATE_AFTER_HOURS, is_late
from betsentry.plans import ingest
from betsentry.sources.event_log import FLAG, typed_events

BATCH_COL = "stream_batch"


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Arriving Parquet files under ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing only that partition."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, empty_schema: StructType | str | None = None) -> DataFrame:
    """All batch partitions of a stream sink, without the batch column."""
    try:
        return spark.read.parquet(path).drop(BATCH_COL)
    except AnalysisException:
        if empty_schema is None:
            raise
        return spark.createDataFrame([], empty_schema)


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finish(q: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise exc
    return q


# Typed tables -------------------------------------------------------------------

@dataclass(frozen=True)
class SilverPaths:
    root: str

    def table(self, kind: str) -> str:
        return f"{self.root}/{kind}"


def route_silver_stream(
    spark: SparkSession, source: str, schema: StructType, paths: SilverPaths, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Route arriving events into the five typed tables."""
    stream = read_stream(spark, source, schema, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        # The scan reads only what a table needs; that takes less than keeping whole typed events for all five.
        typed = typed_events(batch)
        for kind in routing.ROUTES:
            write_batch_partition(routing.route(typed, kind), paths.table(kind), batch_id)

    q = _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)
    return _finish(q, available_now)


def read_silver(spark: SparkSession, paths: SilverPaths, kind: str) -> DataFrame:
    return read_batches(spark, paths.table(kind))


# Daily activity -------------------------------------------------------------------

def _merge_into_days(spark: SparkSession, typed: DataFrame, table: str, staging: str, batch_id: int) -> None:
    """Add a batch of typed events to the day-partitioned table of daily partial aggregates.

    The new contents of every touched day are first written completely to the
    staging folder, under the batch's number; a replayed batch reuses its finished
    copy, so an overwrite interrupted half way is redone and no row counts twice.
    A batch starts only after the one before is done, so each replaces the staged copy of the last.
    """
    try:
        spark.read.text(f"{staging}/_SUCCESS")
        staged = spark.read.parquet(staging).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        finished = not staged.isEmpty()
    except AnalysisException:
        finished = False
    if not finished:
        added = daily_partials(typed).persist()
        try:
            try:
                current = spark.read.schema(added.schema).parquet(table).where(touched_days(added))
                merged = merge_partials(current.unionByName(added))
            except AnalysisException:
                merged = added
            merged.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(staging)
        finally:
            added.unpersist()
        staged = spark.read.parquet(staging).drop(BATCH_COL)
    # Dealt by ranges of days, each task writes a few files instead of one for every day.
    by_day = staged.repartitionByRange("date", "customer_id")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table)


def daily_activity_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Maintain the daily table from arriving events; no row is dropped as late.

    :func:`read_daily` gives the table's rows as the corrected daily activity.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        _merge_into_days(spark, typed_events(batch), table, f"{checkpoint}/staging", batch_id)

    stream = read_stream(spark, source, schema, max_files)
    return _finish(_run(stream.writeStream.foreachBatch(each), f"{checkpoint}/query", available_now), available_now)


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """Corrected daily activity from a table kept by the streams above and below; needs no shuffle."""
    return finish_daily(spark.read.parquet(table), corrected=True)


def daily_activity_with_lateness_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, late_table: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, late_after_hours: int = LATE_AFTER_HOURS,
) -> StreamingQuery:
    """Daily table of rows landing at most ``late_after_hours`` after their day; late rows apart, unchanged.

    Lateness depends only on a row's own day and landing time. There is no
    watermark: one row dated in the future would make Spark drop on-time rows of the days before.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        late = is_late(iso_day(F.col("date")), F.col("landed_at"), late_after_hours)
        write_batch_partition(batch.where(late), late_table, batch_id)
        _merge_into_days(spark, typed_events(batch.where(~late)), table, f"{checkpoint}/staging", batch_id)

    stream = read_stream(spark, source, schema, max_files)
    return _finish(_run(stream.writeStream.foreachBatch(each), f"{checkpoint}/query", available_now), available_now)


# Alerts ------------------------------------------------------------------------------

def first_flag_alert_stream(
    spark: SparkSession, source: str, schema: StructType, alerts: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Append one alert per customer when their first flag arrives.

    Within a batch a customer's alert is built from the flag rows with the
    earliest landing time; customers alerted by an earlier batch are skipped,
    so an alert is never repeated, restarts included. Each batch also notes the
    smallest flag date it holds per customer, by which :func:`read_alerts`
    corrects alerts when an earlier-dated flag lands later.
    """
    typed = typed_events(read_stream(spark, source, schema, max_files))
    flags = typed.where((F.col("event_type") == FLAG) & F.col("customer_id").isNotNull()).select(
        "customer_id", "date", "landed_at"
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        by_landing = batch.groupBy("customer_id", "landed_at").agg(F.min("date").alias("date"), F.count(F.lit(1)).alias("flag_rows"))
        found = by_landing.groupBy("customer_id").agg(
            F.min("landed_at").alias("alerted_at"), F.min_by("flag_rows", "landed_at").alias("flag_rows"), F.min("date").alias("first_flag_date")
        ).persist()
        try:
            write_batch_partition(found.select("customer_id", "first_flag_date"), f"{alerts}/dates", batch_id)
            raised = found.select("customer_id", "alerted_at", "flag_rows")
            try:
                earlier = spark.read.parquet(f"{alerts}/raised").where(F.col(BATCH_COL) < batch_id).select("customer_id")
                raised = raised.join(earlier, "customer_id", "left_anti")
            except AnalysisException:
                pass
            write_batch_partition(raised, f"{alerts}/raised", batch_id)
        finally:
            found.unpersist()

    q = _run(flags.writeStream.foreachBatch(each), checkpoint, available_now)
    return _finish(q, available_now)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts raised so far, each with the smallest flag date of its customer that has landed (NULL if none is valid)."""
    raised = read_batches(spark, f"{alerts}/raised", "customer_id string, alerted_at timestamp, flag_rows bigint")
    dates = read_batches(spark, f"{alerts}/dates", "customer_id string, first_flag_date date")
    first = dates.groupBy("customer_id").agg(F.min("first_flag_date").alias("first_flag_date"))
    return raised.join(first, "customer_id", "left").select("customer_id", "alerted_at", "first_flag_date", "flag_rows")


# Landed files ---------------------------------------------------------------------------

def landed_files_stream(
    spark: SparkSession, source: str, schema: StructType, paths: ingest.IngestPaths, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Ingest arriving landed lines; each batch is an idempotent ingestion batch."""
    stream = read_stream(spark, source, schema, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_batch(spark, batch, paths, batch_id=batch_id)

    q = _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)
    return _finish(q, available_now)


# Scoring ------------------------------------------------------------------------------------

def score_request_stream(
    spark: SparkSession, source: str, schema: StructType, model, out: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Answer arriving score requests with ``model`` (a saved model with its lookup)."""
    stream = read_stream(spark, source, schema, max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        spine = batch.select("request_id", "customer_id")
        scored = model.score_keys(spine).select("request_id", "customer_id", "score", "prediction")
        write_batch_partition(scored, out, batch_id)

    q = _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)
    return _finish(q, available_now)
