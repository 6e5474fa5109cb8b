"""Cases that once gave wrong results, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from betsentry import jobs
from betsentry.functions.columns import decimal_text_cents
from betsentry.plans import tables


def test_text_amounts_round_once(spark):
    rows = spark.createDataFrame([("0.00499999999999",), ("0.005",), ("12345678901234567",)], "t string")
    got = [str(r[0]) for r in rows.select(decimal_text_cents(F.col("t"))).collect()]
    assert got == ["0.00", "0.01", "12345678901234567.00"]


def test_bad_key_writes_nothing(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "customer_id string, v int")
    with pytest.raises(tables.KeyViolation):
        tables.replace_keyed_table(rows, "never_written", ["customer_id"], "made-up rows", keys=rows)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(tables.table_location(spark, tables.DEFAULT_DATABASE, "never_written"))


def test_the_logs_own_registrations_break_the_feature_tables_key(spark, sf0001):
    built = jobs.build_customer_feature_table(spark, sf0001, database="fault_check").collect()
    assert len(built) == spark.read.parquet(f"{sf0001}/accounts.parquet").count()
    log = jobs.typed(spark, sf0001)
    with pytest.raises(tables.KeyViolation):
        jobs.keyed_feature_table(log, log.where("event_type = 'register'"), database="fault_check")
    assert sorted(map(str, spark.table("fault_check.customer_features").collect())) == sorted(map(str, built))
