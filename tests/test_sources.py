"""Readers: event CSV files with the declared schema, and landed files as lines."""

from __future__ import annotations

import os

from betsentry import jobs
from betsentry.plans import tables
from betsentry.sources.event_log import EVENT_COLUMNS, read_event_csv
from tests.compare import assert_same_rows


def test_event_csv_round_trip(spark, sf0001, tmp_path):
    rows = jobs.events(spark, sf0001).select(*EVENT_COLUMNS)
    # Text fields with commas are quoted by the writer; an empty value stays empty (NULL).
    (
        rows.write.option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(str(tmp_path / "csv"))
    )
    back = read_event_csv(spark, str(tmp_path / "csv"))
    assert back.columns == EVENT_COLUMNS
    assert_same_rows(back.collect(), rows.collect())


def test_header_line_becomes_a_row_by_default(spark, tmp_path):
    path = tmp_path / "h.csv"
    # A made-up two-line file: a header, then one bet.
    path.write_text(",".join(EVENT_COLUMNS) + "\ncust-000000000001,,,2024-01-02,1,bet,slots,5,win,5,0,5,,\n")
    plain = read_event_csv(spark, str(path)).collect()
    assert len(plain) == 2 and plain[0].customer_id == "customer_id" and plain[0].wager_amount is None
    with_header = read_event_csv(spark, str(path), header=True).collect()
    assert len(with_header) == 1


def test_keyed_table_rejects_repeated_keys_and_keeps_the_old_table(spark):
    good = spark.createDataFrame([("a", 1), ("b", 2)], "customer_id string, v int")
    tables.replace_keyed_table(good, "keyed_check", ["customer_id"], "made-up rows for the test")
    bad = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "customer_id string, v int")
    try:
        tables.replace_keyed_table(bad, "keyed_check", ["customer_id"], "made-up rows for the test")
        raise AssertionError("expected a key violation")
    except tables.KeyViolation:
        pass
    kept = spark.table("betsentry.keyed_check").collect()
    assert sorted(tuple(r) for r in kept) == [("a", 1), ("b", 2)]
    props = tables.table_properties(spark, "keyed_check")
    assert props["primary_keys"] == "customer_id"
    assert tables.table_comment(spark, "keyed_check") == "made-up rows for the test"
