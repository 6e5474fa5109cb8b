"""Catalog tables written by the refresh job answer plain SQL reports."""

from __future__ import annotations

from betsentry import jobs
from betsentry.plans import tables
from betsentry.sources.event_log import EVENT_COLUMNS


def test_refresh_writes_seven_tables_and_sql_reads_them(spark, sf0001):
    gold_rows = jobs.refresh_event_tables(spark, sf0001, database="refresh_check").count()
    names = {t.name for t in spark.catalog.listTables("refresh_check")}
    assert {"bronze_events", "silver_bets", "silver_deposits", "silver_flagged_high_risk",
            "silver_registrations", "silver_withdrawals", "gold_daily_activity"} <= names
    flagged = spark.sql(
        "SELECT count(customer_id) AS n FROM refresh_check.gold_daily_activity WHERE is_high_risk = 1"
    ).first()["n"]
    assert flagged == jobs.high_risk_day_count(spark, sf0001).first()["flagged_rows"]
    monthly = spark.sql(
        "SELECT month(date) AS month, avg(num_bets) AS a FROM refresh_check.gold_daily_activity "
        "GROUP BY month(date) ORDER BY month"
    ).collect()
    want = {r.month: r.avg_num_bets for r in jobs.monthly_avg_bets(spark, sf0001).collect()}
    assert {r.month: round(r.a, 9) for r in monthly} == {k: round(v, 9) for k, v in want.items()}
    # A second run replaces the tables with the same contents.
    again = jobs.refresh_event_tables(spark, sf0001, database="refresh_check")
    assert again.count() == gold_rows
    bronze = spark.table("refresh_check.bronze_events")
    assert bronze.count() == jobs.events(spark, sf0001).count() and bronze.drop("event_kind").columns == EVENT_COLUMNS


def test_drop_table_tolerates_absence(spark):
    tables.drop_table_if_exists(spark, "never_written", database="refresh_check")
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").saveAsTable("refresh_check.drop_me")
    tables.drop_table_if_exists(spark, "drop_me", database="refresh_check")
    assert "drop_me" not in {t.name for t in spark.catalog.listTables("refresh_check")}
