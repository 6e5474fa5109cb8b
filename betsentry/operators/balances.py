"""Do recorded account balances agree with the bets and payments between them?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betsentry.sources.event_log import BET, DEPOSIT, WITHDRAWAL, once_per_day


def reconcile_account_balances(events: DataFrame) -> DataFrame:
    """Per customer and day: opening and closing balance, what moved between them, and the gaps.

    Rows of the raw log repeated in full count once; rows without a customer or a
    valid day are left out. The day's first numbered event gives the opening
    balance, its last one the closing balance; of ties, the smallest opening and
    the largest closing balance count. ``day_gap`` is what the day's events do not
    explain; ``carry_gap`` what changed since the customer's previous day. A gap
    with an unknown balance is NULL.
    """
    kind, number = F.col("event_type"), F.col("date_transaction_id")
    once = once_per_day(events.where(kind.isin(BET, DEPOSIT, WITHDRAWAL)))
    moved = F.when(kind == BET, F.col("win_loss_amount")).when(kind == DEPOSIT, F.col("deposit_amount")).otherwise(-F.col("withdrawal_amount"))
    # A NULL sorts before any balance, so the largest is never one; for the smallest, NULLs are put last.
    first = F.min(F.when(number.isNotNull(), F.struct(number, F.col("initial_balance").isNull().alias("unknown"), "initial_balance")))
    last = F.max(F.when(number.isNotNull(), F.struct(number, "ending_balance")))
    days = (
        once.groupBy("customer_id", "date")
        .agg(
            F.count("*").alias("events"),
            first["initial_balance"].alias("opening_balance"),
            last["ending_balance"].alias("closing_balance"),
            F.coalesce(F.sum(moved), F.lit(0).cast("decimal(28,2)")).alias("movement"),
        )
    )
    before = F.lag("closing_balance").over(Window.partitionBy("customer_id").orderBy("date"))
    opening, closing = F.col("opening_balance"), F.col("closing_balance")
    gaps = days.withColumn("day_gap", closing - opening - F.col("movement")).withColumn("carry_gap", opening - before)
    amounts = ["opening_balance", "closing_balance", "movement", "day_gap", "carry_gap"]
    return gaps.select("customer_id", "date", "events", *(F.col(c).cast("double").alias(c) for c in amounts))
