"""Daily activity per customer: bets, deposits, withdrawals and flag markers.

The gold table combines three daily aggregates and the flag markers. Written
as three aggregates and three full outer joins it needs six shuffles, because
each outer join coalesces its keys and loses the partitioning. Here it is one
aggregate over the activity rows grouped by customer and day, with every
measure guarded by its event kind; that is a single shuffle. Small batches are
summed up before it, whole logs after it.

Two rules reproduce the outer-join result exactly:

* Rows whose customer or day is NULL never match in an equi-join, so for them
  the event kind becomes a third grouping key and each kind stays apart.
* Each flag row of a customer-day matches that day once, so the day's row is
  emitted ``greatest(flags, 1)`` times. The corrected table emits it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betsentry.functions.columns import count_when, mean2
from betsentry.session import dealt
from betsentry.sources.event_log import ACTIVITY_KINDS, BET, DEPOSIT, FLAG, SPORTS, WIN, WITHDRAWAL

DAILY_COLUMNS = [
    "customer_id", "date", "num_bets", "total_wagered", "min_wager", "max_wager",
    "mean_wager", "winnings_losses", "num_deposits", "total_deposit_amt",
    "num_withdrawals", "total_withdrawal_amt", "is_high_risk",
]
DAILY_MONEY = [
    "total_wagered", "min_wager", "max_wager", "winnings_losses",
    "total_deposit_amt", "total_withdrawal_amt",
]


def _kind(k: str) -> Column:
    return F.col("event_type") == k


def daily_bets(typed: DataFrame) -> DataFrame:
    """Per customer and day among bets: count, stake total/min/max/mean, net result.

    NULL keys group as one value each; measures over nothing stay NULL.
    """
    g = typed.where(_kind(BET)).groupBy("customer_id", "date").agg(
        F.count("date_transaction_id").alias("num_bets"),
        F.sum("wager_amount").alias("total_wagered"),
        F.min("wager_amount").alias("min_wager"),
        F.max("wager_amount").alias("max_wager"),
        F.count("wager_amount").alias("_stakes"),
        F.sum("win_loss_amount").alias("winnings_losses"),
    )
    return g.select(
        "customer_id", "date", "num_bets",
        F.col("total_wagered").cast("double").alias("total_wagered"),
        F.col("min_wager").cast("double").alias("min_wager"),
        F.col("max_wager").cast("double").alias("max_wager"),
        mean2(F.col("total_wagered"), F.col("_stakes")).alias("mean_wager"),
        F.col("winnings_losses").cast("double").alias("winnings_losses"),
    )


def _daily_money(typed: DataFrame, kind: str, amount: str, count_name: str, total_name: str) -> DataFrame:
    return (
        typed.where(_kind(kind))
        .groupBy("customer_id", "date")
        .agg(F.count(F.lit(1)).alias(count_name), F.sum(amount).alias(total_name))
        .select("customer_id", "date", count_name, F.col(total_name).cast("double").alias(total_name))
    )


def daily_deposits(typed: DataFrame) -> DataFrame:
    """Deposit count and total per customer and day."""
    return _daily_money(typed, DEPOSIT, "deposit_amount", "num_deposits", "total_deposit_amt")


def daily_withdrawals(typed: DataFrame) -> DataFrame:
    """Withdrawal count and total per customer and day."""
    return _daily_money(typed, WITHDRAWAL, "withdrawal_amount", "num_withdrawals", "total_withdrawal_amt")


def daily_flag_markers(typed: DataFrame) -> DataFrame:
    """One marker row of 1 per flag event, without deduplication."""
    return typed.where(_kind(FLAG)).select(
        "customer_id", "date", F.lit(1).cast("int").alias("is_high_risk")
    )


def daily_partials(typed: DataFrame, deal: bool = False) -> DataFrame:
    """Mergeable per-group partial aggregates of the activity rows.

    Group key: ``customer_id``, ``date`` and ``null_key_kind`` (the kind, only
    when a key is NULL). Sums and extremes are exact cents, so partials of
    disjoint row sets combine by sum, min and max; streaming and incremental
    jobs rely on that.

    With ``deal`` the events are dealt out by their group before they are summed
    up. In a large log, most customer-days have few events: summing them up in
    the tasks that read them fills memory and then disk, and saves little.
    """
    bet, win = _kind(BET), F.col("win_loss") == WIN
    sports = bet & (F.col("game_type") == SPORTS)
    # Only what the sums need, and marks instead of texts, so that little is shuffled.
    acts = typed.where(F.col("event_type").isin(*ACTIVITY_KINDS)).select(
        "customer_id",
        "date",
        F.when(F.col("customer_id").isNull() | F.col("date").isNull(), F.col("kind")).alias("null_key_kind"),
        (bet & F.col("date_transaction_id").isNotNull()).alias("numbered_bet"),
        F.when(bet, F.col("wager_amount")).alias("wager_amount"),
        F.when(bet, F.col("win_loss_amount")).alias("win_loss_amount"),
        _kind(DEPOSIT).alias("deposit"),
        F.when(_kind(DEPOSIT), F.col("deposit_amount")).alias("deposit_amount"),
        _kind(WITHDRAWAL).alias("withdrawal"),
        F.when(_kind(WITHDRAWAL), F.col("withdrawal_amount")).alias("withdrawal_amount"),
        _kind(FLAG).alias("flag"),
        (bet & win).alias("winning_bet"),
        sports.alias("sports_bet"),
    )
    if deal:
        acts = dealt(acts, "customer_id", "date", "null_key_kind")
    sports = F.col("sports_bet")
    return acts.groupBy("customer_id", "date", "null_key_kind").agg(
        count_when(F.col("numbered_bet")).alias("num_bets"),
        F.sum("wager_amount").alias("total_wagered"),
        F.min("wager_amount").alias("min_wager"),
        F.max("wager_amount").alias("max_wager"),
        F.count("wager_amount").alias("stakes"),
        F.sum("win_loss_amount").alias("winnings_losses"),
        count_when(F.col("deposit")).alias("num_deposits"),
        F.sum("deposit_amount").alias("total_deposit_amt"),
        count_when(F.col("withdrawal")).alias("num_withdrawals"),
        F.sum("withdrawal_amount").alias("total_withdrawal_amt"),
        count_when(F.col("flag")).alias("flags"),
        # Per-bet measures rolled up into customer features.
        count_when(F.col("winning_bet")).alias("winning_bets"),
        count_when(sports).alias("sports_rows"),
        F.count(F.when(sports, F.col("wager_amount"))).alias("sports_stakes"),
        F.sum(F.when(sports, F.col("wager_amount"))).alias("sports_wagered"),
        F.sum(F.when(sports, F.col("win_loss_amount"))).alias("sports_win_loss"),
        count_when(sports & F.col("winning_bet")).alias("sports_wins"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates of disjoint rows into one row per group."""
    keys = ["customer_id", "date", "null_key_kind"]
    how = {"min_wager": F.min, "max_wager": F.max}
    measures = [f for f in partials.schema if f.name not in keys]
    return partials.groupBy(*keys).agg(*(how.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in measures))


def finish_daily(
    partials: DataFrame, corrected: bool, exact: bool = False, keep_group_key: bool = False
) -> DataFrame:
    """Turn partial aggregates into daily activity rows, zero-filling numbers.

    ``corrected`` keeps one row per group; otherwise a group with ``n`` flags
    is emitted ``n`` times (at least once), as the joined tables do. With
    ``exact`` money stays as cents decimals (for further aggregation). With
    ``keep_group_key`` the ``null_key_kind`` grouping column is kept, so stored
    rows can later be matched to the group they came from.
    """
    def money(c: str) -> Column:
        v = F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)"))
        return (v if exact else v.cast("double")).alias(c)

    flags = F.col("flags")
    out = partials.select(
        "customer_id",
        "date",
        F.col("num_bets").cast("bigint").alias("num_bets"),
        money("total_wagered"),
        money("min_wager"),
        money("max_wager"),
        F.coalesce(mean2(F.col("total_wagered"), F.col("stakes")), F.lit(0.0)).alias("mean_wager"),
        money("winnings_losses"),
        F.col("num_deposits").cast("bigint").alias("num_deposits"),
        money("total_deposit_amt"),
        F.col("num_withdrawals").cast("bigint").alias("num_withdrawals"),
        money("total_withdrawal_amt"),
        F.when(flags > 0, 1).otherwise(0).cast("int").alias("is_high_risk"),
        *([] if corrected else [flags]),
        *([F.col("null_key_kind")] if keep_group_key else []),
    )
    if corrected:
        return out
    return fan_out(out).select(*DAILY_COLUMNS, *(["null_key_kind"] if keep_group_key else []))


def fan_out(rows: DataFrame, copies_col: str = "flags", chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``greatest(copies, 1)`` times, as the flag join does.

    Copies are made in chunks, so a customer-day with a huge number of flags
    never needs an array of that length.
    """
    n = F.greatest(F.col(copies_col), F.lit(1))
    chunks = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk))))
    size = F.least(F.lit(chunk), n - F.col("_chunk") * chunk)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop("_chunk", "_copy")


def gold_daily_activity(
    typed: DataFrame, corrected: bool = False, exact: bool = False, deal: bool = False
) -> DataFrame:
    """The daily activity table; ``corrected`` gives one row per customer-day, ``deal`` is for whole logs."""
    return finish_daily(daily_partials(typed, deal), corrected=corrected, exact=exact)


def touched_days(rows: DataFrame) -> Column:
    """Partition filter for the days ``rows`` fall on (and the NULL day).

    The distinct days of one batch are few (bounded by the calendar), so they
    are listed and given to the scan as a partition filter: only the touched
    day partitions of the table are read and rewritten.
    """
    days = [r["date"] for r in rows.where(F.col("date").isNotNull()).select("date").distinct().collect()]
    return F.col("date").isin(days) | F.col("date").isNull()
