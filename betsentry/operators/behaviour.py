"""Changes in how customers play: time to the first flag, stake shifts, broken self-exclusions, chased losses.

Every window here runs over the days of one customer or the events of one
customer's day, so its size is bounded by the calendar or by a day's play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betsentry.functions.columns import count_when, mean2
from betsentry.operators.features import first_registrations
from betsentry.session import dealt
from betsentry.sources.event_log import BET, DEPOSIT, FLAG, once_per_day

SELF_EXCLUSION = "self_exclusion_request"


def _dated(typed: DataFrame, *kinds: str) -> DataFrame:
    return typed.where(F.col("event_type").isin(*kinds) & F.col("customer_id").isNotNull() & F.col("date").isNotNull())


def time_to_first_flag(typed: DataFrame, until: str = "2024-12-31") -> DataFrame:
    """Per age band: the share of customers not yet flagged by days since registration (Kaplan-Meier).

    Customers without a flag up to ``until`` count as followed until then, so
    recent registrations don't look safer than they are. Customers flagged
    before they registered are left out.
    """
    last = F.lit(until).cast("date")
    flags = _dated(typed, FLAG).where(F.col("date") <= last).groupBy("customer_id").agg(F.min("date").alias("flagged_on"))
    followed = (
        first_registrations(typed)
        .where(F.col("registration_date") <= last)
        .join(flags, "customer_id", "left")
        .select("age_band", F.datediff(F.coalesce("flagged_on", last), "registration_date").alias("days"), F.col("flagged_on").isNotNull().alias("is_flagged"))
        .where("days >= 0")
    )
    per_day = followed.groupBy("age_band", "days").agg(F.count("*").alias("ended"), count_when(F.col("is_flagged")).alias("flagged"))
    band = Window.partitionBy("age_band")
    kept = (1 - F.col("flagged") / F.col("at_risk")).alias("kept")
    return (
        per_day.withColumn("at_risk", F.sum("ended").over(band.orderBy(F.desc("days"))))
        .where("flagged > 0")
        .select("age_band", "days", "at_risk", "flagged", F.product(kept).over(band.orderBy("days")).alias("share_unflagged"))
    )


def stake_change_points(typed: DataFrame) -> DataFrame:
    """Per customer: the day that best splits the daily stakes into lower and higher ones (Pettitt's test).

    A split's shift counts the pairs of an earlier and a later day by which of
    the two has the larger stake. Pairs inside the earlier part cancel out, so
    the shift is the running sum, over its days, of the days with a larger
    stake less those with a smaller one: two rankings instead of all pairs.
    """
    days = _dated(typed, BET).where("wager_amount IS NOT NULL").groupBy("customer_id", "date").agg(F.sum("wager_amount").alias("stake"))
    own = Window.partitionBy("customer_id")
    by_stake = own.orderBy("stake")
    by_day = own.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    # Days up to a stake, its equals included, are counted in the same order as its rank: one sort gives both.
    smaller, larger = F.rank().over(by_stake) - 1, F.col("n") - F.count("*").over(by_stake)
    ranked = (
        dealt(days, "customer_id")
        .withColumn("n", F.count("*").over(by_stake.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("customer_id", "date", "stake", "n", (larger - smaller).alias("larger"))
    )
    splits = ranked.select(
        "customer_id",
        "n",
        "stake",
        F.lead("date").over(own.orderBy("date")).alias("changed_on"),
        F.count("*").over(by_day).alias("days_before"),
        F.sum("stake").over(by_day).alias("before"),
        F.sum("larger").over(by_day).alias("shift"),
    )
    # The last day splits nothing: the shift over all days is 0.
    order = F.when(F.col("shift") != 0, F.struct(F.abs("shift"), -F.col("days_before")))
    split = F.struct("n", "changed_on", "days_before", "before", "shift")
    best = splits.groupBy("customer_id").agg(F.max_by(split, order).alias("s"), F.sum("stake").alias("total")).where("s IS NOT NULL")
    n = F.col("n").cast("double")
    return best.select("customer_id", "total", "s.*").select(
        "customer_id",
        F.col("n").alias("betting_days"),
        "changed_on",
        "shift",
        mean2(F.col("before"), F.col("days_before")).alias("mean_before"),
        mean2(F.col("total") - F.col("before"), F.col("n") - F.col("days_before")).alias("mean_after"),
        F.least(F.lit(1.0), 2 * F.exp(-6 * F.pow(F.col("shift").cast("double"), 2) / (n * n * n + n * n))).alias("p_value"),
    )


def self_exclusion_breaches(typed: DataFrame, days: int = 180) -> DataFrame:
    """Bets and deposits that were accepted although the customer had asked to be excluded.

    A request excludes from the next day on, for ``days`` days. Requests whose
    exclusions overlap or touch form one period. One row per period with a breach.
    """
    own = Window.partitionBy("customer_id").orderBy("date")
    asked = _dated(typed, SELF_EXCLUSION).groupBy("customer_id", "date").agg(F.count("*").alias("requests"))
    starts = F.coalesce(F.datediff("date", F.lag("date").over(own)) > days, F.lit(True)).cast("int")
    periods = (
        asked.withColumn("starts", starts)
        .withColumn("period", F.sum("starts").over(own))
        .groupBy("customer_id", "period")
        .agg(F.date_add(F.min("date"), 1).alias("excluded_from"), F.date_add(F.max("date"), days).alias("excluded_until"), F.sum("requests").alias("requests"))
    )
    bet, deposit = (F.col("event_type") == kind for kind in (BET, DEPOSIT))
    played = (
        _dated(typed, BET, DEPOSIT)
        .groupBy(F.col("customer_id").alias("player"), "date")
        .agg(
            count_when(bet).alias("bets"),
            F.sum(F.when(bet, F.col("wager_amount"))).alias("wagered"),
            count_when(deposit).alias("deposits"),
            F.sum(F.when(deposit, F.col("deposit_amount"))).alias("deposited"),
        )
    )
    amount = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("double")
    inside = (F.col("player") == F.col("customer_id")) & F.col("date").between(F.col("excluded_from"), F.col("excluded_until"))
    return (
        periods.join(played, inside)
        .groupBy("customer_id", "excluded_from", "excluded_until", "requests")
        .agg(
            F.min("date").alias("first_breach"),
            F.sum("bets").alias("bets"),
            amount("wagered").alias("total_wagered"),
            F.sum("deposits").alias("deposits"),
            amount("deposited").alias("total_deposited"),
        )
    )


def loss_chasing_deposits(events: DataFrame) -> DataFrame:
    """Deposits made after losing bets of the same day and followed by higher mean stakes.

    ``events`` is the raw log; rows repeated in full count once. A deposit opens
    a section of its customer's day that lasts until the next one; the bets of
    the section before are compared with those of its own. Bets that share a
    deposit's number have no side and are left out.
    """
    rows = once_per_day(events.where(F.col("event_type").isin(BET, DEPOSIT) & F.col("date_transaction_id").isNotNull()))
    bet, deposit = (F.col("event_type") == kind for kind in (BET, DEPOSIT))
    numbered = rows.groupBy("customer_id", "date", "date_transaction_id").agg(
        F.max(deposit).alias("is_deposit"),
        F.sum("deposit_amount").alias("deposit_amount"),
        F.sum(F.when(bet, F.col("win_loss_amount"))).alias("result"),
        F.sum(F.when(bet, F.col("wager_amount"))).alias("wagered"),
        F.count(F.when(bet, F.col("wager_amount"))).alias("stakes"),
    )
    day = Window.partitionBy("customer_id", "date")
    section = F.sum(F.col("is_deposit").cast("int")).over(day.orderBy("date_transaction_id"))
    bets = lambda name: F.sum(F.when(~F.col("is_deposit"), F.col(name)))
    at_deposit = lambda name: F.max(F.when(F.col("is_deposit"), F.col(name))).alias(name)
    sections = (
        numbered.withColumn("section", section)
        .groupBy("customer_id", "date", "section")
        .agg(at_deposit("date_transaction_id"), at_deposit("deposit_amount"), bets("result").alias("result"), mean2(bets("wagered"), bets("stakes")).alias("mean_wager"))
    )
    earlier = lambda name: F.lag(name).over(day.orderBy("section"))
    return (
        sections.select(
            "customer_id",
            "date",
            "date_transaction_id",
            F.col("deposit_amount").cast("double").alias("deposit_amount"),
            (-earlier("result")).cast("double").alias("lost_before"),
            earlier("mean_wager").alias("mean_wager_before"),
            F.col("mean_wager").alias("mean_wager_after"),
        )
        .where("date_transaction_id IS NOT NULL AND lost_before > 0 AND mean_wager_after > mean_wager_before")
    )
