"""Did flagging change how customers play? Flagged customers against their most similar unflagged ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betsentry.session import ensure_checkpoint_dir
from betsentry.sources.event_log import BET, FLAG

#: Ranges of equal size into which the values of one group are cut.
RANGES = 256


def nearest_values(asked: DataFrame, known: DataFrame, group: str, ranges: int = RANGES) -> DataFrame:
    """For each distinct (``group``, value) of ``asked``: the ``known`` row of the group with the nearest value.

    ``known`` has the group, value, and a struct ``row``; ties go to the smallest
    ``row``. Returns group, value and row (NULL where the group has no known value).
    NULL groups and values are left out.

    Each value's neighbours are the last known value up to it and the first one
    from it on. Values are sorted in ranges, so no task holds a whole group; a
    range without a neighbour takes it from the nearest range that has one.
    """
    ensure_checkpoint_dir(known.sparkSession)
    usable = F.col(group).isNotNull() & F.col("value").isNotNull()
    found = known.where(usable).groupBy(group, "value").agg(F.min("row").alias("row"))
    wanted = asked.where(usable).select(group, "value").distinct().withColumn("asked", F.lit(True))
    points = found.join(wanted, [group, "value"], "full").withColumn("known", F.when(F.col("row").isNotNull(), F.struct("value", "row"))).checkpoint()

    shares = F.array(*(F.lit(k / ranges) for k in range(1, ranges)))
    cuts = points.groupBy(group).agg(F.percentile_approx("value", shares).alias("cuts"))
    ranged = points.join(cuts, group).select(group, "value", "asked", "known", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range"))

    by_range = Window.partitionBy(group).orderBy("range")
    ends = (
        ranged.groupBy(group, "range")
        .agg(F.min("known").alias("first"), F.max("known").alias("last"))
        .select(
            group,
            "range",
            F.last("last", True).over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("below"),
            F.first("first", True).over(by_range.rowsBetween(1, Window.unboundedFollowing)).alias("above"),
        )
    )
    by_value = Window.partitionBy(group, "range").orderBy("value")
    near = ranged.select(
        group,
        "range",
        "value",
        "asked",
        F.last("known", True).over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("lower"),
        F.first("known", True).over(by_value.rowsBetween(0, Window.unboundedFollowing)).alias("upper"),
    ).where("asked")
    sides = near.join(ends, [group, "range"]).select(group, "value", F.coalesce("lower", "below").alias("lower"), F.coalesce("upper", "above").alias("upper"))
    # Structs compare field by field: the distance first, then the row. A missing side is NULL and never the least.
    distance = lambda side: F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(side)["value"] - F.col("value")).alias("distance"), F.col(side)["row"].alias("row")))
    return sides.select(group, "value", F.least(distance("lower"), distance("upper"))["row"].alias("row"))


def effect_of_flagging(typed: DataFrame, first: str = "2023-04-01", last: str = "2024-09-01", months: int = 3) -> DataFrame:
    """Stakes of flagged customers before and after their first flag, next to those of a similar customer.

    A customer counts in the calendar month of the earliest flag, from ``first``
    to ``last``, if they staked anything in the ``months`` months before it. The
    control is the customer never flagged who staked most nearly as much in the
    same months. ``effect`` is how much more the flagged customer's stakes rose
    than the control's: below zero, flagging went along with lower stakes.
    """
    ensure_checkpoint_dir(typed.sparkSession)
    named = typed.where(F.col("customer_id").isNotNull())
    month = lambda day: F.trunc(day, "month")
    flags = named.where(F.col("event_type") == FLAG).groupBy("customer_id").agg(month(F.min("date")).alias("flag_month"), F.lit(True).alias("flagged"))
    monthly = (
        named.where((F.col("event_type") == BET) & F.col("date").isNotNull() & F.col("wager_amount").isNotNull())
        .groupBy("customer_id", month("date").alias("month"))
        .agg(F.sum("wager_amount").alias("stake"))
    )
    # A month's stakes come before the flags of the next months and after those of the months before.
    shifts = F.explode(F.array(*(F.lit(k) for k in range(-months, months + 1) if k)))
    shifted = monthly.join(flags, "customer_id", "left").select("*", shifts.alias("shift")).withColumn("seen_from", F.add_months("month", F.col("shift")).cast("date"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("stake"))), F.lit(0)).alias
    sums = (
        shifted.where(F.col("seen_from").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .where(F.col("flagged").isNull() | (F.col("seen_from") == F.col("flag_month")))
        .groupBy("customer_id", "flagged", F.col("seen_from").alias("flag_month"))
        .agg(total(F.col("shift") > 0)("value"), total(F.col("shift") < 0)("after"))
        .where("value > 0")
        .checkpoint()
    )
    cases = sums.where("flagged")
    controls = sums.where("flagged IS NULL").select("flag_month", "value", F.struct("customer_id", F.col("value").alias("before"), "after").alias("row"))
    matched = cases.join(nearest_values(cases, controls, "flag_month"), ["flag_month", "value"], "left")
    return matched.select(
        "customer_id",
        "flag_month",
        F.col("value").cast("double").alias("wagered_before"),
        F.col("after").cast("double").alias("wagered_after"),
        F.col("row.customer_id").alias("control_id"),
        F.col("row.before").cast("double").alias("control_before"),
        F.col("row.after").cast("double").alias("control_after"),
        ((F.col("after") - F.col("value")) - (F.col("row.after") - F.col("row.before"))).cast("double").alias("effect"),
    )
