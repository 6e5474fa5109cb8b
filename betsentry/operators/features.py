"""Per-customer behavioural features.

The lifetime profile is a rollup of daily activity. Rather than expanding the
daily table and aggregating it again, the rollup reads the daily partial
aggregates directly and weights each day by the number of rows the daily table
holds for it (``greatest(flags, 1)`` for the project's table, 1 for the
corrected one). Per-bet measures (winning bets, sports bets) ride along in the
same partials, so the whole feature table costs one shuffle of the events by
customer and day and one shuffle of the much smaller daily groups by customer.

Two variants:

* ``corrected=False`` reproduces the project's table with its quirks: one row
  per registration row, flag duplicates counted, win rate as winning days over
  bets, lifetime without its last day, casino columns zeroed when a customer
  has no sports bets.
* ``corrected=True`` keeps one row per registered customer, counts each day
  once, uses winning bets over bets, an inclusive lifetime, the registration
  event's own date, and zero sports columns before the casino arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betsentry.functions.columns import count_when, ratio2
from betsentry.operators.daily import daily_partials
from betsentry.session import ensure_checkpoint_dir
from betsentry.sources.event_log import BET, DEPOSIT, REGISTER, SPORTS, WIN

ACTIVITY_COLUMNS = [
    "active_betting_days", "total_num_of_bets", "avg_daily_bets", "total_wagered_amt",
    "avg_daily_wager", "total_win_loss_amount", "total_num_of_wins", "total_num_of_deposits",
    "active_deposit_days", "total_deposit_amt", "total_num_of_withdrawals",
    "active_withdrawal_days", "total_withdrawal_amt", "registration_date", "last_active_date",
    "is_high_risk", "win_rate", "deposit_freq", "withdrawal_freq", "lifetime_days",
    "active_betting_days_freq",
]
SPORTS_COLUMNS = [
    "sports_num_bets", "sports_total_wagered", "sports_total_win_loss_amt", "sports_wins",
    "sports_win_rate",
]
MIX_COLUMNS = [
    "sports_pct_of_bets", "sports_pct_of_wagers", "casino_num_of_bets", "casino_total_wagered",
    "casino_pct_of_bets", "casino_pct_of_wagers",
]
FEATURE_COLUMNS = ["customer_id", "gender", "age_band"] + ACTIVITY_COLUMNS + SPORTS_COLUMNS + MIX_COLUMNS
MONEY_FEATURES = {
    "total_wagered_amt", "total_win_loss_amount", "total_deposit_amt", "total_withdrawal_amt",
    "sports_total_wagered", "sports_total_win_loss_amt", "casino_total_wagered",
}
# The ten model inputs, in model order.
MODEL_FEATURES = [
    "active_betting_days_freq", "avg_daily_bets", "avg_daily_wager", "deposit_freq",
    "total_deposit_amt", "withdrawal_freq", "total_withdrawal_amt", "sports_pct_of_bets",
    "sports_pct_of_wagers", "win_rate",
]
DESCRIPTION = "Customer demographics and activity features"


def _zero_money() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _zm(c: str) -> Column:
    return F.coalesce(F.col(c), _zero_money())


def customer_rollup(partials: DataFrame, corrected: bool) -> DataFrame:
    """Lifetime totals per customer (NULL key as one group), money exact.

    Equivalent to aggregating the zero-filled daily table, where each group
    of ``partials`` stands for ``copies`` identical daily rows.
    """
    copies = F.lit(1) if corrected else F.greatest(F.col("flags"), F.lit(1))

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0))

    return partials.groupBy("customer_id").agg(
        rows_where(F.col("date").isNotNull()).cast("bigint").alias("active_betting_days"),
        F.sum(copies).cast("bigint").alias("daily_rows"),
        F.sum(_z("num_bets") * copies).cast("bigint").alias("total_num_of_bets"),
        F.sum(_zm("total_wagered") * copies).cast("decimal(28,2)").alias("total_wagered_amt"),
        F.sum(_zm("winnings_losses") * copies).cast("decimal(28,2)").alias("total_win_loss_amount"),
        rows_where(_zm("winnings_losses") > 0).cast("bigint").alias("total_num_of_wins"),
        F.sum(_z("num_deposits") * copies).cast("bigint").alias("total_num_of_deposits"),
        rows_where(_z("num_deposits") > 0).cast("bigint").alias("active_deposit_days"),
        F.sum(_zm("total_deposit_amt") * copies).cast("decimal(28,2)").alias("total_deposit_amt"),
        F.sum(_z("num_withdrawals") * copies).cast("bigint").alias("total_num_of_withdrawals"),
        rows_where(_z("num_withdrawals") > 0).cast("bigint").alias("active_withdrawal_days"),
        F.sum(_zm("total_withdrawal_amt") * copies).cast("decimal(28,2)").alias("total_withdrawal_amt"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_active_date"),
        F.sum(F.when(F.col("flags") > 0, copies).otherwise(0)).cast("bigint").alias("is_high_risk"),
        F.sum("winning_bets").cast("bigint").alias("winning_bets"),
        F.sum("sports_rows").cast("bigint").alias("sports_rows"),
        F.sum("sports_stakes").cast("bigint").alias("sports_stakes"),
        F.sum("sports_wagered").alias("sports_wagered"),
        F.sum("sports_win_loss").alias("sports_win_loss"),
        F.sum("sports_wins").cast("bigint").alias("sports_wins_all"),
    )


def activity_metrics(rollup: DataFrame, corrected: bool) -> DataFrame:
    """Rows 4 to 24 of the feature table plus the sports measures, money exact."""
    if corrected:
        win_rate = ratio2(F.col("winning_bets"), F.col("total_num_of_bets"))
        lifetime = (F.datediff("last_active_date", "first_date") + 1).cast("int")
    else:
        win_rate = ratio2(F.col("total_num_of_wins"), F.col("total_num_of_bets"))
        lifetime = F.datediff("last_active_date", "first_date").cast("int")
    return rollup.select(
        "customer_id",
        "active_betting_days",
        "total_num_of_bets",
        ratio2(F.col("total_num_of_bets"), F.col("daily_rows")).alias("avg_daily_bets"),
        "total_wagered_amt",
        ratio2(F.col("total_wagered_amt"), F.col("daily_rows")).alias("avg_daily_wager"),
        "total_win_loss_amount",
        "total_num_of_wins",
        "total_num_of_deposits",
        "active_deposit_days",
        "total_deposit_amt",
        "total_num_of_withdrawals",
        "active_withdrawal_days",
        "total_withdrawal_amt",
        F.col("first_date").alias("registration_date"),
        "last_active_date",
        "is_high_risk",
        win_rate.alias("win_rate"),
        ratio2(F.col("active_deposit_days"), F.col("active_betting_days")).alias("deposit_freq"),
        ratio2(F.col("active_withdrawal_days"), F.col("active_betting_days")).alias("withdrawal_freq"),
        lifetime.alias("lifetime_days"),
        "first_date",
        "sports_rows",
        "sports_stakes",
        "sports_wagered",
        "sports_win_loss",
        "sports_wins_all",
    ).withColumn(
        "active_betting_days_freq", ratio2(F.col("active_betting_days"), F.col("lifetime_days"))
    )


def customer_activity(typed: DataFrame) -> DataFrame:
    """Lifetime rollup of the project's daily table; ratios NULL on a zero divisor."""
    m = activity_metrics(customer_rollup(daily_partials(typed), corrected=False), corrected=False)
    return m.select("customer_id", *[_present(c) for c in ACTIVITY_COLUMNS])


def _present(c: str) -> Column:
    if c in MONEY_FEATURES:
        return F.col(c).cast("double").alias(c)
    return F.col(c)


def customer_game_totals(typed: DataFrame) -> DataFrame:
    """Bets, stake, net result and winning bets per customer and game type."""
    return (
        typed.where(F.col("event_type") == BET)
        .groupBy("customer_id", "game_type")
        .agg(
            F.count("wager_amount").alias("num_bets"),
            F.sum("wager_amount").cast("double").alias("total_wager"),
            F.sum("win_loss_amount").cast("double").alias("total_win_loss"),
            count_when(F.col("win_loss") == WIN).alias("wins"),
        )
    )


def customer_sports_profile(typed: DataFrame, game: str = SPORTS) -> DataFrame:
    """Profile of one game type per customer; the game filter runs before the shuffle."""
    g = (
        typed.where((F.col("event_type") == BET) & (F.col("game_type") == game))
        .groupBy("customer_id")
        .agg(
            F.count("wager_amount").alias("sports_num_bets"),
            F.sum("wager_amount").alias("sports_total_wagered"),
            F.sum("win_loss_amount").alias("sports_total_win_loss_amt"),
            count_when(F.col("win_loss") == WIN).alias("sports_wins"),
        )
    )
    return g.select(
        "customer_id",
        "sports_num_bets",
        F.col("sports_total_wagered").cast("double").alias("sports_total_wagered"),
        F.col("sports_total_win_loss_amt").cast("double").alias("sports_total_win_loss_amt"),
        "sports_wins",
        ratio2(F.col("sports_wins"), F.col("sports_num_bets")).alias("sports_win_rate"),
    )


def first_registrations(typed: DataFrame) -> DataFrame:
    """One registration per customer: the earliest-dated register row.

    Ties and NULLs: NULL dates last, then the smallest age band, then gender,
    NULLs last. ``min`` over a struct is a mergeable aggregate, so a customer
    with many register rows never concentrates in one task.
    """
    key = F.struct(
        F.col("date").isNull().alias("a"), F.col("date").alias("b"),
        F.col("age_band").isNull().alias("c"), F.col("age_band").alias("d"),
        F.col("gender").isNull().alias("e"), F.col("gender").alias("f"),
    )
    return (
        typed.where((F.col("event_type") == REGISTER) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(key).alias("r"))
        .select(
            "customer_id",
            F.col("r.f").alias("gender"),
            F.col("r.d").alias("age_band"),
            F.col("r.b").alias("registration_date"),
        )
    )


def _mix_and_fill(joined: DataFrame, corrected: bool, exact: bool) -> DataFrame:
    present = F.coalesce(F.col("sports_rows"), F.lit(0)) > 0
    if corrected:
        sports = {
            "sports_num_bets": F.coalesce(F.col("sports_stakes"), F.lit(0)).cast("bigint"),
            "sports_total_wagered": F.coalesce(F.col("sports_wagered"), _zero_money()),
            "sports_total_win_loss_amt": F.coalesce(F.col("sports_win_loss"), _zero_money()),
            "sports_wins": F.coalesce(F.col("sports_wins_all"), F.lit(0)).cast("bigint"),
        }
    else:
        sports = {
            "sports_num_bets": F.when(present, F.col("sports_stakes")),
            "sports_total_wagered": F.when(present, F.col("sports_wagered")),
            "sports_total_win_loss_amt": F.when(present, F.col("sports_win_loss")),
            "sports_wins": F.when(present, F.col("sports_wins_all")),
        }
    df = joined
    for name, expr in sports.items():
        df = df.withColumn(name, expr)
    df = df.withColumn("sports_win_rate", ratio2(F.col("sports_wins"), F.col("sports_num_bets")))
    df = (
        df.withColumn("sports_pct_of_bets", ratio2(F.col("sports_num_bets"), F.col("total_num_of_bets")))
        .withColumn("sports_pct_of_wagers", ratio2(F.col("sports_total_wagered"), F.col("total_wagered_amt")))
        .withColumn("casino_num_of_bets", F.col("total_num_of_bets") - F.col("sports_num_bets"))
        .withColumn("casino_total_wagered", F.col("total_wagered_amt") - F.col("sports_total_wagered"))
        .withColumn("casino_pct_of_bets", ratio2(F.col("casino_num_of_bets"), F.col("total_num_of_bets")))
        .withColumn("casino_pct_of_wagers", ratio2(F.col("casino_total_wagered"), F.col("total_wagered_amt")))
    )
    out = []
    types = dict(df.dtypes)
    for c in FEATURE_COLUMNS:
        t = types[c]
        col = F.col(c)
        if t.startswith("decimal"):
            col = F.coalesce(col, _zero_money())
            col = col.cast("decimal(28,2)") if exact else col.cast("double")
        elif t in ("bigint", "int", "double"):
            col = F.coalesce(col, F.lit(0).cast(t))
        out.append(col.alias(c))
    return df.select(*out)


def customer_features(
    typed: DataFrame, corrected: bool = False, exact: bool = False, accounts: DataFrame | None = None
) -> DataFrame:
    """The 35-column customer feature table.

    ``typed`` is the typed event log. Numeric NULLs become 0 only after every
    formula has been evaluated; text and date columns stay NULL. ``accounts``
    (customer_id, gender, age_band) replaces the log's own registrations, which
    may repeat customers; it is for the table as originally defined.
    """
    # Activity without a customer matches no row of the table.
    acts = typed.where(F.col("customer_id").isNotNull())
    metrics = activity_metrics(customer_rollup(daily_partials(acts, deal=True), corrected), corrected)
    if corrected:
        spine = first_registrations(typed)
        metrics = metrics.drop("registration_date")
    elif accounts is not None:
        spine = accounts.select("customer_id", "gender", "age_band")
    else:
        spine = typed.where(F.col("event_type") == REGISTER).select("customer_id", "gender", "age_band")
    return _mix_and_fill(spine.join(metrics, "customer_id", "left"), corrected, exact)


def customer_features_as_of(typed: DataFrame, as_of) -> DataFrame:
    """Corrected features from events dated on or before ``as_of`` only.

    Rows with a NULL day are left out, so nothing after the cut-off leaks in;
    customers who registered after it are absent.
    """
    cut = typed.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(as_of).cast("date")))
    return customer_features(cut, corrected=True)


def features_at(typed: DataFrame, days: list) -> DataFrame:
    """Corrected features as of each of ``days``, as :func:`customer_features_as_of` gives them, from one pass over the activity.

    Each customer's daily rows are summed up by the first of ``days`` that they
    count for; running totals over these few sums give the features of every
    day. Returns ``as_of`` and the 35 feature columns.
    """
    ends = F.array(*[F.lit(day).cast("date") for day in days])
    dated = typed.where(F.col("date").isNotNull() & (F.col("date") <= F.array_max(ends)))
    since = F.array_min(F.filter(ends, lambda day: day >= F.col("date")))
    partials = daily_partials(dated).where(F.col("customer_id").isNotNull())
    sums = customer_rollup(partials.withColumn("customer_id", F.struct("customer_id", since.alias("as_of"))), corrected=True)
    measures = sums.columns[1:]
    known = F.explode(F.filter(ends, lambda day: day >= F.col("registration_date")))
    people = first_registrations(dated).withColumn("as_of", known)

    so_far = Window.partitionBy("customer_id").orderBy("as_of")
    how = {"first_date": F.min, "last_active_date": F.max}
    totals = [how.get(c, F.sum)(c).over(so_far).cast(sums.schema[c].dataType).alias(c) for c in measures]
    person = ["customer_id", "as_of", "gender", "age_band", "registration_date"]
    grown = people.join(sums.select("customer_id.*", *measures), ["customer_id", "as_of"], "full").select(*person, *totals)
    # The formulas pass the key through; here it is a customer's state on a day.
    keyed = grown.where("registration_date IS NOT NULL").withColumn("customer_id", F.struct(*person))
    metrics = activity_metrics(keyed, corrected=True).drop("registration_date")
    rows = _mix_and_fill(metrics.select("*", *[f"customer_id.{c}" for c in person[2:]]), corrected=True, exact=False)
    return rows.select("customer_id.as_of", "customer_id.customer_id", *rows.columns[1:])


def point_in_time_features(typed: DataFrame) -> DataFrame:
    """Corrected features where a flagged customer's history stops before the flag.

    Each customer's activity is cut off at the day before their earliest dated
    flag; customers never flagged on a valid day keep all their dated rows.
    Activity with a NULL day never counts. Every registered customer has a row,
    whenever they registered, with ``cut_date`` and ``label`` (1 if ever flagged).

    The activity is summed up per customer and day once and written to the
    checkpoint folder; the cuts and the features both come from these rows.
    """
    ensure_checkpoint_dir(typed.sparkSession)
    days = daily_partials(typed).where(F.col("customer_id").isNotNull()).checkpoint()
    cuts = (
        days.where("flags > 0")
        .groupBy("customer_id")
        .agg(F.date_sub(F.min("date"), 1).alias("cut_date"), F.lit(1).alias("label"))
    )
    before = (
        days.where(F.col("date").isNotNull())
        .join(cuts.drop("label"), "customer_id", "left")
        .where(F.col("cut_date").isNull() | (F.col("date") <= F.col("cut_date")))
    )
    metrics = activity_metrics(customer_rollup(before, corrected=True), corrected=True).drop("registration_date")
    rows = _mix_and_fill(first_registrations(typed).join(metrics, "customer_id", "left"), corrected=True, exact=False)
    return rows.join(cuts, "customer_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))


def label_value_counts(features: DataFrame) -> DataFrame:
    """How many feature rows carry each value of the summed high-risk label."""
    return features.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("customers")).orderBy("is_high_risk")


def feature_key_violations(features: DataFrame, key: str = "customer_id") -> DataFrame:
    """Key values that are NULL or repeated, with how many rows hold each."""
    return (
        features.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )


def customer_money_totals(typed: DataFrame) -> DataFrame:
    """Money staked, won or lost, deposited and withdrawn per customer."""
    zero = _zero_money()
    return (
        typed.where(F.col("event_type").isin("bet", "deposit", "withdrawal") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("event_type") == "bet", F.col("wager_amount"))).alias("w"),
            F.sum(F.when(F.col("event_type") == "bet", F.col("win_loss_amount"))).alias("n"),
            F.sum(F.when(F.col("event_type") == "deposit", F.col("deposit_amount"))).alias("d"),
            F.sum(F.when(F.col("event_type") == "withdrawal", F.col("withdrawal_amount"))).alias("x"),
        )
        .select(
            "customer_id",
            F.coalesce("w", zero).cast("double").alias("total_wagered"),
            F.coalesce("n", zero).cast("double").alias("net_result"),
            F.coalesce("d", zero).cast("double").alias("total_deposited"),
            F.coalesce("x", zero).cast("double").alias("total_withdrawn"),
        )
    )


def rolling_deposit_velocity(typed: DataFrame, days: int = 7) -> DataFrame:
    """Per customer: the most deposits, and the largest deposited sum, in any ``days``-day span.

    A burst of deposits in a short span is a common sign of chasing losses.
    The window runs over the one-row-per-customer-day table, so a very active
    customer contributes at most one row per day to its window partition.
    """
    per_day = (
        daily_partials(typed.where(F.col("event_type") == DEPOSIT))
        .where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .select("customer_id", "date", "num_deposits", F.coalesce("total_deposit_amt", _zero_money()).alias("amt"))
    )
    span = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = per_day.select(
        "customer_id",
        "date",
        F.sum("num_deposits").over(span).alias("n"),
        F.sum("amt").over(span).alias("amount"),
    )
    return rolled.groupBy("customer_id").agg(
        F.max("n").cast("bigint").alias("max_deposits_in_span"),
        F.max("amount").cast("double").alias("max_deposited_in_span"),
        F.max_by("date", F.struct("n", "amount", "date")).alias("span_end_date"),
    )


def feature_drift(baseline: DataFrame, current: DataFrame, feature_names=None, bins: int = 10) -> DataFrame:
    """Per model feature: mean at two points in time and the population stability index.

    The baseline's approximate quantiles cut each feature into ``bins`` ranges
    (ties merged); the index sums ``(q - p) * ln(q / p)`` over the ranges,
    where ``p`` and ``q`` are the baseline and current shares (each at least
    1e-6). Values under 0.1 are usually read as stable, above 0.25 as shifted.
    The range bounds form a table with one row per feature, so joining them
    back costs no shuffle of the rows.
    """
    names = list(feature_names or MODEL_FEATURES)

    def long(df: DataFrame) -> DataFrame:
        return df.select("customer_id", *[F.col(c).cast("double").alias(c) for c in names]).unpivot(
            "customer_id", names, "feature", "value"
        )

    base, cur = long(baseline), long(current)
    probs = [i / bins for i in range(1, bins)]
    bounds = base.groupBy("feature").agg(
        F.array_distinct(F.percentile_approx("value", probs, 10_000)).alias("bounds")
    )

    def shares(df: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
        b = df.join(F.broadcast(bounds), "feature").withColumn(
            "bin", F.size(F.filter("bounds", lambda x: F.col("value") > x))
        )
        per_bin = b.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias(f"{tag}_n"))
        totals = df.groupBy("feature").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"), F.avg("value").alias(f"{tag}_mean")
        )
        return per_bin, totals

    base_bins, base_tot = shares(base, "baseline")
    cur_bins, cur_tot = shares(cur, "current")
    eps = F.lit(1e-6)
    joined = (
        base_bins.join(cur_bins, ["feature", "bin"], "full")
        .join(base_tot, "feature", "left")
        .join(cur_tot, "feature", "left")
    )
    p = F.greatest(F.coalesce(F.col("baseline_n"), F.lit(0)) / F.col("baseline_rows"), eps)
    q = F.greatest(F.coalesce(F.col("current_n"), F.lit(0)) / F.col("current_rows"), eps)
    return (
        joined.withColumn("term", (q - p) * F.log(q / p))
        .groupBy("feature")
        .agg(
            F.first("baseline_mean", ignorenulls=True).alias("baseline_mean"),
            F.first("current_mean", ignorenulls=True).alias("current_mean"),
            F.sum("term").alias("psi"),
            F.first("baseline_rows", ignorenulls=True).cast("bigint").alias("baseline_rows"),
            F.first("current_rows", ignorenulls=True).cast("bigint").alias("current_rows"),
        )
    )
