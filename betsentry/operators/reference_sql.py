"""Reference SQL for the deterministic event-log queries, written for DuckDB.

Each constant computes the same result as the Spark operator of the same name,
stated independently: the daily table is built with the three full outer joins
of its original definition (not the single-aggregate rewrite), money is carried
as integer cents, and every rounded ratio uses integer arithmetic so that both
engines round half up identically. The statements read views named after the
tables (``bet_events``); tests compare them with the Spark results.
"""

from __future__ import annotations


def _r2(a: str, b: str) -> str:
    """round(a / b, 2) half up on integers, NULL for a zero or NULL divisor."""
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100 END)"
    )


def _c(x: str) -> str:
    """Integer cents of an exact decimal amount."""
    return f"CAST(({x}) * 100 AS BIGINT)"


_TYPED_SELECT = """
  SELECT customer_id, age_band, gender,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
         date_transaction_id, event_type, game_type, win_loss,
         CAST(wager_amount AS DECIMAL(18,2)) AS wager_amount,
         CAST(win_loss_amount AS DECIMAL(18,2)) AS win_loss_amount,
         CAST(initial_balance AS DECIMAL(18,2)) AS initial_balance,
         CAST(ending_balance AS DECIMAL(18,2)) AS ending_balance,
         CAST(withdrawal_amount AS DECIMAL(18,2)) AS withdrawal_amount,
         CAST(deposit_amount AS DECIMAL(18,2)) AS deposit_amount,
         CASE WHEN event_type IN ('bet', 'deposit', 'withdrawal', 'register', 'flagged_high_risk')
              THEN event_type END AS kind,
         landed_at
  FROM bet_events"""

TYPED_EVENTS = f"""
typed AS ({_TYPED_SELECT}
)"""


def _typed_where(condition: str) -> str:
    """The typed CTE restricted to rows meeting ``condition``."""
    return f"""
typed AS (
  SELECT * FROM ({_TYPED_SELECT}
  ) AS t WHERE {condition}
)"""


SILVER_BETS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, date, date_transaction_id, event_type, game_type,
       CAST(wager_amount AS DOUBLE) AS wager_amount, win_loss,
       CAST(win_loss_amount AS DOUBLE) AS win_loss_amount,
       CAST(initial_balance AS DOUBLE) AS initial_balance,
       CAST(ending_balance AS DOUBLE) AS ending_balance
FROM typed WHERE kind = 'bet'"""

SILVER_DEPOSITS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, date, date_transaction_id, event_type,
       CAST(initial_balance AS DOUBLE) AS initial_balance,
       CAST(ending_balance AS DOUBLE) AS ending_balance,
       CAST(deposit_amount AS DOUBLE) AS deposit_amount
FROM typed WHERE kind = 'deposit'"""

SILVER_WITHDRAWALS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, date, date_transaction_id, event_type,
       CAST(initial_balance AS DOUBLE) AS initial_balance,
       CAST(ending_balance AS DOUBLE) AS ending_balance,
       CAST(withdrawal_amount AS DOUBLE) AS withdrawal_amount
FROM typed WHERE kind = 'withdrawal'"""

SILVER_FLAGGED_HIGH_RISK = f"""WITH {TYPED_EVENTS}
SELECT customer_id, date, event_type FROM typed WHERE kind = 'flagged_high_risk'"""

SILVER_REGISTRATIONS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, date, event_type, gender, age_band FROM typed WHERE kind = 'register'"""

DAILY_FLAG_MARKERS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, date, CAST(1 AS INTEGER) AS is_high_risk FROM typed WHERE kind = 'flagged_high_risk'"""

_DAILY_PARTS = f"""
b AS (
  SELECT customer_id, date, count(date_transaction_id) AS num_bets,
         sum(wager_amount) AS total_wagered, min(wager_amount) AS min_wager,
         max(wager_amount) AS max_wager, {_r2(_c('sum(wager_amount)'), '100 * count(wager_amount)')} AS mean_wager,
         sum(win_loss_amount) AS winnings_losses
  FROM typed WHERE kind = 'bet' GROUP BY customer_id, date
), d AS (
  SELECT customer_id, date, count(*) AS num_deposits, sum(deposit_amount) AS total_deposit_amt
  FROM typed WHERE kind = 'deposit' GROUP BY customer_id, date
), w AS (
  SELECT customer_id, date, count(*) AS num_withdrawals, sum(withdrawal_amount) AS total_withdrawal_amt
  FROM typed WHERE kind = 'withdrawal' GROUP BY customer_id, date
)"""

DAILY_BETS = f"""WITH {TYPED_EVENTS}, {_DAILY_PARTS}
SELECT customer_id, date, num_bets, CAST(total_wagered AS DOUBLE) AS total_wagered,
       CAST(min_wager AS DOUBLE) AS min_wager, CAST(max_wager AS DOUBLE) AS max_wager,
       mean_wager, CAST(winnings_losses AS DOUBLE) AS winnings_losses
FROM b"""

DAILY_DEPOSITS = f"""WITH {TYPED_EVENTS}, {_DAILY_PARTS}
SELECT customer_id, date, num_deposits, CAST(total_deposit_amt AS DOUBLE) AS total_deposit_amt FROM d"""

DAILY_WITHDRAWALS = f"""WITH {TYPED_EVENTS}, {_DAILY_PARTS}
SELECT customer_id, date, num_withdrawals, CAST(total_withdrawal_amt AS DOUBLE) AS total_withdrawal_amt FROM w"""

# The project's gold table: three full outer joins, then the flag markers.
_GOLD_JOINED = f"""
{_DAILY_PARTS},
f AS (SELECT customer_id, date, 1 AS is_high_risk FROM typed WHERE kind = 'flagged_high_risk'),
j1 AS (
  SELECT coalesce(b.customer_id, d.customer_id) AS customer_id, coalesce(b.date, d.date) AS date,
         num_bets, total_wagered, min_wager, max_wager, mean_wager, winnings_losses,
         num_deposits, total_deposit_amt
  FROM b FULL OUTER JOIN d ON b.customer_id = d.customer_id AND b.date = d.date
), j2 AS (
  SELECT coalesce(j1.customer_id, w.customer_id) AS customer_id, coalesce(j1.date, w.date) AS date,
         num_bets, total_wagered, min_wager, max_wager, mean_wager, winnings_losses,
         num_deposits, total_deposit_amt, num_withdrawals, total_withdrawal_amt
  FROM j1 FULL OUTER JOIN w ON j1.customer_id = w.customer_id AND j1.date = w.date
), gold AS (
  SELECT coalesce(j2.customer_id, f.customer_id) AS customer_id, coalesce(j2.date, f.date) AS date,
         coalesce(num_bets, 0) AS num_bets, coalesce(total_wagered, 0) AS total_wagered,
         coalesce(min_wager, 0) AS min_wager, coalesce(max_wager, 0) AS max_wager,
         coalesce(mean_wager, 0) AS mean_wager, coalesce(winnings_losses, 0) AS winnings_losses,
         coalesce(num_deposits, 0) AS num_deposits, coalesce(total_deposit_amt, 0) AS total_deposit_amt,
         coalesce(num_withdrawals, 0) AS num_withdrawals,
         coalesce(total_withdrawal_amt, 0) AS total_withdrawal_amt,
         coalesce(f.is_high_risk, 0) AS is_high_risk
  FROM j2 FULL OUTER JOIN f ON j2.customer_id = f.customer_id AND j2.date = f.date
)"""

_GOLD_SELECT = """
SELECT customer_id, date, CAST(num_bets AS BIGINT) AS num_bets,
       CAST(total_wagered AS DOUBLE) AS total_wagered, CAST(min_wager AS DOUBLE) AS min_wager,
       CAST(max_wager AS DOUBLE) AS max_wager, CAST(mean_wager AS DOUBLE) AS mean_wager,
       CAST(winnings_losses AS DOUBLE) AS winnings_losses, CAST(num_deposits AS BIGINT) AS num_deposits,
       CAST(total_deposit_amt AS DOUBLE) AS total_deposit_amt,
       CAST(num_withdrawals AS BIGINT) AS num_withdrawals,
       CAST(total_withdrawal_amt AS DOUBLE) AS total_withdrawal_amt,
       CAST(is_high_risk AS INTEGER) AS is_high_risk"""

GOLD_DAILY_ACTIVITY = f"""WITH {TYPED_EVENTS}, {_GOLD_JOINED}
{_GOLD_SELECT} FROM gold"""

# One row per customer-day: flags are first reduced to one marker per pair
# (NULL-keyed flags of one pair too, since a NULL-keyed row never matches).
_GOLD_CORRECTED = f"""
{_DAILY_PARTS},
f AS (SELECT DISTINCT customer_id, date, 1 AS is_high_risk FROM typed WHERE kind = 'flagged_high_risk'),
j1 AS (
  SELECT coalesce(b.customer_id, d.customer_id) AS customer_id, coalesce(b.date, d.date) AS date,
         num_bets, total_wagered, min_wager, max_wager, mean_wager, winnings_losses,
         num_deposits, total_deposit_amt
  FROM b FULL OUTER JOIN d ON b.customer_id = d.customer_id AND b.date = d.date
), j2 AS (
  SELECT coalesce(j1.customer_id, w.customer_id) AS customer_id, coalesce(j1.date, w.date) AS date,
         num_bets, total_wagered, min_wager, max_wager, mean_wager, winnings_losses,
         num_deposits, total_deposit_amt, num_withdrawals, total_withdrawal_amt
  FROM j1 FULL OUTER JOIN w ON j1.customer_id = w.customer_id AND j1.date = w.date
), goldc AS (
  SELECT coalesce(j2.customer_id, f.customer_id) AS customer_id, coalesce(j2.date, f.date) AS date,
         coalesce(num_bets, 0) AS num_bets, coalesce(total_wagered, 0) AS total_wagered,
         coalesce(min_wager, 0) AS min_wager, coalesce(max_wager, 0) AS max_wager,
         coalesce(mean_wager, 0) AS mean_wager, coalesce(winnings_losses, 0) AS winnings_losses,
         coalesce(num_deposits, 0) AS num_deposits, coalesce(total_deposit_amt, 0) AS total_deposit_amt,
         coalesce(num_withdrawals, 0) AS num_withdrawals,
         coalesce(total_withdrawal_amt, 0) AS total_withdrawal_amt,
         coalesce(f.is_high_risk, 0) AS is_high_risk
  FROM j2 FULL OUTER JOIN f ON j2.customer_id = f.customer_id AND j2.date = f.date
)"""

GOLD_DAILY_ACTIVITY_CORRECTED = f"""WITH {TYPED_EVENTS}, {_GOLD_CORRECTED}
{_GOLD_SELECT} FROM goldc"""

HIGH_RISK_DAY_COUNT = f"""WITH {TYPED_EVENTS}, {_GOLD_JOINED}
SELECT CAST(count(customer_id) AS BIGINT) AS flagged_rows FROM gold WHERE is_high_risk = 1"""

HIGH_RISK_CUSTOMER_COUNT = f"""WITH {TYPED_EVENTS}
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS flagged_customers
FROM typed WHERE kind = 'flagged_high_risk'"""

FLAGGED_CUSTOMER_DAYS = f"""WITH {TYPED_EVENTS}, {_GOLD_CORRECTED},
fl AS (SELECT customer_id, date, count(*) AS flags FROM typed WHERE kind = 'flagged_high_risk' GROUP BY ALL)
SELECT fl.customer_id, fl.date, CAST(fl.flags AS BIGINT) AS flags,
       CAST(coalesce(g.num_bets, 0) AS BIGINT) AS num_bets,
       CAST(coalesce(g.total_wagered, 0) AS DOUBLE) AS total_wagered,
       CAST(coalesce(g.total_deposit_amt, 0) AS DOUBLE) AS total_deposit_amt
FROM fl LEFT JOIN goldc g ON fl.customer_id = g.customer_id AND fl.date = g.date"""

MONTHLY_AVG_BETS = f"""WITH {TYPED_EVENTS}, {_GOLD_JOINED}
SELECT CAST(month(date) AS INTEGER) AS month, CAST(avg(num_bets) AS DOUBLE) AS avg_num_bets
FROM gold GROUP BY 1 ORDER BY 1 NULLS FIRST"""

MONTHLY_AVG_BETS_BY_YEAR = f"""WITH {TYPED_EVENTS}, {_GOLD_CORRECTED}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS active_days,
       CAST(count(*) FILTER (WHERE num_bets > 0) AS BIGINT) AS bettor_days,
       CAST(avg(num_bets) AS DOUBLE) AS avg_num_bets
FROM goldc WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

CUSTOMER_GAME_TOTALS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, game_type, CAST(count(wager_amount) AS BIGINT) AS num_bets,
       CAST(sum(wager_amount) AS DOUBLE) AS total_wager,
       CAST(sum(win_loss_amount) AS DOUBLE) AS total_win_loss,
       CAST(count(*) FILTER (WHERE win_loss = 'win') AS BIGINT) AS wins
FROM typed WHERE kind = 'bet' GROUP BY customer_id, game_type"""

_SPORTS = """
sp AS (
  SELECT customer_id, count(wager_amount) AS sports_num_bets, sum(wager_amount) AS sports_total_wagered,
         sum(win_loss_amount) AS sports_total_win_loss_amt,
         count(*) FILTER (WHERE win_loss = 'win') AS sports_wins
  FROM typed WHERE kind = 'bet' AND game_type = 'sports betting' GROUP BY customer_id
)"""

CUSTOMER_SPORTS_PROFILE = f"""WITH {TYPED_EVENTS}, {_SPORTS}
SELECT customer_id, CAST(sports_num_bets AS BIGINT) AS sports_num_bets,
       CAST(sports_total_wagered AS DOUBLE) AS sports_total_wagered,
       CAST(sports_total_win_loss_amt AS DOUBLE) AS sports_total_win_loss_amt,
       CAST(sports_wins AS BIGINT) AS sports_wins,
       {_r2('sports_wins', 'sports_num_bets')} AS sports_win_rate
FROM sp"""

CUSTOMER_MONEY_TOTALS = f"""WITH {TYPED_EVENTS}
SELECT customer_id,
       CAST(coalesce(sum(wager_amount) FILTER (WHERE kind = 'bet'), 0) AS DOUBLE) AS total_wagered,
       CAST(coalesce(sum(win_loss_amount) FILTER (WHERE kind = 'bet'), 0) AS DOUBLE) AS net_result,
       CAST(coalesce(sum(deposit_amount) FILTER (WHERE kind = 'deposit'), 0) AS DOUBLE) AS total_deposited,
       CAST(coalesce(sum(withdrawal_amount) FILTER (WHERE kind = 'withdrawal'), 0) AS DOUBLE) AS total_withdrawn
FROM typed WHERE kind IN ('bet', 'deposit', 'withdrawal') AND customer_id IS NOT NULL
GROUP BY customer_id"""


def _activity(daily: str) -> str:
    return f"""
agg AS (
  SELECT customer_id, count(date) AS active_betting_days, count(*) AS n,
         sum(num_bets) AS total_num_of_bets, sum(total_wagered) AS total_wagered_amt,
         sum(winnings_losses) AS total_win_loss_amount,
         count(*) FILTER (WHERE winnings_losses > 0) AS total_num_of_wins,
         sum(num_deposits) AS total_num_of_deposits,
         count(*) FILTER (WHERE num_deposits > 0) AS active_deposit_days,
         sum(total_deposit_amt) AS total_deposit_amt,
         sum(num_withdrawals) AS total_num_of_withdrawals,
         count(*) FILTER (WHERE num_withdrawals > 0) AS active_withdrawal_days,
         sum(total_withdrawal_amt) AS total_withdrawal_amt,
         min(date) AS registration_date, max(date) AS last_active_date,
         sum(is_high_risk) AS is_high_risk
  FROM {daily} GROUP BY customer_id
), act AS (
  SELECT customer_id, CAST(active_betting_days AS BIGINT) AS active_betting_days,
         CAST(total_num_of_bets AS BIGINT) AS total_num_of_bets,
         {_r2('total_num_of_bets', 'n')} AS avg_daily_bets,
         total_wagered_amt, {_r2(_c('total_wagered_amt'), '100 * n')} AS avg_daily_wager,
         total_win_loss_amount, CAST(total_num_of_wins AS BIGINT) AS total_num_of_wins,
         CAST(total_num_of_deposits AS BIGINT) AS total_num_of_deposits,
         CAST(active_deposit_days AS BIGINT) AS active_deposit_days, total_deposit_amt,
         CAST(total_num_of_withdrawals AS BIGINT) AS total_num_of_withdrawals,
         CAST(active_withdrawal_days AS BIGINT) AS active_withdrawal_days, total_withdrawal_amt,
         registration_date, last_active_date, CAST(is_high_risk AS BIGINT) AS is_high_risk,
         {_r2('total_num_of_wins', 'total_num_of_bets')} AS win_rate,
         {_r2('active_deposit_days', 'active_betting_days')} AS deposit_freq,
         {_r2('active_withdrawal_days', 'active_betting_days')} AS withdrawal_freq,
         CAST(date_diff('day', registration_date, last_active_date) AS INTEGER) AS lifetime_days,
         {_r2('active_betting_days', "date_diff('day', registration_date, last_active_date)")}
           AS active_betting_days_freq
  FROM agg
)"""


_ACTIVITY_COLUMNS = """customer_id, active_betting_days, total_num_of_bets, avg_daily_bets,
       CAST(total_wagered_amt AS DOUBLE) AS total_wagered_amt, avg_daily_wager,
       CAST(total_win_loss_amount AS DOUBLE) AS total_win_loss_amount, total_num_of_wins,
       total_num_of_deposits, active_deposit_days, CAST(total_deposit_amt AS DOUBLE) AS total_deposit_amt,
       total_num_of_withdrawals, active_withdrawal_days,
       CAST(total_withdrawal_amt AS DOUBLE) AS total_withdrawal_amt, registration_date, last_active_date,
       is_high_risk, win_rate, deposit_freq, withdrawal_freq, lifetime_days, active_betting_days_freq"""

CUSTOMER_ACTIVITY = f"""WITH {TYPED_EVENTS}, {_GOLD_JOINED}, {_activity('gold')}
SELECT {_ACTIVITY_COLUMNS} FROM act"""

_FEATURES_JOINED = f"""{TYPED_EVENTS}, {_GOLD_JOINED}, {_activity('gold')}, {_SPORTS},
regs AS (SELECT customer_id, gender, age_band FROM typed WHERE kind = 'register'),
j AS (
  SELECT regs.customer_id, regs.gender, regs.age_band, act.* EXCLUDE (customer_id),
         sp.* EXCLUDE (customer_id), {_r2('sp.sports_wins', 'sp.sports_num_bets')} AS sports_win_rate
  FROM regs LEFT JOIN act ON regs.customer_id = act.customer_id
            LEFT JOIN sp ON regs.customer_id = sp.customer_id
), mix AS (
  SELECT *, {_r2('sports_num_bets', 'total_num_of_bets')} AS sports_pct_of_bets,
         {_r2(_c('sports_total_wagered'), _c('total_wagered_amt'))} AS sports_pct_of_wagers,
         total_num_of_bets - sports_num_bets AS casino_num_of_bets,
         total_wagered_amt - sports_total_wagered AS casino_total_wagered,
         {_r2('total_num_of_bets - sports_num_bets', 'total_num_of_bets')} AS casino_pct_of_bets,
         {_r2(_c('total_wagered_amt - sports_total_wagered'), _c('total_wagered_amt'))} AS casino_pct_of_wagers
  FROM j
)"""


_FEATURE_SELECT = """
SELECT customer_id, gender, age_band,
       CAST(coalesce(active_betting_days, 0) AS BIGINT) AS active_betting_days,
       CAST(coalesce(total_num_of_bets, 0) AS BIGINT) AS total_num_of_bets,
       coalesce(avg_daily_bets, 0) AS avg_daily_bets,
       CAST(coalesce(total_wagered_amt, 0) AS DOUBLE) AS total_wagered_amt,
       coalesce(avg_daily_wager, 0) AS avg_daily_wager,
       CAST(coalesce(total_win_loss_amount, 0) AS DOUBLE) AS total_win_loss_amount,
       CAST(coalesce(total_num_of_wins, 0) AS BIGINT) AS total_num_of_wins,
       CAST(coalesce(total_num_of_deposits, 0) AS BIGINT) AS total_num_of_deposits,
       CAST(coalesce(active_deposit_days, 0) AS BIGINT) AS active_deposit_days,
       CAST(coalesce(total_deposit_amt, 0) AS DOUBLE) AS total_deposit_amt,
       CAST(coalesce(total_num_of_withdrawals, 0) AS BIGINT) AS total_num_of_withdrawals,
       CAST(coalesce(active_withdrawal_days, 0) AS BIGINT) AS active_withdrawal_days,
       CAST(coalesce(total_withdrawal_amt, 0) AS DOUBLE) AS total_withdrawal_amt,
       registration_date, last_active_date,
       CAST(coalesce(is_high_risk, 0) AS BIGINT) AS is_high_risk,
       coalesce(win_rate, 0) AS win_rate, coalesce(deposit_freq, 0) AS deposit_freq,
       coalesce(withdrawal_freq, 0) AS withdrawal_freq,
       CAST(coalesce(lifetime_days, 0) AS INTEGER) AS lifetime_days,
       coalesce(active_betting_days_freq, 0) AS active_betting_days_freq,
       CAST(coalesce(sports_num_bets, 0) AS BIGINT) AS sports_num_bets,
       CAST(coalesce(sports_total_wagered, 0) AS DOUBLE) AS sports_total_wagered,
       CAST(coalesce(sports_total_win_loss_amt, 0) AS DOUBLE) AS sports_total_win_loss_amt,
       CAST(coalesce(sports_wins, 0) AS BIGINT) AS sports_wins,
       coalesce(sports_win_rate, 0) AS sports_win_rate,
       coalesce(sports_pct_of_bets, 0) AS sports_pct_of_bets,
       coalesce(sports_pct_of_wagers, 0) AS sports_pct_of_wagers,
       CAST(coalesce(casino_num_of_bets, 0) AS BIGINT) AS casino_num_of_bets,
       CAST(coalesce(casino_total_wagered, 0) AS DOUBLE) AS casino_total_wagered,
       coalesce(casino_pct_of_bets, 0) AS casino_pct_of_bets,
       coalesce(casino_pct_of_wagers, 0) AS casino_pct_of_wagers"""

CUSTOMER_FEATURES = f"""WITH {_FEATURES_JOINED}
{_FEATURE_SELECT} FROM mix"""

FEATURE_KEY_VIOLATIONS = f"""WITH {_FEATURES_JOINED}
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM mix GROUP BY customer_id
HAVING customer_id IS NULL OR count(*) > 1"""

LABEL_VALUE_COUNTS = f"""WITH {_FEATURES_JOINED}, f2 AS ({_FEATURE_SELECT} FROM mix)
SELECT is_high_risk, CAST(count(*) AS BIGINT) AS customers FROM f2 GROUP BY 1 ORDER BY 1"""

# Corrected features: one row per registered customer.
_CORRECTED_JOINED = f"""{TYPED_EVENTS}, {_GOLD_CORRECTED},
agg AS (
  SELECT customer_id, count(date) AS active_betting_days, count(*) AS n,
         sum(num_bets) AS total_num_of_bets, sum(total_wagered) AS total_wagered_amt,
         sum(winnings_losses) AS total_win_loss_amount,
         count(*) FILTER (WHERE winnings_losses > 0) AS total_num_of_wins,
         sum(num_deposits) AS total_num_of_deposits,
         count(*) FILTER (WHERE num_deposits > 0) AS active_deposit_days,
         sum(total_deposit_amt) AS total_deposit_amt,
         sum(num_withdrawals) AS total_num_of_withdrawals,
         count(*) FILTER (WHERE num_withdrawals > 0) AS active_withdrawal_days,
         sum(total_withdrawal_amt) AS total_withdrawal_amt,
         min(date) AS first_date, max(date) AS last_active_date,
         sum(is_high_risk) AS is_high_risk
  FROM goldc GROUP BY customer_id
), bw AS (
  SELECT customer_id, count(*) FILTER (WHERE win_loss = 'win') AS winning_bets,
         count(wager_amount) FILTER (WHERE game_type = 'sports betting') AS sports_num_bets,
         sum(wager_amount) FILTER (WHERE game_type = 'sports betting') AS sports_total_wagered,
         sum(win_loss_amount) FILTER (WHERE game_type = 'sports betting') AS sports_total_win_loss_amt,
         count(*) FILTER (WHERE game_type = 'sports betting' AND win_loss = 'win') AS sports_wins
  FROM typed WHERE kind = 'bet' GROUP BY customer_id
), regs AS (
  SELECT customer_id, gender, age_band, date AS registration_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY date NULLS LAST, age_band NULLS LAST, gender NULLS LAST) AS rn
    FROM typed WHERE kind = 'register' AND customer_id IS NOT NULL) WHERE rn = 1
), j AS (
  SELECT regs.customer_id, regs.gender, regs.age_band, regs.registration_date,
         CAST(agg.active_betting_days AS BIGINT) AS active_betting_days,
         CAST(agg.total_num_of_bets AS BIGINT) AS total_num_of_bets,
         {_r2('agg.total_num_of_bets', 'agg.n')} AS avg_daily_bets,
         agg.total_wagered_amt, {_r2(_c('agg.total_wagered_amt'), '100 * agg.n')} AS avg_daily_wager,
         agg.total_win_loss_amount, agg.total_num_of_wins, agg.total_num_of_deposits,
         agg.active_deposit_days, agg.total_deposit_amt, agg.total_num_of_withdrawals,
         agg.active_withdrawal_days, agg.total_withdrawal_amt, agg.last_active_date, agg.is_high_risk,
         {_r2('bw.winning_bets', 'agg.total_num_of_bets')} AS win_rate,
         {_r2('agg.active_deposit_days', 'agg.active_betting_days')} AS deposit_freq,
         {_r2('agg.active_withdrawal_days', 'agg.active_betting_days')} AS withdrawal_freq,
         date_diff('day', agg.first_date, agg.last_active_date) + 1 AS lifetime_days,
         {_r2('agg.active_betting_days', "date_diff('day', agg.first_date, agg.last_active_date) + 1")}
           AS active_betting_days_freq,
         coalesce(bw.sports_num_bets, 0) AS sports_num_bets,
         coalesce(bw.sports_total_wagered, 0) AS sports_total_wagered,
         coalesce(bw.sports_total_win_loss_amt, 0) AS sports_total_win_loss_amt,
         coalesce(bw.sports_wins, 0) AS sports_wins,
         {_r2('bw.sports_wins', 'bw.sports_num_bets')} AS sports_win_rate
  FROM regs LEFT JOIN agg ON regs.customer_id = agg.customer_id
            LEFT JOIN bw ON regs.customer_id = bw.customer_id
), mix AS (
  SELECT *, {_r2('sports_num_bets', 'total_num_of_bets')} AS sports_pct_of_bets,
         {_r2(_c('sports_total_wagered'), _c('total_wagered_amt'))} AS sports_pct_of_wagers,
         total_num_of_bets - sports_num_bets AS casino_num_of_bets,
         total_wagered_amt - sports_total_wagered AS casino_total_wagered,
         {_r2('total_num_of_bets - sports_num_bets', 'total_num_of_bets')} AS casino_pct_of_bets,
         {_r2(_c('total_wagered_amt - sports_total_wagered'), _c('total_wagered_amt'))} AS casino_pct_of_wagers
  FROM j
)"""

CUSTOMER_FEATURES_CORRECTED = f"""WITH {_CORRECTED_JOINED}
{_FEATURE_SELECT} FROM mix"""

UNROUTED_EVENTS = """SELECT event_type, CAST(count(*) AS BIGINT) AS rows FROM bet_events
WHERE event_type IS NULL OR event_type NOT IN ('bet', 'deposit', 'withdrawal', 'register', 'flagged_high_risk')
GROUP BY event_type"""

UNREGISTERED_CUSTOMERS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, CAST(count(*) AS BIGINT) AS events, min(date) AS first_date, max(date) AS last_date
FROM typed WHERE kind IN ('bet', 'deposit', 'withdrawal', 'flagged_high_risk') AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM typed WHERE kind = 'register' AND customer_id IS NOT NULL)
GROUP BY customer_id"""

REPEATED_REGISTRATIONS = f"""WITH {TYPED_EVENTS}
SELECT customer_id, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(DISTINCT age_band) AS BIGINT) AS age_bands, min(date) AS first_date, max(date) AS last_date
FROM typed WHERE kind = 'register' AND customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2"""

UNPARSABLE_EVENT_DATES = """SELECT date AS date_text, CAST(count(*) AS BIGINT) AS rows FROM bet_events
WHERE date IS NOT NULL AND (NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            OR try_cast(date AS DATE) IS NULL)
GROUP BY date"""

LATE_ARRIVALS_BY_DAY = f"""WITH {TYPED_EVENTS},
x AS (SELECT date, (epoch_us(landed_at) - epoch_us(CAST(date AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0
                    AS delay
      FROM typed WHERE date IS NOT NULL)
SELECT date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 48) AS BIGINT) AS late_rows,
       CAST(max(delay) AS DOUBLE) AS max_delay_hours
FROM x GROUP BY date"""

EVENT_LOG_DUPLICATES = """SELECT customer_id, age_band, gender, date, date_transaction_id, event_type, game_type,
       wager_amount, win_loss, win_loss_amount, initial_balance, ending_balance, withdrawal_amount,
       deposit_amount, src_file, landed_at, CAST(count(*) AS BIGINT) AS copies
FROM bet_events GROUP BY ALL HAVING count(*) > 1"""

DEDUPE_EVENT_LOG = "SELECT DISTINCT * FROM bet_events"

# Query name -> reference statement.
BY_QUERY = {
    "silver_bets": SILVER_BETS,
    "silver_deposits": SILVER_DEPOSITS,
    "silver_withdrawals": SILVER_WITHDRAWALS,
    "silver_flagged_high_risk": SILVER_FLAGGED_HIGH_RISK,
    "silver_registrations": SILVER_REGISTRATIONS,
    "daily_flag_markers": DAILY_FLAG_MARKERS,
    "daily_bets": DAILY_BETS,
    "daily_deposits": DAILY_DEPOSITS,
    "daily_withdrawals": DAILY_WITHDRAWALS,
    "gold_daily_activity": GOLD_DAILY_ACTIVITY,
    "gold_daily_activity_corrected": GOLD_DAILY_ACTIVITY_CORRECTED,
    "high_risk_day_count": HIGH_RISK_DAY_COUNT,
    "high_risk_customer_count": HIGH_RISK_CUSTOMER_COUNT,
    "flagged_customer_days": FLAGGED_CUSTOMER_DAYS,
    "monthly_avg_bets": MONTHLY_AVG_BETS,
    "monthly_avg_bets_by_year": MONTHLY_AVG_BETS_BY_YEAR,
    "customer_game_totals": CUSTOMER_GAME_TOTALS,
    "customer_sports_profile": CUSTOMER_SPORTS_PROFILE,
    "customer_money_totals": CUSTOMER_MONEY_TOTALS,
    "customer_activity": CUSTOMER_ACTIVITY,
    "customer_features": CUSTOMER_FEATURES,
    "customer_features_corrected": CUSTOMER_FEATURES_CORRECTED,
    "feature_key_violations": FEATURE_KEY_VIOLATIONS,
    "label_value_counts": LABEL_VALUE_COUNTS,
    "unrouted_events": UNROUTED_EVENTS,
    "unregistered_customers": UNREGISTERED_CUSTOMERS,
    "repeated_registrations": REPEATED_REGISTRATIONS,
    "unparsable_event_dates": UNPARSABLE_EVENT_DATES,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
    "event_log_duplicates": EVENT_LOG_DUPLICATES,
    "dedupe_event_log": DEDUPE_EVENT_LOG,
}


# Corrected features over rows dated on or before a cut-off (NULL days left out).
def _as_of(as_of: str) -> str:
    cut = _typed_where(f"date IS NOT NULL AND date <= DATE '{as_of}'")
    joined = _CORRECTED_JOINED.replace(TYPED_EVENTS, cut, 1)
    return f"""WITH {joined}, f2 AS ({_FEATURE_SELECT} FROM mix)
SELECT customer_id, active_betting_days, total_num_of_bets, avg_daily_bets, avg_daily_wager,
       total_deposit_amt, total_withdrawal_amt, deposit_freq, withdrawal_freq, win_rate,
       active_betting_days_freq, sports_pct_of_bets, sports_pct_of_wagers, registration_date,
       last_active_date, is_high_risk
FROM f2"""


CUSTOMER_FEATURES_AS_OF = _as_of("2024-06-30")

_MODEL_FEATURES = """active_betting_days_freq, avg_daily_bets, avg_daily_wager, deposit_freq,
       total_deposit_amt, withdrawal_freq, total_withdrawal_amt, sports_pct_of_bets,
       sports_pct_of_wagers, win_rate"""

_TRAINING = f"""{_CORRECTED_JOINED}, f2 AS ({_FEATURE_SELECT} FROM mix),
training AS (
  SELECT customer_id, {_MODEL_FEATURES}, is_high_risk,
         CAST(CASE WHEN is_high_risk > 0 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(CAST('0x' || substr(md5('55:' || customer_id), 1, 8) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM f2
)"""

TRAINING_SET = f"""WITH {_TRAINING}
SELECT customer_id, {_MODEL_FEATURES}, is_high_risk, label FROM training"""

TRAIN_TEST_SPLIT = f"""WITH {_TRAINING}
SELECT customer_id, bucket, CASE WHEN bucket < 33 THEN 'test' ELSE 'train' END AS split, label
FROM training"""

TRAIN_VALIDATION_TEST_SPLIT = f"""WITH {_TRAINING}
SELECT customer_id, bucket,
       CASE WHEN bucket < 33 THEN 'test' WHEN bucket < 50 THEN 'validation' ELSE 'train' END AS split, label
FROM training"""


def _average_precision(where: str) -> str:
    return f"""WITH {_TRAINING},
g AS (SELECT total_deposit_amt AS s, sum(label) AS pos, count(*) AS n FROM training {where} GROUP BY 1),
c AS (SELECT pos, n, sum(pos) OVER (ORDER BY s DESC) AS cum_pos, sum(n) OVER (ORDER BY s DESC) AS cum_n FROM g)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 THEN CAST(sum(pos * cum_pos / cum_n) / sum(pos) AS DOUBLE) END AS average_precision
FROM c"""


AVERAGE_PRECISION = _average_precision("WHERE bucket < 33")
AVERAGE_PRECISION_BINNED = _average_precision("")

SCORE_REQUEST_FEATURES = f"""WITH {_CORRECTED_JOINED}, f2 AS ({_FEATURE_SELECT} FROM mix)
SELECT r.request_id, r.customer_id, {', '.join('f2.' + c.strip() for c in _MODEL_FEATURES.split(','))}
FROM score_requests r LEFT JOIN f2 ON r.customer_id = f2.customer_id"""

BY_QUERY.update({
    "customer_features_as_of": CUSTOMER_FEATURES_AS_OF,
    "training_set": TRAINING_SET,
    "train_test_split": TRAIN_TEST_SPLIT,
    "train_validation_test_split": TRAIN_VALIDATION_TEST_SPLIT,
    "average_precision": AVERAGE_PRECISION,
    "average_precision_binned": AVERAGE_PRECISION_BINNED,
    "score_request_features": SCORE_REQUEST_FEATURES,
})

_ISO = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END"
_CUTS = f"""SELECT customer_id, min({_ISO}) - 1 AS cut_date FROM bet_events
  WHERE event_type = 'flagged_high_risk' AND customer_id IS NOT NULL AND {_ISO} IS NOT NULL
  GROUP BY customer_id"""

_PIT_TYPED = f"""
typed AS (
  SELECT t.* FROM ({_TYPED_SELECT}
  ) AS t LEFT JOIN ({_CUTS}) AS c ON t.customer_id = c.customer_id
  WHERE t.event_type = 'register' OR (t.date IS NOT NULL AND (c.cut_date IS NULL OR t.date <= c.cut_date))
)"""

POINT_IN_TIME_TRAINING_SET = f"""WITH {_CORRECTED_JOINED.replace(TYPED_EVENTS, _PIT_TYPED, 1)},
f2 AS ({_FEATURE_SELECT} FROM mix),
spine AS (SELECT DISTINCT customer_id FROM bet_events WHERE event_type = 'register' AND customer_id IS NOT NULL),
flagged AS (SELECT DISTINCT customer_id FROM bet_events
            WHERE event_type = 'flagged_high_risk' AND customer_id IS NOT NULL),
cuts AS ({_CUTS})
SELECT s.customer_id, cuts.cut_date,
       {', '.join(f'coalesce(f2.{c.strip()}, 0) AS {c.strip()}' for c in _MODEL_FEATURES.split(','))},
       CAST(CASE WHEN flagged.customer_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label
FROM spine s LEFT JOIN cuts ON s.customer_id = cuts.customer_id
             LEFT JOIN f2 ON s.customer_id = f2.customer_id
             LEFT JOIN flagged ON s.customer_id = flagged.customer_id"""

BY_QUERY["point_in_time_training_set"] = POINT_IN_TIME_TRAINING_SET

PLAYER_PROTECTION_REPORT = f"""WITH {TYPED_EVENTS},
regs AS (
  SELECT customer_id, age_band, gender FROM typed WHERE kind = 'register' AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date NULLS LAST, age_band NULLS LAST, gender NULLS LAST) = 1
), e AS (
  SELECT t.*, regs.age_band AS band, regs.gender AS sex, unnest([strftime(t.date, '%Y'), strftime(t.date, '%Y-%m')]) AS period
  FROM typed t LEFT JOIN regs ON t.customer_id = regs.customer_id
  WHERE t.kind <> 'register' AND t.customer_id IS NOT NULL AND t.date IS NOT NULL
)
SELECT period, band AS age_band, sex AS gender,
       count(DISTINCT customer_id) FILTER (kind <> 'flagged_high_risk') AS active_customers,
       count(DISTINCT customer_id) FILTER (kind = 'flagged_high_risk') AS flagged_customers,
       count(*) FILTER (kind = 'bet') AS bets,
       CAST(coalesce(sum(wager_amount) FILTER (kind = 'bet'), 0) AS DOUBLE) AS total_wagered,
       CAST(coalesce(-sum(win_loss_amount) FILTER (kind = 'bet'), 0) AS DOUBLE) AS gross_revenue,
       CAST(coalesce(sum(deposit_amount) FILTER (kind = 'deposit'), 0) AS DOUBLE) AS total_deposited,
       CAST(coalesce(sum(withdrawal_amount) FILTER (kind = 'withdrawal'), 0) AS DOUBLE) AS total_withdrawn
FROM e GROUP BY ALL"""

RECONCILE_ACCOUNT_BALANCES = f"""WITH e AS (
  SELECT * FROM ({_TYPED_SELECT.replace("FROM bet_events", "FROM (SELECT DISTINCT * FROM bet_events)")})
  WHERE kind IN ('bet', 'deposit', 'withdrawal') AND customer_id IS NOT NULL AND date IS NOT NULL
), ends AS (
  SELECT customer_id, date, min(date_transaction_id) AS lo, max(date_transaction_id) AS hi FROM e GROUP BY ALL
), days AS (
  SELECT e.customer_id, e.date, count(*) AS events,
         min(initial_balance) FILTER (date_transaction_id = lo) AS o,
         max(ending_balance) FILTER (date_transaction_id = hi) AS c,
         sum(coalesce(CASE kind WHEN 'bet' THEN win_loss_amount WHEN 'deposit' THEN deposit_amount ELSE -withdrawal_amount END, 0)) AS m
  FROM e JOIN ends ON e.customer_id = ends.customer_id AND e.date = ends.date GROUP BY ALL
)
SELECT customer_id, date, events, CAST(o AS DOUBLE) AS opening_balance, CAST(c AS DOUBLE) AS closing_balance,
       CAST(m AS DOUBLE) AS movement, CAST(c - o - m AS DOUBLE) AS day_gap,
       CAST(o - lag(c) OVER (PARTITION BY customer_id ORDER BY date) AS DOUBLE) AS carry_gap
FROM days"""

BY_QUERY["player_protection_report"] = PLAYER_PROTECTION_REPORT
BY_QUERY["reconcile_account_balances"] = RECONCILE_ACCOUNT_BALANCES

# The same features for the rows of the accounts table instead of the log's registrations.
BUILD_CUSTOMER_FEATURE_TABLE = CUSTOMER_FEATURES.replace(
    "SELECT customer_id, gender, age_band FROM typed WHERE kind = 'register'", "SELECT customer_id, gender, age_band FROM accounts"
)
BY_QUERY["build_customer_feature_table"] = BUILD_CUSTOMER_FEATURE_TABLE

TIME_TO_FIRST_FLAG = f"""WITH {TYPED_EVENTS},
regs AS (
  SELECT customer_id, age_band, date AS start FROM typed WHERE kind = 'register' AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date NULLS LAST, age_band NULLS LAST, gender NULLS LAST) = 1
), flags AS (
  SELECT customer_id, min(date) AS flagged_on FROM typed WHERE kind = 'flagged_high_risk' AND date <= DATE '2024-12-31' GROUP BY 1
), c AS (
  SELECT age_band, flagged_on, coalesce(flagged_on, DATE '2024-12-31') - start AS days
  FROM regs LEFT JOIN flags ON regs.customer_id = flags.customer_id
  WHERE start <= DATE '2024-12-31' AND (flagged_on IS NULL OR flagged_on >= start)
), d AS (
  SELECT a.age_band, a.days, (SELECT count(*) FROM c WHERE c.age_band IS NOT DISTINCT FROM a.age_band AND c.days >= a.days) AS at_risk,
         count(*) AS flagged
  FROM c AS a WHERE flagged_on IS NOT NULL GROUP BY ALL
)
SELECT age_band, CAST(days AS INTEGER) AS days, at_risk, flagged,
       product(1 - flagged / at_risk) OVER (PARTITION BY age_band ORDER BY days) AS share_unflagged
FROM d"""

STAKE_CHANGE_POINTS = f"""WITH {TYPED_EVENTS},
d AS (
  SELECT customer_id, date, sum(wager_amount) AS stake FROM typed
  WHERE kind = 'bet' AND customer_id IS NOT NULL AND date IS NOT NULL AND wager_amount IS NOT NULL GROUP BY ALL
), larger AS (
  SELECT a.customer_id, a.date, a.stake, sum(sign(b.stake - a.stake)) AS larger, count(*) AS n, sum(b.stake) AS total
  FROM d AS a JOIN d AS b ON a.customer_id = b.customer_id GROUP BY ALL
), splits AS (
  SELECT customer_id, n, total, lead(date) OVER own AS changed_on, row_number() OVER own AS k,
         sum(stake) OVER own AS before, CAST(sum(larger) OVER own AS BIGINT) AS shift
  FROM larger WINDOW own AS (PARTITION BY customer_id ORDER BY date)
), best AS (
  SELECT * FROM splits WHERE changed_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY abs(shift) DESC, k) = 1
)
SELECT customer_id, n AS betting_days, changed_on, shift,
       {_r2(_c('before'), '100 * k')} AS mean_before, {_r2(_c('total - before'), '100 * (n - k)')} AS mean_after,
       least(1, 2 * exp(-6 * CAST(shift AS DOUBLE) ** 2 / (CAST(n AS DOUBLE) ** 3 + CAST(n AS DOUBLE) ** 2))) AS p_value
FROM best WHERE shift <> 0"""

SELF_EXCLUSION_BREACHES = f"""WITH {TYPED_EVENTS},
r AS (
  SELECT customer_id, date FROM typed WHERE event_type = 'self_exclusion_request' AND customer_id IS NOT NULL AND date IS NOT NULL
), numbered AS (
  SELECT customer_id, date, sum(new) OVER (PARTITION BY customer_id ORDER BY date) AS period
  FROM (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) <= 180 THEN 0 ELSE 1 END AS new FROM r)
), p AS (
  SELECT customer_id, min(date) + 1 AS excluded_from, max(date) + 180 AS excluded_until, count(*) AS requests
  FROM numbered GROUP BY customer_id, period
)
SELECT p.*, min(t.date) AS first_breach, count(*) FILTER (kind = 'bet') AS bets,
       CAST(coalesce(sum(wager_amount) FILTER (kind = 'bet'), 0) AS DOUBLE) AS total_wagered,
       count(*) FILTER (kind = 'deposit') AS deposits,
       CAST(coalesce(sum(deposit_amount) FILTER (kind = 'deposit'), 0) AS DOUBLE) AS total_deposited
FROM p JOIN typed AS t ON p.customer_id = t.customer_id AND t.date BETWEEN excluded_from AND excluded_until
WHERE kind IN ('bet', 'deposit') GROUP BY ALL"""

LOSS_CHASING_DEPOSITS = f"""WITH e AS (
  SELECT * FROM ({_TYPED_SELECT.replace("FROM bet_events", "FROM (SELECT DISTINCT * FROM bet_events)")})
  WHERE kind IN ('bet', 'deposit') AND customer_id IS NOT NULL AND date IS NOT NULL AND date_transaction_id IS NOT NULL
), dep AS (
  SELECT *, lag(no, 1, -2147483648) OVER own AS previous, lead(no, 1, 2147483647) OVER own AS next FROM (
    SELECT customer_id, date, date_transaction_id AS no, sum(deposit_amount) AS amount FROM e WHERE kind = 'deposit' GROUP BY ALL)
  WINDOW own AS (PARTITION BY customer_id, date ORDER BY no)
), sides AS (
  SELECT dep.customer_id, dep.date, dep.no, dep.amount,
         sum(b.win_loss_amount) FILTER (b.date_transaction_id < no) AS result,
         sum(b.wager_amount) FILTER (b.date_transaction_id < no) AS w1, count(b.wager_amount) FILTER (b.date_transaction_id < no) AS n1,
         sum(b.wager_amount) FILTER (b.date_transaction_id > no) AS w2, count(b.wager_amount) FILTER (b.date_transaction_id > no) AS n2
  FROM dep JOIN e AS b ON dep.customer_id = b.customer_id AND dep.date = b.date AND b.kind = 'bet'
    AND b.date_transaction_id > previous AND b.date_transaction_id < next
  GROUP BY ALL
), means AS (SELECT *, {_r2(_c('w1'), '100 * n1')} AS m1, {_r2(_c('w2'), '100 * n2')} AS m2 FROM sides)
SELECT customer_id, date, no AS date_transaction_id, CAST(amount AS DOUBLE) AS deposit_amount, CAST(-result AS DOUBLE) AS lost_before,
       m1 AS mean_wager_before, m2 AS mean_wager_after
FROM means WHERE result < 0 AND m2 > m1"""

EFFECT_OF_FLAGGING = f"""WITH {TYPED_EVENTS},
f AS (SELECT customer_id, date_trunc('month', min(date)) AS m FROM typed WHERE kind = 'flagged_high_risk' AND customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT customer_id, date, wager_amount AS w FROM typed WHERE kind = 'bet' AND customer_id IS NOT NULL AND date IS NOT NULL AND wager_amount IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS m FROM range(TIMESTAMP '2023-04-01', TIMESTAMP '2024-10-01', INTERVAL 1 MONTH) AS r(m)),
s AS (
  SELECT customer_id, m, sum(CASE WHEN date < m THEN w ELSE 0 END) AS before, sum(CASE WHEN date > m THEN w ELSE 0 END) AS after
  FROM months JOIN b ON (date >= m - INTERVAL 3 MONTH AND date < m) OR (date >= m + INTERVAL 1 MONTH AND date < m + INTERVAL 4 MONTH)
  GROUP BY ALL HAVING before > 0
), cases AS (SELECT s.* FROM s JOIN f ON s.customer_id = f.customer_id AND s.m = f.m),
controls AS (SELECT * FROM s WHERE customer_id NOT IN (SELECT customer_id FROM f))
SELECT a.customer_id, a.m AS flag_month, CAST(a.before AS DOUBLE) AS wagered_before, CAST(a.after AS DOUBLE) AS wagered_after,
       c.customer_id AS control_id, CAST(c.before AS DOUBLE) AS control_before, CAST(c.after AS DOUBLE) AS control_after,
       CAST((a.after - a.before) - (c.after - c.before) AS DOUBLE) AS effect
FROM cases AS a LEFT JOIN controls AS c ON a.m = c.m
QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY abs(c.before - a.before), c.customer_id) = 1"""

BY_QUERY |= {
    "effect_of_flagging": EFFECT_OF_FLAGGING,
    "time_to_first_flag": TIME_TO_FIRST_FLAG,
    "stake_change_points": STAKE_CHANGE_POINTS,
    "self_exclusion_breaches": SELF_EXCLUSION_BREACHES,
    "loss_chasing_deposits": LOSS_CHASING_DEPOSITS,
}
