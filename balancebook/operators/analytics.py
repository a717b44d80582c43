"""Analytic views over the marts and postings: statements, rankings, positions and intervals.

All of them are aggregations or windows keyed by account (or by day and
account), so they partition on the account and scale with the marts.  Where a
window ranks many accounts (top accounts per month) Spark inserts a partial
per-partition limit before the shuffle, so only candidates move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.ledger import (
    ACTIVE,
    PASSIVE,
    as_date,
    is_local_currency,
    ledger_prefix,
    month_end,
    month_starts,
)
from balancebook.operators.balances import MARTS_CTES, as_periods
from balancebook.operators.conform import CONFORMED_FEEDS_CTES
from balancebook.operators.temporal import attach_account_version, attach_rate_exact, valid_on

WIDE = "decimal(38,8)"


def month_of(c) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def balances_as_of(balances: DataFrame, accounts: DataFrame, day) -> DataFrame:
    """Closing balance of every account with a mart row on ``day``, with its ledger account, type and currency."""
    day = as_date(day)
    on_day = balances.where(F.col("on_date") == F.lit(day))
    versions = accounts.where(valid_on(day)).select(
        F.col("account_rk").alias("_v_rk"), ledger_prefix("account_number").alias("ledger_account"), "char_type",
        "currency_code")
    return on_day.join(versions, F.col("account_rk") == F.col("_v_rk"), "left").select(
        "account_rk", "ledger_account", "char_type", "currency_code", "balance_out", "balance_out_rub")


def account_statement(balances: DataFrame, turnover: DataFrame, postings: DataFrame, account_rk: int, lo, hi
                      ) -> DataFrame:
    """Day-by-day statement of one account: opening, debit, credit, closing and number of postings."""
    lo, hi = as_date(lo), as_date(hi)
    mine = F.col("account_rk") == F.lit(account_rk)
    days = balances.where(mine & F.col("on_date").between(F.lit(lo - dt.timedelta(days=1)), F.lit(hi)))
    prev = Window.partitionBy("account_rk").orderBy("on_date")
    days = days.select(
        "on_date", "balance_out",
        F.when(F.lag("on_date").over(prev) == F.date_sub("on_date", 1), F.lag("balance_out").over(prev))
        .otherwise(F.lit(0).cast("decimal(23,8)")).alias("opening"))
    days = days.where(F.col("on_date") >= F.lit(lo))
    moves = turnover.where(mine & F.col("on_date").between(F.lit(lo), F.lit(hi))).select(
        "on_date", "debet_amount", "credit_amount")
    counts = (postings.where(((F.col("credit_account_rk") == F.lit(account_rk))
                              | (F.col("debet_account_rk") == F.lit(account_rk)))
                             & F.col("oper_date").between(F.lit(lo), F.lit(hi)))
              .groupBy(F.col("oper_date").alias("on_date")).agg(F.count(F.lit(1)).alias("postings")))
    zero = F.lit(0).cast("decimal(23,8)")
    return (days.join(moves, "on_date", "left").join(counts, "on_date", "left")
            .select("on_date", "opening", F.coalesce("debet_amount", zero).alias("debet_amount"),
                    F.coalesce("credit_amount", zero).alias("credit_amount"),
                    F.col("balance_out").alias("closing"),
                    F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings")))


def top_accounts_by_turnover(turnover: DataFrame, k: int = 20) -> DataFrame:
    """Per month, the ``k`` accounts with the largest rouble turnover (debit plus credit); ties by account."""
    monthly = turnover.groupBy(month_of("on_date").alias("month_start"), "account_rk").agg(
        F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub")).cast(WIDE).alias("turnover_rub"),
        F.count(F.lit(1)).alias("active_days"))
    ranked = Window.partitionBy("month_start").orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc())
    return (monthly.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("month_start", F.col("rank").cast("int").alias("rank"), "account_rk", "turnover_rub",
                    "active_days"))


def account_day_attributes(keys: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """For distinct (on_date, account_rk): the valid version's number, type, currency and that day's rate (or 1)."""
    attrs = attach_account_version(keys, accounts,
                                   columns=("account_number", "char_type", "currency_rk", "currency_code"))
    attrs = attach_rate_exact(attrs, rates)
    return attrs.withColumn("rate", F.coalesce(F.col("rate"), F.lit(1).cast("decimal(18,8)")))


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly flows between debited and credited ledger prefixes, with per-leg rouble amounts summed."""
    keys = (postings.select(F.col("oper_date").alias("on_date"),
                            F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))
            .distinct())
    attrs = account_day_attributes(keys, accounts, rates).select(
        "on_date", "account_rk", ledger_prefix("account_number").alias("prefix"), "rate")
    deb = attrs.select(F.col("on_date").alias("_d_day"), F.col("account_rk").alias("_d_rk"),
                       F.col("prefix").alias("debit_prefix"), F.col("rate").alias("_d_rate"))
    cre = attrs.select(F.col("on_date").alias("_c_day"), F.col("account_rk").alias("_c_rk"),
                       F.col("prefix").alias("credit_prefix"), F.col("rate").alias("_c_rate"))
    joined = (postings
              .join(deb, (F.col("oper_date") == F.col("_d_day")) & (F.col("debet_account_rk") == F.col("_d_rk")),
                    "left")
              .join(cre, (F.col("oper_date") == F.col("_c_day")) & (F.col("credit_account_rk") == F.col("_c_rk")),
                    "left"))
    money = "decimal(23,8)"
    deb_rub = F.coalesce((F.col("debet_amount") * F.col("_d_rate")).cast(money), F.lit(0).cast(money))
    cre_rub = F.coalesce((F.col("credit_amount") * F.col("_c_rate")).cast(money), F.lit(0).cast(money))
    return joined.groupBy(month_of("oper_date").alias("month_start"), "debit_prefix", "credit_prefix").agg(
        F.count(F.lit(1)).alias("postings"), F.sum(deb_rub).cast(WIDE).alias("debet_rub"),
        F.sum(cre_rub).cast(WIDE).alias("credit_rub"))


def daily_turnover_by_ledger(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rouble turnover per ledger prefix, account type and rouble/foreign class."""
    t = attach_account_version(turnover, accounts, columns=("account_number", "char_type", "currency_code"),
                               prefix="v_")
    t = t.where(F.col("v_account_number").isNotNull())
    return t.groupBy("on_date", ledger_prefix("v_account_number").alias("ledger_account"),
                     F.col("v_char_type").alias("char_type"),
                     (~is_local_currency("v_currency_code")).alias("is_foreign")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("debet_amount_rub").cast(WIDE).alias("debet_rub"),
        F.sum("credit_amount_rub").cast(WIDE).alias("credit_rub"))


def currency_position(balances: DataFrame, accounts: DataFrame, days) -> DataFrame:
    """Per day and currency: active minus passive balances, in the currency and as carried in roubles."""
    b = balances.where(F.col("on_date").isin(*[F.lit(as_date(d)) for d in days]))
    b = attach_account_version(b, accounts, columns=("char_type", "currency_rk"), prefix="v_")
    b = b.where(F.col("v_char_type").isin(ACTIVE, PASSIVE))
    act = F.col("v_char_type") == F.lit(ACTIVE)
    pas = F.col("v_char_type") == F.lit(PASSIVE)
    # Sums stay decimal(33,8) until after the difference, so no digit is lost to widening.
    out = b.groupBy("on_date", F.col("v_currency_rk").alias("currency_rk")).agg(
        F.coalesce(F.sum(F.when(act, F.col("balance_out"))), F.lit(0)).alias("_act"),
        F.coalesce(F.sum(F.when(pas, F.col("balance_out"))), F.lit(0)).alias("_pas"),
        F.coalesce(F.sum(F.when(act, F.col("balance_out_rub"))), F.lit(0)).alias("_act_rub"),
        F.coalesce(F.sum(F.when(pas, F.col("balance_out_rub"))), F.lit(0)).alias("_pas_rub"))
    return out.select("on_date", "currency_rk", F.col("_act").cast(WIDE).alias("active"),
                      F.col("_pas").cast(WIDE).alias("passive"),
                      (F.col("_act") - F.col("_pas")).cast(WIDE).alias("position"),
                      (F.col("_act_rub") - F.col("_pas_rub")).cast(WIDE).alias("position_rub"))


def account_activity_profile(postings: DataFrame) -> DataFrame:
    """Per account over all postings: postings, active days, first and last day, totals debited and credited."""
    zero = F.lit(0).cast("decimal(19,4)")
    same = F.col("credit_account_rk") == F.col("debet_account_rk")
    legs = F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(True).alias("keep"),
                 F.coalesce("credit_amount", zero).alias("credited"),
                 F.when(same, F.coalesce("debet_amount", zero)).otherwise(zero).alias("debited")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), (~same).alias("keep"), zero.alias("credited"),
                 F.coalesce("debet_amount", zero).alias("debited")),
    ))
    return (postings.select("oper_date", legs).where(F.col("keep"))
            .groupBy("account_rk").agg(
                F.count(F.lit(1)).alias("postings"), F.count_distinct("oper_date").alias("active_days"),
                F.min("oper_date").alias("first_day"), F.max("oper_date").alias("last_day"),
                F.sum("debited").cast("decimal(38,4)").alias("debited"),
                F.sum("credited").cast("decimal(38,4)").alias("credited")))


def monthly_turnover_by_currency(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly turnover per account currency (NULL for accounts without a version), with active accounts."""
    t = attach_account_version(turnover, accounts, columns=("currency_rk",))
    return t.groupBy(month_of("on_date").alias("month_start"), "currency_rk").agg(
        F.count_distinct("account_rk").alias("accounts"),
        *[F.sum(c).cast(WIDE).alias(c) for c in ("debet_amount", "credit_amount", "debet_amount_rub",
                                                 "credit_amount_rub")])


def balance_changes_between_dates(balances: DataFrame, d1, d2) -> DataFrame:
    """Per account present on either day: both balances and their change, in account currency and roubles."""
    d1, d2 = as_date(d1), as_date(d2)
    b = balances.where(F.col("on_date").isin(F.lit(d1), F.lit(d2)))
    g = b.groupBy("account_rk").agg(
        F.max(F.when(F.col("on_date") == F.lit(d1), F.col("balance_out"))).alias("balance_d1"),
        F.max(F.when(F.col("on_date") == F.lit(d2), F.col("balance_out"))).alias("balance_d2"),
        F.max(F.when(F.col("on_date") == F.lit(d1), F.col("balance_out_rub"))).alias("balance_rub_d1"),
        F.max(F.when(F.col("on_date") == F.lit(d2), F.col("balance_out_rub"))).alias("balance_rub_d2"))
    z = F.lit(0).cast("decimal(23,8)")
    return g.select(
        "account_rk", "balance_d1", "balance_d2",
        (F.coalesce("balance_d2", z) - F.coalesce("balance_d1", z)).cast("decimal(24,8)").alias("change"),
        "balance_rub_d1", "balance_rub_d2",
        (F.coalesce("balance_rub_d2", z) - F.coalesce("balance_rub_d1", z)).cast("decimal(24,8)").alias("change_rub"))


def in_months(periods: DataFrame) -> DataFrame:
    """Stretches of days cut at the ends of months, with the month they are in and their number of days."""
    months = F.sequence(month_of("since"), F.col("until"), F.expr("INTERVAL 1 MONTH"))
    cut = periods.withColumn("month_start", F.explode(months)).withColumns(
        {"since": F.greatest("since", "month_start"), "until": F.least("until", F.last_day("month_start"))})
    return cut.withColumn("days", F.datediff("until", "since") + 1)


def balance_intervals(balances: DataFrame, lo, hi) -> DataFrame:
    """Maximal runs of consecutive days with unchanged balances, per account (gaps-and-islands).

    ``balances`` may be stretches of days (see :func:`as_periods`), which need no row for every day.
    """
    b = as_periods(balances, lo, hi)
    w = Window.partitionBy("account_rk").orderBy("since")
    same = ((F.lag("until").over(w) == F.date_sub("since", 1))
            & F.lag("balance_out").over(w).eqNullSafe(F.col("balance_out"))
            & F.lag("balance_out_rub").over(w).eqNullSafe(F.col("balance_out_rub")))
    flagged = b.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    grouped = flagged.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("account_rk", "_grp").agg(
        F.min("since").alias("from_date"), F.max("until").alias("to_date"),
        F.first("balance_out").alias("balance_out"), F.first("balance_out_rub").alias("balance_out_rub"),
    ).drop("_grp")


def average_daily_balance(balances: DataFrame, lo, hi) -> DataFrame:
    """Per month and account with balance rows: number of days and the average balances, rounded to 8 places.

    ``balances`` may be stretches of days (see :func:`as_periods`); each balance counts once for each of its days.
    """
    b = in_months(as_periods(balances, lo, hi))
    total = lambda c: F.sum(F.col(c) * F.col("days").cast("decimal(5,0)")).cast("decimal(28,8)")
    g = b.groupBy("month_start", "account_rk").agg(
        F.sum("days").alias("days"), total("balance_out").alias("_s"), total("balance_out_rub").alias("_s_rub"))
    n = F.col("days").cast("decimal(10,0)")
    return g.select("month_start", "account_rk", F.col("days").cast("int").alias("days"),
                    (F.col("_s") / n).cast("decimal(23,8)").alias("avg_balance"),
                    (F.col("_s_rub") / n).cast("decimal(23,8)").alias("avg_balance_rub"))


def dormant_accounts(balances: DataFrame, turnover: DataFrame, lo, hi) -> DataFrame:
    """Accounts with a balance row on every day of a month and no turnover in it, with month-end balances.

    ``balances`` may be stretches of days (see :func:`as_periods`).
    """
    lo, hi = as_date(lo), as_date(hi)
    full = in_months(as_periods(balances, lo, hi)).groupBy("month_start", "account_rk").agg(
        F.sum("days").alias("_days"),
        F.max_by("balance_out", "until").alias("balance_out"),
        F.max_by("balance_out_rub", "until").alias("balance_out_rub"),
    ).where(F.col("_days") == F.dayofmonth(F.last_day("month_start")))
    active = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).select(
        month_of("on_date").alias("month_start"), "account_rk").distinct()
    return full.join(active, ["month_start", "account_rk"], "left_anti").select(
        "month_start", "account_rk", "balance_out", "balance_out_rub")


def red_balances(balances: DataFrame, accounts: DataFrame, lo, hi) -> DataFrame:
    """Runs of consecutive days on which an active or passive account's balance is negative."""
    lo, hi = as_date(lo), as_date(hi)
    b = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi)) & (F.col("balance_out") < 0))
    b = attach_account_version(b, accounts, columns=("char_type",))
    b = b.where(F.col("char_type").isin(ACTIVE, PASSIVE))
    w = Window.partitionBy("account_rk").orderBy("on_date")
    runs = b.withColumn("_run", F.date_sub("on_date", F.row_number().over(w)))
    return runs.groupBy("account_rk", "_run").agg(
        F.min("on_date").alias("first_day"), F.max("on_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.min_by("char_type", "on_date").alias("char_type"),
        F.min("balance_out").alias("min_balance")).drop("_run")


def month_ends(lo, hi) -> list[dt.date]:
    return [month_end(m) for m in month_starts(lo, hi)]



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the marts of the default range.

def _sql(select: str, extra: str = "") -> str:
    return f"WITH {MARTS_CTES}{extra}\n{select}"


_VERSION_ON = ("LEFT JOIN c_accounts a ON a.account_rk = {t}.account_rk "
               "AND {t}.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date")

BALANCES_AS_OF_SQL = _sql("""SELECT b.account_rk, substring(a.account_number, 1, 5) AS ledger_account, a.char_type,
  a.currency_code, b.balance_out, b.balance_out_rub
FROM balances b """ + _VERSION_ON.format(t="b") + """ WHERE b.on_date = DATE '2018-04-30'""")

ACCOUNT_STATEMENT_SQL = _sql("""SELECT b.on_date,
  CASE WHEN p.account_rk IS NULL THEN 0 ELSE p.balance_out END AS opening,
  coalesce(t.debet_amount, 0) AS debet_amount, coalesce(t.credit_amount, 0) AS credit_amount,
  b.balance_out AS closing,
  (SELECT count(*) FROM c_postings x WHERE x.oper_date = b.on_date
     AND (x.credit_account_rk = b.account_rk OR x.debet_account_rk = b.account_rk)) AS postings
FROM balances b
LEFT JOIN balances p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
WHERE b.account_rk = 1000017 AND b.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'""")

TOP_ACCOUNTS_BY_TURNOVER_SQL = _sql("""SELECT month_start, CAST(rank AS INTEGER) AS rank, account_rk, turnover_rub,
  active_days FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY turnover_rub DESC, account_rk) AS rank FROM (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk,
           CAST(sum(debet_amount_rub + credit_amount_rub) AS DECIMAL(38,8)) AS turnover_rub, count(*) AS active_days
    FROM turnover GROUP BY ALL))
WHERE rank <= 20""")

LEDGER_CORRESPONDENCE_SQL = _sql("""SELECT date_trunc('month', p.oper_date)::DATE AS month_start,
  substring(da.account_number, 1, 5) AS debit_prefix, substring(ca.account_number, 1, 5) AS credit_prefix,
  count(*) AS postings,
  CAST(sum(coalesce(CAST(p.debet_amount * coalesce(dr.reduced_cource, 1) AS DECIMAL(23,8)), 0)) AS DECIMAL(38,8))
    AS debet_rub,
  CAST(sum(coalesce(CAST(p.credit_amount * coalesce(cr.reduced_cource, 1) AS DECIMAL(23,8)), 0)) AS DECIMAL(38,8))
    AS credit_rub
FROM c_postings p
LEFT JOIN c_accounts da ON da.account_rk = p.debet_account_rk
  AND p.oper_date BETWEEN da.data_actual_date AND da.data_actual_end_date
LEFT JOIN c_rates dr ON dr.currency_rk = da.currency_rk AND dr.data_actual_date = p.oper_date
LEFT JOIN c_accounts ca ON ca.account_rk = p.credit_account_rk
  AND p.oper_date BETWEEN ca.data_actual_date AND ca.data_actual_end_date
LEFT JOIN c_rates cr ON cr.currency_rk = ca.currency_rk AND cr.data_actual_date = p.oper_date
GROUP BY ALL""")

DAILY_TURNOVER_BY_LEDGER_SQL = _sql("""SELECT t.on_date, substring(a.account_number, 1, 5) AS ledger_account,
  a.char_type, a.currency_code NOT IN ('810', '643') AS is_foreign, count(*) AS accounts,
  CAST(sum(t.debet_amount_rub) AS DECIMAL(38,8)) AS debet_rub, CAST(sum(t.credit_amount_rub) AS DECIMAL(38,8))
    AS credit_rub
FROM turnover t JOIN c_accounts a ON a.account_rk = t.account_rk
  AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
GROUP BY ALL""")

CURRENCY_POSITION_SQL = _sql("""SELECT on_date, currency_rk, active, passive,
  CAST(active - passive AS DECIMAL(38,8)) AS position, CAST(act_rub - pas_rub AS DECIMAL(38,8)) AS position_rub
FROM (SELECT b.on_date, a.currency_rk,
  CAST(coalesce(sum(b.balance_out) FILTER (WHERE a.char_type = chr(1040)), 0) AS DECIMAL(38,8)) AS active,
  CAST(coalesce(sum(b.balance_out) FILTER (WHERE a.char_type = chr(1055)), 0) AS DECIMAL(38,8)) AS passive,
  coalesce(sum(b.balance_out_rub) FILTER (WHERE a.char_type = chr(1040)), 0) AS act_rub,
  coalesce(sum(b.balance_out_rub) FILTER (WHERE a.char_type = chr(1055)), 0) AS pas_rub
FROM balances b JOIN c_accounts a ON a.account_rk = b.account_rk
  AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.on_date = last_day(b.on_date) AND b.on_date BETWEEN DATE '2018-01-31' AND DATE '2018-06-30'
  AND a.char_type IN (chr(1040), chr(1055))
GROUP BY ALL)""")

ACCOUNT_ACTIVITY_PROFILE_SQL = f"""WITH {CONFORMED_FEEDS_CTES},
touch AS (
  SELECT oper_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS credited,
         CASE WHEN credit_account_rk = debet_account_rk THEN coalesce(debet_amount, 0) ELSE 0 END AS debited
  FROM c_postings
  UNION ALL
  SELECT oper_date, debet_account_rk, 0, coalesce(debet_amount, 0) FROM c_postings
  WHERE credit_account_rk <> debet_account_rk
)
SELECT account_rk, count(*) AS postings, count(DISTINCT oper_date) AS active_days, min(oper_date) AS first_day,
  max(oper_date) AS last_day, CAST(sum(debited) AS DECIMAL(38,4)) AS debited,
  CAST(sum(credited) AS DECIMAL(38,4)) AS credited
FROM touch GROUP BY account_rk"""

MONTHLY_TURNOVER_BY_CURRENCY_SQL = _sql("""SELECT date_trunc('month', t.on_date)::DATE AS month_start, a.currency_rk,
  count(DISTINCT t.account_rk) AS accounts,
  CAST(sum(t.debet_amount) AS DECIMAL(38,8)) AS debet_amount, CAST(sum(t.credit_amount) AS DECIMAL(38,8))
    AS credit_amount,
  CAST(sum(t.debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub,
  CAST(sum(t.credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub
FROM turnover t """ + _VERSION_ON.format(t="t") + """ GROUP BY ALL""")

BALANCE_CHANGES_BETWEEN_DATES_SQL = _sql("""SELECT account_rk, b1, b2, CAST(coalesce(b2, 0) - coalesce(b1, 0)
  AS DECIMAL(24,8)) AS change, r1, r2, CAST(coalesce(r2, 0) - coalesce(r1, 0) AS DECIMAL(24,8)) AS change_rub
FROM (SELECT account_rk,
  max(balance_out) FILTER (WHERE on_date = DATE '2018-03-31') AS b1,
  max(balance_out) FILTER (WHERE on_date = DATE '2018-06-30') AS b2,
  max(balance_out_rub) FILTER (WHERE on_date = DATE '2018-03-31') AS r1,
  max(balance_out_rub) FILTER (WHERE on_date = DATE '2018-06-30') AS r2
FROM balances WHERE on_date IN (DATE '2018-03-31', DATE '2018-06-30') GROUP BY account_rk)""")

BALANCE_INTERVALS_SQL = _sql("""SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date,
  any_value(balance_out) AS balance_out, any_value(balance_out_rub) AS balance_out_rub
FROM (SELECT *, sum(brk) OVER (PARTITION BY account_rk ORDER BY on_date) AS grp FROM (
  SELECT *, CASE WHEN lag(on_date) OVER w = on_date - 1
                  AND lag(balance_out) OVER w IS NOT DISTINCT FROM balance_out
                  AND lag(balance_out_rub) OVER w IS NOT DISTINCT FROM balance_out_rub THEN 0 ELSE 1 END AS brk
  FROM balances WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
  WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)))
GROUP BY account_rk, grp""")

def _sql_rounded_mean(total: str, n: str) -> str:
    """Exact mean rounded half away from zero to 8 places, in integer arithmetic."""
    units = f"CAST(CAST({total} AS DECIMAL(28,8)) * 100000000 AS HUGEINT)"
    return (f"CAST(CAST(sign({units}) * ((abs({units}) * 2 + {n}) // (2 * {n})) AS DECIMAL(38,0)) "
            f"* CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(23,8))")


AVERAGE_DAILY_BALANCE_SQL = _sql(f"""SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk,
  CAST(count(*) AS INTEGER) AS days,
  {_sql_rounded_mean("sum(balance_out)", "CAST(count(*) AS HUGEINT)")} AS avg_balance,
  {_sql_rounded_mean("sum(balance_out_rub)", "CAST(count(*) AS HUGEINT)")} AS avg_balance_rub
FROM balances WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30' GROUP BY ALL""")

DORMANT_ACCOUNTS_SQL = _sql("""SELECT month_start, account_rk, balance_out, balance_out_rub FROM (
  SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk, count(*) AS days,
         arg_max(balance_out, on_date) AS balance_out, arg_max(balance_out_rub, on_date) AS balance_out_rub
  FROM balances WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30' GROUP BY ALL) m
WHERE days = day(last_day(month_start))
  AND NOT EXISTS (SELECT 1 FROM turnover t WHERE t.account_rk = m.account_rk
                  AND date_trunc('month', t.on_date)::DATE = m.month_start)""")

RED_BALANCES_SQL = _sql("""SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day,
  CAST(count(*) AS INTEGER) AS days, arg_min(char_type, on_date) AS char_type, min(balance_out) AS min_balance
FROM (SELECT b.*, a.char_type,
        b.on_date - CAST(row_number() OVER (PARTITION BY b.account_rk ORDER BY b.on_date) AS INTEGER) AS run
      FROM balances b JOIN c_accounts a ON a.account_rk = b.account_rk
        AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
      WHERE b.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30' AND b.balance_out < 0
        AND a.char_type IN (chr(1040), chr(1055)))
GROUP BY account_rk, run""")


def balance_revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame, days) -> DataFrame:
    """Foreign-currency balances revalued at the rate covering each given day, next to the
    rouble balance the mart carries (which accumulates turnover at each day's rate and is
    never revalued), and the difference a revaluation posting would book."""
    from balancebook.operators.temporal import attach_rate_interval
    b = balances.where(F.col("on_date").isin(*[F.lit(as_date(d)) for d in days]))
    b = attach_account_version(b, accounts, columns=("currency_rk", "currency_code"))
    b = b.where(F.col("currency_code").isNotNull() & ~is_local_currency("currency_code"))
    b = attach_rate_interval(b, rates)
    revalued = (F.col("balance_out") * F.coalesce(F.col("rate"), F.lit(1))).cast("decimal(23,8)")
    return b.select("on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub",
                    F.col("rate").alias("rate"), revalued.alias("revalued_rub"),
                    (revalued - F.col("balance_out_rub")).cast("decimal(24,8)").alias("difference"))


BALANCE_REVALUATION_SQL = _sql("""SELECT b.on_date, b.account_rk, a.currency_rk, b.balance_out, b.balance_out_rub,
  r.rate, CAST(b.balance_out * coalesce(r.rate, 1) AS DECIMAL(23,8)) AS revalued_rub,
  CAST(CAST(b.balance_out * coalesce(r.rate, 1) AS DECIMAL(23,8)) - b.balance_out_rub AS DECIMAL(24,8)) AS difference
FROM balances b JOIN c_accounts a ON a.account_rk = b.account_rk
  AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN LATERAL (SELECT arg_max_null(x.reduced_cource, x.data_actual_date) AS rate FROM c_rates x
  WHERE x.currency_rk = a.currency_rk AND x.data_actual_date <= b.on_date
    AND (x.data_actual_end_date IS NULL OR b.on_date <= x.data_actual_end_date)) r ON TRUE
WHERE b.on_date = last_day(b.on_date) AND b.on_date BETWEEN DATE '2018-01-31' AND DATE '2018-06-30'
  AND a.currency_code NOT IN ('810', '643')""")
