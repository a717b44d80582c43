"""Data-quality controls over the feeds and marts.

Each control aggregates before it joins: legs are summed per account (and
day) first, so a busy account reaches the joins as a handful of rows, and
the small dimensions (currencies, ledger accounts) are broadcast after a size
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.ledger import (
    DEFAULT_SEED_DATE,
    as_date,
    is_local_currency,
    ledger_prefix,
    signed_movement,
    to_money,
)
from balancebook.functions.parsing import parse_date, try_cast
from balancebook.operators.analytics import month_of
from balancebook.operators.balances import MARTS_CTES, as_periods
from balancebook.operators.conform import CONFORMED_FEEDS_CTES, sql_date
from balancebook.operators.inputs import bounded_broadcast
from balancebook.operators.report import choose_ledger_versions
from balancebook.operators.temporal import attach_account_version, attach_rate_exact, valid_on
from balancebook.operators.turnover import posting_legs


def _known_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_rk").alias("_k_rk")).distinct()


def unknown_account_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account without any version and side ('C'/'D'): legs, first and last day, and amount."""
    legs = posting_legs(postings).groupBy("account_rk", "side").agg(
        F.count(F.lit(1)).alias("legs"), F.min("on_date").alias("first_day"), F.max("on_date").alias("last_day"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("decimal(23,4)").alias("amount"))
    return legs.join(_known_accounts(accounts), F.col("account_rk") == F.col("_k_rk"), "left_anti")


def postings_outside_validity(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs of known accounts dated when no version is valid, per day and account, with the reason."""
    legs = posting_legs(postings).groupBy("on_date", "account_rk").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.when(F.col("side") == "D", F.coalesce("amount", F.lit(0)))).alias("_d"),
        F.sum(F.when(F.col("side") == "C", F.coalesce("amount", F.lit(0)))).alias("_c"))
    bounds = accounts.groupBy(F.col("account_rk").alias("_b_rk")).agg(
        F.min("data_actual_date").alias("_first"), F.max("data_actual_end_date").alias("_last"))
    legs = legs.join(bounds, F.col("account_rk") == F.col("_b_rk"), "inner")
    outside = attach_account_version(legs, accounts, columns=("account_number",), prefix="v_") \
        .where(F.col("v_account_number").isNull())
    zero = F.lit(0).cast("decimal(23,4)")
    return outside.select(
        "on_date", "account_rk", "legs",
        F.coalesce(F.col("_d").cast("decimal(23,4)"), zero).alias("debet_amount"),
        F.coalesce(F.col("_c").cast("decimal(23,4)"), zero).alias("credit_amount"),
        F.when(F.col("on_date") < F.col("_first"), "before_first")
        .when(F.col("on_date") > F.col("_last"), "after_last").otherwise("gap").alias("reason"))


def missing_rate_days(turnover: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Days and currencies where foreign accounts had turnover but no rate started that day."""
    t = attach_account_version(turnover, accounts, columns=("currency_rk", "currency_code"))
    t = t.where(F.col("currency_code").isNotNull() & ~is_local_currency("currency_code"))
    t = attach_rate_exact(t, rates).where(F.col("rate").isNull())
    return t.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("debet_amount").cast("decimal(23,8)").alias("debet_amount"),
        F.sum("credit_amount").cast("decimal(23,8)").alias("credit_amount"))


def orphan_opening_balances(balances: DataFrame, accounts: DataFrame, seed_date=DEFAULT_SEED_DATE) -> DataFrame:
    """Snapshot rows of the seed date whose account has no valid version or whose currency disagrees."""
    seed_date = as_date(seed_date)
    seed = balances.where(F.col("on_date") == F.lit(seed_date))
    seed = attach_account_version(seed, accounts, columns=("currency_rk",), prefix="v_")
    seed = seed.join(_known_accounts(accounts), F.col("account_rk") == F.col("_k_rk"), "left")
    reason = (F.when(F.col("_k_rk").isNull(), "no_account")
              .when(F.col("v_currency_rk").isNull(), "not_valid_on_seed")
              .when(F.col("currency_rk").isNull(), "currency_null")
              .when(F.col("currency_rk") != F.col("v_currency_rk"), "currency_differs"))
    return seed.select("account_rk", reason.alias("reason"), F.col("currency_rk").alias("snapshot_currency_rk"),
                       F.col("v_currency_rk").alias("account_currency_rk"), "balance_out") \
        .where(F.col("reason").isNotNull())


def unmapped_ledger_accounts(accounts: DataFrame, ledger: DataFrame, check_day=dt.date(2018, 1, 31)) -> DataFrame:
    """Account-number prefixes that match no ledger account, with version and account counts."""
    keys = bounded_broadcast(ledger.select(F.col("ledger_account").cast("string").alias("_l_key")).distinct())
    v = accounts.select("account_rk", ledger_prefix("account_number").alias("prefix"),
                        valid_on(as_date(check_day)).alias("_valid"))
    return (v.join(keys, F.col("prefix") == F.col("_l_key"), "left_anti")
            .groupBy("prefix").agg(F.count(F.lit(1)).alias("versions"),
                                   F.count_distinct("account_rk").alias("accounts"),
                                   F.count_if("_valid").alias("valid_on_2018_01_31")))


def ledger_version_conflicts(ledger: DataFrame, to_date=dt.date(2018, 1, 31)) -> DataFrame:
    """Ledger accounts with several versions, the version a report ending ``to_date`` uses, and name drift."""
    to_date = as_date(to_date)
    report_date = to_date + dt.timedelta(days=1)
    chosen = choose_ledger_versions(ledger, [report_date]).select(
        F.col("ledger_account").alias("_c_la"), F.col("start_date").alias("chosen_start_for_2018_01_31"))
    name = F.col("ledger_account_name")
    g = ledger.groupBy("ledger_account").agg(
        F.count(F.lit(1)).alias("versions"),
        ((F.count_distinct(name) > 1) | ((F.count(name) > 0) & (F.count(name) < F.count(F.lit(1)))))
        .alias("names_differ")).where(F.col("versions") >= 2)
    return g.join(chosen, F.col("ledger_account") == F.col("_c_la")).select(
        "ledger_account", "versions", "chosen_start_for_2018_01_31", "names_differ")


def balance_continuity_check(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, lo, hi) -> DataFrame:
    """Per month and account with a month-end balance: accounts whose closing differs from opening plus movement."""
    lo, hi = as_date(lo), as_date(hi)
    days = balances.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).select("on_date", "account_rk")
    days = attach_account_version(days, accounts, columns=("char_type",))
    moves = turnover.select("on_date", "account_rk", "debet_amount", "credit_amount")
    movement = (days.join(moves, ["on_date", "account_rk"], "left")
                .groupBy(month_of("on_date").alias("month_start"), "account_rk")
                .agg(F.sum(signed_movement("char_type", "debet_amount", "credit_amount")).alias("movement")))
    ends = balances.select(
        "account_rk", "balance_out",
        F.when(F.col("on_date") == F.last_day("on_date"), F.trunc("on_date", "month")).alias("_closes"),
        F.when(F.col("on_date") == F.date_sub(F.trunc(F.date_add("on_date", 1), "month"), 1),
               F.trunc(F.date_add("on_date", 1), "month")).alias("_opens"))
    ends = ends.where(F.col("_closes").isNotNull() | F.col("_opens").isNotNull())
    closing = ends.where(F.col("_closes").between(F.lit(lo), F.lit(hi))).select(
        F.col("_closes").alias("month_start"), "account_rk", F.col("balance_out").alias("closing"))
    opening = ends.where(F.col("_opens").between(F.lit(lo), F.lit(hi))).select(
        F.col("_opens").alias("month_start"), "account_rk", F.col("balance_out").alias("opening"))
    zero = F.lit(0).cast("decimal(23,8)")
    out = (closing.join(opening, ["month_start", "account_rk"], "left")
           .join(movement, ["month_start", "account_rk"], "left")
           .select("month_start", "account_rk",
                   F.coalesce("opening", zero).alias("opening"),
                   to_money(F.coalesce("movement", zero)).alias("movement"), "closing"))
    return (out.withColumn("difference", to_money(F.col("closing") - F.col("opening") - F.col("movement")))
            .where(F.col("difference") != 0))


def double_entry_check(turnover: DataFrame, postings: DataFrame) -> DataFrame:
    """Per day: total rouble debit against credit, their difference, postings and postings with a null amount."""
    sides = turnover.groupBy("on_date").agg(
        F.sum("debet_amount_rub").alias("_d"), F.sum("credit_amount_rub").alias("_c"))
    counts = postings.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("credit_amount").isNull() | F.col("debet_amount").isNull()).alias("null_amount_postings"))
    return sides.join(counts, "on_date", "left").select(
        "on_date", F.col("_d").cast("decimal(38,8)").alias("debet_rub"),
        F.col("_c").cast("decimal(38,8)").alias("credit_rub"),
        (F.col("_d") - F.col("_c")).cast("decimal(38,8)").alias("difference"),
        F.coalesce("postings", F.lit(0)).alias("postings"),
        F.coalesce("null_amount_postings", F.lit(0)).alias("null_amount_postings"))


def repeated_postings_report(raw_postings: DataFrame) -> DataFrame:
    """Groups of identical delivered posting rows (text compared as sent) occurring at least twice."""
    cols = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", "load_ts"]
    return raw_postings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_flag(oper_date, load_ts, days: int) -> F.Column:
    """True when delivered at or after 00:00 UTC of ``oper_date + days`` (session time zone is UTC)."""
    return F.col(load_ts) >= F.date_add(F.col(oper_date), days).cast("timestamp")


def late_postings(postings: DataFrame) -> DataFrame:
    """Per operation day with late postings: how many, of how many, first late delivery and largest delay."""
    late = late_flag("oper_date", "load_ts", 2)
    delay = F.datediff(F.to_date("load_ts"), F.col("oper_date"))
    return postings.groupBy("oper_date").agg(
        F.count_if(late).alias("late_postings"), F.count(F.lit(1)).alias("all_postings"),
        F.min(F.when(late, F.col("load_ts"))).alias("first_late_ts"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days")).where(F.col("late_postings") > 0)


def accounts_as_of(accounts: DataFrame, day) -> DataFrame:
    """The account version of every account valid on ``day``."""
    return accounts.where(valid_on(as_date(day))).select(
        "account_rk", "data_actual_date", "data_actual_end_date", "account_number", "char_type", "currency_rk",
        "currency_code")


def rate_duplicates(typed_rates: DataFrame) -> DataFrame:
    """Rate keys sent more than once: the kept (first-sent) line and rate, rows dropped, distinct rates."""
    return typed_rates.groupBy("data_actual_date", "currency_rk").agg(
        F.min("line_no").alias("kept_line_no"), F.min_by("reduced_cource", "line_no").alias("kept_rate"),
        (F.count(F.lit(1)) - 1).alias("dropped"), F.count_distinct("reduced_cource").alias("distinct_rates"),
    ).where(F.col("dropped") >= 1)


def currency_code_conflicts(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Account versions whose currency code disagrees with the currency dimension (or that have none)."""
    cur = bounded_broadcast(currencies.select(
        F.col("currency_rk").alias("_c_rk"), F.col("data_actual_date").alias("_c_start"),
        F.col("data_actual_end_date").alias("_c_end"), F.col("currency_code").alias("_c_code")))
    cond = ((F.col("currency_rk") == F.col("_c_rk")) & (F.col("_c_start") <= F.col("data_actual_date"))
            & (F.col("_c_end").isNull() | (F.col("data_actual_date") <= F.col("_c_end"))))
    joined = accounts.select("account_rk", "data_actual_date", "currency_rk", "currency_code").join(cur, cond, "left")
    picked = joined.groupBy("account_rk", "data_actual_date").agg(
        F.max("currency_code").alias("account_code"),
        F.max_by("_c_code", "_c_start").alias("dimension_code"),
        F.max("_c_start").alias("_found"))
    def pad(c: str):
        return F.lpad(F.col(c), 3, "0")

    listed = F.col("_found").isNull() | (F.col("dimension_code").isNotNull()
                                         & (pad("dimension_code") != pad("account_code")))
    return picked.where(listed).select("account_rk", "data_actual_date", "account_code", "dimension_code")


def typed_account_rows(raw_accounts: DataFrame) -> DataFrame:
    """Delivered account versions with readable dates and end not before start, exact repeats once."""
    cols = [c for c in raw_accounts.columns]
    typed = raw_accounts.dropDuplicates(cols).select(
        try_cast(F.col("account_rk"), "bigint").alias("account_rk"),
        parse_date(F.col("data_actual_date"), "ymd").alias("start"),
        parse_date(F.col("data_actual_end_date"), "ymd").alias("end"))
    return typed.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start")))


def account_version_overlaps(raw_accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose validity intervals share a day.

    An equi-join on the account with the interval condition as residual:
    pairs are compared only within one account's versions.
    """
    v = typed_account_rows(raw_accounts)
    a = v.select(F.col("account_rk"), F.col("start").alias("first_start"), F.col("end").alias("first_end"))
    b = v.select(F.col("account_rk").alias("_b_rk"), F.col("start").alias("second_start"),
                 F.col("end").alias("second_end"))
    cond = ((F.col("account_rk") == F.col("_b_rk")) & (F.col("first_start") < F.col("second_start"))
            & (F.col("second_start") <= F.col("first_end")))
    return a.join(b, cond, "inner").select("account_rk", "first_start", "first_end", "second_start", "second_end") \
        .distinct()


def daily_row_counts(turnover: DataFrame, balances: DataFrame, lo, hi) -> DataFrame:
    """Rows per calendar day of [lo, hi] in the turnover and balance marts, zero included.

    ``balances`` may be stretches of days (see :func:`as_periods`): equal ones are counted before days are made of them.
    """
    lo, hi = as_date(lo), as_date(hi)
    spark = turnover.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("on_date"))
    t = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).groupBy("on_date").agg(
        F.count(F.lit(1)).alias("turnover_rows"))
    alike = as_periods(balances, lo, hi).groupBy("since", "until").agg(F.count(F.lit(1)).alias("n"))
    b = alike.select("n", F.explode(F.sequence("since", "until")).alias("on_date")).groupBy("on_date").agg(
        F.sum("n").alias("balance_rows"))
    return (days.join(t, "on_date", "left").join(b, "on_date", "left")
            .select("on_date", F.coalesce("turnover_rows", F.lit(0)).alias("turnover_rows"),
                    F.coalesce("balance_rows", F.lit(0)).alias("balance_rows")))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _sql(select: str) -> str:
    return f"WITH {MARTS_CTES}\n{select}"


UNKNOWN_ACCOUNT_POSTINGS_SQL = _sql("""SELECT account_rk, side, count(*) AS legs, min(on_date) AS first_day,
  max(on_date) AS last_day, CAST(sum(coalesce(amount, 0)) AS DECIMAL(23,4)) AS amount
FROM (SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'C' AS side, credit_amount AS amount
      FROM c_postings
      UNION ALL SELECT oper_date, debet_account_rk, 'D', debet_amount FROM c_postings) l
WHERE account_rk NOT IN (SELECT account_rk FROM c_accounts)
GROUP BY account_rk, side""")

POSTINGS_OUTSIDE_VALIDITY_SQL = _sql("""SELECT l.on_date, l.account_rk, count(*) AS legs,
  CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE side = 'D'), 0) AS DECIMAL(23,4)) AS debet_amount,
  CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE side = 'C'), 0) AS DECIMAL(23,4)) AS credit_amount,
  CASE WHEN l.on_date < min(b.first_start) THEN 'before_first' WHEN l.on_date > max(b.last_end) THEN 'after_last'
       ELSE 'gap' END AS reason
FROM (SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'C' AS side, credit_amount AS amount
      FROM c_postings
      UNION ALL SELECT oper_date, debet_account_rk, 'D', debet_amount FROM c_postings) l
JOIN (SELECT account_rk, min(data_actual_date) AS first_start, max(data_actual_end_date) AS last_end
      FROM c_accounts GROUP BY account_rk) b ON b.account_rk = l.account_rk
WHERE NOT EXISTS (SELECT 1 FROM c_accounts a WHERE a.account_rk = l.account_rk
                  AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY l.on_date, l.account_rk""")

MISSING_RATE_DAYS_SQL = _sql("""SELECT t.on_date, a.currency_rk, count(*) AS accounts,
  CAST(sum(t.debet_amount) AS DECIMAL(23,8)) AS debet_amount, CAST(sum(t.credit_amount) AS DECIMAL(23,8))
    AS credit_amount
FROM turnover t JOIN c_accounts a ON a.account_rk = t.account_rk
  AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN c_rates r ON r.currency_rk = a.currency_rk AND r.data_actual_date = t.on_date
WHERE a.currency_code NOT IN ('810', '643') AND r.reduced_cource IS NULL
GROUP BY ALL""")

ORPHAN_OPENING_BALANCES_SQL = _sql("""SELECT * FROM (
  SELECT b.account_rk,
    CASE WHEN b.account_rk NOT IN (SELECT account_rk FROM c_accounts) THEN 'no_account'
         WHEN a.currency_rk IS NULL THEN 'not_valid_on_seed'
         WHEN b.currency_rk IS NULL THEN 'currency_null'
         WHEN b.currency_rk <> a.currency_rk THEN 'currency_differs' END AS reason,
    b.currency_rk AS snapshot_currency_rk, a.currency_rk AS account_currency_rk, b.balance_out
  FROM c_balances b LEFT JOIN c_accounts a ON a.account_rk = b.account_rk
    AND DATE '2017-12-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
  WHERE b.on_date = DATE '2017-12-31') WHERE reason IS NOT NULL""")

UNMAPPED_LEDGER_ACCOUNTS_SQL = _sql("""SELECT substring(account_number, 1, 5) AS prefix, count(*) AS versions,
  count(DISTINCT account_rk) AS accounts,
  count(*) FILTER (WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date) AS valid_on_2018_01_31
FROM c_accounts
WHERE substring(account_number, 1, 5) NOT IN (SELECT CAST(ledger_account AS VARCHAR) FROM c_ledger)
GROUP BY 1""")

LEDGER_VERSION_CONFLICTS_SQL = _sql("""SELECT ledger_account, count(*) AS versions,
  coalesce(max(start_date) FILTER (WHERE start_date <= DATE '2018-01-31'), min(start_date))
    AS chosen_start_for_2018_01_31,
  count(DISTINCT coalesce(ledger_account_name, chr(0) || 'null')) > 1 AS names_differ
FROM c_ledger GROUP BY ledger_account HAVING count(*) >= 2""")

BALANCE_CONTINUITY_CHECK_SQL = _sql("""SELECT * FROM (
  SELECT date_trunc('month', c.on_date)::DATE AS month_start, c.account_rk,
    coalesce(o.balance_out, 0) AS opening,
    CAST(coalesce((SELECT sum(CASE a.char_type WHEN chr(1040) THEN coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
                                      WHEN chr(1055) THEN coalesce(t.credit_amount, 0) - coalesce(t.debet_amount, 0)
                                      ELSE 0 END)
            FROM balances d
            JOIN c_accounts a ON a.account_rk = d.account_rk
              AND d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
            LEFT JOIN turnover t ON t.account_rk = d.account_rk AND t.on_date = d.on_date
            WHERE d.account_rk = c.account_rk
              AND date_trunc('month', d.on_date) = date_trunc('month', c.on_date)), 0) AS DECIMAL(23,8)) AS movement,
    c.balance_out AS closing
  FROM balances c
  LEFT JOIN balances o ON o.account_rk = c.account_rk AND o.on_date = date_trunc('month', c.on_date)::DATE - 1
  WHERE c.on_date = last_day(c.on_date) AND c.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30')
  , LATERAL (SELECT CAST(closing - opening - movement AS DECIMAL(23,8)) AS difference)
WHERE difference <> 0""")

DOUBLE_ENTRY_CHECK_SQL = _sql("""SELECT t.on_date, CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_rub,
  CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_rub,
  CAST(sum(debet_amount_rub) - sum(credit_amount_rub) AS DECIMAL(38,8)) AS difference,
  any_value(p.postings) AS postings, any_value(p.null_amount_postings) AS null_amount_postings
FROM turnover t JOIN (SELECT oper_date, count(*) AS postings,
  count(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL) AS null_amount_postings
  FROM c_postings GROUP BY oper_date) p ON p.oper_date = t.on_date
GROUP BY t.on_date""")

REPEATED_POSTINGS_REPORT_SQL = """SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
  load_ts, count(*) AS copies
FROM ft_posting_f GROUP BY ALL HAVING count(*) >= 2"""

LATE_POSTINGS_SQL = f"""WITH {CONFORMED_FEEDS_CTES}
SELECT oper_date, count(*) FILTER (WHERE late) AS late_postings, count(*) AS all_postings,
  min(load_ts) FILTER (WHERE late) AS first_late_ts,
  CAST(max(date_diff('day', oper_date, CAST(timezone('UTC', load_ts) AS DATE))) FILTER (WHERE late) AS INTEGER)
    AS max_delay_days
FROM (SELECT *, timezone('UTC', load_ts) >= CAST(oper_date + 2 AS TIMESTAMP) AS late FROM c_postings)
GROUP BY oper_date HAVING count(*) FILTER (WHERE late) > 0"""

ACCOUNTS_AS_OF_SQL = f"""WITH {CONFORMED_FEEDS_CTES}
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM c_accounts WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date"""

RATE_DUPLICATES_SQL = f"""WITH {CONFORMED_FEEDS_CTES}
SELECT data_actual_date, currency_rk, min(line_no) AS kept_line_no, arg_min_null(reduced_cource, line_no) AS kept_rate,
  count(*) - 1 AS dropped, count(DISTINCT reduced_cource) AS distinct_rates
FROM rate_valid GROUP BY ALL HAVING count(*) >= 2"""

CURRENCY_CODE_CONFLICTS_SQL = f"""WITH {CONFORMED_FEEDS_CTES}
SELECT account_rk, data_actual_date, account_code, dimension_code FROM (
  SELECT a.account_rk, a.data_actual_date, a.currency_code AS account_code,
    (SELECT arg_max_null(c.currency_code, c.data_actual_date) FROM c_currencies c WHERE c.currency_rk = a.currency_rk
       AND c.data_actual_date <= a.data_actual_date
       AND (c.data_actual_end_date IS NULL OR a.data_actual_date <= c.data_actual_end_date)) AS dimension_code,
    (SELECT count(*) FROM c_currencies c WHERE c.currency_rk = a.currency_rk
       AND c.data_actual_date <= a.data_actual_date
       AND (c.data_actual_end_date IS NULL OR a.data_actual_date <= c.data_actual_end_date)) AS found
  FROM c_accounts a)
WHERE found = 0 OR (dimension_code IS NOT NULL AND lpad(dimension_code, 3, '0') <> lpad(account_code, 3, '0'))"""

ACCOUNT_VERSION_OVERLAPS_SQL = f"""WITH {CONFORMED_FEEDS_CTES},
v AS (SELECT DISTINCT account_rk, data_actual_date AS s, data_actual_end_date AS e FROM (
  SELECT account_rk, {sql_date('data_actual_date', 'ymd')} AS data_actual_date,
         {sql_date('data_actual_end_date', 'ymd')} AS data_actual_end_date
  FROM (SELECT DISTINCT * FROM md_account_d))
  WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL
    AND data_actual_end_date >= data_actual_date)
SELECT DISTINCT a.account_rk, a.s AS first_start, a.e AS first_end, b.s AS second_start, b.e AS second_end
FROM v a JOIN v b ON a.account_rk = b.account_rk AND a.s < b.s AND b.s <= a.e"""

DAILY_ROW_COUNTS_SQL = _sql("""SELECT d.on_date,
  (SELECT count(*) FROM turnover t WHERE t.on_date = d.on_date) AS turnover_rows,
  (SELECT count(*) FROM balances b WHERE b.on_date = d.on_date) AS balance_rows
FROM (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-06-30', INTERVAL 1 DAY)) AS DATE) AS on_date) d""")


def scd_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validity-interval versions from daily snapshots (snapshot_day plus account attributes).

    A version is a maximal run of consecutive snapshot days in which the
    account is present with identical number, type and currency; found with
    one window per account (gaps-and-islands), so no account's days are
    compared pairwise.
    """
    attrs = ["account_number", "char_type", "currency_rk", "currency_code"]
    w = Window.partitionBy("account_rk").orderBy("snapshot_day")
    same = (F.lag("snapshot_day").over(w) == F.date_sub("snapshot_day", 1))
    for a in attrs:
        same = same & F.lag(a).over(w).eqNullSafe(F.col(a))
    flagged = snapshots.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("account_rk", "_run").agg(
        F.min("snapshot_day").alias("data_actual_date"), F.max("snapshot_day").alias("data_actual_end_date"),
        *[F.first(a).alias(a) for a in attrs]).select(
        "account_rk", "data_actual_date", "data_actual_end_date", *attrs)
