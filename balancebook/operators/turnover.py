"""Daily turnover mart and posting legs.

Both legs of a posting come from one scan (an ``inline`` of two structs).
Turnover is summed per (day, account) first -- partial aggregation absorbs
busy accounts map-side -- and only the per-day sums meet the account
versions and rates: the rate is constant per account and day, so converting
after summing is exact and the join sees account x day rows, not postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.ledger import ledger_prefix, to_money
from balancebook.operators.temporal import attach_account_version, attach_rate
from balancebook.operators.conform import CONFORMED_FEEDS_CTES
from balancebook.schemas import AMOUNT



def _zero():
    return F.lit(0).cast(AMOUNT)

# Daily sums are narrowed to 19 integer digits before the rate is applied, so
# (23,4) x (18,8) is evaluated exactly and rounded once, half away from zero,
# to the 8 decimals of the mart.
DAILY_SUM = "decimal(23,4)"


def posting_legs(postings: DataFrame, keep=()) -> DataFrame:
    """Two rows per posting: side 'C' (credited account, credit_amount) and 'D' (debited, debet_amount)."""
    legs = F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("C").alias("side"),
                 F.col("credit_amount").alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("D").alias("side"),
                 F.col("debet_amount").alias("amount")),
    ))
    return postings.select(F.col("oper_date").alias("on_date"), *keep, legs)


def daily_account_sums(postings: DataFrame, keep=()) -> DataFrame:
    """Per (on_date, account_rk) with at least one leg: credit and debit sums in account currency.

    Named columns in ``keep`` split the sums further."""
    legs = F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.coalesce(F.col("credit_amount"), _zero()).alias("c"), _zero().alias("d")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), _zero().alias("c"),
                 F.coalesce(F.col("debet_amount"), _zero()).alias("d")),
    ))
    return (postings.select(F.col("oper_date").alias("on_date"), *keep, legs)
            .groupBy("on_date", "account_rk", *keep)
            .agg(F.sum("c").alias("credit_sum"), F.sum("d").alias("debet_sum")))


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     rate_match: str = "exact", lo=None, hi=None) -> DataFrame:
    """Turnover mart: one row per (on_date, account_rk) with postings, in account currency and roubles.

    The rate is taken for the currency of the account version valid that day:
    the rate starting that day (``rate_match='exact'``) or the one whose
    interval covers it (``'interval'``); otherwise 1.  Accounts without a
    version keep their rows at rate 1.  ``lo``/``hi`` restrict the days.
    """
    if lo is not None:
        postings = postings.where(F.col("oper_date") >= F.lit(lo))
    if hi is not None:
        postings = postings.where(F.col("oper_date") <= F.lit(hi))
    sums = daily_account_sums(postings)
    return in_both_currencies(sums, accounts, rates, rate_match)


def in_both_currencies(sums: DataFrame, accounts: DataFrame, rates: DataFrame, rate_match: str = "exact",
                        keys=("on_date", "account_rk")) -> DataFrame:
    """``credit_sum`` and ``debet_sum`` as money, and converted with the rate of the account's own currency."""
    with_version = attach_account_version(sums, accounts, columns=("currency_rk",))
    with_rate = attach_rate(with_version, rates, rate_match)
    rate = F.coalesce(F.col("rate"), F.lit(1))
    return with_rate.select(
        *keys,
        to_money(F.col("credit_sum")).alias("credit_amount"),
        to_money(F.col("credit_sum").cast(DAILY_SUM) * rate).alias("credit_amount_rub"),
        to_money(F.col("debet_sum")).alias("debet_amount"),
        to_money(F.col("debet_sum").cast(DAILY_SUM) * rate).alias("debet_amount_rub"),
    )


def account_turnover_by_counterparty_ledger(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Turnover per (on_date, account_rk), split by the ledger prefix of the account on the other side.

    ``counterparty_ledger`` is NULL where the other account has no version valid that day.  Postings
    are summed per pair of accounts before any join, so busy accounts meet the versions as few rows.
    """
    legs = F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other_rk"),
                 F.coalesce(F.col("credit_amount"), _zero()).alias("c"), _zero().alias("d")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other_rk"),
                 _zero().alias("c"), F.coalesce(F.col("debet_amount"), _zero()).alias("d")),
    ))
    pairs = (postings.select(F.col("oper_date").alias("on_date"), legs)
             .groupBy("on_date", "account_rk", "other_rk").agg(F.sum("c").alias("c"), F.sum("d").alias("d")))
    sums = (attach_account_version(pairs, accounts, columns=("account_number",), key="other_rk")
            .groupBy("on_date", "account_rk", ledger_prefix("account_number").alias("counterparty_ledger"))
            .agg(F.sum("c").alias("credit_sum"), F.sum("d").alias("debet_sum")))
    return in_both_currencies(sums, accounts, rates, keys=("on_date", "account_rk", "counterparty_ledger"))


def posting_legs_in_roubles(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                            rate_match: str = "exact") -> DataFrame:
    """Every posting leg with its account version valid that day and its rouble amount.

    Version and rate are resolved once per distinct (day, account) and joined
    back on that composite key, which spreads a busy account over its days.
    """
    legs = posting_legs(postings)
    account_days = legs.select("on_date", "account_rk").distinct()
    attrs = attach_account_version(account_days, accounts,
                                   columns=("account_number", "char_type", "currency_code", "currency_rk"))
    attrs = attach_rate(attrs, rates, rate_match).select(
        F.col("on_date").alias("_a_day"), F.col("account_rk").alias("_a_rk"), "account_number", "char_type",
        "currency_code", F.coalesce(F.col("rate"), F.lit(1).cast("decimal(18,8)")).alias("rate"))
    joined = legs.join(attrs, (F.col("on_date") == F.col("_a_day")) & (F.col("account_rk") == F.col("_a_rk")),
                       "left")
    return joined.select(
        "on_date", "account_rk", "side", "amount", "account_number", "char_type", "currency_code", "rate",
        F.coalesce(to_money(F.col("amount") * F.col("rate")), F.lit(0).cast("decimal(23,8)")).alias("amount_rub"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the feed views; composes the conformed-feed CTEs.

def _turnover_cte(name: str, rate_join: str) -> str:
    return f"""
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS c, 0 AS d
  FROM c_postings
  UNION ALL
  SELECT oper_date, debet_account_rk, 0, coalesce(debet_amount, 0) FROM c_postings
),
daily AS (
  SELECT on_date, account_rk, CAST(sum(c) AS DECIMAL(23,4)) AS c, CAST(sum(d) AS DECIMAL(23,4)) AS d
  FROM legs GROUP BY on_date, account_rk
),
daily_rate AS (
  SELECT daily.*, {rate_join} AS rate
  FROM daily LEFT JOIN c_accounts a
    ON a.account_rk = daily.account_rk AND daily.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
{name} AS (
  SELECT on_date, account_rk,
         CAST(c AS DECIMAL(23,8)) AS credit_amount,
         CAST(c * coalesce(rate, 1) AS DECIMAL(23,8)) AS credit_amount_rub,
         CAST(d AS DECIMAL(23,8)) AS debet_amount,
         CAST(d * coalesce(rate, 1) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM daily_rate
)"""


EXACT_RATE_SQL = ("(SELECT r.reduced_cource FROM c_rates r WHERE r.currency_rk = a.currency_rk "
                  "AND r.data_actual_date = daily.on_date)")
INTERVAL_RATE_SQL = ("(SELECT arg_max_null(r.reduced_cource, r.data_actual_date) FROM c_rates r "
                     "WHERE r.currency_rk = a.currency_rk AND r.data_actual_date <= daily.on_date "
                     "AND (r.data_actual_end_date IS NULL OR daily.on_date <= r.data_actual_end_date))")

TURNOVER_CTE = _turnover_cte("turnover", EXACT_RATE_SQL)

ACCOUNT_TURNOVER_SQL = f"""WITH {CONFORMED_FEEDS_CTES},{TURNOVER_CTE}
SELECT * FROM turnover"""

ACCOUNT_TURNOVER_INTERVAL_RATES_SQL = f"""WITH {CONFORMED_FEEDS_CTES},{_turnover_cte("turnover", INTERVAL_RATE_SQL)}
SELECT * FROM turnover"""

ACCOUNT_TURNOVER_BY_COUNTERPARTY_LEDGER_SQL = f"""WITH {CONFORMED_FEEDS_CTES},
sides AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, debet_account_rk AS other_rk,
         coalesce(credit_amount, 0) AS c, 0 AS d FROM c_postings
  UNION ALL
  SELECT oper_date, debet_account_rk, credit_account_rk, 0, coalesce(debet_amount, 0) FROM c_postings
),
split AS (
  SELECT s.on_date, s.account_rk, substring(o.account_number, 1, 5) AS counterparty_ledger,
         CAST(sum(c) AS DECIMAL(23,4)) AS c, CAST(sum(d) AS DECIMAL(23,4)) AS d
  FROM sides s LEFT JOIN c_accounts o
    ON o.account_rk = s.other_rk AND s.on_date BETWEEN o.data_actual_date AND o.data_actual_end_date
  GROUP BY ALL
)
SELECT s.on_date, s.account_rk, s.counterparty_ledger,
       CAST(c AS DECIMAL(23,8)) AS credit_amount,
       CAST(c * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(d AS DECIMAL(23,8)) AS debet_amount,
       CAST(d * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8)) AS debet_amount_rub
FROM split s
LEFT JOIN c_accounts a
  ON a.account_rk = s.account_rk AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN c_rates r ON r.currency_rk = a.currency_rk AND r.data_actual_date = s.on_date"""

POSTING_LEGS_CTE = """
leg_rows AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'C' AS side, credit_amount AS amount FROM c_postings
  UNION ALL
  SELECT oper_date, debet_account_rk, 'D', debet_amount FROM c_postings
),
legs_rub AS (
  SELECT l.on_date, l.account_rk, l.side, l.amount, a.account_number, a.char_type, a.currency_code,
         coalesce(r.reduced_cource, CAST(1 AS DECIMAL(18,8))) AS rate,
         coalesce(CAST(l.amount * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8)), 0) AS amount_rub,
         a.currency_rk
  FROM leg_rows l
  LEFT JOIN c_accounts a
    ON a.account_rk = l.account_rk AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN c_rates r ON r.currency_rk = a.currency_rk AND r.data_actual_date = l.on_date
)"""

POSTING_LEGS_IN_ROUBLES_SQL = f"""WITH {CONFORMED_FEEDS_CTES},{POSTING_LEGS_CTE}
SELECT on_date, account_rk, side, amount, account_number, char_type, currency_code, rate, amount_rub FROM legs_rub"""
