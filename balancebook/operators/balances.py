"""Daily balance mart: opening seed, the whole-range backfill, and the one-day step.

The ledger recurrence B(d) = B(d-1) + movement(d) runs day by day.  Here a
whole range is one job: an account's versions, its turnover and its seed (the
balance on the day before the range) are put in order of their days, and the
signed movement is summed inside each unbroken run of valid days.  A balance
holds until the next movement, so rows for the days between are made last,
when nothing has to be shuffled or sorted any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.ledger import DEFAULT_SEED_DATE, MONEY, as_date, signed_movement, to_money
from balancebook.operators.conform import CONFORMED_FEEDS_CTES
from balancebook.operators.temporal import attach_account_version, attach_rate_exact, day_literal
from balancebook.operators.turnover import TURNOVER_CTE



def _zero():
    return F.lit(0).cast(MONEY)


def opening_balances(balances: DataFrame, accounts: DataFrame, rates: DataFrame,
                     seed_date=DEFAULT_SEED_DATE, currency_from: str = "account") -> DataFrame:
    """Seed rows of the balance mart from the snapshot dated ``seed_date``.

    The rouble value uses the rate starting on the seed date for the currency
    of the account version valid that day (``currency_from='account'``) or of
    the snapshot row itself (``'snapshot'``); missing rates count as 1.
    Accounts without a version keep their row.
    """
    seed_date = as_date(seed_date)
    seed = balances.where(F.col("on_date") == F.lit(seed_date)).select("on_date", "account_rk", "currency_rk",
                                                                       "balance_out")
    if currency_from == "account":
        seed = attach_account_version(seed.withColumnRenamed("currency_rk", "snapshot_currency_rk"), accounts,
                                      columns=("currency_rk",))
    elif currency_from != "snapshot":
        raise ValueError(f"currency_from must be 'account' or 'snapshot', not {currency_from!r}")
    seed = attach_rate_exact(seed, rates)
    return seed.select(
        "on_date", "account_rk",
        to_money(F.col("balance_out")).alias("balance_out"),
        to_money(F.col("balance_out") * F.coalesce(F.col("rate"), F.lit(1))).alias("balance_out_rub"),
    )


def balance_periods(turnover: DataFrame, accounts: DataFrame, seed: DataFrame, lo, hi) -> DataFrame:
    """The balances of :func:`account_balances` with one row for each stretch of days, ``since`` to ``until``, that share a balance.

    A stretch begins with an account version, a day with turnover or the seed, so there are about as
    many rows as in the turnover, however long the range is.
    """
    lo, hi = as_date(lo), as_date(hi)
    before = lo - dt.timedelta(days=1)
    no_money = [_zero().alias(c) for c in MOVED]
    no_version = F.lit(None).cast("struct<char_type:string,valid_to:date,seed:struct<out:decimal(23,8),out_rub:decimal(23,8)>>").alias("version")
    version = lambda char_type, valid_to, out, out_rub: F.struct(char_type.alias("char_type"), valid_to.alias("valid_to"), F.struct(
        out.cast(MONEY).alias("out"), out_rub.cast(MONEY).alias("out_rub")).alias("seed")).alias("version")
    nothing = F.lit(None)
    versions = accounts.where((F.col("data_actual_date") <= F.lit(hi)) & (F.col("data_actual_end_date") >= F.lit(lo))).select(
        "account_rk", F.greatest("data_actual_date", F.lit(lo)).alias("since"), *no_money,
        version(F.col("char_type"), F.least("data_actual_end_date", F.lit(hi)), nothing, nothing))
    # The seed counts as a version of one day.
    seeds = seed.where(F.col("on_date") == F.lit(before)).select(
        "account_rk", F.col("on_date").alias("since"), *no_money, version(nothing.cast("string"), F.col("on_date"), F.col("balance_out"), F.col("balance_out_rub")))
    moves = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))).select(
        "account_rk", F.col("on_date").alias("since"), *[F.coalesce(c, _zero()).alias(c) for c in MOVED], no_version)
    in_order = Window.partitionBy("account_rk").orderBy("since", F.col("version").isNull())
    earlier = F.last("version", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = versions.unionByName(seeds).unionByName(moves).withColumn("earlier", earlier)
    goes_on = F.coalesce(F.col("earlier.valid_to") >= F.date_sub("since", 1), F.lit(False))
    starts = F.when(F.col("version").isNotNull() & ~goes_on, F.col("since"))
    rows = rows.withColumn("run", F.last(starts, ignorenulls=True).over(in_order)).withColumn("valid", F.coalesce("version", "earlier"))
    rows = rows.where(F.col("since") <= F.col("valid.valid_to"))  # other movements are on days without a version
    opening = F.col("version.seed")
    moved = lambda d, c, out: signed_movement("valid.char_type", d, c) + F.coalesce(opening[out], _zero())
    running = Window.partitionBy("account_rk", "run").orderBy("since", F.col("version").isNull())
    is_seed = F.col("since") == F.lit(before)
    balance = lambda d, c, out: F.when(is_seed, opening[out]).otherwise(
        to_money(F.sum(moved(d, c, out)).over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    until = F.least("valid.valid_to", F.coalesce(F.date_sub(F.lead("since").over(running), 1), F.col("valid.valid_to")))
    return rows.select("account_rk", "since", until.alias("until"), balance("debet_amount", "credit_amount", "out").alias("balance_out"),
                       balance("debet_amount_rub", "credit_amount_rub", "out_rub").alias("balance_out_rub")).where("since <= until")


MOVED = ["debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub"]


def by_day(periods: DataFrame, days=None) -> DataFrame:
    """Rows of the balance mart, one a day, from :func:`balance_periods`; with ``days``, for these days alone."""
    held = F.sequence("since", "until") if days is None else F.filter(
        F.array(*[F.lit(as_date(d)) for d in sorted(set(days))]), lambda d: d.between(F.col("since"), F.col("until")))
    return periods.select(F.explode(held).alias("on_date"), "account_rk", "balance_out", "balance_out_rub")


def as_periods(balances: DataFrame, lo=None, hi=None) -> DataFrame:
    """Balances as stretches of days, cut to those from ``lo`` to ``hi``.

    ``balances`` are such stretches already or rows of the balance mart, which count as stretches of one day.
    """
    if "on_date" in balances.columns:
        balances = balances.withColumns({"since": F.col("on_date"), "until": F.col("on_date")}).drop("on_date")
    if lo is None:
        return balances
    lo, hi = day_literal(as_date(lo)), day_literal(as_date(hi))
    return balances.where((F.col("since") <= hi) & (F.col("until") >= lo)).withColumns(
        {"since": F.greatest("since", lo), "until": F.least("until", hi)})


def by_month(periods: DataFrame) -> DataFrame:
    """Stretches cut at the ends of months and dealt out by month.

    Single days made of them lie in few tasks each, as is needed to write them, and only stretches are shuffled.
    """
    months = F.sequence(F.trunc("since", "month"), F.col("until"), F.expr("INTERVAL 1 MONTH"))
    return periods.withColumn("month", F.explode(months)).withColumns(
        {"since": F.greatest("since", "month"), "until": F.least("until", F.last_day("month"))}).hint("rebalance", "month")


def edge_days(periods: DataFrame, also=()) -> DataFrame:
    """Rows of the balance mart for the first and last day of each stretch, and for the days in ``also``.

    These include every day with turnover and the day before it.
    """
    further = [F.when(F.lit(as_date(d)).between(F.col("since"), F.col("until")), F.lit(as_date(d))) for d in also]
    days = F.array_distinct(F.array_compact(F.array("since", "until", *further)))
    return periods.select(F.explode(days).alias("on_date"), "account_rk", "balance_out", "balance_out_rub")


def account_balances(turnover: DataFrame, accounts: DataFrame, seed: DataFrame, lo, hi,
                     emit_seed: bool = True) -> DataFrame:
    """Closing balance of every valid account on every day of [lo, hi], in account currency and roubles.

    ``seed`` holds balance rows; those dated ``lo - 1`` start the run that
    begins on ``lo``.  A gap in validity restarts the balance from 0, and
    movements on days without a valid version never reach a balance.
    With ``emit_seed`` the seed rows are part of the result (the mart keeps them).
    """
    periods = balance_periods(turnover, accounts, seed, lo, hi)
    return by_day(periods if emit_seed else periods.where(F.col("since") >= F.lit(as_date(lo))))


def unbroken_runs(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Account versions valid in [lo, hi], from ``lo`` on, with the first day (``run``) of the unbroken run of valid days they are in."""
    in_order = Window.partitionBy("account_rk").orderBy("valid_from")
    versions = accounts.where((F.col("data_actual_date") <= F.lit(hi)) & (F.col("data_actual_end_date") >= F.lit(lo))).select(
        "account_rk", "char_type", F.greatest("data_actual_date", F.lit(lo)).alias("valid_from"), F.col("data_actual_end_date").alias("valid_to"))
    goes_on = F.lag("valid_to").over(in_order) >= F.date_sub("valid_from", 1)
    starts = versions.withColumn("start", F.when(F.coalesce(goes_on, F.lit(False)), F.lit(None)).otherwise(F.col("valid_from")))
    return starts.withColumn("run", F.last("start", ignorenulls=True).over(in_order)).drop("start")


def balances_on(days: list[dt.date], turnover: DataFrame, accounts: DataFrame, seed: DataFrame, lo) -> DataFrame:
    """The rows of :func:`account_balances` (seed included) on a few chosen days.

    No row is made for the days between them.  Movements are summed up to the next chosen day
    within each unbroken run of valid days, so a report that needs two days a month reads a few
    rows per account however long the range is.
    """
    lo, days = as_date(lo), sorted(as_date(d) for d in days)
    before, chosen = lo - dt.timedelta(days=1), F.array(*[F.lit(d) for d in days if d >= as_date(lo)])
    runs = unbroken_runs(accounts, lo, days[-1])
    moves = turnover.where(F.col("on_date").between(F.lit(lo), F.lit(days[-1]))).join(runs, "account_rk").where(
        F.col("on_date").between(F.col("valid_from"), F.col("valid_to")))
    sums = moves.select("account_rk", "run", F.get(F.filter(chosen, lambda d: d >= F.col("on_date")), F.lit(0)).alias("on_date"),
                        signed_movement("char_type", "debet_amount", "credit_amount").alias("m"),
                        signed_movement("char_type", "debet_amount_rub", "credit_amount_rub").alias("m_rub")) \
        .groupBy("account_rk", "run", "on_date").agg(to_money(F.sum("m")).alias("m"), to_money(F.sum("m_rub")).alias("m_rub"))
    seeds = seed.where(F.col("on_date") == F.lit(before)).select(
        "on_date", "account_rk", F.col("balance_out").cast(MONEY).alias("balance_out"), F.col("balance_out_rub").cast(MONEY).alias("balance_out_rub"))
    covered = runs.select("account_rk", "run", F.explode(F.filter(chosen, lambda d: (d >= F.col("valid_from")) & (d <= F.col("valid_to")))).alias("on_date"))
    opening = seeds.select("account_rk", F.lit(lo).alias("run"), F.col("balance_out").alias("s"), F.col("balance_out_rub").alias("s_rub"))
    running = Window.partitionBy("account_rk", "run").orderBy("on_date")
    rows = covered.join(sums, ["account_rk", "run", "on_date"], "left").join(opening, ["account_rk", "run"], "left").select(
        "on_date", "account_rk", *[to_money(to_money(F.coalesce(F.sum(m).over(running), _zero())) + F.coalesce(F.col(s), _zero())).alias(name)
                                   for name, m, s in (("balance_out", "m", "s"), ("balance_out_rub", "m_rub", "s_rub"))])
    return rows.unionByName(seeds) if before in days else rows


def account_balance_step(prev_balances: DataFrame, turnover: DataFrame, accounts: DataFrame, day) -> DataFrame:
    """One day's balances from the stored previous day's balances and that day's turnover."""
    day = as_date(day)
    return account_balances(turnover, accounts, prev_balances, day, day, emit_seed=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); composes the conformed-feed and turnover CTEs.

def opening_cte(seed_date: str = "2017-12-31", currency_from: str = "account") -> str:
    if currency_from == "account":
        rate = (f"(SELECT r.reduced_cource FROM c_accounts a JOIN c_rates r ON r.currency_rk = a.currency_rk "
                f"AND r.data_actual_date = DATE '{seed_date}' WHERE a.account_rk = b.account_rk "
                f"AND DATE '{seed_date}' BETWEEN a.data_actual_date AND a.data_actual_end_date)")
    else:
        rate = (f"(SELECT r.reduced_cource FROM c_rates r WHERE r.currency_rk = b.currency_rk "
                f"AND r.data_actual_date = DATE '{seed_date}')")
    return f"""
seed AS (
  SELECT on_date, account_rk, CAST(balance_out AS DECIMAL(23,8)) AS balance_out,
         CAST(balance_out * coalesce({rate}, 1) AS DECIMAL(23,8)) AS balance_out_rub
  FROM c_balances b WHERE on_date = DATE '{seed_date}'
)"""


def balances_cte(lo: str = "2018-01-01", hi: str = "2018-06-30") -> str:
    """Balance mart over [lo, hi] with the seed rows, as CTE ``balances`` (needs ``seed`` and ``turnover``)."""
    return f"""
spine AS (
  SELECT account_rk, char_type,
         CAST(unnest(generate_series(greatest(data_actual_date, DATE '{lo}'),
                                     least(data_actual_end_date, DATE '{hi}'), INTERVAL 1 DAY)) AS DATE) AS on_date
  FROM c_accounts WHERE data_actual_date <= DATE '{hi}' AND data_actual_end_date >= DATE '{lo}'
),
moves AS (
  SELECT s.account_rk, s.on_date, FALSE AS is_seed,
         CASE s.char_type WHEN chr(1040) THEN coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
                          WHEN chr(1055) THEN coalesce(t.credit_amount, 0) - coalesce(t.debet_amount, 0)
                          ELSE 0 END AS m,
         CASE s.char_type WHEN chr(1040) THEN coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
                          WHEN chr(1055) THEN coalesce(t.credit_amount_rub, 0) - coalesce(t.debet_amount_rub, 0)
                          ELSE 0 END AS m_rub,
         NULL AS seed_out, NULL AS seed_out_rub
  FROM spine s LEFT JOIN turnover t ON t.account_rk = s.account_rk AND t.on_date = s.on_date
  UNION ALL
  SELECT account_rk, on_date, TRUE, coalesce(balance_out, 0), coalesce(balance_out_rub, 0), balance_out,
         balance_out_rub
  FROM seed WHERE on_date = DATE '{lo}' - 1
),
runs AS (
  SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INTEGER) AS run
  FROM moves
),
balances AS (
  SELECT on_date, account_rk,
         CASE WHEN is_seed THEN CAST(seed_out AS DECIMAL(23,8)) ELSE CAST(sum(m) OVER w AS DECIMAL(23,8)) END
           AS balance_out,
         CASE WHEN is_seed THEN CAST(seed_out_rub AS DECIMAL(23,8)) ELSE CAST(sum(m_rub) OVER w AS DECIMAL(23,8)) END
           AS balance_out_rub
  FROM runs
  WINDOW w AS (PARTITION BY account_rk, run ORDER BY on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


OPENING_BALANCES_SQL = f"""WITH {CONFORMED_FEEDS_CTES},{opening_cte()}
SELECT * FROM seed"""

OPENING_BALANCES_SNAPSHOT_CURRENCY_SQL = f"""WITH {CONFORMED_FEEDS_CTES},{opening_cte(currency_from="snapshot")}
SELECT * FROM seed"""

# The marts over the default range: turnover, seed and balances CTEs.
MARTS_CTES = f"{CONFORMED_FEEDS_CTES},{TURNOVER_CTE},{opening_cte()},{balances_cte()}"

ACCOUNT_BALANCES_SQL = f"""WITH {MARTS_CTES}
SELECT * FROM balances"""
