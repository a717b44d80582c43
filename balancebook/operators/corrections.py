"""Trial balances as they stood on their report dates, and what later postings changed in them.

Turnover is kept by business day and by the first report that could know it, from one scan of
the postings.  The final report comes from all of it.  A filed one is the final one less what
was missing on its report date: reports are sums, so the missing turnover alone, run through
the same rules, gives the corrections.  Only accounts with late postings take part in that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.ledger import MONEY, as_date, reporting_period
from balancebook.operators.balances import balances_on
from balancebook.operators.report import trial_balance
from balancebook.operators.turnover import daily_account_sums, in_both_currencies
from balancebook.schemas import REPORT_KEY, REPORT_MEASURES

AMOUNTS = ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def turnover_as_known(postings: DataFrame, accounts: DataFrame, rates: DataFrame, report_dates: list, lo, hi) -> DataFrame:
    """Turnover of each (on_date, account_rk) as each report could know it.

    ``known`` lists, in order, from which report on (``since``, its place in ``report_dates``)
    the amounts were what they are there; the last entry holds the final amounts.  A posting is known to a
    report if it was delivered before the report date began.
    """
    dates = F.array(*[F.lit(as_date(r)) for r in sorted(report_dates)])
    late = F.filter(dates, lambda r: (r <= F.col("oper_date")) | F.coalesce(r.cast("timestamp") <= F.col("load_ts"), F.lit(True)))
    dated = postings.where(F.col("oper_date").between(F.lit(as_date(lo)), F.lit(as_date(hi)))).withColumn("since", F.size(late))
    so_far = Window.partitionBy("on_date", "account_rk").orderBy("since")
    sums = daily_account_sums(dated, keep=["since"]).withColumns({c: F.sum(c).over(so_far) for c in ("credit_sum", "debet_sum")})
    amounts = in_both_currencies(sums, accounts, rates, keys=("on_date", "account_rk", "since"))
    return amounts.groupBy("on_date", "account_rk").agg(F.sort_array(F.collect_list(F.struct("since", *AMOUNTS))).alias("known"))


def _missing(known: DataFrame, report: int, last_day) -> DataFrame:
    """Turnover up to ``last_day`` that was not known to a report yet."""
    then = F.element_at(F.filter("known", lambda k: k["since"] <= report), F.lit(-1))
    final = F.element_at("known", -1)
    return known.where((F.col("on_date") <= F.lit(last_day)) & (final["since"] > report)).withColumn(
        "then", F.when(F.col("known")[0]["since"] <= report, then)).select("on_date", "account_rk", *[
            (final[a] - F.coalesce(F.col("then")[a], F.lit(0).cast(MONEY))).cast(MONEY).alias(a) for a in AMOUNTS])


def filed_report_corrections(known: DataFrame, accounts: DataFrame, ledger: DataFrame, seed: DataFrame, report_dates: list, lo) -> DataFrame:
    """Every figure of a filed trial balance that later postings changed, with both its values.

    ``known`` comes from :func:`turnover_as_known` with the same ``report_dates``; ``seed`` holds the opening balances.
    """
    dates = sorted(as_date(r) for r in report_dates)
    periods = [reporting_period(r) for r in dates]
    turnover = known.select("on_date", "account_rk", F.element_at("known", -1).alias("_a")).select("on_date", "account_rk", *[f"_a.{a}" for a in AMOUNTS])
    days = sorted({day for _, last, before in periods for day in (last, before)})
    final = trial_balance(balances_on(days, turnover, accounts, seed, lo), turnover, accounts, ledger, dates)
    nothing, changes = seed.limit(0), []
    for i, (report_date, (_, last, before)) in enumerate(zip(dates, periods)):
        missing = _missing(known, i, last)
        affected = accounts.join(missing.select("account_rk").distinct(), "account_rk", "left_semi")
        changes.append(trial_balance(balances_on([before, last], missing, affected, nothing, lo), missing, affected, ledger, report_date))

    def figures(report: DataFrame, name: str) -> DataFrame:
        return report.unpivot(REPORT_KEY, REPORT_MEASURES, "measure", name)

    changed = figures(reduce(DataFrame.unionByName, changes), "correction").where("correction <> 0")
    return changed.join(figures(final, "final"), [*REPORT_KEY, "measure"]).select(
        *REPORT_KEY, "measure", (F.col("final") - F.col("correction")).cast(MONEY).alias("filed"), "final", "correction")
