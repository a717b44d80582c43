"""Reports as they stood on past dates, and balances on chosen days, against full computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from balancebook.functions.ledger import DEFAULT_RANGE
from balancebook.operators.balances import account_balances, balances_on
from balancebook.operators.inputs import Ledger
from balancebook.operators.report import trial_balance
from balancebook.plans import jobs
from balancebook.plans.marts import build_marts
from balancebook.schemas import REPORT_KEY, REPORT_MEASURES
from balancebook.sources.tables import read_feeds
from comparison import assert_same, rows_of_df


def test_corrections_equal_reports_computed_separately(spark, small):
    raw = read_feeds(spark, small)["ft_posting_f"]
    ledger, expected = Ledger.from_dir(spark, small, reuse_accounts=True), Counter()

    def report(led, report_date):
        marts = build_marts(led, DEFAULT_RANGE[0], DEFAULT_RANGE[1], reuse=False)
        return {tuple(r[k] for k in REPORT_KEY): r for r in
                trial_balance(marts.balances, marts.turnover, led.accounts, led.ledger_accounts, report_date).collect()}

    checked = jobs.ALL_REPORT_DATES[::3]
    for report_date in checked:
        filed = report(ledger.with_postings(raw.where(F.col("load_ts") < F.lit(dt.datetime.combine(report_date, dt.time())))), report_date)
        for key, final in report(ledger, report_date).items():
            expected.update((*key, m, filed[key][m], final[m], final[m] - filed[key][m]) for m in REPORT_MEASURES if final[m] != filed[key][m])
    found = jobs.filed_report_corrections_job(spark, small)
    months = [d.replace(day=1) - dt.timedelta(days=1) for d in checked]
    assert Counter(tuple(r) for r in found.where(F.col("to_date").isin(*[F.lit(m) for m in months])).collect()) == expected and expected


def test_balances_on_chosen_days_need_no_row_for_every_day(spark):
    day = lambda n: dt.date(2018, 1, 1) + dt.timedelta(days=n)
    versions = [  # Made-up accounts: open all along, with a gap, renumbered, of unknown type, opening late, closed before the range.
        (day(-400), day(9999), 1, "А"), (day(-400), day(9), 2, "П"), (day(12), day(30), 2, "П"), (day(-9), day(4), 3, "А"), (day(5), day(40), 3, "П"),
        (day(0), day(50), 4, "A"), (day(20), day(50), 5, "А"), (day(-400), day(-1), 6, "А")]
    accounts = spark.createDataFrame(versions, "data_actual_date date, data_actual_end_date date, account_rk long, char_type string")
    money = lambda v: (v * Decimal("1.00000003")).quantize(Decimal("1e-8"))
    turnover = spark.createDataFrame([(day(n), rk, money(n + rk), money(7 * rk), money(3 * n), money(n)) for n in range(0, 45, 3) for rk in range(1, 8)],
                                     "on_date date, account_rk long, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
                                     "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    seed = spark.createDataFrame([(day(-1), rk, None if rk == 4 else money(100), money(rk)) for rk in (1, 2, 4, 5, 6, 9)],
                                 "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    every = account_balances(turnover, accounts, seed, day(0), day(44))
    for days in ([day(-1), day(0), day(9), day(10), day(12), day(31), day(44)], [day(30)]):
        few = balances_on(days, turnover, accounts, seed, day(0))
        assert_same(few, rows_of_df(every.where(F.col("on_date").isin(*[F.lit(d) for d in days]))))
        assert "sequence(" not in few._jdf.queryExecution().toString()
