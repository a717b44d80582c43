"""Balances are summed per stretch of days; rows for single days come last."""

import datetime as dt
from decimal import Decimal

from balancebook.functions.ledger import ACTIVE
from balancebook.operators.balances import account_balances, balance_periods, by_day, by_month, edge_days

D = dt.date
LO, HI = D(2018, 1, 1), D(2018, 6, 30)


def _inputs(spark):
    accounts = spark.createDataFrame([
        (D(2017, 1, 1), D(2018, 2, 10), 1, ACTIVE), (D(2018, 2, 11), D(2018, 3, 31), 1, ACTIVE),  # one unbroken run
        (D(2018, 5, 1), D(2050, 12, 31), 1, ACTIVE), (D(2017, 1, 1), D(2050, 12, 31), 2, ACTIVE)],
        "data_actual_date date, data_actual_end_date date, account_rk long, char_type string")
    amount = lambda v: Decimal(v)
    turnover = spark.createDataFrame(
        [(D(2018, 1, 1), 1, amount(5), amount(0)), (D(2018, 3, 1), 1, amount(7), amount(2)),
         (D(2018, 4, 15), 1, amount(100), amount(0)), (D(2018, 5, 1), None, amount(1), amount(0))],
        "on_date date, account_rk long, debet_amount decimal(23,8), credit_amount decimal(23,8)")
    turnover = turnover.withColumns({"debet_amount_rub": turnover.debet_amount, "credit_amount_rub": turnover.credit_amount})
    seed = spark.createDataFrame([(D(2017, 12, 31), 1, amount(10), None), (D(2017, 12, 31), 3, None, None)],
                                 "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    return turnover, accounts, seed


def test_a_balance_that_stays_is_one_row(spark):
    periods = balance_periods(*_inputs(spark), LO, HI)
    got = sorted((r.account_rk, r.since, r.until, r.balance_out, r.balance_out_rub) for r in periods.where("account_rk < 3").collect())
    assert got == [(1, D(2017, 12, 31), D(2017, 12, 31), 10, None), (1, LO, D(2018, 2, 10), 15, 5),
                   (1, D(2018, 2, 11), D(2018, 2, 28), 15, 5), (1, D(2018, 3, 1), D(2018, 3, 31), 20, 10),
                   (1, D(2018, 5, 1), HI, 0, 0), (2, LO, HI, 0, 0)]


def test_days_are_made_after_the_last_shuffle(spark):
    turnover, accounts, seed = _inputs(spark)
    plan = account_balances(turnover, accounts, seed, LO, HI)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and plan.rindex("Generate") < plan.index("Exchange")


def test_rows_to_be_written_are_the_same(spark):
    periods = balance_periods(*_inputs(spark), LO, HI)
    assert sorted(by_day(by_month(periods)).collect(), key=str) == sorted(by_day(periods).collect(), key=str)


def test_edges_are_rows_of_the_mart(spark):
    periods = balance_periods(*_inputs(spark), LO, HI)
    got = edge_days(periods, also=[D(2018, 1, 31), D(2018, 4, 30)]).collect()
    assert set(got) <= set(by_day(periods).collect()) and len(got) == len(set(got))
    assert sorted(r.on_date for r in got if r.account_rk == 2) == [LO, D(2018, 1, 31), D(2018, 4, 30), HI]
