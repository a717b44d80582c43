"""Analytic views over the marts against their reference SQL on the small tables."""

import datetime as dt
from decimal import Decimal

import pytest

from balancebook.operators import analytics as an
from balancebook.operators import controls as ctl
from balancebook.operators.balances import by_day
from balancebook.plans import jobs

from comparison import assert_same, duck, rows_of_df

CASES = [
    (jobs.balances_as_of_job, an.BALANCES_AS_OF_SQL),
    (jobs.account_statement_job, an.ACCOUNT_STATEMENT_SQL),
    (jobs.top_accounts_by_turnover_job, an.TOP_ACCOUNTS_BY_TURNOVER_SQL),
    (jobs.ledger_correspondence_job, an.LEDGER_CORRESPONDENCE_SQL),
    (jobs.daily_turnover_by_ledger_job, an.DAILY_TURNOVER_BY_LEDGER_SQL),
    (jobs.currency_position_job, an.CURRENCY_POSITION_SQL),
    (jobs.account_activity_profile_job, an.ACCOUNT_ACTIVITY_PROFILE_SQL),
    (jobs.monthly_turnover_by_currency_job, an.MONTHLY_TURNOVER_BY_CURRENCY_SQL),
    (jobs.balance_changes_between_dates_job, an.BALANCE_CHANGES_BETWEEN_DATES_SQL),
    (jobs.balance_intervals_job, an.BALANCE_INTERVALS_SQL),
    (jobs.average_daily_balance_job, an.AVERAGE_DAILY_BALANCE_SQL),
    (jobs.dormant_accounts_job, an.DORMANT_ACCOUNTS_SQL),
    (jobs.red_balances_job, an.RED_BALANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small, sql))


def test_stretches_of_days_count_as_their_days(spark):
    # Made-up balances: a month at 10, with a rise to 40 for its last ten days, then a gap.
    day = lambda m, d: dt.date(2018, m, d)
    periods = spark.createDataFrame(
        [(1, day(3, 1), day(3, 21), Decimal(10), Decimal(10)), (1, day(3, 22), day(4, 2), Decimal(40), Decimal(40)),
         (1, day(4, 5), day(4, 6), Decimal(40), Decimal(40))],
        "account_rk long, since date, until date, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    turnover = spark.createDataFrame([], "on_date date, account_rk long")
    span = (day(3, 1), day(4, 30))
    for view in (an.balance_intervals, an.average_daily_balance, lambda b, *s: an.dormant_accounts(b, turnover, *s),
                 lambda b, *s: ctl.daily_row_counts(turnover, b, *s)):
        assert_same(view(periods, *span), rows_of_df(view(by_day(periods), *span)))
    assert an.average_daily_balance(periods, *span).where("month_start = '2018-03-01'").first()["avg_balance"] == round(Decimal(610) / 31, 8)
