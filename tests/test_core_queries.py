"""The conformed feeds, marts and reports against their reference SQL on the small tables."""

import os

import pytest

from balancebook.operators import balances as bal
from balancebook.operators import conform, report, turnover
from balancebook.plans import jobs

from comparison import assert_same, duck

CASES = [
    (jobs.conform_postings_job, conform.CONFORM_POSTINGS_SQL),
    (jobs.conform_accounts_job, conform.CONFORM_ACCOUNTS_SQL),
    (jobs.conform_balances_job, conform.CONFORM_BALANCES_SQL),
    (jobs.conform_rates_job, conform.CONFORM_RATES_SQL),
    (jobs.conform_currencies_job, conform.CONFORM_CURRENCIES_SQL),
    (jobs.account_turnover_job, turnover.ACCOUNT_TURNOVER_SQL),
    (jobs.account_turnover_interval_rates_job, turnover.ACCOUNT_TURNOVER_INTERVAL_RATES_SQL),
    (jobs.account_turnover_by_counterparty_ledger_job, turnover.ACCOUNT_TURNOVER_BY_COUNTERPARTY_LEDGER_SQL),
    (jobs.posting_legs_in_roubles_job, turnover.POSTING_LEGS_IN_ROUBLES_SQL),
    (jobs.opening_balances_job, bal.OPENING_BALANCES_SQL),
    (jobs.opening_balances_snapshot_currency_job, bal.OPENING_BALANCES_SNAPSHOT_CURRENCY_SQL),
    (jobs.account_balances_job, bal.ACCOUNT_BALANCES_SQL),
    (jobs.trial_balance_job, report.TRIAL_BALANCE_SQL),
    (jobs.trial_balance_turnover_weighted_job, report.TRIAL_BALANCE_TURNOVER_WEIGHTED_SQL),
    (jobs.trial_balance_any_day_accounts_job, report.TRIAL_BALANCE_ANY_DAY_ACCOUNTS_SQL),
    (jobs.trial_balance_all_months_job, report.TRIAL_BALANCE_ALL_MONTHS_SQL),
    (jobs.report_statistics_job, report.REPORT_STATISTICS_SQL),
    (jobs.report_preview_job, report.REPORT_PREVIEW_SQL),
    (jobs.trial_balance_rollup_job, report.TRIAL_BALANCE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small, sql))


def test_conform_ledger_keeps_text_and_adds_null_columns(spark, small):
    df = jobs.conform_ledger_job(spark, small)
    assert len(df.columns) == 28
    assert_same(df.select(*df.columns[:12]), duck(small, conform.CONFORM_LEDGER_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd, sql))
