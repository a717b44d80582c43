"""Data-quality controls against their reference SQL on the small and the odd tables."""

import os

import pytest

from balancebook.operators import controls as ctl
from balancebook.plans import jobs

from comparison import assert_same, duck

CASES = [
    (jobs.unknown_account_postings_job, ctl.UNKNOWN_ACCOUNT_POSTINGS_SQL),
    (jobs.postings_outside_validity_job, ctl.POSTINGS_OUTSIDE_VALIDITY_SQL),
    (jobs.missing_rate_days_job, ctl.MISSING_RATE_DAYS_SQL),
    (jobs.orphan_opening_balances_job, ctl.ORPHAN_OPENING_BALANCES_SQL),
    (jobs.unmapped_ledger_accounts_job, ctl.UNMAPPED_LEDGER_ACCOUNTS_SQL),
    (jobs.ledger_version_conflicts_job, ctl.LEDGER_VERSION_CONFLICTS_SQL),
    (jobs.balance_continuity_check_job, ctl.BALANCE_CONTINUITY_CHECK_SQL),
    (jobs.double_entry_check_job, ctl.DOUBLE_ENTRY_CHECK_SQL),
    (jobs.repeated_postings_report_job, ctl.REPEATED_POSTINGS_REPORT_SQL),
    (jobs.late_postings_job, ctl.LATE_POSTINGS_SQL),
    (jobs.accounts_as_of_job, ctl.ACCOUNTS_AS_OF_SQL),
    (jobs.rate_duplicates_job, ctl.RATE_DUPLICATES_SQL),
    (jobs.currency_code_conflicts_job, ctl.CURRENCY_CODE_CONFLICTS_SQL),
    (jobs.account_version_overlaps_job, ctl.ACCOUNT_VERSION_OVERLAPS_SQL),
    (jobs.daily_row_counts_job, ctl.DAILY_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small, sql))


@pytest.mark.parametrize("job,sql", CASES[:6] + CASES[8:9] + CASES[11:14],
                         ids=[c[0].__name__ for c in CASES[:6] + CASES[8:9] + CASES[11:14]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd, sql))
