"""Ready-to-run jobs over one delivery folder: each takes (spark, base) and returns a DataFrame.

``base`` is the folder holding the six feed tables (``<feed>.parquet``).  The
jobs compose the operators with the default parameters of the month-end
process: seed 2017-12-31, range 2018-01-01 to 2018-06-30, report date
2018-02-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.functions.ledger import DEFAULT_RANGE, DEFAULT_SEED_DATE, reporting_period
from balancebook.operators import analytics as an
from balancebook.operators import controls as ctl
from balancebook.operators import models
from balancebook.operators import sketches as sk
from balancebook.operators import tracing
from balancebook.operators import validation
from balancebook.operators import report as rpt
from balancebook.operators.balances import account_balances, edge_days, opening_balances
from balancebook.operators.conform import rate_rows
from balancebook.operators.corrections import filed_report_corrections, turnover_as_known
from balancebook.operators.deliveries import quarantine_trend
from balancebook.operators.inputs import Ledger
from balancebook.operators.turnover import (
    account_turnover, account_turnover_by_counterparty_ledger, posting_legs_in_roubles)
from balancebook.plans import pipeline as pl
from balancebook.plans.audit import RunLog, current_state
from balancebook.plans.deliveries import load_delivered_files
from balancebook.plans.marts import build_marts, materialize
from balancebook.plans.store import APPLIED_FILES, Store
from balancebook.schemas import REPORT, table_name
from balancebook.session import apply_session_defaults, work_dir
from balancebook.sources.csv_files import read_typed_csv
from balancebook.sources.tables import read_feeds

REPORT_DATE = dt.date(2018, 2, 1)
ALL_REPORT_DATES = [dt.date(2018, m, 1) for m in range(2, 8)]
# The bank's correspondent account: the busiest account of the feed.
BUSIEST_ACCOUNT = 1000017


def _ledger(spark: SparkSession, base: str, reuse_accounts: bool = False) -> Ledger:
    return Ledger.from_dir(spark, base, reuse_accounts)


# --- conformed feeds -------------------------------------------------------

def _conformed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """One detail table with the feed's readable rows; the others are in the store's quarantine."""
    store = _fresh_store(spark, f"conform-{feed}")
    return pl.conform_feed(store, feed, read_feeds(spark, base, [feed])[feed], RunLog(store))


def conform_postings_job(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "ft_posting_f")


def conform_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "md_account_d")


def conform_balances_job(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "ft_balance_f")


def conform_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "md_exchange_rate_d")


def conform_currencies_job(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "md_currency_d")


def conform_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    return _conformed(spark, base, "md_ledger_account_s")


# --- marts -----------------------------------------------------------------

def _turnover(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return account_turnover(led.postings, led.accounts, led.rates)


def account_turnover_job(spark: SparkSession, base: str) -> DataFrame:
    """The turnover mart, written for every day that has postings."""
    store = _fresh_store(spark, "turnover")
    pl.write_turnover(store, _ledger(spark, base), None, None, RunLog(store))
    return store.read(pl.TURNOVER_MART)


def account_turnover_interval_rates_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return account_turnover(led.postings, led.accounts, led.rates, rate_match="interval")


def account_turnover_by_counterparty_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return account_turnover_by_counterparty_ledger(led.postings, led.accounts, led.rates)


def posting_legs_in_roubles_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return posting_legs_in_roubles(led.postings, led.accounts, led.rates)


def opening_balances_job(spark: SparkSession, base: str) -> DataFrame:
    """The balance mart with its seed date written."""
    store = _fresh_store(spark, "seed")
    pl.write_seed(store, _ledger(spark, base), DEFAULT_SEED_DATE, RunLog(store))
    return store.read(pl.BALANCE_MART)


def opening_balances_snapshot_currency_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return opening_balances(led.balances, led.accounts, led.rates, DEFAULT_SEED_DATE, currency_from="snapshot")


def account_balances_job(spark: SparkSession, base: str) -> DataFrame:
    """The balance mart from its seed date through the range, after the turnover mart that it builds on."""
    store, led = _fresh_store(spark, "balances"), _ledger(spark, base, reuse_accounts=True)
    log = RunLog(store)
    pl.write_seed(store, led, DEFAULT_SEED_DATE, log)
    pl.build_marts(store, led, *DEFAULT_RANGE, log)
    return store.read(pl.BALANCE_MART)


# --- report ----------------------------------------------------------------

def _report_marts(spark: SparkSession, base: str, report_dates):
    """Turnover from the range start through the last period's end, and the balances that reports
    read: those before each period and on its last day."""
    led = _ledger(spark, base, reuse_accounts=True)
    periods = [reporting_period(r) for r in report_dates]
    days = sorted({day for _, last, before in periods for day in (last, before)})
    return led, build_marts(led, DEFAULT_RANGE[0], max(days), DEFAULT_SEED_DATE, reuse_balances=False, days=days)


def _store_with_report(spark: SparkSession, base: str, report_dates, **options) -> Store:
    store = _fresh_store(spark, "report")
    led, marts = _report_marts(spark, base, report_dates)
    pl.write_report(store, led, report_dates, RunLog(store), marts, **options)
    return store


def trial_balance_job(spark: SparkSession, base: str) -> DataFrame:
    return _store_with_report(spark, base, [REPORT_DATE]).read(pl.REPORT_TABLE)


def trial_balance_turnover_weighted_job(spark: SparkSession, base: str) -> DataFrame:
    return _store_with_report(spark, base, [REPORT_DATE], weight_by_turnover_days=True).read(pl.REPORT_TABLE)


def trial_balance_any_day_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return _store_with_report(spark, base, [REPORT_DATE], accounts_mode="any_day").read(pl.REPORT_TABLE)


def trial_balance_all_months_job(spark: SparkSession, base: str) -> DataFrame:
    return _store_with_report(spark, base, ALL_REPORT_DATES).read(pl.REPORT_TABLE)


def report_carryover_job(spark: SparkSession, base: str) -> DataFrame:
    led, marts = _report_marts(spark, base, ALL_REPORT_DATES)
    return rpt.report_carryover(marts.balances, marts.turnover, led.accounts, led.ledger_accounts, ALL_REPORT_DATES)


def report_statistics_job(spark: SparkSession, base: str) -> DataFrame:
    return rpt.report_statistics(trial_balance_job(spark, base))


def report_preview_job(spark: SparkSession, base: str) -> DataFrame:
    return rpt.report_preview(trial_balance_job(spark, base))


def trial_balance_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    led, marts = _report_marts(spark, base, [REPORT_DATE])
    return rpt.trial_balance_rollup(marts.balances, marts.turnover, led.accounts, led.ledger_accounts,
                                    REPORT_DATE)


# --- analytics over the marts ----------------------------------------------

def _marts(spark: SparkSession, base: str, hi=DEFAULT_RANGE[1], reuse: bool = True, days=None):
    led = _ledger(spark, base, reuse_accounts=True)
    return led, build_marts(led, DEFAULT_RANGE[0], hi, DEFAULT_SEED_DATE, reuse=reuse, days=days)


def balances_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    day = dt.date(2018, 4, 30)
    led, marts = _marts(spark, base, hi=day, reuse=False)
    return an.balances_as_of(marts.balances, led.accounts, day)


def account_statement_job(spark: SparkSession, base: str) -> DataFrame:
    """Only this account's postings, versions and balances are computed, not the marts."""
    led, (lo, hi) = _ledger(spark, base), DEFAULT_RANGE
    own = F.col("account_rk") == BUSIEST_ACCOUNT
    postings = led.postings.where((F.col("credit_account_rk") == BUSIEST_ACCOUNT) | (F.col("debet_account_rk") == BUSIEST_ACCOUNT))
    accounts = led.accounts.where(own)
    turnover = materialize(account_turnover(postings, accounts, led.rates, lo=lo, hi=hi).where(own))
    seed = opening_balances(led.balances.where(own), accounts, led.rates, DEFAULT_SEED_DATE)
    balances = account_balances(turnover, accounts, seed, lo, hi)
    return an.account_statement(balances, turnover, postings, BUSIEST_ACCOUNT, lo, hi)


def top_accounts_by_turnover_job(spark: SparkSession, base: str) -> DataFrame:
    return an.top_accounts_by_turnover(_turnover(spark, base))


def ledger_correspondence_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return an.ledger_correspondence(led.postings, led.accounts, led.rates)


def daily_turnover_by_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return an.daily_turnover_by_ledger(account_turnover(led.postings, led.accounts, led.rates), led.accounts)


def currency_position_job(spark: SparkSession, base: str) -> DataFrame:
    days = an.month_ends(*DEFAULT_RANGE)
    led, marts = _marts(spark, base, reuse=False, days=days)
    return an.currency_position(marts.balances, led.accounts, days)


def account_activity_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return an.account_activity_profile(_ledger(spark, base).postings)


def monthly_turnover_by_currency_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return an.monthly_turnover_by_currency(account_turnover(led.postings, led.accounts, led.rates), led.accounts)


def balance_changes_between_dates_job(spark: SparkSession, base: str) -> DataFrame:
    days = [dt.date(2018, 3, 31), dt.date(2018, 6, 30)]
    _, marts = _marts(spark, base, reuse=False, days=days)
    return an.balance_changes_between_dates(marts.balances, *days)


def balance_intervals_job(spark: SparkSession, base: str) -> DataFrame:
    _, marts = _marts(spark, base, reuse=False)
    return an.balance_intervals(marts.periods, *DEFAULT_RANGE)


def average_daily_balance_job(spark: SparkSession, base: str) -> DataFrame:
    _, marts = _marts(spark, base, reuse=False)
    return an.average_daily_balance(marts.periods, *DEFAULT_RANGE)


def dormant_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    _, marts = _marts(spark, base)
    return an.dormant_accounts(marts.periods, marts.turnover, *DEFAULT_RANGE)


def red_balances_job(spark: SparkSession, base: str) -> DataFrame:
    led, marts = _marts(spark, base, reuse=False)
    return an.red_balances(marts.balances, led.accounts, *DEFAULT_RANGE)


# --- where balances come from -----------------------------------------------

def account_ledger_cards_job(spark: SparkSession, base: str) -> DataFrame:
    """Cards need the balances of days with entries and of the days before those, not the whole mart."""
    led, marts = _marts(spark, base, reuse=False)
    entries = materialize(tracing.card_entries(led.postings, *DEFAULT_RANGE))
    return tracing.account_ledger_cards(entries, edge_days(materialize(marts.periods)), led.accounts)


def balance_ageing_job(spark: SparkSession, base: str) -> DataFrame:
    """Only the last day's balances are computed, not the whole mart."""
    lo, day = DEFAULT_RANGE
    led = _ledger(spark, base, reuse_accounts=True)
    marts = build_marts(led, lo, day, DEFAULT_SEED_DATE, reuse_balances=False, days=[day])
    return tracing.balance_ageing(marts.balances, marts.turnover, led.accounts, day, lo)


def source_balance_breaks_job(spark: SparkSession, base: str) -> DataFrame:
    """Balances computed from the feeds against those in the delivered balance files."""
    store = _fresh_store(spark, "source-balances")
    load_delivered_files(store, _feed_records(spark, base).where("feed = 'ft_balance_f'"), RunLog(store))
    _, marts = _marts(spark, base, reuse=False)
    return tracing.source_balance_breaks(store.read(table_name("ft_balance_f")), marts.periods, *DEFAULT_RANGE)


def balances_as_known_job(spark: SparkSession, base: str) -> DataFrame:
    store, led = _fresh_store(spark, "balances-known"), _ledger(spark, base, reuse_accounts=True)
    pl.write_balances_as_known(store, led, *DEFAULT_RANGE, RunLog(store))
    return store.read(pl.KNOWN_BALANCE_MART)


# --- controls ----------------------------------------------------------------

def unknown_account_postings_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.unknown_account_postings(led.postings, led.accounts)


def postings_outside_validity_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.postings_outside_validity(led.postings, led.accounts)


def missing_rate_days_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.missing_rate_days(account_turnover(led.postings, led.accounts, led.rates), led.accounts, led.rates)


def orphan_opening_balances_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.orphan_opening_balances(led.balances, led.accounts, DEFAULT_SEED_DATE)


def unmapped_ledger_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.unmapped_ledger_accounts(led.accounts, led.ledger_accounts)


def ledger_version_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return ctl.ledger_version_conflicts(_ledger(spark, base).ledger_accounts)


def balance_continuity_check_job(spark: SparkSession, base: str) -> DataFrame:
    led, marts = _marts(spark, base)
    balances = edge_days(marts.periods, also=an.month_ends(*DEFAULT_RANGE))  # other days have no turnover
    return ctl.balance_continuity_check(balances, marts.turnover, led.accounts, *DEFAULT_RANGE)


def double_entry_check_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.double_entry_check(account_turnover(led.postings, led.accounts, led.rates), led.postings)


def repeated_postings_report_job(spark: SparkSession, base: str) -> DataFrame:
    return ctl.repeated_postings_report(_ledger(spark, base).raw["ft_posting_f"])


def late_postings_job(spark: SparkSession, base: str) -> DataFrame:
    return ctl.late_postings(_ledger(spark, base).postings)


def accounts_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    return ctl.accounts_as_of(_ledger(spark, base).accounts, dt.date(2018, 3, 31))


def rate_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    typed, _ = rate_rows(_ledger(spark, base).raw["md_exchange_rate_d"])
    valid = typed.where(F.col("reason").isNull()).select(
        F.col("_start").alias("data_actual_date"), F.col("_currency_rk").alias("currency_rk"),
        F.col("_rate").alias("reduced_cource"), F.col("_line_no").alias("line_no"))
    return ctl.rate_duplicates(valid)


def currency_code_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return ctl.currency_code_conflicts(led.accounts, led.currencies)


def account_version_overlaps_job(spark: SparkSession, base: str) -> DataFrame:
    return ctl.account_version_overlaps(_ledger(spark, base).raw["md_account_d"])


def daily_row_counts_job(spark: SparkSession, base: str) -> DataFrame:
    _, marts = _marts(spark, base)
    return ctl.daily_row_counts(marts.turnover, marts.periods, *DEFAULT_RANGE)


# --- sketches, sampling and models ------------------------------------------

def approx_distinct_counterparties_job(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_distinct_counterparties(_ledger(spark, base).postings)


def approx_daily_active_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_daily_active_accounts(_ledger(spark, base).postings)


def approx_amount_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_amount_quantiles(posting_legs_in_roubles_job(spark, base))


def approx_top_accounts_by_postings_job(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_top_accounts_by_postings(_ledger(spark, base).postings)


def audit_sample_postings_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return sk.audit_sample_postings(led.postings, led.accounts, led.rates, seed=7)


def posting_anomaly_scores_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return models.posting_anomaly_scores(led.postings, led.accounts, led.rates, keep=materialize)


def balance_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    led, marts = _marts(spark, base)
    return models.balance_forecast(marts.balances, marts.turnover, led.accounts, *DEFAULT_RANGE)


def late_arrival_model_job(spark: SparkSession, base: str) -> DataFrame:
    led = _ledger(spark, base)
    return models.late_arrival_model(led.postings, led.accounts)


# --- stored pipeline ------------------------------------------------------------

def _fresh_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, work_dir(spark, label))


def load_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    store = _fresh_store(spark, "load-feeds")
    return pl.load_feeds(store, read_feeds(spark, base), RunLog(store))


def table_row_counts_job(spark: SparkSession, base: str) -> DataFrame:
    store = _fresh_store(spark, "row-counts")
    pl.load_feeds(store, read_feeds(spark, base), RunLog(store))
    return pl.table_row_counts(store)


def validate_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    return validation.validate_feeds(read_feeds(spark, base))


def _store_with_marts_through(spark: SparkSession, base: str, last_day, label: str):
    """A fresh store with the feeds loaded, the seed, and both marts written through ``last_day``."""
    store = _fresh_store(spark, label)
    log = RunLog(store)
    pl.conform_feeds(store, read_feeds(spark, base), log)
    detail = pl.DetailLayer(store)
    pl.write_seed(store, detail, DEFAULT_SEED_DATE, log)
    pl.build_marts(store, detail, DEFAULT_RANGE[0], last_day, log)
    return store, detail, log


def daily_close_job(spark: SparkSession, base: str) -> DataFrame:
    day = dt.date(2018, 4, 2)
    store, detail, log = _store_with_marts_through(spark, base, day - dt.timedelta(days=1), "daily-close")
    return pl.daily_close(store, detail, day, log)


def account_balance_step_job(spark: SparkSession, base: str) -> DataFrame:
    day = dt.date(2018, 3, 15)
    store, detail, log = _store_with_marts_through(spark, base, day - dt.timedelta(days=1), "balance-step")
    pl.write_turnover(store, detail, day, day, log)
    pl.write_balances(store, detail, day, day, log, step="balance_step")
    return store.read(pl.BALANCE_MART, [day])


def month_close_run_job(spark: SparkSession, base: str) -> DataFrame:
    store = _fresh_store(spark, "month-close")
    copy = pl.month_close_run(spark, store, read_feeds(spark, base), REPORT_DATE, f"{store.root}/export/f101.csv")
    return copy.select("from_date", "to_date", "chapter", "ledger_account", "characteristic", "balance_in_total",
                       "turn_deb_total", "turn_cre_total", "balance_out_total")


def run_log_job(spark: SparkSession, base: str) -> DataFrame:
    store = _fresh_store(spark, "run-log")
    log = RunLog(store)
    try:
        pl.month_close_run(spark, store, read_feeds(spark, base), REPORT_DATE, f"{store.root}/export/f101.csv", log=log)
    except pl.StepFailed:
        pass  # the log says which step failed and why
    state = current_state(store.read(pl.RUN_LOG).where(F.col("run_id") == log.run_id))
    return state.select("step", "table_name", "status", "rows_loaded")


def report_export_csv_job(spark: SparkSession, base: str) -> DataFrame:
    store = _store_with_report(spark, base, ALL_REPORT_DATES)
    path = f"{store.root}/export/f101.csv"
    pl.export_report(store, path, RunLog(store))
    return read_typed_csv(spark, path, REPORT)


def replicate_detail_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    store = _fresh_store(spark, "snapshot")
    led = _ledger(spark, base)
    conformed = {"ft_posting_f": led.postings, "md_account_d": led.accounts, "ft_balance_f": led.balances,
                 "md_exchange_rate_d": led.rates_c.rows, "md_currency_d": led.currencies,
                 "md_ledger_account_s": led.ledger_accounts}
    return pl.replicate_detail_snapshot(store, conformed, REPORT_DATE)


def feed_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Every row the conform step rejects, from all six feeds, with the feed and the reason."""
    led = _ledger(spark, base)
    parts = [(feed, c.quarantine) for feed, c in (
        ("ft_posting_f", led.postings_c), ("md_account_d", led.accounts_c), ("ft_balance_f", led.balances_c),
        ("md_exchange_rate_d", led.rates_c), ("md_currency_d", led.currencies_c), ("md_ledger_account_s", led.ledger_c))]
    out = None
    for feed, q in parts:
        cols = [c for c in q.columns if c != "reason"]
        one = q.select(F.lit(feed).alias("feed"), "reason",
                       F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cols])).alias("row"))
        out = one if out is None else out.unionByName(one)
    return out


def balance_revaluation_job(spark: SparkSession, base: str) -> DataFrame:
    days = an.month_ends(*DEFAULT_RANGE)
    led, marts = _marts(spark, base, reuse=False, days=days)
    return an.balance_revaluation(marts.balances, led.accounts, led.rates, days)


def trial_balance_mid_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Form 101 for a report date inside a month (2018-02-15): the period runs from the first day
    of the previous month to the day before the report date."""
    report_date = dt.date(2018, 2, 15)
    return _store_with_report(spark, base, [report_date]).read(pl.REPORT_TABLE)


def filed_report_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    """What late postings changed in each month's trial balance after it was filed."""
    led = _ledger(spark, base, reuse_accounts=True)
    seed = opening_balances(led.balances, led.accounts, led.rates, DEFAULT_SEED_DATE)
    known = materialize(turnover_as_known(led.postings, led.accounts, led.rates, ALL_REPORT_DATES, *DEFAULT_RANGE))
    return filed_report_corrections(known, led.accounts, led.ledger_accounts, seed, ALL_REPORT_DATES, DEFAULT_RANGE[0])


# --- delivered files ------------------------------------------------------------

def _feed_records(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/feed_records.parquet")


def load_delivered_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered file applied to an empty detail layer, with what became of its records."""
    store = _fresh_store(spark, "delivered-files")
    load_delivered_files(store, _feed_records(spark, base), RunLog(store))
    return store.read(APPLIED_FILES)


def quarantine_trend_job(spark: SparkSession, base: str) -> DataFrame:
    apply_session_defaults(spark)
    return quarantine_trend(_feed_records(spark, base))
