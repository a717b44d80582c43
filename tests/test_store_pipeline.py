"""Stored tables and the month-end pipeline: refresh guards, upserts, partition reruns, logs, CSV."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancebook.operators.conform import conform_postings
from balancebook.operators.inputs import Ledger
from balancebook.plans import jobs
from balancebook.plans import pipeline as pl
from balancebook.plans.audit import RunLog, current_state
from balancebook.plans.marts import build_marts
from balancebook.plans.store import RefreshRejected, Store
from balancebook.schemas import REPORT
from balancebook.sources.tables import read_feeds

from comparison import assert_same, rows_of_df


@pytest.fixture()
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="bb-store-"))


RATE_SCHEMA = ("data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(18,8), "
               "code_iso_num string")


def rates(spark, rows):
    return spark.createDataFrame(rows, RATE_SCHEMA)


def test_full_refresh_keeps_old_rows_on_empty_and_failed_delivery(spark, store):
    t = "ds.md_exchange_rate_d"
    old = rates(spark, [(dt.date(2018, 1, 1), None, 33, Decimal("57.1"), "840")])
    assert store.full_refresh(t, old) == 1
    assert store.full_refresh(t, old.where(F.lit(False))) == 0
    assert store.read(t).count() == 1
    # A delivery whose computation fails (an impossible cast under ANSI mode) must not touch the table.
    bad = old.withColumn("code_iso_num", F.col("code_iso_num")).withColumn(
        "currency_rk", F.lit("not a number").cast("bigint"))
    with pytest.raises(Exception):
        store.full_refresh(t, bad)
    assert store.read(t).count() == 1


def test_upsert_updates_inserts_and_keeps(spark, store):
    t = "ds.md_exchange_rate_d"
    store.full_refresh(t, rates(spark, [(dt.date(2018, 1, 1), None, 33, Decimal(1), "840"),
                                        (dt.date(2018, 1, 2), None, 33, Decimal(2), "840")]))
    upd = rates(spark, [(dt.date(2018, 1, 2), None, 33, Decimal(20), "840"),
                        (dt.date(2018, 1, 3), None, 33, Decimal(3), "840")])
    counts = store.upsert(t, upd, ["data_actual_date", "currency_rk"])
    assert counts == {"updated": 1, "inserted": 1, "kept": 1}
    again = store.upsert(t, upd, ["data_actual_date", "currency_rk"])
    assert again == {"updated": 2, "inserted": 0, "kept": 1}
    assert sorted((r.data_actual_date.day, int(r.reduced_cource)) for r in store.read(t).collect()) == [
        (1, 1), (2, 20), (3, 3)]


def test_replace_partitions_empties_requested_days_without_rows(spark, store):
    t = "dm.dm_account_turnover_f"
    schema = ("on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
              "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    one = Decimal(1)
    days = [dt.date(2018, 1, i) for i in (1, 2, 3)]
    store.replace_partitions(t, spark.createDataFrame([(d, 1, one, one, one, one) for d in days], schema), days)
    rerun = spark.createDataFrame([(days[0], 2, one, one, one, one)], schema)
    assert store.replace_partitions(t, rerun, days[:2]) == 1
    got = sorted((r.on_date.day, r.account_rk) for r in store.read(t).collect())
    assert got == [(1, 2), (3, 1)]


def test_load_feeds_judges_each_feed_whole(spark, store, small):
    raw = read_feeds(spark, small)
    # Made-up dirty delivery: the balance snapshot repeats one key with another value.
    dup = raw["ft_balance_f"].limit(1).withColumn("balance_out", F.lit("123.45"))
    raw["ft_balance_f"] = raw["ft_balance_f"].unionByName(dup)
    status = {r.table_name: (r.status, r.rows_loaded) for r in pl.load_feeds(store, raw, RunLog(store)).collect()}
    led = Ledger.from_dir(spark, small)
    assert status["ds.ft_balance_f"] == ("FAILED", None)
    assert not store.exists("ds.ft_balance_f")
    assert status["ds.ft_posting_f"] == ("SUCCESS", led.postings.count())
    assert status["ds.md_account_d"] == ("SUCCESS", led.accounts.count())
    counts = {r.table_name: r.row_count for r in pl.table_row_counts(store).collect()}
    assert counts["ds.ft_balance_f"] == 0
    assert counts[None] == sum(v for k, v in counts.items() if k)


def test_month_close_and_run_log(spark, small):
    expected = rows_of_df(jobs.trial_balance_job(spark, small).select(
        "from_date", "to_date", "chapter", "ledger_account", "characteristic", "balance_in_total", "turn_deb_total",
        "turn_cre_total", "balance_out_total"))
    assert_same(jobs.month_close_run_job(spark, small), expected)
    log = {(r.step, r.table_name): (r.status, r.rows_loaded) for r in jobs.run_log_job(spark, small).collect()}
    assert {s for s, _ in log} == {"load", "seed", "turnover", "balance", "report", "export", "import"}
    assert all(status == "SUCCESS" for status, _ in log.values())
    report_rows = sum(expected.values())
    assert log[("import", "dm.dm_f101_round_f_v2")][1] == report_rows


def test_failed_step_is_logged_and_stops_the_run(spark, small, store):
    raw = read_feeds(spark, small)
    raw.pop("md_ledger_account_s")
    log = RunLog(store)
    with pytest.raises(RuntimeError):
        pl.month_close_run(spark, store, raw, dt.date(2018, 2, 1), f"{store.root}/x.csv", log=log)
    state = {(r.step, r.table_name): r.status for r in current_state(store.read(pl.RUN_LOG)).collect()}
    assert state[("load", "ds.md_ledger_account_s")] == "FAILED"
    assert not store.exists(pl.BALANCE_MART)


def test_daily_close_and_step_equal_the_backfill(spark, small):
    full = jobs.account_balances_job(spark, small)
    for job, day in ((jobs.daily_close_job, dt.date(2018, 4, 2)), (jobs.account_balance_step_job,
                                                                    dt.date(2018, 3, 15))):
        assert_same(job(spark, small), rows_of_df(full.where(F.col("on_date") == F.lit(day))))


def test_conformed_feed_sets_unreadable_rows_aside_and_logs_the_counts(spark, store):
    # Made-up rates: one is sent twice, one has no readable rate.
    raw = spark.createDataFrame([("2018-01-09", None, 35, "60", "840", 7), ("2018-01-09", None, 35, "99", "840", 9),
                                 ("2018-01-10", None, 35, "x", "840", 10)],
                                "data_actual_date string, data_actual_end_date string, currency_rk long, "
                                "reduced_cource string, code_iso_num string, line_no long")
    log = RunLog(store)
    assert [r.reduced_cource for r in pl.conform_feed(store, "md_exchange_rate_d", raw, log).collect()] == [Decimal(60)]
    aside = spark.read.parquet(pl.quarantine_path(store, "md_exchange_rate_d", log))
    assert [r.reason for r in aside.collect()] == ["bad_number:reduced_cource"]
    state = current_state(store.read(pl.RUN_LOG)).first()
    assert (state.status, state.message) == ("SUCCESS", "read 3, kept 1, quarantined 1, dropped 1")


def test_carryover_ties_each_month_to_the_one_before(spark, small):
    report = jobs.trial_balance_all_months_job(spark, small).collect()
    opening = {(r.from_date, r.chapter, r.ledger_account, r.characteristic): r.balance_in_total for r in report}
    closing = {(r.to_date + dt.timedelta(days=1), r.chapter, r.ledger_account, r.characteristic): r.balance_out_total
               for r in report}
    got = {tuple(r)[:4]: r for r in jobs.report_carryover_job(spark, small).collect()}
    months = {k[0] for k in opening} & {k[0] for k in closing}
    assert set(got) == {k for k in opening.keys() | closing.keys() if k[0] in months}
    for key, r in got.items():
        assert r.opening == r.closing_before + r.moved_in - r.moved_out - r.dropped == opening.get(key, 0)
        assert r.closing_before == closing.get(key, 0)


def test_snapshot_is_replaceable_and_recomputes_the_report(spark, small, store):
    led = Ledger.from_dir(spark, small)
    conformed = {"ft_posting_f": led.postings, "md_account_d": led.accounts, "ft_balance_f": led.balances,
                 "md_exchange_rate_d": led.rates_c.rows, "md_currency_d": led.currencies,
                 "md_ledger_account_s": led.ledger_accounts}
    first = {r.table_name: (r.rows, r.content_hash) for r in
             pl.replicate_detail_snapshot(store, conformed, dt.date(2018, 2, 1)).collect()}
    second = {r.table_name: (r.rows, r.content_hash) for r in
              pl.replicate_detail_snapshot(store, conformed, dt.date(2018, 2, 1)).collect()}
    assert first == second and first["ds.ft_posting_f"][0] == led.postings.count()
    snapshot = Store(spark, f"{store.root}/snapshots/2018-02-01")
    detail = pl.DetailLayer(snapshot)
    log = RunLog(snapshot)
    pl.write_seed(snapshot, detail, dt.date(2017, 12, 31), log)
    pl.build_marts(snapshot, detail, dt.date(2018, 1, 1), dt.date(2018, 1, 31), log)
    pl.write_report(snapshot, detail, dt.date(2018, 2, 1), log)
    assert_same(snapshot.read(pl.REPORT_TABLE), rows_of_df(jobs.trial_balance_job(spark, small)))


def test_posting_feed_with_an_unreadable_row_fails_whole(spark, store):
    ts = dt.datetime(2018, 1, 9, 12)
    schema = ("oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, "
              "debet_amount string, load_ts timestamp")
    # Made-up deliveries: a clean one, then one with an impossible day.
    good = spark.createDataFrame([("09-01-2018", 1, 2, "10", "10", ts)] * 3, schema)
    bad = spark.createDataFrame([("09-01-2018", 1, 2, "10", "10", ts), ("30-02-2018", 1, 2, "1", "1", ts)], schema)
    log = RunLog(store)
    assert pl.load_feed(store, "ft_posting_f", good, log) == ("SUCCESS", 3)
    assert pl.load_feed(store, "ft_posting_f", bad, log) == ("FAILED", None)
    assert store.read("ds.ft_posting_f").count() == 3
    messages = [r.message for r in store.read(pl.RUN_LOG).where("status = 'FAILED'").collect()]
    assert messages and "quarantined" in messages[0]


def test_failed_publish_keeps_the_old_rows(spark, store, monkeypatch):
    t = "ds.md_exchange_rate_d"
    row = (dt.date(2018, 1, 1), None, 33, Decimal(1), "840")
    store.full_refresh(t, rates(spark, [row]))

    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(store, "_publish", fail)
    with pytest.raises(OSError):
        store.full_refresh(t, rates(spark, [row, row]))
    assert store.read(t).count() == 1
    versions = os.listdir(f"{store.root}/ds/md_exchange_rate_d.versions")
    assert len([v for v in versions if not v.startswith(".")]) == 1


def test_marts_are_published_from_one_compact_copy(spark, small, store, monkeypatch):
    led = Ledger.from_dir(spark, small)
    monkeypatch.setattr(pl, "materialize", lambda _: pytest.fail("a second copy was kept"))
    counts = pl.publish_marts(store, led, dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2017, 12, 31), RunLog(store))
    found = store.read_together([pl.TURNOVER_MART, pl.BALANCE_MART])
    assert counts == {table: rows.count() for table, rows in found.items()} and all(counts.values())
    assert_same(found[pl.BALANCE_MART], rows_of_df(build_marts(led, hi=dt.date(2018, 1, 31)).balances))
    assert all(".zstd." in f for f in found[pl.BALANCE_MART].inputFiles())


def test_upsert_rejects_two_rows_with_one_key(spark, store):
    t = "ds.md_exchange_rate_d"
    day = dt.date(2018, 1, 1)
    with pytest.raises(RefreshRejected):
        store.upsert(t, rates(spark, [(day, None, 33, Decimal(1), "840"), (day, None, 33, Decimal(2), "840")]),
                     ["data_actual_date", "currency_rk"])


def test_resume_starts_at_the_first_incomplete_day_of_the_latest_backfill(spark, store):
    assert pl.next_backfill_day(store) is None
    old, new = RunLog(store), RunLog(store)
    old.event("balance_backfill", pl.BALANCE_MART, "STARTED", None, "2018-01-01")
    old.event("balance_chunk", pl.BALANCE_MART, "SUCCESS", 1, "2018-06-30")
    new.event("balance_backfill", pl.BALANCE_MART, "STARTED", None, "2018-02-01")
    assert pl.next_backfill_day(store) == dt.date(2018, 2, 1)
    new.event("balance_chunk", pl.BALANCE_MART, "SUCCESS", 1, "2018-02-28")
    assert pl.next_backfill_day(store) == dt.date(2018, 3, 1)


def test_replaced_period_leaves_the_others(spark, small, store):
    report = jobs.trial_balance_all_months_job(spark, small)
    store.full_refresh(pl.REPORT_TABLE, report)
    january = (dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    others = rows_of_df(report.where(F.col("from_date") != F.lit(january[0])))
    assert pl.replace_period(store, report.where(F.lit(False)), *january) == 0
    assert_same(store.read(pl.REPORT_TABLE), others)
    assert pl.replace_period(store, report, *january) > 0
    assert_same(store.read(pl.REPORT_TABLE), rows_of_df(report))


def test_balances_are_stored_by_stretches_and_chosen_days_replaced(spark, small, store):
    led, log = Ledger.from_dir(spark, small), RunLog(store)
    jan, feb = dt.date(2018, 1, 1), dt.date(2018, 2, 28)
    pl.write_seed(store, led, dt.date(2017, 12, 31), log)
    pl.build_marts(store, led, jan, feb, log)
    expected = rows_of_df(build_marts(led, hi=feb).balances)
    assert_same(store.read(pl.BALANCE_MART), expected)
    stored = spark.read.option("recursiveFileLookup", True).parquet(f"{store.root}/published")
    assert stored.count() * 4 < sum(expected.values())
    # Made-up balances replace two days in the middle; the days on both sides stay.
    days = [dt.date(2018, 1, 17), dt.date(2018, 1, 18)]
    other = spark.createDataFrame([(d, 1, Decimal(5), Decimal(6)) for d in days], "on_date date, account_rk long, balance_out "
                                  "decimal(23,8), balance_out_rub decimal(23,8)")
    assert store.publish({pl.BALANCE_MART: other}, days=(days[0], days[1])) == {pl.BALANCE_MART: 2}
    kept = build_marts(led, hi=feb).balances.where(~F.col("on_date").isin(days))
    assert_same(store.read(pl.BALANCE_MART), rows_of_df(kept.union(other)))
    assert_same(store.read(pl.BALANCE_MART, days), rows_of_df(other))
    pl.write_balances(store, led, days[0], days[1], log)
    assert_same(store.read(pl.BALANCE_MART), expected)


def test_turnover_of_chosen_days_is_replaced_in_one_step(spark, store, monkeypatch):
    schema = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(19,4), debet_amount decimal(19,4)"
    day = lambda d: dt.date(2018, 1, d)
    first, last = dt.date(1, 1, 1), dt.date(9999, 12, 31)  # made-up days at both ends of the calendar

    class Detail:
        accounts = spark.createDataFrame([], "account_rk long, data_actual_date date, data_actual_end_date date, currency_rk long")
        rates = spark.createDataFrame([], "currency_rk long, data_actual_date date, reduced_cource decimal(18,8)")

        def __init__(self, amounts):
            self.postings = spark.createDataFrame([(d, 1, 2, Decimal(n), Decimal(n)) for d, n in amounts.items()], schema)

    found = lambda: {r.on_date: int(r.credit_amount) for r in store.read(pl.TURNOVER_MART).where("account_rk = 1").collect()}
    log = RunLog(store)
    pl.write_turnover(store, Detail({first: 1, day(1): 2, day(2): 3, day(3): 4, day(4): 5, last: 6}), None, None, log)
    rerun = Detail({day(1): 20, day(2): 30, day(4): 50})
    with monkeypatch.context() as broken:
        broken.setattr(store, "_publish", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            pl.write_turnover(store, rerun, None, None, log, dates=[day(1), day(3), day(4)])
    assert found() == {first: 1, day(1): 2, day(2): 3, day(3): 4, day(4): 5, last: 6}
    pl.write_turnover(store, rerun, None, None, log, dates=[day(1), day(3), day(4)])
    assert found() == {first: 1, day(1): 20, day(2): 3, day(4): 50, last: 6}
    assert store.read(pl.TURNOVER_MART, [day(2), day(3)]).count() == 2


def test_each_text_of_a_posting_is_parsed_once(spark, small):
    rows = conform_postings(read_feeds(spark, small)["ft_posting_f"]).rows
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 3  # the day and both amounts
