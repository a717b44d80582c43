"""A small hand-checked ledger with exact expected turnover, balances and report.

All rows here are made up for the test.  They exercise both legs on one day,
the passive sign, a second rouble code, a foreign account with a rate that
starts only on some days, a gap in validity, an account closed within the
period, an unknown (Latin) account type, an account with no ledger row, a
posting-only account and a seed-only account.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancebook.operators.balances import account_balances, opening_balances
from balancebook.operators.conform import conform_accounts, conform_balances, conform_ledger, conform_postings, \
    conform_rates
from balancebook.operators.report import trial_balance
from balancebook.operators.turnover import account_turnover

A, P = "А", "П"
RUB_643, RUB_810, USD = 34, 34, 35


def number(prefix: str) -> str:
    return prefix + "0" * 15


@pytest.fixture(scope="module")
def golden(spark):
    accounts = spark.createDataFrame([
        ("2017-12-01", "2050-12-31", 1, number("30110"), A, RUB_643, "643"),
        ("2018-01-01", "2050-12-31", 2, number("30111"), P, RUB_810, "810"),
        ("2017-12-01", "2050-12-31", 3, number("30110"), A, USD, "840"),
        ("2018-01-01", "2018-01-09", 4, number("30111"), P, RUB_643, "643"),
        ("2018-01-12", "2050-12-31", 4, number("30111"), P, RUB_643, "643"),
        ("2018-01-01", "2018-01-20", 5, number("30110"), A, RUB_643, "643"),
        ("2018-01-01", "2050-12-31", 6, number("30111"), "A", RUB_643, "643"),
        ("2018-01-01", "2050-12-31", 7, number("99999"), A, RUB_643, "643"),
    ], "data_actual_date string, data_actual_end_date string, account_rk long, account_number string, "
       "char_type string, currency_rk long, currency_code string")
    balances = spark.createDataFrame([
        ("31.12.2017", 1, RUB_643, "1000"), ("31.12.2017", 2, RUB_810, "500"), ("31.12.2017", 3, USD, "10"),
        ("31.12.2017", 4, RUB_643, "200"), ("31.12.2017", 5, RUB_643, "70"), ("31.12.2017", 6, RUB_643, "30"),
        ("31.12.2017", 7, RUB_643, "5"), ("31.12.2017", 9, RUB_643, "1"),
    ], "on_date string, account_rk long, currency_rk long, balance_out string")
    rates = spark.createDataFrame([
        ("2017-12-31", "2018-01-08", USD, "50", "840", 1), ("2018-01-09", "2018-01-31", USD, "60", "840", 2),
    ], "data_actual_date string, data_actual_end_date string, currency_rk long, reduced_cource string, "
       "code_iso_num string, line_no long")
    ts = dt.datetime(2018, 1, 20, 12, 0)
    postings = spark.createDataFrame([
        ("09-01-2018", 2, 1, "100", "100", ts), ("09-01-2018", 2, 1, "100", "100", ts),
        ("09-01-2018", 1, 3, "120", "2", ts), ("10-01-2018", 4, 3, "60", "1", ts),
        ("15-01-2018", 4, 5, "40", "40", ts), ("15-01-2018", 6, 8, "7", "", ts),
    ], "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, "
       "debet_amount string, load_ts timestamp")
    ledger = spark.createDataFrame([
        (A, "chapter", 3, "section", None, 301, "group", 30110, "name", A, "2017-01-01", None),
        (A, "chapter", 3, "section", None, 301, "group", 30111, "name", P, "2017-01-01", "2050-12-31"),
    ], "chapter string, chapter_name string, section_number int, section_name string, subsection_name string, "
       "ledger1_account int, ledger1_account_name string, ledger_account int, ledger_account_name string, "
       "characteristic string, start_date string, end_date string")
    acc = conform_accounts(accounts).rows
    rts = conform_rates(rates).rows
    pst = conform_postings(postings).rows
    bal = conform_balances(balances).rows
    led = conform_ledger(ledger).rows
    turnover = account_turnover(pst, acc, rts)
    seed = opening_balances(bal, acc, rts, dt.date(2017, 12, 31))
    marts = account_balances(turnover, acc, seed, dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    return dict(accounts=acc, rates=rts, postings=pst, ledger=led, turnover=turnover, balances=marts)


def d(day):
    return dt.date(2018, 1, day)


def test_turnover(golden, spark):
    got = {(r.on_date.day, r.account_rk): (r.credit_amount, r.credit_amount_rub, r.debet_amount, r.debet_amount_rub)
           for r in golden["turnover"].collect()}
    expected = {
        (9, 1): (120, 120, 200, 200), (9, 2): (200, 200, 0, 0), (9, 3): (0, 0, 2, 120), (10, 3): (0, 0, 1, 1),
        (10, 4): (60, 60, 0, 0), (15, 4): (40, 40, 0, 0), (15, 5): (0, 0, 40, 40), (15, 6): (7, 7, 0, 0),
        (15, 8): (0, 0, 0, 0),
    }
    assert got == {k: tuple(Decimal(x) for x in v) for k, v in expected.items()}


def test_interval_rates(golden):
    t = account_turnover(golden["postings"], golden["accounts"], golden["rates"], rate_match="interval")
    row = t.where((F.col("on_date") == d(10)) & (F.col("account_rk") == 3)).first()
    assert row.debet_amount_rub == Decimal(60)


def test_balances(golden):
    rows = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in golden["balances"].collect()}
    assert len(rows) == 212
    dec31 = dt.date(2017, 12, 31)
    expected = {
        1: {dec31: 1000, d(9): 1080, d(10): 1080, d(12): 1080, d(15): 1080, d(31): 1080},
        2: {dec31: 500, d(9): 700, d(10): 700, d(12): 700, d(15): 700, d(31): 700},
        3: {dec31: (10, 500), d(9): (12, 620), d(10): (13, 621), d(12): (13, 621), d(15): (13, 621),
            d(31): (13, 621)},
        4: {dec31: 200, d(9): 200, d(10): None, d(12): 0, d(15): 40, d(31): 40},
        5: {dec31: 70, d(9): 70, d(10): 70, d(12): 70, d(15): 110, d(31): None},
        6: {dec31: 30, d(9): 30, d(10): 30, d(12): 30, d(15): 30, d(31): 30},
        7: {dec31: 5, d(9): 5, d(10): 5, d(12): 5, d(15): 5, d(31): 5},
        9: {dec31: 1, d(9): None},
    }
    for account, days in expected.items():
        for day, value in days.items():
            if value is None:
                assert (day, account) not in rows
                continue
            own, rub = value if isinstance(value, tuple) else (value, value)
            assert rows[(day, account)] == (Decimal(own), Decimal(rub)), (account, day)


@pytest.mark.parametrize("weighted", [False, True])
def test_report(golden, weighted):
    report = trial_balance(golden["balances"], golden["turnover"], golden["accounts"], golden["ledger"],
                           dt.date(2018, 2, 1), weight_by_turnover_days=weighted)
    got = {(r.ledger_account, r.characteristic): r for r in report.collect()}
    assert set(got) == {("30110", A), ("30111", P), ("30111", "A")}
    expected = {
        ("30110", A): ((1000, 500), (200, 121), (120, 0), (1080, 621), (2000, 2322)),
        ("30111", P): ((700, 0), (0, 0), (300, 0), (740, 0), (900, 780)),
        ("30111", "A"): ((30, 0), (0, 0), (7, 0), (30, 0), (30, 30)),
    }
    for key, (opening, debit, credit, closing, weighted_totals) in expected.items():
        r = got[key]
        assert (r.turn_deb_rub, r.turn_deb_val) == tuple(map(Decimal, debit))
        assert (r.turn_cre_rub, r.turn_cre_val) == tuple(map(Decimal, credit))
        if weighted:
            assert (r.balance_in_total, r.balance_out_total) == tuple(map(Decimal, weighted_totals))
        else:
            assert (r.balance_in_rub, r.balance_in_val) == tuple(map(Decimal, opening))
            assert (r.balance_out_rub, r.balance_out_val) == tuple(map(Decimal, closing))
        for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
            assert getattr(r, f"{m}_rub") + getattr(r, f"{m}_val") == getattr(r, f"{m}_total")


def day_by_day(accounts, turnover, seed, lo, hi):
    """Independent model: the balance recurrence run one day at a time in plain Python."""
    out = dict(seed)
    day = lo
    while day <= hi:
        for rk, start, end, kind in accounts:
            if not start <= day <= end:
                continue
            prev = out.get((day - dt.timedelta(days=1), rk), Decimal(0)) or Decimal(0)
            deb, cre = turnover.get((day, rk), (Decimal(0), Decimal(0)))
            move = deb - cre if kind == A else cre - deb if kind == P else Decimal(0)
            out[(day, rk)] = prev + move
        day += dt.timedelta(days=1)
    return out


def test_window_balances_match_a_day_by_day_loop(spark):
    rng = random.Random(5)
    lo, hi = dt.date(2018, 1, 1), dt.date(2018, 2, 28)
    accounts, turnover, seed = [], {}, {}
    for rk in range(1, 40):
        start = lo + dt.timedelta(days=rng.randint(-5, 30))
        end = start + dt.timedelta(days=rng.randint(0, 60))
        kind = rng.choice([A, P, "A"])
        accounts.append((rk, start, end, kind))
        if rng.random() < 0.3:  # a second version after a gap
            s2 = end + dt.timedelta(days=rng.randint(1, 5))
            accounts.append((rk, s2, s2 + dt.timedelta(days=rng.randint(0, 20)), kind))
        if rng.random() < 0.7:
            seed[(lo - dt.timedelta(days=1), rk)] = Decimal(rng.randint(-500, 500))
        for _ in range(rng.randint(0, 25)):
            day = lo + dt.timedelta(days=rng.randint(-3, 62))
            turnover[(day, rk)] = (Decimal(rng.randint(0, 900)) / 100, Decimal(rng.randint(0, 900)) / 100)
    acc_df = spark.createDataFrame(
        [(s, e, rk, "30110" + "0" * 15, k, 1, "643") for rk, s, e, k in accounts],
        "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, "
        "char_type string, currency_rk long, currency_code string")
    t_df = spark.createDataFrame(
        [(day, rk, c, c, dd, dd) for (day, rk), (dd, c) in turnover.items()],
        "on_date date, account_rk long, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
        "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    s_df = spark.createDataFrame([(day, rk, v, v) for (day, rk), v in seed.items()],
                                 "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    got = {(r.on_date, r.account_rk): r.balance_out for r in account_balances(t_df, acc_df, s_df, lo, hi).collect()}
    assert got == day_by_day(accounts, turnover, seed, lo, hi)


def test_conform_balances_rules(spark):
    # Made-up snapshot rows: a key sent twice with different values, an exact repeat, an
    # unreadable balance sharing a key with a good row, and a day that does not exist.
    raw = spark.createDataFrame([
        ("31.12.2017", 1, 34, "10"), ("31.12.2017", 1, 34, "11"),
        ("31.12.2017", 2, 34, "5"), ("31.12.2017", 2, 34, "5"),
        ("31.12.2017", 3, None, " 7.123456 "), ("31.12.2017", 3, 34, "x"),
        ("31.02.2017", 4, 34, "1"), ("1.1.2018", 5, 34, "NaN"),
    ], "on_date string, account_rk long, currency_rk long, balance_out string")
    c = conform_balances(raw)
    got = {(r.on_date.isoformat(), r.account_rk): (r.currency_rk, r.balance_out) for r in c.rows.collect()}
    assert got == {("2017-12-31", 2): (34, Decimal("5.0000")), ("2017-12-31", 3): (None, Decimal("7.1235")),
                   ("2018-01-01", 5): (34, None)}
    reasons = sorted(r.reason for r in c.quarantine.collect())
    assert reasons == ["bad_date:on_date", "bad_number:balance_out", "duplicate_key", "duplicate_key"]


def test_conform_dirty_feeds(spark):
    from balancebook.operators.conform import conform_currencies
    # Made-up dirty rows for each feed rule.
    postings = spark.createDataFrame([
        ("9-1-2018", 1, 2, " 1.23456 ", "nan", dt.datetime(2018, 1, 9)),
        ("31-02-2018", 1, 2, "1", "1", dt.datetime(2018, 1, 9)),
        ("09-01-2018", 1, 2, "1e3", "1", dt.datetime(2018, 1, 9)),
        ("09-01-2018", 1, 2, "-5", "N/A", dt.datetime(2018, 1, 9)),
    ], "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, "
       "debet_amount string, load_ts timestamp")
    c = conform_postings(postings)
    assert sorted((r.oper_date, r.credit_amount, r.debet_amount) for r in c.rows.collect()) == [
        (d(9), Decimal("-5.0000"), None), (d(9), Decimal("1.2346"), None)]
    assert sorted(r.reason for r in c.quarantine.collect()) == ["bad_date:oper_date", "bad_number:credit_amount"]
    currencies = spark.createDataFrame([
        (1, "2016-01-01", None, "643.0", "\u0098USD"), (2, "2016-01-01", "bad", "036", "EURO"),
        (3, "2016-01-01", "2050-12-31", "", ""), (4, "2016-13-01", None, "840", "USD"),
    ], "currency_rk long, data_actual_date string, data_actual_end_date string, currency_code string, "
       "code_iso_char string")
    got = {r.currency_rk: (r.currency_code, r.code_iso_char, r.data_actual_end_date)
           for r in conform_currencies(currencies).rows.collect()}
    assert got == {1: ("643", "USD", None), 2: ("036", "EUR", None), 3: (None, None, dt.date(2050, 12, 31))}
    rates = spark.createDataFrame([
        ("2018-01-09", None, 35, "60", "840", 7), ("2018-01-09", None, 35, "99", "840", 9),
    ], "data_actual_date string, data_actual_end_date string, currency_rk long, reduced_cource string, "
       "code_iso_num string, line_no long")
    rc = conform_rates(rates)
    assert [r.reduced_cource for r in rc.rows.collect()] == [Decimal("60.00000000")]
    assert rc.dropped.count() == 1
    accounts = spark.createDataFrame([
        ("2018-01-01", "2018-01-31", 1, "1" * 21, A, 34, "643"),
        ("2018-01-01", "2018-01-31", 2, "2" * 20, A, 34, "643"),
        ("2018-01-31", "2018-02-28", 2, "2" * 20, A, 34, "643"),
        ("2018-01-01", "2018-01-31", 3, "3" * 20, A, 34, "643"),
        ("2018-02-01", "2018-02-28", 3, "3" * 20, P, 34, "643"),
    ], "data_actual_date string, data_actual_end_date string, account_rk long, account_number string, "
       "char_type string, currency_rk long, currency_code string")
    ca = conform_accounts(accounts)
    assert sorted(r.account_rk for r in ca.rows.collect()) == [3, 3]
    assert sorted(r.reason for r in ca.quarantine.collect()) == ["overlap", "overlap", "too_long:account_number"]
