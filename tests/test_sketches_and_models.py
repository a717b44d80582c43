"""Approximate queries within their error bounds, the audit sample's rules, and the models' behaviour."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from balancebook.operators import sketches as sk
from balancebook.operators.inputs import Ledger
from balancebook.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def exact_counterparties(postings):
    rows = postings.select("oper_date", "credit_account_rk", "debet_account_rk").collect()
    seen = {}
    for r in rows:
        if r.credit_account_rk == r.debet_account_rk:
            continue
        m = r.oper_date.replace(day=1)
        seen.setdefault((m, r.debet_account_rk), set()).add(r.credit_account_rk)
        seen.setdefault((m, r.credit_account_rk), set()).add(r.debet_account_rk)
    return {k: len(v) for k, v in seen.items()}


def test_distinct_counterparties_within_bounds(spark, base):
    led = Ledger.from_dir(spark, base)
    exact = exact_counterparties(led.postings)
    got = {(r.month_start, r.account_rk): r.counterparties
           for r in sk.approx_distinct_counterparties(led.postings).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 5)


def test_daily_active_accounts_within_two_percent(spark, base):
    led = Ledger.from_dir(spark, base)
    days = {}
    for r in led.postings.select("oper_date", "credit_account_rk", "debet_account_rk").collect():
        days.setdefault(r.oper_date, set()).update([r.credit_account_rk, r.debet_account_rk])
    got = {r.on_date: r.active_accounts for r in sk.approx_daily_active_accounts(led.postings).collect()}
    assert set(got) == set(days)
    for d, accounts in days.items():
        assert abs(got[d] - len(accounts)) <= 0.02 * len(accounts)


def test_amount_quantiles_rank_error(spark, base):
    legs = jobs.posting_legs_in_roubles_job(spark, base)
    values = {}
    for r in legs.where((F.col("side") == "D") & F.col("amount").isNotNull()).select("on_date", "amount_rub").collect():
        values.setdefault(r.on_date.replace(day=1), []).append(float(r.amount_rub))
    for r in sk.approx_amount_quantiles(legs).collect():
        v = values[r.month_start]
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in v if x < est)
            at_or_below = sum(1 for x in v if x <= est)
            assert below <= (q + 0.01) * len(v) and at_or_below >= (q - 0.01) * len(v)


def test_top_accounts_guarantees(spark, base):
    led = Ledger.from_dir(spark, base)
    rows = led.postings.select("credit_account_rk", "debet_account_rk").collect()
    n = len(rows)
    counts = Counter()
    for r in rows:
        for a in {r.credit_account_rk, r.debet_account_rk}:
            counts[a] += 1
    got = {r.account_rk: r.postings for r in sk.approx_top_accounts_by_postings(led.postings).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got and abs(got[a] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert a not in got
    assert 1000017 in got


def test_audit_sample_is_reproducible_and_keeps_every_stratum(spark, base):
    led = Ledger.from_dir(spark, base)
    a = sk.audit_sample_postings(led.postings, led.accounts, led.rates, seed=7)
    b = sk.audit_sample_postings(led.postings, led.accounts, led.rates, seed=7)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.collect())
    total = led.postings.count()
    strata = {r.stratum for r in jobs.posting_legs_in_roubles_job(spark, base)
              .where(F.col("side") == "D").select(F.substring("account_number", 1, 5).alias("stratum")).distinct()
              .collect()}
    assert strata <= {k[0] for k in rows_a}
    expected = 0.01 * total
    sd = math.sqrt(total * 0.01 * 0.99)
    assert abs(sum(rows_a.values()) - expected) <= 4 * sd + len(strata)
    other = sk.audit_sample_postings(led.postings, led.accounts, led.rates, seed=8)
    assert Counter(tuple(r) for r in other.collect()) != rows_a


def test_copies_are_numbered_once_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(sk, "COPY_CHUNK", 3)
    # Made-up rows: one value repeated ten times, another once.
    df = spark.createDataFrame([(1,)] * 10 + [(2,)], "v int")
    got = sorted((r.v, r.n) for r in sk.expand_copies(sk.count_copies(df, ["v"]), ["v"], "n").collect())
    assert got == [(1, i) for i in range(1, 11)] + [(2, 1)]
