"""Ledger cards, ageing, known balances and breaks with the source, against SQL and plain recomputation."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from balancebook.functions.ledger import DEFAULT_RANGE
from balancebook.operators.balances import account_balances, opening_balances
from balancebook.operators.inputs import Ledger
from balancebook.operators.turnover import account_turnover
from balancebook.plans import jobs

from comparison import  rows_of_df


def test_balances_as_known_equal_the_marts_of_their_dates(spark, small):
    known = jobs.balances_as_known_job(spark, small).cache()
    assert known.count() > known.where("known_to IS NULL").count()
    led = Ledger.from_dir(spark, small)
    seed = opening_balances(led.balances, led.accounts, led.rates)
    for k in (dt.date(2018, 1, 20), dt.date(2018, 4, 9), dt.date(2018, 12, 31)):
        postings = led.postings.where(F.col("load_ts") < F.lit(k + dt.timedelta(days=1)).cast("timestamp"))
        mart = account_balances(account_turnover(postings, led.accounts, led.rates), led.accounts, seed, *DEFAULT_RANGE, emit_seed=False)
        then = known.where((F.col("known_from") <= F.lit(k)) & (F.col("known_to").isNull() | (F.col("known_to") >= F.lit(k))))
        assert rows_of_df(then.select("on_date", "account_rk", "balance_out", "balance_out_rub")) == rows_of_df(mart.where(F.col("on_date") <= F.lit(k)))
    known.unpersist()


def test_source_breaks_add_up_to_the_latest_difference(spark, small):
    latest, changes = {}, defaultdict(int)
    for r in sorted(jobs.source_balance_breaks_job(spark, small).collect(), key=lambda r: (r.account_rk, r.on_date)):
        changes[r.account_rk] += r.change
        latest[r.account_rk] = r.difference
        assert r.difference == r.delivered - r.computed and r.change
    assert latest and changes == latest
