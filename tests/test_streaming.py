"""Streaming jobs on small made-up deliveries: exactly-once ingest across a restart, and
the account-version merge quarantining overlapping accounts."""

import datetime as dt
import tempfile
import time
from collections import Counter

import pytest

from balancebook.operators.conform import conform_accounts
from balancebook.schemas import FEEDS
from balancebook.streaming import accounts
from balancebook.streaming.accounts import AccountVersionMerge, account_stream

POSTING_DDL = ("oper_date string, credit_account_rk long, debet_account_rk long, credit_amount string, "
               "debet_amount string, load_ts timestamp")
ACCOUNT_DDL = ("data_actual_date string, data_actual_end_date string, account_rk long, account_number string, "
               "char_type string, currency_rk long, currency_code string")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_account_merge_quarantines_overlaps_across_batches(spark):
    root = tempfile.mkdtemp(prefix="bb-accounts-")
    # Made-up deliveries: account 1 gets two overlapping versions in different batches,
    # account 2 a clean one, account 3 an impossible date.
    batches = [
        [("2018-01-01", "2018-01-31", 1, "30110810000000000001", "А", 31, "810"),
         ("2018-01-01", "2050-12-31", 2, "30111810000000000002", "П", 31, "810")],
        [("2018-01-15", "2018-02-28", 1, "30110810000000000001", "А", 31, "810"),
         ("2018-02-30", "2050-12-31", 3, "30110810000000000003", "А", 31, "810")],
        [("2018-03-01", "2050-12-31", 1, "30110810000000000001", "А", 31, "810")],
    ]
    job = AccountVersionMerge(spark, f"{root}/store")
    for b in batches:
        spark.createDataFrame(b, ACCOUNT_DDL).coalesce(1).write.parquet(f"{root}/in", mode="append")
        job.start(account_stream(spark, f"{root}/in", 1), f"{root}/ckpt").awaitTermination()
        assert job.dimension().groupBy("account_rk").count().where("count > 1").count() == 0
    everything = spark.createDataFrame([r for b in batches for r in b], ACCOUNT_DDL)
    assert rows(job.dimension()) == rows(conform_accounts(everything).rows)
    assert sorted(r.account_rk for r in job.quarantined().collect()) == ["1", "1", "1", "3"]


class Crash(Exception):
    """Made-up crash between two writes."""


def crash_after(monkeypatch, owner, name, calls):
    """Let ``owner.name`` work ``calls`` times, then raise instead."""
    real, left = getattr(owner, name), [calls]

    def call(*args, **kwargs):
        if not left[0]:
            raise Crash
        left[0] -= 1
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, call)


def posted(spark, rows):
    return spark.createDataFrame([(f"{d:02d}-01-2018", 1, 2, str(a), str(a), ts) for d, a, ts in rows], POSTING_DDL)
