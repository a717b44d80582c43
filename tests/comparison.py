"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

FEEDS = ["ft_posting_f", "md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_currency_d",
         "md_ledger_account_s"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.00000001")), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck(base: str, sql: str, tables=FEEDS) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, expected: Counter):
    got = rows_of_df(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
