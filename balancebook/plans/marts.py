"""Building the turnover and balance marts for a range in one plan each."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from balancebook.functions.ledger import DEFAULT_RANGE, DEFAULT_SEED_DATE, as_date
from balancebook.operators.balances import balance_periods, balances_on, by_day, opening_balances
from balancebook.operators.inputs import Ledger
from balancebook.operators.turnover import account_turnover
from balancebook.session import work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, as Parquet, and read it back.

    Used where a mart feeds several consumers, so its inputs (the posting
    scan above all) are read once, and a lost executor recomputes nothing
    upstream.  Parquet takes a fraction of the space of checkpointed rows.
    """
    path = f"{work_dir(df.sparkSession, 'kept')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Marts:
    turnover: DataFrame
    balances: DataFrame
    seed: DataFrame
    lo: dt.date
    hi: dt.date
    periods: DataFrame | None = None  # the balances as stretches of days, unless only some days were asked for


def build_marts(ledger: Ledger, lo=DEFAULT_RANGE[0], hi=DEFAULT_RANGE[1], seed_date=DEFAULT_SEED_DATE,
                rate_match: str = "exact", reuse: bool = True, reuse_balances: bool | None = None, days=None) -> Marts:
    """Turnover for [lo, hi] and balances (seed rows included) for the same range.

    The seed date must be the day before ``lo``.  With ``reuse`` the turnover
    mart is materialized (it feeds the balances and usually the caller too);
    ``reuse_balances`` (default: same as ``reuse``) also materializes the
    balance mart, for callers that read many of its days more than once.  With ``days`` the
    balances are computed on these days alone.
    """
    reuse_balances = reuse if reuse_balances is None else reuse_balances
    lo, hi, seed_date = as_date(lo), as_date(hi), as_date(seed_date)
    if seed_date != lo - dt.timedelta(days=1):
        raise ValueError("the seed date must be the day before the range")
    turnover = account_turnover(ledger.postings, ledger.accounts, ledger.rates, rate_match, lo=lo, hi=hi)
    if reuse:
        turnover = materialize(turnover)
    seed = opening_balances(ledger.balances, ledger.accounts, ledger.rates, seed_date)
    kept = materialize if reuse_balances else lambda df: df
    if days:
        return Marts(turnover, kept(balances_on(days, turnover, ledger.accounts, seed, lo)), seed, lo, hi)
    periods = kept(balance_periods(turnover, ledger.accounts, seed, lo, hi))
    return Marts(turnover, by_day(periods), seed, lo, hi, periods)
