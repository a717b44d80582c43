"""The conformed detail layer of one delivery, built lazily from the feed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.operators.conform import (
    Conformed,
    conform_accounts,
    conform_balances,
    conform_currencies,
    conform_ledger,
    conform_postings,
    conform_rates,
)
from balancebook.session import apply_session_defaults, checkpoint_root
from balancebook.sources.tables import read_feeds

# Upper bounds on dimension sizes below which a table is broadcast to every
# executor.  Each is checked by counting at most bound + 1 rows; above it the
# join falls back to a shuffle join chosen by the planner.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when df provably holds at most ``max_rows`` rows, else df unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Ledger:
    """Conformed feeds of one delivery.  Nothing is read until a table is used."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], reuse_accounts: bool = False):
        apply_session_defaults(spark)
        self.spark = spark
        self.raw = raw
        self.reuse_accounts = reuse_accounts

    @classmethod
    def from_dir(cls, spark: SparkSession, base: str, reuse_accounts: bool = False) -> "Ledger":
        """The delivery in ``base``.  With ``reuse_accounts`` the conformed account versions are
        checkpointed on first use, for jobs that join them several times (marts and reports)."""
        return cls(spark, read_feeds(spark, base), reuse_accounts)

    def with_postings(self, postings_raw: DataFrame) -> "Ledger":
        """The same delivery with another posting feed (for reruns and restatements)."""
        raw = dict(self.raw)
        raw["ft_posting_f"] = postings_raw
        return Ledger(self.spark, raw, self.reuse_accounts)

    @cached_property
    def postings_c(self) -> Conformed:
        return conform_postings(self.raw["ft_posting_f"])

    @cached_property
    def accounts_c(self) -> Conformed:
        return conform_accounts(self.raw["md_account_d"])

    @cached_property
    def balances_c(self) -> Conformed:
        return conform_balances(self.raw["ft_balance_f"])

    @cached_property
    def rates_c(self) -> Conformed:
        return conform_rates(self.raw["md_exchange_rate_d"])

    @cached_property
    def currencies_c(self) -> Conformed:
        return conform_currencies(self.raw["md_currency_d"])

    @cached_property
    def ledger_c(self) -> Conformed:
        return conform_ledger(self.raw["md_ledger_account_s"])

    @property
    def postings(self) -> DataFrame:
        return self.postings_c.rows

    @cached_property
    def accounts(self) -> DataFrame:
        rows = self.accounts_c.rows
        if not self.reuse_accounts:
            return rows
        checkpoint_root(self.spark)
        return rows.checkpoint(eager=True)

    @property
    def balances(self) -> DataFrame:
        return self.balances_c.rows

    @cached_property
    def rates(self) -> DataFrame:
        """Conformed rates, broadcast when their (fixed, small) size is confirmed."""
        return bounded_broadcast(self.rates_c.rows)

    @property
    def currencies(self) -> DataFrame:
        return self.currencies_c.rows

    @cached_property
    def ledger_accounts(self) -> DataFrame:
        return self.ledger_c.rows
