"""Scalar rules of the ledger: account types, currency classes, signs and money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account types are Cyrillic letters: А (U+0410) active, П (U+041F) passive.
ACTIVE = "\u0410"
PASSIVE = "\u041f"

# The two numeric codes of the rouble.
LOCAL_CURRENCY_CODES = ("810", "643")

# Every stored mart amount is NUMERIC(23,8).
MONEY = "decimal(23,8)"

# The day the balance snapshot is taken and the span the postings cover.
DEFAULT_SEED_DATE = dt.date(2017, 12, 31)
DEFAULT_RANGE = (dt.date(2018, 1, 1), dt.date(2018, 6, 30))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Round half away from zero to the mart's NUMERIC(23,8); overflow raises."""
    return _col(c).cast(MONEY)


def convert_to_local(amount, rate) -> Column:
    """Amount in roubles: amount times rate, a missing rate counting as 1."""
    return to_money(_col(amount) * F.coalesce(_col(rate), F.lit(1)))


def signed_movement(char_type, debit, credit) -> Column:
    """Balance change of one day: active debit - credit, passive credit - debit, other types 0."""
    d = F.coalesce(_col(debit), F.lit(0))
    c = F.coalesce(_col(credit), F.lit(0))
    t = _col(char_type)
    return (F.when(t == F.lit(ACTIVE), d - c)
            .when(t == F.lit(PASSIVE), c - d)
            .otherwise(F.lit(0)))


def ledger_prefix(account_number) -> Column:
    """The five-digit ledger account an account number belongs to."""
    return F.substring(_col(account_number), 1, 5)


def is_local_currency(currency_code) -> Column:
    """True for rouble accounts (codes 810 and 643)."""
    return _col(currency_code).isin(*LOCAL_CURRENCY_CODES)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def reporting_period(report_date) -> tuple[dt.date, dt.date, dt.date]:
    """Form 101 period of a report date: (first day of the previous month, the
    day before the report date, the day before the period).  The report date is
    not required to be the first of a month."""
    r = as_date(report_date)
    first_of_month = r.replace(day=1)
    prev_month_last = first_of_month - dt.timedelta(days=1)
    from_date = prev_month_last.replace(day=1)
    to_date = r - dt.timedelta(days=1)
    return from_date, to_date, from_date - dt.timedelta(days=1)


def month_starts(lo, hi) -> list[dt.date]:
    """First days of every calendar month overlapping [lo, hi]."""
    lo, hi = as_date(lo), as_date(hi)
    out, cur = [], lo.replace(day=1)
    while cur <= hi:
        out.append(cur)
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_end(month_start) -> dt.date:
    m = as_date(month_start)
    return (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
