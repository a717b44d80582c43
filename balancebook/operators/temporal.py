"""Point-in-time joins: account versions and exchange rates valid on a fact's day.

All joins keep an equality key (account, or currency and day) so the planner
can hash-partition or broadcast; the validity interval is a residual
condition on that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_literal(day: dt.date) -> Column:
    """A day of any year; ``F.lit`` fails on those before 1000."""
    return F.lit(day.isoformat()).cast("date")


def valid_on(day, start: str = "data_actual_date", end: str = "data_actual_end_date") -> Column:
    """Version valid on ``day``, both ends inclusive."""
    d = F.lit(day) if isinstance(day, dt.date) else (F.col(day) if isinstance(day, str) else day)
    return (F.col(start) <= d) & (d <= F.col(end))


def versions_as_of(accounts: DataFrame, day) -> DataFrame:
    """The account versions valid on one day."""
    return accounts.where(valid_on(day))


def attach_account_version(facts: DataFrame, accounts: DataFrame, columns=("currency_rk",),
                           date_col: str = "on_date", key: str = "account_rk",
                           prefix: str = "") -> DataFrame:
    """Left interval join: the account version valid on each fact's day, or NULLs.

    Versions never overlap after conforming, so a fact matches at most one.
    """
    v = accounts.select(
        F.col("account_rk").alias("_v_rk"), F.col("data_actual_date").alias("_v_start"),
        F.col("data_actual_end_date").alias("_v_end"),
        *[F.col(c).alias(prefix + c) for c in columns])
    cond = (F.col(key) == F.col("_v_rk")) & (F.col(date_col) >= F.col("_v_start")) & \
        (F.col(date_col) <= F.col("_v_end"))
    return facts.join(v, cond, "left").drop("_v_rk", "_v_start", "_v_end")


def attach_rate_exact(facts: DataFrame, rates: DataFrame, currency_col: str = "currency_rk",
                      date_col: str = "on_date", out: str = "rate") -> DataFrame:
    """Left join to the rate that starts on the fact's day for its currency; its end date is not read."""
    r = rates.select(F.col("currency_rk").alias("_r_cur"), F.col("data_actual_date").alias("_r_day"),
                     F.col("reduced_cource").alias(out))
    cond = (F.col(currency_col) == F.col("_r_cur")) & (F.col(date_col) == F.col("_r_day"))
    return facts.join(r, cond, "left").drop("_r_cur", "_r_day")


def interval_rate_calendar(needed: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate per (currency_rk, on_date) for the needed pairs, by validity interval.

    A rate qualifies when it starts on or before the day and ends on or after
    it (a NULL end is open); of several, the latest start wins.  ``needed`` is
    a distinct set of (currency_rk, on_date) pairs, at most currencies x days,
    so this join stays small however many facts there are.
    """
    r = rates.select(F.col("currency_rk").alias("_r_cur"), F.col("data_actual_date").alias("_r_start"),
                     F.col("data_actual_end_date").alias("_r_end"), F.col("reduced_cource").alias("_r_rate"))
    cond = (F.col("currency_rk") == F.col("_r_cur")) & (F.col("_r_start") <= F.col("on_date")) & \
        (F.col("on_date") <= F.coalesce(F.col("_r_end"), F.col("on_date")))
    latest = Window.partitionBy("currency_rk", "on_date").orderBy(F.col("_r_start").desc())
    return (needed.join(r, cond, "inner")
            .withColumn("_n", F.row_number().over(latest))
            .where(F.col("_n") == 1)
            .select("currency_rk", "on_date", F.col("_r_rate").alias("rate")))


def attach_rate_interval(facts: DataFrame, rates: DataFrame, currency_col: str = "currency_rk",
                         date_col: str = "on_date", out: str = "rate") -> DataFrame:
    """Left join to the rate whose validity interval covers the fact's day."""
    needed = (facts.where(F.col(currency_col).isNotNull())
              .select(F.col(currency_col).alias("currency_rk"), F.col(date_col).alias("on_date")).distinct())
    cal = interval_rate_calendar(needed, rates).select(
        F.col("currency_rk").alias("_c_cur"), F.col("on_date").alias("_c_day"), F.col("rate").alias(out))
    cond = (F.col(currency_col) == F.col("_c_cur")) & (F.col(date_col) == F.col("_c_day"))
    return facts.join(cal, cond, "left").drop("_c_cur", "_c_day")


def attach_rate(facts: DataFrame, rates: DataFrame, rate_match: str = "exact", **kw) -> DataFrame:
    if rate_match == "exact":
        return attach_rate_exact(facts, rates, **kw)
    if rate_match == "interval":
        return attach_rate_interval(facts, rates, **kw)
    raise ValueError(f"rate_match must be 'exact' or 'interval', not {rate_match!r}")


def calendar(lo, hi) -> Column:
    """Every day of the inclusive range as an array column (for ``explode``)."""
    return F.sequence(F.lit(lo), F.lit(hi))
