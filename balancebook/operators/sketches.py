"""Approximate answers for very large posting volumes, and the reproducible audit sample.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task
builds a small sketch per group and only sketches are shuffled, so a busy
account or day costs no more than a quiet one.  Quantiles use
``percentile_approx`` (a mergeable rank summary).  Heavy hitters are exact
per-account counts: partial aggregation already bounds the shuffle by the
number of accounts per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.ledger import ledger_prefix
from balancebook.operators.analytics import account_day_attributes, month_of
from balancebook.operators.inputs import bounded_broadcast

# HLL sketch sizes (log2 of buckets).  Relative standard error is about
# 1.04 / sqrt(2^lgK): 0.8% at 14 and 0.2% at 18.  Small groups stay in the
# sketch's exact coupon-list mode.
COUNTERPARTY_LG_K = 14
DAILY_LG_K = 18

POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", "load_ts"]


def approx_distinct_counterparties(postings: DataFrame, lg_k: int = COUNTERPARTY_LG_K) -> DataFrame:
    """Estimated distinct counterparties per account and month (a posting to itself gives none)."""
    pairs = postings.where(F.col("credit_account_rk") != F.col("debet_account_rk")).select(
        month_of("oper_date").alias("month_start"),
        F.inline(F.array(
            F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")),
            F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")))))
    return pairs.groupBy("month_start", "account_rk").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("other", lg_k)).cast("double").alias("counterparties"))


def approx_daily_active_accounts(postings: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Estimated distinct accounts touched per operation day."""
    touched = postings.select(F.col("oper_date").alias("on_date"),
                              F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))
    return touched.groupBy("on_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_rk", lg_k)).cast("double").alias("active_accounts"))


def approx_amount_quantiles(legs_rub: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact number of debit legs with an amount and approximate p50, p90, p99 of amount_rub.

    Rank error is at most 1/accuracy of the month's legs.
    """
    debit = legs_rub.where((F.col("side") == "D") & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount_rub").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return debit.groupBy(month_of("on_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "month_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def posting_touches(postings: DataFrame) -> DataFrame:
    """One row per (posting, account touched): a posting between an account and itself touches it once."""
    return postings.select(F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk")))
                           .alias("account_rk"))


def approx_top_accounts_by_postings(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts touching at least ``share`` of all postings, with their posting counts.

    The counts are exact (partial aggregation keeps the shuffle to one row per
    account and task); only the total N reaches the driver, as one number.
    """
    total = postings.count()
    counts = posting_touches(postings).groupBy("account_rk").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "account_rk", F.col("_n").cast("double").alias("postings"))


# Copies of one row are numbered in chunks of this size, so a row delivered very many times
# is spread over many tasks instead of being expanded in one.
COPY_CHUNK = 10_000


def count_copies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows of ``df`` with ``_n``, their number of identical copies (map-side pre-aggregated)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def expand_copies(counted: DataFrame, cols: list[str], out: str) -> DataFrame:
    """One row per copy, numbered 1.._n in ``out``.

    Each group is cut into chunks of :data:`COPY_CHUNK` numbers, the chunks are
    spread by hash across partitions, and only then expanded, so no task
    expands a hot group whole.
    """
    chunks = counted.select(*cols, "_n", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("int"))).alias("_chunk"))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    first = F.col("_chunk") * COPY_CHUNK + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * COPY_CHUNK)
    return spread.select(*cols, F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias(out))


def audit_sample_postings(postings: DataFrame, accounts: DataFrame, rates: DataFrame, seed: int = 7,
                          fraction: float = 0.01) -> DataFrame:
    """Reproducible stratified audit sample of postings by the debited account's ledger prefix.

    A row is kept when a hash of (seed, its content, its occurrence number among
    identical rows) falls below ``fraction``; each stratum's first row (by
    load_ts, then the other columns) is always kept.
    """
    distinct_rows = count_copies(postings, POSTING_COLUMNS)
    keys = distinct_rows.select(F.col("oper_date").alias("on_date"),
                                F.col("debet_account_rk").alias("account_rk")).distinct()
    attrs = account_day_attributes(keys, accounts, rates).select(
        F.col("on_date").alias("_a_day"), F.col("account_rk").alias("_a_rk"),
        ledger_prefix("account_number").alias("stratum"))
    with_stratum = distinct_rows.join(
        attrs, (F.col("oper_date") == F.col("_a_day")) & (F.col("debet_account_rk") == F.col("_a_rk")),
        "left").drop("_a_day", "_a_rk")
    rows = expand_copies(with_stratum, POSTING_COLUMNS + ["stratum"], "_occ")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in POSTING_COLUMNS], F.col("_occ"))
    # Map the 64-bit hash to [0, 1): keep the low 53 bits as a fraction.
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    order_key = F.struct("load_ts", "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount",
                         "debet_amount")
    firsts = rows.groupBy("stratum").agg(F.min(order_key).alias("_first"))
    firsts = bounded_broadcast(firsts.select(F.col("stratum").alias("_f_stratum"), "_first"), 100_000)
    rows = rows.join(firsts, F.col("stratum").eqNullSafe(F.col("_f_stratum")), "left")
    keep = (u < F.lit(fraction)) | ((order_key == F.col("_first")) & (F.col("_occ") == 1))
    return rows.where(keep).select("stratum", *POSTING_COLUMNS)
