"""The month-end process as stored, logged, rerunnable steps.

Load the six feeds into the detail layer, seed the balance mart, build the
turnover and balance marts by day, compute Form 101 for a period, export it
and import the copy.  Every step writes through :class:`Store` (full refresh
for detail tables, partition replacement for marts and report) and logs its
start and end in the append-only run log; the first failing step stops the
run and leaves every later target as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from balancebook.functions.ledger import DEFAULT_SEED_DATE, as_date, reporting_period
from balancebook.operators.balances import balance_periods, by_month, opening_balances
from balancebook.operators.conform import CONFORMERS, Conformed
from balancebook.operators.inputs import bounded_broadcast
from balancebook.operators.report import trial_balance
from balancebook.operators.tracing import known_by_day, known_periods
from balancebook.operators.turnover import account_turnover
from balancebook.plans.audit import RunLog
from balancebook.plans.marts import materialize
from balancebook.plans.store import (
    BALANCE_MART,
    KNOWN_BALANCE_MART,
    REPORT_COPY,
    REPORT_TABLE,
    RUN_LOG,
    TURNOVER_MART,
    RefreshRejected,
    Store,
    day_ranges,
)
from balancebook.schemas import FEED_ORDER, FEEDS, NOT_NULL, REPORT, table_name
from balancebook.sources.csv_files import export_csv, read_typed_csv

class StepFailed(RuntimeError):
    """A step of the month-end run failed; the run log has the details."""


LOAD_STATUS_SCHEMA = "table_name string, status string, rows_loaded bigint"
REASON_FLAG = "_reason"


class DetailLayer:
    """The stored, conformed detail tables of a store, in the shape the operators take."""

    def __init__(self, store: Store):
        self.store = store

    @property
    def postings(self) -> DataFrame:
        return self.store.read(table_name("ft_posting_f"))

    @property
    def accounts(self) -> DataFrame:
        return self.store.read(table_name("md_account_d"))

    @property
    def balances(self) -> DataFrame:
        return self.store.read(table_name("ft_balance_f"))

    @property
    def rates(self) -> DataFrame:
        return bounded_broadcast(self.store.read(table_name("md_exchange_rate_d")))

    @property
    def currencies(self) -> DataFrame:
        return self.store.read(table_name("md_currency_d"))

    @property
    def ledger_accounts(self) -> DataFrame:
        return self.store.read(table_name("md_ledger_account_s"))


# --- loading feeds ----------------------------------------------------------------

def feed_problems(feed: str, conformed: Conformed) -> dict[str, int]:
    """Counts of everything that fails a whole-feed load: quarantined rows, nulls in
    required columns and repeated keys.  One aggregation per check, counts only."""
    rows = conformed.rows
    problems = {"quarantined": conformed.quarantine.count()}
    required = [c for c in NOT_NULL[feed] if c in rows.columns]
    if required:
        nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        problems.update({f"not_null:{c}": int(nulls[c] or 0) for c in required})
    key = FEEDS[feed][1]
    if key:
        problems["duplicate_key"] = rows.groupBy(*key).count().where(F.col("count") > 1).count()
    return {k: v for k, v in problems.items() if v}


def load_feed(store: Store, feed: str, raw: DataFrame, log: RunLog) -> tuple[str, int | None]:
    """Conform, validate and replace one detail table.  Returns (status, rows written)."""
    target = table_name(feed)
    log.event("load", target, "STARTED")
    try:
        conformed = CONFORMERS[feed](raw)
        if conformed.flagged is not None and not FEEDS[feed][1]:
            n = _load_in_one_pass(store, feed, conformed)
        else:
            problems = feed_problems(feed, conformed)
            if problems:
                log.event("load", target, "FAILED", None, f"rejected: {problems}")
                return "FAILED", None
            n = store.full_refresh(target, conformed.rows)
        if n == 0:
            log.event("load", target, "FAILED", None, "empty feed")
            return "FAILED", None
    except Exception as exc:
        message = str(exc) if isinstance(exc, RefreshRejected) else f"{type(exc).__name__}: {exc}"
        log.event("load", target, "FAILED", None, message)
        return "FAILED", None
    log.event("load", target, "SUCCESS", n)
    return "SUCCESS", n


def quarantine_path(store: Store, feed: str, log: RunLog) -> str:
    """Where the rows that a run set aside are kept."""
    return f"{store.root}/quarantine/{log.run_id}/{feed}"


def conform_feed(store: Store, feed: str, raw: DataFrame, log: RunLog) -> DataFrame:
    """Replace one detail table with the feed's readable rows and return it.

    Unlike :func:`load_feed`, which judges a feed whole, this sets unreadable rows
    aside with their reason (see :func:`quarantine_path`) and logs how many rows
    were read, kept, quarantined and dropped as repeats of a key.
    """
    target = table_name(feed)
    with log.step("conform", target) as res:
        conformed = CONFORMERS[feed](raw)
        aside = Observation(f"quarantined-{feed}")
        conformed.quarantine.observe(aside, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(quarantine_path(store, feed, log))
        res["rows"] = store.full_refresh(target, conformed.rows, allow_empty=True)
        counts = {"read": raw.count(), "kept": res["rows"], "quarantined": aside.get["n"],
                  "dropped": conformed.dropped.count() if conformed.dropped is not None else 0}
        res["message"] = ", ".join(f"{name} {n}" for name, n in counts.items())
    return store.read(target)


def conform_feeds(store: Store, raw_feeds: dict[str, DataFrame], log: RunLog) -> None:
    """:func:`conform_feed` for each of the given feeds, for jobs that must run in spite of unreadable rows."""
    for feed, raw in raw_feeds.items():
        conform_feed(store, feed, raw, log)


def _load_in_one_pass(store: Store, feed: str, conformed: Conformed) -> int:
    """Stage an unkeyed feed (the postings) while counting its rejected rows and required nulls
    in the same pass, and publish only if there are none: the large feed is read and parsed
    once for validation and staging together."""
    check = Observation(f"check-{feed}")
    required = list(NOT_NULL[feed])
    kept = F.col(REASON_FLAG).isNull()
    flagged = conformed.flagged.withColumnRenamed("reason", REASON_FLAG)
    rows = flagged.select(*conformed.out, F.col(REASON_FLAG))
    observed = rows.observe(check, F.count_if(~kept).alias("quarantined"),
                            *[F.count_if(kept & F.col(c).isNull()).alias(f"not_null:{c}") for c in required])

    def problems():
        found = {k: v for k, v in check.get.items() if v}
        return f"rejected: {found}" if found else None

    return store.full_refresh(table_name(feed), observed.where(kept).drop(REASON_FLAG), validate=problems)


def load_feeds(store: Store, raw_feeds: dict[str, DataFrame], log: RunLog, feeds=None) -> DataFrame:
    """Load the given feeds (all six by default), each judged and written on its own;
    a failed feed leaves its table unchanged and the others still load."""
    out = []
    for feed in feeds or FEED_ORDER:
        if feed not in raw_feeds:
            log.event("load", table_name(feed), "FAILED", None, "feed missing")
            out.append((table_name(feed), "FAILED", None))
            continue
        status, n = load_feed(store, feed, raw_feeds[feed], log)
        out.append((table_name(feed), status, n))
    return store.spark.createDataFrame(out, LOAD_STATUS_SCHEMA)


def table_row_counts(store: Store, feeds=None) -> DataFrame:
    """Rows of each detail table and the grand total (table_name NULL), via one rollup."""
    parts = [store.read(table_name(f)).select(F.lit(table_name(f)).alias("table_name")) for f in feeds or FEED_ORDER]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").count()
    listed = store.spark.createDataFrame([(table_name(f),) for f in feeds or FEED_ORDER], "table_name string")
    per = listed.join(counts, "table_name", "left").select("table_name",
                                                             F.coalesce("count", F.lit(0)).alias("row_count"))
    return per.rollup("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))


# --- marts --------------------------------------------------------------------------

def write_seed(store: Store, detail, seed_date, log: RunLog) -> int:
    seed_date = as_date(seed_date)
    with log.step("seed", BALANCE_MART) as res:
        seed = opening_balances(detail.balances, detail.accounts, detail.rates, seed_date)
        res["rows"] = store.publish({BALANCE_MART: seed}, days=(seed_date, seed_date))[BALANCE_MART]
    return res["rows"]


def _days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def write_turnover(store: Store, detail, lo, hi, log: RunLog, dates=None) -> int:
    """Turnover mart for every day of [lo, hi] (or only ``dates``); each day replaced whole and
    all of them in one step, days without postings emptied.  A bound of None leaves that side open."""
    lo, hi = lo and as_date(lo), hi and as_date(hi)
    postings, days = detail.postings, [(lo or dt.date.min, hi or dt.date.max)]
    if dates:
        days = day_ranges(as_date(d) for d in dates)
        postings = postings.where(F.col("oper_date").isin(*[F.lit(as_date(d)) for d in dates]))
    with log.step("turnover", TURNOVER_MART) as res:
        t = account_turnover(postings, detail.accounts, detail.rates, lo=lo, hi=hi)
        res["rows"] = store.replace_days(TURNOVER_MART, t, days)
    return res["rows"]


def write_balances(store: Store, detail, lo, hi, log: RunLog, step: str = "balance") -> int:
    """Balance mart for [lo, hi], continuing from the stored balances of ``lo - 1`` and
    the stored turnover.  Each day replaced whole, all of them in one step."""
    lo, hi = as_date(lo), as_date(hi)
    prev = store.read(BALANCE_MART, [lo - dt.timedelta(days=1)])
    turnover = store.read(TURNOVER_MART, _days(lo, hi))
    with log.step(step, BALANCE_MART) as res:
        periods = balance_periods(turnover, detail.accounts, prev, lo, hi).where(F.col("since") >= F.lit(lo))
        res["rows"] = store.publish({BALANCE_MART: periods}, days=(lo, hi))[BALANCE_MART]
    return res["rows"]


def write_balances_as_known(store: Store, detail, lo, hi, log: RunLog) -> int:
    """The balance mart of [lo, hi] with the dates between which each figure was known, replaced whole."""
    lo = as_date(lo)
    with log.step("balances_as_known", KNOWN_BALANCE_MART) as res:
        seed = opening_balances(detail.balances, detail.accounts, detail.rates, lo - dt.timedelta(days=1))
        rows = known_by_day(by_month(known_periods(detail.postings, detail.accounts, detail.rates, seed, lo, hi)))
        res["rows"] = store.full_refresh(KNOWN_BALANCE_MART, rows, allow_empty=True)
    return res["rows"]


def build_marts(store: Store, detail, lo, hi, log: RunLog) -> tuple[int, int]:
    return write_turnover(store, detail, lo, hi, log), write_balances(store, detail, lo, hi, log)


def publish_marts(store: Store, detail, lo, hi, seed_date, log: RunLog) -> dict[str, int]:
    """Compute both marts anew and replace all their days in one step.

    Readers find the old figures or the new ones, never some of each.  A run that breaks off leaves the
    old marts whole, and a second run at the same time fails before it writes.
    """
    with log.step("publish_marts", BALANCE_MART) as res, store.claim("marts"):
        turnover = account_turnover(detail.postings, detail.accounts, detail.rates)
        seed = opening_balances(detail.balances, detail.accounts, detail.rates, as_date(seed_date))
        balances = lambda stored: balance_periods(stored, detail.accounts, seed, lo, hi)
        counts = store.publish({TURNOVER_MART: turnover, BALANCE_MART: balances})
        res["rows"], res["message"] = counts[BALANCE_MART], f"turnover {counts[TURNOVER_MART]}"
    return counts


def daily_close(store: Store, detail, day, log: RunLog) -> DataFrame:
    """The job for one business day: its turnover, then its balances, each written to its mart."""
    day = as_date(day)
    write_turnover(store, detail, day, day, log)
    write_balances(store, detail, day, day, log)
    return store.read(BALANCE_MART, [day])


def restate_from_date(store: Store, detail, new_postings: DataFrame, hi, log: RunLog) -> dt.date | None:
    """After late postings arrive, restate both marts from the earliest affected day to ``hi``.

    Only the earliest operation day of the new arrivals reaches the driver.
    Days before it are not rewritten.
    """
    earliest = new_postings.agg(F.min("oper_date")).first()[0]
    if earliest is None:
        return None
    log.event("restate", TURNOVER_MART, "SUCCESS", None, f"earliest affected day {earliest.isoformat()}")
    build_marts(store, detail, earliest, as_date(hi), log)
    return earliest


def backfill_balances(store: Store, detail, lo, hi, log: RunLog, chunk_days: int = 31) -> None:
    """Backfill the balance mart over [lo, hi] in chunks.

    The run log records the first day when the backfill starts and the last day
    of every completed chunk, so that an interrupted backfill can be resumed.
    """
    lo, hi = as_date(lo), as_date(hi)
    log.event("balance_backfill", BALANCE_MART, "STARTED", None, lo.isoformat())
    start = lo
    while start <= hi:
        end = min(start + dt.timedelta(days=chunk_days - 1), hi)
        n = write_balances(store, detail, start, end, log)
        log.event("balance_chunk", BALANCE_MART, "SUCCESS", n, end.isoformat())
        start = end + dt.timedelta(days=1)


def next_backfill_day(store: Store) -> dt.date | None:
    """The first day that the latest backfill has not completed; None if there was no backfill."""
    events = store.read(RUN_LOG)
    latest = events.where("step = 'balance_backfill'").orderBy(F.desc("event_time")).first()
    if latest is None:
        return None
    done = events.where((F.col("step") == "balance_chunk") & (F.col("run_id") == latest["run_id"])
                        & (F.col("event_time") >= F.lit(latest["event_time"]))).agg(F.max(F.to_date("message"))).first()[0]
    return done + dt.timedelta(days=1) if done else as_date(latest["message"])


def resume_backfill(store: Store, detail, hi, log: RunLog, chunk_days: int = 31) -> dt.date | None:
    """Continue the latest backfill from its first day that is not complete, and return that day.

    Partial output from that day on is replaced whole, as the backfill rewrites
    each of those days.  Earlier backfills don't count.
    """
    start = next_backfill_day(store)
    if start is not None and start <= as_date(hi):
        backfill_balances(store, detail, start, hi, log, chunk_days)
    return start


def restate_after_rate_correction(store: Store, detail, corrections: DataFrame, seed_date, hi, log: RunLog) -> dt.date | None:
    """Update the stored rates by key and restate both marts from the earliest corrected day.

    The seed balances are restated too if a rate of their day or an earlier one was
    corrected.  Returns the earliest corrected day, None without corrections.
    """
    seed_date = as_date(seed_date)
    rates = table_name("md_exchange_rate_d")
    with log.step("rate_correction", rates) as res:
        counts = store.upsert(rates, corrections, FEEDS["md_exchange_rate_d"][1])
        res["rows"] = counts["updated"] + counts["inserted"]
    earliest = corrections.agg(F.min("data_actual_date")).first()[0]
    if earliest is None:
        return None
    write_turnover(store, detail, earliest, None, log)
    if earliest <= seed_date:
        write_seed(store, detail, seed_date, log)
    write_balances(store, detail, max(earliest, seed_date + dt.timedelta(days=1)), hi, log)
    return earliest


# --- report -------------------------------------------------------------------------

def write_report(store: Store, detail, report_date, log: RunLog, marts=None, **options) -> int:
    """Form 101 for one report date or a list of them, replacing only those periods.

    It is computed from the stored marts, or from ``marts`` where a caller needs
    the report alone and stores no marts.
    """
    dates = [as_date(d) for d in (report_date if isinstance(report_date, list) else [report_date])]
    edges = [day for d in dates for day in reporting_period(d)[1:]]
    balances, turnover = (marts.balances, marts.turnover) if marts else (store.read(BALANCE_MART, edges), store.read(TURNOVER_MART))
    with log.step("report", REPORT_TABLE) as res:
        rows = trial_balance(balances, turnover, detail.accounts, detail.ledger_accounts, dates, **options)
        if len(dates) > 1:  # computed once for all periods; no longer than the chart of accounts for each
            rows = materialize(rows)
        res["rows"] = sum(replace_period(store, rows, *reporting_period(d)[:2]) for d in dates)
    return res["rows"]


def replace_period(store: Store, rows: DataFrame, from_date, to_date) -> int:
    """Rewrite one report period; other periods are untouched, an empty rerun empties the period."""
    rows = rows.where((F.col("from_date") == F.lit(from_date)) & (F.col("to_date") == F.lit(to_date)))
    n = store.replace_partitions(REPORT_TABLE, rows)
    if n == 0 and store.exists(REPORT_TABLE):
        store._empty_partition(REPORT_TABLE, {"from_date": as_date(from_date), "to_date": as_date(to_date)})
    return n


def export_report(store: Store, path: str, log: RunLog) -> int:
    """Export every period of the report table as one CSV file with a header."""
    with log.step("export", REPORT_TABLE) as res:
        report = store.read(REPORT_TABLE)
        export_csv(report.select(*[f.name for f in REPORT.fields]), path,
                   order_by=["from_date", "to_date", "ledger_account", "characteristic", "chapter"])
        res["rows"] = store.spark.read.option("header", True).csv(path).count()
    return res["rows"]


def import_report_copy(store: Store, path: str, log: RunLog) -> int:
    """Replace the copy table with a (possibly edited) export; a header-only file empties it,
    a file with an unknown column fails and leaves it unchanged."""
    with log.step("import", REPORT_COPY) as res:
        rows = read_typed_csv(store.spark, path, REPORT)
        res["rows"] = store.full_refresh(REPORT_COPY, rows, allow_empty=True)
    return res["rows"]


def month_close_run(spark: SparkSession, store: Store, raw_feeds: dict[str, DataFrame], report_date,
                    export_path: str, seed_date=DEFAULT_SEED_DATE, log: RunLog | None = None) -> DataFrame:
    """The whole month-end job; returns the copy table.  Stops at the first failed step."""
    log = log or RunLog(store)
    report_date, seed_date = as_date(report_date), as_date(seed_date)
    status = load_feeds(store, raw_feeds, log)
    failed = status.where(F.col("status") != "SUCCESS").count()
    if failed:
        raise StepFailed(f"{failed} feed(s) failed to load; later steps not run")
    detail = DetailLayer(store)
    lo, hi = seed_date + dt.timedelta(days=1), report_date - dt.timedelta(days=1)
    write_seed(store, detail, seed_date, log)
    write_turnover(store, detail, lo, hi, log)
    write_balances(store, detail, lo, hi, log)
    write_report(store, detail, report_date, log)
    export_report(store, export_path, log)
    import_report_copy(store, export_path, log)
    return store.read(REPORT_COPY)


def replicate_detail_snapshot(store: Store, conformed: dict[str, DataFrame], label) -> DataFrame:
    """Write every conformed feed under ``snapshots/<label>`` (replacing a snapshot of the same
    label) and return per table its rows and an order-independent content hash.

    The hash combines the row count with two sums of 64-bit row hashes, so two
    snapshots hash equal exactly when their multisets of rows are equal (up to
    hash collisions).
    """
    label = as_date(label).isoformat()
    out = None
    for feed, df in conformed.items():
        path = f"{store.root}/snapshots/{label}/ds/{feed}"
        df.write.mode("overwrite").parquet(path)
        snap = store.spark.read.parquet(path)
        cols = [F.col(c) for c in snap.columns]
        row_hash = F.xxhash64(*[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols])
        row_hash2 = F.hash(*[F.coalesce(c.cast("string"), F.lit("\u0001")) for c in cols])
        stats = snap.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(row_hash.cast("decimal(38,0)")).alias("_h1"),
            F.sum(row_hash2.cast("decimal(38,0)")).alias("_h2"))
        one = stats.select(
            F.lit(table_name(feed)).alias("table_name"), "rows",
            F.sha2(F.concat_ws(":", F.col("rows").cast("string"), F.coalesce(F.col("_h1").cast("string"), F.lit("")),
                               F.coalesce(F.col("_h2").cast("string"), F.lit(""))), 256).alias("content_hash"))
        out = one if out is None else out.unionByName(one)
    return out
