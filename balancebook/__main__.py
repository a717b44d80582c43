"""Command line for the month-end process.

    python -m balancebook load        --feeds DIR --store DIR [--format parquet|csv] [--feed NAME ...]
    python -m balancebook marts       --store DIR --from 2018-01-01 --to 2018-01-31 [--seed 2017-12-31]
    python -m balancebook report      --store DIR --report-date 2018-02-01
    python -m balancebook export      --store DIR --path FILE_OR_DIR
    python -m balancebook import      --store DIR --path FILE_OR_DIR
    python -m balancebook month-close --feeds DIR --store DIR --report-date 2018-02-01 --export PATH

Feeds are ``<feed>.parquet`` tables, or ``<feed>.csv`` files (';'-separated, header row,
UTF-8 or Windows-1251) with ``--format csv``.  Every step writes to the store and logs to
its run log; ``load`` prints each feed's outcome and ``report`` the period's statistics.
"""

from __future__ import annotations

import argparse
import datetime as dt

from balancebook.functions.ledger import DEFAULT_SEED_DATE, reporting_period
from balancebook.operators.conform import FILE_ORDER
from balancebook.operators.report import report_preview, report_statistics
from balancebook.plans import pipeline as pl
from balancebook.plans.audit import RunLog
from balancebook.plans.store import Store
from balancebook.schemas import FEED_ORDER, RAW_COLUMNS
from balancebook.session import get_spark
from balancebook.sources.csv_files import read_csv_with_encoding_fallback
from balancebook.sources.tables import read_feeds


def read_feed_files(spark, folder: str, fmt: str, feeds=None) -> dict:
    feeds = feeds or FEED_ORDER
    if fmt == "parquet":
        return read_feeds(spark, folder, feeds)
    return {f: read_csv_with_encoding_fallback(spark, f"{folder.rstrip('/')}/{f}.csv", RAW_COLUMNS[f],
                                               order_as=FILE_ORDER if f == "md_exchange_rate_d" else None)
            for f in feeds}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="balancebook", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load", "marts", "report", "export", "import", "month-close"])
    parser.add_argument("--feeds")
    parser.add_argument("--store", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--feed", action="append")
    parser.add_argument("--from", dest="lo", type=dt.date.fromisoformat)
    parser.add_argument("--to", dest="hi", type=dt.date.fromisoformat)
    parser.add_argument("--seed", type=dt.date.fromisoformat, default=DEFAULT_SEED_DATE)
    parser.add_argument("--report-date", type=dt.date.fromisoformat)
    parser.add_argument("--path")
    parser.add_argument("--export")
    args = parser.parse_args(argv)

    spark = get_spark()
    store = Store(spark, args.store)
    log = RunLog(store)
    detail = pl.DetailLayer(store)
    if args.command == "load":
        status = pl.load_feeds(store, read_feed_files(spark, args.feeds, args.format, args.feed), log, args.feed)
        status.show(truncate=False)
        pl.table_row_counts(store).show(truncate=False)
    elif args.command == "marts":
        if args.lo == args.seed + dt.timedelta(days=1):
            pl.write_seed(store, detail, args.seed, log)
        pl.build_marts(store, detail, args.lo, args.hi, log)
    elif args.command == "report":
        pl.write_report(store, detail, args.report_date, log)
        from_date, to_date, _ = reporting_period(args.report_date)
        period = store.read(pl.REPORT_TABLE).where(f"from_date = DATE'{from_date}' AND to_date = DATE'{to_date}'")
        report_statistics(period).show()
        report_preview(period).show(truncate=False)
    elif args.command == "export":
        pl.export_report(store, args.path, log)
    elif args.command == "import":
        pl.import_report_copy(store, args.path, log)
    else:
        feeds = read_feed_files(spark, args.feeds, args.format)
        pl.month_close_run(spark, store, feeds, args.report_date, args.export, args.seed, log).show(truncate=False)


if __name__ == "__main__":
    main()
