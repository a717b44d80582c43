"""Stored tables of the warehouse: detail layer, marts, report, copy and run log.

Tables are Parquet folders under one root, in three areas (``ds``, ``dm``,
``logs``).  The report is partitioned by period, so a rerun rewrites only its
own partitions:

* :meth:`Store.full_refresh` replaces a table with a new delivery.  The data
  is written once, into a new version folder beside the table, and published
  by renaming that folder.  Whatever fails before the rename leaves the old
  rows in place, and so does an empty delivery.  Earlier versions stay for
  running readers; delete them by age.
* :meth:`Store.replace_partitions` rewrites chosen partitions with dynamic
  partition overwrite (Spark stages the files and swaps partitions at commit)
  and empties requested partitions that received no rows.
* :meth:`Store.upsert` merges by key (anti join plus union) into a new version.
* :meth:`Store.publish` replaces or extends several tables in one step, by renaming one
  folder that holds the new rows of all of them.

A balance changes on few days, so the balance mart is stored with one row for each stretch of
days that share a balance, and :meth:`Store.read` makes the row of every day.  :meth:`Store.publish`
replaces chosen days of it and of the turnover mart: the newest folder that covers a day tells its
rows.  So rows are written where they were computed, without being dealt out by day first.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancebook import schemas
from balancebook.operators.balances import as_periods, by_day
from balancebook.operators.temporal import day_literal
from balancebook.session import apply_session_defaults

# Table name -> (schema, partition columns).
TABLES = {
    **{f"ds.{feed}": (schema, []) for feed, (schema, _) in schemas.FEEDS.items()},
    "dm.dm_account_turnover_f": (schemas.TURNOVER, []),
    "dm.dm_account_balance_f": (schemas.BALANCE_MART, []),
    "dm.dm_account_balance_known_f": (schemas.KNOWN_BALANCE_MART, ["on_date"]),
    "dm.dm_f101_round_f": (schemas.REPORT, ["from_date", "to_date"]),
    "dm.dm_f101_round_f_v2": (schemas.REPORT, []),
    "logs.etl_logs": (schemas.RUN_LOG, []),
    "logs.applied_files": (schemas.APPLIED_FILES, []),
    "logs.quarantined_records": (schemas.QUARANTINED_RECORDS, []),
}

TURNOVER_MART = "dm.dm_account_turnover_f"
BALANCE_MART = "dm.dm_account_balance_f"
KNOWN_BALANCE_MART = "dm.dm_account_balance_known_f"
REPORT_TABLE = "dm.dm_f101_round_f"
REPORT_COPY = "dm.dm_f101_round_f_v2"
RUN_LOG = "logs.etl_logs"
APPLIED_FILES = "logs.applied_files"
QUARANTINED_RECORDS = "logs.quarantined_records"


# Tables with a row for every day that are stored by stretches of days.
STRETCHES = {BALANCE_MART: schemas.BALANCE_PERIODS}
# Tables of which publishing can replace chosen days.
BY_DAYS = {TURNOVER_MART, *STRETCHES}

# Ends the name of a published folder whose rows are added to a table instead of replacing it.
ADDED = "+"
# Stands before the first and last day in the name of a published folder that replaces only these days.
DAYS = "@"
DAY = dt.timedelta(days=1)


class RefreshRejected(ValueError):
    """A staged delivery failed validation; the table was left as it was."""


class TableClaimed(RuntimeError):
    """Another run is writing the same tables; nothing was changed."""


def sql_literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return repr(value)


def days_left(later: list[tuple[dt.date, dt.date]], first=dt.date.min, last=dt.date.max) -> list[tuple[dt.date, dt.date]]:
    """The days from ``first`` to ``last`` that are in none of the stretches ``later``, as stretches."""
    left = [(first, last)]
    for lo, hi in later:
        left = [part for x, y in left for part in [*([(x, min(y, lo - DAY))] if x < lo else []), *([(max(x, hi + DAY), y)] if y > hi else [])]]
    return left


def day_ranges(days) -> list[tuple[dt.date, dt.date]]:
    """The first and last day of each unbroken range that ``days`` form."""
    out = []
    for day in sorted(set(days)):
        out = [*out[:-1], (out[-1][0], day)] if out and out[-1][1] + DAY == day else [*out, (day, day)]
    return out


def cut_to_days(table: str, rows: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """What ``rows`` of a table in ``BY_DAYS`` say about the days from ``lo`` to ``hi``."""
    return as_periods(rows, lo, hi) if table in STRETCHES else rows.where(F.col("on_date").between(day_literal(lo), day_literal(hi)))


class Store:
    """A warehouse rooted at ``root`` (a folder on a shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        apply_session_defaults(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and reads -----------------------------------------------------

    def _base(self, table: str) -> str:
        area, name = table.split(".", 1)
        return f"{self.root}/{area}/{name}"

    def path(self, table: str) -> str:
        """The folder that holds the table's current rows: its newest version, if it has any."""
        return self._folders(table, self._publications())[0]

    def _names(self, folder: str) -> list[str]:
        fs, path = self._fs(folder)
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n for n in names if not n.startswith(("_", ".")))

    def _publications(self) -> dict[str, list[str]]:
        """What each step of :meth:`publish` holds, oldest first."""
        return {name: self._names(f"{self.root}/published/{name}") for name in self._names(f"{self.root}/published")}

    def _folders(self, table: str, published: dict[str, list[str]]) -> list[str]:
        """The folder with the table's newest whole version, then those with rows added since."""
        versions = f"{self._base(table)}.versions"
        own = self._names(versions)
        whole = [(name, f"{versions}/{name}") for name in own if not name.endswith(DAYS)][-1:]
        whole += [(name, f"{self.root}/published/{name}/{table}") for name, tables in published.items() if table in tables]
        since, newest = max(whole, default=("", self._base(table)))
        later = [(name, f"{self.root}/published/{name}/{part}") for name, tables in published.items() if name > since
                 for part in tables if part == table + ADDED or part.startswith(table + DAYS)]
        later += [(name, f"{versions}/{name}/{part}") for name in own if name.endswith(DAYS) and name > since
                  for part in self._names(f"{versions}/{name}")]
        return [newest, *[folder for _, folder in sorted(later)]]

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, table: str) -> bool:
        return bool(self._present(table, self._publications()))

    def _present(self, table: str, published: dict[str, list[str]]) -> list[str]:
        return [f for f in self._folders(table, published) if self._fs(f)[0].exists(self._fs(f)[1])]

    def schema(self, table: str) -> StructType:
        return TABLES[table][0]

    def read(self, table: str, days: list[dt.date] | None = None) -> DataFrame:
        """The table's rows, or an empty frame of its schema when it was never written.

        With ``days``, only the rows of these days; of a table stored by stretches no others are made.
        """
        if table in STRETCHES:
            return by_day(self._current_days(table, self._publications(), days), days)
        rows = self._current_days(table, self._publications(), days) if table in BY_DAYS else self.read_together([table])[table]
        return rows if days is None else rows.where(F.col("on_date").isin(*[F.lit(d) for d in days]))

    def _current_days(self, table: str, published: dict[str, list[str]], days: list[dt.date] | None = None) -> DataFrame:
        """What is stored of a table in ``BY_DAYS``, each folder cut to the days that no newer one replaces."""
        schema, later, parts = STRETCHES.get(table, self.schema(table)), [], []
        for folder in reversed(self._present(table, published)):
            chosen = folder.rpartition(f"/{table}{DAYS}")[2] if f"/{table}{DAYS}" in folder else None
            own = tuple(dt.date.fromisoformat(d) for d in chosen.split("_")) if chosen else ()
            for lo, hi in days_left(later, *own):
                if days is None or any(lo <= d <= hi for d in days):
                    parts.append(cut_to_days(table, self.spark.read.schema(schema).parquet(folder).select(schema.names), lo, hi))
            later += [own] if own else []
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], schema)

    def read_together(self, tables: list[str]) -> dict[str, DataFrame]:
        """Several tables as of one moment: what :meth:`publish` changes later stays out of all of them."""
        published, out = self._publications(), {}
        for table in tables:
            if table in BY_DAYS:
                rows = self._current_days(table, published)
                out[table] = by_day(rows) if table in STRETCHES else rows
                continue
            schema = self.schema(table)
            parts = [self.spark.read.schema(schema).parquet(f).select(schema.names) for f in self._present(table, published)]
            out[table] = reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], schema)
        return out

    # -- writes --------------------------------------------------------------

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        schema = STRETCHES.get(table, self.schema(table))
        df = as_periods(df) if table in STRETCHES else df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _rows(self, table: str):
        """How many rows readers will find, as ``n``."""
        rows = F.sum(F.datediff("until", "since") + 1) if table in STRETCHES else F.count(F.lit(1))
        return F.coalesce(rows, F.lit(0)).alias("n")

    def full_refresh(self, table: str, df: DataFrame, allow_empty: bool = False, validate=None) -> int:
        """Replace the table's contents with ``df`` and return the rows written.

        An empty ``df`` leaves the old rows in place and returns 0, unless
        ``allow_empty`` (an explicit request to empty the table).  ``validate``,
        if given, is called after the data is staged (so it may read
        observations gathered while ``df`` was computed); a message it returns
        aborts the refresh with :class:`RefreshRejected` and the old rows stay.
        """
        rows = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        versions, parts = f"{self._base(table)}.versions", TABLES[table][1]
        stage = f"{versions}/_{uuid.uuid4().hex}"
        fs, staged = self._fs(stage)
        try:
            (self._conform(table, df).observe(rows, self._rows(table))
             .write.partitionBy(*parts).parquet(stage))
            n = int(rows.get["n"])
            problem = validate() if validate else None
            if problem:
                raise RefreshRejected(problem)
            if n == 0 and not allow_empty:
                return 0
            if n == 0:  # a partitioned write of no rows leaves no file to read the schema from
                self.spark.createDataFrame([], STRETCHES.get(table, self.schema(table))).write.mode("overwrite").parquet(stage)
            self._publish(fs, staged, self._fs(f"{versions}/{time.time_ns():020d}")[1])
            return n
        finally:
            fs.delete(staged, True)  # only there if it was not published

    def _publish(self, fs, staged, version) -> None:
        if not fs.rename(staged, version):
            raise OSError(f"could not publish {version}")

    def publish(self, replaced: dict[str, DataFrame | Callable[[DataFrame], DataFrame]], added: dict[str, DataFrame] | None = None,
                days: tuple[dt.date, dt.date] | list[tuple[dt.date, dt.date]] | None = None,
                beside: str | None = None) -> dict[str, int]:
        """Replace the contents of some tables and add rows to others, all in one step; return the rows written.

        The rows are staged in one folder first and published by renaming it, so readers find all
        of the old rows or all of the new ones, and a run that breaks off changes nothing.
        Rows that follow from those of the table before them are given as a function of these, which
        then reads what was staged, so that nothing is computed or kept twice.
        With ``days``, the first and last of a range or a list of such ranges, only these days of the replaced
        tables change, which must be in ``BY_DAYS``.  ``beside`` names a table whose own versions folder takes the new
        rows, where they are only of this table.
        """
        if days and not replaced.keys() <= BY_DAYS:
            raise ValueError("only marts can have chosen days replaced by publishing")
        target, mark = (f"{self._base(beside)}.versions", DAYS) if beside else (f"{self.root}/published", "")
        stage = f"{target}/_{uuid.uuid4().hex}"
        fs, staged = self._fs(stage)
        try:
            counts, before = {}, None
            ranges = days if isinstance(days, list) else [days] if days else []
            if len(ranges) > 1:
                new = [(t, r, cut_to_days(t, df, *r)) for t, df in replaced.items() for r in ranges]
            else:
                new = [(t, r, df) for t, df in replaced.items() for r in ranges or [None]]
            new = [(t, f"{DAYS}{r[0].isoformat()}_{r[1].isoformat()}" if r else "", df) for t, r, df in new]
            for table, ending, df in [*new, *[(t, ADDED, df) for t, df in (added or {}).items()]]:
                rows, parts = Observation(f"rows-{uuid.uuid4().hex[:8]}"), TABLES[table][1]
                if callable(df):
                    df = df(before)
                out = self._conform(table, df).observe(rows, self._rows(table))
                (out.hint("rebalance", *parts) if parts else out).write.partitionBy(*parts).parquet(f"{stage}/{table}{ending}")
                counts[table] = counts.get(table, 0) + int(rows.get["n"])
                before = self.spark.read.schema(STRETCHES.get(table, self.schema(table))).parquet(f"{stage}/{table}{ending}")
            self._publish(fs, staged, self._fs(f"{target}/{time.time_ns():020d}{mark}")[1])
            return counts
        finally:
            fs.delete(staged, True)  # only there if it was not published

    def replace_days(self, table: str, df: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> int:
        """Replace all days in ``ranges`` of one table in one step; return the rows written."""
        return self.publish({table: df}, days=ranges, beside=table)[table]

    @contextmanager
    def claim(self, name: str, stale_after: dt.timedelta = dt.timedelta(hours=12)):
        """Hold ``name`` while the body runs; a second run that wants it fails with :class:`TableClaimed`.

        A claim is a file that only one run can create.  One older than ``stale_after`` was left by a
        run that died, and is taken over.
        """
        fs, mark = self._fs(f"{self.root}/claims/{name}")
        if fs.exists(mark) and fs.getFileStatus(mark).getModificationTime() < (time.time() - stale_after.total_seconds()) * 1000:
            fs.delete(mark, False)
        try:
            created = fs.createNewFile(mark)
        except Exception as exc:  # some file systems raise instead of answering
            raise TableClaimed(f"{name} is being written by another run") from exc
        if not created:
            raise TableClaimed(f"{name} is being written by another run")
        try:
            yield
        finally:
            fs.delete(mark, False)

    def upsert(self, table: str, updates: DataFrame, keys: list[str]) -> dict[str, int]:
        """Merge ``updates`` by key: matching keys take the update, new keys are added, others kept.

        Returns counts of updated, inserted and kept keys.  Exact repeats in ``updates`` count
        once; two different rows with one key are rejected, as either could be meant.
        """
        target = self.read(table)
        upd = self._conform(table, updates).distinct()
        if not upd.groupBy(*keys).count().where("count > 1").isEmpty():
            raise RefreshRejected(f"{table}: the delivery has different rows with the same key")
        tagged_t = target.select(*keys).withColumn("_in_t", F.lit(True))
        tagged_u = upd.select(*keys).withColumn("_in_u", F.lit(True))
        stats = (tagged_t.join(tagged_u, keys, "full")
                 .agg(F.count_if(F.col("_in_t") & F.col("_in_u")).alias("updated"),
                      F.count_if(F.col("_in_u") & F.col("_in_t").isNull()).alias("inserted"),
                      F.count_if(F.col("_in_t") & F.col("_in_u").isNull()).alias("kept")).first())
        merged = target.join(upd.select(*keys), keys, "left_anti").unionByName(upd)
        self.full_refresh(table, merged, allow_empty=True)
        return {"updated": stats["updated"], "inserted": stats["inserted"], "kept": stats["kept"]}

    def replace_partitions(self, table: str, df: DataFrame, values=None) -> int:
        """Rewrite the partitions present in ``df``; also empty each requested partition in
        ``values`` (single-column partitioning) that received no rows.  Returns rows written."""
        parts = TABLES[table][1]
        if table in BY_DAYS - STRETCHES.keys():
            days = {r[0] for r in df.select("on_date").distinct().collect()} | set(values or [])
            return self.replace_days(table, df, day_ranges(days)) if days else 0
        if not parts:
            raise ValueError(f"{table} is not stored by partitions")
        rows = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        # The set of partition values written is observed during the write (it is
        # bounded by the partitions requested), so the data is computed once.
        out = self._conform(table, df).observe(rows, F.count(F.lit(1)).alias("n"),
                                               F.collect_set(F.col(parts[0])).alias("parts"))
        # Rebalance by partition: adaptive execution coalesces small days into one file each and
        # splits a large day over several tasks, so no single task writes a whole big day.
        (out.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(table)))
        n = int(rows.get["n"])
        if values is not None:
            present = {r[0] for r in self.read(table).where(F.col(parts[0]).isin(*values))
                       .select(parts[0]).distinct().collect()}
            written = set(rows.get["parts"] or [])
            for value in values:
                if value in present and value not in written:
                    self._empty_partition(table, {parts[0]: value})
        return n

    def _empty_partition(self, table: str, spec: dict) -> None:
        """Empty one partition with a static-partition INSERT OVERWRITE of no rows."""
        schema, parts = TABLES[table]
        view = f"bb_{uuid.uuid4().hex[:10]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in parts)
        part_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name in parts)
        self.spark.sql(f"CREATE TABLE {view} ({cols}, {part_cols}) USING parquet PARTITIONED BY "
                       f"({', '.join(parts)}) LOCATION '{self.path(table)}'")
        try:
            self.spark.sql(f"ALTER TABLE {view} RECOVER PARTITIONS")
            empty = f"{view}_empty"
            self.spark.createDataFrame([], StructType([f for f in schema.fields if f.name not in parts])) \
                .createOrReplaceTempView(empty)
            spec_sql = ", ".join(f"{k} = {sql_literal(v)}" for k, v in spec.items())
            self.spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({spec_sql}) SELECT * FROM {empty}")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {view}")

    def append(self, table: str, df: DataFrame) -> None:
        self._conform(table, df).write.mode("append").parquet(self.path(table))
