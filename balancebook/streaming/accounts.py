"""Account-version deliveries applied as a stream of merges by key.

Each batch: rows breaking the row rules go to the quarantine; the rest are
merged into the stored dimension by (data_actual_date, account_rk), exact
repeats counting once.  Then every account whose stored versions overlap
(or that received two different versions with one key) is moved whole to
the quarantine and blocked, so later versions of it follow.  After every
batch the stored dimension has no overlap, and once all rows have arrived
it equals the batch conform of the whole feed.  Quarantine, blocked accounts
and dimension are written in that order; a replayed batch that finds its own
blocked accounts has written its quarantine already and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from balancebook.operators.conform import ACCOUNT_COLUMNS, account_row_checks, overlap_flags
from balancebook.plans.store import Store
from balancebook.schemas import ACCOUNT, RAW_COLUMNS
from balancebook.session import apply_session_defaults
from balancebook.streaming.postings import _run, read_batches, read_keyed_batches, write_batch

RAW_ACCOUNT_SCHEMA = StructType([
    StructField(name, LongType() if name in ("account_rk", "currency_rk") else StringType())
    for name in RAW_COLUMNS["md_account_d"]])
QUARANTINE_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS["md_account_d"] + ["reason"]])
BLOCKED_SCHEMA = StructType([StructField("account_rk", LongType())])


def account_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    apply_session_defaults(spark)
    reader = spark.readStream.schema(RAW_ACCOUNT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class AccountVersionMerge:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)
        self.table = "ds.md_account_d"
        self.quarantine = f"{root.rstrip('/')}/ds/md_account_d_quarantine"
        self.blocked = f"{root.rstrip('/')}/state/blocked_accounts"

    def _as_text(self, df: DataFrame, reason) -> DataFrame:
        return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS["md_account_d"]],
                         (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        typed_cols, checks = account_row_checks()
        reason = F.coalesce(*[F.when(bad, F.lit(label)) for bad, label in checks])
        checked = batch.dropDuplicates().select(*RAW_COLUMNS["md_account_d"], reason.alias("reason"),
                                                *[v.alias("_" + k) for k, v in typed_cols.items()]).cache()
        rejected = self._as_text(checked.where(F.col("reason").isNotNull()), F.col("reason"))
        good = checked.where(F.col("reason").isNull()).select(*[F.col("_" + k).alias(k) for k in ACCOUNT_COLUMNS])
        all_blocked = read_keyed_batches(self.spark, self.blocked, BLOCKED_SCHEMA).where(F.col("batch_id") <= batch_id)
        blocked = all_blocked.where(F.col("batch_id") < batch_id).select("account_rk")
        if not all_blocked.where(F.col("batch_id") == batch_id).isEmpty():
            merged = self.store.read(self.table).unionByName(good).dropDuplicates()
            self.store.full_refresh(self.table, merged.join(all_blocked, "account_rk", "left_anti"), allow_empty=True)
            checked.unpersist()
            return
        to_blocked = good.join(blocked, "account_rk", "left_semi")
        good = good.join(blocked, "account_rk", "left_anti")
        candidate = self.store.read(self.table).unionByName(good).dropDuplicates()
        clashing = candidate.groupBy("account_rk", "data_actual_date").count().where(F.col("count") > 1) \
            .select("account_rk")
        flagged = overlap_flags(candidate)
        bad_accounts = flagged.where(F.col("_overlaps")).select("account_rk").unionByName(clashing).distinct().cache()
        moved = candidate.join(bad_accounts, "account_rk", "left_semi")
        keep = candidate.join(bad_accounts, "account_rk", "left_anti")
        write_batch(rejected.unionByName(self._as_text(moved, "overlap"))
                    .unionByName(self._as_text(to_blocked, "overlap")), self.quarantine, batch_id)
        write_batch(bad_accounts, self.blocked, batch_id)
        self.store.full_refresh(self.table, keep, allow_empty=True)
        checked.unpersist()
        bad_accounts.unpersist()

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return _run(stream, self.handle, checkpoint)

    def dimension(self) -> DataFrame:
        return self.store.read(self.table).select(*[f.name for f in ACCOUNT.fields])

    def quarantined(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine, QUARANTINE_SCHEMA)
