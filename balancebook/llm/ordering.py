"""Running totals and numbering within large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def running_total(df: DataFrame, group: str, amount: Column, n_rows: int, name: str, key: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    Rows of a group are in order of a hash of ``key``, which must identify a row.  A group is
    summed in buckets of about 20,000 rows, so that one that holds most rows is spread as well.
    """
    buckets = max(1, -(-n_rows // ROWS_PER_BUCKET))
    df = df.withColumn("_amount", amount).withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    sums = df.groupBy(group, "_bucket").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(F.lit(1), *key), *key).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(sums, [group, "_bucket"]).withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_amount", "_bucket", "_inside", "_before"))
