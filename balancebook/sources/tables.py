"""Scans of the delivered feed tables (one Parquet file or folder per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancebook.schemas import FEED_ORDER


def feed_path(base: str, feed: str) -> str:
    return f"{base.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Lazy scan of one delivered feed; projections and filters reach the Parquet reader."""
    return spark.read.parquet(feed_path(base, feed))


def read_feeds(spark: SparkSession, base: str, feeds=None) -> dict[str, DataFrame]:
    return {f: read_feed(spark, base, f) for f in (feeds or FEED_ORDER)}
