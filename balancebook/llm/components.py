"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` of a node ``u`` to the smallest node around ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"), "u", "m").toDF("u", "v", "c", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a smaller one in its component.

    ``edges`` has long columns ``u`` and ``v`` in any direction, repeated or not; links of a
    node to itself and links with a null end are ignored.  Returns ``node`` and ``component``;
    a node that is absent from the result is the smallest of its component.  Large-star and
    small-star steps alternate until nothing changes, a number of steps that grows with the
    logarithm of the graph's size.
    """
    e = saved(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        seen = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state or seen[0] == 0:
            return e.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both).filter("u > c").select("u", "v").distinct()
        small = _toward_smallest(large)
        e = saved(small.select("u", "v").union(small.select(F.col("c").alias("u"), F.col("m").alias("v")))
                  .filter("u > v").distinct())
