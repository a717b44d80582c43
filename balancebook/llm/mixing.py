"""Order documents so that every stretch of the corpus holds its sources in target proportions.

The texts of each source are dealt into blocks of equal size.  Block ``k`` of a source with
weight ``w`` may start at slot ``floor(k / w)`` and is due by slot ``ceil((k + 1) / w)``; of the
blocks that may start, the one due first takes the next slot.  At any slot each source is then
less than one block away from its share (Pfair scheduling).
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import saved
from balancebook.llm.ordering import running_total

#: Schedules of at most this many blocks are broadcast.
SMALL_SCHEDULE = 200_000


def earliest_deadline_first(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Source and number of the block in each slot, until all blocks are placed.

    Only the weights' proportions count.  When a source runs out, the others share its slots: their
    windows start anew from that slot.
    """
    left, done = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    # Whole numbers keep release times and deadlines exact over any number of slots.
    exact = {s: Fraction(weights[s]) for s in left}
    scale = math.lcm(*[w.denominator for w in exact.values()])
    parts = {s: int(w * scale) for s, w in exact.items()}
    while left:
        whole = sum(parts[s] for s in left)
        waiting, ready, now, running = [(0, s, 0) for s in sorted(left)], [], 0, True
        while running:
            while waiting and waiting[0][0] <= now:
                _, source, k = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(k + 1) * whole // parts[source]), source, k))
            _, source, k = heapq.heappop(ready)
            yield source, done[source]
            now += 1
            done[source] += 1
            left[source] -= 1
            running = left[source] > 0
            heapq.heappush(waiting, ((k + 1) * whole // parts[source], source, k + 1))
        del left[source]


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 256 << 10,
          max_blocks: int = 4_000_000) -> DataFrame:
    """Give every document its place in the mix: ``doc_id``, ``source``, ``block``, ``slot``, ``offset``.

    Reading documents by ``slot``, then ``offset`` (bytes of the block before the document),
    follows the target weights.  ``weights`` names every source (a null source is ``""``) with a
    positive number; without it, a source weighs its bytes to the power 0.7, which favours small
    sources.  Blocks are larger than ``block_bytes`` where the corpus would have more than ``max_blocks`` of
    them.  No document is dropped or repeated: when a source runs out, the others share its slots.
    Null and empty texts take one byte.  An empty table gives an empty result.  Only one row per
    source reaches the driver.
    """
    sizes = saved(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                              (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")))
    totals = {r["source"]: r for r in sizes.groupBy("source").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    weights = weights or {s: r["bytes"] ** 0.7 for s, r in totals.items()}
    if missing := sorted(s for s in totals if not weights.get(s, 0) > 0):
        raise ValueError(f"no weight for the sources {missing}")
    block_bytes = max(block_bytes, -(-sum(r["bytes"] for r in totals.values()) // max_blocks))
    blocks = {s: -(-r["bytes"] // block_bytes) for s, r in totals.items()}

    def schedule(_):
        slots = enumerate(earliest_deadline_first(blocks, weights))
        while rows := [(source, block, slot) for slot, (source, block) in itertools.islice(slots, 100_000)]:
            yield pd.DataFrame(rows, columns=["source", "block", "slot"])

    slots = saved(docs.sparkSession.range(1, numPartitions=1).mapInPandas(schedule, "source string, block long, slot long"))
    if sum(blocks.values()) <= SMALL_SCHEDULE:
        slots = F.broadcast(slots)
    placed = running_total(sizes, "source", F.col("size"), sum(r["n"] for r in totals.values()), "begin", ["doc_id"])
    return (placed.withColumn("block", F.floor(F.col("begin") / block_bytes)).withColumn("offset", F.col("begin") % block_bytes)
            .join(slots, ["source", "block"]).select("doc_id", "source", "block", "slot", "offset"))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 256 << 10) -> DataFrame:
    """``docs`` sorted into the order of the mix, with each document's ``slot`` in it.

    Files written from it follow each other in that order; a ``slot`` that ``docs`` has is replaced.
    """
    docs = docs.drop("slot")
    within = max(docs.columns, key=len) + "_"  # longer than any column's name, so it is a new one
    order = mixed(docs, weights, block_bytes).select("doc_id", "slot", F.col("offset").alias(within))
    return docs.join(order, "doc_id").orderBy("slot", within).drop(within)
