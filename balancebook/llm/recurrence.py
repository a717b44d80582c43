"""How often each hash occurs in a whole corpus, told back to the documents that hold it.

Documents are dealt into chunks of a few megabytes.  Each chunk sends its distinct hashes,
already counted, to shards that each own a range of hash values; a shard adds the counts of
all chunks and answers each chunk in the order it asked.  A hash that is in a third of all
documents reaches its shard once per chunk, and no list of documents is ever built.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
MOST = 65535


@dataclass(frozen=True)
class Layout:
    """Number of document chunks and of hash shards, both in proportion to the input."""

    chunks: int
    shards: int


def layout_for(n_bytes: int) -> Layout:
    return Layout(max(1, -(-n_bytes // CHUNK_BYTES)), max(1, -(-n_bytes // SHARD_BYTES)))


def measure(df: DataFrame, column: str) -> int:
    """Total bytes of a text or binary column."""
    return int(df.select(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0])


def in_chunks(df: DataFrame, layout: Layout, key: str = "doc_id") -> DataFrame:
    return df.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(layout.chunks)).cast("int"))


def _edges(shards: int) -> np.ndarray:
    """First hash of each shard but the first one."""
    return np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)


def _ordered(table: pa.Table, key: str) -> pa.Table:
    return table.sort_by(key)


def with_recurrence(chunked: DataFrame, layout: Layout, hashes: Callable[[pa.Table], np.ndarray],
                    finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str,
                    key: str = "doc_id", exact: bool = False) -> DataFrame:
    """Run ``finish(rows, counts)`` on every chunk of documents.

    ``hashes(rows)`` gives the 64-bit hashes of a chunk's rows, which arrive in order of
    ``key``; ``counts`` has for each of them how often it occurs in the whole corpus, at most
    65,535.  Without ``exact``, shards compare 32 bits besides the range they own: a rare hash
    may then count as recurring, but a recurring one is never missed.
    """
    edges, shards = _edges(layout.shards), layout.shards
    width = np.uint64 if exact else np.uint32

    def ask(table: pa.Table) -> pa.Table:
        chunk = table.column("chunk")[0].as_py()
        found, times = np.unique(hashes(_ordered(table, key)), return_counts=True)
        at = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
        times = np.minimum(times, MOST).astype(np.uint16)
        rows = [(s, found[at[s]:at[s + 1]].astype(width).tobytes(), times[at[s]:at[s + 1]].tobytes())
                for s in range(shards) if at[s] < at[s + 1]]
        return pa.table({"shard": pa.array([r[0] for r in rows], pa.int32()),
                         "asker": pa.array([chunk] * len(rows), pa.int32()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary()),
                         "times": pa.array([r[2] for r in rows], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_buffer(), width) for x in table.column("hashes")]
        times = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in table.column("times")])
        flat = np.concatenate(asked)
        order = np.argsort(flat)
        ranked = flat[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        total = np.minimum(np.add.reduceat(times[order].astype(np.int64), np.flatnonzero(new)), MOST)
        told = np.empty(len(flat), np.uint16)
        told[order] = total[np.cumsum(new) - 1]
        ends = np.cumsum([len(x) for x in asked])
        return pa.table({"shard": table.column("shard"), "asker": table.column("asker"),
                         "totals": pa.array([told[e - len(x):e].tobytes() for x, e in zip(asked, ends)], pa.binary())})

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _ordered(table, key)
        own = hashes(table)
        if len(own) == 0:
            return finish(table, np.zeros(0, np.uint16))
        _, place = np.unique(own, return_inverse=True)
        parts = answers.sort_by("shard").column("totals")
        return finish(table, np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in parts])[place])

    answers = (chunked.groupBy("chunk").applyInArrow(ask, "shard int, asker int, hashes binary, times binary")
               .groupBy("shard").applyInArrow(answer, "shard int, asker int, totals binary"))
    return (chunked.groupBy("chunk").cogroup(answers.groupBy("asker"))
            .applyInArrow(lambda docs, told: settle(docs, told), schema))
