"""Packing of encoded documents into training sequences of a fixed length with little padding.

Sequences are filled one at a time by minimum bin slack: subset sums of the lengths still
available, held as bits of one number, give the fullest combination that fits with the longest
remaining piece.  Pieces of equal length are alike, so the search runs on the number of pieces
of each length, a table no longer than a sequence, and each combination is used as often as the
pieces last.  Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import saved
from balancebook.llm.ordering import running_total
from balancebook.llm.tokens import Encoder, read_vocabulary


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest combination of available lengths that has the longest one in it."""
    longest = max(counts)
    room = capacity - longest
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        many = min(counts[length] - (length == longest), room // length)
        part = 1
        while many > 0 and not reach >> room:
            use = min(part, many)
            steps.append((length, use, reach))
            reach = (reach | reach << use * length) & mask
            many, part = many - use, 2 * part
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, use, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + use
            total -= use * length
    return chosen


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """All sequences as (pieces of each length, number of such sequences)."""
    left, out = dict(counts), []
    while left:
        chosen = fullest(left, capacity)
        times = min(left[x] // n for x, n in chosen.items())
        out.append((chosen, times))
        for x, n in chosen.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
    return out


def encoded_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
                   vocabulary: str | None = None) -> DataFrame:
    """Encode documents, close each with ``end_id`` and cut those over ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, if asked for, ``ids`` (packed little-endian 16-bit numbers).
    The first piece of a cut document takes the remainder; the others are full.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches):
        encoder = Encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.ids(text.as_py())
                ids.append(end_id)
                ids = np.array(ids, np.uint32)
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[a:b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own.tobytes()), own.astype("<u2").tobytes() if with_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(arrays[:5 + with_ids], _PIECE[:5 + with_ids])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]


def _places(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go, sorted by length and first piece, and the number of sequences.

    Rows hold the length, the first piece that the row is for, the pieces of this length in each
    sequence, the first sequence, and the offset of the first of them in a sequence.
    """
    table, used, sequence = [], dict.fromkeys(counts, 0), 0
    for chosen, times in combinations(counts, capacity):
        offset = 0
        for length in sorted(chosen, reverse=True):
            table.append((length, used[length], chosen[length], sequence, offset))
            used[length] += chosen[length] * times
            offset += length * chosen[length]
        sequence += times
    return np.array(sorted(table), np.int64).reshape(-1, 5), sequence


def _look_up(table: np.ndarray, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the ``nth`` piece of a length."""
    row = table[np.searchsorted((table[:, 0] << 44) + table[:, 1], (length << 44) + nth, "right") - 1]
    turn, inside = np.divmod(nth - row[:, 1], row[:, 2])
    return row[:, 3] + turn, row[:, 4] + inside * length


_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def packed(docs: DataFrame, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
           vocabulary: str | None = None) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as the search finds.

    ``docs`` needs a unique long ``doc_id`` and ``text``; other columns are ignored.  Returns the
    columns of ``encoded_pieces`` with ``sequence_id`` and ``offset``, the piece's place in its
    sequence; pieces follow each other without gaps.  A null or empty text is a single
    ``end_id``.  An empty table gives an empty result.
    """
    pieces = saved(encoded_pieces(docs, capacity, end_id, with_ids, vocabulary))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table, _ = _places(counts, capacity)

    def place(batches):
        for batch in batches:
            sequence, offset = _look_up(table, *(batch.column(c).to_numpy() for c in ("length", "nth")))
            own = [c for c in batch.schema.names if c != "nth"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, own), pa.array(sequence), pa.array(offset)], [*own, "sequence_id", "offset"])

    light = pieces.drop("ids")
    numbered = running_total(light, "length", F.lit(1).cast("long"), sum(counts.values()), "nth", ["doc_id", "piece"])
    placed = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "nth").mapInArrow(place, _PLACED)
    return placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]) if with_ids else placed


def packed_in_order(docs: DataFrame, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
                    vocabulary: str | None = None, slots: int = 64) -> DataFrame:
    """Like ``packed``, with ``sequence_id`` following the order of the documents' long ``slot``.

    Each stretch of ``slots`` slots is packed by itself and its sequences are shuffled, so any
    range of sequences has the mix of the documents around it.  A task holds one stretch without
    its ids; one row per stretch reaches the driver.
    """
    pieces = saved(encoded_pieces(docs, capacity, end_id, with_ids, vocabulary))
    stretch = docs.select("doc_id", F.floor(F.col("slot") / slots).alias("stretch"))

    def place(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        own = own.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        length = own.column("length").to_numpy()
        values, first, many = np.unique(length, return_index=True, return_counts=True)
        table, n = _places(dict(zip(values.tolist(), many.tolist())), capacity)
        sequence, offset = _look_up(table, length, np.arange(len(length)) - np.repeat(first, many))
        shuffled = np.random.default_rng(key[0].as_py()).permutation(n)
        return own.append_column("sequence_id", pa.array(shuffled[sequence])).append_column("offset", pa.array(offset))

    placed = saved(pieces.drop("ids").join(stretch, "doc_id").select("doc_id", "piece", "start", "length", "ids_crc32", "stretch")
                   .groupBy("stretch").applyInArrow(place, _PLACED.replace("sequence_id", "stretch long, sequence_id")))
    sizes = sorted(placed.groupBy("stretch").agg(F.max("sequence_id") + 1).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    first = docs.sparkSession.createDataFrame([(k, b) for (k, _), b in zip(sizes, before)], "stretch long, first long")
    placed = placed.join(F.broadcast(first), "stretch").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("sequence_id")).alias("sequence_id"), "offset")
    return placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]) if with_ids else placed
