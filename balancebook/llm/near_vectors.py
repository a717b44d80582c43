"""Near copies among embeddings, found with an inverted multi-index.

Each half of a vector has its own codebook; the pairs of their codes form a grid of cells, far
more than either codebook has entries.  A vector visits cells in order of the summed distance of
its halves to the cells' codes, the multi-sequence order, until nearly every vector at the
threshold would have been met.  How many cells that takes is measured on vectors made to lie
exactly at the threshold.  Neighbouring cells form regions, as large as a task can hold.  A vector
is sent once to each region where it visits a cell, so what is sent grows with the number of
regions and not with that of cells.  What is met there is verified by its cosine.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import connected_components, saved

# Most bytes of vectors (4 a component) that a task compares with as many others at once.
BLOCK_BYTES = 16 << 20
# Regions there are at least, so that small tables are searched by several tasks.
FEWEST_REGIONS = 8
# Codes there are at most for each half; their pairs outnumber the regions of a hundred million vectors.
MOST_CODES = 64


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    x = x.astype(np.float64)
    x /= np.maximum(np.abs(x).max(1, initial=0, keepdims=True), 1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _rows(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors from the bytes that they are sent as, in the precision that they came in."""
    data = b"".join(v.as_buffer() for v in column)
    return np.frombuffer(data, np.float32 if len(data) == 4 * size * len(column) else np.float64).reshape(-1, size)


def _nearest_codes(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each code."""
    return (x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1)


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    codes = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = _nearest_codes(x, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, own, x)
        many = np.bincount(own, minlength=len(codes))[:, None]
        codes = np.where(many > 0, sums / np.maximum(many, 1), codes)
    return codes


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how many cells a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def visited(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each row, nearest first.

        In order of distance, the cell at places (i, j) comes after all (i + 1) (j + 1) - 1 cells
        at lower places, so only places with a product of at most ``visits`` can be among them.
        """
        half = x.shape[1] // 2
        a, b = _nearest_codes(x[:, :half], self.first), _nearest_codes(x[:, half:], self.second)
        order_a, order_b = a.argsort(1), b.argsort(1)
        i, j = np.array([(i, j) for i in range(a.shape[1]) for j in range(min(b.shape[1], visits // (i + 1)))]).T
        far = np.take_along_axis(a, order_a, 1)[:, i] + np.take_along_axis(b, order_b, 1)[:, j]
        near = far.argsort(1, kind="stable")[:, :visits]
        return order_a[np.arange(len(x))[:, None], i[near]] * len(self.second) + order_b[np.arange(len(x))[:, None], j[near]]


def fit_index(sample: np.ndarray, n_vectors: int, threshold: float, recall: float) -> MultiIndex:
    """Codebooks from a sample, with 200 vectors to a cell or more, and the visits that ``recall`` takes."""
    rng = np.random.default_rng(7)
    k = int(min(MOST_CODES, max(2, round((n_vectors / 200) ** 0.5))))
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng))
    x = sample[:2000]
    aside = rng.standard_normal(x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = index.visited(threshold * x + (1 - threshold ** 2) ** 0.5 * aside, 1)
    cells = len(index.first) * len(index.second)
    visits = 1
    while visits < cells and (index.visited(x, visits) == partner).any(1).mean() < recall:
        visits = min(cells, visits * 2)
    return MultiIndex(index.first, index.second, visits)


def _spanning(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the pairs do, one per node at most."""
    nodes, flat = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = flat[:len(u)], flat[len(u):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, label[a], label[b])
        np.minimum.at(new, label[b], label[a])
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_copies(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999, sample_size: int = 20_000) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` needs a unique long ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, zero, or hold null or non-finite components link with nothing.  Vectors of
    different lengths are searched apart, one length after the other.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest reachable ``vec_id`` and ``kept`` marks that vector.  Only
    the codebooks are fitted on a sample (``sample_size`` different vectors); every vector is
    indexed and searched.  ``recall`` holds for pairs right at the threshold; closer ones are
    found more surely.  An empty table gives an empty result.
    """
    length = F.coalesce(F.greatest(F.size("embedding"), F.lit(0)), F.lit(0))
    sizes = [r["n"] for r in vectors.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").collect()]
    parts = [_of_one_length(vectors.filter(length == n), n, threshold, recall, sample_size) for n in sizes if n]
    return reduce(DataFrame.union, parts, _unlinked(vectors.filter(length == 0)))


def _unlinked(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))


def _of_one_length(vectors: DataFrame, size: int, threshold: float, recall: float, sample_size: int) -> DataFrame:
    """``near_copies`` of vectors that all have ``size`` components."""
    def usable(batches):
        for batch in batches:
            sent, same = [], []
            for value in batch.column("embedding"):
                x = value.values.to_numpy(zero_copy_only=False) if value.is_valid and value.values.null_count == 0 else np.zeros(size)
                ok = np.isfinite(x).all() and x.any()
                sent.append(x.tobytes() if ok else None)
                same.append(hashlib.sha256(_unit(x[None]).tobytes()).hexdigest() if ok else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(sent, pa.binary()), pa.array(same, pa.string())],
                                             ["vec_id", "vector", "same"])

    vectors = saved(vectors.select("vec_id", "embedding").mapInArrow(usable, "vec_id long, vector binary, same string"))
    copies = vectors.filter("same is not null").groupBy("same").agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies"))
    entries = saved(copies.join(vectors.select(F.col("vec_id").alias("entry"), "vector"), "entry").select("entry", "copies", "vector", "same"))
    n_entries = entries.count()
    if n_entries == 0:
        return _unlinked(vectors)
    sample = entries.select("vector", "same").orderBy("same").limit(sample_size).toArrow()
    index = fit_index(_unit(_rows(sample["vector"], size)), n_entries, threshold, recall)
    visits, n_cells = index.visits, len(index.first) * len(index.second)
    block = max(1, BLOCK_BYTES // (4 * size))
    n_regions = min(n_cells, max(FEWEST_REGIONS, -(-n_entries // block)))

    def regions(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                own = batch.slice(a, 256)
                near = index.visited(_unit(_rows(own.column("vector"), size)), visits) * n_regions // n_cells
                met = np.zeros((len(near), n_regions), bool)
                met[np.arange(len(near))[:, None], near] = True
                ends = np.concatenate([[0], np.cumsum(met.sum(1))]).astype(np.int32)
                visited = pa.ListArray.from_arrays(ends, met.nonzero()[1].astype(np.int32))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in ("entry", "copies", "vector")), pa.array(near[:, 0].astype(np.int32)), visited],
                                                 ["entry", "copies", "vector", "home", "regions"])

    searched = saved(entries.select("entry", "copies", "vector").mapInArrow(
        regions, "entry long, copies long, vector binary, home int, regions array<int>"))
    # Crowded regions are split: members and visitors each into blocks, every block meeting every other.
    load = (searched.select("home", F.explode("regions").alias("region")).groupBy("region")
            .agg(F.count("*").alias("visitors"), F.count_if(F.col("home") == F.col("region")).alias("members")).filter("members > 0")
            .select("region", F.ceil(F.col("visitors") / block).alias("rows"), F.ceil(F.col("members") / block).alias("columns")))
    at = lambda n: F.pmod(F.xxhash64("entry"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    visitors = (searched.select("entry", "copies", "vector", "home", F.explode("regions").alias("region")).join(F.broadcast(load), "region")
                .select("region", at("rows").alias("row"), every("columns").alias("column"), "entry", "copies", "vector", "home"))
    members = (searched.withColumn("region", F.col("home")).join(F.broadcast(load), "region")
               .select("region", every("rows").alias("row"), at("columns").alias("column"), "entry", "copies", "vector", "regions")
               .toDF("region", "row", "column", "entry", "copies", "vector", "regions"))
    # Single precision decides all but the cosines that are this close to the threshold.
    unsure = (size + 8) * 2.0 ** -23

    def compare(visiting: pa.Table, there: pa.Table) -> pa.Table:
        none = pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        if not visiting.num_rows or not there.num_rows:
            return none
        x_sent, y_sent = _rows(visiting["vector"], size), _rows(there["vector"], size)
        x, y = (np.concatenate([_unit(sent[a:a + 4096]).astype(np.float32) for a in range(0, len(sent), 4096)]) for sent in (x_sent, y_sent))
        x_id, y_id = visiting["entry"].to_numpy(), there["entry"].to_numpy()
        x_times, y_times, home = visiting["copies"].to_numpy(), there["copies"].to_numpy(), visiting["home"].to_numpy()
        y_visits = np.zeros((len(y), n_regions), bool)
        visited = there["regions"].combine_chunks()
        y_visits[np.repeat(np.arange(len(y)), visited.value_lengths()), visited.flatten()] = True
        counts, met_by, us, vs = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), [], []
        step = max(1, (1 << 22) // len(y))
        for a in range(0, len(x), step):
            near = x[a:a + step] @ y.T
            i, j = np.divmod(np.flatnonzero(near >= threshold - unsure), len(y))
            linked = x_id[a + i] != y_id[j]
            close = np.flatnonzero(linked & (near[i, j] < threshold + unsure))
            for b in range(0, len(close), 4096):
                some = close[b:b + 4096]
                linked[some] = (_unit(x_sent[a + i[some]]) * _unit(y_sent[j[some]])).sum(1) >= threshold
            i, j = a + i[linked], j[linked]
            if not len(i):
                continue
            counts += np.bincount(i, y_times[j], len(x)).astype(np.int64)
            # A member that doesn't visit the visitor's own region never meets it there: it counts the link here.
            met_by += np.bincount(j, np.where(y_visits[j, home[i]], 0, x_times[i]), len(y)).astype(np.int64)
            u, v = _spanning(x_id[i], y_id[j])
            us.append(u)
            vs.append(v)
        if not us:
            return none
        u, v = _spanning(np.concatenate(us), np.concatenate(vs))
        ids, counts = np.concatenate([x_id, y_id]), np.concatenate([counts, met_by])
        some = counts > 0
        return pa.table({"u": np.concatenate([ids[some], u]), "v": np.concatenate([ids[some], v]),
                         "links": np.concatenate([counts[some], np.zeros(len(u), np.int64)])})

    keys = ["region", "row", "column"]
    met = saved(visitors.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(compare, "u long, v long, links long"))
    links = met.groupBy("u").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select("u", "v"))
    of_entry = (copies.join(links, copies.entry == links.u, "left").join(groups, copies.entry == groups.node, "left")
                .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "entry").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id", "same").join(of_entry, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
