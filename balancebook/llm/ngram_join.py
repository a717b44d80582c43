"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The join is a T-occurrence search.  Two documents of similarity ``t`` share at least
``ceil(t * n)`` of the ``n`` n-grams of either one, so a partner must turn up in that many of a
document's inverted lists.  As in DivideSkip, the lists are divided by length: the short ones
are merged to find candidates, and the long ones, which a partner may only partly miss, are
never read through but probed by binary search.

* Lists of length one have no partner in them.  A document with too many of them leaves before
  any list is built; on ordinary text that is nearly every document.
* Documents with the same n-gram set are one entry of the index.
* Within a list, all entries are first compared with one leader.  Only entries that are then
  still in different components are paired, so a large group of near copies costs about as
  many comparisons as it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import connected_components, saved
from balancebook.llm.recurrence import Layout, in_chunks, layout_for, measure, with_recurrence
from balancebook.llm.words import window_hashes, word_hashes


def _shingle_sets(table: pa.Table, n: int) -> list[np.ndarray]:
    words, starts = word_hashes(table.column("text"), lower=True)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        size = min(n, b - a)
        sets.append(np.unique(window_hashes(words[a:b], size)) if size else np.zeros(0, np.uint64))
    return sets


def _flat(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64)


def _stored_sets(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]


def shingled(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its n-gram count and, where a partner is still possible, the sorted set."""

    def finish(table: pa.Table, counts: np.ndarray) -> pa.Table:
        sets = _shingle_sets(table, n)
        sizes = np.array([len(s) for s in sets], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        recurring = np.concatenate([[0], np.cumsum(counts > 1)])
        shared = recurring[ends[1:]] - recurring[ends[:-1]]
        keep = (sizes > 0) & (100 * shared >= percent * sizes)
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": pa.array(sizes),
                         "shingles": pa.array([s.tobytes() if k else None for s, k in zip(sets, keep)], pa.binary())})

    layout = layout_for(measure(docs, "text"))
    return with_recurrence(in_chunks(docs.select("doc_id", "text"), layout), layout,
                           lambda t: _flat(_shingle_sets(t, n)), finish,
                           "doc_id long, n_shingles long, shingles binary")


def short_lists(entries: DataFrame, percent: int, layout: Layout) -> DataFrame:
    """Per entry its set, the number of n-grams it alone has, and its shortest other inverted lists.

    ``n - ceil(t * n) + 1`` lists are enough: a partner missing from all of them would miss
    more n-grams than the similarity allows.  Lists are named by their n-gram's hash and
    ordered by length, then by hash, which is the same order for every entry.
    """

    def finish(table: pa.Table, counts: np.ndarray) -> pa.Table:
        sets, alone, lists, at = _stored_sets(table), [], [], 0
        for s in sets:
            length = counts[at:at + len(s)]
            at += len(s)
            short = np.lexsort((s, length))[:len(s) - -(-percent * len(s) // 100) + 1]
            alone.append(int((length < 2).sum()))
            lists.append(s[short[length[short] > 1]].view(np.int64))
        fits = [100 * (len(s) - a) >= percent * len(s) for s, a in zip(sets, alone)]
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": table.column("n_shingles"),
                         "alone": pa.array(alone, pa.int64()), "lists": pa.array(lists, pa.list_(pa.int64())),
                         "shingles": table.column("shingles")}).filter(pa.array(fits, pa.bool_()))

    return with_recurrence(in_chunks(entries, layout), layout, lambda t: _flat(_stored_sets(t)), finish,
                           "doc_id long, n_shingles long, alone long, lists array<long>, shingles binary")


def _possible(percent: int):
    """Whether two entries can still link if this is the first list that they share.

    All lists before it, the n-grams held alone among them, are then missing on the other side,
    so at most ``min(n - place, m - place)`` n-grams are shared.  A linked pair passes in the
    first list that it shares.
    """
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))


def _linked(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The pairs whose similarity reaches the threshold, by probing one set in the other."""
    sets = entries.select("doc_id", "shingles")
    both = (pairs.join(sets.toDF("u", "set_u"), "u").join(sets.toDF("v", "set_v"), "v"))

    def probe(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_u"), batch.column("set_v")):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)), key=len)
                place = np.minimum(np.searchsorted(many, few), len(many) - 1)
                common = int((many[place] == few).sum())
                keep.append(100 * common >= percent * (len(few) + len(many) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return both.select("u", "v", "set_u", "set_v").mapInArrow(probe, "u long, v long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs a unique long ``doc_id`` and ``text``; other columns are ignored.  A-Z are
    folded to lower case, words are split at ASCII white space, and a text of fewer than ``n``
    words is one n-gram.  Returns one row per document: ``doc_id``, ``n_shingles`` (size of
    its set; 0 for null texts and texts without words, which link with nothing) and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself included.
    An empty table gives an empty result.
    """
    sets = saved(shingled(docs, n, percent))
    members = sets.filter("shingles is not null").select("doc_id", F.sha2("shingles", 256).alias("same"))
    first = members.groupBy("same").agg(F.min("doc_id").alias("entry"))
    entries = saved(short_lists(sets.join(first.select(F.col("entry").alias("doc_id")), "doc_id", "left_semi"), percent,
                                layout_for(measure(sets, "shingles"))))

    post = (entries.select("doc_id", "n_shingles", "alone", F.posexplode("lists").alias("nth", "list"))
            .select("list", "doc_id", "n_shingles", (F.col("alone") + F.col("nth")).alias("place")))
    leader = (post.groupBy("list").agg(F.min(F.struct("place", "doc_id", "n_shingles")).alias("lead"), F.count("*").alias("k"))
              .filter("k > 1").select("list", F.col("lead.doc_id").alias("u"), F.col("lead.n_shingles").alias("n_a"),
                                      F.col("lead.place").alias("place_a")))
    led = post.toDF("list", "v", "n_b", "place_b").join(leader, "list").filter(F.col("u") != F.col("v")).filter(_possible(percent))
    near = saved(_linked(led.select("u", "v").distinct(), entries, percent))
    grouped = connected_components(near)

    placed = post.join(grouped, post.doc_id == grouped.node, "left").select(
        "list", "doc_id", "n_shingles", "place", F.coalesce("component", "doc_id").alias("part"))
    open_lists = placed.groupBy("list").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b").select("list")
    left = saved(placed.join(open_lists, "list", "left_semi"))
    x = left.toDF("list", "u", "n_a", "place_a", "part_a")
    y = left.toDF("list", "v", "n_b", "place_b", "part_b")
    across = x.join(y, (x.list == y.list) & (F.col("u") < F.col("v")) & (F.col("part_a") != F.col("part_b")) & _possible(percent))
    more = _linked(across.select("u", "v").distinct(), entries, percent)
    groups = connected_components(near.union(more))

    of_entry = first.join(groups, first.entry == groups.node, "left").select("same", F.coalesce("component", "entry").alias("component"))
    of_member = members.join(of_entry, "same").select("doc_id", "component")
    return (sets.select("doc_id", "n_shingles").join(of_member, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller ``doc_id``, directly or over others."""
    spare = similar_groups(docs, n, percent).filter("doc_id <> component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
