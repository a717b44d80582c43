"""Phrases whose words occur together far more often than their parts would by chance.

Phrases are counted in counting quotient filters.  Words become small numbers; a phrase packs
two or three of them, and an invertible permutation spreads the packed phrases evenly.  A sorted
filter stores the leading bits of its entries (the quotient) as run lengths and all other bits
(the remainder) as they are, so every phrase can be read back and no two are ever confused.
Tasks fill filters from the texts, cut them by quotient and send each cut to its shard, where
sorted filters merge into one.  A phrase that is in every text reaches its shard once per filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.components import saved
from balancebook.llm.words import mix, word_hashes

BREAKS = "[.,;:!?\n-\r]"
SLICE_BYTES = 1 << 20
FILTER_ENTRIES = 1 << 21
SHARD_ENTRIES = 1 << 21
# Most words that are numbered in a table sent to every task (8 bytes each).  A larger
# vocabulary goes by its 64-bit codes instead, which need no table but make wider entries.
MOST_NUMBERED_WORDS = 1 << 23


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Lower-cased pieces between sentence marks, by language, a few megabytes at a time."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            ends, at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
            while at < len(texts):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES)))
                yield lang.as_py(), pc.split_pattern_regex(pc.ascii_lower(texts[at:stop]), BREAKS).flatten()
                at = stop


def _codes(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Codes of a language's words from the words' hashes."""
    own = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
    return mix(hashes ^ np.uint64(own))


def vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """``lang``, ``word``, ``code`` and number ``n`` of occurrences of every word, and the codes' seed.

    No two entries share a code: on a clash, all codes are made anew from another seed.
    """
    for seed in count():
        def words(batches, seed=seed):
            for lang, pieces in _pieces(batches):
                found = pc.value_counts(pc.split_pattern_regex(pieces, "[ \t]+").flatten())
                found = found.filter(pc.greater(pc.binary_length(found.field("values")), 0))
                codes = _codes(word_hashes(found.field("values"), seed=seed)[0], lang)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), found.field("values"), pa.array(codes.view(np.int64)),
                     found.field("counts")], ["lang", "word", "code", "n"])

        found = texts.mapInArrow(words, "lang string, word string, code long, n long")
        entry = F.struct("lang", "word")
        codes = saved(found.groupBy("code").agg(F.sum("n").alias("n"), F.min(entry).alias("entry"), F.max(entry).alias("other")))
        if codes.filter("entry <> other OR code = 0").isEmpty():
            return codes.select("entry.lang", "entry.word", "code", "n"), seed


class Filters:
    """Packs, sorts, cuts and merges the counts of phrases of up to three words of ``width`` bits each."""

    def __init__(self, width: int, shard_bits: int):
        self.width, self.shard_bits = width, min(shard_bits, width)
        self.mask = np.uint64((1 << width) - 1)

    def _shift(self, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        return mix(second ^ mix(third + np.uint64(1)))

    def permuted(self, words: list[np.ndarray]) -> list[np.ndarray]:
        """Move the first word by an amount that the others determine."""
        return [(words[0] + self._shift(*words[1:])) & self.mask, *words[1:]]

    def restored(self, entries: list[np.ndarray]) -> list[np.ndarray]:
        return [(entries[0] - self._shift(*entries[1:])) & self.mask, *entries[1:]]

    def counted(self, entries: list[np.ndarray], times: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
        """Sort entries and add up the counts of equal ones; without ``times`` each entry counts once.

        As many words as fit share a 64-bit key, so that only keys are held while they are sorted.
        """
        keys, each = [], 64 // self.width
        for i in range(0, 3, each):
            key = entries[i]
            for more in entries[i + 1:i + each]:
                key = key << np.uint64(self.width) | more
            keys.append(key)
        del entries, key
        if times is None and len(keys) == 1:
            keys[0] = np.sort(keys[0])
        else:
            order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
            keys = [key[order] for key in keys]
            times = None if times is None else times[order]
            del order
        new = np.zeros(len(keys[0]), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
        first = np.flatnonzero(new)
        if times is None:
            times = np.diff(first, append=len(new))
        elif len(first):
            times = np.add.reduceat(times, first)
        entries = []
        for key in keys:
            held = min(each, 3 - len(entries))
            entries += [key[first] >> np.uint64(self.width * place) & self.mask for place in reversed(range(held))]
        return entries, times

    def cuts(self, entries: list[np.ndarray], times: np.ndarray) -> pa.RecordBatch:
        """One row per shard of a sorted filter: quotients as run lengths, remainders and counts as bytes."""
        free = self.width - self.shard_bits
        shards = (entries[0] >> np.uint64(free)).astype(np.int64)
        edges = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]])) if len(shards) else [0]
        rows = []
        for lo, hi in zip(edges[:-1], edges[1:]):
            own = entries[0][lo:hi] & np.uint64((1 << free) - 1)
            spare = free - min(free, int(hi - lo).bit_length())
            runs = np.zeros((hi - lo) + (1 << (free - spare)), np.uint8)
            runs[(own >> np.uint64(spare)).astype(np.int64) + np.arange(hi - lo)] = 1
            many = times[lo:hi]
            rows.append((int(shards[lo]), int(hi - lo), np.packbits(runs).tobytes(), _cut_bytes(own & np.uint64((1 << spare) - 1), spare),
                         _cut_bytes(entries[1][lo:hi], self.width), _cut_bytes(entries[2][lo:hi], self.width),
                         np.minimum(many, 255).astype(np.uint8).tobytes(), many[many >= 255].tobytes()))
        columns = list(zip(*rows)) or [()] * len(CUT_TYPES)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, CUT_TYPES.values())], list(CUT_TYPES))

    def read(self, cuts: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Entries and counts of all cuts of one shard, one after the other."""
        free, parts = self.width - self.shard_bits, []
        for shard, n, runs, rest, second, third, few, many in zip(*[c.to_pylist() for c in cuts.select(list(CUT_TYPES)).columns]):
            spare = free - min(free, n.bit_length())
            quotient = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8))) - np.arange(n)
            first = (np.uint64(shard) << np.uint64(free)) | quotient.astype(np.uint64) << np.uint64(spare) | _whole(rest, spare, n)
            times = np.frombuffer(few, np.uint8).astype(np.int64)
            times[times == 255] = np.frombuffer(many, np.int64)
            parts.append((first, _whole(second, self.width, n), _whole(third, self.width, n), times))
        first, second, third, times = (np.concatenate(c) for c in zip(*parts))
        return [first, second, third], times


CUT_TYPES = {"shard": pa.int64(), "entries": pa.int64(), "runs": pa.binary(), "rest": pa.binary(), "second": pa.binary(),
             "third": pa.binary(), "times": pa.binary(), "large_times": pa.binary()}
_CUT_SCHEMA = "shard long, entries long, runs binary, rest binary, second binary, third binary, times binary, large_times binary"


def _cut_bytes(values: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each value in whole bytes, all first bytes first."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].T).tobytes()


def _whole(data: bytes, bits: int, n: int) -> np.ndarray:
    values = np.zeros((n, 8), np.uint8)
    values[:, :-(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(-(-bits // 8), n).T
    return values.view("<u8").ravel()


def _phrases(pieces: pa.Array, lang: str, seed: int, numbered: np.ndarray | None) -> list[np.ndarray]:
    """First, second and third word (0 for none) of all phrases of two and three known words."""
    hashes, begins = word_hashes(pieces, seed=seed)
    ids = _codes(hashes, lang)
    if numbered is not None:
        place = np.minimum(np.searchsorted(numbered, ids), len(numbered) - 1)
        ids = np.where(numbered[place] == ids, place + 1, 0).astype(np.uint64)
    linked = ids[:-1] != 0
    linked &= ids[1:] != 0
    inner = begins[1:-1]
    linked[inner[(inner > 0) & (inner < len(ids))] - 1] = False
    two, three = np.flatnonzero(linked), np.flatnonzero(linked[:-1] & linked[1:])
    return [np.concatenate([ids[two], ids[three]]), np.concatenate([ids[two + 1], ids[three + 1]]),
            np.concatenate([np.zeros(len(two), np.uint64), ids[three + 2]])]


def phrase_counts(texts: DataFrame, words: DataFrame, seed: int, min_count: int,
                  most_numbered: int = MOST_NUMBERED_WORDS) -> DataFrame:
    """Codes ``first``, ``second``, ``third`` (0 for none) and count ``a`` of all phrases that occur ``min_count`` times."""
    spark = texts.sparkSession
    common = words.filter(F.col("n") >= min_count)
    known, total = common.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    numbered = None
    if 0 < known <= most_numbered:
        numbered = spark.sparkContext.broadcast(np.sort(common.select("code").toArrow()["code"].to_numpy().view(np.uint64)))
    shard_bits = max(0, (2 * total // SHARD_ENTRIES).bit_length())
    filters = Filters(64 if numbered is None else known.bit_length(), shard_bits)
    entries_at_once = max(FILTER_ENTRIES, 16 << shard_bits)

    def fill(batches):
        waiting, n = [], 0
        table = None if numbered is None else numbered.value
        narrow = np.uint32 if filters.width <= 32 else np.uint64

        def emptied():
            words = [np.concatenate(c).astype(np.uint64) for c in zip(*waiting)]
            waiting.clear()
            return filters.cuts(*filters.counted(filters.permuted(words)))

        for lang, pieces in _pieces(batches):
            waiting.append([word.astype(narrow) for word in _phrases(pieces, lang, seed, table)])
            n += len(waiting[-1][0])
            if n >= entries_at_once:
                yield emptied()
                n = 0
        if n:
            yield emptied()

    def merge(cuts: pa.Table) -> pa.Table:
        entries, times = filters.counted(*filters.read(cuts))
        often = times >= min_count
        found = filters.restored([e[often] for e in entries])
        if numbered is not None:
            codes = np.concatenate([np.zeros(1, np.uint64), numbered.value])
            found = [codes[f.astype(np.int64)] for f in found]
        return pa.table([*[pa.array(f.view(np.int64)) for f in found], pa.array(times[often])], ["first", "second", "third", "a"])

    return texts.mapInArrow(fill, _CUT_SCHEMA).groupBy("shard").applyInArrow(merge, "first long, second long, third long, a long")


def _cut(k: int, left: str, right: str) -> F.Column:
    """Score of a phrase cut after ``k`` words, exactly: a count has at most 14 digits, a product of two 29."""
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    return F.struct(F.call_function("div", million * (exact("a") * exact("a")), exact(left) * exact(right)).alias("score"),
                    F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 most_numbered: int = MOST_NUMBERED_WORDS) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by how closely their words belong together.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  Case is folded for A-Z.  A
    phrase doesn't reach across sentence marks or line ends.  It must occur ``min_count`` times
    (``a``).  Where it is cut into a part that occurs ``l`` times and one that occurs ``r`` times,
    the score is floor(1000000 a a / (l r)); its weakest cut counts.  A phrase goes if a longer
    one holds it in ``absorbed_percent`` of its occurrences.  ``n`` is the language's number of
    words.  Null texts are empty and a null language is ``und``; repeated rows count each time; ties
    are in order of ``a`` descending, then the phrase.  An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words, seed = vocabulary(texts)
    phrases = saved(phrase_counts(texts, words, seed, min_count, most_numbered))
    common = words.filter(F.col("n") >= min_count)

    def named(place: str) -> DataFrame:
        return common.select(F.col("code").alias(place), F.struct("lang", "word", F.col("n").alias("f")).alias(f"{place}_word"))

    pairs = phrases.filter("third = 0").drop("third").join(named("first"), "first").join(named("second"), "second")
    pairs = saved(pairs.select("first", "second", "a", F.col("first_word.lang").alias("lang"), F.col("first_word.word").alias("w1"),
                               F.col("second_word.word").alias("w2"), F.col("first_word.f").alias("f1"), F.col("second_word.f").alias("f2")))
    triples = phrases.filter("third <> 0")
    heads = pairs.select("first", "second", "lang", "w1", "w2", "f1", F.col("a").alias("f12"))
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("w2").alias("w3"),
                         F.col("f2").alias("f3"), F.col("a").alias("f23"))
    longer = triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
    longer = longer.groupBy("first", "second").agg(F.max("a").alias("inside"))
    alone = pairs.join(longer, ["first", "second"], "left").filter(
        F.coalesce(100 * F.col("inside") < absorbed_percent * F.col("a"), F.lit(True)))

    one = alone.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", _cut(1, "f1", "f2").alias("cut"))
    two = triples.join(heads, ["first", "second"]).join(tails, ["second", "third"]).select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.least(_cut(1, "f1", "f23"), _cut(2, "f12", "f3")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = one.union(two).withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
