"""Collocations against a count of every phrase, on small made-up texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from balancebook.llm.collocations import Filters, collocations

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, min_count, absorbed, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            for n in (1, 2, 3):
                counts[lang or "und"].update(words[i:i + n] for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            if any(100 * b >= absorbed * a and p in (q[:2], q[1:]) for q, b in found.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    common = ["New", "york", "CITY", "of", "the", "Éa", "éa", "x-y", "a b", "zu"]
    text = lambda: "".join(rng.choice(common) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randrange(80)))
    return [(text(), rng.choice(["en", "en", "de", None])) for _ in range(300)] + [(None, "en"), ("", None), ("rare words only", "fr")]


@pytest.mark.parametrize("numbered", [1 << 20, 0])
def test_equals_a_count_of_every_phrase(spark, rows, numbered):
    made = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n int, word string")
    found = {tuple(r) for r in collocations(made, top=40, most_numbered=numbered).collect()}
    assert found == brute(rows, 10, 50, 40) and len(found) > 60
    assert collocations(made.limit(0)).count() == 0


@pytest.mark.parametrize("width, shard_bits", [(5, 2), (18, 4), (30, 0), (64, 3)])
def test_filters_read_back_and_merge_exactly(width, shard_bits):
    rng = np.random.default_rng(width)
    filters, total, cuts = Filters(width, shard_bits), Counter(), []
    for _ in range(3):
        words = [rng.integers(0, 1 << min(width, 4), 3000, dtype=np.uint64) * np.uint64(1 if width < 9 else 2 ** (width - 5)) for _ in range(3)]
        times = rng.integers(1, 400, 3000)
        for *phrase, n in zip(*words, times):
            total[tuple(map(int, phrase))] += int(n)
        cuts.append(filters.cuts(*filters.counted(filters.permuted(words), times)))
    merged = Counter()
    table = pa.Table.from_batches(cuts)
    for shard in set(table["shard"].to_pylist()):
        own = table.filter(pc.equal(table["shard"], shard))
        entries, times = filters.counted(*filters.read(own))
        for *phrase, n in zip(*filters.restored(entries), times):
            merged[tuple(map(int, phrase))] += int(n)
    assert merged == total


@pytest.mark.parametrize("width", [18, 30])
def test_filling_a_filter_takes_little_memory(width):
    rng, n = np.random.default_rng(width), 1 << 18
    filters = Filters(width, 2)
    words = [rng.integers(0, 40, n, dtype=np.uint64) for _ in range(3)]
    want = filters.counted(words, np.ones(n, np.int64))
    tracemalloc.start()
    entries, times = filters.counted(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [e.tolist() for e in entries] == [e.tolist() for e in want[0]] and times.tolist() == want[1].tolist()
    assert len(times) == len(set(zip(*(w.tolist() for w in words)))) and peak < 48 * n
