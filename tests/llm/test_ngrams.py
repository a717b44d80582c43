"""Similarity join and passage removal against brute force on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from balancebook.llm.ngram_join import keep_one_of_each_group, similar_groups
from balancebook.llm.repeated_spans import lengths, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def brute_groups(texts, n, percent):
    sets = {}
    for doc, text in texts.items():
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {d: d for d in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {d: (len(sets[d]), group[d]) for d in texts}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies with 0 to 8 changed words, exact copies, and odd ones."""
    rng = random.Random(5)
    fresh = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    out = {}
    for size, copies in ((150, 90), (60, 12), (400, 6)):
        base = [fresh() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for at in rng.sample(range(size), rng.randrange(9)):
                copy[at] = fresh()
            out[len(out)] = " ".join(copy)
    out |= {len(out) + i: t for i, t in enumerate(
        [None, "", " \t\n", "one", "One", "one two", "one\x0btwo", "é ü", "É ü", out[0].upper(), "a b c " * 40, "a b c " * 41])}
    return out


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, texts, n, percent):
    rows = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(rows, n, percent).collect()}
    assert got == brute_groups(texts, n, percent)


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = spark.createDataFrame([(3, "a b c d e f", 1), (1, "a b c d e f", 2), (2, None, None), (4, None, 5)],
                                 "doc_id long, text string, list int")
    assert sorted(map(tuple, keep_one_of_each_group(rows).collect())) == [(1, "a b c d e f", 2), (2, None, None), (4, None, 5)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(none).collect() == []
    assert without_repeated_passages(none).collect() == []


def test_levels_double():
    assert lengths(35, 16) == [18, 35] and lengths(35, 5) == [5, 9, 18, 35] and lengths(3, 16) == [3]
    assert all(b <= 2 * a for a, b in zip(lengths(50, 4), lengths(50, 4)[1:]))


@pytest.mark.parametrize("window,first", [(35, 16), (10, 2), (3, 3)])
def test_removed_words_equal_brute_force(spark, texts, window, first):
    texts = dict(texts)
    texts[1000] = "start " + " ".join(words(texts[0])[20:80]) + " end"
    seen = Counter(tuple(words(t)[i:i + window]) for t in texts.values() for i in range(len(words(t)) - window + 1))
    want = {}
    for d, t in texts.items():
        w = words(t)
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        want[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    rows = spark.createDataFrame([(d, t, b"") for d, t in texts.items()], "doc_id long, text string, marks binary")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(rows, window, first).collect()}
    assert got == want
