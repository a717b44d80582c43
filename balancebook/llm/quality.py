"""Document quality by weak supervision: simple rules vote, and their accuracies are learned.

Every rule votes for a document, against it, or abstains.  Expectation-maximisation estimates
from the votes alone how often each rule votes either way on good and on bad documents, and the
posterior probability of being good decides, so that one odd measure doesn't lose a document.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import saved

SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ("the be to of and that have with in is der die und den von zu das mit ein ist "
                  "de la le et les des en un que el y los una por se no est pour").split()
#: Those of the other languages that ``language`` names; a text counts by the list it holds most of.
OTHER_FUNCTION_WORDS = {name: words.split() for name, words in {
    "nl": "de het een en van in is dat op te zijn met voor niet aan er",
    "sv": "och att det som en på är av för med till den har inte om ett",
    "da": "og at det som en på er af for med til den har ikke de et",
    "no": "og at det som en på er av for med til den har ikke de et",
    "is": "og að er á sem til við um með en það var fyrir ekki af hann",
    "it": "di che e la il un a per in è non una sono del si con",
    "pt": "de que e o a do da em um para com não uma os no se",
    "ro": "și de în la a o cu pe un care nu din este să se că",
    "ca": "de la i el que a en un per les amb del els no una és",
    "ru": "и в не на что с по как это к а но из у от за",
    "uk": "і в не на що з та до як у це за але від про й",
    "pl": "i w nie na z się że do to jest o jak po ale od za",
    "cs": "a v se na je že to s z do i o jako pro by ale",
    "sk": "a v sa na je že to s z do aj o ako pre by ale",
    "bg": "и на в да се за от не са с е по като до това че",
    "sr": "и у је да се на за су од са не о као из који али",
    "sr-Latn": "i u je da se na za su od sa ne o kao iz koji ali",
}.items()}
#: Measure, at most this for a vote in favour, at least this for a vote against.
LOW_IS_GOOD = {
    "symbols_per_word": (0.05, 0.2),
    "marks_per_word": (0.1, 0.5),
    "repeated_share": (0.2, 0.4),
    "repeated_lines": (0.1, 0.3),
    "word_length": (6.5, 7.5),
    "missing_function_words": (0.556, 0.625),
}


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` with counts over the whole text; a null text has no words.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines`` among them that equal an earlier
    one; ``n_repeat_words``, words in three-word windows found twice or more in the text;
    ``n_marks``, exclamation and question marks; ``n_function_words``, different common
    function words of the language that has most of them in the text.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = docs.select("doc_id", text.alias("whole"), F.btrim(text, F.lit(SPACES)).alias("body"))
    split = trimmed.select("doc_id", "whole", "body", F.split("body", SPACE_PATTERN).alias("words"))
    # Lines are compared as they stand: trimming the text would change its first and last one.
    lines = F.filter(F.split("whole", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    lists = [FUNCTION_WORDS, *OTHER_FUNCTION_WORDS.values()]
    counted = split.select(
        "doc_id", F.when(F.col("body") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("body", SYMBOLS).alias("n_symbols"), _count("body", "!?").alias("n_marks"), lines.alias("lines"),
        F.array_intersect("words", _literals(sorted({w for words in lists for w in words}))).alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    # A window's hash and place share one long: sorting brings equal windows together cheaply.  The
    # place takes bits away from the hash, so what looks repeated is compared again by whole hashes.
    bits = F.coalesce(F.length(F.bin("n_words")), F.lit(1))
    placed = counted.withColumn("bits", bits).withColumn("windows", F.sort_array(F.transform(
        F.slice("h", F.lit(1), F.greatest(F.size("h") - 2, F.lit(0))),
        lambda x, i: F.call_function("shiftleft", F.xxhash64(x, F.col("h")[i + 1], F.col("h")[i + 2]), F.col("bits")).bitwiseOR(i.cast("long")))))
    hash_bits = lambda v: F.call_function("shiftrightunsigned", v, F.col("bits"))
    place = lambda v: v.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")
    alike = placed.withColumn("alike", F.sort_array(F.transform(
        _repeated("windows", hash_bits),
        lambda v: F.struct(F.xxhash64(F.lit(1), *[F.col("h")[place(v) + k] for k in range(3)]).alias("hash"), place(v).alias("place")))))
    again = alike.withColumn("again", F.sort_array(F.transform(_repeated("alike", lambda v: v["hash"]), lambda v: v["place"].cast("long"))))
    steps = F.transform("again", lambda p, i: F.when(i == 0, F.lit(3).cast("long")).otherwise(
        F.least(F.lit(3).cast("long"), p - F.col("again")[F.greatest(i - 1, F.lit(0))])))
    return again.select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
        "n_marks", F.greatest(*[F.size(F.array_intersect("common", _literals(words))) for words in lists]).alias("n_function_words"))


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _count(column: str, characters: str) -> Column:
    return (F.length(column) - F.length(F.translate(column, characters, ""))).cast("long")


def _repeated(windows: str, key: Callable[[Column], Column]) -> Column:
    """The entries of a sorted array that share their key with a neighbour."""
    def same(x: Column, i: Column, step: int) -> Column:
        there = i + step >= 0 if step < 0 else i + step < F.size(windows)
        return there & (key(x) == key(F.col(windows)[F.when(there, i + step).otherwise(i)]))

    return F.filter(windows, lambda x, i: same(x, i, -1) | same(x, i, 1))


def votes(measures: DataFrame) -> DataFrame:
    """Add one column per rule: 1 in favour, -1 against, 0 abstains."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    value = {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "word_length": F.col("word_chars") / words,
        # Longer texts hold more of the words, in proportion to the logarithm of their length.
        "missing_function_words": 1 / (1 + F.col("n_function_words") / F.log2(1 + words)),
    }
    return measures.withColumns({name: F.when(value[name] <= low, 1).when(value[name] >= high, -1).otherwise(0)
                                 for name, (low, high) in LOW_IS_GOOD.items()})


def learn_accuracies(voted: DataFrame, rounds: int = 20, prior: float = 0.8) -> tuple[float, dict[str, tuple[float, float]]]:
    """Estimate the share of good documents and, per rule, how often it is right on either kind.

    Documents with the same votes count together, so an iteration reads at most three to the
    power of the number of rules rows.  Accuracies stay between 0.02 and 0.98, and every rule
    starts with one imagined right and wrong vote, so that small corpora have a defined result.
    """
    rules = list(LOW_IS_GOOD)
    patterns = saved(voted.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    share, right = prior, {r: (0.9, 0.6) for r in rules}
    for _ in range(rounds):
        good = probability_good(share, right)
        for_good, for_bad = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
        sums = {"good": for_good, "all": F.col("n")}
        for r in rules:
            vote = F.col(r)
            sums |= {f"{r}+": F.when(vote == 1, for_good), f"{r}+all": F.when(vote != 0, for_good),
                     f"{r}-": F.when(vote == -1, for_bad), f"{r}-all": F.when(vote != 0, for_bad)}
        got = patterns.withColumn("p", good).agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(k) for k, v in sums.items()]).first()
        new = (got["good"] + 1) / (got["all"] + 2)
        right = {r: tuple(min(0.98, max(0.02, (got[f"{r}{s}"] + 1) / (got[f"{r}{s}all"] + 2))) for s in "+-") for r in rules}
        moved, share = abs(new - share), new
        if moved < 1e-4:
            break
    return share, right


def probability_good(share: float, right: dict[str, tuple[float, float]]) -> Column:
    """Posterior probability that a document is good, from its votes."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule, (on_good, on_bad) in right.items():
        odds = odds + (F.when(F.col(rule) == 1, math.log(on_good / (1 - on_bad)))
                       .when(F.col(rule) == -1, math.log((1 - on_good) / on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def judged(docs: DataFrame, min_words: int = 50, min_probability: float = 0.5) -> DataFrame:
    """Measures, votes' posterior ``p_good`` and the verdict ``kept`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``base_failed`` holds for
    texts of fewer than ``min_words`` words (null texts included) and for texts more than half of
    whose words are in repeated windows; they are never kept.  An empty table gives an empty
    result.
    """
    voted = saved(votes(measured(docs)))
    share, right = learn_accuracies(voted.filter(F.col("n_words") >= min_words))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (voted.withColumn("p_good", probability_good(share, right)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)))


def keep_good(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    good = judged(docs, min_words).filter("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)
