"""Chats brought into the order that training needs, with the fewest and smallest edits.

A good chat is empty, or an optional system turn followed by pairs of a user and an assistant turn.  Turns can be
kept, given another role, deleted or inserted, each at a cost; the cheapest edits are found by
working backward through a chat with one cost for each role that may come last (a Viterbi search).

A chat can be far longer than one task should read, so it is searched in parts at the same time.
Each part starts from a guess of the costs behind it, made from the first turns of the next part.
Parts whose guess was wrong by more than a constant run again with the costs that were found, until none
is.  The edits follow from cost differences alone, so they are then those of one long search.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from balancebook.llm.components import saved
from balancebook.session import work_dir

SPACE = "\x20\x09\x0A\x0B\x0C\x0D"
PART_TURNS = 50_000
PART_CHARS = 8 << 20
GUESS_FROM = 200

# What came last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NO_WAY = 1 << 20
# Costs behind a chat's last turn: what is missing is inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
FINE, TRUNCATED, MUST_GO = range(3)  # a turn's symbol is 3 times its role (0 if unknown) plus one of these


def _kept(last: int, role: int) -> bool:
    return role == FOLLOWS[last] or (role, last) == (SYSTEM, NOTHING)


@cache
def _consumed(behind: tuple, symbol: int) -> tuple:
    """For each role that may come last: costs of deleting, keeping and reroling a turn, with ``behind`` to follow."""
    role, state = divmod(symbol, 3)
    late = CUT_SHORT if state == TRUNCATED else 0
    return tuple({"D": DELETE + behind[last],
                  "K": late + behind[role] if state != MUST_GO and _kept(last, role) else NO_WAY,
                  "R": late + REROLE + behind[FOLLOWS[last]] if state != MUST_GO else NO_WAY} for last in range(4))


@cache
def _before(behind: tuple, symbol: int) -> tuple:
    """Costs in front of a turn, down to a constant."""
    costs = [min(c.values()) for c in _consumed(behind, symbol)]
    for _ in range(3):  # turns can be inserted in front of it, one after the other
        costs = [min(costs[last], INSERT + costs[FOLLOWS[last]]) for last in range(4)]
    return tuple(c - min(costs) for c in costs)


@cache
def _edits(behind: tuple, symbol: int, last: int) -> tuple[str, int, int]:
    """Cheapest edits up to and including a turn (the first in the alphabet of equal ones), the role then last, the cost."""
    costs = [min(c.values()) for c in _consumed(behind, symbol)]
    for _ in range(3):
        costs = [min(costs[i], INSERT + costs[FOLLOWS[i]]) for i in range(4)]
    options = _consumed(behind, symbol)[last] | {"I": INSERT + costs[FOLLOWS[last]]}
    edit = min(e for e, cost in options.items() if cost == costs[last])
    if edit == "I":
        more, then, cost = _edits(behind, symbol, FOLLOWS[last])
        return "I" + more, then, INSERT + cost
    then = {"D": last, "K": symbol // 3, "R": FOLLOWS[last]}[edit]
    return edit, then, options[edit] - behind[then]


def swept(symbols: bytes, behind: tuple) -> list[tuple]:
    """Costs behind each turn, and in front of the first one, last to first."""
    costs = [behind]
    for symbol in reversed(symbols):
        costs.append(_before(costs[-1], symbol))
    return costs


def traced(symbols: bytes, behind: tuple, last: int) -> tuple[list[str], int, int]:
    """Edits for each turn, the role that comes last, and the total cost."""
    costs, edits, total = swept(symbols, behind), [], 0
    for i, symbol in enumerate(symbols):
        edit, last, cost = _edits(costs[len(symbols) - 1 - i], symbol, last)
        edits.append(edit)
        total += cost
    return edits, last, total


def _symbol(role: str, text: str, seen: bool) -> int:
    text = text.strip(SPACE)
    return 3 * (" sua".find(role[:1] or " ") if role[:1] in ("s", "u", "a") else 0) + (
        MUST_GO if seen or not text else FINE if text[-1] in ".!?" else TRUNCATED)


def _digest(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


PARTS = "conv_id long, part long, edge boolean, turns array<long>, roles array<string>, texts array<string>, symbols binary, digests array<binary>"


def _parted(turns: DataFrame, part_turns: int) -> DataFrame:
    """Chats in order, in parts; ``edge`` marks parts whose chat may go on in another one."""
    spark, folder = turns.sparkSession, f"{work_dir(turns.sparkSession, 'chats')}/parts"
    schema = spark.createDataFrame([], PARTS).schema

    def cut(batches):
        arrow, task = to_arrow_schema(schema), TaskContext.get().partitionId()
        rows = ((r["conv_id"], r["turn"], r["role"], r["text"]) for b in batches for r in b.to_pylist())
        waiting, size, n = [], 0, 0

        def part(own, edge):
            seen, symbols, digests = set(), bytearray(), []
            for _, _, role, text in own:
                digest = _digest(role, text)
                symbols.append(_symbol(role, text, digest in seen))
                seen.add(digest)
                digests.append(digest if edge else b"")
            return {"conv_id": own[0][0], "part": task << 32 | n, "edge": edge, "turns": [r[1] for r in own], "roles": [r[2] for r in own],
                    "texts": [r[3] for r in own], "symbols": bytes(symbols), "digests": digests if edge else []}

        own, edge = [], True  # the first and the last chat of a task may go on in others
        for _, chat in groupby(rows, key=lambda r: r[0]):
            if own:
                waiting.append(part(own, edge))
                n += 1
            own, edge, chars = [], n == 0, 0
            for row in chat:
                if len(own) == part_turns or chars > PART_CHARS:
                    waiting.append(part(own, True))
                    n += 1
                    own, edge, chars = [], True, 0
                own.append(row)
                chars += len(row[3])
                size += len(row[3])
            if size > PART_CHARS or len(waiting) > 5000:
                yield pa.RecordBatch.from_pylist(waiting, arrow)
                waiting, size = [], 0
        if own:
            waiting.append(part(own, True))
        yield pa.RecordBatch.from_pylist(waiting, arrow)

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("_spread")]
    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                           F.monotonically_increasing_id().alias("_spread"))
    ordered.repartitionByRange(*order).sortWithinPartitions(*order).drop("_spread").mapInArrow(cut, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def _without_repeats(edges: DataFrame) -> DataFrame:
    """Symbols of parts in which turns that an earlier part of the chat holds must go as well."""
    firsts = edges.select("conv_id", "part", F.explode(F.array_distinct("digests")).alias("digest"))
    earliest = firsts.groupBy("conv_id", "digest").agg(F.min("part").alias("first"), F.collect_set("part").alias("parts")).filter(F.size("parts") > 1)
    again = earliest.select("conv_id", "digest", "first", F.explode("parts").alias("part")).filter("part > first")
    again = again.groupBy("conv_id", "part").agg(F.collect_list("digest").alias("again"))

    @F.udf("binary", useArrow=True)
    def marked(symbols, digests, known):
        known = {bytes(d) for d in known}
        return bytes(s - s % 3 + MUST_GO if bytes(d) in known else s for s, d in zip(symbols, digests))

    joined = edges.select("conv_id", "part", "symbols", "digests").join(again, ["conv_id", "part"], "left")
    return joined.select("conv_id", "part", F.when(F.col("again").isNull(), F.col("symbols")).otherwise(
        marked("symbols", "digests", F.coalesce("again", F.array().cast("array<binary>")))).alias("symbols"))


def _settled(edges: DataFrame) -> DataFrame:
    """``symbols``, the costs ``behind`` each part, the role ``last`` in front of it, and whether it is the chat's ``final`` one."""
    costs = "array<int>"
    front = F.udf(lambda symbols, behind: list(swept(symbols, tuple(behind))[-1]), costs, useArrow=True)
    exits = F.udf(lambda symbols, behind: [traced(symbols, tuple(behind), i)[1] for i in range(4)], costs, useArrow=True)
    at_end = F.array(*map(F.lit, AT_END))
    following = Window.partitionBy("conv_id").orderBy("part")
    parts = _without_repeats(edges).withColumn("guess", front(F.substring("symbols", 1, GUESS_FROM), at_end))
    parts = parts.select("conv_id", "part", "symbols", F.coalesce(F.lead("guess").over(following), at_end).alias("behind"),
                         F.lead("part").over(following).isNull().alias("final"))
    parts = saved(parts.withColumn("front", front("symbols", "behind")))
    while True:
        found = parts.withColumn("found", F.coalesce(F.lead("front").over(following), at_end))
        if found.filter("found <> behind").isEmpty():
            break
        stale = F.col("found") != F.col("behind")
        parts = saved(found.withColumn("front", F.when(stale, front("symbols", "found")).otherwise(F.col("front")))
                      .withColumn("behind", F.col("found")).drop("found"))

    @F.udf("array<struct<part:long,last:int>>", useArrow=True)
    def entered(chat):
        last, out = NOTHING, []
        for p in chat:
            out.append((p["part"], last))
            last = p["exits"][last]
        return out

    chats = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", exits("symbols", "behind").alias("exits")))).alias("chat"))
    return parts.join(chats.select("conv_id", F.inline(entered("chat"))), ["conv_id", "part"]).select(
        "conv_id", "part", "symbols", "behind", "last", "final")


REPAIRED = """conv_id long, part long, edge boolean, audit string, cost long, turns array<long>, initials array<string>,
    symbols binary, blank long, repaired array<struct<role:string,text:string>>"""


def repaired(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Chats with the cheapest edits applied, long ones in several parts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are in
    order of ``turn`` (nulls first), then role and text; null roles and texts are empty.  ``repaired``
    holds the turns after the edits.  ``audit`` has a letter for each edit in order: K for a turn
    kept, R for one given the role user or assistant (cost 1), D for one deleted (2), I for an empty one inserted (5).
    Blank turns and those that repeat an earlier one are always deleted; one that ends without a
    sentence mark costs 5 if it stays.  Of equally cheap edits, the first in the alphabet are
    taken.  An empty table gives an empty result.
    """
    parts = _parted(turns, part_turns)
    schema = turns.sparkSession.createDataFrame([], REPAIRED).schema

    def edit(batches):
        arrow = to_arrow_schema(schema)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_edited(row) for row in batch.to_pylist()], arrow)

    whole = parts.filter("NOT edge").drop("digests").withColumns(
        {"behind": F.array(*map(F.lit, AT_END)), "last": F.lit(NOTHING), "final": F.lit(True)})
    edges = parts.filter("edge")
    cut = edges.drop("symbols", "digests").join(_settled(edges), ["conv_id", "part"])
    return whole.unionByName(cut).mapInArrow(edit, schema)


def _edited(row: dict) -> dict:
    last, out = row["last"], []
    edits, then, cost = traced(row["symbols"], tuple(row["behind"]), last)
    for role, text, edit in zip(row["roles"], row["texts"], edits):
        for _ in edit[:-1]:
            last = FOLLOWS[last]
            out.append({"role": NAMES[last], "text": ""})
        if edit[-1] == "R":
            last = FOLLOWS[last]
            out.append({"role": NAMES[last], "text": text})
        elif edit[-1] == "K":
            last = " sua".index(role[0])
            out.append({"role": role, "text": text})
    if row["final"]:
        while AT_END[last]:
            last = FOLLOWS[last]
            out.append({"role": NAMES[last], "text": ""})
            edits.append("I")
            cost += INSERT
    return {"conv_id": row["conv_id"], "part": row["part"], "edge": row["edge"], "audit": "".join(edits), "cost": cost, "turns": row["turns"],
            "initials": [r[:1] for r in row["roles"]], "symbols": row["symbols"],
            "blank": sum(not t.strip(SPACE) for t in row["texts"]), "repaired": out}


REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"""


def reported(parts: DataFrame) -> DataFrame:
    """One row per chat: its faults before the repair, the edits, and a digest of the repaired turns.

    ``gaps`` counts missing numbers between the first and the last turn, ``illegal`` neighbours
    whose roles may not follow each other.  A turn counts once, as blank, duplicate or truncated.
    The digest covers ``role:text`` of all turns, one a line.  It needs a chat's turns in order, so
    one task reads a long chat, a part at a time.
    """
    schema = parts.sparkSession.createDataFrame([], REPORT).schema

    def report(batches):
        arrow = to_arrow_schema(schema)
        rows = (r for b in batches for r in b.to_pylist())
        ready = []
        for conv, chat in groupby(rows, key=lambda r: r["conv_id"]):
            ready.append(_reported(conv, chat))
            if len(ready) == 1000:
                yield pa.RecordBatch.from_pylist(ready, arrow)
                ready = []
        yield pa.RecordBatch.from_pylist(ready, arrow)

    whole = parts.filter("NOT edge").mapInArrow(report, schema)
    cut = parts.filter("edge").repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(report, schema)
    return whole.union(cut)


def _reported(conv: int, chat) -> dict:
    digest, join = hashlib.sha256(), ""
    total = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, first, last, distinct, before = [], None, None, 0, None
    for part in chat:
        for turn in part["turns"]:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        for initial in part["initials"]:
            total["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        states = [s % 3 for s in part["symbols"]]
        total["blank"] += part["blank"]
        total["duplicate"] += states.count(MUST_GO) - part["blank"]
        total["truncated"] += states.count(TRUNCATED)
        total["cost"] += part["cost"]
        audit.append(part["audit"])
        for turn in part["repaired"]:
            digest.update(f"{join}{turn['role']}:{turn['text']}".encode())
            join = "\n"
    total["gaps"] = last - first + 1 - distinct if distinct else 0
    return {"conv_id": conv, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
