"""Repaired chats against a search over all edits, on small made-up chats."""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from balancebook.llm import turn_repair

SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """Cost and letters of the cheapest edits, the first in the alphabet of equal ones, and the turns they give."""
    @cache
    def best(i, roles, inserted):
        options = []
        if i == len(turns) and roles in ("", "a"):
            options.append((0, "", ()))
        need = "a" if roles == "u" else "u"
        name = {"u": "user", "a": "assistant"}[need]
        if inserted < 2:
            cost, letters, out = best(i, need, inserted + 1)
            options.append((5 + cost, "I" + letters, ((name, ""), *out)))
        if i < len(turns):
            role, text, must_go, late = turns[i]
            cost, letters, out = best(i + 1, roles, 0)
            options.append((2 + cost, "D" + letters, out))
            if not must_go:
                cost, letters, out = best(i + 1, need, 0)
                options.append((late + 1 + cost, "R" + letters, ((name, text), *out)))
                if role[:1] == need or (role[:1] == "s" and roles == ""):
                    cost, letters, out = best(i + 1, role[:1], 0)
                    options.append((late + cost, "K" + letters, ((role, text), *out)))
        return min(options, default=(10**9, "", ()))
    return best(0, "", 0)


def brute(rows):
    chats, out = defaultdict(list), set()
    for conv, turn, role, text in rows:
        chats[conv].append((turn, role or "", text or ""))
    for conv, chat in chats.items():
        chat.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in chat:
            bare = text.strip(SPACE)
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            turns.append((role, text, fault in ("blank", "duplicate"), 5 if fault == "truncated" else 0))
        numbers = {t for t, _, _ in chat if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        cost, audit, fixed = cheapest(tuple(turns))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in fixed).encode()).hexdigest()
        out.add((conv, gaps, *faults.values(), illegal, cost, audit, digest))
    return out


def chat(rng, conv, length):
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "It is so", "", " \n", None, "Well. ", "é?\n"]
    role = lambda i: ("user", "assistant")[i % 2] if rng.random() < 0.7 else rng.choice(roles)
    text = lambda i: f"Turn {i}." if rng.random() < 0.6 else rng.choice(texts)
    return [(conv, None if rng.random() < 0.05 else i - (rng.random() < 0.1), role(i), text(i)) for i in range(length) if rng.random() < 0.95]


@pytest.mark.parametrize("part_turns", [50_000, 7])
def test_equals_a_search_over_all_edits(spark, part_turns):
    rng = random.Random(part_turns)
    rows = [r for conv in range(150) for r in chat(rng, conv, rng.randrange(1, 12))]
    rows += chat(rng, 500, 150) + chat(rng, 501, 90) + [(502, i, ("user", "assistant")[i % 2], f"Fine {i}.") for i in range(100)]
    rows += [(503, 1, "user", "Again.")] * 20 + [(504, None, None, None)]
    made = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, part string")
    found = turn_repair.reported(turn_repair.repaired(made, part_turns)).collect()
    assert {tuple(r) for r in found} == brute(rows) and len(found) == len({r[0] for r in rows})


def test_an_empty_table_gives_no_chats(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.reported(turn_repair.repaired(none)).count() == 0
