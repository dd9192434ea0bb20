"""Repair of conversations against a search over single edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from flightlens.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, letters and turns of the cheapest repair of (role, text, fault) turns."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in seen:
            continue
        seen.add((i, last))
        role, text, fault = turns[i] if i < len(turns) else ("", "", None)
        extra = fault == "truncated"
        if fault is not None:
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
        for new in ("user", "assistant"):
            if new[0] in NEXT[last]:
                heapq.heappush(heap, (cost + 2, audit + "I", i, new[0], (*out, (new, ""))))
                if fault in ("", "truncated"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, new[0], (*out, (new, text))))
        if fault in ("", "truncated") and role[:1] and role[0] in NEXT[last]:
            heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*out, (role, text))))


def expected(rows):
    grouped = defaultdict(list)
    for key, turn, role, text in rows:
        grouped[key].append((turn is not None, turn or 0, role or "", text or ""))
    for key, turns in grouped.items():
        seen, marked, n = set(), [], Counter()
        for _, _, role, text in sorted(turns):
            signs = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not signs else "duplicate" if (role, text) in seen else "" if signs[-1] in ".!?" else "truncated"
            seen.add((role, text))
            n[fault] += 1
            marked.append((role, text, fault))
        numbers = {t[1] for t in turns if t[0]}
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, out = cheapest(marked)
        yield (key, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, n["blank"], n["duplicate"], n["truncated"], illegal, cost, audit,
               hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [1, 3, 2000])
def test_repairs_are_the_cheapest(spark, block_turns):
    chance = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why", "Long? ", " \n", "", None, *(f"Text {i}." for i in range(20))]
    rows = [(key, chance.choice([None, *range(12)]), chance.choice(roles), chance.choice(texts)) for key in [None, *range(60)] for _ in range(chance.randint(1, 14))]
    rows += [(99, i, ("assistant", "user")[i // 50 % 2], f"Turn {i}.") for i in range(300)]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, part int, key string")
    blocks = conversations.repair(df, block_turns=block_turns)
    found = conversations.reports(blocks).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)
    turns = conversations.repaired_turns(blocks).filter("conv_id = 99").orderBy("part", "block", "place").collect()
    audit = next(r.audit for r in found if r.conv_id == 99)
    assert "".join(t.edit for t in turns) == audit
    assert re.fullmatch("s?(ua)+", "".join(t.role[0] for t in turns if t.edit != "D"))


def test_runs_equal_single_turns():
    for turn in "sSuUaAxX-":
        table = conversations.transition(turn)
        for n in range(2, 20):
            table = conversations.combine(table, conversations.transition(turn))
            assert conversations.edits(turn * n) == table


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.reports(conversations.repair(empty)).collect() == []
