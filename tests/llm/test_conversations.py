"""Conversation repair against a search over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from caretrail.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"
GRAMMAR = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """turns: (role, text, fault).  Best-first search over whole edit lists: the
    first complete one with a good result is the cheapest and least."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, n, out = heapq.heappop(heap)
        if n == len(turns) + 1:
            return cost, audit, out
        initials = "".join(r[:1] or "?" for r, _ in out)
        if n == len(turns) and GRAMMAR.fullmatch(initials):
            heapq.heappush(heap, (cost, audit, n + 1, out))
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for r in NAMES.values():
            heapq.heappush(heap, (cost + 3, audit + "I", n, (*out, (r, ""))))
        if n < len(turns):
            role, text, fault = turns[n]
            heapq.heappush(heap, (cost + 4, audit + "D", n + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + more, audit + "K", n + 1, (*out, (role, text))))
                for r in NAMES.values():
                    heapq.heappush(heap, (cost + more + 3, audit + "R", n + 1, (*out, (r, text))))


def expected(rows):
    rows = [(turn, " " if role is None else role, text or "") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, seen, faults = [], set(), defaultdict(int)
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest), out


def made_up():
    rng = random.Random(2)
    out = {}
    for conv in range(150):
        rows = []
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "User", "", None])
            text = rng.choice(["Yes.", "Well, no!\n ", "Why? ", "cut off", "", " \t", None, "日本 ok.", f"t{rng.random()}."])
            rows.append((rng.choice([turn, turn, turn + 2, None]), role, text))
        out[conv] = rows + rng.sample(rows, rng.randint(0, 1))
    return out


def frame(spark, conversations):
    rows = [(c, *r, 1, "x") for c, rs in conversations.items() for r in rs]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repairs_are_the_cheapest(spark):
    made = made_up()
    df = frame(spark, made)
    known = spark.createDataFrame([(c,) for c in [*made, 900, 900]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in C.repair_report(df, known).collect()}
    want = {c: expected(rs) for c, rs in made.items()}
    assert got.pop(900) == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    for c in made:
        assert got[c] == want[c][0], made[c]
    turns = defaultdict(list)
    for r in C.repaired_turns(df).orderBy("conv_id", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    assert dict(turns) == {c: list(out) for c, (_, out) in want.items() if out}


def test_long_conversations_are_settled_as_they_are_read(monkeypatch):
    rng = random.Random(9)
    turns = [(rng.choice(["user", "assistant", "system"]), f"{i}.", rng.choice(["", "", "blank", "truncated"]))
             for i in range(4000)]

    def run():
        parser, out, most = C.ConversationParser(), [], 0
        for t in turns:
            out += parser.read(*t)
            most = max(most, len(parser._turns))
        return [*out, *parser.finish()], parser.cost, most

    monkeypatch.setattr(C, "_SETTLE_AFTER", 10**9)
    whole, cost, _ = run()
    monkeypatch.setattr(C, "_SETTLE_AFTER", 1)
    pieces, same_cost, most = run()
    assert pieces == whole and same_cost == cost and most < 50


def test_no_turns(spark):
    empty = frame(spark, {})
    assert C.repair_report(empty).collect() == [] and C.repaired_turns(empty).collect() == []
