from __future__ import annotations

import hashlib
import heapq
import random
import re

from transitscore.llm import conversation_repair
from transitscore.llm.conversation_repair import Turn, cheapest_edits, dialogue_digests, repaired_conversations


def cheapest_by_breadth(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Takes edits in order of cost, then letters, until the roles fit the pattern."""
    open_edits, seen = [(0, "", 0, "", ())], set()
    while open_edits:
        cost, audit, at, roles, lines = heapq.heappop(open_edits)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        if (at, roles[-2:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(open_edits, (cost + 2, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(open_edits, (cost + 3, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(open_edits, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(open_edits, (cost + 2 + extra, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    raise AssertionError


def expected(rows: list[tuple]) -> tuple:
    """Gaps, faults, illegal neighbours, cost, edits and digest of one conversation."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, x or " " if x is None else x) for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    faults = [f for _, _, f in turns]
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest_by_breadth(turns)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def conversations(seed: int, number: int, most: int) -> list[tuple]:
    """Turns made up for the test, with faults of all kinds."""
    rng = random.Random(seed)
    out = []
    for own in range(number):
        for turn in range(rng.randrange(1, most)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice([f"Turn {turn}.", f"Turn {turn}.", "Yes.", "No, but", " \n", "", None, "Élan!\t", "Why?"])
            row = (own, rng.choice([turn, turn, turn, turn + 7, None]) if rng.random() < 0.3 else turn, role, text)
            out += [row] * rng.choice([1, 1, 1, 1, 2])
    return out


def compared(spark, rows: list[tuple]) -> None:
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, id string").repartition(5)
    found = repaired_conversations(df)
    digests = {r.conv_id: r.sha256 for r in dialogue_digests(found.turns).collect()}
    got = {r.conv_id: (*r[1:], digests[r.conv_id]) for r in found.report.collect()}
    groups: dict = {}
    for own, *row in rows:
        groups.setdefault(own, []).append(row)
    assert got.keys() == groups.keys()
    for own, turns in groups.items():
        assert got[own] == expected(turns), (own, turns)


def test_equals_search_by_breadth(spark):
    compared(spark, conversations(1, 400, 9) + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (-1, None, None, None)])


def test_conversations_over_many_parts(spark):
    """Longer than a part, spread over tasks, with repeats far apart."""
    compared(spark, conversations(2, 3, 3000) + [(9, 5, "user", "The same.")] * 1500)


def test_every_state_of_a_part():
    for seed in range(60):
        rng = random.Random(seed)
        turns = [Turn(rng.choice(["user", "assistant", "system"]), str(i), rng.choice([None, None, "blank", "truncated"])) for i in range(6)]
        whole = min(w for goal in conversation_repair.COMPLETE if (w := cheapest_edits(turns, 0, goal)))
        cut = rng.randrange(7)
        joined = [
            (a[0] + b[0], a[1] + b[1]) for middle in range(4) for goal in conversation_repair.COMPLETE
            if (a := cheapest_edits(turns[:cut], 0, middle)) and (b := cheapest_edits(turns[cut:], middle, goal))
        ]
        assert min(joined) == whole


def test_no_rows(spark):
    found = repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.report.collect() == [] and dialogue_digests(found.turns).collect() == []
