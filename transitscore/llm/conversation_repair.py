"""Repairs conversations so that users and assistants take turns, by the cheapest edits.

1. Turns are sorted over all tasks and cut into parts of at most ``PART_TURNS``, so that a conversation
   of any length is spread. A turn's text and role are looked up in the whole conversation for repeats.
2. In each part a depth-first branch-and-bound search finds the cheapest edits from each state in which the
   dialogue may enter the part to each in which it may leave it. What the rest of a part costs at least is
   known for each turn and state, so the search hardly ever turns back.
3. The parts' costs are added up along each conversation, and the chosen edits are applied part by part.

Edits have a letter: K keeps a turn, R changes its role, D deletes it and I inserts one without text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitscore.llm.expressions import SPACE
from transitscore.llm.group_join import joined_to_groups
from transitscore.sources.tables import stored

PART_TURNS = 512
#: Characters of text in a batch that a task sends on.
BATCH_CHARS = 1 << 20

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States of a dialogue: nothing yet, after the system's turn, after a user's, after an assistant's.
START, OPENED, ASKED, ANSWERED = range(4)
#: The state that each role leads to from another; the other pairs may not follow each other.
FOLLOWS = {("s", START): OPENED, ("u", START): ASKED, ("u", OPENED): ASKED, ("u", ANSWERED): ASKED, ("a", ASKED): ANSWERED}
COMPLETE = (START, ANSWERED)
NEVER = 1 << 60


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` the repaired turns, part by part."""

    report: DataFrame
    turns: DataFrame


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


def _speaker(state: int) -> str:
    """Who speaks next, for inserted turns and new roles."""
    return "assistant" if state == ASKED else "user"


def _edits(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """The edits that use up a turn: letter, cost and next state, in the order of letters."""
    found = [("D", DELETE, state)]
    if turn.fault in (None, "truncated"):
        extra = TRUNCATED if turn.fault else 0
        if (after := FOLLOWS.get((turn.role[:1], state))) is not None:
            found.append(("K", extra, after))
        found.append(("R", RELABEL + extra, FOLLOWS[_speaker(state)[0], state]))
    return found


def _least_costs(turns: list[Turn], goal: int) -> list[list[int]]:
    """For each place and state what it costs at least to end in ``goal``."""

    def with_inserts(costs: list[int]) -> list[int]:
        asked = min(costs[ASKED], costs[ANSWERED] + INSERT)
        answered = min(costs[ANSWERED], costs[ASKED] + INSERT)
        return [min(costs[START], asked + INSERT), min(costs[OPENED], asked + INSERT), asked, answered]

    found = [with_inserts([0 if s == goal else NEVER for s in range(4)])]
    for turn in reversed(turns):
        found.append(with_inserts([min(cost + found[-1][after] for _, cost, after in _edits(turn, s)) for s in range(4)]))
    return found[::-1]


def cheapest_edits(turns: list[Turn], start: int, goal: int) -> tuple[int, str] | None:
    """The least cost and its edits from one state to another; of equally cheap ones those that sort first."""
    least = _least_costs(turns, goal)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    open_nodes = [(0, start, 0, "")] if least[0][start] < NEVER else []
    while open_nodes:
        at, state, cost, audit = open_nodes.pop()
        if cost + least[at][state] > least[0][start] or best and (cost + least[at][state], audit) > best:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(turns) and state == goal:
            best = min(best or (cost, audit), (cost, audit))
            continue
        after = [("I", INSERT, FOLLOWS[_speaker(state)[0], state], at)]
        if at < len(turns):
            after += [(*edit, at + 1) for edit in _edits(turns[at], state)]
        # The last one in is the first one out.
        open_nodes += [(to, then, cost + more, audit + letter) for letter, more, then, to in sorted(after, reverse=True)]
    return best


def applied(turns: list[Turn], state: int, audit: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits."""
    out, rest = [], iter(turns)
    for letter in audit:
        turn = None if letter == "I" else next(rest)
        if letter == "D":
            continue
        role = turn.role if letter == "K" else _speaker(state)
        out.append((role, turn.text if turn else ""))
        state = FOLLOWS[role[0], state]
    return out


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]))
WAYS = pa.list_(pa.struct([("start", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
NUMBERS = ("blank", "duplicate", "truncated", "illegal")
PART = [
    ("part", pa.int64()), ("turns", TURNS), ("ways", WAYS), ("first_role", pa.string()), ("last_role", pa.string()),
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64()), *((n, pa.int64()) for n in NUMBERS),
]
REPORT = pa.struct([(n, pa.int64()) for n in ("gaps", *NUMBERS, "cost")] + [("audit", pa.string())])
CHOICE = [("part", pa.int64()), ("start", pa.int32()), ("audit", pa.string()), ("report", REPORT)]
PART_COLUMNS = (
    "part long, turns array<struct<role: string, text: string, fault: string>>, ways array<struct<start: int, goal: int, "
    "cost: long, audit: string>>, first_role string, last_role string, first_turn long, last_turn long, n_turns long, "
    "blank long, duplicate long, truncated long, illegal long"
)
CHOICE_COLUMNS = (
    "part long, start int, audit string, report struct<gaps: long, blank: long, duplicate: long, truncated: long, "
    "illegal: long, cost: long, audit: string>"
)


def _illegal(roles: Iterable[str]) -> int:
    roles = [r[:1] for r in roles]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _described(turns: list[tuple[int | None, Turn]], starts: Iterable[int]) -> dict[str, Any]:
    own, numbers = [t for _, t in turns], [n for n, _ in turns if n is not None]
    ways = [(s, goal, *found) for s in starts for goal in range(4) if (found := cheapest_edits(own, s, goal))]
    faults = [t.fault for t in own]
    return {
        "turns": [t._asdict() for t in own], "ways": [dict(zip(("start", "goal", "cost", "audit"), w)) for w in ways],
        "first_role": own[0].role, "last_role": own[-1].role, "first_turn": numbers[0] if numbers else None,
        "last_turn": numbers[-1] if numbers else None, "n_turns": len(set(numbers)), "illegal": _illegal(t.role for t in own),
        **{f: faults.count(f) for f in NUMBERS[:3]},
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def _batched(rows: Iterator[dict[str, Any]], fields: list, size: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some ``BATCH_CHARS``, judged by the list or text ``size``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        value = row[size] or ()
        chars += 64 + (len(value) if isinstance(value, str) else sum(len(t["text"]) for t in value))
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, pa.schema(fields))
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, pa.schema(fields))


def _parts(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Cuts the sorted turns of a task into parts."""

    def turns() -> Iterator[tuple[Any, int | None, Turn]]:
        for row in _rows(batches):
            for copy in range(row["copies"]):
                fault = row["fault"]
                if fault != "blank" and (copy or row["repeated"]):
                    fault = "duplicate"
                yield row["id"], row["turn"], Turn(row["role"], row["text"], fault)

    def parts() -> Iterator[dict[str, Any]]:
        number = TaskContext.get().partitionId() << 32
        begun = False
        for own, rows in groupby(turns(), key=lambda t: t[0]):
            held, starts = [], (START,) if begun else range(4)  # the first conversation may go on from the task before
            begun = True
            for _, turn, what in rows:
                if len(held) == PART_TURNS:
                    yield {"id": own, "part": number, **_described(held, starts)}
                    held, starts, number = [], range(4), number + 1
                held.append((turn, what))
            yield {"id": own, "part": number, **_described(held, starts)}
            number += 1

    yield from _batched(parts(), [("id", id_type), *PART], "turns")


def _chosen(own: Any, parts: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """The edits of each part of one conversation; the last one comes with the report."""
    best: dict[int, tuple[int, str]] = {START: (0, "")}
    steps: list[tuple[int, dict[int, tuple[int, str]]]] = []
    total = dict.fromkeys(NUMBERS, 0)
    first = last = role = None
    n_turns = 0
    for part in parts:
        after: dict[int, tuple[int, str]] = {}
        by: dict[int, tuple[int, str]] = {}
        for way in part["ways"]:
            if way["start"] in best:
                cost, audit = best[way["start"]]
                found = cost + way["cost"], audit + way["audit"]
                if way["goal"] not in after or found < after[way["goal"]]:
                    after[way["goal"]], by[way["goal"]] = found, (way["start"], way["audit"])
        best = after
        steps.append((part["part"], by))
        for name in NUMBERS:
            total[name] += part[name]
        total["illegal"] += _illegal([role, part["first_role"]]) if role is not None else 0
        role = part["last_role"]
        if part["first_turn"] is not None:
            n_turns += part["n_turns"] - (last == part["first_turn"])
            first, last = part["first_turn"] if first is None else first, part["last_turn"]
    (cost, audit), state = min((best[s], s) for s in COMPLETE if s in best)
    gaps = last - first + 1 - n_turns if first is not None else 0
    report = {"gaps": gaps, **total, "cost": cost, "audit": audit}
    for number, by in reversed(steps):
        state, edits = by[state]
        yield {"id": own, "part": number, "start": state, "audit": edits, "report": report}
        report = None


def _choices(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    found = (row for own, parts in groupby(_rows(batches), key=lambda p: p["id"]) for row in _chosen(own, parts))
    yield from _batched(found, [("id", id_type), *CHOICE], "audit")


def _repaired(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[dict[str, Any]]:
        for row in _rows(batches):
            turns = applied([Turn(**t) for t in row["turns"]], row["start"], row["audit"])
            yield {"id": row["id"], "part": row["part"], "turns": [{"role": r, "text": t} for r, t in turns]}

    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    yield from _batched(parts(), [("id", id_type), ("part", pa.int64()), ("turns", kind)], "turns")


def repaired_conversations(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repair:
    """Finds faults in conversations and repairs them by the cheapest edits.

    A turn's first fault counts: ``blank`` (white space only), ``duplicate`` (its role and text stood earlier
    in the conversation) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns must be
    deleted. What is left is empty, or an optional system turn and then pairs of a user's and an assistant's
    turn; roles count by their first letter. Keeping a turn is free, changing its role to ``user`` or
    ``assistant`` costs 2, deleting it 3, inserting one without text 2, and a truncated turn that stays 1.

    ``report`` has the id, ``gaps`` (missing turn numbers), the number of each fault, ``illegal`` (neighbours that may
    not follow each other), ``cost`` and ``audit``, the letters of the edits. ``turns`` has the id, ``part`` (in the
    order of the conversation) and ``turns``, an array of ``role`` and ``text``.

    Turns are sorted by number, null first, then by role and text. Null roles and texts count as one blank.
    Repeated rows are duplicates. Rows without an id form one conversation. Other columns are ignored.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    turns = conversations.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text")
    )
    # Equal rows travel as one.
    turns = turns.groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    own_id = F.col("id").cast("string")
    said = F.sha2(F.concat_ws(":", own_id.isNull(), F.length(own_id), own_id, F.length("role"), "role", "text"), 256)
    turns = turns.withColumn("said", said)
    again = turns.groupBy("said").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first"), F.count("*").alias("times")
    ).filter("times > 1")
    end = F.rtrim("text", F.lit(SPACE))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    repeated = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    order = ["id", "turn", "role", "text"]
    sorted_turns = joined_to_groups(turns, again, "said", "times").select(
        *order, "copies", fault.alias("fault"), repeated.alias("repeated")
    ).repartitionByRange(*order).sortWithinPartitions(*order)

    id_name = turns.schema["id"].dataType.simpleString()
    id_type = turns.select("id").limit(0).toArrow().schema.field("id").type
    parts = stored(sorted_turns.mapInArrow(lambda b: _parts(b, id_type), f"id {id_name}, {PART_COLUMNS}"), "conversation-parts")
    choices = stored(
        parts.drop("turns").repartition("id").sortWithinPartitions("id", "part").mapInArrow(
            lambda b: _choices(b, id_type), f"id {id_name}, {CHOICE_COLUMNS}"
        ), "conversation-edits",
    )
    edited = parts.select("id", "part", "turns").join(choices.select("part", "start", "audit"), "part")
    turns = edited.mapInArrow(lambda b: _repaired(b, id_type), f"id {id_name}, part long, turns array<struct<role: string, text: string>>")
    return Repair(
        choices.filter("report is not null").select(F.col("id").alias(id_col), "report.*"), turns.withColumnRenamed("id", id_col)
    )


def _digests(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[dict[str, Any]]:
        for own, parts in groupby(_rows(batches), key=lambda p: p["id"]):
            digest, between = hashlib.sha256(), b""
            for turn in (t for p in parts for t in p["turns"]):
                digest.update(between + f"{turn['role']}:{turn['text']}".encode())
                between = b"\n"
            yield {"id": own, "sha256": digest.hexdigest()}

    yield from _batched(found(), [("id", id_type), ("sha256", pa.string())], "sha256")


def dialogue_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, for the ``turns`` of a repair.

    A conversation passes through one task, as a digest must, but is never held as a whole.
    """
    turns = turns.select(F.col(id_col).alias("id"), "part", "turns")
    id_type = turns.select("id").limit(0).toArrow().schema.field("id").type
    columns = f"id {turns.schema['id'].dataType.simpleString()}, sha256 string"
    return turns.repartition("id").sortWithinPartitions("id", "part").mapInArrow(lambda b: _digests(b, id_type), columns).withColumnRenamed("id", id_col)
