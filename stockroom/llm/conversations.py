"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation may open with a system message; then user and assistant take turns, and the
assistant has the last word. Rows are kept, given another role or deleted, and missing ones inserted, so
that the sum of ``COSTS`` is least. That is a shortest path through four states, the role of the message
before, found by parallel Viterbi with rank convergence:

1. Rows are range-partitioned by conversation and turn, so a long conversation spans many partitions.
2. Each partition's part of such a conversation starts from a speculative vector of the costs that follow it.
   Fix-up passes rerun a part from the vector that its successor found, until the vectors differ by constants
   only: the cheapest edits are then the same.
3. Tracing forward from the costs gives the edits. A part's last state depends on its first, so parts are
   traced from all four states, and the results are stitched together.

Only costs and states of parts reach the driver, at most one part for each border between partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.storage import checkpointed

#: Keep, Rerole, Delete and Insert; a truncated message that stays costs one more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: The state after a user or assistant message that is inserted or gets its role, and the role's name.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60
#: What is still to pay at the end of a conversation in each state: messages up to the assistant's last word.
_END = (0, 2 * COSTS["I"], COSTS["I"], 0)
#: Bits of a row's code beside its role: it must go, and it stops in the middle of a sentence.
_GONE, _CUT = 4, 8
_BLANKS = " \t\n\x0b\x0c\r"

_EDITS = ("conv_id long, part long, place long, turn long, edit string, fault string, old_role string, "
          "role string, text string")

Costs = tuple[int, ...]


def _kept(code: int, state: int) -> int | None:
    """The state after keeping a row in ``state``, if its role may follow."""
    role = code & 3
    allowed = role == _SYSTEM and state == _START or role and role != _SYSTEM and _NEXT[state] == role
    return role if allowed else None


def _before(code: int, after: Costs) -> Costs:
    """The least cost from each state before a row, from that after it."""
    costs = []
    for state in range(4):
        cost = COSTS["D"] + after[state]
        if not code & _GONE:
            stays = TRUNCATED if code & _CUT else 0
            kept = _kept(code, state)
            cost = min(cost, COSTS["R"] + stays + after[_NEXT[state]],
                       COSTS["K"] + stays + after[kept] if kept is not None else _NEVER)
        costs.append(cost)
    once = [min(c, COSTS["I"] + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, COSTS["I"] + once[_NEXT[s]]) for s, c in enumerate(once))


def _level(costs: Costs) -> Costs:
    """``costs`` without what they have in common; equal for vectors that differ by a constant."""
    return tuple(c - min(costs) for c in costs)


def _costs(codes: bytes, after: Costs) -> list[Costs]:
    """The cost vector before each row, and the one after the last."""
    found = [after]
    for code in reversed(codes):
        found.append(_level(_before(code, found[-1])))
    return found[::-1]


def _trace(codes: bytes, costs: list[Costs], state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits from ``state`` on, of equal ones the least in ASCII, by row; and the state at the end.

    A row's edits are the insertions before it and what happens to the row itself. With ``last``, the
    conversation ends here, and the insertions at its end are one more item.
    """
    edits = []
    for code, after in zip(codes, costs[1:]):
        best, own = _before(code, after), ""
        while True:
            if best[state] == COSTS["D"] + after[state]:
                own += "D"
                break
            if best[state] == COSTS["I"] + best[_NEXT[state]]:
                own += "I"
                state = _NEXT[state]
                continue
            kept = _kept(code, state)
            stays = TRUNCATED if code & _CUT else 0
            if kept is not None and best[state] == COSTS["K"] + stays + after[kept]:
                own, state = own + "K", kept
            else:
                own, state = own + "R", _NEXT[state]
            break
        edits.append(own)
    if last:
        edits.append("I" * (_END[state] // COSTS["I"]))
    return edits, state


def _fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip(_BLANKS)[-1:]
    return "blank" if not end else "duplicate" if repeated else None if end in ".!?" else "truncated"


def _code(role: str, fault: str | None) -> int:
    return _ROLES.get(role[:1], 0) | (_GONE if fault in ("blank", "duplicate") else _CUT if fault else 0)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, turn, role, text, copies, fault)`` of each row."""
    for batch in batches:
        for conv, turn, role, text, copies, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            yield conv, turn, role, text, copies, _fault(text, repeated)


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of a partition's first and last conversation, which may go on in other partitions."""
    part, found, number = TaskContext.get().partitionId(), {}, 0
    for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
        found[min(number, 1)] = conv, bytes(_code(row[2], row[5]) for row in rows)
        number += 1
    yield pa.record_batch(
        [pa.array([part] * len(found), pa.int64()), pa.array([n == 0 for n in found], pa.bool_()),
         pa.array([n == max(found) for n in found], pa.bool_()), pa.array([c for c, _ in found.values()], pa.int64()),
         pa.array([codes for _, codes in found.values()], pa.binary())], ["part", "first", "last", "conv_id", "codes"])


def _over_parts(work: Callable[[int, bytes], list[int] | tuple[int, ...]]):
    """Apply ``work`` to the number and codes of each part; the result is one row of numbers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in zip(batch["part"].to_pylist(), batch["codes"].to_pylist()):
                yield pa.record_batch([pa.array([part]), pa.array([list(work(part, codes))], pa.list_(pa.int64()))],
                                      ["part", "found"])

    return run


def _stitched(ordered: DataFrame) -> tuple[dict[int, Costs], dict[int, int]]:
    """For conversations that span partitions: the costs after a partition's last row, the state before its first."""
    ends = checkpointed(ordered.mapInArrow(_ends, "part long, first boolean, last boolean, conv_id long, codes binary"))
    found = ends.select("part", "first", "last", "conv_id").collect()
    opens = {row.part: row.conv_id for row in found if row.first}
    closes = {row.part: row.conv_id for row in found if row.last}
    parts = sorted(opens)
    follows = {a: b for a, b in zip(parts, parts[1:]) if closes[a] == opens[b]}
    if not follows:
        return {}, {}
    # a part that another one follows is its partition's last conversation, and one that only follows its first
    whole = {row.part for row in found if row.first and row.last}
    middle = {p for p in follows.values() if p in whole}
    heads = ends.where(F.col("first") & F.col("part").isin(list(follows.values())))
    tails = ends.where(F.col("last") & F.col("part").isin(list(follows)))
    after = dict.fromkeys(follows, _END)

    def costs_of(part: int, codes: bytes) -> Costs:
        return _costs(codes, after.get(part, _END) if part in middle else _END)[0]

    due = set(follows.values())
    costs: dict[int, Costs] = {}
    while due:
        rerun = heads.where(F.col("part").isin(list(due))).mapInArrow(_over_parts(costs_of), "part long, found array<long>")
        costs.update((row.part, tuple(row.found)) for row in rerun.collect())
        moved = {a for a, b in follows.items() if after[a] != costs[b]}
        after.update((a, costs[follows[a]]) for a in moved)
        due = moved & middle

    def states_of(part: int, codes: bytes) -> list[int]:
        costs = _costs(codes, after[part])
        return [_trace(codes, costs, state, False)[1] for state in range(4)]

    traced = tails.mapInArrow(_over_parts(states_of), "part long, found array<long>").collect()
    leads, before = {row.part: row.found for row in traced}, {}
    for part in sorted(follows):
        before[follows[part]] = leads[part][before.get(part, _START) if part in whole else _START]
    return after, before


def _edit(after: dict[int, Costs], before: dict[int, int]):
    """Write down the edits of every conversation in a partition."""
    names = ["conv_id", "part", "place", "turn", "edit", "fault", "old_role", "role", "text"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 5

    def edits_of(conv: int | None, rows: list[tuple], part: int, first: bool, last: bool) -> Iterator[tuple]:
        codes = bytes(_code(row[2], row[5]) for row in rows)
        follows = last and part in after
        state = before.get(part, _START) if first else _START
        costs = _costs(codes, after[part] if follows else _END)
        edits, _ = _trace(codes, costs, state, not follows)
        for at, own in enumerate(edits):
            _, turn, role, text, copies, fault = rows[at] if at < len(rows) else (None, None, "", "", 1, None)
            for edit in own:
                if edit != "D":
                    state = _kept(codes[at], state) if edit == "K" else _NEXT[state]
                if edit == "I":
                    yield conv, None, "I", None, None, _NAMES[state], ""
                else:
                    new = {"K": role, "R": _NAMES.get(state), "D": None}[edit]
                    yield conv, turn, edit, fault, role, new, text
            for _ in range(copies - 1):
                yield conv, turn, "D", "blank" if fault == "blank" else "duplicate", role, None, text

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, out = TaskContext.get().partitionId(), 0, []
        runs = ((conv, list(rows)) for conv, rows in groupby(_rows(batches), key=lambda row: row[0]))
        run, first = next(runs, None), True
        while run:
            coming = next(runs, None)
            for conv, turn, *rest in edits_of(*run, part, first, coming is None):
                out.append((conv, part, place, turn, *rest))
                place += 1
                if len(out) == 4096:
                    yield pa.record_batch(list(map(pa.array, zip(*out), kinds)), names)
                    out = []
            run, first = coming, False
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out), kinds)), names)

    return work


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The edits that make every conversation well-formed, a row for each, in order of ``part`` and ``place``.

    ``edit`` is ``K``, ``R``, ``D`` or ``I`` (see ``COSTS``); of equally cheap edits, those whose letters in order
    are least in ASCII are chosen. Rows with a ``role`` are the repaired conversation. ``fault`` is ``blank`` (only
    white space), ``duplicate`` (said before in that role), which are always deleted, or ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end). Roles count by their first letter; a null role or text is one space.

    A conversation's rows stand in order of ``turn``, nulls first, and those of one turn in order of role and a
    digest of their text. Equal rows are counted before they are dealt out, so that any number of copies is no
    burden. A task holds its partition's part of one conversation at a time.
    """
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    merged = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn(
        "said", F.md5("text"))
    at = F.coalesce("turn", F.lit(-(1 << 63)))
    again = merged.groupBy(F.col("conv_id").alias("conv"), F.col("role").alias("by"), F.col("said").alias("what")).agg(
        F.min(at).alias("since"), F.count("*").alias("n")).where("n > 1")
    marked = merged.join(again, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("by"))
                         & (F.col("said") == F.col("what")), "left")
    key = ["conv_id", "turn", "role", "said"]
    ordered = checkpointed(
        marked.select(*key, "text", "copies", F.coalesce(at > F.col("since"), F.lit(False)).alias("repeated"))
        .repartitionByRange(*key).sortWithinPartitions(*key).drop("said"))
    return ordered.mapInArrow(_edit(*_stitched(ordered)), _EDITS)


def repair_report(edits: DataFrame) -> DataFrame:
    """A row for each conversation of ``repair``: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` are turn numbers missing between the first and last, ``illegal`` neighbours whose roles can't follow
    each other, both before the repair. ``repaired_sha256`` is that of the repaired ``role:text`` lines. A
    conversation is read in order, a batch of rows at a time.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(conv: int | None, rows: Iterable[tuple]) -> tuple:
        count, digest, audit, lines = dict.fromkeys(names, 0), hashlib.sha256(), [], 0
        role_before = turn_before = None
        for turn, edit, fault, old_role, role, text in rows:
            audit.append(edit)
            count["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if fault:
                count[fault] += 1
            if edit != "I":
                count["illegal"] += role_before is not None and role_before + old_role[:1] not in ("su", "ua", "au")
                role_before = old_role[:1]
            if turn is not None:
                count["gaps"] += max(0, turn - turn_before - 1) if turn_before is not None else 0
                turn_before = turn
            if role is not None:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        return conv, *count.values(), "".join(audit), digest.hexdigest()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv, own in groupby(rows, key=lambda row: row[0]):
            found = report(conv, (row[1:] for row in own))
            kinds = [pa.int64()] * (1 + len(names)) + [pa.string()] * 2
            yield pa.record_batch([pa.array([x], kind) for x, kind in zip(found, kinds)],
                                  ["conv_id", *names, "audit", "repaired_sha256"])

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
            .select("conv_id", "turn", "edit", "fault", "old_role", "role", "text")
            .mapInArrow(work, ", ".join(["conv_id long", *(f"{n} long" for n in names), "audit string", "repaired_sha256 string"])))
