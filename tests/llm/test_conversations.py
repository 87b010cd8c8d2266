"""Repairs of invented conversations against a search over all edits, within one partition and across many."""

import hashlib
import heapq
import random

import pytest

from stockroom.llm import conversations

FAULTS = ("blank", "duplicate", "truncated")


def faults_of(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and repaired lines by uniform-cost search; ties go to the least letters."""
    faults, todo, done = faults_of(rows), [(0, "", 0, "", ())], set()
    while todo:
        cost, audit, at, last, lines = heapq.heappop(todo)
        if (at, last) in done:
            continue
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(lines)
        done.add((at, last))
        coming = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[coming]
        heapq.heappush(todo, (cost + 2, audit + "I", at, coming, (*lines, f"{name}:")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(todo, (cost + 2 + more, audit + "R", at + 1, coming, (*lines, f"{name}:{text}")))
                if role[:1] == coming or role[:1] == "s" and not last:
                    heapq.heappush(todo, (cost + more, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
    raise AssertionError


def expected(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """The report of a conversation whose turns are distinct."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    turns = {t for t, _, _ in rows if t is not None}
    said = [(" " if role is None else role, " " if text is None else text) for _, role, text in rows]
    cost, audit, lines = cheapest(said)
    faults, roles = faults_of(said), [role[:1] for role, _ in said]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in FAULTS),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(rng: random.Random, turns: int) -> list[tuple]:
    """Made-up turns with every kind of fault."""
    texts = ["Yes.", "No!", "and then", "", " \n", None, "So?\t", "Ünder 東京."]
    return [(turn if turn or rng.random() < 0.7 else None,
             rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"line {turn}.")
            for turn in range(turns) if rng.random() < 0.9]


def reports(spark, told: dict, partitions: int) -> dict:
    rows = [(c, *row, "x", 0.5) for c, own in told.items() for row in own]
    random.Random(5).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string, place double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversations.repair_report(conversations.repair(frame)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len({r.conv_id for r in found})
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_short_conversations(spark):
    rng = random.Random(2)
    told = {c: own for c in range(400) if (own := invented(rng, rng.randint(1, 9)))}
    assert reports(spark, told, 3) == {c: expected(own) for c, own in told.items()}


@pytest.mark.parametrize("partitions", [2, 40])
def test_conversations_across_partitions(spark, partitions):
    rng = random.Random(partitions)
    told = {1: invented(rng, 3), 2: invented(rng, 700), 3: invented(rng, 90), 4: [(t, "user", f"{t}.") for t in range(80)],
            5: [(t, "tool", "") for t in range(60)], 6: [(0, "system", "Hi.")]}
    assert reports(spark, told, partitions) == {c: expected(own) for c, own in told.items()}


def test_many_copies_of_a_row(spark):
    rows = [(0, "user", "Hello?")] * 50 + [(1, "assistant", "Hello.")]
    found = reports(spark, {7: rows}, 4)[7]
    assert found == (0, 0, 49, 0, 49, 147, "K" + "D" * 49 + "K", hashlib.sha256(b"user:Hello?\nassistant:Hello.").hexdigest())


def test_no_rows_and_no_id(spark):
    assert reports(spark, {}, 2) == {}
    assert reports(spark, {None: [(0, "user", "A."), (1, "assistant", "B.")]}, 2)[None][5:7] == (0, "KK")
