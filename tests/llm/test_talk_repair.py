"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tidemass.llm import talk_repair

TURNS = "conv_id long, turn long, role string, text string, number string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def invented_talks() -> list[tuple]:
    rng = random.Random(3)
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Yes!"), (2, 5, None, None), (3, None, "system", "Be kind."), (3, None, "system", "Be kind."), (None, 1, "user", "Lost.")]
    rows += [(4, i, "user", "Same again.") for i in range(40)]
    for conv in range(10, 60):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["One.", "Two?", "no end", "", " \n", "Drei!  ", f"Number {rng.randint(0, 99)}.", None])
            rows += [(conv, None if rng.random() < 0.1 else turn + (turn > 5), role, text)] * rng.choice([1, 1, 1, 2])
    return [(*row, "x") for row in rows]


def cheapest(rows: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and lines by trying edits in the order of cost and initials."""
    faults, seen = [], set()
    for role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return faults, cost, audit, lines
        moves = [(3, "I", 0, role, f"{NAMES[role]}:") for role in NEXT[last] if role in NAMES]
        if at < len(rows):
            moves.append((4, "D", 1, last, None))
            if faults[at] not in ("blank", "duplicate"):
                role, text = rows[at]
                more = 3 if faults[at] == "truncated" else 0
                moves += [(more, "K", 1, new, f"{role}:{text}") for new in NEXT[last] if role.startswith(new)]
                moves += [(more + 3, "R", 1, new, f"{NAMES[new]}:{text}") for new in NEXT[last] if new in NAMES]
        for more, edit, step, new, line in moves:
            heapq.heappush(heap, (cost + more, audit + edit, at + step, new, lines if line is None else (*lines, line)))


@pytest.mark.parametrize("batch", [3, 10_000])
def test_cheapest_edits(spark, batch):
    """Also if conversations are read in sections of three rows."""
    talks: dict = {}
    rows = invented_talks()
    for conv, turn, role, text, _ in sorted(rows, key=lambda x: (x[1] is not None, x[1] or 0, " " if x[2] is None else x[2], " " if x[3] is None else x[3])):
        talks.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns, figures = talk_repair.repair(spark.createDataFrame(rows, TURNS))
        found = {row.conv_id: row for row in figures.collect()}
        digests = {row.conv_id: row.repaired_sha256 for row in talk_repair.digests(turns).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found.keys() == talks.keys()
    for conv, own in talks.items():
        faults, cost, audit, lines = cheapest([row[1:] for row in own])
        numbers = [turn for turn, *_ in own if turn is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        row = found[conv]
        assert (row.gaps, row.illegal, row.cost, row.audit) == (gaps, illegal, cost, audit)
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(x) for x in ("blank", "duplicate", "truncated"))
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_conversations(spark):
    turns, figures = talk_repair.repair(spark.createDataFrame([], TURNS))
    assert figures.count() == turns.count() == talk_repair.digests(turns).count() == 0
