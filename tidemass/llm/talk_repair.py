"""Conversations brought back into the order of their roles with the cheapest edits.

A well-formed conversation may open with the system, and then user and assistant take turns.
The repair reads a conversation as a generalised LR parser does: it follows all possible
edits at once, and its stacks are kept as one graph. Each row may be kept, given another role or
deleted, and turns may be put in anywhere. Stacks with equal tops can go on in the same ways,
so they are merged, and only the cheapest edits stay (of equally cheap ones, those whose
initials come first in the alphabet).

Long conversations are read in sections. A section is parsed from every top that it could
start with; the sections' results are then joined in order. So no task has to hold all rows
of a conversation, and one conversation may be spread over many.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.session import stage

#: What the top of a stack turns into when a role is read. A user's turn and the answer to it are
#: reduced to an exchange at once, and exchanges in a row to one.
SHIFT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "exchange"}, "exchange": {"u": "user"}}
ACCEPTED = ("start", "exchange")
#: Not a top, but where a conversation starts, with or without turns put in.
OPENING = "opening"
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, INSERT, DELETE = 0, 3, 3, 4
#: What a row costs that stays although its text breaks off.
CUT_SHORT = 3

SPACES = r"[\x20\x09-\x0D]"
LEGAL = ("su", "ua", "au")
FAULTS = ("blank", "duplicate", "truncated")
#: Rows that a task gathers before it passes them on.
HELD = 1000

COUNTS = ("gaps", *FAULTS, "illegal", "cost")
PART = (
    ("place", pa.int64()),
    ("edits", pa.string()),
    ("written", pa.int64()),
    ("opened", pa.bool_()),
    ("figures", pa.struct([*((name, pa.int64()) for name in COUNTS), ("audit", pa.string())])),
)

#: The cheapest edits that lead to a top: their cost and initials.
Edits = tuple[int, str]
Stacks = dict[str, Edits]


def _merge(stacks: Stacks, top: str, edits: Edits) -> bool:
    """Put a stack into the graph. False if one with its top has cheaper edits already."""
    better = top not in stacks or edits < stacks[top]
    if better:
        stacks[top] = edits
    return better


def _insertions(stacks: Stacks) -> Stacks:
    """``stacks``, and what turns put in here make of them."""
    waiting = list(stacks)
    while waiting:
        top = waiting.pop()
        cost, audit = stacks[top]
        waiting += [after for role, after in SHIFT[top].items() if role in ROLES and _merge(stacks, after, (cost + INSERT, audit + "I"))]
    return stacks


def read_row(stacks: Stacks, initial: str, fault: str | None) -> Stacks:
    """The stacks after one more row, with all turns that can be put in behind it."""
    after: Stacks = {}
    extra = CUT_SHORT if fault == "truncated" else 0
    for top, (cost, audit) in stacks.items():
        _merge(after, top, (cost + DELETE, audit + "D"))
        if fault not in ("blank", "duplicate"):
            for role, shifted in SHIFT[top].items():
                if role == initial:
                    _merge(after, shifted, (cost + extra + KEEP, audit + "K"))
                if role in ROLES:
                    _merge(after, shifted, (cost + extra + REROLE, audit + "R"))
    return _insertions(after)


def parse_section(rows: list[tuple[str, str | None]], continued: bool) -> dict[str, Stacks]:
    """The stacks after some rows (initial of the role, fault), by the top they start from.

    ``OPENING`` is the start of a conversation; other tops count only if rows came before.
    """
    found = {OPENING: _insertions({"start": (0, "")})} | ({top: {top: (0, "")} for top in SHIFT} if continued else {})
    for initial, fault in rows:
        found = {top: read_row(stacks, initial, fault) for top, stacks in found.items()}
    return found


def join_sections(stacks: Stacks, section: dict[str, Stacks]) -> Stacks:
    """The stacks after a section that follows on ``stacks``."""
    after: Stacks = {}
    for top, (cost, audit) in stacks.items():
        for reached, (more, edits) in section[top].items():
            _merge(after, reached, (cost + more, audit + edits))
    return after


def _in_order(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, line, place``, written in the order of conversations and turns."""
    blank = F.lit(" ")
    rows = rows.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    key = ["conv_id", "turn", "role", "text"]
    ordered = rows.withColumn("line", F.sha2(F.concat_ws(":", "role", "text"), 256)).repartitionByRange(*key).sortWithinPartitions(*key)
    return stage(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def _faults(ordered: DataFrame) -> DataFrame:
    """``conv_id, turn, place, initial, fault`` in the order of ``place``; texts stay where they are."""
    bare = F.regexp_replace("text", SPACES, "")
    end = F.when(bare == "", "blank").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated")
    # only lines that a conversation has twice are looked up again
    first = ordered.groupBy("conv_id", "line").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = first.select(F.col("conv_id").alias("of"), F.col("line").alias("same"), "first")
    rows = ordered.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), end.alias("end"), "line")
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("line") == F.col("same")), "left")
    fault = F.when((F.col("place") > F.col("first")) & ~F.col("end").eqNullSafe("blank"), "duplicate").otherwise(F.col("end"))
    return rows.select("conv_id", "turn", "place", "initial", fault.alias("fault")).repartitionByRange("place").sortWithinPartitions("place")


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of a conversation's rows in a batch: its figures, and its parse as JSON."""
    for batch in batches:
        columns = batch.to_pydict()
        conversations, places, turns = columns["conv_id"], columns["place"], columns["turn"]
        out = []
        low = 0
        for high in range(1, len(places) + 1):
            # rows of the same conversation may lie in two files, where places jump
            if high < len(places) and conversations[high] == conversations[low] and places[high] == places[high - 1] + 1:
                continue
            continued = low == 0 or conversations[low] == conversations[low - 1]
            initials, faults, numbers = columns["initial"][low:high], columns["fault"][low:high], [x for x in turns[low:high] if x is not None]
            figures = {
                "rows": high - low,
                "ends": [initials[0], initials[-1]],
                "turns": [numbers[0], numbers[-1], len(set(numbers))] if numbers else None,
                "illegal": sum(a + b not in LEGAL for a, b in pairwise(initials)),
            } | {fault: faults.count(fault) for fault in FAULTS}
            parsed = parse_section(list(zip(initials, faults, strict=True)), continued)
            out.append((conversations[low], places[low], json.dumps([figures, parsed])))
            low = high
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], ["conv_id", "place", "parsed"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches by their first column, as tuples of the others."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, own in groupby(rows, key=lambda row: row[0]):
        yield key, (row[1:] for row in own)


def _conversation(sections: Iterator[tuple[int, str]]) -> list[dict]:
    """The edits of each section of a conversation; the first one has the figures of the whole."""
    stacks: Stacks = {OPENING: (0, "")}
    total = dict.fromkeys((*FAULTS, "illegal"), 0)
    parts, last, lowest, highest, different = [], None, None, None, 0
    for place, parsed in sections:
        figures, section = json.loads(parsed)
        stacks = join_sections(stacks, section)
        parts.append({"place": place, "rows": figures["rows"]})
        total = {name: value + figures[name] for name, value in total.items()}
        total["illegal"] += last is not None and last + figures["ends"][0] not in LEGAL
        last = figures["ends"][1]
        if figures["turns"]:
            low, high, n = figures["turns"]
            different += n - (low == highest)
            lowest, highest = low if lowest is None else lowest, high
    cost, audit = min(tuple(stacks[top]) for top in ACCEPTED if top in stacks)
    turns = len(audit) - audit.count("D")
    at = written = 0
    for part in parts:
        start, left = at, part.pop("rows")
        # a section's edits are those of its rows, and the turns put in before the next one
        while at < len(audit) and (left or audit[at] == "I"):
            left -= audit[at] != "I"
            at += 1
        part |= {"edits": audit[start:at], "written": written, "opened": turns % 2 == 1}
        written += at - start - audit.count("D", start, at)
    gaps = 0 if lowest is None else highest - lowest + 1 - different
    parts[0]["figures"] = total | {"gaps": gaps, "cost": cost, "audit": audit}
    return parts


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("conv_id"), *PART])
    for conversation, sections in _runs(chain([first], batches)):
        held += [{"conv_id": conversation, "figures": None} | part for part in _conversation(sections)]
        if len(held) >= HELD:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each repaired turn: its number, the row it comes from, the edit and the role."""
    for batch in batches:
        out = []
        for part in batch.to_pylist():
            place, number = part["place"], part["written"]
            for edit in part["edits"]:
                if edit != "D":
                    role = ROLES["ua"[(number - part["opened"]) % 2]]
                    out.append((part["conv_id"], number, None if edit == "I" else place, edit, role))
                    number += 1
                place += edit != "I"
        schema = pa.schema([batch.schema.field("conv_id"), ("number", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and the figures of each conversation.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are ignored. Rows come in
    the order of ``turn``, nulls first, then of role and text. A null role or text counts as one
    space, which is no role and a blank text. Rows without ``conv_id`` make one conversation. A row
    is blank, else a duplicate if the conversation had its role and text before, else truncated if
    it doesn't end in a full stop, question mark or exclamation mark. Blank rows and duplicates
    always go; truncated ones cost more if they stay. Repeated rows are duplicates.

    Turns: ``conv_id, number, edit, role, text``, with ``edit`` K (kept), R (other role) or I (put in,
    with an empty text), and ``number`` from 0. Figures: ``conv_id, gaps`` (numbers that are missing
    between the turns), ``blank, duplicate, truncated, illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``audit``, the initials of all edits, with D for deleted rows. An audit is one
    value, so a conversation may have as many rows as a text may have characters.
    """
    kind = dict(conversations.dtypes)["conv_id"]
    ordered = _in_order(conversations)
    sections = _faults(ordered).mapInArrow(_sections, f"conv_id {kind}, place long, parsed string")
    sections = sections.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    figures = ", ".join(f"{name} long" for name in COUNTS)
    part = f"conv_id {kind}, place long, edits string, written long, opened boolean, figures struct<{figures}, audit string>"
    parts = stage(sections.mapInArrow(_joined, part), "edits")
    edits = parts.drop("figures").mapInArrow(_edits, f"conv_id {kind}, number long, place long, edit string, role string")
    texts = ordered.select(F.col("place").alias("at"), F.col("role").alias("own"), "text")
    turns = edits.join(texts, F.col("place") == F.col("at"), "left").select(
        "conv_id", "number", "edit", F.when(F.col("edit") == "K", F.col("own")).otherwise(F.col("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns, parts.filter("figures is not null").select("conv_id", "figures.*")


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of each conversation's lines ``role:text``.

    Lines stream through in order; no conversation is held as a whole.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), ("repaired_sha256", pa.string())])
        held = []
        for conversation, lines in _runs(chain([first], batches)):
            digest = hashlib.sha256()
            for number, line in lines:
                digest.update((b"\n" if number else b"") + line.encode())
            held.append({"conv_id": conversation, "repaired_sha256": digest.hexdigest()})
            if len(held) >= HELD:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    lines = turns.select("conv_id", "number", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "number")
    return lines.mapInArrow(digested, f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string")
