"""Repair of conversation structure: the cheapest edits that make the turns alternate, and their audit.

A conversation is in order if it is empty or has an optional system turn followed by pairs of a user and an
assistant turn. Going through the turns, the search keeps the cheapest edits for each role that the last kept turn
can have. Edit sequences are persistent linked nodes that share their prefixes. Of equally cheap ones the
first in code point order stays: rolling hashes and binary lifting find where two sequences part.

Long conversations are cut into parts of a bounded number of turns. Each part is searched from every state in which
it can begin, by any task; the parts' results, a few short texts each, are then chained in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
SPACE = " \t\n\v\f\r"
#: States are the role initials of the last kept turn; '' is the start. Each names the role that continues it.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
FAULTS = ("blank", "duplicate", "truncated")
MODULUS = (1 << 61) - 1


class Edits:
    """An edit sequence: its last edit, and its prefixes 1, 2, 4, ... edits shorter."""

    __slots__ = ("edit", "length", "hash", "up")

    def __init__(self, prefix: Edits | None = None, edit: str = ""):
        self.edit = edit
        self.length = prefix.length + 1 if prefix else 0
        self.hash = (prefix.hash * 1_000_003 + ord(edit)) % MODULUS if prefix else 0
        self.up = [prefix] if prefix else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def __str__(self) -> str:
        edits, node = [], self
        while node.up:
            edits.append(node.edit)
            node = node.up[0]
        return "".join(reversed(edits))

    def cut(self, length: int) -> Edits:
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: Edits) -> bool:
        length = min(self.length, other.length)
        a, b = self.cut(length), other.cut(length)
        if a is b:
            return self.length < other.length
        for level in range(len(a.up) - 1, -1, -1):
            if level < len(a.up) and a.up[level].hash != b.up[level].hash:
                a, b = a.up[level], b.up[level]
        if a.up[0] is not b.up[0] or a.edit == b.edit:  # equal hashes of different prefixes
            return str(self) < str(other)
        return a.edit < b.edit


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


State = dict[str, tuple[int, Edits]]


def _offer(states: State, state: str, cost: int, prefix: Edits, edit: str) -> bool:
    """Take the extended sequence into ``states`` if it is the best for its state so far."""
    held = states.get(state)
    if held and held[0] < cost:
        return False
    edits = Edits(prefix, edit)
    if held and held[0] == cost and not edits < held[1]:
        return False
    states[state] = cost, edits
    return True


def search(turns: Iterable[Turn], start: str = "") -> State:
    """The cheapest edits of ``turns`` for each state they can end in. A turn is inserted only before another one."""
    states: State = {start: (0, Edits())}
    for role, _, fault in turns:
        before = dict(states)
        again = True
        while again:
            again = any([_offer(before, NEXT[s][0], cost + COSTS[INSERT], edits, INSERT) for s, (cost, edits) in list(before.items())])
        states = {}
        for state, (cost, edits) in before.items():
            _offer(states, state, cost + COSTS[DELETE], edits, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            if fault:
                cost += TRUNCATED_COST
            follows = NEXT[state][0]
            if role[:1] == follows or (role[:1] == "s" and not state):
                _offer(states, role[0], cost + COSTS[KEEP], edits, KEEP)
            if role[:1] != follows:
                _offer(states, follows, cost + COSTS[REROLE], edits, REROLE)
    return states


def chain(parts: Iterable[list[dict]]) -> tuple[int, list[tuple[str, str]]]:
    """Join the searches of successive parts: the total cost, and each part's start state and edits.

    Sequences up to the same turn that end in different states differ somewhere before their end, so their order is
    settled there, and a rank for each state is all that later parts need.
    """
    states = {"": (0, 0, None)}
    for paths in parts:
        best: dict[str, tuple] = {}
        for path in paths:
            if path["start"] in states:
                cost, rank, before = states[path["start"]]
                entry = (cost + path["cost"], rank, path["edits"]), (before, path["start"], path["edits"])
                if path["end"] not in best or entry[0] < best[path["end"]][0]:
                    best[path["end"]] = entry
        ranks = {end: rank for rank, end in enumerate(sorted(best, key=lambda end: best[end][0][1:]))}
        states = {end: (key[0], ranks[end], link) for end, (key, link) in best.items()}
    closing = {"": "", "a": "", "u": INSERT, "s": INSERT * 2}
    cost, _, end = min((cost + COSTS[INSERT] * len(closing[end]), rank, end) for end, (cost, rank, _) in states.items())
    link, pieces = states[end][2], []
    while link:
        pieces.append(link[1:])
        link = link[0]
    pieces.reverse()
    if pieces:
        pieces[-1] = pieces[-1][0], pieces[-1][1] + closing[end]
    return cost, pieces


def repaired_lines(turns: Iterable[tuple[str, str]], start: str, edits: str) -> Iterator[str]:
    """The turns after the edits, as 'role:text'."""
    state, rest = start, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = role if edit == KEEP else NEXT[state]
        state = role[:1]
        yield f"{role}:{text}"


def _part(rows: list[tuple]) -> tuple[list[Turn], dict]:
    """The turns of a part with their faults, and what the structure report adds up. Rows are (turn, role, text, repeated)."""
    seen, turns = set(), []
    for _, role, text, repeated in rows:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated or (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    numbers = {row[0] for row in rows if row[0] is not None}
    facts = {fault: sum(t.fault == fault for t in turns) for fault in FAULTS}
    facts |= {"illegal": sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)),
              "first_number": min(numbers, default=None), "last_number": max(numbers, default=None), "numbers": len(numbers),
              "first_role": turns[0].role[:1], "last_role": turns[-1].role[:1]}
    return turns, facts


def _report(parts: list[dict]) -> dict:
    """The structure report of a conversation from the facts of its parts, in order."""
    first, last = (f([p[c] for p in parts if p[c] is not None], default=None) for f, c in ((min, "first_number"), (max, "last_number")))
    joints = sum(a["last_role"] + b["first_role"] not in ("su", "ua", "au") for a, b in zip(parts, parts[1:], strict=False))
    return {"gaps": 0 if first is None else last - first + 1 - sum(p["numbers"] for p in parts),
            **{c: sum(p[c] for p in parts) for c in FAULTS}, "illegal": joints + sum(p["illegal"] for p in parts)}


def _records(rows: Iterable[dict], schema: pa.Schema, text: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; ``text`` is their large column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text]) + 200
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


_INT, _TEXT = pa.int64(), pa.string()
_REPORT = [(c, _INT) for c in ("conv_id", "gaps", *FAULTS, "illegal", "cost")] + [("audit", _TEXT)]
_REPORT_DDL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PATHS = pa.list_(pa.struct([("start", _TEXT), ("end", _TEXT), ("cost", _INT), ("edits", _TEXT)]))
_FACTS = pa.struct([(c, _INT) for c in (*FAULTS, "illegal", "first_number", "last_number", "numbers")] + [("first_role", _TEXT), ("last_role", _TEXT)])
_PARTS = pa.schema([("conv_id", _INT), ("part", _INT), ("facts", _FACTS), ("paths", _PATHS)])
_PARTS_DDL = ("conv_id long, part long, facts struct<blank long, duplicate long, truncated long, illegal long, first_number long, last_number long, numbers long, "
              "first_role string, last_role string>, paths array<struct<start string, end string, cost long, edits string>>")
_ORDER = ["conv_id", "part", "turn", "role", "text"]


def _paths(turns: list[Turn], start: str) -> list[dict]:
    return [{"start": start, "end": end, "cost": cost, "edits": str(edits)} for end, (cost, edits) in search(turns, start).items()]


def _repair_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results() -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            turns, facts = _part([row[2:] for row in rows])
            cost, [(start, edits)] = chain([_paths(turns, "")])
            repaired = "\n".join(repaired_lines(((t.role, t.text) for t in turns), start, edits))
            yield {"conv_id": conv_id, **_report([facts]), "cost": cost, "audit": edits, "repaired": repaired}

    yield from _records(results(), pa.schema([*_REPORT, ("repaired", _TEXT)]), "repaired")


def _search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conv_id, part), rows in groupby(_rows(batches), itemgetter(0, 1)):
        turns, facts = _part([row[2:] for row in rows])
        paths = [path for start in NEXT for path in _paths(turns, start)]
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": part, "facts": facts, "paths": paths}], _PARTS)


def _chain_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = pa.list_(pa.struct([("part", _INT), ("start", _TEXT), ("edits", _TEXT)]))
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        parts, facts = [], []

        def paths(rows=rows, parts=parts, facts=facts) -> Iterator[list[dict]]:
            for _, part, fact, found in rows:
                parts.append(part)
                facts.append(fact)
                yield found

        cost, pieces = chain(paths())
        row = {"conv_id": conv_id, **_report(facts), "cost": cost, "audit": "".join(edits for _, edits in pieces),
               "pieces": [{"part": p, "start": start, "edits": edits} for p, (start, edits) in zip(parts, pieces, strict=True)]}
        yield pa.RecordBatch.from_pylist([row], pa.schema([*_REPORT, ("pieces", piece)]))


def _apply_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results() -> Iterator[dict]:
        for (conv_id, part), rows in groupby(_rows(batches), itemgetter(0, 1)):
            rows = list(rows)
            yield {"conv_id": conv_id, "part": part, "repaired": "\n".join(repaired_lines((row[3:5] for row in rows), *rows[0][6:8]))}

    yield from _records(results(), pa.schema([("conv_id", _INT), ("part", _INT), ("repaired", _TEXT)]), "repaired")


def _repair_long(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("conv_id", "role", "text").agg(F.min("part").alias("_first"))
    rows = stored(rows.join(first, ["conv_id", "role", "text"]).select(*_ORDER, (F.col("part") > F.col("_first")).alias("repeated")), "conversations")
    parts = rows.repartition("conv_id", "part").sortWithinPartitions(*_ORDER).mapInArrow(_search_parts, _PARTS_DDL)
    chained = stored(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _chain_parts, f"{_REPORT_DDL}, pieces array<struct<part long, start string, edits string>>"), "conversations")
    pieces = chained.select("conv_id", F.inline("pieces"))
    texts = rows.join(pieces, ["conv_id", "part"]).select(*_ORDER, "repeated", "start", "edits").repartition("conv_id", "part").sortWithinPartitions(*_ORDER)
    texts = texts.mapInArrow(_apply_pieces, "conv_id long, part long, repaired string").where("repaired <> ''")
    whole = texts.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(F.struct("part", "repaired")))["repaired"], "\n").alias("repaired"))
    return chained.drop("pieces").join(whole, "conv_id", "left").fillna("", ["repaired"])


def repair_conversations(conversations: DataFrame, part_turns: int = 2000) -> DataFrame:
    """The structure faults of each conversation, and its cheapest repair.

    ``conversations`` has conv_id, turn (a number), role and text. Turns are taken by number, those without one first;
    turns of one number by role, then text. A null role or text counts as one space. Repeated rows are turns of their own.

    A turn's first fault counts: blank (white space only), duplicate (role and text seen earlier) or truncated (does
    not end in ``.``, ``!`` or ``?``). gaps: numbers missing between the smallest and the largest; illegal: neighbours whose
    roles do not follow each other. Edits: keep K, change the role R (cost 1), delete D (2, required for blank and
    duplicate turns), insert an empty turn I (5); a truncated turn that stays costs 5. cost and audit are the
    cheapest edits, the first in code point order if several are; repaired has a line 'role:text' for each turn left.

    Rows without conv_id are left out; an empty table gives no rows. A conversation whose turn numbers span
    several runs of ``part_turns`` is searched part by part; its result is still one row, which has to fit into memory.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    # Turns without a number form the first part.
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))).cast("long").alias("part")
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), part, F.col("turn").cast("long"), *text)
    spans = rows.groupBy("conv_id").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low < _high").select("conv_id")
    short = rows.join(spans, "conv_id", "left_anti").select(*_ORDER, F.lit(False).alias("repeated"))
    short = short.repartition("conv_id").sortWithinPartitions(*_ORDER).mapInArrow(_repair_short, f"{_REPORT_DDL}, repaired string")
    return short.unionByName(_repair_long(rows.join(spans, "conv_id", "left_semi")))
