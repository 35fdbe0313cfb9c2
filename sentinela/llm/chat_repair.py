"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn. Its turns are read in order while the cheapest edits up to
each possible last speaker are followed side by side. The followed ways form a
tree of decisions; as soon as all of them share their oldest decision, it is
final and leaves the tree. So a conversation of any length is read as a
stream, and only its undecided end is held.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.sources.tables import stored

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# What has been written so far: nothing, the system turn, up to a user's turn,
# up to an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# LEAD[a][b]: at most so much more does the rest of a conversation cost after a
# than after b. A way behind by more than that can't win any more.
LEAD = {
    EMPTY: {SYSTEM: 0, USER: 2, ASSISTANT: 0},
    SYSTEM: {EMPTY: 4, USER: 2, ASSISTANT: 4},
    USER: {EMPTY: 5, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {EMPTY: 3, SYSTEM: 0, USER: 2},
}


def cheapest_moves(initial: str, must_go: bool, cut: bool) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits): the cheapest ways past one turn, whose role
    begins with ``initial``. Turns may be inserted before it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in NEXT:
        at = start
        for inserts in range(3):
            ways = [(at, 3, DELETE)]
            if not must_go:
                ways.append((NEXT[at], 2 + cut, REROLE))
                if (initial, at) == ("s", EMPTY):
                    ways.append((SYSTEM, int(cut), KEEP))
                elif (initial, NEXT[at]) in (("u", USER), ("a", ASSISTANT)):
                    ways.append((NEXT[at], int(cut), KEEP))
            for end, cost, edit in ways:
                way = (2 * inserts + cost, INSERT * inserts + edit)
                best[start, end] = min(way, best.get((start, end), way))
            at = NEXT[at]
    return [(start, end, cost, edits) for (start, end), (cost, edits) in best.items()]


MOVES = {(i, go, cut): cheapest_moves(i, go, cut) for i in ("s", "u", "a", "") for go in (False, True) for cut in (False, True)}


class Decision:
    """One turn's edits on one of the followed ways."""

    __slots__ = ("parent", "start", "edits", "row", "uses", "peers")

    def __init__(self, parent, start, edits, row, peers):
        self.parent, self.start, self.edits, self.row, self.uses, self.peers = parent, start, edits, row, 0, peers
        peers.append(self)
        if parent is not None:
            parent.uses += 1


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self):
        # Last speaker -> cost, place of the way's edits in string order, last decision.
        self.ways = {EMPTY: (0, 0, None)}
        self.open: deque[list[Decision]] = deque()  # undecided turns, each with its decisions in use

    def add(self, role: str, text: str, must_go: bool, cut: bool) -> Iterator[tuple[str, str, str]]:
        """Read a turn; returns the edits that became final by it."""
        found = {}
        for start, end, cost, edits in MOVES[role[:1] if role[:1] in ("s", "u", "a") else "", must_go, cut]:
            if start in self.ways:
                before, place, _ = self.ways[start]
                # Two ways to one state tie in cost: earlier edits decide, then these.
                way = (before + cost, place, edits, start)
                found[end] = min(way, found.get(end, way))
        alive = [b for b in found if all(a == b or found[b][0] <= found[a][0] + LEAD[a][b] for a in found)]
        order = {end: i for i, end in enumerate(sorted(alive, key=lambda e: found[e][1:3]))}
        peers: list[Decision] = []
        old = [decision for _, _, decision in self.ways.values()]
        self.ways = {
            end: (found[end][0], order[end], Decision(self.ways[found[end][3]][2], found[end][3], found[end][2], (role, text), peers)) for end in alive
        }
        self.open.append(peers)
        for decision in old:
            while decision is not None and not decision.uses:
                decision.peers.remove(decision)
                decision = decision.parent
                if decision is not None:
                    decision.uses -= 1
        return self._settled()

    def _settled(self) -> Iterator[tuple[str, str, str]]:
        while self.open and len(self.open[0]) == 1:
            (decision,) = self.open.popleft()
            for later in self.open[0] if self.open else ():
                later.parent = None
            yield from self._edits(decision.start, decision.edits, decision.row)

    @staticmethod
    def _edits(at: int, edits: str, row: tuple[str, str]) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) for each edit letter."""
        for edit in edits:
            if edit == INSERT:
                yield edit, ROLES[NEXT[at]], ""
                at = NEXT[at]
            elif edit == REROLE:
                yield edit, ROLES[NEXT[at]], row[1]
            else:
                yield edit, *row

    def end(self) -> tuple[int, list[tuple[str, str, str]]]:
        """The cost, and the edits still open."""
        closing = {EMPTY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
        total, _, last, at = min((cost + 2 * len(closing[at]), place, closing[at], at) for at, (cost, place, _) in self.ways.items())
        chain, decision = [], self.ways[at][2]
        for _ in range(len(self.open)):
            chain.append(decision)
            decision = decision.parent
        rest = [e for d in reversed(chain) for e in self._edits(d.start, d.edits, d.row)]
        return total, rest + list(self._edits(at, last, ("", "")))


def fault(row: tuple, previous: tuple | None, seen_before: bool) -> str:
    """The first fault of a turn (turn, role, text), if any. ``previous`` is the
    turn before it; equal turns of one number are neighbours."""
    bare = row[2].rstrip(SPACE)
    if not bare:
        return "blank"
    if seen_before or row == previous:
        return "duplicate"
    return "" if bare[-1] in ".!?" else "truncated"


class Report:
    """Faults and repair of one conversation, as its turns come in."""

    columns = {
        "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
        "audit": "string", "repaired_sha256": "string",
    }

    def __init__(self):
        self.repair, self.audit, self.hash, self.written = Repair(), bytearray(), hashlib.sha256(), False
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = self.previous = None

    def write(self, edits) -> None:
        for edit, role, text in edits:
            self.audit += edit.encode()
            if edit != DELETE:
                self.hash.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
                self.written = True

    def add(self, row: tuple, seen_before: bool) -> list[tuple]:
        turn, role, text = row
        found = fault(row, self.previous, seen_before)
        self.faults[found] += 1
        if self.previous is not None:
            self.illegal += self.previous[1][:1] + role[:1] not in ("su", "ua", "au")
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.previous = row
        self.write(self.repair.add(role, text, found in ("blank", "duplicate"), found == "truncated"))
        return []

    def end(self) -> list[tuple]:
        cost, rest = self.repair.end()
        self.write(rest)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        _, *faults = self.faults.values()
        return [(gaps, *faults, self.illegal, cost, self.audit.decode(), self.hash.hexdigest())]


class Turns:
    """The turns of one repaired conversation."""

    columns = {"place": "long", "edit": "string", "role": "string", "text": "string"}

    def __init__(self):
        self.repair, self.previous, self.place = Repair(), None, 0

    def written(self, edits) -> list[tuple]:
        kept = [e for e in edits if e[0] != DELETE]
        self.place += len(kept)
        return [(self.place - len(kept) + i, *e) for i, e in enumerate(kept, 1)]

    def add(self, row: tuple, seen_before: bool) -> list[tuple]:
        found = fault(row, self.previous, seen_before)
        self.previous = row
        return self.written(self.repair.add(row[1], row[2], found in ("blank", "duplicate"), found == "truncated"))

    def end(self) -> list[tuple]:
        return self.written(self.repair.end()[1])


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations, each as a run of rows in order, with a mark on turns
    whose role and text an earlier turn has too."""
    filled = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    rows = rows.withColumn("mark", F.unhex(F.md5("text"))).withColumn("at", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    repeats = rows.groupBy("conv_id", "role", "mark").agg(F.count("*").alias("n"), F.min("at").alias("first")).where("n > 1").drop("n")
    marked = rows.join(stored(repeats, "repeated-turns"), ["conv_id", "role", "mark"], "left")
    marked = marked.select("conv_id", "turn", "role", "text", F.coalesce(F.col("first") < F.col("at"), F.lit(False)).alias("seen"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _each_conversation(turns: DataFrame, reader: type) -> DataFrame:
    """conv_id and the rows that a ``reader`` of each conversation gives."""
    names = ["conv_id", *reader.columns]
    kinds = [pa.int64() if kind == "long" else pa.string() for kind in reader.columns.values()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, kind, done = None, None, None, []

        def out() -> Iterator[pa.RecordBatch]:
            if done:
                arrays = [pa.array(c, k) for c, k in zip(zip(*done, strict=True), (kind, *kinds), strict=True)]
                done.clear()
                yield pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, *row, seen in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        done += [(current, *r) for r in conversation.end()]
                    current, conversation = conv_id, reader()
                done += [(current, *r) for r in conversation.add(tuple(row), seen)]
            yield from out()
        if conversation is not None:
            done += [(current, *r) for r in conversation.end()]
            yield from out()

    columns = ", ".join(f"{c} {kind}" for c, kind in reader.columns.items())
    return _in_order(turns).mapInArrow(read, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles can't follow each other. Each turn has at most one fault: ``blank``,
    ``duplicate`` (an earlier turn has its role and text) or ``truncated`` (it
    doesn't end in . ! or ?). ``audit`` holds the cheapest repair, a letter an
    edit: Keep (free), Rerole to user or assistant (2), Delete (3, a must for
    blank and duplicate turns) and Insert an empty turn (2); truncated turns
    that stay cost 1. Of equally cheap repairs the first in byte order counts.
    ``cost`` is its price and ``repaired_sha256`` the hash of the repaired turns,
    ``role:text`` by line.

    Turns stand in the order of their numbers, missing ones first, then of role
    and text. Null roles and texts count as one space. Rows without a conv_id
    belong to no conversation. Extra columns play no part; an empty table gives
    an empty one.
    """
    return _each_conversation(turns, Report)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations themselves: (conv_id, place, edit, role, text),
    ``place`` counting the turns of a conversation from 1. See
    ``repair_conversations`` for the rules."""
    return _each_conversation(turns, Turns)
