"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A good conversation follows a small grammar: an optional system message, then
exchanges of a user's and an assistant's message.  A generalised LR parser
reads the messages and tries every edit at each of them: keep it, give it
another role, delete it, or insert an empty message before it.  All repairs
that are still open form one graph of parser stacks; stacks with equal tops go
on alike, so only the one with the least (cost, edits) stays.

Among repairs of the same messages at equal cost, none begins with all edits
of another: the longer one would hold further insertions and cost more.
Comparing them early therefore never differs from comparing them at the end.

A conversation is read as a stream, so its length needs no memory: edits on
which all open repairs agree are settled and leave the parser.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ship_package

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; CUT_OFF is for keeping a message that breaks off

# Parser stacks by what lies on top.  An assistant's message completes an
# exchange, and reducing it uncovers EXCHANGES whatever lies below.
START, SYSTEM, USER, EXCHANGES = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (EXCHANGES, "u"): USER, (USER, "a"): EXCHANGES}
COMPLETE = (START, EXCHANGES)
ROLES = {"u": "user", "a": "assistant"}
OPEN_EDITS = 64  # so many may be open before agreement is looked for

WHITE_SPACE = " \t\n\x0b\f\r"
EDITS = "step long, edit string, cost int, fault string, turn long, given_role string, role string, text string"


class Parser:
    """The open repairs of one conversation: per stack top the least (cost, edits)."""

    def __init__(self):
        self.tops = {START: (0, "")}
        self._insert()

    def _insert(self) -> None:
        """Adds what insertions reach."""
        waiting = list(self.tops)
        while waiting:
            top = waiting.pop()
            cost, edits = self.tops[top]
            for role in ROLES:
                if (to := NEXT.get((top, role))) is not None and (new := (cost + INSERT, edits + "I")) < self.tops.get(to, (new[0] + 1, "")):
                    self.tops[to] = new
                    waiting.append(to)

    def read(self, initial: str, fault: str | None) -> None:
        """Tries every edit of the next message."""
        found: dict[int, tuple[int, str]] = {}
        stay = CUT_OFF if fault == "truncated" else 0
        for top, (cost, edits) in self.tops.items():
            ways = [(top, DELETE, "D")]
            if fault in (None, "truncated"):
                ways += [(NEXT.get((top, initial)), stay, "K"), *((NEXT.get((top, role)), stay + RELABEL, "R") for role in ROLES)]
            for to, more, edit in ways:
                if to is not None and (new := (cost + more, edits + edit)) < found.get(to, (new[0] + 1, "")):
                    found[to] = new
        self.tops = found
        self._insert()

    def settled(self, ended: bool) -> str:
        """Takes out the edits that are certain: all of the best repair at the end, else those that all repairs share."""
        if ended:
            return min(self.tops[top] for top in COMPLETE if top in self.tops)[1]
        sure = os.path.commonprefix([edits for _, edits in self.tops.values()])
        self.tops = {top: (cost, edits[len(sure):]) for top, (cost, edits) in self.tops.items()}
        return sure


class Repair:
    """Turns one conversation's messages into rows of EDITS, as soon as they are settled."""

    def __init__(self):
        self.parser, self.waiting, self.step, self.last = Parser(), deque(), 0, ""

    def read(self, message: tuple) -> Iterator[tuple]:
        self.waiting.append(message)
        self.parser.read(message[1][:1], message[3])
        if len(self.waiting) >= OPEN_EDITS:
            yield from self._write(self.parser.settled(False))

    def end(self) -> Iterator[tuple]:
        yield from self._write(self.parser.settled(True))

    def _write(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, given, text, fault = (None, None, "", None) if edit == "I" else self.waiting.popleft()
            cost = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
            role = given if edit == "K" else None if edit == "D" else ROLES["a" if self.last == "u" else "u"]
            self.last = role[:1] if role else self.last
            yield self.step, edit, cost, fault, turn, given, role, None if edit == "D" else text
            self.step += 1


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Packs rows into batches of about ``size`` characters in their last column, or 10,000 rows."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) == 10_000 or chars > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def repair_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation the order system?, (user, assistant)+, or leave nothing.

    One row per edit: the conversation's id, ``step`` (from 0), ``edit`` (K
    keep, R other role, D delete, I insert), its ``cost``, the message's first
    ``fault``, its ``turn`` and ``given_role``, and the ``role`` and ``text`` it
    has afterwards (NULL if deleted).  Faults are 'blank', 'duplicate' (an
    earlier message has the same role and text) and 'truncated' (the last
    character isn't one of .!?).  Blank and duplicate messages are always
    deleted.  Of equally cheap repairs the one whose edits come first in ASCII
    order is taken.

    Messages are read by turn (NULL first), those of equal turn by role and
    text.  A role counts by its first letter; NULL roles and texts stand for
    empty ones.  Rows of a conversation come out together and in order.
    """
    ship_package(messages.sparkSession)
    rows = messages.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                           F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # One exchange: conversations stay in their partition for the window and for the parser.
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    checked = rows.repartition("id").withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    ordered = checked.sortWithinPartitions("id", "turn", "role", "text", "copy").select("id", "turn", "role", "text", "fault")
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def repaired() -> Iterator[tuple]:
            current, repair = None, None
            for key, *message in _rows(_chain(first, batches)):
                if repair is None or key != current:
                    if repair:
                        yield from ((current, *row) for row in repair.end())
                    current, repair = key, Repair()
                yield from ((current, *row) for row in repair.read(tuple(message)))
            if repair:
                yield from ((current, *row) for row in repair.end())

        text, number, small = pa.string(), pa.int64(), pa.int32()
        yield from _record_batches(repaired(), pa.schema([
            ("id", first.schema.field(0).type), ("step", number), ("edit", text), ("cost", small), ("fault", text), ("turn", number),
            ("given_role", text), ("role", text), ("text", text)]))

    return ordered.mapInArrow(run, f"id {kind}, {EDITS}").withColumnRenamed("id", id_col)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


class Report:
    """Sums up the edits of one conversation, read in order."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.cost = self.illegal = self.turns = 0
        self.first = self.last = self.role = None
        self.edits, self.hash, self.written = [], hashlib.sha256(), False

    def read(self, step, edit, cost, fault, turn, given_role, role, text) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + given_role[:1] not in ("su", "ua", "au")
            self.role = given_role[:1]
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first = turn if self.first is None else self.first
                self.last = turn
        if edit != "D":
            self.hash.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.hash.hexdigest(), "".join(self.edits)


def repair_reports(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation that ``repair_conversations`` gives edits for.

    Columns: id, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` messages, ``illegal`` neighbours of roles before the repair,
    ``cost``, ``repaired_sha256`` (of the lines ``role:text`` afterwards) and
    ``audit`` (all edits).  Reads the edits as they come, without a shuffle,
    so pass them unchanged.
    """
    ship_package(edits.sparkSession)
    rows = edits.withColumnRenamed(id_col, "id")
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def reports() -> Iterator[tuple]:
            current, report = None, None
            for key, *edit in _rows(_chain(first, batches)):
                if edit[0] == 0:  # the first step of a conversation
                    if report:
                        yield current, *report.row()
                    current, report = key, Report()
                report.read(*edit)
            if report:
                yield current, *report.row()

        number, text = pa.int64(), pa.string()
        yield from _record_batches(reports(), pa.schema(
            [("id", first.schema.field(0).type), *((n, number) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
             ("repaired_sha256", text), ("audit", text)]))

    return rows.mapInArrow(run, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                "repaired_sha256 string, audit string").withColumnRenamed("id", id_col)
