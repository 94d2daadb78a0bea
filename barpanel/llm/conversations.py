"""Repair the structure of conversations with the fewest edits, and say which edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns that are blank or repeat an earlier one are
deleted; other turns may be kept, given another role or deleted, and empty
turns may be inserted. The cheapest sequence of edits wins; among equally cheap
ones, the one whose initials sort first.

The search goes through a conversation turn by turn and keeps the best edits
for each role that the repaired conversation may end with. Edit sequences share
their beginnings as linked nodes. Each node knows its ancestors at distances of
powers of two and a rolling hash of its whole sequence, so two equally cheap
sequences are compared by a search for their longest common beginning, not edit
by edit. Equal beginnings are always the same node, by which hash collisions
are recognised.

One task repairs a conversation, since every edit depends on those before it.
The turns stream through it in order; long conversations wait in a temporary
file, so memory holds a few hundred bytes a turn but not the texts.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.llm.columns import quoted

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# The role that may follow each last role; an empty or a finished conversation ends with "" or "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
# Text of one conversation that is held in memory.
HELD_CHARS = 8 << 20
ROWS_AT_ONCE = 4096
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1

AUDIT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired_sha256 string"
)


class Edits:
    """A sequence of edits: its last one, and links to the sequences 1, 2, 4, ... edits shorter."""

    __slots__ = ("edit", "hash", "length", "up")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.up = edit, []
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_MODULUS if before else 0
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def shortened(self, length: int) -> Edits:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: Edits) -> bool:
        length = min(self.length, other.length)
        a, b = self.shortened(length), other.shortened(length)
        if a is b:
            return self.length < other.length
        ends = a, b
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        if a.up[0] is not b.up[0]:  # equal hashes of different edits
            a, b = ends
            while a.up[0] is not b.up[0]:
                a, b = a.up[0], b.up[0]
        return a.edit < b.edit

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.up[0]
        return "".join(reversed(edits))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the best edits.

    ``turns`` has one letter a turn: ``x`` if it must be deleted, else its role's
    initial (``-`` for other roles), upper-case (``+``) if it is truncated.
    """
    best = _inserted({"": (0, Edits())})
    for turn in turns:
        role = "-" if turn in "-+" else turn.lower()
        extra = TRUNCATED_COST if turn == "+" or turn.isupper() else 0
        after: dict[str, tuple[int, Edits]] = {}
        for last, (cost, edits) in best.items():
            _offer(after, last, cost + DELETE_COST, edits, DELETE)
            if role == "x":
                continue
            for follower in FOLLOWS[last]:
                if follower == role:
                    _offer(after, follower, cost + extra, edits, KEEP)
                elif follower in ROLES:
                    _offer(after, follower, cost + extra + REROLE_COST, edits, REROLE)
        best = _inserted(after)
    cost, edits = min(best[last] for last in ("", "a") if last in best)
    return cost, str(edits)


def _inserted(best: dict[str, tuple[int, Edits]]) -> dict[str, tuple[int, Edits]]:
    """``best`` with one inserted turn wherever that is cheaper; two in a row never are."""
    after = dict(best)
    for last, (cost, edits) in best.items():
        _offer(after, FOLLOWS[last][-1], cost + INSERT_COST, edits, INSERT)
    return after


def _offer(best: dict[str, tuple[int, Edits]], last: str, cost: int, edits: Edits, edit: str) -> None:
    if last not in best or cost <= best[last][0]:
        offer = cost, Edits(edits, edit)
        best[last] = min(best[last], offer) if last in best else offer


_short_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


class Conversation:
    """The turns of one conversation in order, with their faults."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns: list[tuple] = []
        self.file, self.held = None, 0
        self.codes: list[str] = []
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.role = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        initial, end = role[:1], text.rstrip(BLANKS)[-1:]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not end else "duplicate" if key in self.seen else "truncated" if end not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        if fault in ("blank", "duplicate"):
            self.codes.append("x")
        else:
            known = initial if initial and initial in "sua" else "-"
            self.codes.append({"-": "+"}.get(known, known.upper()) if fault else known)
        self.turns.append((turn, role, text))
        self.held += len(text)
        if self.held > HELD_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.turns, self.file)
            self.turns, self.held = [], 0

    def _stored(self) -> Iterator[tuple]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
        yield from self.turns

    def edits(self) -> tuple[int, str]:
        codes = "".join(self.codes)
        return _short_edits(codes) if len(codes) <= 64 else cheapest_edits(codes)

    def repaired(self, edits: str) -> Iterator[tuple]:
        """The turns that remain, as (edit, turn, role, text)."""
        stored, last = self._stored(), ""
        for edit in edits:
            turn, role, text = (None, "", "") if edit == INSERT else next(stored)
            if edit == DELETE:
                continue
            last = role[:1] if edit == KEEP else FOLLOWS[last][-1]
            yield edit, turn, role if edit == KEEP else ROLES[last], text

    def audit(self) -> tuple:
        cost, edits = self.edits()
        digest = hashlib.sha256()
        for place, (_, _, role, text) in enumerate(self.repaired(edits)):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, edits, digest.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(turn, role, text)
    if current:
        yield current


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == ROWS_AT_ONCE or size > HELD_CHARS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _run(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, columns: str, rows) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    source = turns.select(
        F.col(quoted(conv_id)).alias("conv_id"),
        F.col(quoted(turn)).cast("bigint").alias("turn"),
        F.coalesce(F.col(quoted(role)).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"),
    )
    schema = source.select("conv_id").sparkSession.createDataFrame([], f"conv_id {source.dtypes[0][1]}, {columns}").schema
    arrow = to_arrow_schema(schema)

    def run(batches):
        return _batches((row for c in _conversations(batches) for row in rows(c)), arrow)

    ordered = source.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, schema)


def audit(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles out of
    order. ``blank``, ``duplicate`` (same role and text as an earlier turn) and
    ``truncated`` (no closing ``.``, ``!`` or ``?``) count each turn's first fault.

    Turns are taken by number, those without one first; equal numbers by role
    and text. Null roles and texts count as empty, a null conversation id as an
    id. An empty table gives no rows. Other columns are ignored.
    """
    return _run(turns, conv_id, turn, role, text, AUDIT, lambda c: [c.audit()])


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns: ``conv_id, place`` (from 0), ``edit, turn`` (null if inserted), ``role, text``; rules as in :func:`audit`."""

    def rows(c: Conversation):
        for place, repaired in enumerate(c.repaired(c.edits()[1])):
            yield (c.conv_id, place, *repaired)

    return _run(turns, conv_id, turn, role, text, "place int, edit string, turn bigint, role string, text string", rows)
