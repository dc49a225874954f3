"""Repairing the structure of conversations with the fewest changes.

A repaired conversation is empty, or alternates between user and assistant after
an optional system turn.  Each turn is kept, given another role or deleted, and
turns without text may be inserted.  The letters of these edits, in order, are
the audit of the conversation.  Of the cheapest audits, the first in ASCII order
is chosen.

The search keeps one audit for each role that may come next.  Audits are linked
nodes that share their beginnings.  Every node has a link to its parent and one
to a farther ancestor, so that two audits of equal cost are compared by a search
for their longest common beginning, not letter by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workers import ship_package

#: ASCII white space; a text of nothing else is blank.
SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added when a turn that ends within a sentence is not deleted.
TRUNCATED_COST = 5
#: What may follow: for each state the initials it accepts and the state after each.
START, AFTER_SYSTEM, COMPLETE, AFTER_USER = range(4)
FOLLOWS = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
           COMPLETE: {"u": AFTER_USER}, AFTER_USER: {"a": COMPLETE}}
SPOKEN = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Conversations in an output batch.
BATCH = 1000

_PRIME, _BASE = (1 << 61) - 1, 911_382_323


class Audit:
    """The last edit of an audit, linked to the edits before it."""

    __slots__ = ("letter", "parent", "far", "depth", "hash")

    def __init__(self, letter: str = "", parent: Audit | None = None) -> None:
        self.letter, self.parent = letter, parent or self
        if parent is None:
            self.far, self.depth, self.hash = self, 0, 0
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * _BASE + ord(letter)) % _PRIME
        # Two equal steps back from the parent make one longer step from here.
        near, far = parent.far, parent.far.far
        self.far = far if parent.depth - near.depth == near.depth - far.depth else parent

    def __str__(self) -> str:
        letters, node = [], self
        while node.depth:
            letters.append(node.letter)
            node = node.parent
        return "".join(reversed(letters))


def _same(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length are equal.

    An audit determines the turns and roles it leads through, and the search
    makes one node for each, so equal hashes of different nodes are a collision.
    """
    return a.hash == b.hash and a is b


def precedes(a: Audit, b: Audit) -> bool:
    """Whether ``a`` comes before ``b`` in ASCII order."""
    first, second = a, b
    while first.depth > second.depth:
        first = first.far if first.far.depth >= second.depth else first.parent
    while second.depth > first.depth:
        second = second.far if second.far.depth >= first.depth else second.parent
    if _same(first, second):
        return a.depth < b.depth
    while not _same(first.parent, second.parent):
        first, second = (first.parent, second.parent) if _same(first.far, second.far) else (first.far, second.far)
    return first.letter < second.letter


class Turn(NamedTuple):
    """What the search needs to know of a turn."""

    initial: str
    removed: bool
    truncated: bool


Reached = dict[int, tuple[int, Audit]]


def _offer(reached: Reached, state: int, cost: int, letter: str, parent: Audit) -> None:
    """Note a way to ``state`` if it is the cheapest, or as cheap and first in order."""
    known = reached.get(state)
    if known is None or cost < known[0]:
        reached[state] = cost, Audit(letter, parent)
    elif cost == known[0]:
        new = Audit(letter, parent)
        if precedes(new, known[1]):
            reached[state] = cost, new


def _inserted(reached: Reached) -> Reached:
    """The same states, and those that one or two inserted turns lead to."""
    for states in ((START, AFTER_SYSTEM, COMPLETE), (AFTER_USER,), (COMPLETE,)):
        for state, (cost, audit) in [(s, reached[s]) for s in states if s in reached]:
            initial = "a" if state == AFTER_USER else "u"
            _offer(reached, FOLLOWS[state][initial], cost + COST[INSERT], INSERT, audit)
    return reached


def cheapest_audit(turns: Iterable[Turn]) -> tuple[int, str]:
    """Cost and letters of the best audit."""
    reached = _inserted({START: (0, Audit())})
    for turn in turns:
        after: Reached = {}
        left = TRUNCATED_COST if turn.truncated else 0
        for state, (cost, audit) in reached.items():
            _offer(after, state, cost + COST[DELETE], DELETE, audit)
            if turn.removed:
                continue
            if turn.initial in FOLLOWS[state]:
                _offer(after, FOLLOWS[state][turn.initial], cost + left + COST[KEEP], KEEP, audit)
            other = "a" if state == AFTER_USER else "u"
            _offer(after, FOLLOWS[state][other], cost + left + COST[REROLE], REROLE, audit)
        reached = _inserted(after)
    ends = [reached[s] for s in (START, COMPLETE) if s in reached]
    best = ends[0]
    for end in ends[1:]:
        if end[0] < best[0] or end[0] == best[0] and precedes(end[1], best[1]):
            best = end
    return best[0], str(best[1])


class Repair:
    """Follows an audit along the turns and names the role of each line that results."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.state = audit, 0, START

    def _step(self, initial: str) -> None:
        self.state = FOLLOWS[self.state][initial]
        self.at += 1

    def _expected(self) -> str:
        return "a" if self.state == AFTER_USER else "u"

    def inserted(self) -> Iterator[str]:
        """Roles of the turns inserted here."""
        while self.audit[self.at:self.at + 1] == INSERT:
            initial = self._expected()
            self._step(initial)
            yield SPOKEN[initial]

    def role(self, role: str) -> str | None:
        """New role of the next turn, None if it is deleted."""
        letter = self.audit[self.at]
        if letter == DELETE:
            self.at += 1
            return None
        initial = role[0] if letter == KEEP else self._expected()
        self._step(initial)
        return role if letter == KEEP else SPOKEN[initial]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDITED = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
_AUDITED_DDL = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and audit of every conversation, from sorted rows of its turns without their texts."""
    def conversation(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        found = dict.fromkeys(_COUNTS, 0)
        seen: set[tuple[str, str]] = set()
        first = last = None
        distinct, before = 0, ""

        def turns() -> Iterator[Turn]:
            nonlocal first, last, distinct, before
            for _, real, turn, role, key, blank, truncated in rows:
                if not real:
                    continue
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                initial = role[:1]
                found["illegal"] += before != "" and before + initial not in LEGAL_PAIRS
                before = initial or " "
                again = (role, key) in seen
                seen.add((role, key))
                fault = "blank" if blank else "duplicate" if again else "truncated" if truncated else None
                if fault:
                    found[fault] += 1
                yield Turn(initial, blank or again, fault == "truncated")

        found["cost"], audit = cheapest_audit(turns())
        if first is not None:
            found["gaps"] = last - first + 1 - distinct
        return conv_id, *found.values(), audit

    yield from _batched((conversation(c, rows) for c, rows in groupby(_rows(batches), key=lambda r: r[0])), _AUDITED)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every repaired conversation: its audit comes first, then its turns one by one."""
    def conversation(rows: Iterator[tuple]) -> tuple:
        conv_id, *_, result = next(rows)
        repair, digest, written = Repair(result["audit"]), hashlib.sha256(), False

        def write(role: str, text: str) -> None:
            nonlocal written
            digest.update(f"{chr(10) if written else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            written = True

        for _, _, _, role, _, text, _ in rows:
            for new in repair.inserted():
                write(new, "")
            kept = repair.role(role)
            if kept is not None:
                write(kept, text)
        for new in repair.inserted():
            write(new, "")
        return conv_id, *(result[c] for c in _COUNTS), result["audit"], digest.hexdigest()

    yield from _batched((conversation(rows) for _, rows in groupby(_rows(batches), key=lambda r: r[0])),
                        _AUDITED.append(pa.field("repaired_sha256", pa.string())))


def repair(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest audit and hash of the repaired turns of every conversation.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored.
    Turns are taken by ``turn``, nulls first, and equal ones by role and text.  A
    null role or text counts as empty.  Rows without ``conv_id`` form one
    conversation.  Each row of ``conversations``, when given, gets a result even
    without turns: zeros, an empty audit and the hash of nothing.

    Texts pass a task one by one and are never held together.  Of each turn, a
    task holds its hash and up to four links while it works on the conversation.
    """
    ship_package(spark)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("real"),
                        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    ended = F.rtrim("text", F.lit(SPACE))
    thin = rows.select("conv_id", "real", "turn", "role", "key", (ended == "").alias("blank"),
                       (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    if conversations is not None:
        names = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        thin = thin.unionByName(names.withColumn("real", F.lit(False)), allowMissingColumns=True)
    order = ["conv_id", "real", F.asc_nulls_first("turn"), "role", "key"]
    audited = (thin.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_audited, _AUDITED_DDL)
               .select("conv_id", F.lit(False).alias("real"), F.struct(*_COUNTS, "audit").alias("result")))
    columns = ["conv_id", "real", "turn", "role", "key", "text", "result"]
    return (rows.unionByName(audited, allowMissingColumns=True).select(*columns)
            .repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_hashed, f"{_AUDITED_DDL}, repaired_sha256 string"))
