"""Least edits that turn a conversation's roles into a proper exchange.

A conversation may start with one system turn and then alternates between user
and assistant, ending with the assistant; it may also be empty.  Turns are kept,
given another role, deleted or inserted, and the cheapest edits are found by
dynamic programming over four states (what came last).

The method is that of the Four Russians: what a turn does to the vector of costs
depends only on its kind and on the differences within the vector, and few such
vectors exist.  So the effect of every block of ``BLOCK`` turns on every vector
is tabulated once, and a conversation is a row of lookups from its last block to
its first.  The blocks are then expanded the other way, from the first turn on,
where of equally cheap edits the one whose letter comes first is taken.

A conversation is sorted by Spark and passes through its task as a stream: first
its turns without texts, of which a byte each is held, then the texts, which meet
the edits found.  So no conversation has to fit into memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 4
DELETE, RENAME, INSERT, TRUNCATED = 2, 1, 5, 5  # costs; the last is of a truncated turn that stays
COSTS = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)  # the cost of ending in each state, by inserting what lacks
FAULTS = ("", "truncated", "blank", "duplicate")
LETTERS = {"s": 0, "u": 1, "a": 2}
OTHER, GONE = 3, 8  # kinds of turns: 0-3 by their letter, 4-7 the same, truncated, 8 to be deleted
KINDS = 9
MARK, BARE, WHOLE = range(3)  # parts of the stream
ROWS_OUT, BYTES_OUT = 4096, 16 << 20

EDITS = "place long, edit string, fault string, turn long, given_role string, role string, text string"
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, repaired_sha256 string,"
           " audit string")


def _added(state: int) -> tuple[str, int]:
    """The role that may be inserted in a state, and the state after it."""
    return ("a", ASSISTANT) if state == USER else ("u", USER)


def _choices(kind: int, state: int) -> Iterator[tuple[str, str, int, int]]:
    """(edit, new role, cost, next state) of all that can be done with a turn."""
    yield "D", "", DELETE, state
    if kind != GONE:
        more = TRUNCATED * (kind > OTHER)
        own = "sua "[kind % 4]
        if state in FOLLOWS.get(own, ()):
            yield "K", "", more, FOLLOWS[own][state]
        letter, after = _added(state)
        yield "R", ROLES[letter], RENAME + more, after


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """The least costs to the end from before a turn, given those from after it."""
    cost = [min(c + after[to] for _, _, c, to in _choices(kind, state)) for state in range(4)]
    for _ in range(2):  # at most two turns are worth inserting in a row
        cost = [min(cost[s], INSERT + cost[_added(s)[1]]) for s in range(4)]
    return tuple(cost)


class Tables:
    """All cost vectors, less their smallest entry, and how turns change them."""

    def __init__(self) -> None:
        self.vectors = [AT_END]
        number, after, added = {AT_END: 0}, [], []
        for vector in self.vectors:
            row = [_before(vector, kind) for kind in range(KINDS)]
            lowest = [min(cost) for cost in row]
            found = [tuple(c - low for c in cost) for cost, low in zip(row, lowest)]
            for v in found:
                if v not in number:
                    number[v] = len(self.vectors)
                    self.vectors.append(v)
            after.append([number[v] for v in found])
            added.append(lowest)
        self.one, self.added = after, added
        step = np.array(after)
        block = step
        for _ in range(BLOCK - 1):  # one more turn in front
            block = step[block].transpose(0, 2, 1).reshape(len(step), -1)
        self.block = block.tolist()
        self.moves: dict = {}

    def move(self, after: int, kind: int, state: int) -> tuple[tuple[tuple[str, str], ...], int]:
        """The edits at a turn, insertions before it included, and the next state."""
        found = self.moves.get((after, kind, state))
        if found is None:
            edits, at = [], state
            here, there = self.vectors[self.one[after][kind]], self.vectors[after]
            while True:
                options = [(edit, role, to) for edit, role, cost, to in _choices(kind, at)
                           if cost == here[at] + self.added[after][kind] - there[to]]
                letter, to = _added(at)
                if here[at] == INSERT + here[to]:
                    options.append(("I", ROLES[letter], to))
                edit, role, at = min(options)
                edits.append((edit, role))
                if edit != "I":
                    break
            found = self.moves[after, kind, state] = tuple(edits), at
        return found


@cache
def tables() -> Tables:
    return Tables()


def cheapest_edits(kinds: bytes) -> Iterator[tuple[str, str]]:
    """(edit, new role) in order: K keeps a turn, R gives it another role, D
    deletes it and I inserts one."""
    t = tables()
    first = len(kinds) % BLOCK
    ends = array("H", bytes(2 * ((len(kinds) - first) // BLOCK + 1)))  # the vector behind each block
    vector = 0
    for i in range(len(ends) - 1, 0, -1):
        ends[i] = vector
        code = 0
        for kind in kinds[first + (i - 1) * BLOCK:first + i * BLOCK]:
            code = code * KINDS + kind
        vector = t.block[vector][code]
    ends[0] = vector
    state = START
    for i, end in enumerate(ends):
        block = kinds[max(0, first + (i - 1) * BLOCK):first + i * BLOCK]
        behind = [end]
        for kind in block[:0:-1]:
            behind.append(t.one[behind[-1]][kind])
        for kind in block:
            edits, state = t.move(behind.pop(), kind, state)
            yield from edits
    while AT_END[state]:
        letter, state = _added(state)
        yield "I", ROLES[letter]


def _in_order(turns: DataFrame) -> DataFrame:
    """The stream of a task: of every conversation, its turns without texts, then
    with them.  A mark stands before the first of several turns with equal role
    and text."""
    text = F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.left(text, F.lit(16)).alias("start"), F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        F.when(last == "", FAULTS.index("blank")).when(last.isin(".", "!", "?"), 0)
        .otherwise(FAULTS.index("truncated")).alias("fault"), text.alias("text"))
    bare = rows.withColumn("text", F.lit(None).cast("string"))
    firsts = (bare.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "start")).alias("at"))
              .select("conv_id", "at.turn", "role", "at.start", "digest", F.lit(0).alias("fault"),
                      F.lit(None).cast("string").alias("text")))
    stream = (firsts.withColumn("part", F.lit(MARK)).unionByName(bare.withColumn("part", F.lit(BARE)))
              .unionByName(rows.withColumn("part", F.lit(WHOLE))))
    return (stream.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("part") == WHOLE, "turn", "role", "start", "digest", "part")
            .select("conv_id", "part", "turn", "role", "fault", "text"))


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, its rows of ``EDITS``) of every conversation in the stream."""
    stream = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for conv, rows in groupby(stream, key=lambda row: row[0]):
        yield conv, _edited(rows)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    kinds, repeats, first = bytearray(), bytearray(), False
    for row in rows:
        _, part, _, role, fault, _ = row
        if part == WHOLE:
            break
        if part == BARE:
            repeats.append(not first)
            gone = not first or fault == FAULTS.index("blank")
            kinds.append(GONE if gone else LETTERS.get(role[:1], OTHER) + 4 * fault)
        first = part == MARK
    whole = zip(chain([row], rows), repeats)
    for place, (edit, new_role) in enumerate(cheapest_edits(kinds)):
        if edit == "I":
            yield place, edit, None, None, None, new_role, ""
        else:
            (_, _, turn, role, fault, text), repeated = next(whole)
            if repeated and fault != FAULTS.index("blank"):
                fault = FAULTS.index("duplicate")
            kept = (None, None) if edit == "D" else (new_role or role, text)
            yield place, edit, FAULTS[fault], turn, role, *kept


def _written(batches: Iterator[pa.RecordBatch], rows_of: Callable[[Iterator], Iterator[tuple]],
             columns: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size of what ``rows_of`` makes of the stream;
    the first column has the type of the stream's."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([("conv_id", first.schema[0].type), *columns])
    rows = rows_of(_repaired(chain([first], batches)))
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == ROWS_OUT or size > BYTES_OUT:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _all_edits(conversations: Iterator[tuple]) -> Iterator[tuple]:
    return ((conv, *edit) for conv, edits in conversations for edit in edits)


def _summaries(conversations: Iterator[tuple]) -> Iterator[tuple]:
    for conv, edits in conversations:
        digest, audit, faults = hashlib.sha256(), bytearray(), dict.fromkeys(FAULTS, 0)
        turns, lowest, highest, illegal, cost, between, before = 0, 0, -1, 0, 0, b"", None
        for _, edit, fault, turn, given, role, text in edits:
            audit += edit.encode()
            cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
                if turn is not None and (not turns or turn != highest):
                    lowest = turn if not turns else lowest
                    turns, highest = turns + 1, turn
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        yield (conv, highest - lowest + 1 - turns, faults["blank"], faults["duplicate"], faults["truncated"], illegal,
               cost, digest.hexdigest(), audit.decode())


def _schema(turns: DataFrame, columns: str) -> T.StructType:
    return T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns)])


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per edit: conv_id, place (from 0), edit (K keep, R other role,
    D delete, I insert), fault (of the given turn: blank, duplicate, truncated or
    empty), turn, given_role, and the repaired role and text, null where deleted.
    Blank turns and repeats of an earlier role and text are always deleted.

    Turns come by number, those without one first; equal numbers by role, then by
    the text's first characters.  A null role or text counts as a space; a null
    conv_id makes a conversation of its own.
    """
    columns = [(n, pa.int64() if n in ("place", "turn") else pa.string()) for n in T.StructType.fromDDL(EDITS).names]
    return _in_order(turns).mapInArrow(lambda batches: _written(batches, _all_edits, columns), _schema(turns, EDITS))


def summarize(turns: DataFrame) -> DataFrame:
    """What ``repair`` finds and does, one row per conversation: conv_id, gaps (turn
    numbers that lack), blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours whose roles may not follow each other), cost, the
    repaired conversation's digest (``role:text`` lines) and the letters of all edits."""
    columns = [(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64())
               for n in T.StructType.fromDDL(SUMMARY).names]
    return _in_order(turns).mapInArrow(lambda batches: _written(batches, _summaries, columns), _schema(turns, SUMMARY))
