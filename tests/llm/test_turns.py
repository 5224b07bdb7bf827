"""Repairs of small conversations (all of them made up for the tests)."""

from __future__ import annotations

import random
from functools import cache

from adlens.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain_edits(kinds):
    """The cheapest, then alphabetically first edits, by trying all."""
    @cache
    def best(i, state, inserted):
        found = [(0, "")] if i == len(kinds) and state in (turns.START, turns.ASSISTANT) else []
        steps = [("I", 5, i, turns.ASSISTANT if state == turns.USER else turns.USER)] * (inserted < 3)
        if i < len(kinds):
            steps += [(e, c, i + 1, to) for e, _, c, to in turns._choices(kinds[i], state)]
        for edit, cost, at, to in steps:
            rest = best(at, to, inserted + 1 if edit == "I" else 0)
            found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=(10 ** 9, ""))
    return best(0, turns.START, 0)[1]


def test_block_lookups_find_the_cheapest_edits():
    rng = random.Random(6)
    for _ in range(1500):
        kinds = bytes(rng.randrange(turns.KINDS) for _ in range(rng.randrange(15)))
        assert "".join(edit for edit, _ in turns.cheapest_edits(kinds)) == plain_edits(kinds)


def test_repairs_by_hand(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 3, "user", "Three."), (2, 4, "assistant", "Four."),
            (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "Yes.\n"), (3, None, "user", " \t"),
            (4, 5, None, None), (None, 1, "robot", "Beep."), (None, 2, "assistant", "Cut of")]
    df = spark.createDataFrame([(*r, "a column of the table") for r in rows], SCHEMA)
    got = {}
    for r in turns.repair(df).orderBy("conv_id", "place").collect():
        got.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text))
    assert got[1] == [("K", "", "system", "Be kind."), ("K", "", "user", "Hi."), ("K", "", "assistant", "Hello!")]
    assert got[2] == [("K", "", "user", "One?"), ("R", "", "assistant", "Two."), ("K", "", "user", "Three."),
                      ("K", "", "assistant", "Four.")]
    assert got[3] == [("D", "blank", None, None), ("K", "", "user", "Same."), ("D", "duplicate", None, None),
                      ("K", "", "assistant", "Yes.\n")]
    assert got[4] == [("D", "blank", None, None)]
    assert got[None] == [("D", "", None, None), ("D", "truncated", None, None)]
    summary = {r.conv_id: r for r in turns.summarize(df).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in summary.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 0, 0, 0, 2, 1, "KRKK"), 3: (0, 1, 1, 0, 2, 4, "DKDK"),
        4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 1, 4, "DD")}
    assert turns.repair(df.limit(0)).count() == turns.summarize(df.limit(0)).count() == 0


def test_a_long_conversation_passes_as_a_stream(spark):
    rows = spark.range(50_000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                          "IF(id < 40000, concat(id, '.'), 'again.') AS text")
    (row,) = turns.summarize(rows).collect()
    assert (row.duplicate, row.cost, row.audit) == (9998, 2 * 9998, "K" * 40_002 + "D" * 9998)
