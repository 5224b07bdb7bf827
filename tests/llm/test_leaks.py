"""Benchmark passages in small made-up texts against a plain search for every window."""

from __future__ import annotations

import random
import re

from adlens.llm import leaks

WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(docs, items, size):
    for key, text in docs:
        held, covered, found = words(text), set(), set()
        for item, passage in items:
            sought = words(passage)
            for at in range(max(1, len(sought) - size + 1) if sought else 0):
                window = sought[at:at + size]
                for i in range(len(held) - len(window) + 1):
                    if held[i:i + len(window)] == window:
                        covered.update(range(i, i + len(window)))
                        found.add("" if item is None else str(item))
        yield repr(key), len(held), sorted(covered), sorted(found)


def test_passages_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice("aa bb cc dd".split()) for _ in range(n))
    items = [(i, prose(rng.randrange(1, 14))) for i in range(12)]
    items += [(3, "Ein Übel, ein ÜBEL"), (None, "x1"), (20, None), (21, ""), (22, "?!"), (23, items[5][1])]
    docs = [(i, prose(rng.randrange(60))) for i in range(40)]
    docs += [(40, "ein Übel--ein übel"), (41, "EIN Übel\nein\tÜBEL."), (42, None), (43, ""), (44, "..."), (None, "(x1)x1"),
             (7, items[2][1].upper()), (45, "x1")]
    docs.append(docs[3])
    # Small blocks, so that the windows fill several files.
    monkeypatch.setattr(leaks, "BLOCK_ROWS", 7)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int").repartition(3)
    got = leaks.find(table, spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
    assert sorted((repr(r.doc_id), r.n_words, [w for s in r.spans for w in range(s.start, s.end)], r["items"])
                  for r in got) == sorted(plain_search(docs, items, 4))
    assert any(len(r.spans) > 1 for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert leaks.find(docs.limit(0), items).count() == 0
    assert leaks.find(docs, items.limit(0)).first()["items"] == []
    assert leaks.find(docs, items).first()["items"] == ["1"]
