"""Helpers for code that runs in Python workers on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute

CACHE_ENTRIES = 150_000
LONGEST_CACHED = 64
PIECE_BYTES = 16 << 20


class Remembered(dict):
    """Results of a function by argument, in bounded memory: when full, what was
    not asked for since the last time it was full is forgotten."""

    def __init__(self, make: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.make, self.entries = make, entries
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def read_text_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def in_pieces(batches: Iterator[pa.RecordBatch], column: int,
              piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that the texts of a piece take about
    ``piece_bytes`` (a single longer text makes a piece of its own).  Arrow's free
    memory goes back to the system between batches; a worker would keep it."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        start = size = 0
        for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
            if size and size + (n or 0) > piece_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)
        del batch
    pa.default_memory_pool().release_unused()
