"""Passages of benchmark items within documents.

A window is so many consecutive words of an item; a document leaks an item when
it holds one of its windows, word for word.  This is a containment join of sets
of shingles with a prefix filter: since all shingles of a window must be in the
document, it is enough to look for its rarest one.  So shingles are first counted
over all documents, every window is filed under its rarest, and the documents'
shingles are looked up there.  Where one is found, the window has to lie within
the document around that place, and all its words are compared.

Documents are never shuffled.  Items may be many: their windows are written to the
shared folder in blocks of bounded size, which a task loads one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.words import mix, text_bytes, word_hashes
from adlens.llm.workers import in_pieces
from adlens.operators.graph import checkpointed
from adlens.session import fresh_path, shared_dir

WINDOW = 10
SHINGLE = 5
BLOCK_ROWS = 250_000
COMPARED = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words of each text).  Words are runs of
    letters, digits and all characters beyond ASCII; A-Z count as a-z."""
    kept = np.arange(256, dtype="u1")
    kept[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20
    data, at = text_bytes(texts)
    return word_hashes(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at), pa.py_buffer(kept[data])))


def shingles(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(n, hash of the n words from every place on), for n up to ``SHINGLE``."""
    held = np.zeros(len(words), "u8")
    for n in range(1, min(SHINGLE, len(words)) + 1):
        held = mix(held[:len(words) - n + 1] * _ODD + words[n - 1:])
        yield n, mix(held + np.uint64(n)).view("i8")


def _windows(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """(words, length, items) of every distinct window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1):
            words, counts = words_of(batch.column(1))
            names, windows = [], []
            for name, n, end in zip(batch.column(0).to_pylist(), counts.tolist(), np.cumsum(counts).tolist()):
                for start in range(end - n, end - min(n, size) + 1 if n else 0):
                    names.append(name)
                    windows.append(words[start:min(start + size, end)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(windows, pa.binary())], ["item", "words"])

    named = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), text)
    return named.mapInArrow(cut, "item string, words binary").groupBy("words").agg(F.collect_set("item").alias("items"))


def _shingled(windows: DataFrame) -> DataFrame:
    """(words, shingle, at) of every shingle of the windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, found, places = [], [], []
            for window in batch.column(0).to_pylist():
                *_, (_, longest) = shingles(np.frombuffer(window, "u8"))
                whole += [window] * len(longest)
                found += longest.tolist()
                places += range(len(longest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole, pa.binary()), pa.array(found, pa.int64()), pa.array(places, pa.int32())],
                ["words", "shingle", "at"])

    return windows.select("words").mapInArrow(cut, "words binary, shingle long, at int")


def _written(df: DataFrame, name: str) -> list[str]:
    """The files of a table written to the shared folder, of ``BLOCK_ROWS`` at most."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    files = -(-df.count() // BLOCK_ROWS)
    if not files:
        return []
    df.coalesce(files).write.option("maxRecordsPerFile", BLOCK_ROWS).parquet(path)
    return sorted(spark.read.schema(df.schema).parquet(path).inputFiles())


def _read(path: str) -> pa.Table:
    system, target = fs.FileSystem.from_uri(path)
    return pa.parquet.read_table(target, filesystem=system, partitioning=None)


@lru_cache(maxsize=2)
def _known_shingles(path: str) -> np.ndarray:
    return np.sort(_read(path)["shingle"].to_numpy())


def _places(known: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places of ``sought`` that are in the sorted ``known``, where they stand there first)."""
    at = np.searchsorted(known, sought)
    at[at == len(known)] = 0
    found = np.flatnonzero(known[at] == sought) if len(known) else np.zeros(0, "i8")
    return found, at[found]


def _counted(docs: DataFrame, text: str, files: list[str]) -> DataFrame:
    """How often each of the shingles in ``files`` stands in the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 0):
            words = words_of(batch.column(0))[0]
            # Shingles that run over the end of a text are counted too; this is an order to search in.
            sought = [hashes for _, hashes in shingles(words)]
            for path in files:
                known = _known_shingles(path)
                times = sum((np.bincount(_places(known, hashes)[1], minlength=len(known)) for hashes in sought),
                            np.zeros(len(known), "i8"))
                seen = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays([pa.array(known[seen]), pa.array(times[seen])], ["shingle", "times"])

    return docs.select(text).mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))


class Windows:
    """A block of windows, sorted by their rarest shingles."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("shingle")
        self.shingles = table["shingle"].to_numpy()
        self.at = table["at"].to_numpy()
        self.items = table["items"].combine_chunks()
        words = table["words"].to_pylist()
        self.length = np.array([len(w) // 8 for w in words], "i8")
        self.words = np.frombuffer(b"".join(w.ljust(8 * self.length.max(initial=0), b"\0") for w in words), "u8") \
            .reshape(len(words), -1)

    def within(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first words, numbers) of the windows in the texts that begin and end at these words."""
        for _, hashes in shingles(words):
            place, first = _places(self.shingles, hashes)
            several = np.searchsorted(self.shingles, self.shingles[first], "right") - first
            cuts = np.searchsorted(np.cumsum(several), np.arange(0, several.sum(), COMPARED), "left")
            for a, b in zip(cuts, [*cuts[1:], len(several)]):
                each = several[a:b]
                window = np.repeat(first[a:b] - np.cumsum(each) + each, each) + np.arange(each.sum())
                start = np.repeat(place[a:b], each) - self.at[window]
                text = np.searchsorted(starts, np.repeat(place[a:b], each), "right") - 1
                inside = (start >= starts[text]) & (start + self.length[window] <= ends[text])
                start, window = start[inside], window[inside]
                for i in range(self.words.shape[1]):
                    longer = i < self.length[window]
                    same = ~longer | (words[np.where(longer, start + i, 0)] == self.words[window, i])
                    start, window = start[same], window[same]
                yield start, window


@lru_cache(maxsize=2)
def _block(path: str) -> Windows:
    return Windows(_read(path))


def _search(texts: pa.Array, files: list[str]) -> tuple[np.ndarray, list, list]:
    """(number of words, leaked spans, leaked items) of every text."""
    words, counts = words_of(texts)
    ends = np.cumsum(counts)
    # Texts without words begin where the next one does and must not be found by a place.
    held = np.flatnonzero(counts)
    starts = (ends - counts)[held]
    change = np.zeros(len(words) + 1, "i8")
    items: dict[int, set] = defaultdict(set)
    for path in files:
        block = _block(path)
        for start, window in block.within(words, starts, ends[held]):
            np.add.at(change, start, 1)
            np.add.at(change, start + block.length[window], -1)
            text = held[np.searchsorted(starts, start, "right") - 1]
            for i, w in np.unique(np.column_stack([text, window]), axis=0).tolist():
                items[i].update(block.items[w].as_py())
    covered = np.cumsum(change[:-1]) > 0
    edge = np.zeros(len(words) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(covered & (edge[:-1] | ~np.append(False, covered[:-1])))
    last = np.flatnonzero(covered & (np.append(edge[1:-1], True) | ~np.append(covered[1:], False)))
    spans: dict[int, list] = defaultdict(list)
    where = np.searchsorted(starts, first, "right") - 1
    for i, a, b in zip(held[where].tolist(), (first - starts[where]).tolist(), (last + 1 - starts[where]).tolist()):
        spans[i].append({"start": a, "end": b})
    return counts, [spans.get(i, []) for i in range(len(texts))], [sorted(items.get(i, ())) for i in range(len(texts))]


def find(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
         item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """What every document holds of the items of ``benchmark``.

    Returns one row per row of ``docs``: key, n_words, spans (first word and the
    one behind the last, from 0, of all that windows cover) and items (keys, as
    sorted text, of the items with a window in the document).  An item shorter than
    ``window`` words is one window; one without words is never found.  Null texts
    have no words; a null item key reads as empty text.
    """
    shared_dir(docs.sparkSession)
    windows = checkpointed(_windows(benchmark, item, item_text, window))
    parts = checkpointed(_shingled(windows))
    times = _counted(docs, text, _written(parts.select("shingle").distinct(), "leak-shingles"))
    rarest = (parts.join(times, "shingle", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)), "shingle", "at")).alias("rarest")))
    files = _written(windows.join(rarest, "words").select("words", "items", "rarest.shingle", "rarest.at"), "leak-windows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1):
            counts, spans, items = _search(batch.column(1), files)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(items, pa.list_(pa.string()))], [key, "n_words", "spans", "items"])

    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(
        "n_words long, spans array<struct<start: long, end: long>>, items array<string>")])
    return docs.select(key, text).mapInArrow(search, schema)
