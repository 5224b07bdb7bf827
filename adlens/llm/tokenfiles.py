"""Token-id files: documents' token ids in zstandard frames that can be read
one by one.

A file is a row of independent zstandard frames, each holding some whole
documents, then two skippable frames: an index with the first and last
document id of every frame, and a seek table in the layout of zstandard's
seekable format (compressed size, plain size and checksum of every frame).
Any zstandard tool can unpack the file; a reader that wants some documents
reads the tail and then only the frames that hold them.

A plain frame is: document count (unsigned 32-bit), document ids (64-bit),
token counts (unsigned 32-bit), token ids (unsigned 32-bit); all little-endian.
"""

from __future__ import annotations

import re
import string
import struct
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from adlens.llm.bpe import byte_letters
from adlens.llm.workers import Remembered, in_pieces, read_text_file

SKIPPABLE, SEEK_TABLE, SEEK_MAGIC, HAS_CHECKSUM = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
FRAME_TOKENS = 1 << 17
NULL_ID = -(1 << 63)
MARKS = string.punctuation.replace("'", "")  # an apostrophe can start a piece with letters
PIECES_KEPT = 400_000


def _checksum(data: bytes) -> int:
    import xxhash
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents to a binary stream, in the order given."""

    def __init__(self, stream, frame_tokens: int = FRAME_TOKENS):
        import zstandard
        self.stream, self.frame_tokens = stream, frame_tokens
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.held: list[tuple[int, bytes]] = []
        self.tokens = self.held_tokens = self.documents = 0
        self.seek: list[tuple[int, int, int]] = []
        self.ends: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.held.append((doc_id, ids))
        self.held_tokens += len(ids) // 4
        if self.held_tokens >= self.frame_tokens:
            self._flush()

    def _flush(self) -> None:
        names = [i for i, _ in self.held]
        plain = b"".join((struct.pack("<I", len(names)), np.array(names, "<i8").tobytes(),
                          np.array([len(x) // 4 for _, x in self.held], "<u4").tobytes(),
                          *(x for _, x in self.held)))
        packed = self.pack(plain)
        self.stream.write(packed)
        self.seek.append((len(packed), len(plain), _checksum(plain)))
        self.ends.append((min(names), max(names)))
        self.tokens += self.held_tokens
        self.documents += len(names)
        self.held, self.held_tokens = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        index = np.array(self.ends, "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        table = np.array(self.seek, "<u4").tobytes() + struct.pack("<IBI", len(self.seek), HAS_CHECKSUM, SEEK_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.stream.close()


def read_frames(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(document id, tokens before it in the frame, ids) of a file's documents
    in order; of ``wanted`` ids only, if given, reading only their frames.
    Raises ValueError where a frame does not match its checksum."""
    import zstandard
    system, name = fs.FileSystem.from_uri(path)
    wanted = None if wanted is None else set(wanted)
    unpack = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(name) as f:
        size = f.size()
        n, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{path} has no seek table")
        tail = 12 * n + 9
        seek = np.frombuffer(f.read_at(12 * n, size - tail), "<u4").reshape(n, 3)
        ends = np.frombuffer(f.read_at(16 * n, size - tail - 8 - 16 * n), "<i8").reshape(n, 2)
        start = 0
        for (packed, plain_size, check), (low, high) in zip(seek.tolist(), ends.tolist()):
            if wanted is None or any(low <= i <= high for i in wanted):
                plain = unpack(f.read_at(packed, start), max_output_size=plain_size)
                if _checksum(plain) != check:
                    raise ValueError(f"{path}: the frame at byte {start} is damaged")
                (count,) = struct.unpack_from("<I", plain)
                names = np.frombuffer(plain, "<i8", count, 4).tolist()
                sizes = np.frombuffer(plain, "<u4", count, 4 + 8 * count).tolist()
                at, before = 4 + 12 * count, 0
                for i, k in zip(names, sizes):
                    if wanted is None or i in wanted:
                        yield i, before, plain[at:at + 4 * k]
                    at, before = at + 4 * k, before + k
            start += packed


class WordEncoder:
    """Encodes with a tokenizer whose tokens never span white space, looking up
    each distinct piece of a column of texts once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(tokenizer_json)
        self.encode_text, self.model = library.encode, library.model
        self.letter_of = {b: c for c, b in byte_letters().items()}
        self.pieces = Remembered(self._piece, PIECES_KEPT)

    def _ask(self, piece: str) -> bytes:
        return array("I", self.encode_text(piece, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not piece.isalpha() or piece != piece.lower():
            return self._ask(piece)
        # Small letters pass the tokenizer's first steps as one piece.
        if not piece.isascii():
            normal = unicodedata.normalize("NFC", piece)
            if not normal.isalpha() or max(normal) > "\uffff":
                return self._ask(piece)
            piece = "".join(map(self.letter_of.__getitem__, normal.encode()))
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def _words(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct words."""
        # Letters and the marks after them are always apart.  Some letters are
        # normalized to a letter and an accent, which is none.
        normal = pc.utf8_normalize(words, "NFC")
        stem = pc.utf8_rtrim(normal, MARKS)
        # Two capitals have no single small letter, and the library does not know the newest scripts.
        plain = pc.and_not(pc.utf8_is_alpha(stem), pc.match_substring_regex(stem, r"[Σİ\x{10000}-\x{10FFFF}]"))
        marks = pc.replace_substring_regex(normal, f"(?s)^.*[^{re.escape(MARKS)}]", "")
        pieces = pa.concat_arrays([pc.if_else(plain, pc.utf8_lower(stem), words),
                                   pc.if_else(plain, marks, pa.scalar("", words.type))]).dictionary_encode()
        ids = [self.pieces[p] for p in pieces.dictionary.to_numpy(zero_copy_only=False).tolist()]
        at = pieces.indices.to_numpy().tolist()
        return [ids[a] + ids[b] for a, b in zip(at[:len(words)], at[len(words):])]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit integers.  Nulls are empty."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = self._words(words.dictionary)
        ends = np.cumsum([0, *map(len, known)]) // 4
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(known), "u4")).take(words.indices)
        first = split.offsets.to_numpy()
        at = ids.offsets.to_numpy()[first - first[0]].tolist()
        values = ids.values.to_numpy()
        return (values[a:b].tobytes() for a, b in zip(at, at[1:]))


@cache
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, built once."""
    return WordEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1, key: str = "doc_id",
                 text: str = "text", files: int | None = None) -> list[tuple[str, int, int]]:
    """Encode every text, append ``end_id`` and write the ids to ``folder`` in
    ascending ``key`` order, one file per range of keys.

    ``tokenizer`` is a tokenizer file that drops white space and folds case.  Returns (path,
    documents, tokens) of each file, in order.  Null texts count as empty,
    null keys come first (written as the lowest long), rows of equal keys are
    ordered by text.  A retried task writes a new file; only files of tasks
    that succeeded are in the returned list.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(read_text_file(tokenizer))
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = None
        for batch in in_pieces(batches, 1):
            words = encoder(shared.value)
            for name, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                if writer is None:
                    system, base = fs.FileSystem.from_uri(folder)
                    system.create_dir(base, recursive=True)
                    path = f"{folder}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
                    writer = FrameWriter(system.open_output_stream(fs.FileSystem.from_uri(path)[1], compression=None))
                writer.add(NULL_ID if name is None else name, ids + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path,
                                               "documents": writer.documents, "tokens": writer.tokens}])

    dealt = docs.select(key, text).repartitionByRange(files, key).sortWithinPartitions(key, text)
    written = dealt.mapInArrow(run, "part long, path string, documents long, tokens long").collect()
    return [(r.path, r.documents, r.tokens) for r in sorted(written)]


def read_tokens(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """The documents of ``write_tokens``: doc_id, start (tokens of all documents
    before it), n_tokens and ids_crc32, one task per file."""
    starts = np.concatenate([[0], np.cumsum([n for *_, n in files], dtype="i8")[:-1]]).tolist() if files else []
    listed = spark.createDataFrame([(path, start) for (path, *_), start in zip(files, starts)],
                                   "path string, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for name, _, ids in read_frames(path):
                    n = len(ids) // 4
                    rows.append((None if name == NULL_ID else name, start, n, zlib.crc32(ids)))
                    start += n
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (listed.repartition(max(1, len(files)))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
