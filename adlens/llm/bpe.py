"""Byte-pair encoding by dynamic programming, and decoding.

Every prefix of a word has exactly one last token in its byte-pair encoding.
An automaton over the vocabulary gives the tokens that end at each position;
such a token is the last one when it starts the word, or when the last token
before it and it stay apart under the merge rules.  Following the last tokens
back from the end gives the ids, without running any merges.

The vocabulary comes from a byte-level tokenizer file (JSON with a
``byte_level`` pre-tokenizer).  Its content travels with the job, so workers
need no copy of the file.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.workers import Remembered, in_pieces, read_text_file

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_BYTES = 4 << 20
PUNCTUATION = ".,;:!?"
_NEVER = 1 << 60
_SPACE_BEFORE_WORD = re.compile(r"(?= \S)")


class _LooseSpace(Exception):
    """A space that does not start a pre-token."""


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with one tokenizer file's vocabulary."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex

        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: raw(t) for t, i in vocab.items() if t not in self.added}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts[vocab[left + right]] = (*pair, rank)
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.added:
                word = raw(token).decode("latin-1")
                self.matches.add_word(word, (i, len(word)))
        self.matches.make_automaton()
        self.words = regex.compile(WORDS)
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.apart = Remembered(lambda pair: self.stay_apart(*pair))
        self.word_ids = Remembered(lambda word: self.encode_word(word).tobytes())
        self.first_ids = Remembered(self._encode_piece)
        self.spaced_ids = Remembered(self._encode_spaced)

    def _edges(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while it is built, each with the
        rank of the merge that swallows it."""
        edges, swallowed = [], _NEVER
        while True:
            edges.append((token, swallowed))
            if token not in self.parts:
                return edges
            *pair, swallowed = self.parts[token]
            token = pair[side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens across their border before
        both are complete.  Of equal merges the leftmost goes first."""
        right_edges = self._edges(right, 0)
        for a, gone_a in self._edges(left, 1):
            for b, gone_b in right_edges:
                rank = self.rank.get((a, b))
                if rank is not None and rank < gone_a and rank <= gone_b:
                    return False
        return True

    def encode_word(self, word: str) -> array:
        """The ids of one pre-token."""
        data = word.encode().decode("latin-1")
        last: list[int | None] = [None] * len(data)  # by the prefix's final position
        size = [0] * len(data)
        apart = self.apart
        for end, (token, n) in self.matches.iter(data):
            if last[end] is None:
                start = end - n
                if start < 0 or (before := last[start]) is not None and apart[before, token]:
                    last[end], size[end] = token, n
        ids, at = array("I"), len(data) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[at]
        ids.reverse()
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(piece)))

    def _encode_spaced(self, piece: str) -> bytes:
        """A piece that followed a space, with that space."""
        if piece.isalpha():
            return self.encode_word(" " + piece).tobytes()
        if not piece or piece[0].isspace():
            raise _LooseSpace
        # Letters and the punctuation after them are always apart.
        stem = piece.rstrip(PUNCTUATION)
        if stem != piece and stem.isalpha():
            return self.spaced_ids[stem] + self.first_ids[piece[len(stem):]]
        return self._encode_piece(" " + piece)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        if self.split_added and any(t in text for t in self.added):
            return b"".join(array("I", [self.added[part]]).tobytes() if part in self.added
                            else self._encode_plain(part) for part in self.split_added.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # A space before a non-space always starts a pre-token, so the text can
        # be cut there and the pieces looked up.
        first, *spaced = text.split(" ")
        try:
            return self.first_ids[first] + b"".join(map(self.spaced_ids.__getitem__, spaced))
        except _LooseSpace:
            return b"".join(map(self.first_ids.__getitem__, _SPACE_BEFORE_WORD.split(text)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(tokenizer_json: str) -> Codec:
    """The worker's codec for a tokenizer, built once."""
    key = hashlib.md5(tokenizer_json.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(tokenizer_json)
    return _codecs[key]


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    ``tokenizer`` is the path of the tokenizer file.  Returns one row per row
    of ``docs``: key, n_tokens, ids_sha256, decoded_sha256 and, unless
    ``with_ids`` is false, ``ids`` (array of long).  A null text counts as
    empty and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_text_file(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in in_pieces(batches, 1, PIECE_BYTES):
            rows = []
            for value in batch.column(1):
                ids = own.encode(value.as_py() or "")
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                       hashlib.sha256(own.decode(ids).encode()).hexdigest())
                rows.append((*row, array("I", ids)) if with_ids else row)
            columns = list(zip(*rows)) or [()] * (3 + with_ids)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                [key, "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:4 + with_ids])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(key, text).mapInArrow(run, schema + ", ids array<long>" * with_ids)
