"""Word and shingle hashes of whole Arrow columns of text, with numpy."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: a random value (capital A-Z as small letters), and whether it
    belongs to a word rather than to white space."""
    values = mix(np.arange(1, 257, dtype="u8"))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    word = np.ones(256, bool)
    word[[0x20, *range(0x09, 0x0E)]] = False
    return values, word


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumprod(np.full(size, _ODD)), np.cumprod(np.full(size, _INVERSE)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, "i8")
    held = np.frombuffer(data, "u1")[at[0]:at[-1]] if data and at[-1] > at[0] else np.zeros(0, "u1")
    return held, at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word, number of words of each text).  Words are
    runs of other characters than space and U+0009 to U+000D; A-Z count as a-z."""
    values, word = _tables()
    data, at = text_bytes(texts)
    inside = word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    out = np.empty(len(starts), "u8")
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = starts[a], ends[b - 1]
        power, inverse = _powers(max(2 * PIECE, 1 << int(high - low).bit_length()))
        total = np.zeros(high - low + 1, "u8")
        np.cumsum(values[data[low:high]] * power[:high - low], out=total[1:])
        s, e = starts[a:b] - low, ends[a:b] - low
        out[a:b] = (total[e] - total[s]) * inverse[s] + (e - s).astype("u8")
    return mix(out), np.diff(np.searchsorted(starts, at))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of every text, as hashes.  A
    text of fewer words has them all as one shingle; one without words has none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    padded = np.concatenate([words, np.zeros(size, "u8")])
    joined = np.zeros(len(words), "u8")
    for i in range(size):
        joined = mix(joined * _ODD + padded[i:i + len(words)])
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= size:
            sets.append(np.unique(joined[end - n:end - size + 1]))
        else:
            whole = np.zeros(1, "u8")
            for w in words[end - n:end]:
                whole = mix(whole * _ODD + w + np.uint64(n))
            sets.append(whole[:min(n, 1)])
    return sets
