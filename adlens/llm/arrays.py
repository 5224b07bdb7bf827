"""Numeric arrays in the cluster's shared folder, mapped into workers' memory."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs


def save(folder: str, name: str, array: np.ndarray) -> str:
    """Write an array under a name of its own, so a retried task never touches
    a file that is in use.  Returns its path."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    system, target = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(target), recursive=True)
    with system.open_output_stream(target, compression=None) as f:
        f.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    return path


@cache
def mapped(path: str) -> np.ndarray:
    """A saved array, memory-mapped.  From a store that is no local file system
    the worker first takes a copy, which it removes at its end."""
    system, target = fs.FileSystem.from_uri(path)
    dtype = "<" + path.rsplit(".", 1)[1]
    if not isinstance(system, fs.LocalFileSystem):
        handle, copy = tempfile.mkstemp()
        with system.open_input_stream(target, compression=None) as source, os.fdopen(handle, "wb") as f:
            while chunk := source.read(1 << 24):
                f.write(chunk)
        atexit.register(os.unlink, copy)
        target = copy
    return np.memmap(target, dtype, "r") if os.path.getsize(target) else np.zeros(0, dtype)


def pack(numbers: np.ndarray, rising: bool = False) -> bytes:
    """Non-negative integers compressed by their bytes' places; rising ones by
    their differences."""
    numbers = numbers.astype("<u8")
    if rising:
        numbers = np.diff(numbers, prepend=np.zeros(1, "<u8"))
    planes = np.ascontiguousarray(numbers.view("u1").reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1").reshape(8, -1)
    numbers = np.ascontiguousarray(planes.T).reshape(-1).view("<u8")
    return np.cumsum(numbers, dtype="u8") if rising else numbers


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, rising, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, "i8")
    return (keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values))


def narrow(numbers: np.ndarray) -> np.ndarray:
    """Non-negative integers in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def parts(group: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """(group, its rows in their order) of every group that has some."""
    order = np.argsort(group.astype(np.min_scalar_type(groups)), kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=groups)).tolist()
    return ((i, order[a:b]) for i, (a, b) in enumerate(zip([0, *ends], ends)) if b > a)


def save_rows(folder: str, name: str, hashes: np.ndarray, *columns: np.ndarray) -> list[str]:
    """Save rows of non-negative integers under distinct, evenly spread 64-bit
    hashes, for ``find_rows``.  Equal rows are stored once.

    The sorted hashes are cut into buckets of 8 to 16 by their first bits;
    the 32 bits after those are kept, so a hash that was not saved is taken for
    one that was about once in 300 million times.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    bits = max(1, (len(hashes) // 16).bit_length())
    starts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype="u8"))
    kind = np.zeros(len(hashes), "i8")
    for column in columns:
        kind = pd.factorize(kind * (int(column.max(initial=0)) + 1) + column)[0]
    example = np.zeros(kind.max(initial=-1) + 1, "i8")
    example[kind] = np.arange(len(kind))
    return [save(folder, name, ((hashes << np.uint64(bits)) >> np.uint64(32)).astype("u4")),
            save(folder, f"{name}_starts", narrow(starts)), save(folder, f"{name}_kinds", narrow(kind[order])),
            save(folder, f"{name}_rows", np.column_stack([c[example] for c in columns]).astype("i8").ravel())]


def find_rows(files: list[str], hashes: np.ndarray, columns: int) -> np.ndarray:
    """The rows saved under hashes; zeros for those that were not saved."""
    held, starts, kinds, rows = map(mapped, files)
    bits = np.uint64((len(starts) - 1).bit_length() - 1)
    bucket = (hashes >> (np.uint64(64) - bits)).astype("i8")
    wanted = ((hashes << bits) >> np.uint64(32)).astype("u4")
    low, end = starts[bucket].astype("i8"), starts[bucket + 1].astype("i8")
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        below = (low < high) & (held[np.minimum(middle, len(held) - 1)] < wanted)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    at = np.minimum(low, len(held) - 1)
    known = (low < end) & (held[at] == wanted)
    return np.where(known[:, None], rows.reshape(-1, columns)[kinds[at]], 0)
