"""A trigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and triples over all training texts.  A triple's probability
is interpolated with its last pair's, and that with the word's own.  Only triples
are weighed by how often they occur; pairs and words count by how many different
words were met before them, which the distinct triples tell.
Every table is
dealt to shards by hash, merged there and stored as sorted arrays in the shared
folder.  Workers map the arrays into memory to score texts, so the model may be
larger than a worker's memory and never passes through the driver.

Tokens are lower-cased (A-Z) runs of other characters than white space, then
one end per text; two ends also stand before the first word.  Words are numbered
within their shards, the most frequent first, so that most numbers are small and
pack well.  A pair is both numbers in 64 bits, which bounds the vocabulary at 2**32 words.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.arrays import find_rows, mapped, narrow, pack, parts, save, save_rows, summed, unpack
from adlens.llm.words import mix, word_hashes
from adlens.llm.workers import in_pieces
from adlens.session import fresh_path, shared_dir

END = mix(np.array([0x0E4D], "u8"))[0]
FLUSH_TOKENS = 3_000_000
PIECE_BYTES = 4 << 20
BASE_ADDED = 0.1
NONE = np.int64(-1)
THIRD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all tokens, number of tokens of each text), ends included."""
    words, counts = word_hashes(texts)
    out = np.full(len(words) + len(counts), END)
    ends = np.cumsum(counts + 1) - 1
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = words
    return out, counts + 1


def _before(numbers: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """The token before each token; the end stands before the first."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[np.cumsum(counts) - counts] = end
    return before


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many things were
    counted once to four times."""
    n1, n2, n3, n4 = np.maximum(counts_of_counts.astype(float), 0)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    wanted = [0.0, *(k - (k + 1) * y * more / n if n and more else 0.5 * k
                     for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]
    return np.clip(wanted, 0, [0, 1, 2, 3])


@dataclass
class Words:
    """The vocabulary: shards of sorted hashes with each word's rank in its shard,
    and of counts by rank.  A word's number is rank * shards + shard."""
    hashes: list[str]
    ranks: list[str]
    counts: list[str]
    distinct: int
    total: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, count) of every token; -1 and 0 for unknown ones."""
        back, wanted = pd.factorize(hashes)
        number, count, shards = np.full(len(wanted), NONE), np.zeros(len(wanted), "i8"), len(self.hashes)
        for i, rows in parts(_shard(wanted, shards), shards):
            if self.hashes[i]:
                held = mapped(self.hashes[i])
                at = np.minimum(np.searchsorted(held, wanted[rows]), len(held) - 1)
                known = held[at] == wanted[rows]
                rank = mapped(self.ranks[i])[at].astype("i8")
                number[rows] = np.where(known, rank * shards + i, NONE)
                count[rows] = np.where(known, mapped(self.counts[i])[rank], 0)
        return number[back], count[back]

    def stored(self, files: list[str], numbers: np.ndarray, columns: int) -> np.ndarray:
        """Rows of ``columns`` values that ``files`` hold for each word; 0 for unknown ones."""
        out, known = np.zeros((len(numbers), columns), "i8"), np.flatnonzero(numbers >= 0)
        for i, rows in parts(numbers[known] % len(files), len(files)):
            rows = known[rows]
            out[rows] = mapped(files[i]).reshape(-1, columns)[numbers[rows] // len(files)]
        return out

    @cached_property
    def frequent(self) -> np.ndarray:
        """Words too frequent for one shard to hold all that goes with them: fewer
        than four for each shard."""
        shards = len(self.counts)
        return np.concatenate([np.flatnonzero(mapped(path)[:4 * shards] > self.total // (4 * shards)) * shards + i
                               for i, path in enumerate(self.counts) if path] or [np.zeros(0, "i8")])


@dataclass
class Model:
    words: Words
    end: int
    triples: list[list[str]]  # of each shard: how often each triple was met
    pairs: list[list[str]]  # how often a word followed, words that did so once, twice, more; words before the pair
    about: list[str]  # of each word: pairs it begins that one, two, more words precede, their sum; words before it
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spread: float  # what the discounts leave for unknown words
    types: int  # different pairs


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> HALF) * np.uint64(shards) >> HALF).astype("i8")


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype("u8") << HALF) + second.astype("u8")


def _split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> HALF).astype("i8"), (pairs & np.uint64(0xFFFFFFFF)).astype("i8")


def _hash(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(mix(context) + (last.astype("u8") + np.uint64(1)) * THIRD)


def _place(words: Words, by: np.ndarray, hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards of pairs or triples: those that share the word ``by`` meet in one,
    but those of a very frequent word go by their own hashes."""
    return _shard(mix(np.where(np.isin(by, words.frequent), mix(hashes), by.astype("u8"))), shards)


def _four(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


# Packed rows for a shard (rising keys and columns of sums), or a note in JSON of
# what a finished shard saved and counted; notes have the shard -1.
_ROWS = "shard int, keys binary, sums array<binary>, done string"


def _packed(shard: np.ndarray, shards: int, keys: np.ndarray, *sums: np.ndarray) -> list[tuple]:
    return [(i, pack(keys[rows], True), [pack(s[rows]) for s in sums], None) for i, rows in parts(shard, shards)]


def _unpacked(part: pd.DataFrame) -> list[np.ndarray]:
    return [np.concatenate([unpack(k, True) for k in part["keys"]]),
            *(np.concatenate([unpack(s) for s in column]).astype("i8") for column in zip(*part["sums"]))]


def _counted(texts: DataFrame, read: Callable[[pa.Array], tuple[np.ndarray, ...]],
             flush: Callable[..., list[tuple]]) -> DataFrame:
    """Rows packed by ``flush`` from what ``read`` gives for about ``FLUSH_TOKENS`` tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed():
            rows = flush(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.string()))], ["shard", "keys", "sums", "done"])

        held, size = [], 0
        for batch in in_pieces(batches, 0, PIECE_BYTES):
            held.append(read(batch.column(0)))
            size += len(held[-1][0])
            if size >= FLUSH_TOKENS:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()

    return texts.mapInArrow(run, _ROWS)


def _merge(rows: DataFrame, level: str, merge: Callable[[int, list[np.ndarray]], tuple[list[str], list[int], list[tuple]]],
           ) -> DataFrame:
    """Merge each shard.  ``merge`` gives the files it saved, its counts and rows
    for the next level; notes of earlier levels are passed on."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        shard = int(part["shard"].iloc[0])
        if shard < 0:
            return part
        files, n, further = merge(shard, _unpacked(part))
        note = json.dumps([level, shard, files, [int(x) for x in n]])
        return pd.DataFrame([(-1, None, None, note), *further], columns=["shard", "keys", "sums", "done"])

    return rows.groupBy("shard").applyInPandas(run, _ROWS)


def _finish(rows: DataFrame, shards: int, **counts: int) -> list[tuple[list[list[str]], np.ndarray]]:
    """Run the merges.  For each level, named with how many counts it gives: the
    files of every shard (none for shards without rows), and the sums of the counts."""
    notes = [json.loads(r.done) for r in rows.select("done").collect()]
    out = []
    for level, n in counts.items():
        files, total = [[] for _ in range(shards)], np.zeros(n, "i8")
        for of, shard, saved, counted in notes:
            if of == level:
                files[shard] = saved
                total += counted
        out.append((files, total))
    return out


def _column(files: list[list[str]], k: int) -> list[str]:
    return [f[k] if f else "" for f in files]


def count_words(texts: DataFrame, folder: str, shards: int) -> Words:
    """Count the words of the single column of ``texts``."""
    def flush(hashes):
        keys, n = np.unique(hashes, return_counts=True)
        return _packed(_shard(keys, shards), shards, keys, n)

    def merge(shard, columns):
        keys, counts = summed(*columns)
        order = np.argsort(-counts, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return [save(folder, "words", keys), save(folder, "ranks", narrow(ranks)),
                save(folder, "counts", narrow(counts[order]))], [len(keys), counts.sum()], []

    rows = _merge(_counted(texts, lambda column: tokens(column)[:1], flush), "words", merge)
    (files, (distinct, total)), = _finish(rows, shards, words=2)
    return Words(*(_column(files, k) for k in range(3)), int(distinct), int(total))


def _distinct(context: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct triples, by context and last word, with the sums of their counts."""
    order = np.lexsort((last, context))
    context, last = context[order], last[order]
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (last[1:] != last[:-1])))
    return context[first], last[first], np.add.reduceat(counts[order], first)


def learn(texts: DataFrame, folder: str | None = None, shards: int | None = None) -> Model:
    """Train on the single text column of ``texts``, all of it.

    The model's files go to ``folder``, by default a new one in the shared
    folder; ``shards`` defaults to the number of shuffle partitions.
    """
    spark = texts.sparkSession
    shared_dir(spark)
    folder = folder or fresh_path(spark, "ngrams")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = count_words(texts, folder, shards)
    end = int(words.find(np.array([END]))[0][0])

    def read(column):
        hashes, counts = tokens(column)
        number = words.find(hashes)[0]
        first = _before(number, counts, end)
        return _pair(_before(first, counts, end), first), number

    def flush(context, last):
        context, last, n = _distinct(context, last, np.ones(len(last), "i8"))
        return _packed(_place(words, _split(context)[1], _hash(context, last), shards), shards, context, last, n)

    def merge_triples(shard, columns):
        context, last, n = _distinct(*columns)
        # A triple tells about the pair it begins with, and that one more word precedes its last pair.
        none, one = np.zeros_like(n), np.ones_like(n)
        pairs, *sums = summed(np.concatenate([context, _pair(_split(context)[1], last)]), *(
            np.concatenate([begins, ends]).astype("i8") for begins, ends in (
                (n, none), (n == 1, none), (n == 2, none), (n > 2, none), (none, one))))
        return (save_rows(folder, "triples", _hash(context, last), n), _four(n),
                _packed(_place(words, _split(pairs)[0], mix(pairs), shards), shards, pairs, *sums))

    def merge_pairs(shard, columns):
        pairs, *sums = summed(*columns)
        preceded, (first, second) = sums[-1], _split(pairs)
        none = np.zeros_like(preceded)
        number, *about = summed(np.concatenate([first, second]).astype("u8"), *(
            np.concatenate([begins, ends]).astype("i8") for begins, ends in (
                (preceded == 1, none), (preceded == 2, none), (preceded > 2, none), (preceded, none), (none, preceded > 0))))
        return (save_rows(folder, "pairs", mix(pairs), *sums), [(preceded > 0).sum(), *_four(preceded)],
                _packed(number.astype("i8") % shards, shards, number, *about))

    def merge_words(shard, columns):
        number, *sums = summed(*columns)  # all words of the shard, as each ends a pair
        return [save(folder, "about", narrow(np.column_stack(sums)).ravel())], [*_four(sums[-1]), (sums[-1] > 2).sum()], []

    rows = _merge(_counted(texts, read, flush), "triples", merge_triples)
    rows = _merge(_merge(rows, "pairs", merge_pairs), "about", merge_words)
    (triples, met), (pairs, (types, *before_pairs)), (about, (*before_words, often)) = _finish(
        rows, shards, triples=4, pairs=5, about=5)
    word_discounts = discounts(np.array(before_words))
    spread = float(word_discounts[1:] @ [before_words[0], before_words[1], often]) / max(1, types)
    return Model(words, end, triples, pairs, _column(about, 0), discounts(met), discounts(np.array(before_pairs)),
                 word_discounts, spread, int(types))


def _held(files: list[list[str]], place: np.ndarray, hashes: np.ndarray, columns: int) -> np.ndarray:
    """Rows stored with hashes in the shards ``place``; 0 for what is not there."""
    out = np.zeros((len(hashes), columns), "i8")
    for i, rows in parts(place, len(files)):
        if files[i]:
            out[rows] = find_rows(files[i], hashes[rows], columns)
    return out


def _after(count: np.ndarray, taken: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.maximum(count - taken[np.minimum(count, 3)], 0) / np.maximum(total, 1)


def _left(met: list[np.ndarray], taken: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What the discounts leave for the level below."""
    return np.where(total > 0, taken[1:] @ met / np.maximum(total, 1), 1.0)


def log_probabilities(model: Model, number: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of each token's probability after the two before it in its text;
    ``number`` is -1 for unknown words, ``counts`` has the tokens of each text."""
    words, end, shards = model.words, model.end, len(model.triples)
    first = _before(number, counts, end)
    # One more row, of two ends: the pair that stands before every text.
    left, right = np.append(first, end), np.append(number, end)
    known = np.flatnonzero((left >= 0) & (right >= 0))
    hashes = mix(_pair(left[known], right[known]))
    pairs = np.zeros((len(left), 5), "i8")
    pairs[known] = _held(model.pairs, _place(words, left[known], hashes, shards), hashes, 5)
    preceded = pairs[:-1, 4]
    total, *followed = _before(pairs[:-1], counts, pairs[-1])[:, :4].T
    # A triple can only be known if both of its pairs are.
    rows = np.flatnonzero((total > 0) & (preceded > 0))
    hashes = _hash(_pair(_before(first, counts, end)[rows], first[rows]), number[rows])
    met = np.zeros(len(number), "i8")
    met[rows] = _held(model.triples, _place(words, first[rows], hashes, shards), hashes, 1)[:, 0]

    about = words.stored(model.about, right, 5)
    *begun, sums = _before(about[:-1], counts, about[-1])[:, :4].T
    alone = (_after(about[:-1, 4], model.word_discounts, model.types)
             + max(model.spread, 1e-9) / (words.distinct + 1))
    after_one = _after(preceded, model.pair_discounts, sums) + _left(begun, model.pair_discounts, sums) * alone
    return np.log10(_after(met, model.triple_discounts, total) + _left(followed, model.triple_discounts, total) * after_one)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text: key, n_tokens, n_known, train_tokens, base_score (word
    frequencies alone, with ``BASE_ADDED`` added to each), score (log10
    probability of the text) and perplexity.  A null text has only its end."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        total = own.words.total
        below = np.log10(total + BASE_ADDED * (own.words.distinct + 1))
        for batch in in_pieces(batches, 1, PIECE_BYTES):
            hashes, counts = tokens(batch.column(1))
            number, frequency = own.words.find(hashes)
            logs = log_probabilities(own, number, counts)
            starts = np.cumsum(counts) - counts
            sums = np.add.reduceat(logs, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(np.add.reduceat((frequency > 0).astype("i8"), starts)),
                 pa.array(np.full(len(counts), total, "i8")),
                 pa.array(np.add.reduceat(np.log10(frequency + BASE_ADDED) - below, starts)), pa.array(sums),
                 pa.array(10 ** np.minimum(300, -sums / counts))],
                [key, "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"{key} {kind}, n_tokens long, n_known long, train_tokens long,"
                                                  " base_score double, score double, perplexity double")
