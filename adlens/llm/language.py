"""Language identification of whole texts and of spans in mixed texts.

Words are runs of letters and the marks that follow them.  The script a word is written in narrows the
languages it can be in; letter trigrams score it in each of those.  Viterbi's
algorithm then labels the words with the cheapest sequence of languages, where
every switch costs a penalty, so single odd words do not break a span.  The
language of a text is the one with the most letters.

Trigram scores and the scripts of each language are learned from labelled
documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.workers import in_pieces

UNKNOWN = "und"
# Labelled documents of each language that the scores are fitted on, at most.
FIT_ROWS = 2000
BUCKETS = 1 << 18
SMOOTHING = 0.5
SWITCH_PENALTY = 12.0
SCORED_LETTERS = 1 << 20
RULED_OUT = -1e4
# A language is written in a script that holds this share of its letters.
SCRIPT_SHARE = 0.01

# First and last code point of the scripts that tell languages apart.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)), "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),), "armenian": ((0x530, 0x58F),), "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)), "devanagari": ((0x900, 0x97F),),
    "bengali": ((0x980, 0x9FF),), "tamil": ((0xB80, 0xBFF),), "thai": ((0xE00, 0xE7F),), "georgian": ((0x10A0, 0x10FF),),
    "kana": ((0x3040, 0x30FF),), "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3134F)),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}


@cache
def _marks() -> np.ndarray:
    """Whether a code point is a mark that joins the letter before it."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)), bool, 0x110000)


@cache
def _script_of() -> np.ndarray:
    """Script number by code point: 0 neither letter nor mark, 1 one of other scripts."""
    table = np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), "u1", 0x110000)
    for number, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            table[first:last + 1] *= number
    return table


@dataclass
class Words:
    """The words of some texts: trigram buckets of all letters (and of the end
    of each word), where each word's begin, its letters, its script and its text."""
    trigrams: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    counts: np.ndarray  # words of each text
    positions: np.ndarray  # of each word in its text's small letters


def find_words(texts: list[str]) -> Words:
    lowered = [t.lower() for t in texts]
    sizes = np.array([len(t) + 2 for t in lowered])
    points = np.frombuffer("".join(f"  {t}" for t in lowered).encode("utf-32-le", "surrogatepass") + bytes(8), "<u4")
    script = _script_of()[points]
    letter = script > 0
    mark = letter & _marks()[points]
    if mark.any():  # those that no letter of the same word precedes, as in emoji, are no letters
        place = np.arange(len(points))
        letter &= np.maximum.accumulate(np.where(letter & ~mark, place, -1)) > np.maximum.accumulate(np.where(letter, -1, place))
    own = np.where(letter, points, 0).astype("u8")
    mixed = own[2:] * np.uint64(0x9E3779B97F4A7C15) ^ own[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ own[:-2] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    buckets = (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype("i4")
    begin = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    # A word's trigrams end at each of its letters and at the place after it.
    used = letter[2:].copy()
    used[end - 2] = True
    letters = end - begin
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.searchsorted(begin, bounds)
    return Words(buckets[used], np.cumsum(letters + 1) - letters - 1, letters, script[begin], np.diff(first),
                 begin - np.repeat(bounds[:-1], np.diff(first)) - 2)


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    scores: np.ndarray  # bucket x language: log probability
    written: np.ndarray  # script x language: whether the language uses the script

    def word_scores(self, words: Words) -> np.ndarray:
        """word x language; languages that do not use the word's script are ruled out."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), "f4")
        out = np.add.reduceat(self.scores[words.trigrams], words.starts, axis=0)
        allowed = self.written[words.scripts]
        out[~allowed & allowed.any(1, keepdims=True)] = RULED_OUT
        return out


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language number of every word of many texts at once, by Viterbi's
    algorithm: ``scores`` has the words of all texts in order."""
    order = np.argsort(-counts, kind="stable")
    offsets = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    came = np.zeros(scores.shape, "i2")  # the language of the word before
    best = np.zeros((len(counts), scores.shape[1]), "f8")
    same = np.arange(scores.shape[1])
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    for step, n in enumerate(active):
        at, now = offsets[:n] + step, best[:n]
        top = now.argmax(1)
        jump = now[np.arange(n), top][:, None] - penalty
        came[at] = np.where(now >= jump, same, top[:, None])
        best[:n] = np.maximum(now, jump) + scores[at]
    labels = np.zeros(len(scores), "i2")
    now = best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = offsets[:n] + step
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          fit_rows: int = FIT_ROWS) -> Model:
    """Learn from documents with a text and a language; at most about
    ``fit_rows`` of each language, drawn by a hash of ``key``.  Spark sums the
    trigram counts; a table of ``BUCKETS`` numbers per language reaches the driver."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, text, lang)
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((UNKNOWN,), np.zeros((BUCKETS, 1), "f4"), np.ones((len(SCRIPTS) + 2, 1), bool))
    share = F.coalesce(*[F.when(F.col(lang) == k, F.lit(fit_rows / n)) for k, n in sizes.items()])
    sample = rows.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 20)) < share * (1 << 20)).select(text, lang)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), BUCKETS), "i8")
        scripts = np.zeros((len(languages), len(SCRIPTS) + 2), "i8")
        for batch in in_pieces(batches, 0, SCORED_LETTERS):
            kinds = np.array(batch.column(1).to_pylist())
            for i, k in enumerate(languages):
                words = find_words([t.as_py() for t in batch.column(0).filter(pa.array(kinds == k))])
                seen[i] += np.bincount(words.trigrams, minlength=BUCKETS)
                scripts[i] += np.bincount(words.scripts, words.letters, len(SCRIPTS) + 2).astype("i8")
        for kind, table in (("trigram", seen), ("script", scripts)):
            i, slot = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(i)), pa.array(i, pa.int32()), pa.array(
                slot, pa.int32()), pa.array(table[i, slot], pa.int64())], ["kind", "i", "slot", "n"])

    summed = (sample.mapInArrow(count, "kind string, i int, slot int, n long")
              .groupBy("kind", "i", "slot").agg(F.sum("n").alias("n")).toArrow())
    tables = {"trigram": np.zeros((BUCKETS, len(languages))), "script": np.zeros((len(SCRIPTS) + 2, len(languages)))}
    for kind, table in tables.items():
        part = summed.filter(pa.compute.equal(summed["kind"], kind))
        table[part["slot"].to_numpy(), part["i"].to_numpy()] = part["n"].to_numpy()
    seen, scripts = tables["trigram"], tables["script"]
    distinct = np.count_nonzero(seen.any(1)) + 1
    scores = np.log((seen + SMOOTHING) / (seen.sum(0) + SMOOTHING * distinct))
    return Model(languages, scores.astype("f4"), scripts > SCRIPT_SHARE * scripts.sum(0))


def spans(text: str, model: Model, penalty: float = SWITCH_PENALTY) -> list[tuple[int, int, str]]:
    """(start, end, language) of the stretches of one language in a text, from
    the first to the last letter of each (positions in its small letters)."""
    words = find_words([text])
    labels = label_words(model.word_scores(words), words.counts, penalty)
    found: list[tuple[int, int, str]] = []
    for start, n, label in zip(words.positions.tolist(), words.letters.tolist(), labels.tolist()):
        name = model.languages[label]
        if found and found[-1][2] == name:
            start = found.pop()[0], start
        else:
            start = start, start
        found.append((start[0], start[1] + n, name))
    return found


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text",
            penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The main language of every text: key, lang_pred, score (its share of the
    letters) and n_spans.  A text without letters, or null, gives ``und``, 0 and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in in_pieces(batches, 1):
            scored, letters, counts = [], [], []
            for piece in in_pieces(iter([batch]), 1, SCORED_LETTERS):
                words = find_words([t or "" for t in piece.column(1).to_pylist()])
                scored.append(own.word_scores(words))
                letters.append(words.letters)
                counts.append(words.counts)
            count, letter = np.concatenate(counts), np.concatenate(letters)
            labels = label_words(np.concatenate(scored), count, penalty)
            text_of = np.repeat(np.arange(len(count)), count)
            held = np.zeros((len(count), len(own.languages)))
            np.add.at(held, (text_of, labels), letter)
            total, top = held.sum(1), held.argmax(1)
            switch = (text_of[1:] != text_of[:-1]) | (labels[1:] != labels[:-1])
            spans_of = np.bincount(text_of[np.concatenate([[True], switch])[:len(text_of)]], minlength=len(count))
            names = [own.languages[i] if n else UNKNOWN for i, n in zip(top, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(held.max(1) / np.maximum(total, 1)),
                 pa.array(spans_of, pa.int64())], [key, "lang_pred", "score", "n_spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"{key} {kind}, lang_pred string, score double, n_spans long")
