"""Toxicity: a weighted lexicon matched by Aho-Corasick.

Texts are folded first: small letters without accents, homoglyphs and digits or
signs written for letters.  Lexicon terms are whole words or word beginnings with a weight,
learned from labelled documents.  Exception phrases are longer words that hold
a term but stand in clean documents; what lies inside one does not count.  The
weights found are summed, normalised by the length of the text, and turned
into a score from 0 to 1 by a logistic function fitted to the labels.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import shared_dir

# Labelled rows of each kind that the lexicon is fitted on, at most.
FIT_ROWS = 4000
# A term stands in at least so many different toxic texts, and its weight tells that
# this is no chance: with as many clean texts, none holding it, 18 are enough.
MIN_TOXIC_TEXTS = 4
MIN_WEIGHT = 2.5
SAMPLE_PARTS = 16
BEGINNINGS = range(4, 9)

# Letters of other scripts, digits and signs that are written for Latin letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "ɡ": "g", "һ": "h", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ρ": "p", "ν": "v",
    "ι": "i", "κ": "k", "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "!": "i",
}
_BREAKS = {c: " " for c in "\t\n\r\x0b\x0c.,;:?\"'()[]{}<>|/\\*#&%+=~`^-_«»“”‘’…"}
# Letters with accents, and styled ones such as full-width or mathematical letters, by
# the plain letter they are made of.
_STYLED = {chr(c): (LOOKALIKES | _BREAKS).get(plain[0], plain[0].lower())
           for first, last in ((0xC0, 0x24F), (0x1E00, 0x1EFF), (0x2100, 0x214F), (0x2460, 0x24FF), (0xFF00, 0xFF5E), (0x1D400, 0x1D7FF))
           for c in range(first, last + 1)
           if (plain := unicodedata.normalize("NFKD", chr(c)).strip("()"))[:1].isascii() and plain[:1]
           and all(unicodedata.combining(x) for x in plain[1:])}
_HIDDEN = {chr(c): None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370))}
_NUMBERS = re.compile(r"(?<!\w)\d+(?!\w)")
_ENDING_MARK = re.compile(r"!(?!\w)")
_FOLD = str.maketrans(_STYLED | LOOKALIKES | _BREAKS | _HIDDEN)


def fold(text: str) -> str:
    """A text as the lexicon sees it: words between single characters of space.
    An exclamation mark stands for a letter only inside a word, and numbers are
    left out."""
    return f" {_ENDING_MARK.sub(' ', _NUMBERS.sub(' ', text.lower())).translate(_FOLD)} "


def _candidates(text: str) -> set[str]:
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in BEGINNINGS if n <= len(word))
    return found


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights (negative infinity for exceptions) and the logistic
    function's factors for the sum of weights, their share in the text, and 1."""
    weights: dict[str, float]
    factors: tuple[float, float, float] = (1.0, 0.0, -1.0)

    def matcher(self):
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(term, (len(term), weight))
        automaton.make_automaton()
        return automaton


def measure(text: str, matcher) -> tuple[float, float]:
    """(log of 1 + the weights found, weight per hundred characters)."""
    text = fold(text)
    # Of terms that start at one place the longest counts.
    longest: dict[int, tuple[int, float]] = {}
    if len(matcher):
        for end, (n, weight) in matcher.iter(text):
            longest[end - n] = max(longest.get(end - n, (0, 0.0)), (n, weight))
    total, covered = 0.0, -1
    for start in sorted(longest):
        n, weight = longest[start]
        if weight == -math.inf:
            covered = max(covered, start + n)
        elif start >= covered:
            total += weight
    return math.log1p(total), math.log1p(100 * total / len(text))


def _fit(rows: np.ndarray, toxic: np.ndarray, mass: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's steps, with a small ridge so that
    separable labels keep finite factors."""
    x = np.column_stack([rows, np.ones(len(rows))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.array([1e-2, 1e-2, 1e-4])
        step = np.linalg.solve((x.T * (mass * p * (1 - p))) @ x + np.diag(ridge), x.T @ (mass * (toxic - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def draw_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic", fit_rows: int = FIT_ROWS) -> DataFrame:
    """(key, label, share) of about ``fit_rows`` rows of each label (1 or 0), or all if
    they are fewer, drawn by a hash of ``key``; ``share`` is the part of the label's
    rows that was drawn.  A key with both labels is toxic."""
    rows = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.coalesce(*(F.when(F.col(label) == k, F.lit(min(1.0, fit_rows / n))) for k, n in counts.items()), F.lit(1.0))
    return (rows.select(key, label, share.alias("share")).filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.col("share") * (1 << 20))
            .groupBy(key).agg(F.max(F.struct(label, "share")).alias("drawn")).select(key, f"drawn.{label}", "drawn.share"))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          fit_rows: int = FIT_ROWS, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Fit a lexicon to the documents (key, text) that ``labels`` (key, label 1 or 0) names.

    About ``fit_rows`` rows of each label are used at most.  They are drawn from the
    labels alone, so of the documents only the drawn ones leave the scan.  Texts that
    repeat count once for the terms.  ``exceptions`` are further phrases that never
    count.  Without toxic or clean texts the lexicon is empty and every score is low.
    """
    shared_dir(docs.sparkSession)
    phrases = {fold(e): -math.inf for e in exceptions}
    # At most about twice fit_rows narrow rows.
    drawn = F.broadcast(draw_labels(labels, key, label, fit_rows))
    sample = (docs.select(key, text).filter(F.col(text).isNotNull()).join(drawn, key)
              .groupBy(text, label).agg(F.sum(1 / F.col("share")).alias("mass"))
              .repartition(SAMPLE_PARTS).checkpoint())
    if sample.select(label).distinct().count() < 2:
        return Lexicon(phrases, (1.0, 0.0, -4.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        documents = [0, 0]
        for batch in batches:
            for value, kind in zip(batch.column(0), batch.column(1).to_pylist()):
                found[kind].update(_candidates(value.as_py()))
                documents[kind] += 1
        found[0][""], found[1][""] = documents
        terms = sorted(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([found[0][t] for t in terms], pa.int64()),
                                          pa.array([found[1][t] for t in terms], pa.int64())], ["term", "clean", "toxic"])

    counted = (sample.mapInArrow(count, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    (totals,) = [(r.clean, r.toxic) for r in counted.filter(F.col("term") == "").collect()] or [(0, 0)]
    # As if the term stood in one clean document more than were seen.
    weight = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 1.5) / (totals[0] + 1))
    # The terms are those of a sample of bounded size.
    best = (counted.filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("term") != "") & (weight >= MIN_WEIGHT))
            .select("term", weight.alias("weight")).collect())
    # A longer term adds nothing where its beginning weighs as much.
    weights: dict[str, float] = {}
    for r in sorted(best, key=lambda r: (len(r.term), r.term)):
        shorter = [weights[r.term[:n]] for n in range(5, len(r.term)) if r.term[:n] in weights]
        if not shorter or r.weight > max(shorter) + 1:
            weights[r.term] = r.weight
    lexicon = Lexicon(weights | _clean_words(counted, weights) | phrases)
    measured = sample.mapInArrow(_measuring(lexicon.weights), "total double, share double, toxic int, mass double").toPandas()
    mass = measured["mass"].to_numpy()
    factors = _fit(measured[["total", "share"]].to_numpy(), measured["toxic"].to_numpy(float), mass / mass.mean())
    return Lexicon(lexicon.weights, factors)


def _clean_words(counted: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Words that begin like a lexicon term but stand mostly in clean documents."""
    beginnings = [t for t in weights if not t.endswith(" ")]
    if not beginnings:
        return {}
    held = F.array(*[F.lit(t) for t in beginnings])
    found = counted.filter(F.col("term").endswith(" ") & (F.col("clean") >= 2) & (F.col("clean") > 2 * F.col("toxic"))
                           & F.exists(held, lambda t: F.col("term").startswith(t)))
    return {r.term: -math.inf for r in found.collect()}


def _measuring(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Lexicon(weights).matcher()
        for batch in batches:
            found = [measure(v.as_py(), matcher) for v in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.float64()), pa.array(
                [b for _, b in found], pa.float64()), batch.column(1).cast(pa.int32()), batch.column(2)], ["total", "share", "toxic", "mass"])
    return run


def score(text: Column, lexicon: Lexicon) -> Column:
    """The toxicity of a text column, 0 to 1; a null text counts as empty."""
    held: list = []

    @F.pandas_udf("double")
    def of(texts):
        if not held:
            held.append(lexicon.matcher())
        a, b, c = lexicon.factors
        totals = np.array([measure(t or "", held[0]) for t in texts]).reshape(-1, 2)
        return type(texts)(1 / (1 + np.exp(-np.clip(totals @ [a, b] + c, -30, 30))))

    return of(text)
