"""Secret scans: fixed token shapes, and credential values that are hard to guess.

Three shapes are always reported: assignments of a long value to a credential
name, access key ids and long hex strings.  Beyond them, the value given to a
credential name anywhere in the text is priced: the cheapest way to build it
from words, dates, repeats, keyboard walks and brute-forced characters gives
the guesses an attacker needs.  Words are those that lead leaked passwords and
the ``DICTIONARY_WORDS`` most frequent ones of the documents themselves, priced
by rank; other letters cost brute force.  Values above ``MIN_DIGITS`` decimal digits of
guesses are reported as ``guess``; weaker ones (placeholders, plain words) are
not secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = r"password|passwd|secret|token|api_?key"
ASSIGN = re.compile(rf"(?ai)({NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_VALUE = 12
KINDS = ("assign", "access", "hex", "guess")
# Names whose value is priced, with the value up to a space, quote or bracket.
CONTEXT = re.compile(rf"(?ai)(?:{NAMES}|passphrase|pwd|credentials?)[\"']?\x20*[:=]\x20*[\"']?([^\s\"'<>(){{}}\[\],;]+)")
MIN_DIGITS = 9.0

# Words that lead lists of leaked passwords, most frequent first.
COMMON_WORDS = """password qwerty admin welcome letmein monkey dragon master login princess sunshine football
iloveyou shadow michael superman hello charlie secret summer winter spring autumn flower baseball batman trustno
changeme example default test guest root user server access hunter ranger soccer hockey killer george andrew
jordan jennifer computer internet ginger pepper cheese cookie orange purple silver golden love""".split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DICTIONARY_WORDS = 100_000
LONGEST_SPAN = 40
# A word of prose: letters between spaces, perhaps in quotes or before a stop.
PROSE_WORD = rf"""(?<![^\s("'])\p{{L}}{{3,{LONGEST_SPAN}}}+(?![^\s.,;:!?)"'])"""
JOIN_DIGITS = 1.0
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
_NEXT_KEY = {a + b for row in KEYBOARD_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_PLAIN_LETTERS = str.maketrans("@4301$57", "aaeoisst")


def learn_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """Ranks, from 1, of the words that stand in most documents, with the leading
    words of leaked passwords.  Values of credential names do not count, nor do
    words of a single text and its copies, so a secret does not become a word."""
    prose = F.regexp_replace(F.col(text), CONTEXT.pattern.replace("(?ai)", "(?i)"), " ")
    words = F.array_distinct(F.regexp_extract_all(F.lower(prose), F.lit(PROSE_WORD), F.lit(0)))
    ranked = (docs.select(F.xxhash64(text).alias("of"), F.explode(words).alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), F.min("of").alias("low"), F.max("of").alias("high"))
              .filter("low != high").orderBy(F.desc("n"), "word").limit(size).select("word").toArrow())
    ranks = {w: i + 1 for i, w in enumerate(ranked["word"].to_pylist())}
    return ranks | {w: min(r, ranks.get(w, r)) for w, r in _RANKS.items()}


def _runs(holds: Iterable[bool]) -> list[int]:
    """For every place, how many in a row hold from there on."""
    runs = [0]
    for held in reversed([*holds]):
        runs.append(runs[-1] + 1 if held else 0)
    return runs[::-1]


def _span_digits(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, log10 guesses) of the patterns found in a value."""
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)  # places must not move
    plain = low.translate(_PLAIN_LETTERS)
    walks = _runs(a + b in _NEXT_KEY for a, b in zip(low, low[1:]))
    repeats = {unit: _runs(a == b for a, b in zip(value, value[unit:])) for unit in range(1, min(5, len(value)))}
    for start in range(len(value)):
        for end in range(start + 3, min(len(value), start + LONGEST_SPAN) + 1):
            if (word := plain[start:end]) in ranks:
                changed = (word != low[start:end]) + (value[start:end] != low[start:end])
                yield start, end, math.log10(ranks[word]) + 0.5 * changed
        if m := _DATE.match(value, start):
            yield start, m.end(), 4.6 if m.end() - start > 4 else 2.1  # days and years within a lifetime
        if walks[start] >= 2:
            keys = walks[start] + 1
            yield start, start + keys, math.log10(47 * 2 * keys)  # key, direction and length
        for unit, runs in repeats.items():
            times = 1 + runs[start] // unit if start < len(runs) else 1
            if times > 1 and times * unit >= 3:
                yield start, start + times * unit, unit * _char_digits(value[start]) + math.log10(times)


def _char_digits(c: str) -> float:
    """log10 of the characters to try for one brute-forced character."""
    return 1.0 if c.isdigit() else 1.3 if c.isalpha() and c.isascii() else 1.6


def guess_digits(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of a value needs;
    ``ranks`` holds the words to try first to last."""
    by_end: dict[int, list[tuple[int, float]]] = {}
    for start, end, digits in _span_digits(value, ranks):
        by_end.setdefault(end, []).append((start, digits))
    # Two costs per prefix: ending in a pattern, or in brute-forced characters.
    pattern, brute = [0.0], [math.inf]
    for end in range(1, len(value) + 1):
        best = min((min(pattern[s], brute[s]) + (JOIN_DIGITS if s else 0) + d for s, d in by_end.get(end, ())),
                   default=math.inf)
        brute.append(_char_digits(value[end - 1])
                     + min(brute[end - 1], pattern[end - 1] + (JOIN_DIGITS if end > 1 else 0)))
        pattern.append(best)
    return min(pattern[-1], brute[-1])


def find_spans(text: str, ranks: dict[str, int] = _RANKS, min_digits: float = MIN_DIGITS) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all secrets, by start and then kind; ends
    are exclusive, in code points.  A credential value that a fixed shape covers is
    not reported again; one that it covers in part is, whatever its price."""
    fixed = [[m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE],
             [m.span() for m in ACCESS.finditer(text)], [m.span() for m in HEX.finditer(text)]]
    spans = [(*span, kind) for kind, found in enumerate(fixed) for span in found]
    ends = [[end for _, end in found] for found in fixed]
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        met = covered = False
        for found, stops in zip(fixed, ends):
            at = bisect_right(stops, start)  # the first that ends behind the value's start
            if at < len(found) and found[at][0] < end:
                met = True
                covered |= found[at][0] <= start and end <= found[at][1]
        if not covered and (met or guess_digits(m[1], ranks) >= min_digits):
            spans.append((start, end, 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text: key, n_assign, n_access, n_hex, base_sha256 (of the
    fixed shapes, written as in ``spans``) and spans (``kind:start:end``, comma-joined).
    A null text counts as empty and has none."""
    ranks = docs.sparkSession.sparkContext.broadcast(learn_words(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for value in batch.column(1):
                spans = find_spans(value.as_py() or "", ranks.value)
                base = [s for s in spans if s[2] < 3]
                row = (*(sum(s[2] == k for s in base) for k in range(3)),
                       hashlib.sha256(written(base).encode()).hexdigest(), written(spans))
                for column, v in zip(columns, row):
                    column.append(v)
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"{key} {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; a null text
    stays null."""
    ranks = docs.sparkSession.sparkContext.broadcast(learn_words(docs, text))

    @F.pandas_udf("string")
    def clean(texts):
        def one(value):
            if value is None:
                return None
            parts, at = [], 0
            for start, end, _ in find_spans(value, ranks.value):
                if end > at:
                    parts += [value[at:max(at, start)], mark * (start >= at)]
                    at = end
            return "".join(parts) + value[at:]
        return texts.map(one)

    return docs.withColumn(text, clean(F.col(text)))
