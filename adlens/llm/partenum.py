"""N-gram Jaccard join with PartEnum signatures.

Texts are sets of word shingles; two sets link when their Jaccard similarity
reaches a threshold.  Sets are put in bands of similar size.  Within a band,
similar sets differ in at most k shingles, so when the domain of shingles is
partitioned into more than k / 2 groups, some group holds at most one
differing shingle; and of the cells it is divided into, all but one agree.
The signatures of a set are therefore the contents of every group without one
of its cells, and linked sets share at least one.  A set signs for its own band
and the next, so partners of neighbouring bands meet.

More groups than needed are cut (``SPARE``), so linked sets share several
signatures.  Every set leaves out as many, less one, of those that hold the fewest
shingles: unrelated texts would meet in nearly empty ones, and the more texts there
are, the more would meet in each.  Partners rank what they share alike, so one is left.

What follows keeps the work linear in the rows:

1. Equal sets form a class; only classes are compared.
2. Signatures held by the same classes are merged.  Holders of a signature are
   compared by parity sketches, which never underrate similarity, in blocks of
   bounded size; what may link forms clusters.
3. Within clusters, again in blocks, the shingle sets are compared exactly.
   Pairs that are already connected need no comparison, so a group of copies
   costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.grouping import if_small_broadcast, in_bins, in_blocks
from adlens.llm.words import mix, shingle_sets
from adlens.llm.workers import in_pieces
from adlens.operators.graph import connected_components
from adlens.session import shared_dir

CELLS = 3
SPARE = 4  # one spare group for so many
NEIGHBOURS = 8
BLOCK = 1000
SKETCH_BITS = (1 << 8, 1 << 15)  # of the shortest and the longest sketch
FINE = 4  # times as many bits where whole sets are at hand
PIECE_BYTES = 4 << 20


def most_apart(percent: int, sizes: int | np.ndarray) -> int | np.ndarray:
    """How many shingles two linked sets can differ in, by the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


class Bands:
    """Size bands: a partner of a set is in its own band or the ones beside it."""

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [1]

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, (self.tops[-1] + 1) * 100 // self.percent))
        return int(np.searchsorted(self.tops, size))

    def top(self, band: int) -> int:
        self.of(self.tops[-1] + 1) if band >= len(self.tops) else None
        return self.tops[band]


def signatures(sets: list[np.ndarray], bands: Bands, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of sets that are not empty, and which set each belongs to."""
    found, owners = [], []
    shingles = np.concatenate([np.zeros(0, "u8"), *sets])
    lengths = np.array([len(s) for s in sets], "i8")
    own = np.array([bands.of(n) for n in lengths.tolist()], "i8")
    for band in (own, own + 1):
        apart = most_apart(bands.percent, 2 * np.array([bands.top(b) for b in band.tolist()], "i8"))
        needed = apart // 2 + 1
        groups = needed + -(-needed // SPARE)
        # Partners share at least two signatures of a group without a differing
        # shingle, and one of a group with one.
        shared = 2 * groups - apart
        places = groups * cells
        owner = np.repeat(np.arange(len(sets)), places)
        begin = np.cumsum(places) - places
        number = np.arange(len(owner)) - begin[owner]
        salt = mix((band + 1).astype("u8"))
        spread = mix(shingles ^ np.repeat(salt, lengths))
        cell = np.repeat(begin, lengths) + (
            (spread >> np.uint64(32)) * np.repeat(places, lengths).astype("u8") >> np.uint64(32)).astype("i8")
        values = mix(spread)
        # Sums of 32-bit halves are exact as doubles.
        low, high = (np.bincount(cell, half, len(owner)).astype("u8")
                     for half in (values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)))
        sums = ((high << np.uint64(32)) + low).reshape(-1, cells)
        sizes = np.bincount(cell, minlength=len(owner)).reshape(-1, cells)
        kept = (sums.sum(1, dtype="u8")[:, None] - sums).ravel()
        held = (sizes.sum(1)[:, None] - sizes).ravel()
        signed = mix(kept + mix((number + 1).astype("u8") + salt[owner]))
        # Where nothing may differ, only equal sets link.
        chosen = np.lexsort((signed, held, owner))[(number >= shared[owner] - 1) & (apart[owner] > 0)]
        found.append(signed[chosen])
        owners.append(owner[chosen])
    return np.concatenate(found), np.concatenate(owners)


def sketch(shingles: np.ndarray, fine: int = 1) -> bytes:
    """The parity of the number of shingles in each of many buckets: ``fine`` times
    as many as shingles, or up to twice that.  Two sketches differ in no more bits
    than the sets differ in shingles."""
    low, high = SKETCH_BITS
    size = fine * min(high, max(low, 1 << (len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles >> np.uint64(7)).astype("i8") % size, minlength=size) & 1
    return np.packbits(odd.astype(bool)).tobytes()


class Sketches:
    """Sketches of n sets, longer ones folded to meet shorter ones."""

    def __init__(self, sketches: list[bytes]):
        self.width = np.array([len(s) for s in sketches], "i8")
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        width = int(self.width.max(initial=0))
        rows, table = np.zeros(0, "i8"), np.zeros((0, width // 8), "u8")
        while width and width >= self.width.min():
            own = np.flatnonzero(self.width == width)
            held = np.frombuffer(b"".join(sketches[i] for i in own), "u8").reshape(-1, width // 8)
            rows, table = np.concatenate([rows, own]), np.concatenate([table, held])
            place = np.zeros(len(sketches), "i8")
            place[rows] = np.arange(len(rows))
            self.tables[width] = place, table
            width //= 2
            table = table[:, :width // 8] ^ table[:, width // 8:]

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many bits the sketches of each pair differ."""
        width, found = np.minimum(self.width[a], self.width[b]), np.zeros(len(a), "i8")
        for w in np.unique(width).tolist():
            place, table = self.tables[w]
            at = np.flatnonzero(width == w)
            found[at] = np.bitwise_count(table[place[a[at]]] ^ table[place[b[at]]]).sum(1, dtype="i8")
        return found


class Forest:
    """Which of n items are connected."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.root[a] != self.root[b]

    def join(self, a: int, b: int) -> bool:
        a, b = self.root[a], self.root[b]
        if a != b:
            self.root[self.root == max(a, b)] = min(a, b)
        return a != b


def _near_pairs(group: np.ndarray, sets: np.ndarray, sizes: np.ndarray, sketches: Sketches, percent: int,
                forest: Forest) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that meet in a group, are not connected yet and may link by
    their sizes and sketches.  Rows (group, set) are sorted by group.

    Each row meets its next few neighbours first, which connects most of a group of
    copies.  Then the largest connected part of a group is put last, and only the
    other rows go on to meet all that follow them."""
    ends = np.searchsorted(group, group, "right")

    def meet(sets: np.ndarray, first: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for step in range(1, steps + 1):
            first = first[first + step < ends[first]]
            if not len(first):
                return
            a, b = sets[first], sets[first + step]
            open_ = forest.apart(a, b)
            a, b = a[open_], b[open_]
            most = most_apart(percent, sizes[a] + sizes[b])
            near = np.abs(sizes[a] - sizes[b]) <= most
            a, b, most = a[near], b[near], most[near]
            near = sketches.differences(a, b) <= most
            yield a[near], b[near]

    yield from meet(sets, np.arange(len(group)), NEIGHBOURS)
    large = ends - np.searchsorted(group, group) > NEIGHBOURS + 1
    if large.any():
        part = forest.root[sets]
        size = pd.Series(part).groupby([group, part]).transform("size").to_numpy()
        order = np.lexsort((part, size, group))
        part = part[order]
        yield from meet(sets[order], np.flatnonzero(large & (part != part[ends - 1])), len(group))


def link(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
         cells: int = CELLS, block: int = BLOCK) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least
    ``percent`` / 100 between their sets of ``shingle``-word shingles.

    Returns one row per row of ``docs``: key, n_shingles and component_id (the
    smallest key reachable by links, itself included).  Texts without words,
    or null, have 0 shingles and link with nothing.  Rows that repeat a key
    are compared like others; a null key never names a component unless all of
    its members have none.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(key, text)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1, PIECE_BYTES):
            sets = shingle_sets(batch.column(1), shingle)
            ids = np.array([mix(s).sum(dtype="u8") for s in sets], "u8").view("i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([sketch(s) for s in sets], pa.binary())], [key, "set_id", "n_shingles", "sketch"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in in_pieces(batches, 1, PIECE_BYTES):
            sets, ids = [], []
            for s in shingle_sets(batch.column(1), shingle):
                own = mix(s).sum(dtype="u8")
                if len(s) and own not in seen:
                    seen.add(own)
                    sets.append(s)
                    ids.append(own)
            found, owners = signatures(sets, bands, cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view("i8")), pa.array(np.array(ids, "u8")[owners].view("i8"))],
                ["signature", "set_id"])

    described = texts.mapInArrow(describe, f"{key} {kind}, set_id long, n_shingles long, sketch binary").checkpoint()
    classes = described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min(key).alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))

    # Most signatures have one holder; only the others are worth counting without repeats.
    same = Window.partitionBy("signature")
    held = (texts.mapInArrow(sign, "signature long, set_id long").repartition("signature")
            .withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same)})
            .filter("low < high").select("signature", "set_id").distinct()
            .withColumn("holders", F.count(F.lit(1)).over(same)).checkpoint())
    distinct = (held.groupBy("signature", "holders").agg(F.bit_xor(F.xxhash64("set_id")).alias("who"))
                .groupBy("holders", "who").agg(F.min("signature").alias("signature")))
    shared = held.join(distinct.select("signature"), "signature").checkpoint()

    def cluster(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_task", "set_id"])
        names, at, sets = np.unique(part["set_id"].to_numpy(), return_index=True, return_inverse=True)
        forest, edges = Forest(len(names)), []
        for a, b in _near_pairs(part["_task"].to_numpy(), sets, part["n"].to_numpy()[at],
                                Sketches(part["sketch"].iloc[at].tolist()), percent, forest):
            edges += [(names[x], names[y]) for x, y in zip(a.tolist(), b.tolist()) if forest.join(x, y)]
        return pd.DataFrame(edges, columns=["src", "dst"], dtype="int64")

    compared = in_bins(in_blocks(shared, "signature", "set_id", "holders", block), 4 * block)
    near = (compared.join(classes.select("set_id", "n", "sketch"), "set_id")
            .groupBy("_bin").applyInPandas(cluster, "src long, dst long"))
    clusters = connected_components(near)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = (clusters.join(sizes, "component").join(classes.select(F.col("set_id").alias("id"), "first"), "id")
               .select(F.col("id").alias("set_id"), "component", "members", "first").checkpoint())

    def exact(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_task", "set_id"])
        names, at, sets = np.unique(part["set_id"].to_numpy(), return_index=True, return_inverse=True)
        held = pa.RecordBatch.from_arrays([pa.array(part["text"].iloc[at], pa.large_string())], ["text"])
        shingles = [s for piece in in_pieces([held], 0, PIECE_BYTES) for s in shingle_sets(piece.column(0), shingle)]
        forest, edges = Forest(len(names)), []
        for a, b in _near_pairs(part["_task"].to_numpy(), sets, np.array([len(s) for s in shingles]),
                                Sketches([sketch(s, FINE) for s in shingles]), percent, forest):
            for x, y in zip(a.tolist(), b.tolist()):
                if forest.apart(x, y):
                    both = len(np.intersect1d(shingles[x], shingles[y], assume_unique=True))
                    if 100 * both >= percent * (len(shingles[x]) + len(shingles[y]) - both):
                        forest.join(x, y)
                        edges.append((names[x], names[y]))
        return pd.DataFrame(edges, columns=["src", "dst"], dtype="int64")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1, PIECE_BYTES):
            sets = shingle_sets(batch.column(1), shingle)
            ids = np.array([mix(s).sum(dtype="u8") for s in sets], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column(1)], ["set_id", "text"])

    # No join meets a null key, and such a row may hold the only copy of its text.
    wanted = (texts.join(if_small_broadcast(members.select(F.col("first").alias(key))), key, "left_semi")
              .unionByName(texts.filter(F.col(key).isNull())))
    # Texts travel, not their shingles: hashes do not compress and take several times the disk.
    named_texts = wanted.mapInArrow(fetch, "set_id long, text string").dropDuplicates(["set_id"])
    dealt = in_bins(in_blocks(members, "component", "set_id", "members", block), block)
    links = dealt.join(named_texts, "set_id").groupBy("_bin").applyInPandas(exact, "src long, dst long")
    found = connected_components(links)
    linked = (found.join(classes.select(F.col("set_id").alias("id"), "first"), "id")
              .groupBy("component").agg(F.min("first").alias("linked")))
    named = found.join(linked, "component").select("id", "linked")
    # Written first, so that both sides of the last join are shuffled and a text with
    # very many copies can be split over tasks.
    firsts = (classes.join(named, F.col("set_id") == F.col("id"), "left")
              .select("set_id", F.coalesce("linked", "first").alias("component_id")).checkpoint())
    return (described.drop("sketch").join(firsts, "set_id", "left")
            .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id")))
