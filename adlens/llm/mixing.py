"""Mixing sources to target weights by nested proportional splits.

Each source is dealt into blocks of rows, half a block a turn.  The sources
hang in a binary tree, the two lightest joined first; at every fork the turns
that arrive are split between the two sides in proportion to their weights,
each rounded to the nearest whole turn.  A turn's slot follows from its number
by going up the tree, so any table is mixed without a stored schedule.

A fork passes on only the part of its own rounding error that falls to the
side, and weights in such a tree grow at least like Fibonacci numbers.  So no
source is ever more than 1.7 turns, less than one block, away from its target
share, however long the table, as long as it has rows left.  (Blocks of a
single row cannot be halved; there it is 1.7 rows.)  A source that has run out
leaves its slots empty; the others keep their proportions.  No row is dropped
or repeated.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16
TEMPERATURE = 0.7
# Weights are compared as whole numbers, so both sides of a fork round alike.
WEIGHT_UNITS = 1 << 50
_FORKS = pa.list_(pa.struct([("part", pa.int64()), ("whole", pa.int64()), ("early", pa.int64())]))


def target_weights(docs: DataFrame, source: str = "source", temperature: float = TEMPERATURE) -> DataFrame:
    """(source, weight): shares of rows to the power ``temperature``, which
    lifts small sources; one row per source."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.pow(F.count(F.lit(1)).cast("double"), F.lit(temperature)).alias("weight"))


def _forks(weights: list[float]) -> list[list[dict[str, int]]]:
    """For each weight the forks from its leaf up to the root: the weight of the
    side it comes from (``part``), of both sides (``whole``), and what is added
    before rounding down (``early``)."""
    total = sum(weights)
    units = [max(1, round(w / total * WEIGHT_UNITS)) for w in weights]
    heap = [(u, i) for i, u in enumerate(units)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, dict[str, int]]] = {}
    for joined in range(len(units), 2 * len(units) - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        half = (a + b) // 2
        above[left] = joined, {"part": a, "whole": a + b, "early": half}
        above[right] = joined, {"part": b, "whole": a + b, "early": a + b - 1 - half}
        heapq.heappush(heap, (a + b, joined))
    paths = []
    for node in range(len(units)):
        path = []
        while node in above:
            node, fork = above[node]
            path.append(fork)
        paths.append(path)
    return paths


def schedule(weights: DataFrame) -> DataFrame:
    """(source, forks): where each source hangs in the tree.  ``weights`` has one
    row per source with a positive weight; it is read at once."""
    rows = weights.select("source", F.col("weight").cast("double").alias("weight")).toArrow()
    forks = pa.array(_forks(rows["weight"].to_pylist()), _FORKS)
    return weights.sparkSession.createDataFrame(rows.select(["source"]).append_column("forks", forks))


def slot(turn: Column, forks: Column) -> Column:
    """The slot of a source's turn, both from 0."""
    exact = lambda c: c.cast("decimal(19,0)")
    # The first count of arriving turns of which this side's share reaches turn + 1.
    return F.aggregate(forks, turn.cast("long"), lambda at, f: F.call_function(
        "div", exact(at + 1) * exact(f["whole"]) - exact(f["early"] + 1), exact(f["part"])))


def mix(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", key: str = "doc_id",
        block_rows: int = BLOCK_ROWS, shards: int | None = None) -> DataFrame:
    """Add to every row its place in the mix: ``mix_block`` (its block's number
    within the source), ``mix_slot`` and ``mix_offset`` (within the slot).
    Sorting by the last two gives the mixed order.

    Rows of a source come in an order drawn from a hash of ``key``; they are
    numbered in shards, so a source of any size is spread over many tasks.  A
    null source is a source of its own.  Sources that ``weights`` lacks have
    no place (null) and sort first.
    """
    if weights is None:
        weights = target_weights(docs, source)
    if shards is None:
        shards = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The row travels as one struct, so its column names cannot clash with others.
    kept = [c for c in docs.columns if c not in ("mix_block", "mix_slot", "mix_offset")]
    drawn = F.xxhash64(F.col(key))
    dealt = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), F.col(key).alias("key"),
                        drawn.alias("drawn"), F.pmod(drawn, F.lit(shards)).alias("shard"))
    sizes = dealt.groupBy("source", "shard").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("source").alias("in_source"), F.col("shard").alias("in_shard"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "shard").orderBy("drawn", "key")
    numbered = (dealt.withColumn("place", F.row_number().over(within) - 1)
                .join(starts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))
                .select("row", "source", (F.col("place") + F.col("start")).alias("place"))
                .withColumn("mix_block", F.floor(F.col("place") / block_rows)))
    turn_rows = max(1, block_rows // 2)
    plan = schedule(weights).withColumnRenamed("source", "to")
    placed = numbered.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("to")), "left")
    return placed.select("row.*", "mix_block", slot(F.floor(F.col("place") / turn_rows), F.col("forks")).alias("mix_slot"),
                         F.when(F.col("forks").isNotNull(), F.col("place") % turn_rows).cast("int").alias("mix_offset"))
