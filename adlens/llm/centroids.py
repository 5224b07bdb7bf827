"""Exact k-means clusters of embeddings, with Orchard's search for the nearest centroid.

Every centroid keeps a list of the others, nearest first.  The search for a
vector's centroid walks along the list of the best one so far and jumps to the
list of a closer one as soon as it meets one.  It stops where the next in the
list is strictly more than twice as far from the best centroid as the vector is:
nothing behind can be closer, nor equally close.

Vectors are scaled to integers, so all sums are exact and do not depend on how
the rows are dealt to tasks.  A round reads the vectors once; each task sums its
vectors by centroid, and only these sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import checkpointed
from adlens.session import shared_dir

SCALE = 256
ROWS = 8192


def largest(size: int) -> int:
    """Up to which component four times the squared distance of two vectors fits 64 bits."""
    return math.isqrt((1 << 58) // size)


def scaled(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, rows) of the vectors of ``size`` finite components, as integers."""
    kept = np.flatnonzero(pa.compute.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = vectors.take(pa.array(kept)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, size) * SCALE
    usable = (np.abs(values) <= largest(size)).all(axis=1)  # false for NaN, which stands for nulls too
    return kept[usable], np.floor(values[usable]).astype("i8")


class Centroids:
    """Centroids with their neighbour lists."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        apart = ((rows[:, None] - rows) ** 2).sum(2)
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of the nearest centroid of every vector, the
        smallest number on ties.  All vectors take a step of their search at once."""
        count = len(self.rows)
        best = np.zeros(len(vectors), "i8")
        distance = ((vectors - self.rows[0]) ** 2).sum(1)
        visited = np.zeros((len(vectors), count), bool)
        visited[:, 0] = True
        step = np.zeros(len(vectors), "i8")
        searching = np.arange(len(vectors))
        while len(searching):
            at = best[searching], step[searching]
            # Distances are squared here, so twice as far is four times.
            searching = searching[self.apart[at] <= 4 * distance[searching]]
            at = best[searching], step[searching]
            met = self.near[at]
            new = ~visited[searching, met]
            rows, met = searching[new], met[new]
            visited[rows, met] = True
            found = ((vectors[rows] - self.rows[met]) ** 2).sum(1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            step[searching] += 1
            rows = rows[closer]
            best[rows], distance[rows], step[rows] = met[closer], found[closer], 0
            searching = searching[step[searching] < count]
        return best, distance


def _sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, componentwise sum) of the vectors nearest to each centroid."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        total = np.zeros((len(centroids), size + 1), "i8")
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = scaled(batch.column(0).slice(start, ROWS), size)[1]
                best = search.nearest(rows)[0]
                order = np.argsort(best, kind="stable")
                held, first = np.unique(best[order], return_index=True)
                if len(held):
                    total[held, 1:] += np.add.reduceat(rows[order], first)
                    total[held, 0] += np.diff(np.append(first, len(best)))
        held = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(list(total[held]), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    # One number per centroid and component comes back, however many vectors there are.
    summed = (vectors.mapInArrow(add, "cluster int, sums array<long>")
              .select("cluster", F.posexplode("sums").alias("at", "value"))
              .groupBy("cluster", "at").agg(F.sum("value").alias("value")).collect())
    total = np.zeros((len(centroids), size + 1), "i8")
    for row in summed:
        total[row.cluster, row.at] = row.value
    return total[:, 0], total[:, 1:]


def first_centroids(vectors: DataFrame, count: int, size: int, seed: int, key: str, vector: str) -> np.ndarray:
    """A random draw of ``count`` vectors: those whose key, after the seed, has the
    smallest checksum.  Equal keys are drawn in the order of their vectors."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    values = F.col(vector)
    usable = (F.size(values) == size) & F.forall(
        values, lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) <= largest(size)))
    drawn = (vectors.filter(usable).select(F.sha2(name, 256).alias("draw"), values.alias("values"))
             .orderBy("draw", "values").limit(count).collect())
    return np.floor(np.array([r["values"] for r in drawn], "f8").reshape(-1, size) * SCALE).astype("i8")


def cluster(vectors: DataFrame, count: int, size: int, rounds: int, seed: int = 0, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Clusters of the vectors with ``size`` components, after ``rounds`` of k-means.

    Returns one row per such vector: key, cluster, distance (squared, of vectors
    scaled by 256 and rounded down), cluster_inertia and inertia (distance summed
    over the cluster and over all), and the final centroid.  Fewer than ``count``
    vectors make a cluster each; a centroid that no vector is nearest to stays
    where it is.  Vectors of another length are left out, as are those that are
    null, or hold a null, a non-finite number or one so large (250,000 for 64
    components) that distances would not fit 64 bits.
    """
    shared_dir(vectors.sparkSession)
    rows = first_centroids(vectors, count, size, seed, key, vector)
    for _ in range(rounds if len(rows) else 0):
        held, sums = _sums(vectors.select(vector), rows)
        rows = np.where(held[:, None] > 0, sums // np.maximum(held, 1)[:, None], rows)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(rows)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                places, values = scaled(part.column(1), size)
                best, distance = search.nearest(values)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(places)), pa.array(best, pa.int32()), pa.array(distance)],
                    [key, "cluster", "distance"])

    spark = vectors.sparkSession
    columns = vectors.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    placed = checkpointed(vectors.select(key, vector).mapInArrow(assign, columns)) if len(rows) \
        else spark.createDataFrame([], columns)
    # These are as many rows as there are centroids.
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), rows[i].tolist()) for i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(described), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
