"""Near-duplicate embeddings with randomly rotated binary codes.

A unit vector is turned by a random rotation and kept as the signs of its
coordinates, with one correction factor (how well the signs fit the vector).
From the code of one vector and the rotated coordinates of another, kept in
8 bits, follows an unbiased estimate of their inner product, with a confidence
bound from the factor.  Only pairs whose bound reaches the threshold are
computed exactly.

Pairs meet in buckets: each of several tables takes some sign bits of further
rotations as its key.  The number of bits grows with the logarithm of the number
of vectors, so buckets keep their size, and the number of tables follows from
the wanted share of pairs found at the threshold itself (closer pairs are found
more surely).  Equal vectors are compared as one.  Large buckets are compared in
pairs of blocks, and a pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.grouping import in_bins, in_blocks
from adlens.operators.graph import connected_components
from adlens.session import shared_dir

COSINE = 0.9
FOUND = 0.995
BUCKET = 32
BLOCK = 1000
SURENESS = 4.0  # standard deviations of the estimate's error that the bound allows for


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of vectors of ``size`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng([size, seed]).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype("f4")


def plan_tables(n: int, cosine: float, found: float = FOUND) -> tuple[int, int]:
    """(bits of a key, number of tables) for ``n`` vectors."""
    bits = max(4, math.ceil(math.log2(max(2, n) / BUCKET)))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - found) / math.log(1 - same))


def table_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """vector x table: the sign bits of further rotations, as a number."""
    size = unit.shape[1]
    turns = -(-bits * tables // size)
    signs = np.concatenate([unit @ rotation(size, 1 + i) > 0 for i in range(turns)], axis=1)
    return signs[:, :bits * tables].reshape(len(unit), tables, bits) @ (1 << np.arange(bits))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sign codes, correction factors, rotated coordinates in 8 bits)."""
    turned = unit @ rotation(unit.shape[1], 0)
    fit = np.abs(turned).sum(1) / math.sqrt(unit.shape[1])
    return np.packbits(turned > 0, axis=1), fit.astype("f4"), np.round(turned * 127).astype("i1")


def upper_bounds(codes: np.ndarray, fit: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """For every pair, what their inner product is at most, with high confidence."""
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype("f4") * 2 - 1
    estimate = signs @ turned.astype("f4").T / (127 * math.sqrt(size)) / fit[:, None]
    error = SURENESS * np.sqrt(np.maximum(0, 1 - fit ** 2) / fit ** 2 / max(1, size - 1)) + 0.01
    bound = estimate + error[:, None]
    return np.minimum(bound, bound.T)


def _groups(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
    part = part.sort_values("_task").reset_index(drop=True)
    task = part["_task"].to_numpy()
    cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1])).tolist() + [len(part)]
    return (part.iloc[a:b] for a, b in zip(cuts, cuts[1:]) if b - a > 1)


def _meeting(group: pd.DataFrame) -> np.ndarray:
    """Which pairs of a task's rows are to be compared in it, and not in another block's."""
    own, other = group["_own"].to_numpy(), group["_other"].to_numpy()
    return (own[:, None] != own) | (own == other)


def link(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
         block: int = BLOCK) -> DataFrame:
    """Links of vectors whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: key, n_links (other rows linked
    directly), component_id (smallest key reachable by links, itself included)
    and kept (whether that is its own).  A vector that is null, zero, or holds
    a null or a non-finite number links with nothing, nor do vectors of
    different length.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    values = F.col(vector).cast("array<double>")
    usable = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) \
        & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, values).alias("values")) \
        .withColumn("id", F.when(F.col("values").isNotNull(), F.xxhash64("values")))
    classes = (rows.filter("id is not null").groupBy("id")
               .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"))
               .checkpoint())
    bits, tables = plan_tables(classes.count(), cosine)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _unit(part.column(1).flatten().to_numpy().reshape(-1, size)).astype("f4")
                codes, fit, turned = encode(unit)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(unit), size), pa.int32()),
                     pa.array(list(table_keys(unit, bits, tables)), pa.list_(pa.int64())),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(fit),
                     pa.array([t.tobytes() for t in turned], pa.binary())],
                    ["id", "size", "keys", "code", "fit", "turned"])

    coded = classes.select("id", "values").mapInArrow(
        code, "id long, size int, keys array<long>, code binary, fit float, turned binary").checkpoint()
    placed = coded.select("id", "size", F.posexplode("keys").alias("table", "bucket"))
    held = placed.groupBy("size", "table", "bucket").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    dealt = in_blocks(placed.join(held, ["size", "table", "bucket"])
                      .withColumn("place", F.xxhash64("size", "table", "bucket")), "place", "id", "held", block) \
        .select("id", "table", "_task", "_own", "_other")

    def candidates(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for group in _groups(part):
            codes = np.frombuffer(b"".join(group["code"]), "u1").reshape(len(group), -1)
            turned = np.frombuffer(b"".join(group["turned"]), "i1").reshape(len(group), -1)
            near = (upper_bounds(codes, group["fit"].to_numpy(), turned) >= cosine) & _meeting(group)
            np.fill_diagonal(near, False)
            found.append(group.loc[near.any(1), ["id", "table", "_task", "_own", "_other"]])
        return pd.concat(found) if found else part.iloc[:0][["id", "table", "_task", "_own", "_other"]]

    open_ = (in_bins(dealt, 4 * block).join(coded.drop("keys", "size"), "id").groupBy("_bin")
             .applyInPandas(candidates, "id long, table int, _task long, _own int, _other int").checkpoint())

    def exact(part: pd.DataFrame) -> pd.DataFrame:
        found = [(0, 0, 0)][:0]
        for group in _groups(part):
            unit = _unit(np.stack(group["values"].to_numpy()))
            a, b = np.nonzero(np.triu((unit @ unit.T >= cosine) & _meeting(group), 1))
            keys, ids, copies = np.stack(group["keys"].to_numpy()), group["id"].to_numpy(), group["copies"].to_numpy()
            earlier = (keys[a, :group["table"].iloc[0]] == keys[b, :group["table"].iloc[0]]).any(1)
            a, b = a[~earlier], b[~earlier]
            links = np.bincount(a, copies[b], len(group)) + np.bincount(b, copies[a], len(group))
            # Stars that connect what the links connect.
            root = np.arange(len(group))
            while (low := np.minimum(root[a], root[b])).size and ((root[a] != low) | (root[b] != low)).any():
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            held = np.flatnonzero(links)
            found += zip(ids[held].tolist(), links[held].astype(int).tolist(), ids[root[held]].tolist())
        return pd.DataFrame(found, columns=["id", "links", "centre"], dtype="int64")

    links = (in_bins(open_, 4 * block).join(coded.select("id", "keys"), "id").join(classes.drop("first"), "id")
             .groupBy("_bin").applyInPandas(exact, "id long, links long, centre long").checkpoint())
    labels = connected_components(links.select(F.col("id").alias("src"), F.col("centre").alias("dst")))
    joined = classes.join(labels, "id").groupBy("component").agg(F.min("first").alias("linked"))
    component = labels.join(joined, "component").select("id", "linked")
    direct = links.groupBy("id").agg(F.sum("links").alias("links"))
    summary = (classes.select("id", "first", "copies").join(direct, "id", "left").join(component, "id", "left")
               .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("linked", "first").alias("component_id")).checkpoint())
    # Both sides are shuffled, so a vector with very many copies can be split over tasks.
    return (rows.select("key", "id").join(summary, "id", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest number so that no square overflows."""
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
