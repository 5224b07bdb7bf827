"""Clusters of small made-up vectors against a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from adlens.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, count, size, rounds, seed):
    kept = [(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest(), v, i) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and abs(x) < 1e5 for x in v)]
    whole = lambda v: tuple(math.floor(256 * x) for x in v)
    centres = [whole(v) for _, v, _ in sorted(kept, key=lambda r: r[:2])[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        placed = [(min((apart(whole(v), c), k) for k, c in enumerate(centres)), i, whole(v)) for _, v, i in kept]
        for k in range(len(centres) if step < rounds else 0):
            held = [v for (_, at), _, v in placed if at == k]
            if held:
                centres[k] = tuple(sum(x) // len(held) for x in zip(*held))
    return sorted((repr(i), k, d, centres[k]) for (d, k), i, _ in placed)


def test_clusters_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3) / 4]) for i in range(300)]  # many ties and repeats
    rows += [(300, [1.5, None, 0.0]), (301, [math.nan, 0.0, 0.0]), (302, [math.inf, 0.0, 0.0]), (303, [1.0]), (304, []),
             (305, None), (306, [1e300, 0.0, 0.0]), (None, [9.0, 9.0, -9.0]), (7, [0.1, 0.2, 0.3]), rows[8]]
    df = spark.createDataFrame([(i, v, "a column of the table") for i, v in rows], SCHEMA).repartition(3)
    got = centroids.cluster(df, count=12, size=3, rounds=3, seed=2).collect()
    assert sorted((repr(r.vec_id), r.cluster, r.distance, tuple(r.centroid)) for r in got) == plain_clusters(rows, 12, 3, 3, 2)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    for r in got:
        assert r.cluster_inertia == sum(o.distance for o in got if o.cluster == r.cluster)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [5.0, 1.0], ""), (3, None, "")], SCHEMA)
    assert {r.distance for r in centroids.cluster(two, count=5, size=2, rounds=2).collect()} == {0}
    none = centroids.cluster(two.filter("vec_id = 3"), count=5, size=2, rounds=2)
    assert none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert none.count() == 0


def test_search_equals_all_distances():
    rng = np.random.default_rng(4)
    vectors, rows = rng.integers(-3, 4, (2000, 4)), rng.integers(-3, 4, (60, 4))
    apart = ((vectors[:, None] - rows) ** 2).sum(2)
    best, distance = centroids.Centroids(rows).nearest(vectors)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()
