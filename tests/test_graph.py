"""Connected components, component records and merged profiles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlens.operators import graph, profiles
from adlens.plans import profiles as jobs
from adlens.plans.profiles import identity_components
from tests.rows import make_log


def edges_df(spark, pairs, kind="bigint"):
    return spark.createDataFrame(pairs, f"src {kind}, dst {kind}")


def union_find(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def labels(df):
    return {r.id: r.component for r in df.collect()}


def test_graph_with_isolated_and_edge_only_vertices(spark):
    ages = {1: 35, 2: 34, 6: 31, 9: 30, 133: 30, 138: 36, 16: 35, 44: 27, 22: 28, 21: 60, 5: 55, 158: 55}
    people = spark.createDataFrame([(i, f"v{i}", a) for i, a in ages.items()],
                                   "id bigint, name string, age int")
    links = edges_df(spark, [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 133), (44, 138),
                             (21, 138), (5, 158), (7, 158)])
    got = labels(graph.connected_components(links, people.select("id")))
    assert got == {**{v: 1 for v in (1, 2, 6, 9, 16, 21, 44, 133, 138)}, 5: 5, 7: 5, 158: 5, 22: 22}
    members = {r.component: [m.id for m in r.members] for r in
               graph.component_members(people, graph.connected_components(links, people.select("id"))).collect()}
    assert members[5] == [5, 158] and members[22] == [22] and len(members[1]) == 9


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    for trial in range(3):
        n = 60
        pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(45)]
        pairs += [(b, a) for a, b in pairs[:5]] + [(3, 3)]
        extra = list(range(n, n + 4))
        vertices = spark.createDataFrame([(v,) for v in extra], "id bigint")
        got = labels(graph.connected_components(edges_df(spark, pairs), vertices))
        expected = union_find({v for p in pairs for v in p} | set(extra), pairs)
        assert got == expected


def test_long_chain_resolves(spark):
    n = 400
    order = list(range(n))
    random.Random(3).shuffle(order)
    pairs = list(zip(order, order[1:]))
    got = labels(graph.connected_components(edges_df(spark, pairs)))
    assert set(got.values()) == {0} and len(got) == n


def test_later_rounds_leave_settled_stars_aside(spark, monkeypatch):
    sizes, neighbourhoods = [], graph._neighbourhoods

    def counted(e):
        sizes.append(e.count())
        return neighbourhoods(e)

    monkeypatch.setattr(graph, "_neighbourhoods", counted)
    order = list(range(1000, 1060))
    random.Random(3).shuffle(order)
    pairs = [(0, v) for v in range(1, 500)] + list(zip(order, order[1:]))
    got = labels(graph.connected_components(edges_df(spark, pairs)))
    assert got == union_find({v for p in pairs for v in p}, pairs)
    assert len(sizes) > 3 and max(sizes[2:]) < 60


def test_repeated_and_one_ended_text_links(spark):
    pairs = [("b", "a"), ("a", "b"), ("b", "a"), ("c", None), (None, "d"), (None, None), ("e", "e")]
    assert labels(graph.connected_components(edges_df(spark, pairs, "string"))) == {
        "a": "a", "b": "a", "c": "c", "d": "d", "e": "e"}


def test_string_vertices_use_code_point_order(spark):
    pairs = [("b", "中"), ("中", "B"), ("x", "y")]
    got = labels(graph.connected_components(edges_df(spark, pairs, "string")))
    assert got == {"b": "B", "中": "B", "B": "B", "x": "x", "y": "x"}


def test_merged_profiles(spark):
    log = make_log(spark, [{"imei": "a", "mac": "b", "adspacetypename": "t"},
                           {"mac": "b", "idfa": "c", "adspacetypename": "t"},
                           {"idfa": "c", "adspacetypename": "t"}])
    comp = identity_components(log)
    assert {r.user_id: r.component for r in comp.collect()} == {
        "IM: a": "ID: c", "MC: b": "ID: c", "ID: c": "ID: c"}
    per_user = profiles.user_profiles(log, ["ad_slot"])
    merged = {(r.component, r.tag): r.weight for r in profiles.unified_profiles(per_user, comp).collect()}
    assert merged == {("ID: c", "LNt"): 3, ("ID: c", "IM: a"): 0, ("ID: c", "MC: b"): 0,
                      ("ID: c", "ID: c"): 0}


def test_equal_hash_ids_stay_apart(spark):
    log = make_log(spark, [{"imei": "Aa"}, {"imei": "BB"}])
    comp = identity_components(log)
    assert comp.select("component").distinct().count() == 2


def test_merged_total_weight_law(spark, sf001):
    merged = jobs.unified_profiles(spark, sf001).agg(F.sum("weight")).first()[0]
    users = jobs.user_profiles(spark, sf001)
    total = users.agg(F.sum("weight")).first()[0]
    channel = users.filter(F.col("tag").startswith("CN")).agg(F.sum("weight")).first()[0]
    assert merged == total - channel


def test_hub_vertices_take_the_map_side_path(spark):
    rng = random.Random(5)
    pairs = [(0, v) for v in range(1, 300)] + [(v, 1000 + v) for v in range(1, 300, 7)]
    pairs += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(80)]
    vertices = {v for p in pairs for v in p}
    for hub_degree in (1, 5, 10 ** 9):
        got = labels(graph.connected_components(edges_df(spark, pairs), hub_degree=hub_degree,
                                                max_hubs=10 ** 9))
        assert got == union_find(vertices, pairs)
