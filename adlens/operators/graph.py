"""Connected components of an undirected graph, and per-component records.

The labelling uses the alternating large-star / small-star contraction of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is a few joins and grouped minima over the edge list, never a
collected neighbour list.  A hub vertex (a placeholder id shared by many
devices may touch a third of all edges) is handled twice over: its minimum
is reduced by partial aggregation, and its edges are joined to that minimum
map-side through a broadcast of the hub vertices only, whose count is
bounded by (edge rows / hub degree); the remaining edges, hubs filtered out
first, take an ordinary shuffle join.  Rounds shrink long chains
geometrically instead of one hop per round.  After the first round, vertices
that hang on a single smaller one are set aside until the others are labelled,
so later rounds do not move what is settled.  Each round's edges are checkpointed to the shared
checkpoint folder, which bounds lineage and lets lost executors recompute
from there; the edges are persisted while they are checkpointed, so the
checkpoint writes the computed rows instead of computing them again, and
the intermediate large-star edges and per-vertex minima are persisted for
the round only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.session import shared_dir

MAX_ROUNDS = 200
# Vertices of at least this degree are joined map-side; the bound keeps the
# broadcast at most MAX_HUBS rows however large the graph grows.
HUB_DEGREE = 100_000
MAX_HUBS = 50_000


def _join_per_vertex(rows: DataFrame, per_vertex: DataFrame, key: str,
                     hub_degree: int) -> DataFrame:
    """``rows`` joined on ``key`` to ``per_vertex`` (key, m, deg).

    Hubs (deg >= hub_degree) are at most rows / hub_degree vertices; they are
    broadcast and joined in the map stage, so their edges never meet in one
    reduce task.  Other rows drop the hub keys map-side and shuffle-join the
    non-hub minima.  Without hubs, adaptive execution drops the first join.
    """
    minima = per_vertex.select(key, "m", "deg")
    hubs = F.broadcast(minima.filter(F.col("deg") >= hub_degree).select(key, "m"))
    at_hubs = rows.join(hubs, key, "inner")
    # The same broadcast serves the anti join, and the shuffle join reads the
    # same aggregate, so both reuse one exchange each.
    rest = rows.join(hubs, key, "left_anti").join(minima.select(key, "m"), key, "inner")
    return at_hubs.unionByName(rest)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint computed once: persisted while it is written."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint()
    df.unpersist()
    return out


def _oriented(edges: DataFrame) -> DataFrame:
    """(a, b) with a < b; self-loops removed."""
    return (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .filter(F.col("a") != F.col("b")))


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct (a, b) with a < b; self-loops removed."""
    return _oriented(edges).distinct()


def _per_vertex(grouped) -> DataFrame:
    """Materialize per-vertex minima and degrees once for their three uses."""
    return grouped.persist(StorageLevel.MEMORY_AND_DISK)


def _neighbourhoods(e: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both directions of the edges and, persisted, per vertex: the smallest
    of it and its neighbours (m), its degree, and how many neighbours are
    smaller and larger than it."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = _per_vertex(both.groupBy("u").agg(
        F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("deg"),
        F.count_if(F.col("v") < F.col("u")).alias("smaller"),
        F.count_if(F.col("v") > F.col("u")).alias("larger")))
    return both, m


def _is_star_forest(m: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour and no vertex
    has both smaller and larger ones: each component is then one star whose
    centre is its smallest vertex.  Reads the persisted per-vertex table."""
    bad = m.filter((F.col("smaller") > 1) | ((F.col("smaller") > 0) & (F.col("larger") > 0)))
    return bad.limit(1).count() == 0


def _large_star(both: DataFrame, m: DataFrame, hub_degree: int) -> DataFrame:
    """Link every strictly larger neighbour of a vertex to its smallest
    neighbourhood member (itself included)."""
    out = (_join_per_vertex(both.filter(F.col("v") > F.col("u")), m, "u", hub_degree)
           .select(F.col("v").alias("x"), F.col("m").alias("y")))
    # Left with repeats: the small star that follows aggregates and dedups.
    return _oriented(out.select(F.col("x").alias("src"), F.col("y").alias("dst")))


def _small_star(e: DataFrame, hub_degree: int) -> tuple[DataFrame, DataFrame]:
    """Link a vertex and its smaller neighbours to the smallest of them.
    Returns the new edges and the persisted per-vertex table."""
    m = _per_vertex(e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"),
                                                          F.count(F.lit(1)).alias("deg")))
    spokes = (_join_per_vertex(e.withColumnRenamed("b", "u"), m, "u", hub_degree)
              .select(F.col("a").alias("src"), F.col("m").alias("dst")))
    centre = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _undirected(spokes.unionByName(centre)), m


def _without_leaves(e: DataFrame, m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges without vertices whose only neighbour is a smaller one, and
    these vertices as (id, at): they belong where that neighbour belongs."""
    leaves = checkpointed(m.filter((F.col("deg") == 1) & (F.col("smaller") == 1))
                          .select(F.col("u").alias("id"), F.col("m").alias("at")))
    return checkpointed(e.join(leaves.select(F.col("id").alias("b")), "b", "left_anti").select("a", "b")), leaves


def _labels(e: DataFrame, max_rounds: int, hub_degree: int, max_hubs: int) -> DataFrame:
    """(id, component) of every vertex of the edges (a, b), a < b, whose ids are longs,
    but for the smallest vertex of each component."""
    e = checkpointed(e)
    hub_degree = max(hub_degree, -(-6 * e.count() // max_hubs))
    leaves = None
    for done_rounds in range(max_rounds):
        both, minima = _neighbourhoods(e)
        if _is_star_forest(minima):
            minima.unpersist()
            break
        if done_rounds == 1:
            # One round turns most of a graph into finished stars.  Their leaves
            # wait aside, so later rounds move only what is still unsettled.
            e, leaves = _without_leaves(e, minima)
            minima.unpersist()
            both, minima = _neighbourhoods(e)
        # The large star is persisted, so the small star's three uses read
        # it once; its lineage reaches back only to the last checkpoint.
        half = _large_star(both, minima, hub_degree).persist(StorageLevel.MEMORY_AND_DISK)
        e_next, small_minima = _small_star(half, hub_degree)
        e_next = checkpointed(e_next)
        for done in (half, minima, small_minima):
            done.unpersist()
        e = e_next
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged edges are stars (centre a, leaf b) whose centre is the minimum.
    labels = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
    if leaves is None:
        return labels
    return labels.unionByName(leaves.join(labels.withColumnRenamed("id", "at"), "at", "left")
                              .select("id", F.coalesce("component", "at").alias("component")))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int = MAX_ROUNDS, hub_degree: int = HUB_DEGREE,
                         max_hubs: int = MAX_HUBS) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``edges`` has ``src`` and ``dst``; ``vertices`` (column ``id``) adds
    isolated vertices.  Repeated, reversed and self links change nothing.
    Returns (id, component), one row per distinct vertex.  Raises when the
    round limit is reached rather than returning partial labels.

    ``edges`` is computed once.  Ids that are not longs are numbered first, so
    the rounds aggregate by hash on longs; the smallest id of each component is
    found once at the end.

    A round joins at most both directions of its edges, and its edge count
    stays within three times the first (a small star adds one edge per
    vertex, and vertices are at most twice the edges), so the hub degree is
    raised, if needed, until at most ``max_hubs`` vertices can qualify; that
    bounds every hub broadcast.
    """
    shared_dir(edges.sparkSession)
    # A link with one null end comes out as a self-link of the other end.
    links = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    numbers = links.schema["a"].dataType == T.LongType()
    # Links of other ids lose their repeats once they are numbered, when their rows are short.
    links = checkpointed(links.distinct() if numbers else links)
    ends = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("id"))
    everyone = ends.filter(F.col("id").isNotNull()).distinct()
    proper = links.filter(F.col("a") != F.col("b"))
    if numbers:
        labelled = _labels(proper, max_rounds, hub_degree, max_hubs)
        return (everyone.join(labelled, "id", "left")
                .select("id", F.coalesce("component", "id").alias("component")))
    numbered = checkpointed(everyone.withColumn("n", F.monotonically_increasing_id()))
    # Alike but for their names, so that both joins read one shuffle of the numbers.
    place = lambda end, n: numbered.select(F.col("id").alias(end), F.col("n").alias(n))
    by_number = proper.join(place("a", "src"), "a").join(place("b", "dst"), "b")
    labelled = _labels(_undirected(by_number), max_rounds, hub_degree, max_hubs)
    named = (numbered.join(labelled.withColumnRenamed("id", "n"), "n", "left")
             .select("id", F.coalesce("component", "n").alias("c")))
    return (named.join(named.groupBy("c").agg(F.min("id").alias("component")), "c")
            .select("id", "component"))


def attach_components(labels: DataFrame, records: DataFrame, key: str = "id") -> DataFrame:
    """Records joined to their component; records without a label drop out."""
    return records.join(labels.select(F.col("id").alias(key), "component"), key, "inner")


def component_members(records: DataFrame, labels: DataFrame,
                      fields: tuple[str, ...] = ("id", "name", "age")) -> DataFrame:
    """Per component, its records as an array of structs sorted by fields."""
    joined = attach_components(labels, records)
    return (joined.groupBy("component")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("members")))
