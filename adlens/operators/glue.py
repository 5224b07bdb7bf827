"""Which identifiers belong to one device, and which glue many devices together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_ids
from adlens.operators.graph import checkpointed
from adlens.session import shared_dir


def _id_rows(log: DataFrame, ids: Column) -> DataFrame:
    """The distinct sets of identifiers that log rows hold, as sorted arrays."""
    return log.select(F.array_sort(F.array_distinct(ids)).alias("ids")).filter(F.size("ids") > 0).distinct()


def neighbour_pairs(log: DataFrame, ids: Column | None = None) -> DataFrame:
    """Distinct pairs (a, b), a < b, of identifiers that a log row holds together;
    (a, a) for one that is alone in a row.  ``ids`` is the array of a row's
    identifiers, by default those of its identifier columns."""
    rows = _id_rows(log, all_ids() if ids is None else ids)
    firsts = rows.select("ids", F.posexplode("ids").alias("at", "a"))
    others = F.slice("ids", F.col("at") + 2, F.size("ids"))
    # A row has as many identifiers as there are identifier columns, at most.
    return firsts.select("a", F.explode(F.when((F.size("ids") == 1), F.col("ids")).otherwise(others)).alias("b")).distinct()


def shared_identifiers(log: DataFrame) -> DataFrame:
    """One row per identifier: user_id, neighbours (others found with it in a row),
    linked_pairs (pairs of them that are neighbours themselves) and closeness,
    their share of all pairs, NULL with fewer than two neighbours.

    The linked pairs are triangles.  Every link points from the end with fewer
    neighbours to the other, so that no identifier has more links going out than
    the root of twice their number, not even one that half the log shares; a
    triangle is found once, by what the two ends of its first link both point to.
    """
    shared_dir(log.sparkSession)
    # Identifiers are numbered while they are still in rows: a row can have far more
    # pairs than identifiers, and pairs of texts would make up most of the shuffles.
    rows = checkpointed(_id_rows(log, all_ids()).withColumn("row", F.monotonically_increasing_id()))
    held = rows.select("row", F.explode("ids").alias("id"))
    everyone = checkpointed(held.select("id").distinct().withColumn("n", F.monotonically_increasing_id()))
    numbered = held.join(everyone, "id").groupBy("row").agg(F.collect_list("n").alias("ids"))
    pairs = checkpointed(neighbour_pairs(numbered, F.col("ids")))
    counts = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("n"), (F.col("a") != F.col("b")).cast("long").alias("link"))
                          .groupBy("n").agg(F.sum("link").alias("neighbours")))

    place = lambda end: counts.select(F.col("n").alias(end), F.struct("neighbours", "n").alias(f"{end}_place"))
    directed = (pairs.filter("a <> b").join(place("a"), "a").join(place("b"), "b")
                .select(F.least("a_place", "b_place")["n"].alias("start"), F.greatest("a_place", "b_place")["n"].alias("end")))
    out = checkpointed(directed.groupBy("start").agg(F.collect_list("end").alias("ends")))
    both = (out.select("start", "ends", F.explode("ends").alias("end"))
            .join(out.select(F.col("start").alias("end"), F.col("ends").alias("further")), "end")
            .select("start", "end", F.array_intersect("ends", "further").alias("third")).filter(F.size("third") > 0))
    corners = both.select(F.explode(F.concat(
        F.array(F.struct(F.col("start").alias("n"), F.size("third").alias("pairs")),
                F.struct(F.col("end").alias("n"), F.size("third").alias("pairs"))),
        F.transform("third", lambda n: F.struct(n.alias("n"), F.lit(1).alias("pairs"))))).alias("corner"))
    # Both figures of an identifier are summed together, so its text is joined once.
    figures = (counts.withColumn("linked_pairs", F.lit(0))
               .unionByName(corners.select("corner.n", F.lit(0).alias("neighbours"), F.col("corner.pairs").alias("linked_pairs")))
               .groupBy("n").agg(F.sum("neighbours").alias("neighbours"), F.sum("linked_pairs").alias("linked_pairs")))
    count = F.col("neighbours")
    return (everyone.join(figures, "n").select(F.col("id").alias("user_id"), "neighbours", "linked_pairs")
            .withColumn("closeness", F.when(count >= 2, F.col("linked_pairs") / (count * (count - 1) / 2))))
