"""Influence in a friend graph: the stationary share of a walk that follows links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import checkpointed
from adlens.session import shared_dir

FOLLOWED = 0.85
WITHIN = 5e-4
MAX_ROUNDS = 200


def friend_influence(links: DataFrame, people: DataFrame, followed: float = FOLLOWED, within: float = WITHIN,
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Each person's number of friends and influence, which sums to 1.

    A person has a share of ``1 - followed`` that all have alike, and passes
    ``followed`` of the influence on to the friends in equal parts; friendless
    people pass it to everyone.  ``links`` (src, dst) count once in either
    direction, ``people`` (id) adds those without any.

    Links run both ways, so a friendless person's influence is known beforehand and
    the rounds for the others can be sped up (Chebyshev's iteration).  They end when
    no person's equation is off by more than ``within`` of the common share; then
    every influence is right within that fraction of itself.
    """
    spark = links.sparkSession
    shared_dir(spark)
    ends = links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    pairs = ends.filter("a <> b")
    both = checkpointed(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    everyone = people.select("id").union(ends.select("a")).union(ends.select("b")).filter("id IS NOT NULL").distinct()
    friends = checkpointed(everyone.join(both.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("friends")),
                                         "id", "left").fillna(0, ["friends"]))
    total, alone, passed = friends.agg(F.count(F.lit(1)), F.count_if(F.col("friends") == 0), F.sum("friends")).first()
    if not total:
        return friends.withColumn("influence", F.lit(0.0))
    common = (1 - followed) / (total - followed * alone)
    state = friends.filter("friends > 0").select(
        "id", "friends", (F.col("friends") * ((1 - alone * common) / max(1, passed))).alias("now"), F.lit(0.0).alias("before"))

    step = 1.0
    for turn in range(max_rounds if passed else 0):
        sent = state.select(F.col("id").alias("a"), (F.col("now") / F.col("friends") * followed).alias("got"))
        none = F.lit(None)
        # A person's own row meets what the friends send in one grouping.
        received = (both.join(sent, "a").select(F.col("b").alias("id"), "got", none.cast("long").alias("friends"),
                                                none.cast("double").alias("now"), none.cast("double").alias("before"))
                    .unionByName(state.withColumn("got", F.lit(0.0))))
        due = F.sum("got") + common
        state = checkpointed(received.groupBy("id").agg(
            F.max("friends").alias("friends"), (F.max("before") + step * (due - F.max("before"))).alias("now"),
            F.max("now").alias("before"), F.abs(due - F.max("now")).alias("off")))
        if state.agg(F.max("off")).first()[0] <= within * common:
            state = state.withColumn("now", F.col("before"))
            break
        state = state.drop("off")
        step = 1 / (1 - followed ** 2 / (4 if turn else 2) * step)
    else:
        if passed:
            raise RuntimeError(f"influence did not settle in {max_rounds} rounds")
    return friends.join(state.select("id", "now"), "id", "left").select(
        "id", "friends", F.coalesce("now", F.lit(common)).alias("influence"))
