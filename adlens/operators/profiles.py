"""User profiles: tag weights summed per user, serialized and merged by
resolved identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import ID_PREFIXES, primary_id
from adlens.operators.identity import filter_identified
from adlens.operators.tags import ALL_TAGGERS, apply_taggers

# Taggers of merged profiles: all but the channel tagger.
UNIFIED_TAGGERS = tuple(t for t in ALL_TAGGERS if t != "channel")


def user_profiles(log: DataFrame, taggers: Sequence = ALL_TAGGERS, *, dictionary=None,
                  stopwords=None, geo_cache=None, prefixes=ID_PREFIXES,
                  combine: bool = True) -> DataFrame:
    """Weights summed per (primary user id, tag) over identified rows.

    The sum runs as a partial aggregate in each task, so a placeholder id
    shared by many devices shuffles one row per tag per task, not its rows.
    ``combine`` pre-counts rows per (user, cell) before the geo-cache join;
    a streaming caller turns it off to keep one stateful aggregate.
    """
    keyed = filter_identified(log, prefixes).withColumn("user_id", primary_id(prefixes))
    tags = apply_taggers(keyed, ["user_id"], taggers, dictionary=dictionary,
                         stopwords=stopwords, geo_cache=geo_cache, combine=combine)
    return (tags.groupBy("user_id", "tag")
            .agg(F.sum("weight").cast("bigint").alias("weight")))


def serialize_profiles(profiles: DataFrame, sep: str = ":") -> DataFrame:
    """One text value per user: 'tag<sep>weight' items joined with ',',
    ascending by tag code point."""
    items = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    return (profiles.groupBy("user_id")
            .agg(F.array_join(F.transform(items, lambda x: F.concat(
                x["tag"], F.lit(sep), x["weight"].cast("string"))), ",").alias("tags")))


def unified_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Profiles merged per identity component.

    ``profiles`` is (user_id, tag, weight) keyed by each row's first id;
    ``components`` is (user_id, component).  Every member id is also a tag of
    its component with weight 0.  Profiles are summed per user before the
    join, so the join moves one row per (user, tag).
    """
    merged = (profiles.join(components, "user_id", "inner")
              .select("component", "tag", "weight"))
    members = components.select("component", F.col("user_id").alias("tag"),
                                F.lit(0).cast("bigint").alias("weight"))
    return (merged.unionByName(members)
            .groupBy("component", "tag").agg(F.sum("weight").cast("bigint").alias("weight")))


def first_components(components: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest component labels."""
    return components.select("component").distinct().orderBy("component").limit(n)
