"""Taggers: each log row becomes weighted tags (family, tag, weight = 1).

Expression taggers build an array of tags per row; all of them, plus the
keyword candidates, are exploded in one pass over the log.  Keyword
candidates carry their word so a single left join with the (broadcast,
size-checked) stop words removes them.  Business-area tags need the geo
cache, so they come from a second, much narrower pass over in-bounds rows
joined to the cache by cell.  User taggers are callables
``(log, key) -> DataFrame[key..., family, tag, weight]`` and are unioned in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.codes import (TAG_CARRIER, TAG_CARRIER_OTHER, TAG_NETWORK,
                                    TAG_NETWORK_OTHER, TAG_OS, TAG_OS_OTHER, map_code)
from adlens.functions.text import non_blank, utf16_length
from adlens.operators.apps import with_dictionary_name
from adlens.operators.geo import assign_geo_cells, cache_areas, poi_elements

ALL_TAGGERS = ("ad_slot", "app", "channel", "os", "network", "carrier", "keyword", "region",
               "business_area")
# Keywords of this many UTF-16 code units, inclusive, become tags.
KEYWORD_LENGTH = (3, 8)
REGION_PREFIX = "ZP"

UserTagger = Callable[[DataFrame, list[str]], DataFrame]


def _one(tag: Column) -> Column:
    return F.array_compact(F.array(tag))


def ad_slot_tags() -> Column:
    """'LC' + adspacetype padded to two digits when positive; 'LN' + name."""
    code = F.when(F.col("adspacetype") > 0, F.format_string("LC%02d", F.col("adspacetype")))
    name = F.when(non_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return F.array_compact(F.array(code, name))


def app_tags() -> Column:
    """'APP' + logged name; else + dictionary name or the id; needs dict_name."""
    tag = (F.when(non_blank("appname"), F.concat(F.lit("APP"), F.col("appname")))
           .when(non_blank("appid"),
                 F.concat(F.lit("APP"), F.coalesce(F.col("dict_name"), F.col("appid")))))
    return _one(tag)


def channel_tags() -> Column:
    """'CN' + the ad platform provider id."""
    return _one(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")))


def os_tags() -> Column:
    return F.array(map_code("client", TAG_OS, TAG_OS_OTHER))


def network_tags() -> Column:
    return F.array(map_code("networkmannerid", TAG_NETWORK, TAG_NETWORK_OTHER))


def carrier_tags() -> Column:
    return F.array(map_code("ispid", TAG_CARRIER, TAG_CARRIER_OTHER))


def region_tags(city_prefix: str = REGION_PREFIX) -> Column:
    """'ZP' + province and city prefix + city, each when not blank."""
    return F.array_compact(F.array(
        F.when(non_blank("provincename"), F.concat(F.lit(REGION_PREFIX), F.col("provincename"))),
        F.when(non_blank("cityname"), F.concat(F.lit(city_prefix), F.col("cityname")))))


def keyword_candidates() -> Column:
    """Keyword pieces of usable length, before the stop-word test."""
    lo, hi = KEYWORD_LENGTH
    pieces = F.split(F.col("keywords"), r"\|", -1)
    return F.filter(F.coalesce(pieces, F.array().cast("array<string>")),
                    lambda w: utf16_length(w).between(lo, hi))


EXPRESSION_TAGGERS: dict[str, Callable[..., Column]] = {
    "ad_slot": ad_slot_tags, "app": app_tags, "channel": channel_tags, "os": os_tags,
    "network": network_tags, "carrier": carrier_tags, "region": region_tags,
}


def _entries(family: str, tags: Column) -> Column:
    return F.transform(tags, lambda t: F.struct(F.lit(family).alias("family"), t.alias("tag"),
                                                F.lit(None).cast("string").alias("_word")))


def _row_tags(log: DataFrame, key: list[str], families: Sequence[str],
              dictionary: DataFrame | None, stopwords: DataFrame | None,
              city_prefix: str = REGION_PREFIX) -> DataFrame:
    source = log
    if "app" in families:
        if dictionary is None:
            raise ValueError("the app tagger needs the app dictionary")
        source = with_dictionary_name(log, dictionary)
    parts = [_entries(f, region_tags(city_prefix) if f == "region" else EXPRESSION_TAGGERS[f]())
             for f in families if f in EXPRESSION_TAGGERS]
    if "keyword" in families:
        parts.append(F.transform(keyword_candidates(), lambda w: F.struct(
            F.lit("keyword").alias("family"), F.concat(F.lit("K"), w).alias("tag"),
            w.alias("_word"))))
    rows = source.select(*key, F.inline(F.concat(*parts)))
    if "keyword" in families:
        if stopwords is None:
            raise ValueError("the keyword tagger needs the stop words")
        side = stopwords.select(F.col("word").alias("_stop")).distinct()
        # Rows of other taggers carry no word; a join key that cannot match a
        # word (a leading NUL, then the row key and tag) keeps them from all
        # hashing to the one partition NULL keys share, should the stop words
        # ever be too large to broadcast.
        spread = F.concat(F.lit("\u0000"), F.concat_ws("\u0001", *[F.col(k).cast("string") for k in key],
                                                       F.col("tag")))
        rows = rows.withColumn("_jk", F.coalesce(F.col("_word"), spread))
        rows = (rows.join(side, rows["_jk"] == side["_stop"], "left")
                .filter(F.col("_stop").isNull()))
    return rows.select(*key, "family", "tag", F.lit(1).alias("weight"))


def business_area_tags(log: DataFrame, key: list[str], cache: DataFrame,
                       combine: bool = False) -> DataFrame:
    """One unprefixed tag per cached area of each in-bounds row's cell.

    With ``combine`` the rows are first counted per (key, cell), so the join
    with the cache moves one row per distinct pair and the weight is that
    count; the summed result is the same.
    """
    cells = assign_geo_cells(log, key)
    side = cache.select("geohash", cache_areas(F.col("areas")).alias("_areas"))
    if combine:
        cells = cells.groupBy(*key, "geohash").agg(F.count(F.lit(1)).cast("int").alias("weight"))
    else:
        cells = cells.withColumn("weight", F.lit(1))
    return (cells.join(side, "geohash", "inner")
            .select(*key, F.lit("business_area").alias("family"),
                    F.explode("_areas").alias("tag"), "weight"))


def apply_taggers(log: DataFrame, key: Sequence[str],
                  taggers: Sequence[str | UserTagger] = ALL_TAGGERS, *,
                  dictionary: DataFrame | None = None, stopwords: DataFrame | None = None,
                  geo_cache: DataFrame | None = None, combine: bool = False,
                  city_prefix: str = REGION_PREFIX) -> DataFrame:
    """Tags of every row from the chosen taggers, duplicates kept.

    Returns ``key`` columns, family, tag and weight.  With ``combine`` some
    taggers may pre-aggregate, so weights can exceed 1 (for summing callers).
    ``city_prefix`` is the region tagger's city prefix; by default it equals
    the province prefix, so a city named like its province counts twice.
    """
    key = list(key)
    names = [t for t in taggers if isinstance(t, str)]
    unknown = set(names) - set(ALL_TAGGERS)
    if unknown:
        raise ValueError(f"unknown taggers {sorted(unknown)}")
    parts = []
    row_families = [t for t in names if t != "business_area"]
    if row_families:
        parts.append(_row_tags(log, key, row_families, dictionary, stopwords, city_prefix))
    if "business_area" in names:
        if geo_cache is None:
            raise ValueError("the business-area tagger needs the geo cache")
        parts.append(business_area_tags(log, key, geo_cache, combine))
    parts += [t(log, key) for t in taggers if not isinstance(t, str)]
    if not parts:
        raise ValueError("no taggers given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_poi_type(responses: DataFrame) -> DataFrame:
    """'Type' + each non-blank ';'-piece of each POI's text type."""
    pois = poi_elements(responses).filter(F.col("_type_is_text") & (F.col("type") != "[]"))
    return (pois.select("response_id", F.col("pos").alias("poi_pos"),
                        F.explode(F.split("type", ";", -1)).alias("_piece"))
            .filter(non_blank("_piece"))
            .select("response_id", "poi_pos", F.lit("poi_type").alias("family"),
                    F.concat(F.lit("Type"), F.col("_piece")).alias("tag"),
                    F.lit(1).alias("weight")))
