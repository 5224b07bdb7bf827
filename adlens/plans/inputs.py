"""The tables a job reads, parsed once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.sides import staged_side
from adlens.session import fresh_path
from adlens.sources.side_inputs import read_app_dictionary, read_stopwords
from adlens.sources.tables import read_bid_log, read_table


def bid_log(spark: SparkSession, root: str) -> DataFrame:
    return read_bid_log(spark, root)


def app_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The parsed dictionary, staged as a table so the log's hot apps can be
    split in a shuffle join (see :mod:`adlens.operators.sides`)."""
    parsed = read_app_dictionary(read_table(spark, root, "app_dict_lines"))
    return staged_side(parsed, fresh_path(spark, "app-dictionary"))


def stopwords(spark: SparkSession, root: str) -> DataFrame:
    return read_stopwords(read_table(spark, root, "stop_words"))


def geo_cache(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_cache").select("geohash", "areas")


def geo_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_responses")


def stored_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_profiles").select("user_id", "tags", "day")


def circle_people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "circle_people").select("id", "name", "age")


def circle_links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "circle_links").select("src", "dst")


# The side table each built-in tagger reads.
TAGGER_SIDES = {"app": "dictionary", "keyword": "stopwords", "business_area": "geo_cache"}


def taggers_sides(spark: SparkSession, root: str, taggers=None) -> dict[str, DataFrame]:
    """Side tables of the given built-in taggers (all by default), as keyword
    arguments; sides no tagger reads are not loaded."""
    readers = {"dictionary": app_dictionary, "stopwords": stopwords, "geo_cache": geo_cache}
    wanted = set(readers) if taggers is None else {TAGGER_SIDES[t] for t in taggers
                                                     if t in TAGGER_SIDES}
    return {name: readers[name](spark, root) for name in sorted(wanted)}
