"""Tag, profile and identity-resolution jobs over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_id
from adlens.operators import geo, glue, identity, interests, profiles, tags
from adlens.operators.apps import drop_stopwords as drop_words
from adlens.operators.apps import keyword_tokens
from adlens.operators.graph import checkpointed, connected_components
from adlens.operators.identity_map import merge_identities, read_identity_map, write_identity_map
from adlens.plans import inputs
from adlens.plans.ingest import log_round_trip
from adlens.session import fresh_path
from adlens.sources.sinks import create_profile_store, read_profile_store, upsert_profiles

ROW_KEY = ["sessionid"]


def primary_user_id(spark: SparkSession, root: str) -> DataFrame:
    """Each row's highest-priority identifier."""
    return identity.primary_user_id(inputs.bid_log(spark, root)).select("sessionid", "user_id")


def all_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each row's identifiers in priority order."""
    return identity.all_user_ids(inputs.bid_log(spark, root)).select("sessionid", "user_ids")


def drop_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword tokens of each row without the stop words."""
    tokens = keyword_tokens(inputs.bid_log(spark, root), ROW_KEY)
    return drop_words(tokens, inputs.stopwords(spark, root)).select(
        "sessionid", F.col("pos").cast("int").alias("pos"), "word")


def _row_tags(spark: SparkSession, root: str, tagger: str) -> DataFrame:
    return tags.apply_taggers(inputs.bid_log(spark, root), ROW_KEY, [tagger],
                              **inputs.taggers_sides(spark, root, [tagger]))


def tag_ad_slot(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "ad_slot")


def tag_app(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "app")


def tag_channel(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "channel")


def tag_os(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "os")


def tag_network(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "network")


def tag_carrier(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "carrier")


def tag_keywords(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "keyword")


def tag_region(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "region")


def tag_business_area(spark: SparkSession, root: str) -> DataFrame:
    return _row_tags(spark, root, "business_area")


def apply_taggers(spark: SparkSession, root: str) -> DataFrame:
    """All nine built-in taggers over every row, duplicates kept."""
    return tags.apply_taggers(inputs.bid_log(spark, root), ROW_KEY, tags.ALL_TAGGERS,
                              **inputs.taggers_sides(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Tag weights per primary identifier over the whole log."""
    return profiles.user_profiles(inputs.bid_log(spark, root), tags.ALL_TAGGERS,
                                  **inputs.taggers_sides(spark, root))


def serialize_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's weighted tags as one sorted text value."""
    return profiles.serialize_profiles(user_profiles(spark, root))


# Profiles stored by the daily job omit business areas.
DAILY_TAGGERS = tuple(t for t in tags.ALL_TAGGERS if t != "business_area")
DAILY_PROFILE_DAY = "2026-10-30"


def daily_profiles(log: DataFrame, dictionary: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Serialized profiles of the daily job (all taggers but business areas)."""
    return profiles.serialize_profiles(profiles.user_profiles(
        log, DAILY_TAGGERS, dictionary=dictionary, stopwords=stopwords))


def daily_profile_upsert(spark: SparkSession, root: str, day: str = DAILY_PROFILE_DAY,
                         store: str | None = None) -> DataFrame:
    """Build the day's profiles and upsert them into the profile store.

    Without ``store`` a new store is made under the shared folder, seeded
    with the stored_profiles table.  Returns the whole store afterwards.
    """
    if store is None:
        store = fresh_path(spark, "profile-store")
        create_profile_store(inputs.stored_profiles(spark, root), store)
    built = daily_profiles(inputs.bid_log(spark, root), inputs.app_dictionary(spark, root),
                           inputs.stopwords(spark, root))
    upsert_profiles(built, store, day, staging=fresh_path(spark, "profile-staging"))
    return read_profile_store(spark, store)


def identity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct links from each row's first identifier to all of its ids."""
    return identity.identity_edges(inputs.bid_log(spark, root))


def identity_components(log: DataFrame) -> DataFrame:
    """(user_id, component) for every identifier of identified rows."""
    labels = connected_components(identity.identity_edges(log))
    return labels.select(F.col("id").alias("user_id"), "component")


def device_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Each identifier labelled with the smallest id of its component."""
    return identity_components(inputs.bid_log(spark, root))


def update_identity_map(log: DataFrame, store: str) -> DataFrame:
    """Merge the identifiers of new log rows into the map at ``store``, which may
    be empty, and return the new map.  Merging the same rows again changes no
    component."""
    spark = log.sparkSession
    stored = read_identity_map(spark, store).select("user_id", "component")
    write_identity_map(merge_identities(stored, identity.identity_edges(log)), store)
    return read_identity_map(spark, store)


def shared_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Each identifier with how many others it meets and how closely these are linked."""
    return glue.shared_identifiers(inputs.bid_log(spark, root))


def unified_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Tag weights merged over identifiers that resolve to one user."""
    log = inputs.bid_log(spark, root)
    per_user = profiles.user_profiles(log, profiles.UNIFIED_TAGGERS,
                                      **inputs.taggers_sides(spark, root, profiles.UNIFIED_TAGGERS))
    return profiles.unified_profiles(per_user, identity_components(log))


def unified_profiles_preview(spark: SparkSession, root: str) -> DataFrame:
    """Merged profiles of the 20 smallest resolved users."""
    log = inputs.bid_log(spark, root)
    components = identity_components(log)
    chosen = checkpointed(components.join(F.broadcast(profiles.first_components(components)),
                                          "component", "left_semi"))
    # Only the rows of the chosen users are tagged.
    rows = log.withColumn("_user", primary_id()).join(chosen.select(F.col("user_id").alias("_user")), "_user", "left_semi")
    per_user = profiles.user_profiles(rows.drop("_user"), profiles.UNIFIED_TAGGERS,
                                      **inputs.taggers_sides(spark, root, profiles.UNIFIED_TAGGERS))
    return profiles.unified_profiles(per_user, chosen)


def interest_profiles(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Each resolved user's current interests from the stored daily profiles.

    Items that cannot be read are written to ``quarantine``, by default a new
    folder in the shared one, with their user_id and day.
    """
    items = interests.profile_items(inputs.stored_profiles(spark, root))
    interests.unreadable_items(items).write.parquet(quarantine or fresh_path(spark, "unreadable-interests"))
    return interests.interest_profiles(items, device_identity_components(spark, root))


def raw_log_to_user_store(spark: SparkSession, root: str, day: str = DAILY_PROFILE_DAY,
                          store: str | None = None) -> DataFrame:
    """The whole day's job, from raw lines to stored profiles of resolved users.

    Types the raw log and writes it, refreshes the geo cache for it, merges tags
    over each user's identifiers and upserts the profiles for ``day``.  Without
    ``store`` a new store is seeded with the stored_profiles table.  Returns the
    whole store afterwards; running again on the same store changes nothing.
    """
    log = log_round_trip(spark, root)
    cache = fresh_path(spark, "geo-cache")
    geo.refresh_geo_cache(log, inputs.geo_cache(spark, root),
                          geo.resolved_cells(inputs.geo_responses(spark, root))).write.parquet(cache)
    sides = {"dictionary": inputs.app_dictionary(spark, root), "stopwords": inputs.stopwords(spark, root),
             "geo_cache": spark.read.parquet(cache)}
    per_user = profiles.user_profiles(log, profiles.UNIFIED_TAGGERS, **sides)
    merged = profiles.unified_profiles(per_user, identity_components(log))
    if store is None:
        store = fresh_path(spark, "profile-store")
        create_profile_store(inputs.stored_profiles(spark, root), store)
    upsert_profiles(profiles.serialize_profiles(merged.withColumnRenamed("component", "user_id")), store, day)
    return read_profile_store(spark, store)
