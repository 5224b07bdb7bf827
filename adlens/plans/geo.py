"""Geo jobs: location cells, the business-area cache and geocoder POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo, tags
from adlens.plans import inputs
from adlens.session import fresh_path
from adlens.sources.side_inputs import read_geocode_responses as valid_responses


def read_geocode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored geocoder replies that succeeded with a non-empty result."""
    return valid_responses(inputs.geo_responses(spark, root))


def assign_geo_cells(spark: SparkSession, root: str) -> DataFrame:
    """Geohash cell of each in-bounds log row."""
    return geo.assign_geo_cells(inputs.bid_log(spark, root), ["sessionid"])


def lookup_business_areas(spark: SparkSession, root: str) -> DataFrame:
    """Each log row with its cell and cached business areas."""
    return geo.lookup_business_areas(inputs.bid_log(spark, root), inputs.geo_cache(spark, root),
                                     ["sessionid"])


def extract_business_areas(spark: SparkSession, root: str) -> DataFrame:
    """Business-area names of each successful reply."""
    return geo.extract_business_areas(inputs.geo_responses(spark, root))


def explode_pois(spark: SparkSession, root: str) -> DataFrame:
    """One row per POI of each successful reply."""
    return geo.explode_pois(inputs.geo_responses(spark, root))


def poi_business_area_counts(spark: SparkSession, root: str) -> DataFrame:
    return geo.poi_business_area_counts(inputs.geo_responses(spark, root))


def poi_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return geo.poi_type_counts(inputs.geo_responses(spark, root))


def poi_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Business-area and category counts from one parse of the replies."""
    return geo.poi_statistics(inputs.geo_responses(spark, root))


def tag_poi_type(spark: SparkSession, root: str) -> DataFrame:
    """Category tags of each POI."""
    return tags.tag_poi_type(inputs.geo_responses(spark, root))


def refresh_geo_cache(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fill missing or empty cells needed by the log and write the new cache.

    Writes (geohash, areas) Parquet to ``target`` (a fresh folder under the
    shared folder by default) and returns it read back.
    """
    target = target or fresh_path(spark, "geo-cache")
    refreshed = geo.refresh_geo_cache(inputs.bid_log(spark, root), inputs.geo_cache(spark, root),
                                      geo.resolved_cells(inputs.geo_responses(spark, root)))
    refreshed.write.mode("error").parquet(target)
    return spark.read.parquet(target)
