"""Geo enrichment: location cells, the business-area cache and geocoder POIs.

Coordinates are text parsed like Double.parseDouble (bad text is 0.0 and
falls outside the bounds).  Cells are 8-character geohashes.  Geocoder
replies are parsed once into a VARIANT; irregular shapes (non-object array
elements, '[]' for a missing value, a misspelt key) are handled by testing
each value's type instead of trusting a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.numbers import jvm_double
from adlens.functions.text import non_blank, non_empty_pieces
from adlens.sources.side_inputs import valid_replies

# Longitude and latitude bounds of the service area, inclusive.
CHINA_BOUNDS = (73.0, 135.0, 3.0, 54.0)
CELL_PRECISION = 8
# Keys that may hold the business-area array, tried in order.
AREA_KEYS = ("businessAreas", "businessAresArray")


def in_bounds(lon: Column, lat: Column, bounds=CHINA_BOUNDS) -> Column:
    lo_x, hi_x, lo_y, hi_y = bounds
    return F.coalesce(lon.between(lo_x, hi_x) & lat.between(lo_y, hi_y), F.lit(False))


def filter_geo_bounds(df: DataFrame, lon: str = "long", lat: str = "lat",
                      bounds=CHINA_BOUNDS) -> DataFrame:
    """Rows whose parsed coordinates lie inside ``bounds``."""
    return df.filter(in_bounds(jvm_double(lon), jvm_double(lat), bounds))


def with_cell(df: DataFrame, lon: str = "long", lat: str = "lat", out: str = "geohash",
              bounds=CHINA_BOUNDS, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``out``: the cell of in-bounds text coordinates, else NULL."""
    parsed = df.withColumns({"_x": jvm_double(lon), "_y": jvm_double(lat)})
    return with_geohash(parsed, "_x", "_y", out, precision,
                        keep=in_bounds(F.col("_x"), F.col("_y"), bounds)).drop("_x", "_y")


def assign_geo_cells(df: DataFrame, key: list[str], lon: str = "long", lat: str = "lat",
                     precision: int = CELL_PRECISION) -> DataFrame:
    """One row per in-bounds row: ``key`` columns and its ``geohash``."""
    parsed = (df.select(*key, jvm_double(lon).alias("_x"), jvm_double(lat).alias("_y"))
              .filter(in_bounds(F.col("_x"), F.col("_y"))))
    return with_geohash(parsed, "_x", "_y", "geohash", precision).select(*key, "geohash")


def cache_areas(areas: Column) -> Column:
    """The cache's comma-joined names as an array, empty pieces dropped."""
    return non_empty_pieces(areas, ",")


def lookup_business_areas(log: DataFrame, cache: DataFrame, key: list[str]) -> DataFrame:
    """Each row with its cell and the cell's cached areas (NULL when absent).

    Rows without a cell get a join key that cannot match a cell (a leading
    NUL and the row's key text), so out-of-bounds rows spread over all tasks
    instead of hashing to the one partition that NULL keys share.  The cache
    is left unhinted: adaptive execution broadcasts it when it is small and
    splits hot cells otherwise.
    """
    cells = with_cell(log.select(*key, "long", "lat")).select(*key, "geohash")
    spread = F.concat(F.lit("\u0000"), F.concat_ws("\u0001", *[F.col(k).cast("string") for k in key]))
    cells = cells.withColumn("_jk", F.coalesce(F.col("geohash"), spread))
    side = cache.select(F.col("geohash").alias("_cell"), cache_areas(F.col("areas")).alias("areas"))
    return (cells.join(side, cells["_jk"] == side["_cell"], "left")
            .select(*key, "geohash", "areas"))


# ---------------------------------------------------------------- replies

def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def area_names(doc: Column, keys=AREA_KEYS) -> Column:
    """Names of the object elements of the area array, in order.

    The first key present under ``regeocode.addressComponent`` is used; a
    missing key, a non-array value or a non-object component gives [].
    """
    component = F.try_variant_get(doc, "$.regeocode.addressComponent", "variant")
    chosen = None
    for k in keys:
        value = F.try_variant_get(component, f"$.{k}", "variant")
        chosen = value if chosen is None else F.coalesce(chosen, value)
    elements = F.try_variant_get(chosen, "$", "array<variant>")
    names = F.transform(
        F.coalesce(elements, F.array().cast("array<variant>")),
        lambda e: F.when(_is_object(e) & _is_string(F.try_variant_get(e, "$.name", "variant")),
                         F.try_variant_get(e, "$.name", "string")))
    return F.when(_is_object(component), F.array_compact(names)).otherwise(
        F.array().cast("array<string>"))


def extract_business_areas(responses: DataFrame, keys=AREA_KEYS) -> DataFrame:
    """Business-area names of each successful reply."""
    return (valid_replies(responses)
            .select("response_id", "long", "lat", area_names(F.col("_doc"), keys).alias("areas")))


def _field_text(element: Column, name: str) -> Column:
    value = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(_is_string(value), F.try_variant_get(value, "$", "string")).otherwise(
        F.to_json(value))


def poi_elements(responses: DataFrame) -> DataFrame:
    """Object elements of ``regeocode.pois`` of successful replies.

    Columns: response_id, pos (index in the whole array), businessarea and
    type as text (a JSON string's text, other values their compact JSON), and
    whether each was a JSON string.
    """
    pois = F.try_variant_get(F.col("_doc"), "$.regeocode.pois", "array<variant>")
    exploded = (valid_replies(responses)
                .select("response_id", F.posexplode(pois).alias("pos", "_poi"))
                .filter(_is_object(F.col("_poi"))))
    ba = F.try_variant_get(F.col("_poi"), "$.businessarea", "variant")
    ty = F.try_variant_get(F.col("_poi"), "$.type", "variant")
    return exploded.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        _field_text(F.col("_poi"), "businessarea").alias("businessarea"),
        _field_text(F.col("_poi"), "type").alias("type"),
        _is_string(ba).alias("_ba_is_text"), _is_string(ty).alias("_type_is_text"))


def explode_pois(responses: DataFrame) -> DataFrame:
    """One row per POI object: response_id, pos, businessarea, type."""
    return poi_elements(responses).select("response_id", "pos", "businessarea", "type")


def _kept_pieces(text: Column, is_text: Column, separators: str,
                 keep_placeholders: bool = False) -> Column:
    """Pieces of a text field worth counting.

    By default only JSON-string values count and blank and '[]' pieces are
    dropped.  With ``keep_placeholders`` a missing field counts as the text
    'null' and a non-string value (such as []) as its JSON text, as the
    original counters did; blank pieces are still dropped.
    """
    if keep_placeholders:
        source = F.coalesce(text, F.lit("null"))
        return F.filter(F.split(source, separators, -1), lambda p: non_blank(p))
    kept = F.filter(F.split(text, separators, -1), lambda p: non_blank(p) & (p != F.lit("[]")))
    return F.when(is_text, kept).otherwise(F.array().cast("array<string>"))


def business_area_pieces(keep_placeholders: bool = False) -> Column:
    return _kept_pieces(F.col("businessarea"), F.col("_ba_is_text"), ",", keep_placeholders)


def type_pieces(keep_placeholders: bool = False) -> Column:
    return _kept_pieces(F.col("type"), F.col("_type_is_text"), "[,;]", keep_placeholders)


def poi_business_area_counts(responses: DataFrame, keep_placeholders: bool = False) -> DataFrame:
    """Occurrences of each business-area name over all POIs."""
    return (poi_elements(responses)
            .select(F.explode(business_area_pieces(keep_placeholders)).alias("business_area"))
            .groupBy("business_area").agg(F.count(F.lit(1)).alias("n")))


def poi_type_counts(responses: DataFrame, keep_placeholders: bool = False) -> DataFrame:
    """Occurrences of each category token (split at ',' and ';') over all POIs."""
    return (poi_elements(responses)
            .select(F.explode(type_pieces(keep_placeholders)).alias("poi_type"))
            .groupBy("poi_type").agg(F.count(F.lit(1)).alias("n")))


def poi_statistics(responses: DataFrame) -> DataFrame:
    """Both POI counts from one parse of the replies, as (kind, token, n)."""
    tokens = F.concat(
        F.transform(business_area_pieces(), lambda p: F.struct(F.lit("business_area").alias("kind"),
                                                               p.alias("token"))),
        F.transform(type_pieces(), lambda p: F.struct(F.lit("type").alias("kind"),
                                                      p.alias("token"))))
    return (poi_elements(responses)
            .select(F.inline(tokens))
            .groupBy("kind", "token").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- cache refresh

def resolved_cells(responses: DataFrame, keys=AREA_KEYS) -> DataFrame:
    """Per cell, the smallest non-empty area list among its replies.

    Lists compare element by element by code point, a prefix first.
    """
    areas = extract_business_areas(responses, keys)
    return (with_cell(areas)
            .filter(F.col("geohash").isNotNull() & (F.size("areas") > 0))
            .groupBy("geohash").agg(F.min("areas").alias("resolved")))


def refresh_geo_cache(log: DataFrame, cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache with needed missing or empty cells filled from ``resolved``.

    Needed cells are those of in-bounds log rows.  Non-empty cached entries
    are kept as they are; an empty entry takes its resolved list; a needed
    cell absent from the cache is added when it has a resolved list.  The
    result (geohash, areas text) is idempotent under a repeated refresh.
    """
    needed = assign_geo_cells(log, []).distinct()
    fills = needed.join(resolved, "geohash", "inner")
    current = cache.select("geohash", F.col("areas").alias("_cached"))
    merged = current.join(fills, "geohash", "full")
    cached_empty = F.size(cache_areas(F.col("_cached"))) == 0
    areas = (F.when(F.col("_cached").isNull(), F.array_join("resolved", ","))
             .when(cached_empty & F.col("resolved").isNotNull(), F.array_join("resolved", ","))
             .otherwise(F.col("_cached")))
    return merged.select("geohash", areas.alias("areas"))
