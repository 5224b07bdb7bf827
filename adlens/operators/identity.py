"""Device identifiers of log rows and the edges that link them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import ID_PREFIXES, all_ids, has_identifier, primary_id


def filter_identified(log: DataFrame, prefixes=ID_PREFIXES) -> DataFrame:
    """Rows with at least one non-blank identifier."""
    return log.filter(has_identifier(prefixes))


def primary_user_id(log: DataFrame, prefixes=ID_PREFIXES) -> DataFrame:
    """Add ``user_id``: the first non-blank identifier, prefixed, or NULL."""
    return log.withColumn("user_id", primary_id(prefixes))


def all_user_ids(log: DataFrame, prefixes=ID_PREFIXES) -> DataFrame:
    """Add ``user_ids``: every non-blank identifier, prefixed, in order."""
    return log.withColumn("user_ids", all_ids(prefixes))


def identity_edges(log: DataFrame, prefixes=ID_PREFIXES) -> DataFrame:
    """Distinct (src, dst) pairs linking each row's first id to all its ids.

    A single-id row gives a self-pair, so every identifier is a vertex.  Only
    the identifier columns are read; duplicates are removed with partial
    aggregation before the shuffle.
    """
    ids = (filter_identified(log, prefixes)
           .select(all_ids(prefixes).alias("ids")))
    return (ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))
            .distinct())
