"""Ingest jobs: raw log text and side-input parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.geo import filter_geo_bounds as in_area
from adlens.operators.identity import filter_identified as identified
from adlens.plans import inputs
from adlens.sources.ingest import audit_numbers, dropped_lines, read_ad_log, type_ad_log as typed
from adlens.session import fresh_path
from adlens.sources.side_inputs import read_app_dictionary as parse_app_dictionary
from adlens.sources.sinks import log_to_parquet
from adlens.sources.tables import read_table, scan_ad_log


def type_ad_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw_log_lines text typed into the 85-column ad log."""
    return typed(read_ad_log(read_table(spark, root, "raw_log_lines")))


def log_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The typed log written as Parquet and read back with the scan that all
    reports use."""
    path = path or fresh_path(spark, "typed-log")
    log_to_parquet(type_ad_log(spark, root), path)
    return scan_ad_log(spark, path)


def ingest_audit(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Count, per number column, the raw values that typing turns into 0, and
    write the lines that typing drops to a ``quarantine`` table (by default in
    the shared folder)."""
    lines = read_table(spark, root, "raw_log_lines")
    dropped_lines(lines).write.parquet(quarantine or fresh_path(spark, "dropped-lines"))
    return audit_numbers(read_ad_log(lines))


def read_app_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One dictionary name per app id, the latest line winning."""
    return parse_app_dictionary(read_table(spark, root, "app_dict_lines"))


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stop words."""
    return inputs.stopwords(spark, root)


def filter_identified(spark: SparkSession, root: str) -> DataFrame:
    """Log rows that carry at least one non-blank device identifier."""
    return identified(inputs.bid_log(spark, root))


def filter_geo_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Log rows whose parsed coordinates lie inside the service area."""
    return in_area(inputs.bid_log(spark, root))
