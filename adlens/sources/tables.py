"""Reading the tables of a data folder and the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import table_path
from adlens.sources.schema import AD_LOG_SCHEMA


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(root, name))


def scan_ad_log(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read the typed Parquet ad log; optionally expose it to SQL as ``view``.

    The schema is fixed, so the scan never infers types and Catalyst prunes
    the 85 columns down to what each query reads.
    """
    log = spark.read.schema(AD_LOG_SCHEMA).parquet(path)
    if view:
        log.createOrReplaceTempView(view)
    return log


def read_bid_log(spark: SparkSession, root: str) -> DataFrame:
    return scan_ad_log(spark, table_path(root, "bid_log"))
