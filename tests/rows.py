"""Small hand-made ad-log rows for unit tests (all values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adlens.sources.schema import AD_LOG_SCHEMA

_DEFAULTS = {T.StringType(): "", T.IntegerType(): 0, T.DoubleType(): 0.0}


def make_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ad-log rows: unspecified strings are '', integers 0, doubles 0.0."""
    data = []
    for i, overrides in enumerate(rows):
        row = {f.name: _DEFAULTS[f.dataType] for f in AD_LOG_SCHEMA.fields}
        row["sessionid"] = f"s{i}"
        row.update(overrides)
        data.append(tuple(row[f.name] for f in AD_LOG_SCHEMA.fields))
    return spark.createDataFrame(data, AD_LOG_SCHEMA)
