"""Ingest: raw comma-separated ad-log text to the typed 85-column log.

Lines are split on every comma with empty fields kept and no quoting.  Lines
with fewer than 85 fields are dropped, and so is a line of exactly 84 commas
(the original splitter's field limit equals the line length, which cuts that
one line short).  Fields past the 85th are ignored.  Integers and doubles
follow the JVM parsers: a bad value becomes 0 or 0.0, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.numbers import jvm_double, jvm_int, readable_double, readable_int
from adlens.sources.schema import AD_LOG_COLUMNS, AD_LOG_FIELD_COUNT

_ONLY_COMMAS = r"^,{%d}\z" % (AD_LOG_FIELD_COUNT - 1)


def read_ad_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split raw lines into a ``fields`` array, keeping lines with 85 fields."""
    fields = F.split(F.col(line_col), ",", -1)
    only_commas = F.col(line_col).rlike(_ONLY_COMMAS)
    return (lines
            .select(fields.alias("fields"), only_commas.alias("_only_commas"))
            .filter((F.size("fields") >= AD_LOG_FIELD_COUNT) & ~F.col("_only_commas"))
            .select("fields"))


def read_ad_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw ad-log text files as split fields (see :func:`read_ad_log`)."""
    return read_ad_log(spark.read.text(path).withColumnRenamed("value", "line"))


def _typed(field: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.IntegerType):
        return jvm_int(field)
    if isinstance(data_type, T.DoubleType):
        return jvm_double(field)
    return field


def type_ad_log(raw: DataFrame) -> DataFrame:
    """Apply the ad-log schema to split fields in one projection."""
    return raw.select(*[
        _typed(F.get(F.col("fields"), i), t).alias(name)
        for i, (name, t) in enumerate(AD_LOG_COLUMNS)
    ])


def dropped_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that :func:`read_ad_log` leaves out, unchanged."""
    line = F.col(line_col)
    kept = (F.size(F.split(line, ",", -1)) >= AD_LOG_FIELD_COUNT) & ~line.rlike(_ONLY_COMMAS)
    return lines.filter(~F.coalesce(kept, F.lit(False))).select(line_col)


def audit_numbers(raw: DataFrame) -> DataFrame:
    """Per number column of the log, how many of the split ``fields`` are empty
    and how many others cannot be read; typing turns both into 0."""
    def values(field) -> Column:
        return F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.lit(kind == T.IntegerType()).alias("whole"), field(i).alias("value"))
            for i, (name, kind) in enumerate(AD_LOG_COLUMNS) if kind != T.StringType()]))

    # A readable 0 for each column, so that every column has its row.
    zeros = raw.sparkSession.range(1).select(values(lambda i: F.lit("0")))
    unread = F.when(F.col("whole"), readable_int("value").isNull()).otherwise(readable_double("value").isNull())
    return (raw.select(values(lambda i: F.get(F.col("fields"), i))).union(zeros)
            .groupBy("column_name")
            .agg(F.count_if(F.col("value") == "").alias("empty_values"),
                 F.count_if((F.col("value") != "") & unread).alias("bad_values")))
