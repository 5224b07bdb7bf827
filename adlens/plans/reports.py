"""Funnel jobs: per-row measures and reports over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import funnel, reports
from adlens.operators.funnel import KPI9
from adlens.operators.apps import fill_app_name as fill_names
from adlens.operators.apps import filled_app_name, with_dictionary_name
from adlens.plans import inputs


def funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    """Standard per-row measures beside the eleven report dimensions."""
    return funnel.funnel_flags(inputs.bid_log(spark, root))


def funnel_flags_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict per-row measures."""
    return funnel.funnel_flags_strict(inputs.bid_log(spark, root))


def funnel_row_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-row measures as value-or-NULL with per-row rates."""
    return funnel.funnel_row_rates(inputs.bid_log(spark, root))


def label_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Carrier, network, device-type and OS labels of each row."""
    return funnel.label_dimensions(inputs.bid_log(spark, root))


def fill_app_name(spark: SparkSession, root: str) -> DataFrame:
    """Each row's app name filled from the dictionary or marked unknown."""
    log = inputs.bid_log(spark, root).select("sessionid", "appid", "appname")
    return fill_names(log, inputs.app_dictionary(spark, root)).select("sessionid", "appid", "appname")


def region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a session id per province and city."""
    return reports.region_counts(inputs.bid_log(spark, root))


def region_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request stages per province and city."""
    return reports.region_requests(inputs.bid_log(spark, root))


def report_region(spark: SparkSession, root: str) -> DataFrame:
    """Standard funnel by province and city (the flagship report)."""
    return reports.report_region(inputs.bid_log(spark, root))


def report_carrier(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_carrier(inputs.bid_log(spark, root))


def report_network(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_network(inputs.bid_log(spark, root))


def report_device_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_device_type(inputs.bid_log(spark, root))


def report_os(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_os(inputs.bid_log(spark, root))


def report_media(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_media(inputs.bid_log(spark, root))


def report_outcome_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Region report grouped also by each row's outcome flags and amounts."""
    return reports.report_outcome_breakdown(inputs.bid_log(spark, root))


def report_region_strict(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_region_strict(inputs.bid_log(spark, root))


def app_strict_report(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Strict report by dictionary-filled app name (ids sharing a name merge)."""
    # Summed per app id first, so the log is not shuffled for the dictionary.
    sums = reports.funnel_report(log, ["appid", "appname"], rules="strict")
    named = with_dictionary_name(sums, dictionary).withColumn("appname", filled_app_name())
    return named.groupBy("appname").agg(*[F.sum(n).alias(n) for n in KPI9])


def report_app_strict(spark: SparkSession, root: str) -> DataFrame:
    return app_strict_report(inputs.bid_log(spark, root), inputs.app_dictionary(spark, root))


def standard_funnel_suite(spark: SparkSession, root: str) -> DataFrame:
    """All six standard reports from one scan."""
    return reports.standard_funnel_suite(inputs.bid_log(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 regions by raw requests."""
    return reports.report_region_preview(inputs.bid_log(spark, root))


def approx_region_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per province and city."""
    return reports.approx_reach(inputs.bid_log(spark, root), ["provincename", "cityname"])


def approx_app_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per app id."""
    return reports.approx_reach(inputs.bid_log(spark, root), ["appid"])
