"""Advertiser jobs over the ad log: billing, click credit, audiences, prices and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import auctions, campaigns, clicks, journeys, media
from adlens.operators.graph import checkpointed
from adlens.plans import inputs
from adlens.plans.profiles import user_profiles
from adlens.session import shared_dir


def advertiser_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each advertiser's bill by day, with a running total."""
    return campaigns.advertiser_statement(inputs.bid_log(spark, root))


def click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each click with the impression it is credited to."""
    return campaigns.click_attribution(inputs.bid_log(spark, root))


def lookalike_audience(spark: SparkSession, root: str, advertiser: int | None = None) -> DataFrame:
    """Users scored by likeness to those who clicked an advertiser's ads, by
    default the advertiser with the most clicking users."""
    shared_dir(spark)
    clicks = checkpointed(campaigns.clicking_users(inputs.bid_log(spark, root)))
    if advertiser is None:
        advertiser = campaigns.most_clicked_advertiser(clicks)
    seed = clicks.filter(F.col("advertisersid") == F.lit(advertiser)).select("user_id")
    return campaigns.lookalike_audience(user_profiles(spark, root), seed)


def bid_landscape(spark: SparkSession, root: str) -> DataFrame:
    """The chance to win an app's auctions at every price bid there."""
    return auctions.bid_landscape(inputs.bid_log(spark, root))


def user_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Each user's journeys and how far each got, from request to click."""
    return journeys.user_journeys(inputs.bid_log(spark, root))


def media_plan(spark: SparkSession, root: str) -> DataFrame:
    """Ten apps that together reach the most users."""
    return media.media_plan(inputs.bid_log(spark, root))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many of each advertiser's users are also seen in each province."""
    return media.audience_overlap(inputs.bid_log(spark, root))


def click_prediction(spark: SparkSession, root: str, since: str = "2026-10-30") -> DataFrame:
    """The chance of a click for each impression from a day on, learned from those before."""
    return clicks.predict_clicks(inputs.bid_log(spark, root), since)
