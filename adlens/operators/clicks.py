"""The chance of a click, learned from past impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.dates import logged_time
from adlens.functions.ids import primary_id
from adlens.operators.campaigns import click_attribution
from adlens.operators.funnel import STANDARD_COUNTS
from adlens.operators.graph import checkpointed
from adlens.session import shared_dir

# From the coarsest to the finest group of impressions.
LEVELS = (("identified",), ("identified", "advertisersid"), ("identified", "advertisersid", "appid"))
PRIOR = 50.0


def predict_clicks(log: DataFrame, since: str, prior: float = PRIOR) -> DataFrame:
    """(sessionid, click_chance) of every impression from ``since`` on.

    An impression before that was clicked if a click before that is credited to it.
    The chance is the share of clicked ones among those with the same advertiser
    and app.  Small groups say little, so each share is drawn towards that of the
    next larger group as if ``prior`` impressions had shown it.  Whether the user is
    known comes first, as clicks can only be credited then.  Later clicks are not read.
    """
    shared_dir(log.sparkSession)
    before = logged_time() < F.lit(since).cast("timestamp_ntz")
    shown = (log.filter(STANDARD_COUNTS["impressions"]).filter(before.isNotNull())
             .select("sessionid", "advertisersid", "appid", primary_id().isNotNull().alias("identified"), before.alias("past"))
             .dropDuplicates(["sessionid"]))
    clicked = (click_attribution(log.filter(before)).filter("impression_sessionid IS NOT NULL")
               .select(F.col("impression_sessionid").alias("sessionid"), F.lit(1).alias("clicked")).distinct())
    finest = LEVELS[-1]
    groups = checkpointed(shown.filter("past").join(clicked, "sessionid", "left").groupBy(*finest)
                          .agg(F.count(F.lit(1)).alias("n"), F.count("clicked").alias("c")))
    n, c = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0))).first()
    chances, chance = shown.filter("NOT past"), F.lit((c + 1) / (n + 2))
    for i, level in enumerate(LEVELS):
        sums = groups.groupBy(*(F.col(k).alias(f"_{k}") for k in level)).agg(F.sum("n").alias(f"n{i}"), F.sum("c").alias(f"c{i}"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in level]
        chances = chances.join(sums, same, "left").drop(*(f"_{k}" for k in level))
        chance = (F.coalesce(f"c{i}", F.lit(0)) + prior * chance) / (F.coalesce(f"n{i}", F.lit(0)) + prior)
    return chances.select("sessionid", chance.alias("click_chance"))
