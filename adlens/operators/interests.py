"""Current interests from stored daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 7
_ITEM = r"(?s)^(.+):([0-9]+)\z"


def profile_items(profiles: DataFrame) -> DataFrame:
    """Each item of the stored tags (user_id, tags, day): user_id, day, item, date,
    tag and weight.  The last three are NULL where the day is no date written
    'YYYY-MM-DD', or the item no tag and whole weight."""
    date = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day").try_cast("date"))
    items = profiles.select("user_id", "day", date.alias("date"), F.explode(F.split("tags", ",")).alias("item"))
    readable = F.col("item").rlike(_ITEM)
    return items.select("user_id", "day", "item", "date", F.when(readable, F.regexp_extract("item", _ITEM, 1)).alias("tag"),
                        F.when(readable, F.regexp_extract("item", _ITEM, 2)).cast("double").alias("weight"))


def unreadable_items(items: DataFrame) -> DataFrame:
    return items.filter("date IS NULL OR tag IS NULL").select("user_id", "day", "item")


def interest_profiles(items: DataFrame, components: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """(component, tag, weight): weights summed over all days of a user, halved for
    every ``half_life`` days before the latest day stored.  Users whom
    ``components`` (user_id, component) lacks stand for themselves."""
    latest = items.agg(F.max("date")).first()[0]
    age = F.date_diff(F.lit(latest).cast("date"), F.col("date"))
    per_user = (items.filter("date IS NOT NULL AND tag IS NOT NULL").groupBy("user_id", "tag")
                .agg(F.sum(F.col("weight") * F.pow(F.lit(0.5), age / half_life)).alias("weight")))
    return (per_user.join(components, "user_id", "left")
            .groupBy(F.coalesce("component", "user_id").alias("component"), "tag").agg(F.sum("weight").alias("weight")))
