"""What advertisers ask of the log: bills, credited clicks and look-alike users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.dates import logged_time, seconds
from adlens.functions.ids import primary_id
from adlens.operators.graph import checkpointed
from adlens.session import shared_dir

HOUR = 3600


def advertiser_statement(log: DataFrame) -> DataFrame:
    """Billed wins per advertiser and day, with the spend up to that day.

    Re-delivered rows (equal in sessionid) are charged once.  Rows whose date
    cannot be read form a group without a day, which no running total includes.
    """
    billed = (log.filter("iseffective = 1 AND isbilling = 1 AND iswin = 1")
              .select("sessionid", "advertisersid", logged_time().cast("date").alias("day"), "winprice", "adpayment")
              .dropDuplicates(["sessionid"]))
    daily = billed.groupBy("advertisersid", "day").agg(
        F.count(F.lit(1)).alias("billed"), F.sum("winprice").alias("_spend"), F.sum("adpayment").alias("_cost"))
    # Days of an advertiser are few, however many rows it has.
    so_far = Window.partitionBy("advertisersid").orderBy("day")
    dated = F.when(F.col("day").isNotNull(), F.col("_spend"))
    return daily.select("advertisersid", "day", "billed", (F.col("_spend") / 1000).alias("spend"),
                        (F.col("_cost") / 1000).alias("cost"), (F.sum(dated).over(so_far) / 1000).alias("spend_to_date"))


def click_attribution(log: DataFrame) -> DataFrame:
    """Each click with the latest impression that the same user saw from the same
    advertiser no later than it; of equally late ones, the largest sessionid.

    Users are cut into hours, so a placeholder identifier with a large part of
    the log is dealt over many tasks: an impression is looked for in the click's
    own hour, then among the last impressions of the hours before.
    """
    time = seconds(logged_time())
    events = (log.filter("requestmode IN (2, 3) AND iseffective = 1")
              .select("sessionid", "advertisersid", "appid", (F.col("requestmode") == 3).alias("click"),
                      primary_id().alias("user"), time.alias("at"))
              .dropDuplicates(["sessionid"]))
    usable = F.col("user").isNotNull() & F.col("at").isNotNull()
    # Clicks that match nothing are spread by their own ids.
    events = (events.filter(F.col("click") | usable)
              .withColumns({"alone": F.when(~usable, F.col("sessionid")), "hour": F.floor(F.col("at") / HOUR)})
              .withColumn("seen", F.when(~F.col("click"), F.struct("at", "sessionid", "appid"))))

    user = ["advertisersid", "user"]
    in_hour = (Window.partitionBy(*user, "hour", "alone").orderBy("at")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    clicks = events.withColumn("same_hour", F.max("seen").over(in_hour)).filter("click")
    hours = events.filter(usable).groupBy(*user, "hour").agg(F.max("seen").alias("last"))
    before = Window.partitionBy(*user).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(*user, "hour", F.max("last").over(before).alias("earlier")).filter("earlier IS NOT NULL")

    open_ = F.col("same_hour").isNull() & F.col("alone").isNull()
    found = (clicks.withColumn("hour", F.when(open_, F.col("hour")))
             .join(earlier, [*user, "hour"], "left")
             .withColumn("found", F.coalesce("same_hour", "earlier")))
    return found.select("sessionid", "advertisersid", F.col("found.sessionid").alias("impression_sessionid"),
                        F.col("found.appid").alias("impression_appid"),
                        (F.col("at") - F.col("found.at")).alias("delay_seconds"))


def clicking_users(log: DataFrame) -> DataFrame:
    """Distinct (advertisersid, user_id) of effective clicks by identified users."""
    return (log.filter("requestmode = 3 AND iseffective = 1")
            .select("advertisersid", primary_id().alias("user_id"))
            .filter("user_id IS NOT NULL").distinct())


def most_clicked_advertiser(clicks: DataFrame) -> int | None:
    """The advertiser with the most clicking users, the smallest id on ties."""
    top = (clicks.groupBy("advertisersid").count()
           .orderBy(F.desc("count"), "advertisersid").first())
    return top and top["advertisersid"]


def lookalike_audience(profiles: DataFrame, seed: DataFrame) -> DataFrame:
    """How alike each user outside ``seed`` is to the seed users, from 0 to 1.

    ``profiles`` is (user_id, tag, weight), ``seed`` distinct user_ids.  Weights
    count more for rarer tags: times ln(users / users with the tag).  The score
    is the cosine to the seed's summed values; no rows when the seed is empty.
    """
    shared_dir(profiles.sparkSession)
    flagged = checkpointed(profiles.join(seed.select("user_id", F.lit(True).alias("seed")), "user_id", "left"))
    users = flagged.select("user_id").distinct().count()
    tags = checkpointed(
        flagged.groupBy("tag").agg(F.log(F.lit(float(users)) / F.count(F.lit(1))).alias("rarity"),
                                   F.sum(F.when(F.col("seed"), F.col("weight"))).alias("sown"))
        .select("tag", "rarity", (F.coalesce("sown", F.lit(0)) * F.col("rarity")).alias("aim")))
    length = tags.agg(F.sqrt(F.sum(F.col("aim") * F.col("aim")))).first()[0] or 0.0
    value = F.col("weight") * F.col("rarity")
    scored = (flagged.filter(F.col("seed").isNull() & F.lit(not seed.isEmpty())).join(tags, "tag")
              .groupBy("user_id").agg(F.sum(value * F.col("aim")).alias("dot"), F.sqrt(F.sum(value * value)).alias("own")))
    both = F.col("own") * F.lit(length)
    return scored.select("user_id", F.when(both > 0, F.least(F.lit(1.0), F.col("dot") / both)).otherwise(0.0).alias("score"))
