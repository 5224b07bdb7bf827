"""Where to advertise: the apps that together reach the most users, and the provinces
that an audience is seen in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import primary_id
from adlens.functions.text import non_blank
from adlens.operators.graph import checkpointed
from adlens.session import shared_dir

APPS = 10
MEDIA_PLAN = "position int, appid string, new_users long, total_users long"


def media_plan(log: DataFrame, apps: int = APPS) -> DataFrame:
    """Up to ``apps`` apps, each adding the most users that those before it miss;
    of equal ones the smallest appid.

    Users are first counted by the set of apps they were seen in.  There are far
    fewer such sets than users, and each choice only reads the sets that hold no
    app chosen before.  The plan itself has ``apps`` rows.
    """
    spark = log.sparkSession
    shared_dir(spark)
    seen = (log.select(primary_id().alias("user_id"), F.when(non_blank("appid"), F.col("appid")).alias("appid"))
            .filter("user_id IS NOT NULL AND appid IS NOT NULL").distinct())
    sets = checkpointed(seen.groupBy("user_id").agg(F.sort_array(F.collect_list("appid")).alias("apps"))
                        .groupBy("apps").agg(F.count(F.lit(1)).alias("users")))
    plan: list[tuple[int, str, int, int]] = []
    for position in range(1, apps + 1):
        chosen = F.array(*(F.lit(app) for _, app, _, _ in plan)).cast("array<string>")
        best = (sets.filter(~F.arrays_overlap("apps", chosen)).select(F.explode("apps").alias("appid"), "users")
                .groupBy("appid").agg(F.sum("users").alias("users")).orderBy(F.desc("users"), "appid").first())
        if best is None:
            break
        plan.append((position, best.appid, best.users, best.users + (plan[-1][3] if plan else 0)))
    return spark.createDataFrame(plan, MEDIA_PLAN)


def audience_overlap(log: DataFrame) -> DataFrame:
    """How many of an advertiser's users are also seen in each province:
    advertisersid, provincename, users (in both), advertiser_users and province_users.

    An advertiser's users are those who were shown its ads; a user is seen in the
    province of any log row, whoever advertised there.  Pairs without a common user
    have no row.  Each user is reduced to two sets, of advertisers and provinces,
    while the log is read, so neither a busy user nor a large province
    gathers log rows in one task.
    """
    shown = F.when(F.expr("requestmode = 2 AND iseffective = 1"), F.col("advertisersid"))
    province = F.when(non_blank("provincename"), F.col("provincename"))
    users = (log.select(primary_id().alias("user_id"), shown.alias("advertiser"), province.alias("province"))
             .filter("user_id IS NOT NULL AND (advertiser IS NOT NULL OR province IS NOT NULL)")
             .groupBy("user_id").agg(F.collect_set("advertiser").alias("advertisers"),
                                     F.collect_set("province").alias("provinces")))
    # A null beside the set's members counts the user once for the other side's total.
    with_total = lambda found: F.explode(F.array_append(found, F.lit(None)))
    counts = (users.select(with_total("advertisers").alias("advertisersid"), "provinces")
              .select("advertisersid", with_total("provinces").alias("provincename"))
              .groupBy("advertisersid", "provincename").agg(F.count(F.lit(1)).alias("users")))
    total = lambda of, other: F.max(F.when(F.col(other).isNull(), F.col("users"))).over(Window.partitionBy(of))
    return (counts.withColumns({"advertiser_users": total("advertisersid", "provincename"),
                                "province_users": total("provincename", "advertisersid")})
            .filter("advertisersid IS NOT NULL AND provincename IS NOT NULL"))
