"""User journeys: runs of a user's log rows between long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.dates import logged_time, seconds
from adlens.functions.ids import primary_id
from adlens.operators.funnel import STANDARD_COUNTS

PAUSE = 24 * 3600


def user_journeys(log: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per journey: user_id, started, ended, log_rows and stage.

    A journey ends where the user's next row comes more than ``pause`` seconds
    later.  Its stage is 1 with a request, 2 with an impression no earlier than a
    request, 3 with a click no earlier than such an impression, else 0.  Rows
    equal in sessionid count once; those without a user or a readable time are
    left out.

    Rows of one user and second are first summed up where they are read, so a
    user whom a placeholder identifier gives a large part of the log takes at
    most one row per second of the log's time span through the windows.
    """
    kinds = {"asks": "raw_requests", "sees": "impressions", "clicks": "clicks"}
    rows = (log.select("sessionid", primary_id().alias("user_id"), logged_time().alias("at"),
                       *(F.coalesce(F.expr(STANDARD_COUNTS[kind]), F.lit(False)).alias(name) for name, kind in kinds.items()))
            .filter("user_id IS NOT NULL AND at IS NOT NULL").dropDuplicates(["sessionid"]))
    moments = rows.groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("rows"), *(F.max(k).alias(k) for k in kinds))

    # All windows and the last grouping keep the rows of a user where the first one put them.
    user = Window.partitionBy("user_id").orderBy("at")
    waited = seconds(F.col("at")) - seconds(F.lag("at").over(user))
    journeys = moments.withColumn("waited", waited).withColumn(
        "journey", F.count_if(F.col("waited") > pause).over(user))
    so_far = Window.partitionBy("user_id", "journey").orderBy("at")
    steps = journeys.withColumn("sees", F.col("sees") & F.max("asks").over(so_far))
    steps = steps.withColumn("clicks", F.col("clicks") & F.max("sees").over(so_far))
    return steps.groupBy("user_id", "journey").agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.sum("rows").alias("log_rows"),
        F.max(F.when(F.col("clicks"), 3).when(F.col("sees"), 2).when(F.col("asks"), 1).otherwise(0)).alias("stage")
    ).drop("journey")
