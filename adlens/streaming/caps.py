"""Impressions that exceed a user's frequency cap, reported as log rows arrive.

Each micro-batch adds its impressions to a table and counts again only around
them: for the users and days it touches and the days next to those.  A late row
can so put impressions over the cap that arrived long before it.  Counts only
rise, so an impression's latest count is its largest, and a batch repeated after a
stop overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.dates import logged_time, seconds
from adlens.functions.ids import primary_id
from adlens.operators.funnel import STANDARD_COUNTS
from adlens.operators.graph import checkpointed
from adlens.session import shared_dir
from adlens.sources.sinks import path_exists
from adlens.streaming.changelog import BATCH_COLUMN, changelog_writer

CAP = 2
SPAN = 24 * 3600
IMPRESSIONS = "sessionid string, user_id string, shown_at timestamp_ntz"
ALERTS = f"{IMPRESSIONS}, seen long"


def count_seen(impressions: DataFrame, span: int = SPAN) -> DataFrame:
    """``impressions`` with ``seen``: how many the same user had in the ``span``
    seconds up to each, itself and others of the same second included.  A user
    takes one row per second through the window, however many impressions fall in it."""
    moments = impressions.groupBy("user_id", "shown_at").count().withColumn("_at", seconds(F.col("shown_at")))
    recent = Window.partitionBy("user_id").orderBy("_at").rangeBetween(1 - span, 0)
    counts = moments.select("user_id", "shown_at", F.sum("count").over(recent).alias("seen"))
    return impressions.join(counts, ["user_id", "shown_at"])


def cap_writer(store: str, cap: int = CAP):
    """foreachBatch function that keeps the impressions and alerts in ``store``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        new = (batch.filter(STANDARD_COUNTS["impressions"])
               .select("sessionid", primary_id().alias("user_id"), logged_time().alias("shown_at"))
               .filter("user_id IS NOT NULL AND shown_at IS NOT NULL").dropDuplicates(["sessionid"]))
        changelog_writer(f"{store}/impressions")(new, batch_id)
        held = spark.read.schema(f"{IMPRESSIONS}, {BATCH_COLUMN} long").parquet(f"{store}/impressions") \
            .filter(F.col(BATCH_COLUMN) <= batch_id).withColumn("day", F.col("shown_at").cast("date"))
        arrived = held.filter(F.col(BATCH_COLUMN) == batch_id)
        first, last = arrived.agg(F.min("day"), F.max("day")).first()
        touched = arrived.select("user_id", F.explode(F.array(*(F.date_add("day", i) for i in (-1, 0, 1)))).alias("day")).distinct()
        # The bounds let the scan pass over files of other days.
        near = (held.filter(F.col("shown_at").between(F.date_sub(F.lit(first), 1).cast("timestamp_ntz"),
                                                      F.date_add(F.lit(last), 2).cast("timestamp_ntz")))
                .join(touched, ["user_id", "day"], "left_semi")
                .select("sessionid", "user_id", "shown_at").dropDuplicates(["sessionid"]))
        alerts = count_seen(checkpointed(near)).filter(F.col("seen") > cap)
        changelog_writer(f"{store}/alerts")(alerts.select("sessionid", "user_id", "shown_at", "seen"), batch_id)

    return write


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The impressions over the cap so far: sessionid, user_id, shown_at, seen."""
    path = f"{store}/alerts"
    rows = spark.read.schema(ALERTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ALERTS)
    return rows.groupBy("sessionid", "user_id", "shown_at").agg(F.max("seen").alias("seen"))
