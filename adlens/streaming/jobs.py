"""Streaming jobs over a growing ad log.

The log is read with the file stream source, so each micro-batch takes the
files that arrived since the last one and the checkpoint records which
files were consumed: after a stop the query resumes with no file lost or
counted twice.  Aggregates keep their running sums in the state store and
emit updated groups to an exactly-once changelog
(:mod:`adlens.streaming.changelog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.funnel import KPI11
from adlens.operators.profiles import serialize_profiles, user_profiles
from adlens.operators.reports import measure_aggregates, with_rates
from adlens.operators.tags import ALL_TAGGERS
from adlens.plans import inputs
from adlens.plans.profiles import DAILY_PROFILE_DAY, DAILY_TAGGERS
from adlens.session import fresh_path, table_path
from adlens.sources.schema import AD_LOG_SCHEMA
from adlens.sources.sinks import create_profile_store, is_folder, read_profile_store, upsert_profiles
from adlens.streaming.caps import cap_writer, read_alerts
from adlens.streaming.changelog import BATCH_COLUMN, changelog_writer, read_latest


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet ad-log files arriving in ``folder``."""
    # By default Spark passes over files much older than the newest one.
    reader = spark.readStream.schema(AD_LOG_SCHEMA).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def log_files(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Folder and file name filter that stream the bid_log table of ``root``:
    a folder of part files is streamed itself, a single file by its name."""
    path = table_path(root, "bid_log")
    return (path, None) if is_folder(spark, path) else (root, "bid_log.parquet")


def region_funnel_sums(log: DataFrame) -> DataFrame:
    """Running standard sums per province and city (money still exact)."""
    return log.groupBy("provincename", "cityname").agg(*measure_aggregates("standard"))


def run_update(aggregate: DataFrame, changelog: str, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Start an update-mode query writing to the changelog; with
    ``available_now`` it processes what has arrived and stops."""
    writer = (aggregate.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(changelog)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def region_funnel_result(spark: SparkSession, changelog: str, schema,
                         snapshot: str | None = None) -> DataFrame:
    """The current region report from the changelog (and an optional
    compacted snapshot of it), rates from final sums."""
    latest = read_latest(spark, changelog, ["provincename", "cityname"], schema, snapshot)
    return with_rates(latest).select("provincename", "cityname", *KPI11)


def stream_region_funnel_from(spark: SparkSession, folder: str, changelog: str,
                              checkpoint: str, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the arrived log files into the changelog; return the report."""
    sums = region_funnel_sums(read_log_stream(spark, folder, file_glob, max_files_per_trigger))
    query = run_update(sums, changelog, checkpoint)
    query.awaitTermination()
    return region_funnel_result(spark, changelog, sums.schema)


def stream_region_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Region funnel kept up to date from the streamed bid_log."""
    folder, name = log_files(spark, root)
    return stream_region_funnel_from(spark, folder, fresh_path(spark, "region-funnel-log"),
                                     fresh_path(spark, "region-funnel-ckpt"), file_glob=name)


def stream_user_profiles_from(spark: SparkSession, folder: str, sides: dict, changelog: str,
                              checkpoint: str, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              snapshot: str | None = None) -> DataFrame:
    """Running (user_id, tag) weights from streamed log files; ``snapshot``
    is an optional compacted snapshot of the changelog."""
    log = read_log_stream(spark, folder, file_glob, max_files_per_trigger)
    sums = user_profiles(log, ALL_TAGGERS, combine=False, **sides)
    query = run_update(sums, changelog, checkpoint)
    query.awaitTermination()
    return read_latest(spark, changelog, ["user_id", "tag"], sums.schema, snapshot)


def stream_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-user tag weights kept up to date from the streamed bid_log."""
    folder, name = log_files(spark, root)
    return stream_user_profiles_from(spark, folder, inputs.taggers_sides(spark, root),
                                     fresh_path(spark, "user-profiles-log"),
                                     fresh_path(spark, "user-profiles-ckpt"), file_glob=name)


def profile_upsert_writer(store: str, totals: str, day: str, dictionary: DataFrame, stopwords: DataFrame,
                          staging_root: str):
    """foreachBatch function that keeps the stored profiles of ``day`` complete.

    ``totals`` is a changelog of tag weights per user and batch.  A batch adds
    its own weights there and replaces the profiles of the users it touches
    with their sums over all batches so far.  A replayed batch overwrites its
    own folder and stores the same profiles again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        weights = user_profiles(batch, DAILY_TAGGERS, dictionary=dictionary, stopwords=stopwords)
        changelog_writer(totals)(weights, batch_id)
        rows = spark.read.parquet(totals).filter(F.col(BATCH_COLUMN) <= batch_id)
        touched = rows.filter(F.col(BATCH_COLUMN) == batch_id).select("user_id").distinct()
        summed = (rows.join(touched, "user_id", "left_semi").groupBy("user_id", "tag")
                  .agg(F.sum("weight").alias("weight")))
        upsert_profiles(serialize_profiles(summed), store, day, staging=f"{staging_root}/batch-{batch_id}")

    return write


def stream_profile_upsert_from(spark: SparkSession, folder: str, root: str, store: str,
                               checkpoint: str, day: str = DAILY_PROFILE_DAY,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the profiles of all log files arrived so far into ``store``
    (created when absent); side tables come from ``root``.  Running totals are
    kept in ``<checkpoint>-totals``.  Returns the whole store afterwards."""
    log = read_log_stream(spark, folder, file_glob, max_files_per_trigger)
    writer = profile_upsert_writer(store, f"{checkpoint}-totals", day, inputs.app_dictionary(spark, root),
                                   inputs.stopwords(spark, root), fresh_path(spark, "staging"))
    query = (log.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(writer).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_profile_store(spark, store)


def stream_profile_upsert(spark: SparkSession, root: str, day: str = DAILY_PROFILE_DAY) -> DataFrame:
    """Upsert each arriving batch's profiles into a store seeded with
    stored_profiles; returns the whole store afterwards."""
    store = fresh_path(spark, "profile-store")
    create_profile_store(inputs.stored_profiles(spark, root), store)
    folder, name = log_files(spark, root)
    return stream_profile_upsert_from(spark, folder, root, store, fresh_path(spark, "upsert-ckpt"),
                                      day, file_glob=name)


def frequency_cap_alerts_from(spark: SparkSession, folder: str, store: str, checkpoint: str,
                              file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the arrived log files; return all impressions over the cap so far."""
    log = read_log_stream(spark, folder, file_glob, max_files_per_trigger)
    query = (log.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(cap_writer(store)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_alerts(spark, store)


def frequency_cap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Impressions by which a user saw more than two ads in 24 hours."""
    folder, name = log_files(spark, root)
    return frequency_cap_alerts_from(spark, folder, fresh_path(spark, "frequency-caps"),
                                     fresh_path(spark, "frequency-caps-ckpt"), file_glob=name)
