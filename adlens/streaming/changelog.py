"""An exactly-once changelog sink for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the current
value of every group the batch touched.  The sink writes each batch to its
own folder named by the batch id, overwriting it when a batch is replayed
after a failure, so output is exactly-once together with the query's
checkpoint.  Reading takes each group's row from its latest batch.

The changelog grows with every batch.  :func:`compact` writes a snapshot of
the latest rows up to the newest batch; a reader given the snapshot reads it
plus only the batch folders written after it (the batch id is a partition
column, so older folders are pruned, not scanned), so reads stay bounded by
the state plus recent updates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.sources.sinks import path_exists

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str):
    """A foreachBatch function writing each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def _latest(rows: DataFrame, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values, BATCH_COLUMN), F.col(BATCH_COLUMN)).alias("_v")))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values + [BATCH_COLUMN]])


def _rows(spark: SparkSession, path: str, schema: T.StructType,
          snapshot: str | None) -> DataFrame | None:
    full = _with_batch(schema)
    parts = []
    upto = None
    if snapshot and path_exists(spark, snapshot):
        snap = spark.read.schema(full).parquet(snapshot)
        upto = snap.agg(F.max(BATCH_COLUMN)).first()[0]
        parts.append(snap)
    if path_exists(spark, path):
        log = spark.read.schema(full).parquet(path)
        parts.append(log if upto is None else log.filter(F.col(BATCH_COLUMN) > upto))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                snapshot: str | None = None) -> DataFrame:
    """Each key's row from the latest batch that updated it.

    ``schema`` is the aggregate's schema; NULL keys are groups of their own.
    With ``snapshot`` (written by :func:`compact`) only newer batches are read.
    """
    rows = _rows(spark, path, schema, snapshot)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest(rows, keys, schema).select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
            target: str, snapshot: str | None = None) -> None:
    """Write the latest row of every key as a new snapshot table ``target``.

    Starts from an earlier ``snapshot`` when given.  Batches written while
    compaction runs have larger ids and are read on top of the new snapshot.
    """
    rows = _rows(spark, path, schema, snapshot)
    if rows is None:
        return
    _latest(rows, keys, schema).write.mode("error").parquet(target)
