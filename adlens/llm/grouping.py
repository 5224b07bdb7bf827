"""Spreading comparisons within groups over tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 4_000_000


def in_blocks(df: DataFrame, key: str, members: str, count: str, block: int) -> DataFrame:
    """Deal large groups to pairs of blocks: adds ``_task``, equal for rows that
    are to be compared together, and ``_own`` and ``_other``, the row's block and
    the one it is sent to meet.  Groups up to ``block`` rows stay whole."""
    blocks = F.ceil(F.col(count) / block).cast("int")
    return (df.withColumns({"_own": F.pmod(F.xxhash64(members), blocks).cast("int"),
                            "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
            .withColumn("_task", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))))


def in_bins(df: DataFrame, rows_per_bin: int) -> DataFrame:
    """Add ``_bin``: tasks that are handled in one call, as many as make up
    about ``rows_per_bin`` rows."""
    bins = max(1, -(-df.count() // rows_per_bin))
    return df.withColumn("_bin", F.pmod(F.xxhash64("_task"), F.lit(bins)))


def if_small_broadcast(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast where it is counted to have few (narrow)
    rows; else a shuffle join handles it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
