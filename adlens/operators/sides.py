"""Joins with side tables (app dictionary, stop words, geo cache).

Side tables are joined without a broadcast hint.  Spark broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks actual sizes at runtime.  A side beyond the
threshold falls back to a shuffle join, which adaptive execution splits when
a key is skewed, but only when both join inputs are plain shuffles.  A side
that is itself the output of a group-by on the join key (the parsed app
dictionary) would be joined without its own shuffle, so a hot key on the
log side (one app carries a tenth of the rows) could not be split;
:func:`staged_side` writes such a side as a table first, which restores both
behaviours: broadcast by file size when small, a splittable shuffle join
when large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def staged_side(side: DataFrame, path: str) -> DataFrame:
    """Write ``side`` to ``path`` (a new folder) and read it back as a table."""
    side.write.mode("error").parquet(path)
    return side.sparkSession.read.parquet(path)
