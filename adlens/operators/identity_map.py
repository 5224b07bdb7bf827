"""The stored map from device identifiers to users, updated day by day.

The map is a table of (user_id, component).  A day's links are merged into it by
contraction: what the stored map says of the identifiers seen that day is added
to the day's links as one link from each identifier to its component, and the
components of this small graph tell which stored components are now one.  Older
log rows are not needed.

Every update writes a new version of the table beside the last, so a reader, or
an update that failed halfway, never meets a half-written map.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.graph import checkpointed, connected_components
from adlens.sources.sinks import path_exists

IDENTITY_MAP = "user_id string, component string, stored_component string"


def _versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """The versions in a store, and whether each was written to its end."""
    if not path_exists(spark, store):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = (re.fullmatch(r"version-(\d+)", f.getPath().getName()) for f in files)
    return {int(m[1]): path_exists(spark, f"{store}/{m[0]}/_SUCCESS") for m in found if m}


def read_identity_map(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of the map: user_id, component, and the component that
    the identifier had in the version before, NULL if it is new."""
    whole = [n for n, done in _versions(spark, store).items() if done]
    if not whole:
        # With limit(0) Spark knows while planning that nothing is stored, and drops joins with it.
        return spark.createDataFrame([], IDENTITY_MAP).limit(0)
    return spark.read.schema(IDENTITY_MAP).parquet(f"{store}/version-{max(whole)}")


def write_identity_map(identities: DataFrame, store: str) -> None:
    """Write (user_id, component, stored_component) as the latest version."""
    number = max(_versions(identities.sparkSession, store), default=0) + 1
    identities.select("user_id", "component", "stored_component").write.parquet(f"{store}/version-{number}")


def merge_identities(stored: DataFrame, links: DataFrame) -> DataFrame:
    """``stored`` (user_id, component) after the links (src, dst) of new log rows.

    Returns user_id, component (named by its smallest identifier) and
    stored_component, NULL for identifiers that ``stored`` lacks.
    """
    links = checkpointed(links.select("src", "dst"))
    seen = links.select(F.col("src").alias("user_id")).union(links.select("dst")).distinct()
    known = checkpointed(stored.join(seen, "user_id", "left_semi")
                         .select(F.col("user_id").alias("src"), F.col("component").alias("dst")))
    merged = checkpointed(connected_components(links.unionByName(known)))
    # A component's own name is one of its identifiers, so its new name is found by it.
    kept = (stored.select("user_id", F.col("component").alias("id"))
            .join(merged, "id", "left")
            .select("user_id", F.coalesce("component", "id").alias("component"), F.col("id").alias("stored_component")))
    # For the same reason the stored identifiers among the merged ones are all in ``known``.
    added = (merged.join(known.select(F.explode(F.array("src", "dst")).alias("id")), "id", "left_anti")
             .select(F.col("id").alias("user_id"), "component", F.lit(None).cast("string").alias("stored_component")))
    return kept.unionByName(added)
