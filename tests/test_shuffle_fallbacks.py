"""With broadcasting off, the shuffle-join fallbacks give the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.operators.identity import identity_edges
from adlens.plans import geo, profiles, reports, statements
from tests.compare import duck_rows, rows_of

JOBS = {
    "fill_app_name": reports.fill_app_name,
    "report_app_strict": reports.report_app_strict,
    "tag_keywords": profiles.tag_keywords,
    "user_profiles": profiles.user_profiles,
    "lookup_business_areas": geo.lookup_business_areas,
    "tag_business_area": profiles.tag_business_area,
}


@pytest.fixture()
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_identity_components_through_the_hub_path(spark, odd):
    log = spark.read.parquet(f"{odd}/bid_log.parquet")
    labels = connected_components(identity_edges(log), hub_degree=2, max_hubs=10 ** 9)
    got = labels.select(F.col("id").alias("user_id"), "component")
    _, expected = duck_rows(odd, statements.duckdb_statements()["device_identity_components"])
    assert rows_of(got) == expected
