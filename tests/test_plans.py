"""Plan shape: no Python evaluation, pruned scans, broadcast side tables."""

from __future__ import annotations

import pytest

from adlens.plans import geo, ingest, inputs, profiles, reports

JOBS = [(m, n) for m in (reports, profiles, geo, ingest)
        for n in dir(m) if callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
        and not n.startswith("_") and n not in {"daily_profile_upsert", "app_strict_report",
                                               "identity_components", "daily_profiles",
                                               "refresh_geo_cache"}]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, sf0001, scratch, module, name):
    # The identity map is updated from log rows, into a store.
    given = (inputs.bid_log(spark, sf0001), scratch) if name == "update_identity_map" else (spark, sf0001)
    text = plan_text(getattr(module, name)(*given))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_region_report_reads_only_its_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(reports.report_region(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = text[text.index("ReadSchema: struct<"):].split(">", 1)[0]
    read = set(schema[len("ReadSchema: struct<"):].replace(":string", "").replace(":int", "")
               .replace(":double", "").split(","))
    assert read == {"provincename", "cityname", "requestmode", "processnode", "iseffective",
                    "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"}


def test_small_side_tables_are_broadcast(spark, sf0001):
    text = plan_text(profiles.tag_keywords(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    text = plan_text(reports.fill_app_name(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_suite_scans_the_log_once(spark, sf0001):
    text = plan_text(reports.standard_funnel_suite(spark, sf0001))
    assert text.count("FileScan parquet") == 1 and "Expand" in text


@pytest.mark.parametrize("name", ["read_geocode_responses", "extract_business_areas", "explode_pois",
                                  "poi_business_area_counts", "poi_type_counts", "tag_poi_type"])
def test_replies_are_parsed_once(spark, sf0001, name):
    assert plan_text(getattr(geo, name)(spark, sf0001)).count("parseJson") == 1
